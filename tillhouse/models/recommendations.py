"""Per-customer product recommendations based on association rules."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.analytics.baskets import basket_items
from tillhouse.analytics.cooccurrence import frequent_pairs
from tillhouse.operators.cleaning import (
    exclude_anonymous,
    filter_not_null,
    filter_sold_before,
)
from tillhouse.operators.joins import salted_join
from tillhouse.operators.ordering import add_running_totals, top_n_per_group
from tillhouse.storage.workspace import materialize

MIN_BASKETS = 5
MIN_CONFIDENCE = 0.05
# Pseudocount added to each product's basket count to reduce rule confidence for rare products.
_PRIOR_BASKETS = 10
# Every customer joins to the top popularity ranks, so salt the join key to avoid skew.
_POPULAR_SALT_BUCKETS = 64


def association_rules(
    purchases: DataFrame,
    min_baskets: int = MIN_BASKETS,
    min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """Return all ``stockcode`` -> ``offer`` rules meeting the minimum support and confidence."""
    both_directions = (
        "stack(2, stockcode_a, stockcode_b, baskets_a, stockcode_b, stockcode_a, baskets_b)"
        " AS (stockcode, offer, with_code)"
    )
    return (
        frequent_pairs(basket_items(purchases), min_baskets)
        .selectExpr("baskets", both_directions)
        .selectExpr(
            "stockcode",
            "offer",
            f"baskets / (with_code + {_PRIOR_BASKETS}) AS confidence",
        )
        .filter(F.col("confidence") >= min_confidence)
    )


def product_recommendations(
    purchases: DataFrame,
    cutoff: date,
    count: int = 10,
    min_baskets: int = MIN_BASKETS,
    min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """Return each identified customer's top ``count`` products not purchased before ``cutoff``.

    Each purchased product adds to the scores of its rules' consequents, weighted by how often
    the customer bought it. Popular products also get a small score to backfill short lists.
    Customers are never cross joined with the catalogue, and each matches a rule at most once.

    Only rules meeting ``min_baskets`` and ``min_confidence`` are used; pass 1 and 0 to use all.
    """
    history = filter_sold_before(
        filter_not_null(exclude_anonymous(purchases), "stockcode"), cutoff
    )
    purchase_counts = materialize(history.groupBy("customer_id", "stockcode").count())
    rules = materialize(association_rules(history, min_baskets, min_confidence))
    rule_scores = purchase_counts.join(rules, "stockcode").selectExpr(
        "customer_id", "offer AS stockcode", "log1p(count) * confidence AS vote"
    )
    excluded = purchase_counts.selectExpr(
        "customer_id", "stockcode", "double('-Infinity') AS vote"
    )
    candidates = (
        rule_scores.unionByName(_get_popular_candidates(purchase_counts, count))
        .unionByName(excluded)
        # Repartition once so the aggregation and the top-N selection share a shuffle.
        .repartition("customer_id")
        .groupBy("customer_id", "stockcode")
        # Round so that floating-point summation order cannot break ties.
        .agg((F.rint(F.sum("vote") * 1e10) / 1e10).alias("score"))
        .filter("score >= 0")
    )
    top_n = top_n_per_group(
        candidates, ["customer_id"], [F.desc("score"), "stockcode"], count
    )
    return top_n.select("customer_id", "position", "stockcode", "score")


def _get_popular_candidates(purchase_counts: DataFrame, count: int) -> DataFrame:
    """Return enough popular products per customer to include ``count`` they have not purchased."""
    buyer_counts = purchase_counts.groupBy("stockcode").agg(
        F.count("*").alias("buyers")
    )
    ranked = add_running_totals(buyer_counts, [F.desc("buyers"), "stockcode"], "buyers")
    positions = purchase_counts.groupBy("customer_id").agg(
        F.explode(F.sequence(F.lit(1), F.count("*") + count)).alias("position")
    )
    return salted_join(
        positions, ranked, "position", "customer_id", _POPULAR_SALT_BUCKETS
    ).selectExpr("customer_id", "stockcode", "buyers / grand_total AS vote")
