"""The product mart."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.money import (
    PRICE_UNITS_PER_CENT,
    from_cents,
    average_amount,
    sum_cents,
    to_ticks,
)
from tillhouse.operators.distribution import add_ranks
from tillhouse.operators.joins import join_null_safe
from tillhouse.operators.lots import BIN_COLUMN, pack_into_bins
from tillhouse.schema import BIGINT, DOUBLE, INT, TEXT

COLUMN_TYPES = {
    "stockcode": TEXT,
    "description": TEXT,
    "total_quantity_sold": BIGINT,
    "total_revenue": DOUBLE,
    "times_purchased": BIGINT,
    "unique_buyers": BIGINT,
    "avg_price": DOUBLE,
    "countries_sold": BIGINT,
    "rank_by_quantity": INT,
    "rank_by_revenue": INT,
}
QUANTITY_RANK = {"rank_by_quantity": "total_quantity_sold"}
REVENUE_RANK = {"rank_by_revenue": "total_revenue"}
_PRODUCT_KEY = ("stockcode", "description")
_PRODUCT_BUCKETS = 8192


def product_metrics(sales: DataFrame) -> DataFrame:
    """Aggregate sales by stock code and exact description, so a renamed product has several rows.

    ``avg_price`` is the mean per line item, not weighted by quantity. Line items are counted
    eagerly, then shuffled once, except for skewed products that are too large for one task.
    """
    line_items = sales.select(
        *_PRODUCT_KEY,
        "invoice",
        "customer_id",
        "country",
        "quantity",
        "price",
        "line_total"
    )
    bins = pack_into_bins(
        line_items, F.pmod(F.xxhash64(*_PRODUCT_KEY), _PRODUCT_BUCKETS), _PRODUCT_KEY
    )
    by_product = bins.deal(bins.ordinary).groupBy(*_PRODUCT_KEY, BIN_COLUMN)
    metrics = by_product.agg(
        F.sum("quantity").alias("total_quantity_sold"),
        from_cents(sum_cents()).alias("total_revenue"),
        F.expr("bigint(size(collect_set(invoice))) AS times_purchased"),
        F.expr("bigint(size(collect_set(customer_id))) AS unique_buyers"),
        average_amount(
            F.sum(to_ticks("price")), F.count("*") * PRICE_UNITS_PER_CENT
        ).alias("avg_price"),
        F.expr("bigint(size(collect_set(country))) AS countries_sold"),
    ).drop(BIN_COLUMN)
    return (
        metrics
        if bins.crowded is None
        else metrics.unionByName(_skew_safe_product_metrics(bins.crowded))
    )


def _skew_safe_product_metrics(sales: DataFrame) -> DataFrame:
    """Compute the product metrics without shuffling all of a product's rows to a single task.

    The distinct invoice and buyer counts each shuffle about one row per line item, so the wide
    sums are aggregated separately to keep them out of that shuffle.
    """
    by_country = sales.groupBy(*_PRODUCT_KEY, "country").agg(
        F.count("*").alias("lines"),
        F.sum("quantity").alias("units"),
        sum_cents().alias("cents"),
        F.sum(to_ticks("price")).alias("ticks"),
    )
    totals = by_country.groupBy(*_PRODUCT_KEY).agg(
        F.sum("units").alias("total_quantity_sold"),
        from_cents(F.sum("cents")).alias("total_revenue"),
        average_amount(F.sum("ticks"), F.sum("lines") * PRICE_UNITS_PER_CENT).alias(
            "avg_price"
        ),
        F.count("country").alias("countries_sold"),
    )
    distinct_counts = sales.groupBy(*_PRODUCT_KEY).agg(
        F.count_distinct("invoice").alias("times_purchased"),
        F.count_distinct("customer_id").alias("unique_buyers"),
    )
    output_cols = [
        name for name in COLUMN_TYPES if name not in QUANTITY_RANK | REVENUE_RANK
    ]
    return join_null_safe(totals, distinct_counts, _PRODUCT_KEY).select(*output_cols)


def top_products(sales: DataFrame) -> DataFrame:
    """Return all products, not just the top N, with global ranks by units sold and by revenue."""
    return add_ranks(product_metrics(sales), QUANTITY_RANK | REVENUE_RANK)
