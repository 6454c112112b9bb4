"""Market basket analysis. A basket is the set of stock codes on one invoice."""

import math
from fractions import Fraction
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.analytics.cooccurrence import (
    CHUNK_SIZE,
    frequent_pairs,
    collect_sorted_items,
    explode_suffixes_chunked,
)
from tillhouse.operators.cleaning import filter_not_null
from tillhouse.operators.joins import skew_safe_join
from tillhouse.storage.workspace import materialize, release


def basket_items(purchases: DataFrame) -> DataFrame:
    """Eagerly materialize distinct ``invoice`` and ``stockcode`` pairs where neither is null."""
    key_columns = ["invoice", "stockcode"]
    return materialize(
        filter_not_null(purchases, *key_columns).select(*key_columns).distinct()
    )


def basket_pairs(
    purchases: DataFrame, min_baskets: int = 5, chunk_size: int = CHUNK_SIZE
) -> DataFrame:
    """Compute support, confidence and lift for code pairs in at least ``min_baskets`` baskets."""
    items = basket_items(purchases)
    basket_count = items.select("invoice").distinct().count()
    count_ab, count_a, count_b = (
        F.col(name) for name in ("baskets", "baskets_a", "baskets_b")
    )
    return frequent_pairs(items, min_baskets, chunk_size).select(
        "stockcode_a",
        "stockcode_b",
        count_ab,
        (count_ab / basket_count).alias("support"),
        (count_ab / count_a).alias("confidence_a"),
        (count_ab / count_b).alias("confidence_b"),
        (count_ab * float(basket_count) / (count_a.cast("double") * count_b)).alias(
            "lift"
        ),
    )


def frequent_itemsets(
    purchases: DataFrame,
    min_baskets: int = 10,
    min_support: Fraction = Fraction(2, 1000),
    chunk_size: int = CHUNK_SIZE,
) -> DataFrame:
    """Find all itemsets of two or more codes that meet both ``min_baskets`` and ``min_support``.

    Itemsets grow by one code per iteration. For each frequent ``prefix``, the baskets containing it
    are projected to a suffix: the later ``items`` that extend it to a frequent itemset. Identical
    suffixes are merged into one weighted row, so the data shrinks quickly. A suffix contains only
    frequent codes, which bounds its length by the mean basket size divided by ``min_support``.
    Suffixes longer than ``chunk_size`` are processed across multiple tasks.
    """
    items = basket_items(purchases)
    basket_count = items.select("invoice").distinct().count()
    threshold = max(min_baskets, math.ceil(min_support * basket_count))
    itemsets = materialize(
        frequent_pairs(items, threshold, chunk_size).selectExpr(
            "array(stockcode_a) AS prefix", "stockcode_b AS last", "baskets"
        )
    )
    paired_codes = itemsets.selectExpr(
        "explode(array_append(prefix, last)) AS stockcode"
    ).distinct()
    suffixes = materialize(
        skew_safe_join(items, paired_codes, "stockcode")
        .groupBy("invoice")
        .agg(collect_sorted_items("stockcode"))
        .selectExpr(
            "CAST(array() AS array<string>) AS prefix", "items", "1L AS baskets"
        )
    )
    levels = [itemsets]
    while not itemsets.isEmpty():
        previous_suffixes = suffixes
        suffixes = materialize(_extend_prefixes(suffixes, itemsets, chunk_size))
        release(previous_suffixes)
        itemsets = materialize(
            explode_suffixes_chunked(suffixes, chunk_size, "prefix", "baskets")
            .withColumn("b", F.explode("items"))
            .groupBy(
                F.array_append("prefix", F.col("a")).alias("prefix"),
                F.col("b").alias("last"),
            )
            .agg(F.sum("baskets").alias("baskets"))
            .filter(F.col("baskets") >= threshold)
        )
        levels.append(itemsets)
    release(items, suffixes)
    return reduce(DataFrame.union, levels).select(
        F.array_append("prefix", F.col("last")).alias("stockcodes"),
        (F.size("prefix") + 1).alias("set_size"),
        "baskets",
        (F.col("baskets") / basket_count).alias("support"),
    )


def _extend_prefixes(
    suffixes: DataFrame, itemsets: DataFrame, chunk_size: int
) -> DataFrame:
    """Extend the prefix by each item, pruning its suffix to the extensions in ``itemsets``."""
    frequent_extensions = itemsets.groupBy("prefix").agg(
        F.collect_list("last").alias("followers")
    )
    extended = (
        explode_suffixes_chunked(suffixes, chunk_size, "prefix", "baskets")
        .filter("size(items) > 1")
        .withColumn("prefix", F.array_append("prefix", F.col("a")))
    )
    return (
        skew_safe_join(extended, frequent_extensions, "prefix")
        .withColumn("items", F.array_intersect("items", "followers"))
        .filter("size(items) > 1")
        .groupBy("prefix", "items")
        .agg(F.sum("baskets").alias("baskets"))
    )
