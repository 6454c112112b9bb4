"""Exact product co-occurrence counts without a basket self-join.

* Products that are too rare to be in a frequent pair are pruned first.
* A pair that occurs in n baskets is still found if each product's n - 1 largest baskets are
  excluded (the prefix filter of Bayardo, Ma and Srikant, WWW 2007). A very large basket therefore
  generates no candidate pairs and is only checked against candidates from other baskets.
* The remaining items of a large basket are split into chunks, with at most two chunks per row.

Candidate pairs are partially aggregated in the task that generates them. Those tasks are sized by
the number of pairs generated rather than by input bytes.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import skew_safe_join
from tillhouse.operators.ordering import top_n_per_group
from tillhouse.storage.workspace import materialize

# Baskets with more than this many frequent products are treated as large.
CHUNK_SIZE = 512
# Each excluded basket costs a lookup per candidate pair. Baskets beyond this limit generate
# candidates as usual.
_MAX_EXCLUDED_BASKETS = 8
# Counts for this many distinct pairs take about 200 MB.
PAIRS_PER_TASK = 2_000_000


def frequent_pairs(
    items: DataFrame, min_baskets: int, chunk_size: int = CHUNK_SIZE
) -> DataFrame:
    """Return the stock code pairs that co-occur in at least ``min_baskets`` baskets.

    ``items`` must be unique on ``invoice`` and ``stockcode``. ``stockcode_a`` is the smaller code.
    ``baskets`` counts baskets with both codes; ``baskets_a`` and ``baskets_b`` are per-code counts.
    """
    # Numeric IDs aggregate faster than strings. Materialize them so they stay stable.
    products = materialize(
        items.groupBy("stockcode")
        .agg(F.count("*").alias("baskets"))
        .filter(F.col("baskets") >= min_baskets)
        .withColumn("id", F.monotonically_increasing_id())
    )
    encoded_items = items.join(products, "stockcode").select("invoice", "id")
    counts = _count_pairs(encoded_items, min_baskets, chunk_size).filter(
        F.col("count") >= min_baskets
    )

    product_lookup = products.select("id", F.struct("stockcode", "baskets"))
    product_a = F.least("one", "other")
    product_b = F.greatest("one", "other")
    return (
        counts.join(product_lookup.toDF("a", "one"), "a")
        .join(product_lookup.toDF("b", "other"), "b")
        .select(
            product_a["stockcode"].alias("stockcode_a"),
            product_b["stockcode"].alias("stockcode_b"),
            F.col("count").alias("baskets"),
            product_a["baskets"].alias("baskets_a"),
            product_b["baskets"].alias("baskets_b"),
        )
    )


def collect_sorted_items(name: str) -> Column:
    """Aggregate a column's values into an ascending array aliased as ``items``."""
    return F.sort_array(F.collect_list(name)).alias("items")


def explode_suffixes(df: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Emit a row per element ``a`` of sorted ``items``, setting ``items`` to the suffix after it."""
    return df.selectExpr(
        *passthrough_columns, "items", "posexplode(items) AS (index, a)"
    ).selectExpr(
        *passthrough_columns, "a", "slice(items, index + 2, size(items)) AS items"
    )


def explode_suffixes_chunked(
    df: DataFrame, chunk_size: int, *passthrough_columns: str
) -> DataFrame:
    """Compute ``explode_suffixes`` for a materialized DataFrame with arrays of any length.

    Long arrays are first distributed across tasks. Each task handles a subset of the elements,
    sized so that its total suffix length is about that of an array of ``chunk_size`` elements.
    """
    size = F.size("items").cast("bigint")
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    long_array_suffixes = (
        df.filter(size > chunk_size)
        .withColumn(
            "shares", F.least(size, F.ceil(size * size / chunk_size**2)).cast("int")
        )
        .withColumn("share", F.expr("explode(sequence(0, shares - 1))"))
        .repartition(num_partitions, F.xxhash64("items", "share"))
        .withColumn(
            "index", F.expr("explode(sequence(share, size(items) - 1, shares))")
        )
        .selectExpr(
            *passthrough_columns,
            "items[index] AS a",
            "slice(items, index + 2, size(items)) AS items",
        )
    )
    return explode_suffixes(df.filter(size <= chunk_size), *passthrough_columns).union(
        long_array_suffixes
    )


def explode_pairs(df: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Pair each element ``a`` with each later ``b`` in sorted ``items`` of bounded length."""
    return explode_suffixes(df, *passthrough_columns).selectExpr(
        *passthrough_columns, "a", "explode(items) AS b"
    )


def _count_pairs(items: DataFrame, min_baskets: int, chunk_size: int) -> DataFrame:
    """Return ``a``, ``b`` and ``count``, exact for every pair that can reach ``min_baskets``."""
    large_baskets = _find_large_baskets(items, chunk_size)
    if large_baskets is None or min_baskets == 1:
        return _count_candidate_pairs(items, large_baskets, chunk_size)

    large_basket_items = materialize(items.join(large_baskets, "invoice"))
    max_excluded = min(min_baskets - 1, _MAX_EXCLUDED_BASKETS)
    excluded_items = materialize(
        top_n_per_group(
            large_basket_items, ["id"], [F.desc("size"), "invoice"], max_excluded
        )
    )
    included_items = items.join(excluded_items, ["invoice", "id"], "left_anti")
    candidates = _count_candidate_pairs(
        included_items, _find_large_baskets(included_items, chunk_size), chunk_size
    )
    candidates = materialize(
        candidates.filter(F.col("count") >= min_baskets - max_excluded)
    )

    excluded_matches = _match_excluded_baskets(
        candidates, excluded_items, large_basket_items, min_baskets
    )
    # Most candidates are infrequent and match no excluded basket, so avoid aggregating them again.
    frequent = candidates.filter(F.col("count") >= min_baskets).withColumn(
        "missed", F.lit(0)
    )
    pairs = frequent.unionByName(
        excluded_matches.withColumn("missed", F.lit(1))
    ).groupBy("a", "b")
    return pairs.agg((F.max("count") + F.sum("missed")).alias("count"))


def _find_large_baskets(items: DataFrame, chunk_size: int) -> DataFrame | None:
    """Return the ``invoice`` and ``size`` of each large basket, or ``None`` if there are none."""
    sizes = items.groupBy("invoice").agg(F.count("*").alias("size"))
    large_baskets = materialize(sizes.filter(F.col("size") > chunk_size))
    return None if large_baskets.isEmpty() else large_baskets


def _count_candidate_pairs(
    items: DataFrame, large_baskets: DataFrame | None, chunk_size: int
) -> DataFrame:
    """Count each pair's occurrences in ``items``, splitting ``large_baskets`` into chunks."""
    if large_baskets is None:
        baskets = materialize(items.groupBy("invoice").agg(collect_sorted_items("id")))
        repartitioned = baskets.repartition(
            _estimate_pair_partitions(baskets), "invoice"
        )
        return explode_pairs(repartitioned).groupBy("a", "b").count()

    chunks = materialize(
        skew_safe_join(items, large_baskets, "invoice", "left")
        .withColumn("chunks", F.coalesce(F.ceil(F.col("size") / chunk_size), F.lit(1)))
        .groupBy("invoice", "chunks", F.pmod(F.xxhash64("id"), "chunks").alias("chunk"))
        .agg(collect_sorted_items("id"))
    )
    left_chunks = chunks.filter("chunk < chunks - 1").selectExpr(
        "invoice",
        "chunk AS i",
        "explode(sequence(chunk + 1, chunks - 1)) AS j",
        "items AS xs",
    )
    right_chunks = chunks.filter("chunk > 0").selectExpr(
        "invoice", "explode(sequence(0L, chunk - 1)) AS i", "chunk AS j", "items AS ys"
    )
    # Chunk pairs are small but expensive to explode, so Spark must not size partitions by bytes.
    num_partitions = int(items.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_partitions = max(
        num_partitions, _estimate_pair_partitions(chunks, times=F.col("chunks") - 1)
    )
    join_keys = ["invoice", "i", "j"]
    cross_chunk_pairs = (
        left_chunks.join(right_chunks, join_keys)
        .repartition(num_partitions, *join_keys)
        .selectExpr("explode(xs) AS x", "ys")
        .selectExpr("x", "explode(ys) AS y")
        .selectExpr("least(x, y) AS a", "greatest(x, y) AS b")
    )
    repartitioned = chunks.repartition(
        _estimate_pair_partitions(chunks), "invoice", "chunk"
    )
    return (
        explode_pairs(repartitioned).union(cross_chunk_pairs).groupBy("a", "b").count()
    )


def _estimate_pair_partitions(df: DataFrame, times: Column | int = 1) -> int:
    """Estimate the partition count from the pairs in each row's ``items``, scaled by ``times``."""
    pair_count = df.agg(F.sum(F.pow(F.size("items"), 2) / 2 * times)).first()[0] or 0
    return max(
        int(pair_count // PAIRS_PER_TASK) + 1,
        df.sparkSession.sparkContext.defaultParallelism,
    )


def _match_excluded_baskets(
    candidates: DataFrame,
    excluded_items: DataFrame,
    large_basket_items: DataFrame,
    min_baskets: int,
) -> DataFrame:
    """Emit a candidate pair once per basket that contains it but was excluded for either item."""
    excluded_invoices = excluded_items.groupBy("id").agg(F.collect_list("invoice"))
    return (
        candidates.join(excluded_invoices.toDF("a", "by_a"), "a", "left")
        .join(excluded_invoices.toDF("b", "by_b"), "b", "left")
        .withColumn(
            "unasked", F.expr("array_union(nvl(by_a, array()), nvl(by_b, array()))")
        )
        .filter(F.col("count") + F.size("unasked") >= min_baskets)
        .select("a", "b", "count", F.explode("unasked").alias("invoice"))
        .join(
            large_basket_items.withColumnRenamed("id", "a"),
            ["invoice", "a"],
            "left_semi",
        )
        .join(
            large_basket_items.withColumnRenamed("id", "b"),
            ["invoice", "b"],
            "left_semi",
        )
        .select("a", "b", "count")
    )
