"""Bin packing of rows into bounded-size partitions for high-cardinality aggregations.

Spark runs a partial aggregation before the shuffle. When nearly every row is its own group, that
saves nothing: each task buffers its whole input and spills. Repartitioning by a coarser key first
shuffles the rows once and in their existing order, which compresses well. Any grouping that
includes ``BIN_COLUMN`` then needs no further shuffle.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions import quoted
from tillhouse.schema import BIGINT, INT, build_schema
from tillhouse.storage.workspace import create_local_dataframe

BIN_COLUMN = "_lot"
# Grouping and then sorting this many silver rows takes about 250 MB.
MAX_LOT_ROWS = 500_000
_MIN_BIN_ROWS = 20_000
_BIN_ASSIGNMENT_SCHEMA = build_schema(
    {"_cell": BIGINT, "_first_lot": INT, "_lots": INT}
)


@dataclass(frozen=True)
class BinnedRows:
    """Rows assigned to one of ``count`` bins, identified by ``BIN_COLUMN``.

    In ``ordinary``, rows with the same key share a bin. ``crowded`` holds the rows of skewed keys
    that are too large for a single bin, if there are any.
    """

    count: int
    ordinary: DataFrame
    crowded: DataFrame | None

    def deal(self, df: DataFrame) -> DataFrame:
        """Repartition ``df``, which must contain ``BIN_COLUMN``, into one partition per bin."""
        return df.repartitionById(self.count, BIN_COLUMN)


def pack_into_bins(df: DataFrame, key: Column, salt_by: Sequence[str]) -> BinnedRows:
    """Count the rows per ``key`` and pack consecutive keys into bins.

    ``key`` must be a non-null integer with a cardinality in the thousands; only the per-key counts
    are collected. A skewed key is split across as many bins as it needs by hashing ``salt_by``.
    """
    spark, key = df.sparkSession, key.cast(BIGINT)
    key_counts = dict(df.groupBy(key).count().collect())
    rows_per_task = math.ceil(
        sum(key_counts.values()) / spark.sparkContext.defaultParallelism
    )
    capacity = min(max(rows_per_task, _MIN_BIN_ROWS), MAX_LOT_ROWS)

    assignments = []
    num_bins = 0
    remaining_capacity = 0
    for key_value, row_count in sorted(key_counts.items()):
        bins_needed = math.ceil(row_count / capacity)
        if row_count > remaining_capacity:
            num_bins = num_bins + bins_needed
            remaining_capacity = capacity
        assignments.append((key_value, num_bins - bins_needed, bins_needed))
        remaining_capacity -= row_count

    lookup_df = F.broadcast(
        create_local_dataframe(spark, assignments, _BIN_ASSIGNMENT_SCHEMA)
    )
    joined_df = df.join(lookup_df, key == F.col("_cell"), "left")
    bin_id = F.expr(f"nvl(_first_lot, 0) AS {BIN_COLUMN}")
    unskewed_df = joined_df.filter("nvl(_lots, 1) = 1").select(
        *map(quoted, df.columns), bin_id
    )
    if max(key_counts.values(), default=0) <= capacity:
        return BinnedRows(max(num_bins, 1), unskewed_df, None)
    bin_id = (
        F.col("_first_lot") + F.pmod(F.hash(*map(quoted, salt_by)), "_lots")
    ).alias(BIN_COLUMN)
    return BinnedRows(
        num_bins,
        unskewed_df,
        joined_df.filter("_lots > 1").select(*map(quoted, df.columns), bin_id),
    )
