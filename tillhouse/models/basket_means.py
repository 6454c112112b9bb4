"""Compute, for each product, the sum of the mean vectors of the baskets that contain it.

Shuffling line items with their vectors would move nearly one vector per row, first by basket and
then by product. Instead, line items are partitioned by basket once and cached. The vectors are
broadcast in chunks of dimensions, and each task emits one partial sum per product.
"""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.storage.workspace import materialize, release

# A task's per-basket and per-product sums each need about this much additional memory. If even a
# single dimension exceeds the limit, a shuffle join is used instead of a broadcast.
MAX_BROADCAST_BYTES = 128 << 20
_BYTES_PER_ROW, _BYTES_PER_AXIS = 24, 8
# Tasks stream their rows, so partitions can be large, which improves partial aggregation.
_LINES_PER_TASK = 25_000_000


class Baskets:
    """Cached baskets built from ``items``, which must be unique on (``invoice``, ``stockcode``).

    ``product_index`` maps each stock code to a unique ``number``. Per number, ``weights`` sums the
    product's own share of each of its baskets (``own_weight``) and the remainder (``weight``).
    """

    def __init__(self, items: DataFrame, product_index: DataFrame, dimensions: int):
        max_dims = (
            MAX_BROADCAST_BYTES // max(product_index.count(), 1) - _BYTES_PER_ROW
        ) // _BYTES_PER_AXIS
        self._broadcasts = max_dims > 0
        chunk_size = min(max_dims, dimensions) if self._broadcasts else dimensions
        dims = range(dimensions)
        self._passes = [
            dims[start : start + chunk_size] for start in dims[::chunk_size]
        ]

        num_rows, num_baskets = items.agg(
            F.count("*"), F.approx_count_distinct("invoice")
        ).first()
        num_partitions = max(
            items.sparkSession.sparkContext.defaultParallelism,
            math.ceil(num_rows / _LINES_PER_TASK),
            math.ceil(
                num_baskets
                * (_BYTES_PER_ROW + chunk_size * _BYTES_PER_AXIS)
                / MAX_BROADCAST_BYTES
            ),
        )
        line_items = items.join(product_index, "stockcode").select("invoice", "number")
        self._lines = (
            line_items.repartition(num_partitions, "invoice")
            .sortWithinPartitions("invoice")
            .persist()
        )
        # The planner only uses a cache's partitioning and sort order once it is materialized.
        self._lines.count()

        self._scratch: list[DataFrame] = []
        share = 1 / F.count("*")
        self.weights = self._summed(
            self._lines, {"own_weight": share, "weight": 1 - share}
        )

    def summed_means(self, vectors: DataFrame) -> DataFrame:
        """Sum the basket means of product ``vectors`` into one ``vector`` per product ``number``."""
        chunk_sums = (self._along(vectors, dims) for dims in self._passes)
        joined = reduce(lambda left, right: left.join(right, "number"), chunk_sums)
        return joined.select("number", F.array(*joined.columns[1:]).alias("vector"))

    def close(self) -> None:
        """Release the cache and scratch tables backing ``weights`` and ``summed_means`` results."""
        self._lines.unpersist()
        release(*self._scratch)

    def _along(self, vectors: DataFrame, dims: range) -> DataFrame:
        """Sum the basket means per product ``number``, with one column per dimension in ``dims``."""
        columns = {f"axis_{dim}": F.col("vector")[dim] for dim in dims}
        coordinates = vectors.withColumns(columns).select("number", *columns)
        if self._broadcasts:
            coordinates = F.broadcast(coordinates)
        means = {name: F.sum(name) / F.count("*") for name in columns}
        return self._summed(self._lines.join(coordinates, "number"), means)

    def _summed(self, line_items: DataFrame, measures: dict[str, Column]) -> DataFrame:
        """Aggregate ``line_items`` by basket, sum by product and materialize to a scratch table."""
        baskets = line_items.groupBy("invoice").agg(
            *(m.alias(name) for name, m in measures.items())
        )
        by_product = self._lines.join(baskets.hint("merge"), "invoice").groupBy(
            "number"
        )
        self._scratch.append(
            materialize(by_product.agg(*(F.sum(n).alias(n) for n in measures)))
        )
        return self._scratch[-1]
