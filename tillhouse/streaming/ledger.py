"""A persistent ledger of processed rows, used to deduplicate a stream across batches.

Rows can arrive arbitrarily late, so no watermark could evict them from Spark's state store and
executors would hold every row indefinitely. The ledger keeps them in a partitioned table in
shared storage instead, and each batch reads only the partitions relevant to its rows.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import join_null_safe, prefilter_by_keys
from tillhouse.schema import BIGINT, INT, with_column
from tillhouse.storage.table import Table
from tillhouse.storage.workspace import materialize
from tillhouse.streaming.batches import compact_if_due


@dataclass(frozen=True)
class LedgerEntry:
    """A batch's distinct ``rows``, their count, and candidate matches from ``earlier`` batches."""

    rows: DataFrame
    size: int
    earlier: DataFrame

    def earlier_matching(self, keys: list[str]) -> DataFrame:
        """Prefilter earlier rows by this batch's ``keys``. Some non-matching rows may remain."""
        return prefilter_by_keys(self.earlier, self.rows, keys, self.size)

    def unseen(self) -> DataFrame:
        """Return the rows in this batch that did not appear in an earlier batch."""
        columns = self.rows.columns
        return join_null_safe(
            self.rows, self.earlier_matching(columns), columns, "left_anti"
        )


def record_batch(
    batch_df: DataFrame,
    path: str,
    batch_id: int,
    partition_col: Column,
    sort_key: str,
    lookup_partitions: Column | None = None,
) -> LedgerEntry:
    """Append a batch's distinct rows to the ledger at ``path`` and return a ``LedgerEntry``.

    ``partition_col`` gives each row's partition number. Files are sorted by ``sort_key``, which
    must not be null.

    By default, the entry's earlier rows are limited to the batch's partitions and key range. If
    ``lookup_partitions`` gives an array of partitions per row, all earlier rows in those
    partitions are used instead. A replayed batch never sees its own rows as earlier rows.
    """
    schema = with_column(with_column(batch_df.schema, "_batch", BIGINT), "_part", INT)
    ledger = Table(
        batch_df.sparkSession, "ledger", path, schema, ("_part",), sort_by=(sort_key,)
    )
    compact_if_due(ledger, batch_id, DataFrame.distinct)

    batch_df = materialize(batch_df.distinct())
    earlier_df = ledger.read().limit(0)
    if batch_id:
        partitions_df = batch_df.select(
            F.explode(
                F.array(partition_col)
                if lookup_partitions is None
                else lookup_partitions
            ).alias("_part")
        )
        earlier_df = ledger.read_partitions(ledger.partition_sizes(partitions_df))
    entries_df = batch_df.withColumns(
        {"_batch": F.lit(batch_id).cast("bigint"), "_part": partition_col}
    )
    key_range_metrics = [
        F.min(sort_key).cast("string").alias("first"),
        F.max(sort_key).cast("string").alias("last"),
    ]
    write_result = ledger.append(entries_df, metrics=key_range_metrics)
    if lookup_partitions is None:
        key_bounds = (
            F.lit(write_result.metrics[bound]).cast(schema[sort_key].dataType)
            for bound in ("first", "last")
        )
        earlier_df = earlier_df.filter(F.col(sort_key).between(*key_bounds))
    earlier_df = earlier_df.filter(F.col("_batch") < batch_id).select(*batch_df.columns)
    return LedgerEntry(batch_df, write_result.rows, earlier_df)
