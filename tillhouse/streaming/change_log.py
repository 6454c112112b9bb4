"""A keyed merge-on-read table that a stream updates by appending each batch's changes."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.storage.table import Table
from tillhouse.streaming.batches import compact_if_due


@dataclass(frozen=True)
class ChangeLog:
    """A log of changes stored in ``table``, tagged by ``_batch`` and merged per key by ``combine``.

    A replayed batch writes identical rows, which are deduplicated on read, so ``combine`` can
    safely sum the changes.
    """

    table: Table
    combine: Callable[[DataFrame], DataFrame]

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        return self._resolve(self.table.read())

    def add(self, changes_df: DataFrame, batch_id: int) -> None:
        """Compact earlier batches if due, then append this batch's changes."""

        def compact_log(log_df: DataFrame) -> DataFrame:
            return _with_batch_id(self._resolve(log_df), batch_id - 1)

        compact_if_due(self.table, batch_id, compact_log)
        self.table.append(
            _with_batch_id(self.combine(changes_df), batch_id), operation="MERGE"
        )

    def _resolve(self, log_df: DataFrame) -> DataFrame:
        changes_df = log_df.distinct().drop("_batch")
        return self.combine(changes_df).select(*changes_df.columns)


def _with_batch_id(df: DataFrame, batch_id: int) -> DataFrame:
    return df.withColumn("_batch", F.lit(batch_id).cast("bigint"))
