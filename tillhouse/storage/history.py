"""Versioned write history for each table."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.storage.filesystem import join_path
from tillhouse.storage.journal import Journal, read_journals

HISTORY_SCHEMA = (
    "table_name string, version bigint, run_time timestamp_ntz, operation string,"
    " rows_written bigint"
)


@dataclass(frozen=True)
class TableHistory:
    """A log of table writes, stored outside the table folders so it survives overwrites."""

    spark: SparkSession
    path: str

    def record(
        self, table_name: str, run_time: datetime, operation: str, row_count: int
    ) -> int:
        """Record a completed write and return the new table version."""
        return Journal(self.spark, join_path(self.path, table_name)).append(
            table_name=table_name,
            run_time=run_time,
            operation=operation,
            rows_written=row_count,
        )

    def version(self, table_name: str) -> int | None:
        """Return the table's latest version, or ``None`` if no write is recorded."""
        return (
            Journal(self.spark, join_path(self.path, table_name))
            .latest()
            .get("version")
        )

    def read(self, table_name: str | None = None) -> DataFrame:
        """Return the write history of one or all tables, newest first within each table."""
        history_df = read_journals(
            self.spark, join_path(self.path, table_name or ""), HISTORY_SCHEMA
        )
        return history_df.orderBy("table_name", F.desc("version"))
