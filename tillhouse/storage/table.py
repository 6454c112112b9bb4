"""File-based tables that support reads, overwrites, appends and partition replacement."""

import random
import uuid
from collections import Counter
from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from datetime import datetime
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.functions import quoted
from tillhouse.functions.clock import utc_now
from tillhouse.storage.filesystem import Folder, escape_glob, join_path
from tillhouse.storage.history import TableHistory

# Spark's folder name for a null partition value.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Cap the scans per query to keep planning fast. Above this limit, partitions share scans.
_MAX_SCANS = 32


class TableError(RuntimeError):
    """Raised when data does not match a table's schema or post-write verification fails."""


@dataclass(frozen=True)
class Write:
    """The row count and aggregate metrics observed during a write."""

    rows: int
    metrics: dict[str, Any]


@dataclass(frozen=True)
class Table:
    """A file-based table, defined by its location and storage layout.

    If ``schema`` is set, writes must supply its columns with matching types, and reads return them
    in schema order without schema inference. If ``history`` is set, every write is recorded under
    ``name``. Partition columns hold numbers or dates, and a partition's name is its relative path,
    such as ``invoice_year=2023/invoice_month=12``. Each file is sorted by ``sort_by``. Parquet
    files use the ``compression`` codec, which defaults to the session's.

    Tables are plain folders and do not support concurrent writers. An overwrite is staged next to
    the table and swapped in on success, so a failure leaves the previous data readable. The old
    folder moves to ``replaced_path`` and is retained until its owner expires it. With ``in_place``
    there is no backup, and a failed overwrite loses the table.
    """

    spark: SparkSession
    name: str
    path: str
    schema: StructType | None = None
    partition_by: tuple[str, ...] = ()
    format: str = "parquet"
    history: TableHistory | None = None
    sort_by: tuple[str, ...] = ()
    in_place: bool = False
    compression: str | None = None

    @property
    def replaced_path(self) -> str:
        """The backup folder for overwritten data, with one subfolder per overwrite."""
        return self._beside("_replaced")

    def companion(self, folder: str, schema: StructType) -> "Table":
        """Return a metadata table in a hidden subfolder. Overwriting this table resets it."""
        return Table(
            self.spark, folder, join_path(self.path, folder), schema, in_place=True
        )

    def exists(self) -> bool:
        """Return whether the table's folder exists."""
        return Folder(self.spark, self.path).exists()

    def required(self) -> "Table":
        """Return this table, or raise if it is missing so a wrong path is not read as empty."""
        if not self.exists():
            raise FileNotFoundError(f"No table {self.name} at {self.path}")
        return self

    def read(self) -> DataFrame:
        """Read the current rows. A table with a schema reads as empty before its first write."""
        reader = self.spark.read.format(self.format)
        if self.schema is None:
            return reader.load(escape_glob(self.path), mergeSchema=True)
        df = reader.schema(self.schema).load(
            escape_glob(self.path) if self.exists() else []
        )
        return df.selectExpr(*map(quoted, self.schema.names))

    def partition_name(self) -> Column:
        """Return a column expression for each row's partition name."""
        segment_exprs = [
            f"concat('{key}=', coalesce(string({quoted(key)}), '{NULL_PARTITION}'))"
            for key in self.partition_by
        ]
        return F.concat_ws("/", *map(F.expr, segment_exprs))

    def partition_sizes(self, df: DataFrame) -> dict[str, int]:
        """Count the rows of ``df`` per table partition, collecting only one entry for each."""
        return dict(df.groupBy(self.partition_name()).count().collect())

    def read_partitions(self, names: Collection[str]) -> DataFrame:
        """Read the named partitions, using partition pruning to skip all other files."""
        return self.read().filter(self.partition_name().isin(*names))

    def read_partitions_apart(self, names: Sequence[str]) -> DataFrame:
        """Read the named partitions in separate scans, so each task reads from one or a few.

        The result can be written back without a shuffle or one task sorting many partitions.
        """
        df = self.read()
        num_scans = min(max(len(names), 1), _MAX_SCANS)
        scan_dfs = (
            df.filter(self.partition_name().isin(*names[i::num_scans]))
            for i in range(num_scans)
        )
        return reduce(DataFrame.union, scan_dfs)

    def file_counts(self) -> Counter[str]:
        """Count the data files in each partition."""
        depth = len(self.partition_by)
        return Counter(
            "/".join(f.split("/")[-depth - 1 : -1]) for f in self.read().inputFiles()
        )

    def overwrite(
        self,
        df: DataFrame,
        run_time: datetime | None = None,
        *,
        operation: str = "OVERWRITE",
        metrics: Sequence[Column] = (),
        rebalance: bool = True,
        **options: Any,
    ) -> Write:
        """Overwrite the entire table with ``df``.

        ``metrics`` are named aggregates over ``df`` that are observed during the write.
        ``rebalance`` shuffles each partition into a few evenly sized files; disable it if ``df``
        is already well partitioned. ``options`` are passed to the DataFrameWriter.
        """
        with self._replacement() as target:
            result = target._write(
                df, "overwrite", "static", metrics, rebalance, options
            )
            if self.partition_by and not result.rows:
                # An empty partitioned write produces no file to infer the schema from.
                self._write_empty(self._conform(df), target.path)
        return self._record(result, operation, run_time)

    def clear(self) -> None:
        """Truncate the table, which must have a schema."""
        self.overwrite(self.spark.read.schema(self.schema).load([], self.format))

    def append(
        self,
        df: DataFrame,
        run_time: datetime | None = None,
        *,
        operation: str = "APPEND",
        metrics: Sequence[Column] = (),
        rebalance: bool = True,
    ) -> Write:
        """Append ``df`` as new files. See ``overwrite`` for ``metrics`` and ``rebalance``."""
        # Use a random attempt ID. With a shared ID, Hadoop's committer would also commit files
        # that a killed append left in its working directory.
        attempt_options = {
            "mapreduce.job.application.attempt.id": random.SystemRandom().getrandbits(
                30
            )
        }
        result = self._write(
            df, "append", "static", metrics, rebalance, attempt_options
        )
        return self._record(result, operation, run_time)

    def replace_partitions(
        self,
        df: DataFrame,
        names: Collection[str] = (),
        run_time: datetime | None = None,
        *,
        operation: str = "REPLACE",
        rebalance: bool = True,
    ) -> Write:
        """Overwrite the partitions present in ``df``, and truncate any others listed in ``names``.

        ``df`` may be derived from this table: Spark swaps the folders only after all tasks finish,
        so a retried task can still read its input. See ``overwrite`` for ``rebalance``.
        """
        written_partitions = F.collect_set(self.partition_name()).alias("partitions")
        result = self._write(
            df, "overwrite", "dynamic", [written_partitions], rebalance
        )
        for name in set(names) - set(result.metrics["partitions"]):
            template_df = self._conform(df).drop(*self.partition_by)
            self._write_empty(template_df, join_path(self.path, name))
        return self._record(result, operation, run_time)

    def verify(self, result: Write) -> DataFrame:
        """Read the table back after an overwrite, raising if the row count does not match."""
        df = self.read()
        actual_count = df.count()
        if actual_count != result.rows:
            raise TableError(
                f"{self.name}: wrote {result.rows} rows but read back {actual_count}"
            )
        return df

    @contextmanager
    def _replacement(self) -> Iterator["Table"]:
        """Yield the overwrite target. If staged, it replaces this table when the block succeeds."""
        if self.in_place or not self.exists():
            yield self
            return
        write_id = f"{utc_now():%Y%m%dT%H%M%S}-{uuid.uuid4().hex}"
        live = Folder(self.spark, self.path)
        staging = Folder(self.spark, join_path(self._beside("_staged"), write_id))
        backup = Folder(self.spark, join_path(self.replaced_path, write_id))
        try:
            yield replace(self, path=staging.uri)
            live.move_to(backup)
            staging.move_to(live)
        except BaseException:
            if backup.exists() and not live.exists():
                backup.move_to(live)
            staging.file_system.delete(staging.hadoop_path(), True)
            raise
        self.spark.catalog.refreshByPath(self.path)

    def _beside(self, hidden_folder: str) -> str:
        parent, _, name = Folder(self.spark, self.path).uri.rpartition("/")
        return f"{parent}/{hidden_folder}/{name}"

    def _write(
        self,
        df: DataFrame,
        mode: str,
        partition_mode: str,
        metrics: Sequence[Column] = (),
        rebalance: bool = True,
        options: dict[str, Any] | None = None,
    ) -> Write:
        if rebalance and self.partition_by:
            # Adaptive query execution splits skewed partitions and coalesces small ones.
            df = df.hint("rebalance", *self.partition_by)
        if self.sort_by:
            df = df.sortWithinPartitions(*self.partition_by, *self.sort_by)
        if self.compression and self.format == "parquet":
            options = {"compression": self.compression, **(options or {})}
        # Observe after the last shuffle, where Spark counts a retried task only once.
        observation = Observation()
        df = df.observe(observation, F.count("*").alias("_rows"), *metrics)
        self._conform(df).write.save(
            self.path,
            self.format,
            mode,
            list(self.partition_by) or None,
            partitionOverwriteMode=partition_mode,
            **(options or {}),
        )
        observed_metrics = dict(observation.get)
        return Write(observed_metrics.pop("_rows"), observed_metrics)

    def _write_empty(self, template_df: DataFrame, path: str) -> None:
        template_df.limit(0).write.save(path, self.format, "overwrite")

    def _conform(self, df: DataFrame) -> DataFrame:
        if self.schema is None:
            return df
        actual_types = {field.name: field.dataType for field in df.schema}
        mismatched_fields = [
            f.simpleString()
            for f in self.schema
            if actual_types.get(f.name) != f.dataType
        ]
        if mismatched_fields:
            raise TableError(
                f"{self.name} needs the columns {', '.join(mismatched_fields)}"
            )
        return df.selectExpr(*map(quoted, self.schema.names))

    def _record(
        self, result: Write, operation: str, run_time: datetime | None
    ) -> Write:
        if self.history is not None:
            self.history.record(
                self.name, run_time or utc_now(), operation, result.rows
            )
        return result
