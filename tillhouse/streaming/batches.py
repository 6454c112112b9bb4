"""Utilities for processing file streams in micro-batches and merging each batch exactly once."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter
from pyspark.sql.types import StructType

from tillhouse.storage.filesystem import Folder, escape_glob, join_path
from tillhouse.storage.journal import Journal
from tillhouse.storage.table import Table
from tillhouse.storage.workspace import materialize, temporary_scratch

NUM_BUCKETS = 16
# Every N batches, compact the partitions that have more than N / 2 files.
COMPACTION_INTERVAL_BATCHES = 16
# Poll query progress regularly, because Spark only retains it for the last 100 batches.
_PROGRESS_INTERVAL_SECONDS = 5


def create_file_stream_reader(
    spark: SparkSession, schema: StructType, max_files_per_batch: int | None = None
) -> DataStreamReader:
    """Create a stream reader that reads each new file once, regardless of modification time."""
    # By default, Spark ignores files that are more than a week older than the newest file.
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    return reader


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    max_files_per_batch: int | None = None,
) -> DataFrame:
    """Read the Parquet files arriving in the directory ``path`` as a streaming DataFrame."""
    return create_file_stream_reader(spark, schema, max_files_per_batch).parquet(
        escape_glob(path)
    )


def observe_row_count(stream_df: DataFrame) -> DataFrame:
    """Attach the row count metric that ``run_available_now`` reports."""
    return stream_df.observe("counted", F.count("*"))


def run_available_now(writer: DataStreamWriter, state_path: str) -> int:
    """Process all available data, resuming from the checkpoint under ``state_path``.

    Return the total row count recorded by ``observe_row_count``.
    """
    writer = writer.option("checkpointLocation", join_path(state_path, "progress"))
    query = writer.trigger(availableNow=True).start()
    row_counts_by_batch, finished = {}, False
    try:
        while not finished:
            finished = query.awaitTermination(_PROGRESS_INTERVAL_SECONDS)
            for progress in query.recentProgress:
                if metrics := progress.observedMetrics.get("counted"):
                    row_counts_by_batch[progress.batchId] = metrics[0]
    finally:
        query.stop()
    return sum(row_counts_by_batch.values())


def get_last_committed_batch_id(spark: SparkSession, state_path: str) -> int | None:
    """Return the last batch ID committed to the checkpoint under ``state_path``, if any."""
    commits_dir = Folder(spark, join_path(state_path, "progress", "commits"))
    file_names = (
        [name for name, _, _ in commits_dir.entries()] if commits_dir.exists() else []
    )
    return max(map(int, filter(str.isdigit, file_names)), default=None)


def process_available_batches(
    stream_df: DataFrame, state_path: str, handler: Callable[[DataFrame, int], None]
) -> None:
    """Call ``handler`` on each available micro-batch, then clean up its scratch tables.

    After a failure, the last batch is replayed with the same rows and batch ID.
    """

    def process_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with temporary_scratch(batch_df.sparkSession):
            handler(batch_df, batch_id)

    run_available_now(
        stream_df.writeStream.foreachBatch(process_with_cleanup), state_path
    )


def compact_if_due(
    table: Table, batch_id: int, compact: Callable[[DataFrame], DataFrame]
) -> None:
    """Periodically apply ``compact`` to earlier batches' rows in partitions with many files."""
    if batch_id and batch_id % COMPACTION_INTERVAL_BATCHES == 0:
        fragmented_partitions = [
            name
            for name, n in table.file_counts().items()
            if 2 * n > COMPACTION_INTERVAL_BATCHES
        ]
        earlier_df = table.read_partitions(fragmented_partitions).filter(
            F.col("_batch") < batch_id
        )
        table.replace_partitions(compact(earlier_df), operation="COMPACT")


def get_bucket_column(
    spark: SparkSession, keys: Sequence[str], buckets: int, state_path: str
) -> Column:
    """Return a hash bucket expression for partitioning a table whose keys include no date.

    Changing ``buckets`` would split a key's rows across partitions, so the initial bucket count
    is stored under ``state_path`` and a different count raises ``ValueError``.
    """
    layout_journal = Journal(spark, join_path(state_path, "layout"))
    if not layout_journal.latest():
        layout_journal.append(buckets=buckets)
    if (stored_buckets := layout_journal.latest()["buckets"]) != buckets:
        raise ValueError(f"The table has {stored_buckets} buckets, not {buckets}")
    return F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("int")


def merge_batch(
    table: Table,
    changes_df: DataFrame,
    combine: Callable[[DataFrame], DataFrame],
    batch_id: int,
    state_path: str,
) -> None:
    """Idempotently merge a batch's changes into the affected partitions of ``table``.

    ``combine`` reduces existing rows and changes to one row per key. It may sum them, so a batch
    must not be applied twice. The result is staged under ``state_path`` first, and a replayed
    batch is published from the staged copy.
    """
    if batch_id == 0:
        table.overwrite(changes_df, operation="MERGE")
        return
    staging_dir = Folder(table.spark, join_path(state_path, "pending"))
    marker_file = f"_batch-{batch_id}"
    staging_table = Table(
        table.spark, "pending", staging_dir.uri, table.schema, in_place=True
    )
    if not staging_dir.exists(marker_file):
        changes_df = materialize(changes_df)
        existing_df = table.read_partitions(table.partition_sizes(changes_df))
        staging_table.overwrite(combine(existing_df.unionByName(changes_df)))
        staging_dir.create(marker_file, "")
    table.replace_partitions(staging_table.read(), operation="MERGE")
