"""Document table readers and Spark helpers shared by the LLM operators."""

import math
import os
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.storage.filesystem import Folder, escape_glob, join_path
from tillhouse.storage.workspace import materialize, release

WHITESPACE = " \t\n\x0b\x0c\r"
# This many eight-byte keys make a broadcast table of about 50 MB.
MAX_BROADCAST_KEYS = 1_000_000

_ONE_ROW_GROUP_BYTES = 128 << 20
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Rows can be several megabytes, so use small row groups to limit reader memory.
_SCRATCH_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "1",
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``folder``."""
    return spark.read.parquet(escape_glob(join_path(folder, f"{name}.parquet")))


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``documents``, repartitioning a single small file to avoid running in one task."""
    docs = read_table(spark, folder, "documents")
    if len(docs.inputFiles()) == 1:
        size_bytes = Folder(spark, join_path(folder, "documents.parquet")).size_bytes()
        if size_bytes <= _ONE_ROW_GROUP_BYTES:
            return docs.repartition(
                min(spark.sparkContext.defaultParallelism, 1 + (size_bytes >> 19))
            )
    return docs


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    if not (folder := folder or os.environ.get("TOKENIZER_DIR")):
        raise ValueError(f"Set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(folder, name)


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")


def texts(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` as a long and non-null ``text``, to avoid column name collisions."""
    return docs.select(F.col("doc_id").cast("long"), text_or_empty())


def with_row_id(docs: DataFrame) -> DataFrame:
    """Return ``row_id``, ``doc_id``, ``text`` and the full input row as the struct ``row``.

    ``row_id`` is unique, non-null, stable across evaluations, and ordered by ``doc_id`` (nulls
    last) and then by text. If ``doc_id`` is a valid primary key it is reused, at the cost of one
    scan of that column. Otherwise the rows are sorted and materialized with a surrogate key.
    """
    rows = docs.select(
        F.col("doc_id").cast("long"), text_or_empty(), F.struct("*").alias("row")
    )
    if rows.groupBy("doc_id").count().filter("count > 1 OR doc_id IS NULL").isEmpty():
        return rows.withColumn("row_id", F.col("doc_id"))
    # A temporary id breaks ties so the sort can spread heavily duplicated rows across tasks.
    numbered = materialize_to_scratch(
        rows.withColumn("row_id", F.monotonically_increasing_id())
    )
    row_hash = F.xxhash64(F.col("row").cast("string"))
    ordered = numbered.orderBy(F.asc_nulls_last("doc_id"), "text", row_hash, "row_id")
    return materialize_to_scratch(
        ordered.withColumn("row_id", F.monotonically_increasing_id()), spent=[numbered]
    )


def exclude_rows(rows: DataFrame, excluded: DataFrame) -> DataFrame:
    """Anti-join ``with_row_id`` output to ``excluded`` on ``row_id`` and restore the input schema."""
    excluded_ids = broadcast_if_small(materialize_to_scratch(excluded.select("row_id")))
    return rows.join(excluded_ids, "row_id", "left_anti").select("row.*")


def broadcast_if_small(keys: DataFrame) -> DataFrame:
    """Count a materialized table of keys and add a broadcast hint if it is small enough."""
    return F.broadcast(keys) if keys.count() <= MAX_BROADCAST_KEYS else keys


def materialize_to_scratch(
    df: DataFrame, spent: Iterable[DataFrame] = (), **options: str
) -> DataFrame:
    """Materialize ``df`` to a shared scratch table.

    Afterwards, delete the write's shuffle files and release the scratch tables in ``spent``.
    """
    with _shuffle_cleanup_enabled(df.sparkSession):
        table = materialize(df, **_SCRATCH_OPTIONS, **options)
    release(*spent)
    return table


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete shuffle files after each write instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_value)


def required_partitions(total_size: int | None, partition_size: int) -> int:
    """Return the number of partitions needed to hold ``total_size``, with a minimum of one."""
    return max(1, math.ceil((total_size or 0) / partition_size))
