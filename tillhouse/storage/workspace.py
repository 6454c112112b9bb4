"""Scratch storage that is shared by all executors and survives executor loss."""

import tempfile
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from weakref import WeakKeyDictionary

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.storage.filesystem import Folder, escape_glob, join_path

CHECKPOINT_SETTING = "spark.checkpoint.dir"
# Stored in the session config so it is also visible to the session's threads and streams.
_SUBFOLDER_SETTING = "tillhouse.scratch.subfolder"
_DEFAULT_SUBFOLDER = "tillhouse"
# Maps each DataFrame returned by ``materialize`` to its scratch path.
_scratch_table_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the shared folder configured in ``spark.checkpoint.dir``.

    The setting is optional only in local mode, which falls back to a temporary folder.
    """
    sc = spark.sparkContext
    if folder := spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir():
        return folder
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillhouse-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path in the shared folder."""
    subfolder = spark.conf.get(_SUBFOLDER_SETTING, _DEFAULT_SUBFOLDER)
    return join_path(
        get_shared_folder(spark), subfolder, f"{prefix}-{uuid.uuid4().hex}"
    )


@contextmanager
def temporary_scratch(spark: SparkSession) -> Iterator[None]:
    """Redirect scratch paths to a temporary folder that is deleted on exit.

    DataFrames created inside the block may read from that folder, so do not use them afterwards.
    """
    subfolder = f"{_DEFAULT_SUBFOLDER}-{uuid.uuid4().hex}"
    temp_folder = Folder(spark, join_path(get_shared_folder(spark), subfolder))
    temp_folder.file_system.mkdirs(temp_folder.hadoop_path())
    previous_subfolder = spark.conf.get(_SUBFOLDER_SETTING, _DEFAULT_SUBFOLDER)
    spark.conf.set(_SUBFOLDER_SETTING, subfolder)
    try:
        yield
    finally:
        spark.conf.set(_SUBFOLDER_SETTING, previous_subfolder)
        temp_folder.file_system.delete(temp_folder.hadoop_path(), True)


def materialize(df: DataFrame, **parquet_options: str) -> DataFrame:
    """Write ``df`` to a scratch table and read it back, so it can be reused without recomputation.

    Unlike a cache, the table survives executor loss and truncates the lineage of iterative jobs.
    Unlike a checkpoint, it supports column pruning and gives Spark accurate size statistics for
    broadcast join decisions.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, "step")
    df.write.save(path, "parquet", **parquet_options)
    materialized_df = spark.read.schema(df.schema).parquet(escape_glob(path))
    _scratch_table_paths[materialized_df] = path
    return materialized_df


def release(*dfs: DataFrame) -> None:
    """Delete the scratch tables backing ``dfs``. Call this after all reads have finished.

    Only the exact DataFrame objects returned by ``materialize`` in this process are released. Any
    other DataFrame, including one derived from them, is ignored.
    """
    for df in dfs:
        if path := _scratch_table_paths.pop(df, None):
            folder = Folder(df.sparkSession, path)
            folder.file_system.delete(folder.hadoop_path(), True)


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[tuple], schema: StructType
) -> DataFrame:
    """Create a small metadata DataFrame that has size statistics and needs no Python worker."""
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
