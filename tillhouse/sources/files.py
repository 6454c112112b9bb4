"""List the files in a storage folder and check that the expected source files have arrived."""

import fnmatch
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.schema import BIGINT, TEXT, TIMESTAMP_NTZ, build_schema
from tillhouse.storage.file_tasks import flat_map_rows
from tillhouse.storage.filesystem import Folder
from tillhouse.storage.workspace import create_local_dataframe, materialize

BYTES_PER_MB = 1024 * 1024
LISTING_SCHEMA = build_schema(
    {"file_name": TEXT, "size_bytes": BIGINT, "modified_at": TIMESTAMP_NTZ}
)

# Matches the checksum sidecar files that Hadoop writes on a local file system.
_CHECKSUM_FILE = r"(\A|/)\.[^/]*\.crc\z"


def list_files(
    folder: Folder, recursive: bool = False, in_tasks: bool = True
) -> DataFrame:
    """Return a snapshot of the name, size and UTC modification time of each file in ``folder``.

    Folders at each depth are listed in parallel Spark tasks. Spark's ``binaryFile`` source would
    omit empty files, which are important to detect, and names that start with ``_`` or ``.``.
    """
    spark, listings = folder.spark, []
    pending_folders = create_local_dataframe(
        spark, [("",)], build_schema({"file_name": TEXT})
    )

    def list_entries(source, subfolder: str):
        return source.entries(subfolder)

    while True:
        entries = flat_map_rows(
            pending_folders, [folder], list_entries, LISTING_SCHEMA, in_tasks
        )
        entries = materialize(entries) if in_tasks else entries
        listings.append(entries.filter("size_bytes IS NOT NULL"))
        pending_folders = entries.filter("size_bytes IS NULL").select("file_name")
        if not recursive or pending_folders.isEmpty():
            return reduce(DataFrame.union, listings).filter(
                ~F.col("file_name").rlike(_CHECKSUM_FILE)
            )
        pending_folders = pending_folders.repartition(
            spark.sparkContext.defaultParallelism
        )


def file_inventory(spark: SparkSession, path: str, pattern: str = "*") -> DataFrame:
    """List the files under ``path`` whose relative name matches the glob ``pattern``.

    Rows are sorted by name. No file is opened, and a missing folder gives an empty result.
    """
    folder = Folder(spark, path)
    files = (
        list_files(folder, True)
        if folder.exists()
        else create_local_dataframe(spark, [], LISTING_SCHEMA)
    )
    size_mb = (F.col("size_bytes") / BYTES_PER_MB).alias("size_mb")
    return (
        files.filter(F.col("file_name").rlike(rf"\A{fnmatch.translate(pattern)}"))
        .select("file_name", "size_bytes", size_mb, "modified_at")
        .orderBy("file_name")
    )


def validate_sources(
    inventory: DataFrame, expected: DataFrame, min_bytes: int = 1
) -> DataFrame:
    """Report whether each expected ``file_name`` exists and is large enough to load.

    The threshold is the largest ``min_bytes`` listed for the file, with the argument as a floor.
    A missing file has size 0.
    """
    threshold = F.greatest(F.max("min_bytes"), F.lit(min_bytes)).alias("min_bytes")
    size = F.coalesce("size_bytes", F.lit(0))
    return (
        expected.groupBy("file_name")
        .agg(threshold)
        .join(inventory, "file_name", "left")
        .select(
            "file_name",
            "min_bytes",
            size.alias("size_bytes"),
            (size >= F.col("min_bytes")).alias("is_ready"),
        )
    )
