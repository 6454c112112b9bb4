"""Incrementally ingest new CSV files and refresh the downstream layers."""

import logging
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.plans.lake import Lake
from tillhouse.plans.refresh import rebuild_stale_layers
from tillhouse.sources.file_set import FileSet
from tillhouse.sources.landing import (
    SourceFiles,
    LoadOptions,
    validate_source_files,
    list_source_files,
    with_lineage,
)
from tillhouse.sources.loaded_files import CHANGED, NEW, LoadedFiles
from tillhouse.storage.filesystem import Folder, build_files_glob, join_path
from tillhouse.storage.table import Table
from tillhouse.streaming.batches import (
    observe_row_count,
    create_file_stream_reader,
    get_last_committed_batch_id,
    run_available_now,
)

log = logging.getLogger(__name__)

# Process a backlog in chunks of this many files to limit the length of the glob pattern.
_MAX_FILES_PER_STREAM_RUN = 2_000


@dataclass(frozen=True)
class ArrivalReport:
    """A run's loaded row count, skipped files, and files modified since they were ingested."""

    rows: int
    skipped: dict[str, str]
    rewritten: list[str]


def ingest_new_files(
    landing_path: str,
    bronze: Table,
    state_path: str,
    run_time: datetime,
    max_files_per_batch: int | None = None,
    options: LoadOptions = LoadOptions(),
) -> ArrivalReport:
    """Append each valid file in ``landing_path`` to ``bronze`` exactly once, with lineage columns.

    Files are identified by name and never reread once ingested. Modified files are only reported;
    use ``reload_changed_files`` to replace their rows. Files that are empty or have an invalid
    header are skipped until they are fixed. Readers of ``bronze`` see only data committed by this
    stream, so no other job may write to it.
    """
    spark = bronze.spark
    loaded_files = LoadedFiles(spark, join_path(state_path, "files"))
    files_df = loaded_files.compare(list_source_files(spark, landing_path))
    source_files = validate_source_files(
        spark, landing_path, options, files_df.filter(F.col("state") == NEW)
    )
    changed_files = sorted(
        file.file_name for file in files_df.filter(F.col("state") == CHANGED).collect()
    )
    for name in changed_files:
        log.warning("%s has changed since it was loaded, and is not loaded again", name)

    row_count = _stream_files(
        source_files, bronze, state_path, run_time, max_files_per_batch
    )
    if row_count and bronze.history:
        bronze.history.record(bronze.name, run_time, "APPEND", row_count)
    if source_files.names:
        loaded_files.record(source_files.loadable)
    log.info("Appended %d rows to %s", row_count, bronze.path)
    return ArrivalReport(row_count, source_files.skipped, changed_files)


def ingest_and_refresh(
    landing_path: str,
    lake: Lake,
    run_time: datetime,
    options: LoadOptions = LoadOptions(),
) -> ArrivalReport:
    """Ingest new files, then rebuild silver and the marts from all ingested data.

    Rows are deduplicated across files, keeping the earliest lineage. A table's rebuild is skipped
    only if it was fully built from the stream's last committed batch and is still intact.
    """
    bronze = lake.arrivals
    state_path = lake.stream_state(lake.arrivals)
    report = ingest_new_files(
        landing_path, bronze, state_path, run_time, options=options
    )
    version = f"batch {get_last_committed_batch_id(lake.spark, state_path)}"
    rebuild_stale_layers(lake, bronze, version, run_time, across_files=True)
    return report


def _stream_files(
    source_files: SourceFiles,
    bronze: Table,
    state_path: str,
    run_time: datetime,
    batch_size: int | None,
) -> int:
    """Stream the files into ``bronze`` and return the number of rows written.

    The checkpoint tracks processed files, so a file that is submitted twice is loaded only once.
    """
    row_count = 0
    read_stream = partial(_read_files_as_stream, batch_size)
    for start in range(0, len(source_files.names), _MAX_FILES_PER_STREAM_RUN):
        names = source_files.names[start : start + _MAX_FILES_PER_STREAM_RUN]
        file_set = FileSet.of(
            source_files.folder, names, join_path(state_path, "aliases")
        )
        stream_df = observe_row_count(
            with_lineage(
                source_files.options.typed_lines(file_set, read_stream), run_time
            )
        )
        writer = stream_df.writeStream.format(bronze.format).partitionBy(
            *bronze.partition_by
        )
        row_count += run_available_now(writer.option("path", bronze.path), state_path)
    return row_count


def _read_files_as_stream(
    batch_size: int | None,
    folder: Folder,
    names: list[str],
    file_format: str,
    schema: StructType,
    options: dict,
) -> DataFrame:
    reader = create_file_stream_reader(folder.spark, schema, batch_size)
    return reader.load(build_files_glob(folder.uri, names), file_format, **options)
