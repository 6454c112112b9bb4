"""Incremental reload of source files that are re-uploaded under the same name."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import prefilter_by_keys
from tillhouse.plans.lake import Lake
from tillhouse.plans.refresh import rebuild_stale_layers
from tillhouse.sources.landing import (
    SourceFiles,
    LoadOptions,
    validate_source_files,
    list_source_files,
)
from tillhouse.sources.loaded_files import CHANGED, NEW, UNCHANGED, LoadedFiles
from tillhouse.storage.filesystem import join_path
from tillhouse.storage.table import Table

_ACTIONS = {NEW: "loaded", CHANGED: "replaced", UNCHANGED: "unchanged"}


@dataclass(frozen=True)
class ReloadReport:
    """``file_name`` and ``action`` for each loadable file, and the reason for each skipped file."""

    actions: DataFrame
    skipped: dict[str, str]


def reload_changed_files(
    landing: str, lake: Lake, run_time: datetime, options: LoadOptions = LoadOptions()
) -> ReloadReport:
    """Load new files, replace the rows of changed files, and rebuild stale downstream layers.

    Changes are detected by file size and modification time. Unchanged files are not read and keep
    their lineage. A file's existing rows are retained if it is deleted, or if the new upload is
    empty or has an invalid header. An interrupted run is completed by the next run.
    """
    spark, bronze = lake.spark, lake.bronze
    loaded_files = LoadedFiles(spark, join_path(bronze.path, "_sources", "files"))
    files = loaded_files.compare(list_source_files(spark, landing))
    is_unchanged = F.col("state") == UNCHANGED
    source_files = validate_source_files(
        spark, landing, options, files.filter(~is_unchanged)
    )
    if source_files.names:
        _replace_file_rows(bronze, source_files, run_time)
        loaded_files.record(source_files.loadable)
    rebuild_stale_layers(
        lake, bronze, f"version {lake.history.version(bronze.name)}", run_time
    )

    ingested = files.join(source_files.loadable, "file_name", "left_semi")
    states = (
        files.filter(is_unchanged)
        .unionByName(ingested)
        .selectExpr("file_name", "state AS action")
    )
    return ReloadReport(
        states.replace(_ACTIONS, subset=["action"]), source_files.skipped
    )


def _replace_file_rows(
    bronze: Table, source_files: SourceFiles, run_time: datetime
) -> None:
    """Replace the files' rows, rewriting only their old partitions and the run date's partition."""
    new_rows = source_files.read_with_lineage(run_time)
    join_keys = ["_source_file"]
    file_names = source_files.loadable.select("file_name").toDF(*join_keys)
    candidates = prefilter_by_keys(
        bronze.read(), file_names, join_keys, len(source_files.names)
    )
    if not (
        stale_partitions := bronze.partition_sizes(
            candidates.join(file_names, join_keys, "left_semi")
        )
    ):
        bronze.append(new_rows, run_time)
        return
    partitions = {*stale_partitions, f"_ingestion_date={run_time.date()}"}
    retained_rows = bronze.read_partitions(partitions).join(
        file_names, join_keys, "left_anti"
    )
    bronze.replace_partitions(
        retained_rows.unionByName(new_rows), stale_partitions, run_time
    )
