"""Bronze ingestion with a quarantine, which can be replayed once a source's new format is known."""

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.clock import timestamp_ntz_literal
from tillhouse.plans.bronze import validate_deliveries
from tillhouse.plans.lake import Lake
from tillhouse.quality.quarantine import (
    SCREENED_SCHEMA,
    read_raw_lines,
    select_malformed,
    parse_and_validate_lines,
)
from tillhouse.schema import BRONZE_SCHEMA, LANDING_SCHEMA, TEXT, build_schema
from tillhouse.sources.landing import (
    LoadOptions,
    validate_source_files,
    list_source_files,
    with_lineage,
)
from tillhouse.storage.filesystem import join_path
from tillhouse.storage.journal import Journal
from tillhouse.storage.table import Table
from tillhouse.storage.workspace import materialize, release

log = logging.getLogger(__name__)

SKIPPED_SCHEMA = build_schema({"file_name": TEXT, "problem": TEXT})


@dataclass(frozen=True)
class QuarantineReport:
    """Counts of lines written to bronze and currently quarantined, plus the skipped files."""

    accepted_lines: int
    malformed_lines: int
    skipped: dict[str, str]


def skipped_files(lake: Lake) -> Table:
    """Return the quarantine table of skipped files and the reason each was rejected."""
    return lake.table("skipped_files", "quarantine/files", SKIPPED_SCHEMA)


def load_with_quarantine(
    landing: str, lake: Lake, run_time: datetime, options: LoadOptions = LoadOptions()
) -> QuarantineReport:
    """Overwrite bronze with well-formed lines, and quarantine malformed lines and invalid files."""
    source_files = validate_deliveries(landing, lake.bronze, options)
    lines = materialize(parse_and_validate_lines(read_raw_lines(source_files), options))
    result = lake.bronze.overwrite(
        _to_bronze_rows(lines, run_time), run_time, rebalance=False
    )
    report = _set_aside(
        lake, lines, _select_skipped_files(source_files.checked), result.rows, run_time
    )
    release(lines)
    return report


def replay_quarantine(
    landing: str, lake: Lake, run_time: datetime, options: LoadOptions
) -> QuarantineReport:
    """Revalidate the quarantine with more permissive ``options`` and append valid lines to bronze.

    Only previously skipped files are read from the landing directory. Results are staged before any
    target table changes, so the next replay completes an interrupted one without duplicating lines,
    provided that no other load had the same ``run_time``.
    """
    bronze = lake.bronze.required()
    staged_lines = bronze.companion("_replay/lines", SCREENED_SCHEMA)
    staged_files = bronze.companion("_replay/files", SKIPPED_SCHEMA)
    journal = Journal(lake.spark, join_path(bronze.path, "_replay", "log"))

    def commit_replay(replay_time: datetime, resumed: bool) -> QuarantineReport:
        recovered = _to_bronze_rows(staged_lines.read(), replay_time)
        if resumed:
            already_loaded = bronze.read().filter(
                F.col("_ingestion_timestamp") == timestamp_ntz_literal(replay_time)
            )
            recovered = recovered.exceptAll(already_loaded)
        accepted_count = bronze.append(recovered, replay_time, operation="REPLAY").rows
        report = _set_aside(
            lake, staged_lines.read(), staged_files.read(), accepted_count, replay_time
        )
        journal.append(finished=replay_time)
        return report

    if interrupted_run_time := journal.latest().get("begun"):
        commit_replay(datetime.fromisoformat(interrupted_run_time), resumed=True)

    skipped = skipped_files(lake).read()
    available_files = list_source_files(lake.spark, landing).join(
        skipped, "file_name", "left_semi"
    )
    source_files = validate_source_files(lake.spark, landing, options, available_files)
    pending_lines = (
        lake.malformed_lines.read()
        .drop("reason")
        .unionByName(read_raw_lines(source_files))
    )
    staged_lines.overwrite(parse_and_validate_lines(pending_lines, options))
    missing_files = skipped.join(source_files.checked, "file_name", "left_anti")
    staged_files.overwrite(
        missing_files.unionByName(_select_skipped_files(source_files.checked))
    )
    journal.append(begun=run_time)
    return commit_replay(run_time, resumed=False)


def _to_bronze_rows(parsed_lines: DataFrame, run_time: datetime) -> DataFrame:
    source_file = F.col("file_name").alias("_source_file")
    accepted = parsed_lines.filter("reason IS NULL").select(
        *LANDING_SCHEMA.names, source_file
    )
    return with_lineage(accepted, run_time).select(*BRONZE_SCHEMA.names)


def _select_skipped_files(checked_files: DataFrame) -> DataFrame:
    return checked_files.select(*SKIPPED_SCHEMA.names).dropna()


def _set_aside(
    lake: Lake,
    parsed_lines: DataFrame,
    skipped: DataFrame,
    accepted_count: int,
    run_time: datetime,
) -> QuarantineReport:
    result = lake.malformed_lines.overwrite(select_malformed(parsed_lines), run_time)
    skipped_files(lake).overwrite(skipped.coalesce(1), run_time)
    report = QuarantineReport(accepted_count, result.rows, dict(skipped.collect()))
    log.info("Screened into %s: %s", lake.bronze.path, report)
    return report
