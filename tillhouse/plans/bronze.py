"""Bronze ingestion jobs. Loading or copying the landing directory requires no shuffle."""

import logging
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.cleaning import conform_bronze, map_columns
from tillhouse.plans.lake import BRONZE_VIEW
from tillhouse.quality.profile import null_count_expressions
from tillhouse.schema import (
    BUSINESS_COLUMNS,
    COPY_MAPPING,
    LANDING_SCHEMA,
    ColumnMapping,
)
from tillhouse.sources.files import LISTING_SCHEMA
from tillhouse.sources.landing import (
    SourceFiles,
    LoadOptions,
    NoSourceError,
    validate_source_files,
)
from tillhouse.storage.table import Table, Write

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class BronzeReport:
    """Result of a bronze load: row count, null counts by column and skipped files with reasons."""

    rows: int
    nulls: dict[str, int]
    skipped: dict[str, str]


@dataclass(frozen=True)
class CopyReport:
    """Result of a direct copy: row count, source file count and skipped files with reasons."""

    rows_copied: int
    files_copied: int
    skipped: dict[str, str]


def validate_deliveries(
    landing_dir: str,
    target: Table,
    options: LoadOptions,
    required: Collection[str] = (),
) -> SourceFiles:
    """Validate and return the source files that will overwrite ``target``.

    Raises ``NoSourceError`` if a ``required`` file is not loadable, or if the table exists and
    there are no loadable files.
    """
    source_files = validate_source_files(target.spark, landing_dir, options)
    if missing_files := sorted(set(required) - set(source_files.names)):
        reasons = {
            name: source_files.skipped.get(name, "missing") for name in missing_files
        }
        raise NoSourceError(
            f"Required files in {landing_dir} are not loadable: {reasons}"
        )
    if not source_files.names and target.exists():
        raise NoSourceError(
            f"No loadable file in {landing_dir}; skipped: {source_files.skipped}"
        )
    return source_files


def build_bronze(
    landing_dir: str,
    bronze: Table,
    run_time: datetime,
    options: LoadOptions = LoadOptions(),
) -> BronzeReport:
    """Overwrite ``bronze`` with the raw rows from the landing directory, plus lineage columns.

    The table is read back, verified and registered as a temp view. If no file is loadable, an
    existing table is left unchanged and ``NoSourceError`` is raised.
    """
    source_files = validate_deliveries(landing_dir, bronze, options)
    null_counts = [
        F.expr(expr) for expr in null_count_expressions(LANDING_SCHEMA.names)
    ]
    raw_df = source_files.read_with_lineage(run_time)
    result = bronze.overwrite(raw_df, run_time, metrics=null_counts, rebalance=False)
    bronze.verify(result).createOrReplaceTempView(BRONZE_VIEW)
    report = BronzeReport(result.rows, result.metrics, source_files.skipped)
    log.info("Built %s: %s", bronze.path, report)
    return report


def import_bronze(
    df: DataFrame, bronze: Table, run_time: datetime | None = None
) -> Write:
    """Overwrite ``bronze`` with externally ingested rows that already have lineage columns."""
    header_names = dict(zip(BUSINESS_COLUMNS, LANDING_SCHEMA.names))
    return bronze.overwrite(
        conform_bronze(df).withColumnsRenamed(header_names), run_time
    )


def copy_csv_to_parquet(
    landing_dir: str,
    target: Table,
    mapping: Sequence[ColumnMapping] = COPY_MAPPING,
    run_time: datetime | None = None,
    options: LoadOptions = LoadOptions(),
    required: Collection[str] = (),
) -> CopyReport:
    """Overwrite ``target`` with the landing directory's rows, applying the column ``mapping``.

    Source files are first checked by ``validate_deliveries``. No lineage columns are added;
    ``copy_sources_table`` holds each file's name, size and modification time instead.
    """
    source_files = validate_deliveries(landing_dir, target, options, required)
    mapped_df = map_columns(source_files.read(), mapping)
    result = target.overwrite(
        mapped_df, run_time, operation="COPY", compression="snappy"
    )
    copy_sources_table(target).overwrite(source_files.loadable.coalesce(1))
    report = CopyReport(result.rows, len(source_files.names), source_files.skipped)
    log.info(
        "Copied %d rows from %d files to %s",
        result.rows,
        report.files_copied,
        target.path,
    )
    return report


def copy_sources_table(target: Table) -> Table:
    """Return the companion table that lists the source files of a direct copy."""
    return target.companion("_sources/files", LISTING_SCHEMA)
