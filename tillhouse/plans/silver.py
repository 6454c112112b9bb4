"""Silver layer jobs: full build, incremental merge, monthly backfill and compaction."""

import logging
from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.clock import timestamp_ntz_literal
from tillhouse.operators.cleaning import (
    conform_bronze,
    silver_lines,
    add_layer_timestamp,
)
from tillhouse.operators.joins import join_null_safe
from tillhouse.plans import upkeep_records as records
from tillhouse.plans.lake import SILVER_VIEW
from tillhouse.quality.layers import (
    FUNNEL_COUNTS,
    silver_lines_with_counts,
    month_summary,
)
from tillhouse.schema import BUSINESS_COLUMNS, MONTH_COLUMNS
from tillhouse.sources.landing import LoadOptions, validate_source_files
from tillhouse.storage.compaction import (
    ROWS_PER_FILE,
    compact_table,
    count_files_per_partition,
)
from tillhouse.storage.merge import find_missing_rows
from tillhouse.storage.table import Table, Write
from tillhouse.storage.workspace import materialize, release

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class SilverReport:
    """Row counts for a bronze-to-silver build. Anonymous rows are a subset of the valid rows."""

    bronze_rows: int
    invalid_rows: int
    anonymous_rows: int
    duplicates_removed: int
    silver_rows: int


def write_silver(
    bronze: DataFrame, silver: Table, run_time: datetime, across_files: bool = False
) -> Write:
    """Clean bronze rows in either schema and overwrite ``silver``, writing few files per month."""
    lines = add_layer_timestamp(
        silver_lines_with_counts(bronze, across_files, by_day=True), "silver", run_time
    )
    count_metrics = [F.expr(expression) for expression in FUNNEL_COUNTS]
    return silver.overwrite(lines, run_time, metrics=count_metrics, rebalance=False)


def build_silver(
    bronze: DataFrame, silver: Table, run_time: datetime, across_files: bool = False
) -> SilverReport:
    """Write and verify silver, register its view, and report metrics collected during the write.

    With ``across_files``, lines are also deduplicated across source files.
    """
    result = write_silver(bronze, silver, run_time, across_files)
    silver.verify(result).createOrReplaceTempView(SILVER_VIEW)
    bronze_rows = bronze.count()
    valid_rows = result.metrics["valid_rows"]
    report = SilverReport(
        bronze_rows=bronze_rows,
        invalid_rows=bronze_rows - valid_rows,
        anonymous_rows=result.metrics["anonymous_rows"],
        duplicates_removed=valid_rows - result.rows,
        silver_rows=result.rows,
    )
    log.info("Built %s: %s", silver.path, report)
    return report


def merge_into_silver(bronze: DataFrame, silver: Table, run_time: datetime) -> Write:
    """Clean and deduplicate new bronze rows, and insert those not already in ``silver``.

    Lines that a correction has replaced or deleted are not reinserted.
    """
    lines = add_layer_timestamp(
        silver_lines(bronze, across_files=True, by_day=True), "silver", run_time
    )
    new_lines = materialize(
        records.exclude_corrected(
            find_missing_rows(silver, lines, BUSINESS_COLUMNS), silver
        )
    )
    records.record_affected_days(new_lines, silver)
    result = silver.append(new_lines, run_time, operation="MERGE")
    release(new_lines)
    return result


def merge_landing_into_silver(
    landing: str,
    silver: Table,
    run_time: datetime,
    options: LoadOptions = LoadOptions(),
) -> DataFrame:
    """Merge the landing files into ``silver`` and return a before/after summary per month."""
    source_files = validate_source_files(silver.spark, landing, options)
    counts_before = materialize(silver.read().groupBy(*MONTH_COLUMNS).count())
    merge_into_silver(source_files.read_with_lineage(run_time), silver, run_time)
    return join_null_safe(
        month_summary(silver.read()), counts_before, MONTH_COLUMNS, "left"
    ).selectExpr(
        *MONTH_COLUMNS,
        "nvl(count, 0) AS rows_before",
        "row_count - nvl(count, 0) AS rows_inserted",
        "row_count AS rows_after",
        "revenue AS revenue_after",
    )


def replace_silver_month(
    export: DataFrame, silver: Table, year: int, month: int, run_time: datetime
) -> Write:
    """Overwrite one month partition of ``silver`` with that month's lines from a bronze ``export``.

    Other partitions are not rewritten. If the export has no lines for the month, the partition is
    emptied. Previously applied corrections are preserved.
    """
    start = date(year, month, 1)
    end = (start + timedelta(days=31)).replace(day=1)
    sold_at = F.col("invoicedate")
    month_rows = conform_bronze(export).filter(
        (sold_at >= timestamp_ntz_literal(start))
        & (sold_at < timestamp_ntz_literal(end))
    )
    lines = add_layer_timestamp(silver_lines(month_rows), "silver", run_time)
    partition = "/".join(
        f"{key}={value}" for key, value in zip(MONTH_COLUMNS, (year, month))
    )
    if records.applied_changes(silver).exists():
        silver = records.with_change_ids(silver)
        corrected = silver.read_partitions([partition]).filter("change_id IS NOT NULL")
        lines = corrected.unionByName(
            records.exclude_corrected(lines, silver), allowMissingColumns=True
        )
    month_dates = F.explode(F.sequence(F.lit(start), F.lit(end - timedelta(days=1))))
    records.record_affected_days(
        silver.spark.range(1).select(month_dates.alias("invoicedate")), silver
    )
    return silver.replace_partitions(lines, [partition], run_time)


def compact_silver(
    source: Table, target: Table, rows_per_file: int = ROWS_PER_FILE
) -> DataFrame:
    """Compact ``source`` into ``target``, and return row count, revenue and file counts per month.

    Applied corrections and pending days are copied too, so ``target`` can replace ``source``.
    """
    if records.applied_changes(source).exists():
        source, target = map(records.with_change_ids, (source, target))
    compact_table(source, target, rows_per_file)
    records.copy_maintenance_records(source, target)
    report = month_summary(target.read())
    for column_name, table in (("files_before", source), ("files_after", target)):
        file_counts = count_files_per_partition(table).withColumnRenamed(
            "files", column_name
        )
        report = join_null_safe(report, file_counts, MONTH_COLUMNS)
    return report
