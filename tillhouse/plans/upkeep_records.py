"""Maintenance metadata shared by the jobs that modify silver in place.

It is stored in the silver table directory, so a rebuild discards it along with the changes.
"""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.schema import (
    BIGINT,
    DATE,
    SILVER_SCHEMA,
    TEXT,
    TIMESTAMP_NTZ,
    build_schema,
    with_column,
)
from tillhouse.storage.table import Table

LINE_KEY = ["invoice", "stockcode"]
PRECEDENCE = {"changed_at": TIMESTAMP_NTZ, "change_id": BIGINT}
CORRECTED_SCHEMA = with_column(SILVER_SCHEMA, "change_id", BIGINT)


def with_change_ids(silver: Table) -> Table:
    """Return the silver table with a ``change_id`` column, which is null for uncorrected rows."""
    return replace(silver, schema=CORRECTED_SCHEMA)


def applied_changes(silver: Table) -> Table:
    """Return the table of corrections applied so far."""
    schema = build_schema(dict.fromkeys(LINE_KEY, TEXT) | PRECEDENCE)
    return silver.companion("_corrections/applied", schema)


def exclude_corrected(lines: DataFrame, silver: Table) -> DataFrame:
    """Filter out the ``lines`` that an applied correction has replaced or deleted."""
    applied = applied_changes(silver)
    return (
        lines.join(applied.read(), LINE_KEY, "left_anti") if applied.exists() else lines
    )


def touched_days(silver: Table) -> Table:
    """Return the table of dates with lines inserted or deleted since the last mart update."""
    return silver.companion("_upkeep/days", build_schema({"date": DATE}))


def record_affected_days(lines: DataFrame, silver: Table) -> None:
    """Record the sale dates of ``lines``. Call before the write, so a crash cannot lose them."""
    touched_days(silver).append(
        lines.select(F.to_date("invoicedate").alias("date")).distinct()
    )


def copy_maintenance_records(source: Table, target: Table) -> None:
    """Copy the applied corrections and affected days from ``source`` to ``target``."""
    for get_table in (applied_changes, touched_days):
        if get_table(source).exists():
            get_table(target).overwrite(get_table(source).read().distinct())
