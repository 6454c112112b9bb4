"""Wall-clock date and timestamp helpers that are independent of the session time zone."""

from collections.abc import Collection
from datetime import date, datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.functions import ColumnOrName, quoted


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, used as the default run time."""
    return datetime.now(timezone.utc).replace(tzinfo=None)


def timestamp_ntz_literal(value: datetime | date) -> Column:
    """Build a ``timestamp_ntz`` literal. A date is interpreted as midnight."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def month_start(timestamp: ColumnOrName) -> Column:
    """Return the first day of the timestamp's month."""
    return F.trunc(F.to_date(timestamp), "month")


def hour_start(timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp to the hour.

    Avoids ``date_trunc``, which converts through the session time zone and shifts timestamps
    that fall in a daylight saving time gap.
    """
    return F.timestamp_add(
        "HOUR", F.hour(timestamp), F.to_date(timestamp).cast("timestamp_ntz")
    )


def is_on_days(timestamp_col: str, days: Collection[date | None]) -> Column:
    """Check whether ``timestamp_col`` falls on one of ``days``; ``None`` matches nulls.

    The predicate includes a range filter so that the scan can skip files outside the date range.
    """
    quoted_col = quoted(timestamp_col)
    predicates = [f"{quoted_col} IS NULL"] if None in days else []
    if non_null_days := sorted(day for day in days if day is not None):
        range_sql = f"TIMESTAMP_NTZ'{non_null_days[0]}' AND TIMESTAMP_NTZ'{non_null_days[-1]} 23:59:59.999999'"
        date_literals = ", ".join(f"DATE'{day}'" for day in non_null_days)
        predicates.append(
            f"({quoted_col} BETWEEN {range_sql} AND to_date({quoted_col}) IN ({date_literals}))"
        )
    return F.expr(" OR ".join(predicates) or "false")
