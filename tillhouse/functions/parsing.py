"""Strict parsing of CSV fields into the declared types.

Spark's built-in casts are lenient: they read ``5d`` as 5.0 and ``2024`` as a timestamp. Loading,
quarantining and type inference all use these rules, so they treat every field consistently.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from tillhouse.functions.clock import timestamp_ntz_literal
from tillhouse.schema import BIGINT, DOUBLE, INT, TIMESTAMP_NTZ

_INTEGER_PATTERN = r"[+-]?\d+"
_PATTERNS_BY_TYPE = {
    INT: _INTEGER_PATTERN,
    BIGINT: _INTEGER_PATTERN,
    DOUBLE: r"[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?",
    TIMESTAMP_NTZ: r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d",
}


def matches_type_pattern(text: Column, data_type: DataType) -> Column:
    """Check whether ``text`` matches the regex for ``data_type``; it may still be out of range."""
    return text.rlike(rf"\A{_PATTERNS_BY_TYPE[data_type]}\z")


def parse_field(
    text: Column, data_type: DataType, time_formats: Sequence[str] = ()
) -> Column:
    """Parse ``text`` as ``data_type``, returning null if it is invalid.

    For timestamps, the Spark datetime patterns in ``time_formats`` are tried as fallbacks.
    """
    value = text.try_cast(data_type)
    if data_type in _PATTERNS_BY_TYPE:
        value = F.when(matches_type_pattern(text, data_type), value)
    if data_type == TIMESTAMP_NTZ and time_formats:
        value = F.coalesce(
            value, *(_parse_time(text, pattern) for pattern in time_formats)
        )
    return value


def _parse_time(text: Column, pattern: str) -> Column:
    """Parse a timestamp as UTC to avoid daylight saving time gaps in the session time zone."""
    instant = F.try_to_timestamp(F.concat(text, F.lit(" Z")), F.lit(f"{pattern} X"))
    return F.timestamp_add(
        "MICROSECOND", F.unix_micros(instant), timestamp_ntz_literal(date(1970, 1, 1))
    )
