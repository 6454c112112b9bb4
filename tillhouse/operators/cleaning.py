"""Raw-to-silver transformations for invoice lines, and the base datasets used by analyses."""

from collections import Counter
from collections.abc import Iterator, Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions import column, lines, quoted
from tillhouse.functions.clock import timestamp_ntz_literal
from tillhouse.functions.money import line_amount
from tillhouse.functions.names import normalize_name
from tillhouse.operators.lots import BIN_COLUMN, pack_into_bins
from tillhouse.schema import (
    ANONYMOUS_CUSTOMER_ID,
    BUSINESS_COLUMNS,
    CANCELLATION_PREFIX,
    COPY_COLUMN_RENAMES,
    LINEAGE_COLUMNS,
    LINEAGE_TYPES,
    NO_DESCRIPTION,
    ColumnMapping,
)

# Hash each day's invoices into this many buckets so a high-volume day can span several tasks.
_BUCKETS_PER_DAY = 8


def add_lineage(rows: DataFrame, run_time: datetime, source_file: Column) -> DataFrame:
    """Add the ingestion timestamp, source file and ingestion date columns."""
    load_ts = timestamp_ntz_literal(run_time)
    return rows.withColumns(
        dict(zip(LINEAGE_COLUMNS, (load_ts, source_file, F.to_date(load_ts))))
    )


def add_layer_timestamp(rows: DataFrame, layer: str, run_time: datetime) -> DataFrame:
    """Add the run time as ``_silver_timestamp`` or ``_gold_timestamp``."""
    return rows.withColumn(f"_{layer}_timestamp", timestamp_ntz_literal(run_time))


def normalize_columns(rows: DataFrame) -> DataFrame:
    """Normalize column names, raising ``ValueError`` if any of them collide."""
    names = [normalize_name(name) for name in rows.columns]
    name_counts = Counter(names)
    colliding = [old for old, new in zip(rows.columns, names) if name_counts[new] > 1]
    if colliding:
        raise ValueError(f"Column names collide once normalised: {colliding}")
    return rows if names == rows.columns else rows.toDF(*names)


def map_columns(rows: DataFrame, mapping: Sequence[ColumnMapping]) -> DataFrame:
    """Select, rename and cast columns according to ``mapping``."""
    return rows.select(
        *(
            column(source).cast(data_type).alias(target)
            for source, target, data_type in mapping
        )
    )


def conform_bronze(bronze: DataFrame) -> DataFrame:
    """Map either bronze schema to silver column names; the direct copy gets null lineage."""
    renamed = normalize_columns(bronze).withColumnsRenamed(COPY_COLUMN_RENAMES)
    missing_cols = {
        name: F.lit(None).cast(data_type)
        for name, data_type in LINEAGE_TYPES.items()
        if name not in renamed.columns
    }
    return renamed.withColumns(missing_cols) if missing_cols else renamed


def filter_valid_lines(rows: DataFrame) -> DataFrame:
    """Keep the lines with a positive quantity and a positive, finite price."""
    return rows.filter(lines.is_valid())


def fill_customer_id(
    rows: DataFrame, anonymous_id: int = ANONYMOUS_CUSTOMER_ID
) -> DataFrame:
    """Convert ``customer_id`` to an integer, using ``anonymous_id`` for anonymous customers."""
    return rows.withColumn("customer_id", lines.normalize_customer_id(anonymous_id))


def fill_description(rows: DataFrame, placeholder: str = NO_DESCRIPTION) -> DataFrame:
    """Replace null descriptions with ``placeholder``. Blank strings are left unchanged."""
    return rows.withColumn("description", F.coalesce("description", F.lit(placeholder)))


def fill_missing(rows: DataFrame) -> DataFrame:
    """Fill missing customer IDs and descriptions."""
    return fill_description(fill_customer_id(rows))


def clean_lines(bronze: DataFrame) -> DataFrame:
    """Conform either bronze schema, drop invalid lines and fill nulls. Duplicates are kept."""
    return fill_missing(filter_valid_lines(conform_bronze(bronze)))


def deduplicate(
    rows: DataFrame, keys: Sequence[str] | None = None, counters: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate on ``keys`` (default: all columns except ``counters``), treating nulls as equal.

    ``counters`` are summed across duplicates. The remaining columns are all taken from the row
    that sorts first on them. Map-side aggregation merges duplicates before the shuffle, so a
    heavily duplicated line does not cause skew.
    """
    data_cols = [name for name in rows.columns if name not in counters]
    keys = keys or data_cols
    value_cols = [name for name in data_cols if name not in keys]
    if not value_cols and not counters:
        return rows.distinct()
    aggregations = [F.sum(quoted(name)).alias(name) for name in counters]
    if value_cols:
        aggregations.append(F.min(F.struct(*map(quoted, value_cols))).alias("_first"))
    deduplicated = rows.groupBy(*map(quoted, keys)).agg(*aggregations)
    return deduplicated.selectExpr(
        *(
            f"_first.{quoted(name)}" if name in value_cols else quoted(name)
            for name in rows.columns
        )
    )


def deduplicate_by_day(
    rows: DataFrame, keys: Sequence[str] | None = None, counters: Sequence[str] = ()
) -> DataFrame:
    """Apply :func:`deduplicate` to lines, producing size-bounded partitions of consecutive days.

    The result can be written by month without another shuffle. ``keys`` must include the business
    columns. Row counts are computed eagerly. Where a large invoice or heavily duplicated line
    would cause skew, rows are deduplicated before the shuffle and then spread across tasks.
    """
    day = F.expr("bigint(nvl(unix_date(to_date(invoicedate)), 0))")
    bucket = day * _BUCKETS_PER_DAY + F.pmod(F.hash("invoice"), _BUCKETS_PER_DAY)
    bins = pack_into_bins(rows, bucket, BUSINESS_COLUMNS)
    keys = keys and [*keys, BIN_COLUMN]
    binned = bins.ordinary
    if bins.crowded is not None:
        binned = binned.unionByName(deduplicate(bins.crowded, keys, counters))
    return deduplicate(bins.deal(binned), keys, counters).drop(BIN_COLUMN)


def deduplicate_across_files(bronze: DataFrame) -> DataFrame:
    """Deduplicate cleaned lines, keeping the earliest lineage.

    Adds each line's number of occurrences (``copies``) and distinct source files (``files``).
    """
    cleaned = clean_lines(bronze).withColumn("copies", F.lit(1))
    per_file = deduplicate(cleaned, [*BUSINESS_COLUMNS, "_source_file"], ["copies"])
    per_file = per_file.withColumn("files", F.lit(1))
    return deduplicate(per_file, BUSINESS_COLUMNS, ["copies", "files"])


def add_line_total(rows: DataFrame) -> DataFrame:
    """Add ``line_total``: quantity times price, rounded to the cent before any aggregation."""
    return rows.withColumn("line_total", line_amount("quantity", "price"))


def add_date_parts(rows: DataFrame) -> DataFrame:
    """Add the year, month, day, hour and weekday (1 is Sunday) of the sale."""
    extractors = {
        "invoice_year": F.year,
        "invoice_month": F.month,
        "invoice_day": F.dayofmonth,
        "invoice_hour": F.hour,
        "day_of_week": F.dayofweek,
    }
    sold_at = F.col("invoicedate")
    return rows.withColumns(
        {name: extract(sold_at) for name, extract in extractors.items()}
    )


def flag_cancelled(rows: DataFrame, prefix: str = CANCELLATION_PREFIX) -> DataFrame:
    """Add ``is_cancelled``, which is true when the invoice number starts with ``prefix``."""
    return rows.withColumn("is_cancelled", lines.is_cancellation(prefix))


def enrich(cleaned: DataFrame) -> DataFrame:
    """Add all derived columns of the silver layer."""
    return (
        cleaned.transform(add_line_total)
        .transform(add_date_parts)
        .transform(flag_cancelled)
    )


def silver_lines(
    bronze: DataFrame,
    across_files: bool = False,
    counters: Sequence[str] = (),
    by_day: bool = False,
) -> DataFrame:
    """Clean, deduplicate and enrich bronze lines. See :func:`deduplicate` for ``counters``.

    Nulls are filled first, so rows differing only by a null and its placeholder are duplicates.
    Lineage is part of the key, so a line in two files is kept twice unless ``across_files`` is set.
    A cancellation with a negative quantity is invalid and is never netted against its sale.
    With ``by_day``, the result is partitioned as in :func:`deduplicate_by_day`.
    """
    keys = BUSINESS_COLUMNS if across_files else None
    deduplicate_fn = deduplicate_by_day if by_day else deduplicate
    return enrich(deduplicate_fn(clean_lines(bronze), keys, counters))


def exclude_cancelled(silver: DataFrame) -> DataFrame:
    """Drop cancellations from silver to produce *sales*, the input to every mart."""
    return silver.filter(~F.col("is_cancelled"))


def exclude_anonymous(
    rows: DataFrame, anonymous_id: int = ANONYMOUS_CUSTOMER_ID
) -> DataFrame:
    """Keep only rows for identified customers."""
    return rows.filter(F.col("customer_id") != anonymous_id)


def filter_not_null(rows: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of ``columns``. Unlike ``dropna``, allows predicate pushdown."""
    return rows.filter(" AND ".join(f"{quoted(name)} IS NOT NULL" for name in columns))


def purchase_lines(bronze: DataFrame) -> DataFrame:
    """Return *purchases*: cleaned, non-cancelled lines, including duplicates.

    Analyses that are unaffected by duplicates use this to avoid the deduplication shuffle.
    """
    return clean_lines(bronze).filter(~lines.is_cancellation())


def cancellation_lines(bronze: DataFrame) -> DataFrame:
    """Return all cancelled invoice lines with nulls filled, regardless of quantity and price."""
    return fill_missing(conform_bronze(bronze)).filter(lines.is_cancellation())


def filter_sold_before(rows: DataFrame, cutoff: date) -> DataFrame:
    """Keep lines with a non-null ``invoicedate`` before the start of ``cutoff``."""
    return rows.filter(F.col("invoicedate") < timestamp_ntz_literal(cutoff))


def collect_sale_dates(rows: DataFrame) -> set[date | None]:
    """Collect the distinct sale dates, with ``None`` for null timestamps."""
    return {
        day for (day,) in rows.select(F.to_date("invoicedate")).distinct().collect()
    }


def split_by_load_date(
    bronze: DataFrame, start_dates: Sequence[date]
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Split bronze by ingestion date, starting a new batch at each of ``start_dates``.

    Yields each batch together with the cumulative rows up to the end of that batch.
    """
    load_date = F.col("_ingestion_date")
    for start, end in zip((None, *start_dates), (*start_dates, None)):
        cumulative = bronze.filter(load_date < end) if end else bronze
        yield (
            cumulative.filter(load_date >= start) if start else cumulative
        ), cumulative
