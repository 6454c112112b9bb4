"""Data quality checks on ingested lines, tracing issues to their source file or invoice."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.clock import month_start
from tillhouse.functions.lines import normalize_customer_id, is_valid
from tillhouse.functions.money import from_cents, unrounded_ratio, to_cents
from tillhouse.operators.cleaning import conform_bronze, filter_not_null
from tillhouse.operators.joins import skew_safe_join
from tillhouse.schema import BUSINESS_COLUMNS

# A sale is normally loaded the next morning.
ON_TIME_DAYS = 1


def load_delay_days() -> Column:
    """Return the number of calendar days between a line's sale and its ingestion."""
    return F.datediff("_ingestion_date", "invoicedate")


def load_quality_report(bronze: DataFrame) -> DataFrame:
    """Count invalid, anonymous, duplicate, re-sent and late-arriving rows per source file.

    The counts overlap and include duplicates. A row is re-sent if an earlier file has a row with
    the same business column values; files are ordered by first ingestion time, then by name.
    """
    bronze = conform_bronze(bronze)
    loaded_at = F.min("_ingestion_timestamp").alias("loaded_at")
    file_stats = bronze.groupBy("_source_file").agg(
        loaded_at,
        F.count("*").alias("row_count"),
        F.count_if(is_valid()).alias("valid_rows"),
        F.count_if(F.col("customer_id").isNull()).alias("anonymous_rows"),
        F.count_if(load_delay_days() > ON_TIME_DAYS).alias("late_rows"),
        F.max(load_delay_days()).alias("max_delay_days"),
    )
    line_counts = bronze.groupBy("_source_file", *BUSINESS_COLUMNS).agg(
        F.count("*").alias("copies")
    )
    # Duplicates are already aggregated, so each window partition has one row per file.
    line_window = Window.partitionBy(*BUSINESS_COLUMNS).orderBy(
        "loaded_at", "_source_file"
    )
    duplicate_stats = (
        skew_safe_join(
            line_counts, bronze.groupBy("_source_file").agg(loaded_at), "_source_file"
        )
        .withColumn("resent", F.row_number().over(line_window) > 1)
        .groupBy("_source_file")
        .agg(
            F.count("*").alias("lines"),
            F.expr("sum(if(resent, copies, 0)) AS resent_rows"),
        )
    )
    return file_stats.join(duplicate_stats, "_source_file").selectExpr(
        "_source_file",
        "loaded_at",
        "row_count",
        "row_count - valid_rows AS invalid_rows",
        "anonymous_rows",
        "row_count - lines AS duplicate_rows",
        "resent_rows",
        "late_rows",
        "max_delay_days",
    )


def resent_revenue(sales: DataFrame) -> DataFrame:
    """Calculate how much re-sent lines overstate the marts' revenue in each month.

    Silver keeps one copy of a line per load. Every copy after the first counts as re-sent here,
    which matches what building silver with ``across_files`` would remove.
    """
    line_counts = sales.groupBy(*BUSINESS_COLUMNS, "line_total").agg(
        F.count("*").alias("copies")
    )
    cents = to_cents("line_total")
    extra_copies = F.col("copies") - 1
    published_cents = F.sum(cents * F.col("copies"))
    resent_cents = F.sum(cents * extra_copies)
    return line_counts.groupBy(month_start("invoicedate").alias("month_start")).agg(
        from_cents(published_cents).alias("published_revenue"),
        F.sum(extra_copies).alias("resent_lines"),
        from_cents(resent_cents).alias("resent_revenue"),
        unrounded_ratio(resent_cents, published_cents).alias("resent_share"),
    )


def invoice_conflicts(bronze: DataFrame) -> DataFrame:
    """Return invoices whose lines, valid or not, have conflicting customers, countries or dates.

    The marts count such an invoice in multiple groups. Null counts as a distinct value.
    """
    invoice_groups = (
        filter_not_null(conform_bronze(bronze), "invoice")
        .groupBy(
            "invoice",
            normalize_customer_id().alias("customer"),
            "country",
            F.to_date("invoicedate").alias("day"),
        )
        .agg(F.count("*").alias("lines"))
    )

    def count_distinct_with_null(name: str) -> Column:
        return F.count_distinct(name) + F.max(F.col(name).isNull().cast("int"))

    return (
        invoice_groups.groupBy("invoice")
        .agg(
            F.sum("lines").alias("line_count"),
            count_distinct_with_null("customer").alias("customers"),
            count_distinct_with_null("country").alias("countries"),
            count_distinct_with_null("day").alias("days"),
        )
        .filter("greatest(customers, countries, days) > 1")
    )
