"""Row count and revenue reconciliation between layers."""

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.clock import is_on_days
from tillhouse.functions.money import rounded_ratio, sum_money
from tillhouse.operators.cleaning import (
    conform_bronze,
    collect_sale_dates,
    silver_lines,
)
from tillhouse.operators.joins import attach_scalars
from tillhouse.schema import BUSINESS_COLUMNS, MONTH_COLUMNS
from tillhouse.storage.table import Table

# SQL aggregates over the output of silver_lines_with_counts.
FUNNEL_COUNTS = (
    "coalesce(sum(_copies), 0) AS valid_rows",
    "coalesce(sum(_anonymous), 0) AS anonymous_rows",
)


class LayerTable(NamedTuple):
    """A persisted table, its layer, and its revenue column, if any."""

    layer: str
    table: Table
    revenue_column: str | None


def silver_lines_with_counts(
    bronze: DataFrame, across_files: bool = False, by_day: bool = False
) -> DataFrame:
    """Return silver lines, each with the total and anonymous counts of its bronze source rows."""
    counters = {
        "_copies": F.lit(1),
        "_anonymous": F.col("customer_id").isNull().cast("int"),
    }
    bronze_with_counters = conform_bronze(bronze).withColumns(counters)
    return silver_lines(bronze_with_counters, across_files, list(counters), by_day)


def cleaning_funnel(bronze: DataFrame) -> DataFrame:
    """Return a single-row breakdown of bronze into invalid, duplicate and silver row counts."""
    counts = silver_lines_with_counts(bronze).selectExpr(
        *FUNNEL_COUNTS, "count(*) AS silver_rows"
    )
    return attach_scalars(
        counts, bronze.selectExpr("count(*) AS bronze_rows")
    ).selectExpr(
        "bronze_rows",
        "bronze_rows - valid_rows AS invalid_rows",
        "valid_rows",
        "anonymous_rows",
        "valid_rows - silver_rows AS duplicates_removed",
        "silver_rows",
    )


def reconcile_layers(bronze: DataFrame, silver: DataFrame) -> DataFrame:
    """Return a single row with both row counts, the reduction, and the columns added in silver."""
    bronze_columns = conform_bronze(bronze).columns
    added_columns = [name for name in silver.columns if name not in bronze_columns]
    row_counts = attach_scalars(
        silver.selectExpr("count(*) AS silver_rows"),
        bronze.selectExpr("count(*) AS bronze_rows"),
    )
    reduction = F.expr("bronze_rows - silver_rows")
    percentage = F.signum(reduction) * rounded_ratio(
        F.abs(reduction) * 100, "bronze_rows", 1
    )
    return row_counts.select(
        "bronze_rows",
        "silver_rows",
        reduction.alias("reduction"),
        percentage.alias("reduction_pct"),
        F.lit(len(added_columns)).alias("added_column_count"),
        F.lit(added_columns).cast("array<string>").alias("added_columns"),
    )


def layer_summary(tables: Sequence[LayerTable]) -> DataFrame:
    """Read each table and return its row count, column count, revenue, format and path."""

    def summarize(layer: str, table: Table, revenue_column: str | None) -> DataFrame:
        df = table.read()
        return df.agg(
            F.lit(table.name).alias("table_name"),
            F.lit(layer).alias("layer"),
            F.count("*").alias("row_count"),
            F.lit(len(df.columns)).alias("column_count"),
            (
                sum_money(revenue_column)
                if revenue_column
                else F.lit(None).cast("double")
            ).alias("revenue"),
            F.lit(table.format).alias("format"),
            F.lit(table.path).alias("path"),
        )

    return reduce(DataFrame.unionByName, (summarize(*entry) for entry in tables))


def month_summary(silver: DataFrame) -> DataFrame:
    """Return silver's row count and revenue per month, including cancellations."""
    return silver.groupBy(*MONTH_COLUMNS).agg(
        F.count("*").alias("row_count"), sum_money().alias("revenue")
    )


def compare_bronze_paths(bronze: DataFrame, copied: DataFrame) -> DataFrame:
    """Return the lines whose occurrence counts differ between ingested and copied bronze.

    Only dates present in the copy are compared, and neither input is cleaned first.
    """
    copied = conform_bronze(copied)
    date_filter = is_on_days("invoicedate", collect_sale_dates(copied) - {None})
    combined = (
        conform_bronze(bronze)
        .selectExpr(*BUSINESS_COLUMNS, "true AS loaded")
        .unionByName(copied.selectExpr(*BUSINESS_COLUMNS, "false AS loaded"))
    )
    is_loaded = F.col("loaded")
    return (
        combined.filter(date_filter)
        .groupBy(*BUSINESS_COLUMNS)
        .agg(
            F.count_if(is_loaded).alias("bronze_count"),
            F.count_if(~is_loaded).alias("copied_count"),
        )
        .filter("bronze_count <> copied_count")
    )
