"""Data quality reports, computed from the datasets in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.clock import utc_now
from tillhouse.operators.cleaning import add_layer_timestamp
from tillhouse.plans.lake import Lake
from tillhouse.quality import deliveries, layers, loads, profile, quarantine
from tillhouse.schema import BUSINESS_COLUMNS
from tillhouse.sources.datasets import (
    read_bronze,
    read_dataset,
    read_sales,
    read_silver,
)


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the bronze table's column names, data types and shape."""
    return profile.table_profile(read_bronze(spark, data_dir))


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in each bronze business column, as a single wide row."""
    return profile.null_counts(read_bronze(spark, data_dir).select(*BUSINESS_COLUMNS))


def null_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the null count and percentage for each bronze column that contains nulls."""
    return profile.null_rates(read_bronze(spark, data_dir))


def duplicate_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the exact duplicates in bronze before cleaning."""
    return profile.duplicate_count(read_bronze(spark, data_dir))


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows dropped at each cleaning step between bronze and silver."""
    return layers.cleaning_funnel(read_bronze(spark, data_dir))


def reconcile_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile bronze with silver, reporting row counts and added columns."""
    silver = add_layer_timestamp(read_silver(spark, data_dir), "silver", utc_now())
    return layers.reconcile_layers(read_bronze(spark, data_dir), silver)


def compare_bronze_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines that differ between bronze and the direct copy, for the copy's dates."""
    copied = read_dataset(spark, data_dir, "copied_lines")
    return layers.compare_bronze_paths(read_bronze(spark, data_dir), copied)


def quarantine_invalid_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return the rows that the validity filter drops, each with its reason."""
    table = Lake.scratch(spark).invalid_lines
    quarantine.quarantine_invalid_lines(read_bronze(spark, data_dir), table)
    return table.read()


def load_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report invalid, anonymous, duplicate, re-sent and late-arriving rows per source file."""
    return loads.load_quality_report(read_bronze(spark, data_dir))


def resent_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the monthly revenue that the marts double-count because of re-sent lines."""
    return loads.resent_revenue(read_sales(spark, data_dir))


def invoice_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the invoices whose lines have conflicting customers, countries or dates."""
    return loads.invoice_conflicts(read_bronze(spark, data_dir))


def landing_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each source file's header drift from the declared schema, and the lines affected."""
    return deliveries.landing_schema_drift(*_read_landing_datasets(spark, data_dir))


def redelivered_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source files that fully or partially duplicate earlier ones."""
    return deliveries.redelivered_files(*_read_landing_datasets(spark, data_dir))


def _read_landing_datasets(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [
        read_dataset(spark, data_dir, name)
        for name in ("landing_files", "landing_lines")
    ]
