"""Queries that each apply a single cleaning step to the datasets in a data directory."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.clock import utc_now
from tillhouse.operators import cleaning, ordering
from tillhouse.schema import BUSINESS_COLUMNS, COPY_MAPPING
from tillhouse.sources.datasets import read_bronze, read_sales, read_silver


def preview(spark: SparkSession, data_dir: str, count: int = 10) -> DataFrame:
    """Return the most recently ingested bronze rows."""
    detail_cols = ["_source_file", "invoice", "stockcode", "quantity"]
    order_by = [F.desc("_ingestion_timestamp"), *map(F.asc_nulls_last, detail_cols)]
    bronze_df = read_bronze(spark, data_dir)
    return ordering.preview(
        bronze_df, count, ["_ingestion_timestamp", *detail_cols], order_by
    )


def map_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename and cast the bronze business columns to match the direct copy's schema."""
    mapping = [
        item._replace(source=name) for item, name in zip(COPY_MAPPING, BUSINESS_COLUMNS)
    ]
    return cleaning.map_columns(read_bronze(spark, data_dir), mapping)


def filter_valid_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bronze rows with a positive quantity and a positive, finite price."""
    return cleaning.filter_valid_lines(read_bronze(spark, data_dir))


def fill_customer_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bronze with integer customer IDs, using -1 for anonymous customers."""
    return cleaning.fill_customer_id(read_bronze(spark, data_dir))


def fill_description(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bronze with null descriptions replaced by a placeholder."""
    return cleaning.fill_description(read_bronze(spark, data_dir))


def deduplicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct bronze rows."""
    return cleaning.deduplicate(read_bronze(spark, data_dir))


def deduplicate_across_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate cleaned rows across source files, keeping the earliest lineage."""
    return cleaning.deduplicate_across_files(read_bronze(spark, data_dir))


def add_line_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the line total (quantity times price, to the cent) to the valid bronze rows."""
    return cleaning.add_line_total(filter_valid_lines(spark, data_dir))


def add_date_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bronze with the year, month, day, hour and weekday of each sale."""
    return cleaning.add_date_parts(read_bronze(spark, data_dir))


def flag_cancelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the bronze rows that belong to cancelled invoices."""
    return cleaning.flag_cancelled(read_bronze(spark, data_dir))


def stamp_layer(
    spark: SparkSession, data_dir: str, run_time: datetime | None = None
) -> DataFrame:
    """Add ``run_time`` as the silver layer timestamp, defaulting to the latest ingestion time."""
    latest_ingestion_df = read_bronze(spark, data_dir).agg(
        F.max("_ingestion_timestamp")
    )
    run_time = run_time or latest_ingestion_df.first()[0] or utc_now()
    return cleaning.add_layer_timestamp(
        read_silver(spark, data_dir), "silver", run_time
    )


def exclude_cancelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales, i.e. the silver rows excluding cancellations."""
    return cleaning.exclude_cancelled(read_silver(spark, data_dir))


def exclude_anonymous(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales to known customers."""
    return cleaning.exclude_anonymous(read_sales(spark, data_dir))
