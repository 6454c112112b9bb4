"""Queries that write a data folder's bronze rows to scratch lake tables and read them back."""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.clock import utc_now
from tillhouse.marts.definitions import DAILY_MART, Mart
from tillhouse.operators.cleaning import normalize_columns, split_by_load_date
from tillhouse.plans import silver
from tillhouse.plans.bronze import import_bronze
from tillhouse.plans.gold import publish_mart
from tillhouse.plans.lake import Lake
from tillhouse.quality.layers import month_summary
from tillhouse.sources.datasets import read_bronze, read_silver
from tillhouse.storage.compaction import compact_table
from tillhouse.storage.table import Table

# The first load date of each of the two bronze appends.
APPEND_STARTS = (date(2023, 1, 1), date(2023, 7, 1))


def write_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write bronze partitioned by load date, and read it back using partition discovery."""
    table = Lake.scratch(spark).bronze
    import_bronze(read_bronze(spark, data_dir), table)
    return normalize_columns(table.read())


def write_silver(
    spark: SparkSession, data_dir: str, format: str = "parquet"
) -> DataFrame:
    """Write silver partitioned by sale month, and read back monthly row counts and revenue."""
    return month_summary(_get_silver_table(spark, data_dir, format).read())


def read_table(spark: SparkSession, data_dir: str, format: str = "orc") -> DataFrame:
    """Write silver in the given file format and read its rows back."""
    return _get_silver_table(spark, data_dir, format).read().drop("_silver_timestamp")


def write_mart(
    spark: SparkSession, data_dir: str, mart: Mart = DAILY_MART, format: str = "orc"
) -> DataFrame:
    """Write a mart in the given file format and read it back."""
    lake = replace(Lake.scratch(spark), format=format)
    return publish_mart(mart, read_silver(spark, data_dir), lake, utc_now()).drop(
        "_gold_timestamp"
    )


def table_history(
    spark: SparkSession, data_dir: str, starts: tuple[date, ...] = APPEND_STARTS
) -> DataFrame:
    """Load bronze in batches, write and compact silver, and return the history, newest first."""
    lake = Lake.scratch(spark)
    bronze_df = read_bronze(spark, data_dir)
    run_time = utc_now()
    bronze = replace(lake.bronze, schema=bronze_df.schema, partition_by=())
    initial_df, *incremental_dfs = (
        batch_df for batch_df, _ in split_by_load_date(bronze_df, starts)
    )
    bronze.overwrite(initial_df, run_time)
    for batch_df in incremental_dfs:
        bronze.append(batch_df, run_time)
    silver.write_silver(bronze.read(), lake.silver, run_time)
    compacted = replace(lake.silver, path=lake.path("silver/compacted"))
    compact_table(lake.silver, compacted, run_time=run_time)
    return lake.history.read().drop("run_time")


def _get_silver_table(spark: SparkSession, data_dir: str, format: str) -> Table:
    table = replace(Lake.scratch(spark), format=format).silver
    silver.write_silver(read_bronze(spark, data_dir), table, utc_now())
    return table
