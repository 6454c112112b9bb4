"""Batch jobs that run on the datasets in a data directory. Each writes to a scratch lake."""

import uuid
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.clock import utc_now
from tillhouse.marts.definitions import MARTS
from tillhouse.operators.cleaning import (
    purchase_lines,
    silver_lines,
    split_by_load_date,
)
from tillhouse.parallel import run_concurrently
from tillhouse.plans import corrections, gold, silver, star
from tillhouse.plans.bronze import import_bronze
from tillhouse.plans.lake import BRONZE_VIEW, SILVER_VIEW, Lake
from tillhouse.quality import layers
from tillhouse.schema import BUSINESS_COLUMNS, LINEAGE_COLUMNS
from tillhouse.sources.datasets import (
    dataset_table,
    read_bronze,
    read_dataset,
    read_sales,
)
from tillhouse.storage import catalog
from tillhouse.storage.workspace import materialize, release

# Load dates on which the second and third incremental batches of the daily mart start.
UPDATE_STARTS = (date(2023, 12, 1), date(2023, 12, 16))
# Load date on which the second batch of the star schema starts.
STAR_STARTS = (date(2023, 7, 1),)
# Example analyst query: each customer segment's share of revenue per country.
REVENUE_BY_COUNTRY_AND_SEGMENT = f"""
    WITH spend AS (
        SELECT country, customer_id, sum(CAST(line_total AS DECIMAL(38, 2))) AS revenue
        FROM {SILVER_VIEW}
        WHERE NOT is_cancelled
        GROUP BY country, customer_id
    ), segments AS (
        SELECT country, nvl(customer_segment, 'Anonymous') AS customer_segment,
               count(*) AS customers, double(sum(revenue)) AS revenue
        FROM spend LEFT JOIN customer_metrics USING (customer_id)
        GROUP BY ALL
    )
    SELECT segments.*, try_divide(revenue, total_revenue) AS country_share
    FROM segments JOIN sales_by_country ON segments.country <=> sales_by_country.country
"""


def build_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean, deduplicate and enrich bronze, and write it to silver partitioned by sale month."""
    return _built_silver(read_bronze(spark, data_dir))


def silver_from_copy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver from the direct copy, which has different column names and no lineage."""
    return _built_silver(read_dataset(spark, data_dir, "copied_lines")).drop(
        *LINEAGE_COLUMNS
    )


def build_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the four marts from a persisted silver table and return a summary of them."""
    lake = _lake_with_silver(spark, data_dir)
    summary = gold.build_gold(lake.silver, lake, utc_now())
    return summary.selectExpr(
        "table_name AS mart", "row_count", "column_count", "revenue"
    )


def layer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish silver and the marts, and return row count, column count and revenue per table."""
    lake = _published_lake(spark, data_dir)
    bronze = replace(dataset_table(spark, data_dir, "bronze_lines"), name="bronze")
    return lake.summary(bronze).drop("format", "path")


def register_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish silver and the marts, register views for all layers, and return their row counts."""
    _published_lake(spark, data_dir)
    return catalog.count_rows(
        spark, [BRONZE_VIEW, SILVER_VIEW, *(mart.name for mart in MARTS)]
    )


def analyst_sql(
    spark: SparkSession, data_dir: str, statement: str = REVENUE_BY_COUNTRY_AND_SEGMENT
) -> DataFrame:
    """Run an ad hoc SQL statement against the views of bronze, silver and the four marts."""
    _published_lake(spark, data_dir)
    return spark.sql(statement)


def register_tables(
    spark: SparkSession, data_dir: str, database: str | None = None
) -> DataFrame:
    """Write all layers, register them in ``database`` or a new one, and return their row counts."""
    database = database or f"scratch_{uuid.uuid4().hex}"
    lake = Lake.scratch(spark)
    bronze = read_bronze(spark, data_dir)
    run_time = utc_now()

    def write_bronze() -> None:
        import_bronze(bronze, lake.bronze, run_time)

    def write_downstream_layers() -> None:
        silver.write_silver(bronze, lake.silver, run_time)
        gold.publish_marts(lake.silver, lake, run_time)

    run_concurrently(
        spark, lambda write: write(), [write_bronze, write_downstream_layers]
    )
    table_names = lake.register_tables(database, location=lake.path("database"))
    return catalog.count_rows(spark, table_names, database)


def apply_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write silver, then apply the upserts and deletes from the back-office change feed."""
    table = _lake_with_silver(spark, data_dir).silver
    change_feed = read_dataset(spark, data_dir, "line_corrections")
    corrections.apply_corrections(change_feed, table, utc_now())
    return (
        corrections.with_change_ids(table).read().select(*BUSINESS_COLUMNS, "change_id")
    )


def replace_silver_month(
    spark: SparkSession, data_dir: str, year: int = 2023, month: int = 12
) -> DataFrame:
    """Write silver, backfill one month from the second export, and return a monthly summary."""
    table = _lake_with_silver(spark, data_dir).silver
    export = read_dataset(spark, data_dir, "copied_lines")
    silver.replace_silver_month(export, table, year, month, utc_now())
    return layers.month_summary(table.read())


def update_daily_trends(
    spark: SparkSession, data_dir: str, starts: tuple[date, ...] = UPDATE_STARTS
) -> DataFrame:
    """Update the daily mart incrementally, recomputing only the days each batch affects."""
    lake = Lake.scratch(spark)
    bronze = read_bronze(spark, data_dir)
    for batch_number, (batch, cumulative) in enumerate(
        split_by_load_date(bronze, starts)
    ):
        lines = silver_lines(cumulative)
        new_sales = purchase_lines(batch)
        gold.update_daily_trends(lines, new_sales, lake, batch_number, utc_now())
    measures = ["total_orders", "unique_customers", "total_items", "daily_revenue"]
    return (
        gold.incremental_daily_mart(lake).read().select("date", *measures, "last_round")
    )


def build_star_schema(
    spark: SparkSession, data_dir: str, starts: tuple[date, ...] = STAR_STARTS
) -> DataFrame:
    """Load sales into a star schema in batches, and return the facts joined to their dimensions."""
    lake = Lake.scratch(spark)
    sales = materialize(read_sales(spark, data_dir, by_day=True))
    for batch_number, (batch, _) in enumerate(split_by_load_date(sales, starts), 1):
        star.load_star(batch, lake, batch_number, utc_now())
    release(sales)
    return star.read_star(lake)


def _built_silver(bronze: DataFrame) -> DataFrame:
    table = Lake.scratch(bronze.sparkSession).silver
    silver.build_silver(bronze, table, utc_now())
    return table.read().drop("_silver_timestamp")


def _lake_with_silver(spark: SparkSession, data_dir: str) -> Lake:
    lake = Lake.scratch(spark)
    silver.write_silver(read_bronze(spark, data_dir), lake.silver, utc_now())
    return lake


def _published_lake(spark: SparkSession, data_dir: str) -> Lake:
    """Build a lake with silver and the marts, and register views for them and for bronze."""
    lake = _lake_with_silver(spark, data_dir)
    gold.publish_marts(lake.silver, lake, utc_now())
    views = {BRONZE_VIEW: read_bronze(spark, data_dir), SILVER_VIEW: lake.silver.read()}
    catalog.register_views(views)
    return lake
