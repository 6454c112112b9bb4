"""Queries that train models on a data directory's bronze layer and save them to scratch storage."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.models import categories, clusters, demand, outlook, recommendations
from tillhouse.operators.cleaning import add_line_total
from tillhouse.sources.datasets import read_purchases, read_sales
from tillhouse.storage.workspace import new_scratch_path

# Default training cutoffs: one quarter and four weeks before the end of 2023, respectively.
CUSTOMER_CUTOFF = date(2023, 10, 1)
DEMAND_CUTOFF = date(2023, 12, 4)


def customer_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into five segments by recency, frequency and monetary value."""
    return clusters.customer_clusters(
        read_sales(spark, data_dir), new_scratch_path(spark, "clusters")
    )


def churn_scores(
    spark: SparkSession, data_dir: str, cutoff: date = CUSTOMER_CUTOFF
) -> DataFrame:
    """Return each customer's churn probability and outcome for the 90 days from the cutoff."""
    purchases = add_line_total(read_purchases(spark, data_dir))
    return outlook.churn_scores(purchases, cutoff, new_scratch_path(spark, "churn"))


def customer_spend_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = CUSTOMER_CUTOFF
) -> DataFrame:
    """Return each customer's predicted and actual spend for the 90 days from the cutoff."""
    sales = read_sales(spark, data_dir)
    return outlook.customer_spend_forecast(
        sales, cutoff, new_scratch_path(spark, "spend")
    )


def product_recommendations(
    spark: SparkSession, data_dir: str, cutoff: date = CUSTOMER_CUTOFF
) -> DataFrame:
    """Recommend ten products that each customer had not purchased before the cutoff."""
    return recommendations.product_recommendations(
        read_purchases(spark, data_dir), cutoff
    )


def demand_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = DEMAND_CUTOFF
) -> DataFrame:
    """Return each product's forecast and actual units for the four weeks from the cutoff."""
    return demand.demand_forecast(read_sales(spark, data_dir), cutoff)


def product_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each stock code a category learned from descriptions and basket co-occurrence."""
    return categories.product_categories(read_purchases(spark, data_dir))


def sales_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate products, lines, units and revenue by learned category."""
    assignments = product_categories(spark, data_dir)
    return categories.sales_by_category(
        read_sales(spark, data_dir, by_day=True), assignments
    )
