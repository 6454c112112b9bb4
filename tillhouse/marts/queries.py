"""Queries that compute marts, intermediate results and reports from a directory of bronze data."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.clock import utc_now
from tillhouse.marts import countries, customers, days, products, reports
from tillhouse.marts.definitions import (
    COUNTRY_MART,
    CUSTOMER_MART,
    DAILY_MART,
    PRODUCT_MART,
    Mart,
)
from tillhouse.operators import joins
from tillhouse.operators.distribution import add_ranks
from tillhouse.plans.gold import publish_mart
from tillhouse.plans.lake import SILVER_VIEW, Lake
from tillhouse.sources.datasets import read_purchases, read_sales, read_silver
from tillhouse.storage.workspace import materialize

# Maximum rank error of an approximate quartile, as a fraction of the customer count.
RANK_ERROR = 0.05


def sales_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the country mart: line items, invoices, customers, units and revenue per country."""
    return COUNTRY_MART.sort(_publish_and_read_mart(spark, data_dir, COUNTRY_MART))


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the product mart: metrics per product, with ranks by units sold and by revenue."""
    return PRODUCT_MART.sort(_publish_and_read_mart(spark, data_dir, PRODUCT_MART))


def customer_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the customer mart: each known customer's RFM measures, scores and segment."""
    return _publish_and_read_mart(spark, data_dir, CUSTOMER_MART)


def daily_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the daily mart: orders, customers, units and revenue per day."""
    return DAILY_MART.sort(_publish_and_read_mart(spark, data_dir, DAILY_MART))


def top_countries_from_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 countries by revenue, using SQL on the silver line items."""
    read_silver(spark, data_dir).createOrReplaceTempView(SILVER_VIEW)
    return reports.top_countries_from_lines(spark, SILVER_VIEW)


def top_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 5 countries by revenue, with their revenue per customer."""
    return reports.top_countries(_create_mart_view(spark, data_dir, COUNTRY_MART))


def best_selling_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 products by revenue."""
    return reports.best_selling_products(
        _create_mart_view(spark, data_dir, PRODUCT_MART)
    )


def top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 known customers by total spend."""
    return reports.top_customers(_create_mart_view(spark, data_dir, CUSTOMER_MART))


def segment_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the customers in each segment."""
    return reports.segment_distribution(
        _create_mart_view(spark, data_dir, CUSTOMER_MART)
    )


def segment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer count, mean spend and mean order count per segment."""
    return reports.segment_summary(_create_mart_view(spark, data_dir, CUSTOMER_MART))


def weekday_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean daily revenue and order count by day of week."""
    return reports.weekday_summary(_create_mart_view(spark, data_dir, DAILY_MART))


def unusual_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return days whose revenue is an outlier for their day of week, including missing days."""
    daily_mart = _create_mart_view(spark, data_dir, DAILY_MART).select(
        "date", "daily_revenue"
    )
    return reports.unusual_days(materialize(daily_mart))


def rfm_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact quartiles of recency, frequency and monetary value, with the as-of time."""
    return customers.quartile_report(read_sales(spark, data_dir))


def rfm_quartiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate quartiles of recency, frequency and monetary value."""
    return customers.quartile_report(read_sales(spark, data_dir), RANK_ERROR).drop(
        "as_of"
    )


def customer_metrics_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each known customer's RFM scores and segment, using approximate quartiles."""
    mart = customers.customer_metrics(read_sales(spark, data_dir), RANK_ERROR)
    score_cols = ["r_score", "f_score", "m_score", "rfm_score", "customer_segment"]
    return mart.select("customer_id", *customers.MEASURES, *score_cols)


def latest_sale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest sale time, the reference point for recency."""
    return customers.get_latest_sale_time(read_purchases(spark, data_dir))


def purchases_with_latest_sale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all purchases with the latest sale time added to each row."""
    purchases = read_purchases(spark, data_dir).select(
        "invoice", "stockcode", "invoicedate"
    )
    return joins.attach_scalars(purchases, customers.get_latest_sale_time(purchases))


def customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each known customer's RFM measures, before scoring."""
    return customers.customer_rfm(read_sales(spark, data_dir))


def score_recency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each known customer's recency and its quartile score."""
    scored = customers.score_recency(
        customers.add_quartile_boundaries(customer_rfm(spark, data_dir))
    )
    return scored.select("customer_id", "recency_days", "r_score")


def score_frequency_monetary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each known customer's frequency and monetary value, with their quartile scores."""
    with_quartiles = customers.add_quartile_boundaries(customer_rfm(spark, data_dir))
    scored = customers.score_frequency_monetary(with_quartiles)
    return scored.select(
        "customer_id", "frequency", "monetary_value", "f_score", "m_score"
    )


def segment_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each known customer's total RFM score and segment."""
    scored = customers.score_customers(customer_rfm(spark, data_dir))
    return scored.select("customer_id", "rfm_score", "customer_segment")


def product_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's metrics, before ranking."""
    return products.product_metrics(read_sales(spark, data_dir))


def rank_by_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by units sold."""
    columns = ["stockcode", "description", "total_quantity_sold"]
    return add_ranks(
        product_metrics(spark, data_dir).select(*columns), products.QUANTITY_RANK
    )


def rank_by_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by revenue."""
    columns = ["stockcode", "description", "total_revenue"]
    return add_ranks(
        product_metrics(spark, data_dir).select(*columns), products.REVENUE_RANK
    )


def add_revenue_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's revenue, customer count and revenue per customer."""
    metrics = countries.country_metrics(read_sales(spark, data_dir))
    columns = ["country", "total_revenue", "unique_customers"]
    return countries.add_revenue_per_customer(metrics.select(*columns))


def add_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct sale dates with their calendar columns."""
    dates = (
        read_purchases(spark, data_dir)
        .selectExpr("to_date(invoicedate) AS date")
        .distinct()
    )
    return days.add_calendar(dates)


def sort_mart(
    spark: SparkSession, data_dir: str, mart: Mart = COUNTRY_MART
) -> DataFrame:
    """Build a mart and order it by its sort keys, without publishing it."""
    return mart.sort(mart.build(read_sales(spark, data_dir)))


def _publish_and_read_mart(spark: SparkSession, data_dir: str, mart: Mart) -> DataFrame:
    line_items = read_silver(spark, data_dir, by_day=True)
    published = publish_mart(mart, line_items, Lake.scratch(spark), utc_now())
    return published.drop("_gold_timestamp")


def _create_mart_view(spark: SparkSession, data_dir: str, mart: Mart) -> DataFrame:
    """Register and return the mart as a temp view, so reports compute only the columns they use."""
    mart.build(read_sales(spark, data_dir, by_day=True)).createOrReplaceTempView(
        mart.name
    )
    return spark.table(mart.name)
