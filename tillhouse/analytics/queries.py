"""Analytics queries computed from the bronze line items in a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.analytics import (
    assortment,
    baskets,
    loyalty,
    prices,
    returns,
    revenue,
    segments,
    sketches,
)
from tillhouse.marts.customers import customer_metrics
from tillhouse.plans.lake import Lake
from tillhouse.sources.datasets import read_bronze, read_purchases, read_sales
from tillhouse.storage.workspace import materialize


def order_value_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute order value by country at invoice grain, unlike the marts' line-level averages."""
    return revenue.order_value_by_country(read_sales(spark, data_dir))


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue, orders and customers by year, month and country, with subtotals."""
    return revenue.revenue_rollup(read_sales(spark, data_dir))


def country_monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly revenue, revenue share, and MoM and YoY growth ratios per country."""
    return revenue.country_monthly_growth(read_sales(spark, data_dir))


def revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down year-over-year revenue change into volume, price, new and dropped products."""
    return revenue.revenue_bridge(read_sales(spark, data_dir))


def rolling_daily_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gap-filled daily series of rolling revenue and active customer counts."""
    return revenue.rolling_daily_trends(read_sales(spark, data_dir))


def hour_weekday_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate line items, orders and revenue by weekday and hour."""
    return revenue.hour_weekday_profile(read_sales(spark, data_dir))


def revenue_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days whose published revenue was restated because of late-arriving data."""
    return revenue.revenue_restatements(read_sales(spark, data_dir))


def net_revenue_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly revenue per country, net of cancellations."""
    return returns.net_revenue_monthly(read_bronze(spark, data_dir))


def product_return_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute units sold, units cancelled and the return rate per stock code."""
    return returns.product_return_rates(read_bronze(spark, data_dir))


def match_cancellations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each cancellation to its most likely original purchase."""
    return returns.match_cancellations(read_bronze(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly customer retention for cohorts defined by first purchase month."""
    return loyalty.cohort_retention(read_purchases(spark, data_dir))


def repurchase_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the intervals between purchase dates for each repeat customer."""
    return loyalty.repurchase_intervals(read_purchases(spark, data_dir))


def customer_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, retained, reactivated and lapsed customers per month, with their revenue."""
    return loyalty.customer_flows(read_sales(spark, data_dir))


def segment_migration(
    spark: SparkSession, data_dir: str, since: date = date(2023, 7, 1)
) -> DataFrame:
    """Summarise customer transitions between segments since the given date."""
    return segments.segment_migration(read_sales(spark, data_dir), since)


def segment_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each customer's month-end segment history as validity periods."""
    return segments.segment_history(read_sales(spark, data_dir))


def segment_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten stock codes by revenue in each customer segment."""
    columns = ["customer_id", "invoice", "invoicedate", "stockcode", "country"]
    sales = materialize(
        read_sales(spark, data_dir).select(*columns, "quantity", "line_total")
    )
    return segments.segment_top_products(sales, customer_metrics(sales))


def top_products_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten stock codes by revenue in each country."""
    return assortment.top_products_per_country(read_sales(spark, data_dir))


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each stock code an ABC class based on cumulative revenue."""
    return assortment.product_abc_classes(read_sales(spark, data_dir))


def product_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select a canonical name per stock code; the product mart keeps each spelling separate."""
    return assortment.product_dimension(read_purchases(spark, data_dir))


def linked_stock_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stock codes that identify the same product across code and name changes."""
    return assortment.linked_stock_codes(read_purchases(spark, data_dir))


def product_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct each stock code's price history from its sales."""
    return prices.product_price_history(read_purchases(spark, data_dir))


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find line items whose price is valid but an outlier for the product."""
    return prices.price_outliers(read_purchases(spark, data_dir))


def price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each product's price elasticity from line item quantities and prices."""
    return prices.price_elasticity(read_sales(spark, data_dir))


def basket_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of products bought together, with support, confidence and lift."""
    return baskets.basket_pairs(read_purchases(spark, data_dir))


def frequent_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine all frequent itemsets from invoices as candidates for product bundles."""
    return baskets.frequent_itemsets(read_purchases(spark, data_dir))


def distinct_counts_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store daily sketches and estimate distinct counts per period using only those sketches."""
    summaries = Lake.scratch(spark).table(
        "daily_summaries", "gold/daily_summaries", None
    )
    sketches.store_daily_summaries(read_purchases(spark, data_dir), summaries)
    return sketches.estimate_distinct_counts(summaries.read())


def line_value_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of line value per country."""
    return sketches.line_value_quantiles(read_sales(spark, data_dir))


def frequent_products_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequently purchased stock codes per month, with approximate counts."""
    return sketches.frequent_products(read_purchases(spark, data_dir))
