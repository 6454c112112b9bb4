"""Standard reports on the silver layer and the marts."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.money import average_amount, rounded_ratio, sum_cents
from tillhouse.marts.definitions import COUNTRY_MART, CUSTOMER_MART, PRODUCT_MART

_TOP_COUNTRIES_FROM_LINES = """
    SELECT country,
           count(*) AS transactions,
           double(sum(CAST(line_total AS DECIMAL(38, 2)))) AS total_revenue,
           count(DISTINCT customer_id) AS unique_customers
    FROM IDENTIFIER(:silver)
    WHERE NOT is_cancelled
    GROUP BY country
    ORDER BY total_revenue DESC, country NULLS LAST
    LIMIT :count
"""


def top_countries_from_lines(
    spark: SparkSession, silver_view: str, count: int = 10
) -> DataFrame:
    """Return the top countries by revenue, using SQL on a view of the silver line items."""
    return spark.sql(_TOP_COUNTRIES_FROM_LINES, {"silver": silver_view, "count": count})


def top_countries(country_mart: DataFrame, count: int = 5) -> DataFrame:
    """Return the top countries by revenue, with their revenue per customer."""
    top_n = COUNTRY_MART.sort(country_mart).limit(count)
    return top_n.select(
        "country", "total_revenue", "unique_customers", "revenue_per_customer"
    )


def best_selling_products(product_mart: DataFrame, count: int = 20) -> DataFrame:
    """Return the top products by revenue, limited to ``count`` rows even if there are ties."""
    return PRODUCT_MART.sort(product_mart).limit(count)


def top_customers(customer_mart: DataFrame, count: int = 20) -> DataFrame:
    """Return the top known customers by total spend, with their scores and segments."""
    return CUSTOMER_MART.sort(customer_mart).limit(count)


def segment_distribution(customer_mart: DataFrame) -> DataFrame:
    """Count the customers in each segment, largest segment first."""
    segment_counts = customer_mart.groupBy("customer_segment").count()
    return segment_counts.orderBy(F.desc("count"), "customer_segment")


def segment_summary(customer_mart: DataFrame) -> DataFrame:
    """Return customer count, mean spend and mean order count per segment, highest spend first."""
    customer_count = F.count("*")
    segments = customer_mart.groupBy("customer_segment").agg(
        customer_count.alias("customers"),
        average_amount(sum_cents("monetary_value"), customer_count).alias("avg_value"),
        rounded_ratio(F.sum("frequency"), customer_count, 1).alias("avg_frequency"),
    )
    return segments.orderBy(F.desc("avg_value"), "customer_segment")


def weekday_summary(daily_mart: DataFrame) -> DataFrame:
    """Return mean revenue and orders by day of week (Sunday first), over days with sales."""
    day_count = F.count("*")
    weekdays = daily_mart.groupBy("day_of_week", "day_name").agg(
        average_amount(sum_cents("daily_revenue"), day_count).alias("avg_revenue"),
        rounded_ratio(F.sum("total_orders"), day_count, 0).alias("avg_orders"),
    )
    return weekdays.orderBy(F.asc_nulls_last("day_of_week")).drop("day_of_week")


def unusual_days(
    daily_mart: DataFrame, weeks: int = 8, factor: float = 2.0
) -> DataFrame:
    """Return days with revenue above ``baseline * factor`` or below ``baseline / factor``.

    The baseline is the median for the same day of week over the preceding ``weeks``; days with
    less history are skipped. Dates missing from the mart count as 0, which exposes missed loads.
    """
    calendar = daily_mart.select(
        F.explode(F.sequence(F.min("date"), F.max("date"))).alias("date")
    )
    all_days = calendar.join(
        daily_mart.select("date", "daily_revenue"), "date", "left"
    ).fillna(0.0)
    trailing_window = (
        Window.partitionBy(F.dayofweek("date")).orderBy("date").rowsBetween(-weeks, -1)
    )
    revenue = F.col("daily_revenue")
    baseline = F.col("usual_revenue")
    direction = F.when(revenue > baseline * factor, "high").when(
        revenue * factor < baseline, "low"
    )
    return (
        all_days.withColumn(
            "earlier", F.sort_array(F.collect_list(revenue).over(trailing_window))
        )
        .filter(F.size("earlier") == weeks)
        .select(
            "date", revenue, F.col("earlier")[(weeks - 1) // 2].alias("usual_revenue")
        )
        .withColumn("direction", direction)
        .filter("direction IS NOT NULL")
    )
