"""The daily mart."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.money import from_cents, average_amount
from tillhouse.marts.orders import aggregate_order_totals
from tillhouse.operators.joins import join_null_safe
from tillhouse.schema import BIGINT, DATE, DOUBLE, INT, TEXT

COLUMN_TYPES = {
    "date": DATE,
    "total_orders": BIGINT,
    "unique_customers": BIGINT,
    "total_items": BIGINT,
    "daily_revenue": DOUBLE,
    "avg_order_value": DOUBLE,
    "unique_products_sold": BIGINT,
    "countries_with_orders": BIGINT,
    "day_of_week": INT,
    "day_name": TEXT,
    "month": INT,
    "year": INT,
}


def add_calendar(days: DataFrame) -> DataFrame:
    """Add the day of week (1 is Sunday), English day name, month and year of ``date``."""
    return days.withColumns(
        {
            "day_of_week": F.dayofweek("date"),
            "day_name": F.date_format("date", "EEEE"),
            "month": F.month("date"),
            "year": F.year("date"),
        }
    )


def daily_trends(sales: DataFrame) -> DataFrame:
    """Return one row per day with sales; sales without a timestamp are grouped under a null date.

    ``avg_order_value`` is the mean per line item, not per invoice.
    """
    date = F.to_date("invoicedate").alias("date")
    total_cents = F.sum("cents")
    orders = aggregate_order_totals(sales, date)
    daily_totals = orders.groupBy("date").agg(
        F.count_distinct("invoice").alias("total_orders"),
        F.count_distinct("customer_id").alias("unique_customers"),
        F.sum("units").alias("total_items"),
        from_cents(total_cents).alias("daily_revenue"),
        average_amount(total_cents, F.sum("lines")).alias("avg_order_value"),
        F.count_distinct("country").alias("countries_with_orders"),
    )
    product_counts = sales.groupBy(date).agg(
        F.count_distinct("stockcode").alias("unique_products_sold")
    )
    return add_calendar(join_null_safe(daily_totals, product_counts, ["date"])).select(
        *COLUMN_TYPES
    )
