"""Retention and repeat purchase analysis for identified customers.

Lines are first aggregated to one row per customer and month or day, so window partition size is
bounded by the number of periods, even for the most active customer.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.clock import month_start
from tillhouse.functions.money import from_cents, sum_cents
from tillhouse.operators.cleaning import exclude_anonymous, filter_not_null
from tillhouse.operators.joins import attach_scalars
from tillhouse.storage.workspace import materialize


def cohort_retention(purchases: DataFrame) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by first purchase month."""
    cohort_month = F.min("visit").over(Window.partitionBy("customer_id"))
    months_since = (
        F.months_between("visit", "cohort_month").cast("int").alias("months_since")
    )
    # The whole cohort is active in its first month, so the maximum equals the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return (
        _distinct_customer_periods(purchases, month_start("invoicedate"))
        .withColumn("cohort_month", cohort_month)
        .groupBy("cohort_month", months_since)
        .agg(F.count("*").alias("active_customers"))
        .withColumn("cohort_size", cohort_size)
        .withColumn("retention", F.expr("active_customers / cohort_size"))
    )


def repurchase_intervals(purchases: DataFrame) -> DataFrame:
    """Compute the mean, median and maximum gap for each customer with multiple purchase days."""
    previous_date = F.lag("visit").over(
        Window.partitionBy("customer_id").orderBy("visit")
    )
    median = F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY gap)")
    return (
        _distinct_customer_periods(purchases, F.to_date("invoicedate"))
        .withColumn("gap", F.datediff("visit", previous_date))
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("purchase_days"),
            F.max("visit").alias("last_purchase_date"),
            F.avg("gap").alias("mean_gap_days"),
            median.cast("int").alias("median_gap_days"),
            F.max("gap").alias("max_gap_days"),
        )
        .filter("purchase_days > 1")
    )


def customer_flows(sales: DataFrame) -> DataFrame:
    """Aggregate customer counts and revenue by month and lifecycle ``status``.

    A customer is ``new`` in their first month, ``retained`` if they also bought the month before,
    and ``returned`` after a gap. They count as ``lapsed`` in the first month of inactivity, with
    the previous month's revenue reported as lost revenue.
    """
    customer_window = Window.partitionBy("customer_id").orderBy("month")
    previous_month = F.lag("month").over(customer_window)
    next_month = F.lead("month").over(customer_window)
    status = (
        F.when(previous_month.isNull(), "new")
        .when(previous_month == F.add_months("month", -1), "retained")
        .otherwise("returned")
    )
    monthly_totals = materialize(
        filter_not_null(exclude_anonymous(sales), "invoicedate")
        .groupBy("customer_id", month_start("invoicedate").alias("month"))
        .agg(sum_cents().alias("cents"))
        .withColumns(
            {
                "came_as": status,
                "stays": next_month.eqNullSafe(F.add_months("month", 1)),
            }
        )
        .groupBy("month", "came_as", "stays")
        .agg(F.count("*").alias("customers"), F.sum("cents").alias("cents"))
    )
    stack_expr = (
        "stack(2, month, came_as, if(stays, NULL, add_months(month, 1)), 'lapsed')"
    )
    return (
        attach_scalars(
            monthly_totals, monthly_totals.agg(F.max("month").alias("last_month"))
        )
        .selectExpr("*", f"{stack_expr} AS (month_start, status)")
        .filter("month_start <= last_month")
        .groupBy("month_start", "status")
        .agg(
            F.sum("customers").alias("customers"),
            from_cents(F.sum("cents")).alias("revenue"),
        )
    )


def _distinct_customer_periods(purchases: DataFrame, period: Column) -> DataFrame:
    dated_purchases = filter_not_null(exclude_anonymous(purchases), "invoicedate")
    return dated_purchases.select("customer_id", period.alias("visit")).distinct()
