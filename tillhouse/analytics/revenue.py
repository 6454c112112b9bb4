"""Revenue analytics by order, period and time of day."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillhouse.functions.clock import month_start
from tillhouse.functions.money import (
    INTEGER_DECIMAL_TYPE,
    from_cents,
    average_amount,
    rounded_ratio,
    unrounded_ratio,
    sum_cents,
    sum_money,
)
from tillhouse.operators.cleaning import filter_not_null
from tillhouse.operators.distribution import exact_quantiles
from tillhouse.operators.joins import attach_scalars, join_null_safe
from tillhouse.quality.loads import ON_TIME_DAYS, load_delay_days
from tillhouse.schema import ANONYMOUS_CUSTOMER_ID, MONTH_COLUMNS
from tillhouse.storage.workspace import materialize

DAYS_PER_WEEK = 7
FOUR_WEEK_DAYS = 28


def order_value_by_country(sales: DataFrame) -> DataFrame:
    """Compute the mean, median, 90th percentile and maximum invoice total per country."""
    orders = (
        filter_not_null(sales, "invoice")
        .groupBy("country", "invoice")
        .agg(sum_cents().alias("cents"), F.count("*").alias("lines"))
    )
    value_counts = materialize(
        orders.groupBy("country", "cents").agg(
            F.count("*").alias("orders"), F.sum("lines").alias("lines")
        )
    )
    totals = value_counts.groupBy("country").agg(
        F.sum(F.expr("cents * orders")).alias("cents"), F.sum("lines").alias("lines")
    )
    probabilities = {
        "median": Fraction(1, 2),
        "p90": Fraction(9, 10),
        "max": Fraction(1),
    }
    quantiles = exact_quantiles(
        value_counts, "cents", probabilities, ["country"], weight="orders"
    )
    return join_null_safe(quantiles, totals, ["country"]).select(
        "country",
        F.col("n").alias("orders"),
        average_amount("cents", "n").alias("avg_order_value"),
        *(from_cents(name).alias(f"{name}_order_value") for name in probabilities),
        rounded_ratio("lines", "n", 2).alias("avg_lines"),
    )


def revenue_rollup(sales: DataFrame) -> DataFrame:
    """Roll up revenue, orders and customers by country-month, month, year and grand total.

    Distinct counts are recomputed at each ``level``. Line items are pre-aggregated to orders
    because the rollup expands each input row into twelve.
    """
    group_keys = [*MONTH_COLUMNS, "country"]
    orders = sales.groupBy(*group_keys, "invoice", "customer_id").agg(
        sum_cents().alias("cents")
    )
    level = F.lit(["country", "month", "year", "total"])[F.bit_count(F.grouping_id())]
    totals = orders.rollup(*group_keys).agg(
        level.alias("level"),
        from_cents(F.sum("cents")).alias("revenue"),
        F.count_distinct("invoice").alias("orders"),
        F.count_distinct("customer_id").alias("customers"),
    )
    return totals.select("level", *group_keys, "revenue", "orders", "customers")


def country_monthly_growth(sales: DataFrame) -> DataFrame:
    """Compute monthly revenue, revenue share, and MoM and YoY growth ratios per country.

    The ratios look back one and twelve calendar months, and are null if that month had no sales.
    """
    monthly_revenue = (
        filter_not_null(sales, "invoicedate")
        .groupBy("country", month_start("invoicedate").alias("month_start"))
        .agg(sum_cents().alias("cents"))
    )
    month_index = F.year("month_start") * 12 + F.month("month_start")
    country_window = Window.partitionBy("country").orderBy(month_index)

    def compute_revenue_ratio(window: WindowSpec) -> Column:
        return unrounded_ratio("cents", F.sum("cents").over(window))

    return monthly_revenue.select(
        "country",
        "month_start",
        from_cents("cents").alias("revenue"),
        compute_revenue_ratio(Window.partitionBy("month_start")).alias("month_share"),
        compute_revenue_ratio(country_window.rangeBetween(-1, -1)).alias("month_ratio"),
        compute_revenue_ratio(country_window.rangeBetween(-12, -12)).alias(
            "year_ratio"
        ),
    )


def revenue_bridge(sales: DataFrame) -> DataFrame:
    """Decompose year-over-year revenue change into four additive components.

    For a stock code sold in both years, ``volume_effect`` is the change in units valued at the
    prior year's average price, and ``price_effect`` is the remaining change. ``new_products`` and
    ``dropped_products`` cover stock codes sold in only one of the two years.
    """
    group_keys = ["stockcode", "invoice_year"]
    grouped_sales = filter_not_null(sales, "invoicedate").groupBy(*group_keys)
    yearly = grouped_sales.agg(
        F.sum("quantity").alias("units"), sum_cents().alias("cents")
    )
    # Emit each year's metrics twice: as current values, and as prior-year values for the next year.
    zeros_sql = f"0L, CAST(0 AS {INTEGER_DECIMAL_TYPE})"
    stack_sql = f"stack(2, invoice_year, units, cents, {zeros_sql}, invoice_year + 1, {zeros_sql}, units, cents)"
    at_old_price = (unrounded_ratio("old_cents", "old_units") * F.col("units")).cast(
        INTEGER_DECIMAL_TYPE
    )
    metric_cols = ["units", "cents", "old_units", "old_cents"]
    products = (
        yearly.selectExpr(
            "stockcode", f"{stack_sql} AS (invoice_year, {', '.join(metric_cols)})"
        )
        .groupBy(*group_keys)
        .agg(*(F.sum(name).alias(name) for name in metric_cols))
        .withColumn("at_old_price", at_old_price)
    )
    components = {
        "previous_revenue": "old_cents",
        "volume_effect": "if(units > 0 AND old_units > 0, at_old_price - old_cents, 0)",
        "price_effect": "if(units > 0 AND old_units > 0, cents - at_old_price, 0)",
        "new_products": "if(old_units = 0, cents, 0)",
        "dropped_products": "if(units = 0, -old_cents, 0)",
        "revenue": "cents",
    }
    is_comparable = F.expr("sum(units) > 0 AND sum(old_units) > 0 AS comparable")
    agg_exprs = [
        from_cents(F.sum(F.expr(sql))).alias(name) for name, sql in components.items()
    ]
    bridge = products.groupBy("invoice_year").agg(is_comparable, *agg_exprs)
    return bridge.filter("comparable").drop("comparable")


def rolling_daily_trends(sales: DataFrame) -> DataFrame:
    """Compute rolling revenue and active customers for every day from the first to the last sale.

    A customer is active for 28 days after a purchase or until their next purchase date, whichever
    is sooner. A customer's intervals never overlap, so summing gives an exact distinct count.
    """
    next_purchase = F.lead("day").over(Window.partitionBy("customer_id").orderBy("day"))
    spans = materialize(
        filter_not_null(sales, "invoicedate")
        .groupBy("customer_id", F.to_date("invoicedate").alias("day"))
        .agg(sum_cents().alias("cents"))
        .withColumn(
            "span", F.least(F.datediff(next_purchase, "day"), F.lit(FOUR_WEEK_DAYS))
        )
        .groupBy("day", "span")
        .agg(
            F.sum("cents").alias("cents"),
            F.count_if(F.col("customer_id") != ANONYMOUS_CUSTOMER_ID).alias(
                "customers"
            ),
        )
    )

    def sum_trailing(days: Column | int, col_name: str) -> Column:
        return F.sum(F.when(F.col("age") < days, F.col(col_name)))

    rolling_totals = (
        spans.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.lit(FOUR_WEEK_DAYS - 1)))
        )
        .groupBy(F.date_add("day", "age").alias("date"))
        .agg(
            sum_trailing(1, "cents").alias("daily_revenue"),
            sum_trailing(DAYS_PER_WEEK, "cents").alias("revenue_7d"),
            sum_trailing(FOUR_WEEK_DAYS, "cents").alias("revenue_28d"),
            sum_trailing(F.col("span"), "customers").alias("customers_28d"),
        )
    )
    date_spine = spans.select(
        F.explode(F.sequence(F.min("day"), F.max("day"))).alias("date")
    )
    ytd_window = Window.partitionBy(F.year("date")).orderBy("date")
    return (
        date_spine.join(rolling_totals, "date", "left")
        .fillna(0)
        .select(
            "date",
            from_cents("daily_revenue").alias("daily_revenue"),
            from_cents("revenue_7d").alias("revenue_7d"),
            from_cents("revenue_28d").alias("revenue_28d"),
            from_cents(F.sum("daily_revenue").over(ytd_window)).alias("revenue_ytd"),
            "customers_28d",
        )
    )


def hour_weekday_profile(sales: DataFrame) -> DataFrame:
    """Aggregate line items, orders, revenue and revenue share by weekday (1 is Sunday) and hour."""
    hourly_totals = materialize(
        filter_not_null(sales, "invoicedate")
        .groupBy("day_of_week", "invoice_hour")
        .agg(
            F.count("*").alias("line_count"),
            F.count_distinct("invoice").alias("orders"),
            sum_cents().alias("cents"),
        )
    )
    return (
        attach_scalars(
            hourly_totals, hourly_totals.agg(F.sum("cents").alias("all_cents"))
        )
        .withColumn("revenue", from_cents("cents"))
        .withColumn("revenue_share", unrounded_ratio("cents", "all_cents"))
        .drop("cents", "all_cents")
    )


def revenue_restatements(sales: DataFrame) -> DataFrame:
    """Find days whose revenue was restated by late-arriving data, with the last ingestion date."""
    is_late = load_delay_days() > ON_TIME_DAYS
    return (
        filter_not_null(sales, "invoicedate")
        .groupBy(F.to_date("invoicedate").alias("date"))
        .agg(
            from_cents(sum_cents() - sum_cents(where=is_late)).alias("first_revenue"),
            sum_money(where=is_late).alias("late_revenue"),
            F.count_if(is_late).alias("late_lines"),
            sum_money().alias("final_revenue"),
            F.max("_ingestion_date").alias("settled_on"),
        )
        .filter("late_lines > 0")
    )
