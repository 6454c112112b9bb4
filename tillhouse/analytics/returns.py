"""Analytics on cancellations, most of which silver drops because of their negative quantity."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.clock import month_start
from tillhouse.functions.lines import has_valid_price, is_cancellation
from tillhouse.functions.money import from_cents, line_amount, sum_cents
from tillhouse.operators import cleaning
from tillhouse.operators.cleaning import exclude_anonymous, filter_not_null
from tillhouse.operators.joins import join_as_of, prefilter_by_keys
from tillhouse.storage.workspace import materialize


def stock_movements(bronze: DataFrame) -> DataFrame:
    """Return sales plus cancellations of either sign, with positive ``units`` and ``amount``."""
    quantity = F.col("quantity")
    is_stock_movement = (quantity > 0) | (is_cancellation() & (quantity < 0))
    lines = cleaning.conform_bronze(bronze).filter(
        has_valid_price() & is_stock_movement
    )
    return (
        cleaning.flag_cancelled(cleaning.deduplicate(cleaning.fill_missing(lines)))
        .withColumn("units", F.abs(quantity.cast("bigint")))
        .withColumn("amount", line_amount("units", "price"))
    )


def net_revenue_monthly(bronze: DataFrame) -> DataFrame:
    """Compute gross, cancelled and net revenue per month and country.

    Cancellations are attributed to the month they occur in, not that of the original sale.
    """
    cancelled_cents = sum_cents("amount", F.col("is_cancelled"))
    gross_cents = sum_cents("amount", ~F.col("is_cancelled"))
    return (
        stock_movements(bronze)
        .groupBy(month_start("invoicedate").alias("month_start"), "country")
        .agg(
            from_cents(gross_cents).alias("gross_revenue"),
            from_cents(cancelled_cents).alias("cancelled_revenue"),
            from_cents(gross_cents - cancelled_cents).alias("net_revenue"),
        )
    )


def product_return_rates(bronze: DataFrame) -> DataFrame:
    """Compute units sold, units cancelled and return rate (null if no sales) per stock code."""
    return (
        filter_not_null(stock_movements(bronze), "stockcode")
        .groupBy("stockcode")
        .agg(
            F.expr("sum(if(is_cancelled, 0, units)) AS units_sold"),
            F.expr("sum(if(is_cancelled, units, 0)) AS units_cancelled"),
            F.expr(
                "count(DISTINCT if(is_cancelled, invoice, NULL)) AS cancelling_invoices"
            ),
        )
        .withColumn("return_rate", F.try_divide("units_cancelled", "units_sold"))
    )


def match_cancellations(bronze: DataFrame) -> DataFrame:
    """Match each cancellation to the customer's most recent prior purchase of the product.

    Timestamp ties are broken by highest invoice, then highest price. Unmatched cancellations
    are kept with null purchase columns.
    """
    join_keys = ["customer_id", "stockcode"]

    def filter_matchable(lines: DataFrame) -> DataFrame:
        return filter_not_null(exclude_anonymous(lines), "stockcode", "invoicedate")

    cancellations = materialize(
        filter_matchable(cleaning.cancellation_lines(bronze))
        .select("invoice", "stockcode", "customer_id", "invoicedate")
        .distinct()
    )
    purchases = filter_matchable(cleaning.purchase_lines(bronze)).selectExpr(
        *join_keys,
        "invoicedate AS sale_date",
        "invoice AS sale_invoice",
        "price AS sale_price",
    )
    candidates = prefilter_by_keys(
        purchases, cancellations, join_keys, cancellations.count()
    )
    return join_as_of(
        cancellations, candidates, join_keys, "invoicedate", "sale_date"
    ).select(
        *cancellations.columns,
        "sale_invoice",
        "sale_date",
        "sale_price",
        F.datediff("invoicedate", "sale_date").alias("days_between"),
    )
