"""Price history, outliers and elasticity for each stock code."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.cleaning import filter_not_null
from tillhouse.operators.distribution import exact_quantiles
from tillhouse.operators.joins import skew_safe_join, prefilter_by_keys
from tillhouse.operators.ordering import build_validity_periods
from tillhouse.storage.workspace import materialize

# Fitted coefficients below this magnitude are treated as floating-point noise.
_EPSILON = 1e-9


def product_price_history(purchases: DataFrame) -> DataFrame:
    """Build each stock code's price history as validity periods.

    The daily price is the most frequent price that day, with ties broken by the highest price.
    Days without sales do not end a period.
    """
    daily_prices = (
        filter_not_null(purchases, "stockcode", "invoicedate")
        .groupBy("stockcode", F.to_date("invoicedate").alias("day"), "price")
        .count()
        .groupBy("stockcode", "day")
        .agg(F.max(F.struct("count", "price"))["price"].alias("price"))
    )
    periods = build_validity_periods(daily_prices, "stockcode", "day", "price")
    return periods.withColumnRenamed("observations", "selling_days")


def price_outliers(purchases: DataFrame, factor: int = 5) -> DataFrame:
    """Return lines priced above ``median * factor`` or below ``median / factor`` for their code.

    Outliers are detected on distinct prices, then a second scan selects the matching lines.
    """
    join_keys = ["stockcode", "price"]
    lines = filter_not_null(purchases, "stockcode")
    prices = materialize(
        lines.groupBy(*join_keys).count().withColumn("rounded", F.round("price", 4))
    )
    quantiles = {"median_price": Fraction(1, 2)}
    medians = exact_quantiles(
        prices, "rounded", quantiles, ["stockcode"], weight="count"
    )

    def exceeds_by_factor(larger: str, smaller: str) -> Column:
        # Round after multiplying so that equal decimal values also compare equal as doubles.
        return F.col(larger) > F.round(F.col(smaller) * factor, 4)

    direction = F.when(exceeds_by_factor("rounded", "median_price"), "high").when(
        exceeds_by_factor("median_price", "rounded"), "low"
    )
    classified_prices = skew_safe_join(prices, medians, "stockcode").withColumn(
        "direction", direction
    )
    outliers = materialize(filter_not_null(classified_prices, "direction"))
    return (
        prefilter_by_keys(lines, outliers, join_keys, outliers.count())
        .join(outliers, join_keys)
        .selectExpr(
            "invoice",
            "stockcode",
            "invoicedate",
            "rounded AS price",
            "median_price",
            "direction",
        )
    )


def price_elasticity(sales: DataFrame, min_lines: int = 30) -> DataFrame:
    """Fit ln(quantity) = intercept + elasticity * ln(price) per stock code by least squares.

    Codes need at least ``min_lines`` sales lines and two distinct prices. Each fit is merged from
    partially aggregated moments, so no task has to hold all of a code's lines.
    """
    y, x = F.log("quantity"), F.log("price")

    def zero_if_negligible(coefficient: Column) -> Column:
        return F.when(F.abs(coefficient) < _EPSILON, 0.0).otherwise(coefficient)

    return (
        filter_not_null(sales, "stockcode")
        .groupBy("stockcode")
        .agg(
            F.count("*").alias("line_count"),
            F.count_distinct("price").alias("price_count"),
            zero_if_negligible(F.regr_slope(y, x)).alias("elasticity"),
            zero_if_negligible(F.regr_intercept(y, x)).alias("intercept"),
        )
        .filter((F.col("line_count") >= min_lines) & (F.col("price_count") > 1))
    )
