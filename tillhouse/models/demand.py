"""Weekly demand forecasts per product.

Most products have intermittent demand, so the forecast uses the median, which minimizes absolute
error. The trailing window size, up to the full history, is selected by backtesting.
"""

import logging
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.cleaning import filter_not_null
from tillhouse.storage.workspace import materialize

log = logging.getLogger(__name__)

# Further candidates are generated by doubling the window until it covers the full history.
CANDIDATE_WINDOWS = (8, 13)
BACKTEST_FOLDS = 3


def demand_forecast(sales: DataFrame, cutoff: date, weeks: int = 4) -> DataFrame:
    """Return forecast and actual units for ``weeks`` weeks starting at ``cutoff``.

    Only products sold before the cutoff are included.
    """
    series = _build_weekly_series(sales, cutoff, weeks)
    window_size = _select_best_window(series, weeks)
    log.info("Forecasting the median of the last %d weeks", window_size)
    forecasts = series.select(
        "*", _trailing_median(F.lit(0), window_size).alias("forecast_units")
    )
    return forecasts.withColumn("week", F.explode(F.lit(list(range(weeks))))).select(
        "stockcode",
        F.date_add(F.lit(cutoff), F.col("week") * 7).alias("week_start"),
        F.expr("units[week - first_week] AS actual_units"),
        "forecast_units",
    )


def _build_weekly_series(sales: DataFrame, cutoff: date, weeks: int) -> DataFrame:
    """Build a zero-filled array of weekly ``units`` per product, starting at its ``first_week``.

    Week numbers are relative to the cutoff.
    """
    week = F.floor(F.datediff("invoicedate", F.lit(cutoff)) / 7)
    sparse = (
        filter_not_null(sales, "stockcode", "invoicedate")
        .filter(week < weeks)
        .groupBy("stockcode", week.cast("int").alias("week"))
        .agg(F.sum("quantity").alias("units"))
        .groupBy("stockcode")
        .agg(
            F.min("week").alias("first_week"),
            F.map_from_entries(F.collect_list(F.struct("week", "units"))).alias("sold"),
        )
        .filter("first_week < 0")
    )
    units = f"transform(sequence(first_week, {weeks - 1}), week -> nvl(sold[week], 0)) AS units"
    return materialize(sparse.selectExpr("stockcode", "first_week", units))


def _trailing_median(origin: Column, window_size: int) -> Column:
    """Return the lower median of up to ``window_size`` weeks preceding week ``origin``."""
    available_weeks = origin - F.col("first_week")
    length = F.least(available_weeks, F.lit(window_size))
    sorted_units = F.sort_array(F.slice("units", available_weeks - length + 1, length))
    return sorted_units[F.shiftright(length - 1, 1)].cast("double")


def _select_best_window(series: DataFrame, weeks: int) -> int:
    """Return the window size with the lowest absolute backtest error just before the cutoff."""
    history = -(series.agg(F.min("first_week")).first()[0] or 0)
    windows = list(CANDIDATE_WINDOWS)
    while windows[-1] < history:
        windows.append(min(2 * windows[-1], history))
    origin = F.col("origin")
    origins = F.lit([-weeks * fold for fold in range(1, BACKTEST_FOLDS + 1)])
    backtests = (
        series.withColumn("origin", F.explode(origins))
        .filter("first_week < origin")
        .withColumns(
            {f"span_{window}": _trailing_median(origin, window) for window in windows}
        )
        .withColumn(
            "actual", F.expr(f"explode(slice(units, origin - first_week + 1, {weeks}))")
        )
    )
    errors = backtests.selectExpr(
        *(f"nvl(sum(abs(span_{w} - actual)), 0)" for w in windows)
    )
    return min(zip(errors.first(), windows))[1]
