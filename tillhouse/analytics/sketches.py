"""Approximate aggregations using sketches whose size is bounded regardless of row count."""

import math
from datetime import datetime
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.clock import month_start
from tillhouse.operators.cleaning import filter_not_null
from tillhouse.operators.distribution import sketch_quantiles
from tillhouse.storage.merge import upsert
from tillhouse.storage.table import Table, Write

# Maps each distinct-count metric in the daily summaries to its source column.
DISTINCT_COUNT_COLUMNS = {
    "invoices": "invoice",
    "customers": "customer_id",
    "products": "stockcode",
}
# 2^14 registers take at most 16 KB and have a standard error of 0.8%.
SKETCH_BITS = 14
LINE_VALUE_QUANTILES = {
    f"p{percent}": Fraction(percent, 100) for percent in (50, 90, 99)
}


def daily_summaries(purchases: DataFrame) -> DataFrame:
    """Compute daily ``line_count`` and HyperLogLog sketches for :data:`DISTINCT_COUNT_COLUMNS`."""

    def build_sketch(name: str) -> Column:
        # Hash first, because the sketch would otherwise ignore empty strings.
        return F.hll_sketch_agg(
            F.when(F.col(name).isNotNull(), F.xxhash64(name)), SKETCH_BITS
        )

    sketches = [
        build_sketch(source).alias(name)
        for name, source in DISTINCT_COUNT_COLUMNS.items()
    ]
    return (
        filter_not_null(purchases, "invoicedate")
        .groupBy(F.to_date("invoicedate").alias("date"))
        .agg(F.count("*").alias("line_count"), *sketches)
    )


def store_daily_summaries(
    purchases: DataFrame, summary_table: Table, run_time: datetime | None = None
) -> Write:
    """Recompute and upsert summaries for the dates in ``purchases``, preserving other dates."""
    return upsert(summary_table, daily_summaries(purchases), ["date"], run_time)


def estimate_distinct_counts(summaries: DataFrame) -> DataFrame:
    """Estimate distinct invoices, customers and products per day, month, year and overall."""
    periods = F.expr(
        "stack(4, 'day', date, 'month', trunc(date, 'month'), 'year', trunc(date, 'year'),"
        " 'all', NULL) AS (grain, period_start)"
    )
    estimates = [
        F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
        for name in DISTINCT_COUNT_COLUMNS
    ]
    return (
        summaries.select("*", periods)
        .groupBy("grain", "period_start")
        .agg(F.sum("line_count").alias("line_count"), *estimates)
    )


def line_value_quantiles(sales: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Estimate median and upper percentiles of line value per country, with the exact maximum."""
    quantiles = sketch_quantiles(
        "line_total", list(LINE_VALUE_QUANTILES.values()), rank_error
    )
    return sales.groupBy("country").agg(
        F.count("*").alias("line_count"),
        *(
            quantiles[index].alias(name)
            for index, name in enumerate(LINE_VALUE_QUANTILES)
        ),
        F.max("line_total").alias("max_value"),
    )


def frequent_products(
    purchases: DataFrame, share: float = 0.004, error: float = 0.001
) -> DataFrame:
    """Find each month's heavy hitters: stock codes on at least ``share`` of its line items.

    Estimates are off by at most ``error`` times the monthly line count, so codes up to ``error``
    below ``share`` may also be returned. Only one sketch per task and month is shuffled.
    """
    # Sketch error is at most 3.5 / capacity of the rows: error / 2 on either side of the threshold.
    capacity = math.ceil(7 / error)
    threshold = share - error / 2
    top_k = F.expr(f"approx_top_k(stockcode, {math.ceil(1 / threshold)}, {capacity})")
    return (
        filter_not_null(purchases, "stockcode", "invoicedate")
        .groupBy(month_start("invoicedate").alias("month_start"))
        .agg(top_k.alias("top"), F.count("*").alias("month_lines"))
        .select(
            "month_start",
            F.inline("top").alias("stockcode", "estimated_lines"),
            "month_lines",
        )
        .filter(F.col("estimated_lines") >= F.col("month_lines") * threshold)
    )
