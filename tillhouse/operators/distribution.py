"""Exact ranks and quantiles without sorting an entire table or group in a single task.

Both rely on cumulative row counts. Rows are first counted per distinct value, and the values are
assigned to logarithmic bins, each under 1% wide. Each bin is sorted independently and offset by
the row count of the preceding bins. Binning needs no sampling pass, and fewer than 12,000 bins
cover the 64-bit integer range.

This works well for counts and monetary amounts. They are discrete, so each bin holds few distinct
values regardless of the row count.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from fractions import Fraction
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.joins import join_null_safe
from tillhouse.storage.workspace import materialize

_BINS_PER_LOG_UNIT = 128


def add_ranks(df: DataFrame, ranks: Mapping[str, str]) -> DataFrame:
    """Add a one-based descending rank for each ``rank column: measure`` entry in ``ranks``.

    Ties share a rank and leave a gap, as in SQL ``RANK``. Null measures get a null rank.
    """
    ranked = df = materialize(df)
    values = df.unpivot([], sorted(set(ranks.values())), "_measure", "_value")
    cumulative = _cumulative_counts(values, "_value", ["_measure"])
    cumulative = materialize(cumulative) if len(ranks) > 1 else cumulative
    rank = F.expr("int(_total - _through + 1)")
    for name, measure in ranks.items():
        lookup = cumulative.filter(F.col("_measure") == measure).select(
            "_value", rank.alias(name)
        )
        ranked = ranked.join(lookup, F.col(measure) == F.col("_value"), "left").drop(
            "_value"
        )
    return ranked


def exact_quantiles(
    df: DataFrame,
    value_col: str,
    probabilities: Mapping[str, Fraction],
    keys: Sequence[str],
    weight: str | None = None,
) -> DataFrame:
    """Compute the count ``n`` and exact quantiles of ``value_col`` per group, dropping nulls.

    The quantile at probability p is the value at ascending position ceil(p * n). It is always an
    observed value, never interpolated. ``weight`` optionally names a frequency weight column.
    ``df`` is scanned twice, so materialize it first if it is expensive to compute.
    """
    positions = {
        name: F.expr(
            f"greatest((_total * {p.numerator} - 1) div {p.denominator} + 1, 1)"
        )
        for name, p in probabilities.items()
    }

    def contains_quantile(bin_start: Column, bin_end: Column) -> Column:
        return reduce(
            or_, (pos.between(bin_start + 1, bin_end) for pos in positions.values())
        )

    aggs = [
        F.min(F.when(F.col("_through") >= position, F.col(value_col))).alias(name)
        for name, position in positions.items()
    ]
    cumulative = _cumulative_counts(df, value_col, keys, weight, contains_quantile)
    return cumulative.groupBy(*keys).agg(F.max("_total").alias("n"), *aggs)


def sketch_quantiles(
    value_col: str, probabilities: Sequence[Fraction], rank_error: float
) -> Column:
    """Aggregate to an array of approximate quantiles, accurate to ``rank_error * n`` ranks."""
    # Merging sketches across tasks adds error, so use a higher accuracy than requested.
    accuracy = math.ceil(10 / rank_error)
    return F.percentile_approx(value_col, [float(p) for p in probabilities], accuracy)


def approximate_quantiles(
    df: DataFrame,
    value_col: str,
    probabilities: Mapping[str, Fraction],
    keys: Sequence[str],
    rank_error: float,
) -> DataFrame:
    """Approximate :func:`exact_quantiles` in one aggregation, within ``rank_error * n`` ranks."""
    sketch = sketch_quantiles(value_col, list(probabilities.values()), rank_error)
    aggs = [sketch[index].alias(name) for index, name in enumerate(probabilities)]
    return (
        df.filter(F.col(value_col).isNotNull())
        .groupBy(*keys)
        .agg(F.count("*").alias("n"), *aggs)
    )


def _cumulative_counts(
    df: DataFrame,
    value_col: str,
    keys: Sequence[str],
    weight: str | None = None,
    bin_filter: Callable[[Column, Column], Column] | None = None,
) -> DataFrame:
    """Return the cumulative count (``_through``) and group total (``_total``) per group and value.

    ``bin_filter`` takes the cumulative counts before and after a bin and returns whether to keep it.
    """
    measure = F.col(value_col)
    bin_id = F.floor(F.signum(measure) * F.log1p(F.abs(measure)) * _BINS_PER_LOG_UNIT)
    binned = df.filter(measure.isNotNull()).withColumn("_band", bin_id)
    row_count = F.sum(weight) if weight else F.count("*")
    counts = binned.groupBy(*keys, "_band", value_col).agg(row_count.alias("_rows"))
    group_window = Window.partitionBy(*keys)
    bins = (
        binned.groupBy(*keys, "_band")
        .agg(row_count.alias("_size"))
        .withColumns(
            {
                "_below": F.sum("_size").over(group_window.orderBy("_band"))
                - F.col("_size"),
                "_total": F.sum("_size").over(group_window),
            }
        )
    )
    if bin_filter is not None:
        bins = bins.filter(
            bin_filter(F.col("_below"), F.col("_below") + F.col("_size"))
        )
    bin_window = Window.partitionBy(*keys, "_band").orderBy(value_col)
    cumulative = (F.col("_below") + F.sum("_rows").over(bin_window)).alias("_through")
    return join_null_safe(counts, bins, [*keys, "_band"]).select(
        *keys, value_col, cumulative, "_total"
    )
