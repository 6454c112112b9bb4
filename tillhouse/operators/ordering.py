"""Top-N queries, running totals and validity periods."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from tillhouse.functions import ColumnOrName
from tillhouse.schema import BIGINT
from tillhouse.storage.workspace import materialize


def preview(
    df: DataFrame,
    count: int = 10,
    columns: Sequence[str] = ("*",),
    order_by: Sequence[ColumnOrName] = (),
) -> DataFrame:
    """Return the first ``count`` rows by ``order_by``, or arbitrary rows if no order is given."""
    return (df.orderBy(*order_by) if order_by else df).limit(count).select(*columns)


def top_n_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[ColumnOrName], count: int
) -> DataFrame:
    """Return the first ``count`` rows of each group, with their 1-based ``position``.

    Spark limits each task to ``count`` rows per group before the shuffle.
    """
    position = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn("position", position).filter(F.col("position") <= count)


def add_running_totals(
    df: DataFrame, order_by: Sequence[ColumnOrName], amount: str
) -> DataFrame:
    """Add ``position``, ``running_total`` and ``grand_total`` for the integer column ``amount``.

    ``order_by`` must order the rows without ties. The rows are range-partitioned and summed in
    parallel; only one subtotal per partition is collected to compute the partition offsets.
    """
    partitioned_df = materialize(
        df.repartitionByRange(*order_by).withColumn("_range", F.spark_partition_id())
    )
    subtotal = F.coalesce(F.sum(amount), F.lit(0))
    subtotals = sorted(
        partitioned_df.groupBy("_range").agg(F.count("*"), subtotal).collect()
    )
    num_partitions = subtotals[-1][0] + 1 if subtotals else 0
    row_counts = [0] * num_partitions
    sums = [0] * num_partitions
    for partition_id, row_count, total in subtotals:
        row_counts[partition_id], sums[partition_id] = row_count, int(total)

    def get_partition_offset(values: list[int], data_type: DataType) -> Column:
        offsets = ", ".join(map(str, accumulate(values, initial=0)))
        return F.expr(f"array({offsets})[_range]").cast(data_type)

    sum_type = partitioned_df.agg(subtotal).schema[0].dataType
    window = Window.partitionBy("_range").orderBy(*order_by)
    return partitioned_df.withColumns(
        {
            "position": get_partition_offset(row_counts, BIGINT)
            + F.row_number().over(window),
            "running_total": get_partition_offset(sums, sum_type)
            + F.sum(amount).over(window),
            "grand_total": F.lit(str(sum(sums))).cast(sum_type),
        }
    ).drop("_range")


def build_validity_periods(
    df: DataFrame, key: str, time_col: str, state_col: str
) -> DataFrame:
    """Collapse each key's consecutive rows with the same state into an SCD Type 2 validity period.

    ``df`` has one row per key and day or month, so the date range bounds the size of each sort.
    The result has the key, ``valid_from``, ``valid_to`` (the next period's start, null for the
    last), the state and the period's number of ``observations``.
    """
    key_window = Window.partitionBy(key)
    time_window = key_window.orderBy(time_col)
    period_starts_df = df.withColumns(
        {
            "_step": F.row_number().over(time_window),
            "_end": F.count("*").over(key_window) + 1,
            "_same": F.lag(state_col).over(time_window).eqNullSafe(F.col(state_col)),
        }
    ).filter("_step = 1 OR NOT _same")
    return period_starts_df.select(
        key,
        F.col(time_col).alias("valid_from"),
        F.lead(time_col).over(time_window).alias("valid_to"),
        state_col,
        (F.coalesce(F.lead("_step").over(time_window), "_end") - F.col("_step")).alias(
            "observations"
        ),
    )
