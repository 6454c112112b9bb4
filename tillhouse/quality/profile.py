"""Data profiling for any table. Each profile takes a single scan."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions import quoted
from tillhouse.functions.money import rounded_ratio


def table_profile(rows: DataFrame) -> DataFrame:
    """Return one row per column with its position, type, and the table's row and column counts."""
    data_types = F.lit([data_type for _, data_type in rows.dtypes])
    return (
        rows.agg(F.count("*").alias("row_count"))
        .select(
            "row_count", F.posexplode(F.lit(rows.columns)).alias("index", "column_name")
        )
        .select(
            "column_name",
            (F.col("index") + 1).alias("position"),
            data_types[F.col("index")].alias("data_type"),
            "row_count",
            F.lit(len(rows.columns)).alias("column_count"),
        )
    )


def null_count_expressions(columns: list[str]) -> list[str]:
    """Build SQL aggregates that count the nulls in each column, aliased to the column name."""
    return [f"count(*) - count({name}) AS {name}" for name in map(quoted, columns)]


def null_counts(rows: DataFrame) -> DataFrame:
    """Return a single row with each column's null count. NaN and blank strings are not null."""
    return rows.selectExpr(*null_count_expressions(rows.columns))


def null_rates(rows: DataFrame) -> DataFrame:
    """Return the null count and null percentage of each column that contains nulls."""
    counts = rows.selectExpr("count(*) AS _rows", *null_count_expressions(rows.columns))
    percentage = rounded_ratio(F.col("null_count") * 100, "_rows", 2)
    return (
        counts.unpivot("_rows", None, "column_name", "null_count")
        .filter("null_count > 0")
        .select("column_name", "null_count", percentage.alias("null_pct"))
    )


def duplicate_count(rows: DataFrame) -> DataFrame:
    """Return a single row with the total, distinct and duplicate row counts."""
    grouped = rows.groupBy(*map(quoted, rows.columns)).agg(
        F.count("*").alias("_copies")
    )
    counts = grouped.selectExpr(
        "nvl(sum(_copies), 0) AS total_rows", "count(*) AS distinct_rows"
    )
    return counts.withColumn("duplicate_rows", F.expr("total_rows - distinct_rows"))
