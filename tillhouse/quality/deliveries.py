"""Pre-ingestion checks on source files.

The checks take two DataFrames: ``files`` has one row per file with its header, and ``lines`` has
the raw data lines. ``read_files_and_raw_lines`` builds both from a landing directory.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.names import normalize_name_column
from tillhouse.operators.cleaning import filter_not_null
from tillhouse.schema import BUSINESS_COLUMNS


def landing_schema_drift(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Compare the column names of each ``.csv`` file that has a header with the expected schema.

    ``status`` is the most severe of ``collision``, ``missing``, ``extra``, ``reordered`` and
    ``ok``, and ``line_count`` is the number of affected lines.
    """
    literal_separator = F.concat(F.lit(r"\Q"), "field_sep", F.lit(r"\E"))
    header_names = F.transform(
        F.split("header_line", literal_separator), normalize_name_column
    )
    actual = F.col("normalized_columns")
    expected = F.lit(list(BUSINESS_COLUMNS))
    duplicate_names = F.filter(
        actual, lambda name, index: F.array_position(actual, name) <= index
    )
    status = (
        F.when(F.size("colliding_columns") > 0, "collision")
        .when(F.size("missing_columns") > 0, "missing")
        .when(F.size("extra_columns") > 0, "extra")
        .when(actual != expected, "reordered")
        .otherwise("ok")
    )
    csv_files = filter_not_null(files, "header_line").filter(
        F.col("file_name").endswith(".csv")
    )
    drift_columns = {
        "missing_columns": F.sort_array(F.array_except(expected, actual)),
        "extra_columns": F.sort_array(F.array_except(actual, expected)),
        "colliding_columns": F.sort_array(F.array_distinct(duplicate_names)),
    }
    return (
        _with_line_count(csv_files, lines)
        .withColumn("normalized_columns", header_names)
        .withColumns(drift_columns)
        .select(
            "file_name", actual, *drift_columns, status.alias("status"), "line_count"
        )
    )


def redelivered_files(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Count each file's lines that appear in an earlier file, and flag full redeliveries.

    To avoid pairwise file comparisons, each distinct line is attributed to the first file that
    contains it. A file's remaining lines count as already seen.
    """
    file_metadata = filter_not_null(files, "header_line").select(
        "file_id", "modified_at", "file_name"
    )
    new_line_counts = (
        _drop_blank_lines(lines)
        .groupBy("file_id", "line_text")
        .agg(F.count("*").alias("copies"))
        .join(file_metadata, "file_id")
        .groupBy("line_text")
        .agg(F.min(F.struct("modified_at", "file_name", "copies")).alias("first"))
        .groupBy("first.file_name")
        .agg(F.sum("first.copies").alias("new_lines"))
    )
    return (
        _with_line_count(files, lines)
        .join(new_line_counts, "file_name", "left")
        .selectExpr(
            "file_name",
            "line_count",
            "line_count - coalesce(new_lines, 0) AS seen_lines",
            "line_count > 0 AND new_lines IS NULL AS is_redelivery",
        )
    )


def _drop_blank_lines(lines: DataFrame) -> DataFrame:
    return lines.filter(F.trim("line_text") != "")


def _with_line_count(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Add each file's non-blank line count. A file without a header is treated as empty."""
    joined = files.join(
        _drop_blank_lines(lines).groupBy("file_id").count(), "file_id", "left"
    )
    return joined.withColumn(
        "line_count", F.expr("if(header_line IS NULL, 0, nvl(count, 0))")
    )
