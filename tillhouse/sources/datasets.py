"""Datasets in a data directory. Each is a Parquet file or folder named ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators.cleaning import exclude_cancelled, purchase_lines, silver_lines
from tillhouse.schema import (
    BIGINT,
    BUSINESS_TYPES,
    COPY_MAPPING,
    LINEAGE_TYPES,
    TEXT,
    TIMESTAMP_NTZ,
    build_schema,
)
from tillhouse.storage.filesystem import join_path
from tillhouse.storage.table import Table

DATASETS = {
    # Every ingested invoice line, with its lineage columns.
    "bronze_lines": build_schema(BUSINESS_TYPES | LINEAGE_TYPES),
    # A second export of invoice lines, in the direct copy's schema.
    "copied_lines": build_schema(
        {mapping.target: mapping.data_type for mapping in COPY_MAPPING}
    ),
    # Back-office upserts and deletes of invoice lines.
    "line_corrections": build_schema(
        {"change_id": BIGINT, "changed_at": TIMESTAMP_NTZ, "change_type": TEXT}
        | BUSINESS_TYPES
    ),
    # The source file manifest, and each file's raw lines excluding the header.
    "landing_files": build_schema(
        {
            "file_id": BIGINT,
            "file_name": TEXT,
            "modified_at": TIMESTAMP_NTZ,
            "header_line": TEXT,
            "field_sep": TEXT,
            "escape_char": TEXT,
        }
    ),
    "landing_lines": build_schema(
        {"line_id": BIGINT, "file_id": BIGINT, "line_text": TEXT}
    ),
    # Expected source files, with their minimum sizes and due times.
    "expected_files": build_schema(
        {"file_name": TEXT, "min_bytes": BIGINT, "due_at": TIMESTAMP_NTZ}
    ),
}


def dataset_table(spark: SparkSession, data_dir: str, name: str) -> Table:
    """Return the table for one of :data:`DATASETS`. The table must exist."""
    return Table(
        spark, name, join_path(data_dir, f"{name}.parquet"), DATASETS[name]
    ).required()


def read_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a dataset with its declared schema."""
    return dataset_table(spark, data_dir, name).read()


def read_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw bronze lines."""
    return read_dataset(spark, data_dir, "bronze_lines")


def read_silver(spark: SparkSession, data_dir: str, by_day: bool = False) -> DataFrame:
    """Compute the silver lines from bronze. See ``silver_lines`` for ``by_day``."""
    return silver_lines(read_bronze(spark, data_dir), by_day=by_day)


def read_sales(spark: SparkSession, data_dir: str, by_day: bool = False) -> DataFrame:
    """Return the silver lines, excluding cancellations."""
    return exclude_cancelled(read_silver(spark, data_dir, by_day))


def read_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid bronze lines, excluding cancellations but keeping duplicates."""
    return purchase_lines(read_bronze(spark, data_dir))
