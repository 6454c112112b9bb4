"""Expose data to Spark SQL through temporary views and external catalog tables."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions import quoted
from tillhouse.storage.filesystem import Folder
from tillhouse.storage.table import Table, TableError


def register_views(dataframes: Mapping[str, DataFrame]) -> None:
    """Register each DataFrame as a temporary view named after its key."""
    for name, df in dataframes.items():
        df.createOrReplaceTempView(name)


def register_tables(
    spark: SparkSession,
    database: str,
    tables: Mapping[str, Table],
    location: str | None = None,
) -> None:
    """Register existing tables and all their partitions in ``database``, named after their keys.

    The tables are external, so dropping one keeps its files, and re-registering picks up new
    partitions. A missing database is created, at ``location`` if given. Keep that location
    separate from the table paths, since dropping a database deletes its folder.
    """
    location_clause = f"LOCATION {_path_literal(spark, location)}" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quoted(database)} {location_clause}")
    for name, table in tables.items():
        _register_table(table, f"{quoted(database)}.{quoted(name)}")


def count_rows(
    spark: SparkSession, names: Sequence[str], database: str | None = None
) -> DataFrame:
    """Query ``table_name`` and ``row_count`` via SQL for views, or for tables in ``database``."""
    prefix = f"{quoted(database)}." if database else ""
    statement = (
        "SELECT :name AS table_name, count(*) AS row_count FROM IDENTIFIER(:table)"
    )
    counts = [
        spark.sql(statement, {"name": n, "table": prefix + quoted(n)}) for n in names
    ]
    return reduce(DataFrame.union, counts)


def _register_table(table: Table, name: str) -> None:
    spark = table.spark
    if spark.catalog.tableExists(name):
        if spark.catalog.getTable(name).tableType != "EXTERNAL":
            raise TableError(
                f"{name} is not an external table; replacing it would lose its data"
            )
        spark.sql(f"DROP TABLE {name}")
    schema = table.schema or table.read().schema
    columns = ", ".join(f"{quoted(f.name)} {f.dataType.simpleString()}" for f in schema)
    partition_columns = ", ".join(map(quoted, table.partition_by))
    partition_clause = (
        f"PARTITIONED BY ({partition_columns})" if partition_columns else ""
    )
    spark.sql(
        f"CREATE TABLE {name} ({columns}) USING {table.format} {partition_clause}"
        f" LOCATION {_path_literal(spark, table.path)}"
    )
    if partition_columns:
        spark.catalog.recoverPartitions(name)


def _path_literal(spark: SparkSession, path: str) -> str:
    """Quote the full URI for SQL, as the catalog resolves relative paths against its warehouse."""
    return "'" + Folder(spark, path).uri.replace("\\", "\\\\").replace("'", "\\'") + "'"
