"""Helpers for building small test inputs and comparing query results."""

import contextlib
import io
import math
import threading
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import date, datetime
from pathlib import Path
from typing import NamedTuple

import duckdb
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillhouse.sources.datasets import DATASETS
from tillhouse.sources.landing import STANDARD_HEADER
from tillhouse.storage.workspace import create_local_dataframe

RUN_TIME = datetime(2024, 7, 1, 6)
# Synthetic bronze row; tests override only the columns they need.
DEFAULT_BRONZE_ROW = {
    "invoice": "1",
    "stockcode": "A1",
    "description": "MUG",
    "quantity": 1,
    "invoicedate": datetime(2024, 1, 7, 9),
    "price": 2.5,
    "customer_id": 1.0,
    "country": "UK",
    "_ingestion_timestamp": datetime(2024, 1, 8, 6),
    "_source_file": "a.csv",
    "_ingestion_date": date(2024, 1, 8),
}
CSV_LINE = "1,A1,MUG,2,2024-01-07 09:00:00,2.5,1.0,UK"
_SPARK_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
    "VARCHAR[]": "array<string>",
}
_print_lock = threading.Lock()


def make_bronze_row(**overrides) -> dict:
    """Return the default bronze row with the given column overrides."""
    return DEFAULT_BRONZE_ROW | overrides


def create_dataset_df(
    spark: SparkSession, rows: Iterable[dict], dataset: str = "bronze_lines"
) -> DataFrame:
    """Create a DataFrame with the schema of ``dataset``, filling missing columns with null."""
    schema = DATASETS[dataset]
    return create_local_dataframe(
        spark, [tuple(map(row.get, schema.names)) for row in rows], schema
    )


def create_df(spark: SparkSession, rows: Iterable[tuple], schema_ddl: str) -> DataFrame:
    """Create a DataFrame from ``rows`` and a DDL schema string."""
    return create_local_dataframe(spark, rows, StructType.fromDDL(schema_ddl))


def write_csv(path: Path, *lines: str, header: str = STANDARD_HEADER) -> None:
    """Write a CSV file with a header, creating parent directories as needed."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in (header, *lines)), encoding="utf-8")


def collect_rows(frame: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples in result order, optionally selecting only ``columns``."""
    return [
        tuple(row) for row in (frame.select(*columns) if columns else frame).collect()
    ]


def collect_row_counts(frame: DataFrame, *columns: str) -> Counter:
    """Count the occurrences of each distinct row."""
    return Counter(map(_normalize_row, collect_rows(frame, *columns)))


def plan_of(frame: DataFrame, mode: str = "simple") -> str:
    """Return the physical plan as a string."""
    with _print_lock, contextlib.redirect_stdout(io.StringIO()) as buffer:
        frame.explain(mode)
    return buffer.getvalue()


def list_data_files(directory: str) -> set[Path]:
    """Recursively list the Parquet files under ``directory``."""
    return set(Path(directory).rglob("*.parquet"))


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each dataset in ``data_dir``."""
    connection = duckdb.connect()
    for name in DATASETS:
        path = Path(data_dir, f"{name}.parquet")
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
            )
    return connection


class Result(NamedTuple):
    """A collected query result: column names, data types and rows."""

    dtypes: list[tuple[str, str]]
    rows: list[tuple]

    @classmethod
    def of(cls, frame: DataFrame) -> "Result":
        """Collect ``frame`` into a ``Result``."""
        return cls(frame.dtypes, collect_rows(frame))


def prefetch_query_results(
    request: pytest.FixtureRequest, spark: SparkSession, queries: Mapping[str, Callable]
) -> Iterator[dict[tuple[str, str], Future]]:
    """Submit the queries for a module's selected tests to a thread pool and yield their futures.

    Intended as a fixture body. Query planning dominates runtime on small data, so this is several
    times faster than running sequentially. Tests must be parametrized with ``name`` (the query)
    and ``data`` (the name of a data directory fixture).
    """

    def run_query(name: str, data_dir: str) -> Result:
        return Result.of(queries[name](spark.newSession(), data_dir))

    tests = [test for test in request.session.items if test.module is request.module]
    cases = [
        test.callspec.params
        for test in tests
        if request.fixturename in test.fixturenames
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (name, data_fixture): pool.submit(
            run_query, name, request.getfixturevalue(data_fixture)
        )
        for name, data_fixture in dict.fromkeys(
            (case["name"], case["data"]) for case in cases
        )
    }
    pool.shutdown(cancel_futures=True)


def assert_matches_sql(
    result: Result, sql: str, data_dir: str, ordered: bool = False
) -> None:
    """Assert that the schema and rows match DuckDB's, within floating-point tolerance."""
    relation = connect_duckdb(data_dir).sql(sql)
    types = [
        _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in relation.types
    ]
    expected = list(zip(relation.columns, types))
    assert result.dtypes == expected, f"got {result.dtypes}, expected {expected}"
    assert_same_rows(result.rows, relation.fetchall(), ordered)


def assert_same_rows(
    actual: list[tuple], expected: list[tuple], ordered: bool = False
) -> None:
    """Assert that rows match, including duplicates. Row order is checked only if ``ordered``."""
    actual, expected = (list(map(_normalize_row, rows)) for rows in (actual, expected))
    if not ordered:
        actual_counts = Counter(actual)
        expected_counts = Counter(expected)
        actual = sorted(
            (actual_counts - expected_counts).elements(), key=_non_float_key
        )
        expected = sorted(
            (expected_counts - actual_counts).elements(), key=_non_float_key
        )
    assert len(actual) == len(expected), f"got {actual[:3]}, expected {expected[:3]}"
    for actual_row, expected_row in zip(actual, expected):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"


def _normalize_row(row: Iterable) -> tuple:
    """Convert a row to a hashable tuple in which NaN values compare equal."""
    return tuple(
        tuple(v) if isinstance(v, list) else "NaN" if v != v else v for v in row
    )


def _non_float_key(row: tuple) -> str:
    return repr([value for value in row if not isinstance(value, float)])


def _values_match(got: object, wanted: object) -> bool:
    """Compare rounded amounts exactly, and unrounded ratios or coefficients with a tolerance."""
    if (
        isinstance(got, float)
        and isinstance(wanted, float)
        and wanted != round(wanted, 4)
    ):
        return math.isclose(got, wanted, rel_tol=1e-8, abs_tol=1e-10)
    return got == wanted
