"""Every sketch estimate is within its stated error bound of the exact result."""

import math
from collections import Counter
from datetime import date, datetime

import pytest

from tests.support import (
    connect_duckdb,
    create_dataset_df,
    make_bronze_row,
    collect_rows,
)
from tillhouse.analytics import queries, sketches
from tillhouse.crosscheck import load_statement
from tillhouse.marts.customers import MEASURES
from tillhouse.operators.cleaning import purchase_lines

QUARTILES = (0.25, 0.5, 0.75)


@pytest.fixture(params=["medium_data", "odd_data"])
def data(request):
    return request.getfixturevalue(request.param)


def query_exact_results(
    data_dir: str, columns: str, statement_name: str, clauses: str = ""
) -> list[tuple]:
    return (
        connect_duckdb(data_dir)
        .sql(f"SELECT {columns} FROM ({load_statement(statement_name)}) {clauses}")
        .fetchall()
    )


def values_within_rank_error(values, quantile: float, rank_error: float) -> list:
    """Return the values that are acceptable estimates of the quantile, given the rank error."""
    sorted_values = sorted(value for value in values if value is not None)
    min_rank = max(math.floor((quantile - rank_error) * len(sorted_values)), 1)
    return sorted_values[
        min_rank - 1 : math.ceil((quantile + rank_error) * len(sorted_values))
    ]


def test_daily_summaries_support_incremental_updates(spark, lake):
    table = lake.table("summaries", "gold/summaries", None)
    monday, tuesday = (
        make_bronze_row(invoicedate=datetime(2024, 1, day)) for day in (1, 2)
    )
    for rows in ([monday], [tuesday], [tuesday, tuesday | {"stockcode": "B"}]):
        sketches.store_daily_summaries(
            purchase_lines(create_dataset_df(spark, rows)), table
        )
    overall_df = sketches.estimate_distinct_counts(table.read()).filter("grain = 'all'")
    assert collect_rows(overall_df) == [("all", None, 3, 1, 1, 2)]


def assert_heavy_hitters(
    result_rows: list[tuple], exact_counts: dict[tuple, int]
) -> None:
    monthly_totals = Counter()
    for (month, _), count in exact_counts.items():
        monthly_totals[month] += count
    required_keys = {
        key
        for key, count in exact_counts.items()
        if count >= 0.004 * monthly_totals[key[0]]
    }
    assert required_keys and required_keys <= {row[:2] for row in result_rows}
    for month, code, estimate, month_lines in result_rows:
        assert month_lines == monthly_totals[month]
        assert exact_counts[month, code] >= 0.003 * month_lines
        assert abs(estimate - exact_counts[month, code]) <= 0.001 * month_lines


def test_frequent_products_when_cardinality_exceeds_sketch_capacity(spark):
    purchases_df = spark.range(0, 200_000, numPartitions=4).selectExpr(
        "TIMESTAMP_NTZ'2024-01-05' AS invoicedate",
        "string(if(id % 4 = 0, -floor(sqrt(pmod(hash(id), 4000))), id)) AS stockcode",
    )
    exact_counts = Counter(
        (date(2024, 1, 1), code) for (code,) in collect_rows(purchases_df, "stockcode")
    )
    assert_heavy_hitters(
        collect_rows(sketches.frequent_products(purchases_df)), exact_counts
    )
