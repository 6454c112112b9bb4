"""Large jobs minimize shuffles and bound partition sizes without changing their results."""

import re
from datetime import datetime

import numpy as np
import pytest
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F

from tests.support import (
    RUN_TIME,
    collect_row_counts,
    create_dataset_df,
    make_bronze_row,
    plan_of,
    collect_rows,
)
from tillhouse.commands import QUERIES
from tillhouse.marts.products import product_metrics
from tillhouse.models import basket_means, categories
from tillhouse.operators import cleaning, joins, lots
from tillhouse.plans import corrections, erasure, silver
from tillhouse.plans.bronze import import_bronze
from tillhouse.plans.queries import build_star_schema
from tillhouse.quality.layers import silver_lines_with_counts

# A shuffle keyed on all line columns, preceded by a partial aggregate of each task's entire input.
FULL_ROW_SHUFFLE = re.compile(r"Exchange hashpartitioning\(.*quantity#.*\n.*Aggregate")
REPARTITIONED_LINE_QUERIES = [
    "top_products",
    "best_selling_products",
    "sales_by_category",
]


@pytest.fixture
def plans(monkeypatch) -> list[str]:
    """Capture the plan of every write."""
    captured_plans = []
    original_save = DataFrameWriter.save

    def capture_and_save(writer, *args, **options):
        captured_plans.append(plan_of(writer._df))
        return original_save(writer, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "save", capture_and_save)
    return captured_plans


@pytest.fixture
def bronze(spark) -> DataFrame:
    """Build synthetic lines: small invoices (some redelivered), a large one and a heavily duplicated line."""
    timestamps = [
        None,
        *(datetime(2024, month, day) for month in (1, 2) for day in (1, 9, 28)),
    ]
    small_invoices = [
        make_bronze_row(
            invoice=str(n // 2),
            stockcode=f"S{n % 30}",
            invoicedate=timestamps[n // 2 % 7],
        )
        for n in range(140)
    ]
    redelivered = [row | {"_source_file": "b.csv"} for row in small_invoices[:20]]
    large_invoice = [
        make_bronze_row(invoice="G", stockcode=f"G{n}", customer_id=None)
        for n in range(200)
    ]
    null_key_rows = [
        make_bronze_row(invoice=None, stockcode=None, description=None, country=None)
    ]
    return create_dataset_df(
        spark,
        small_invoices * 2
        + redelivered
        + large_invoice
        + null_key_rows * 2
        + [make_bronze_row()] * 300,
    )


@pytest.mark.parametrize("across_files", [False, True])
def test_partitioning_by_day_preserves_rows_and_avoids_skew(
    bronze, monkeypatch, across_files
):
    monkeypatch.setattr(lots, "MAX_LOT_ROWS", 50)
    lines_df = silver_lines_with_counts(bronze, across_files, by_day=True)
    assert collect_row_counts(lines_df) == collect_row_counts(
        silver_lines_with_counts(bronze, across_files)
    )
    assert (
        max(
            size
            for _, size in collect_rows(
                lines_df.groupBy(F.spark_partition_id()).count()
            )
        )
        < 70
    )


def test_write_silver_shuffles_once_and_writes_one_file_per_partition(
    bronze, lake, plans
):
    write_result = silver.write_silver(bronze, lake.silver, RUN_TIME)
    assert write_result.rows == cleaning.silver_lines(bronze).count()
    assert [len(re.findall(r"\bExchange", plan)) for plan in plans] == [1]
    assert list(lake.silver.file_counts().values()) == [1, 1, 1]


def test_product_metrics_shuffles_once_unless_product_is_skewed(bronze, monkeypatch):
    sales_df = cleaning.add_line_total(cleaning.purchase_lines(bronze))
    single_shuffle_df = product_metrics(sales_df)
    assert len(re.findall(r"\bExchange", plan_of(single_shuffle_df))) == 1
    monkeypatch.setattr(lots, "MAX_LOT_ROWS", 9)
    skew_split_df = product_metrics(sales_df)
    assert "Union" in plan_of(skew_split_df)
    assert skew_split_df.dtypes == single_shuffle_df.dtypes and collect_row_counts(
        skew_split_df
    ) == collect_row_counts(single_shuffle_df)


@pytest.mark.parametrize(("max_words", "most"), [(1000, 600), (1, 5000)])
def test_split_by_keys_preserves_rows_even_with_saturated_filter(
    split_spark, max_words, most
):
    target_df = split_spark.range(5000).selectExpr("nullif(id, 7) AS key")
    keys_df = split_spark.range(0, 5000, 10).selectExpr("int(id) AS key")
    candidates_df, unmatched_df = joins.split_by_keys(
        target_df, keys_df, ["key"], 500, max_words
    )
    candidate_counts = collect_row_counts(candidates_df)
    assert (
        candidate_counts >= collect_row_counts(keys_df)
        and candidate_counts.total() <= most
    )
    assert candidate_counts + collect_row_counts(unmatched_df) == collect_row_counts(
        target_df
    )


def test_erasure_deduplicates_within_write_shuffle(bronze, lake, plans):
    import_bronze(bronze, lake.bronze)
    silver.write_silver(bronze, lake.silver, RUN_TIME)
    erasure.erase_customers(lake, bronze.select("customer_id"), RUN_TIME)
    assert collect_rows(lake.silver.read().select("customer_id").distinct()) == [(-1,)]
    assert not any(map(FULL_ROW_SHUFFLE.search, plans))


def test_merge_aggregates_only_after_repartitioning(bronze, lake, plans):
    deduplicated_df = cleaning.silver_lines(bronze, across_files=True)
    assert FULL_ROW_SHUFFLE.search(plan_of(deduplicated_df))
    inserted_counts = [
        silver.merge_into_silver(bronze, lake.silver, RUN_TIME).rows for _ in range(2)
    ]
    assert inserted_counts == [deduplicated_df.count(), 0]
    assert not any(map(FULL_ROW_SHUFFLE.search, plans))


def test_merge_looks_up_corrections_only_for_lines_missing_from_silver(
    bronze, lake, plans
):
    silver.write_silver(bronze, lake.silver, RUN_TIME)
    delete_row = make_bronze_row(change_id=1, changed_at=RUN_TIME, change_type="delete")
    changes_df = create_dataset_df(lake.spark, [delete_row], "line_corrections")
    corrections.apply_corrections(changes_df, lake.silver, RUN_TIME)
    plans.clear()
    assert silver.merge_into_silver(bronze, lake.silver, RUN_TIME).rows == 0
    source_plan, missing_rows_plan = plans[:2]
    assert "LeftAnti" not in source_plan and missing_rows_plan.count("LeftAnti") == 2


@pytest.mark.parametrize("name", REPARTITIONED_LINE_QUERIES)
def test_query_aggregates_only_after_repartitioning(spark, odd_data, plans, name):
    result_df = QUERIES[name](spark, odd_data)
    assert not any(map(FULL_ROW_SHUFFLE.search, [*plans, plan_of(result_df)]))


def test_star_schema_aggregates_only_after_repartitioning(spark, odd_data, plans):
    build_star_schema(spark, odd_data, starts=())
    assert plans and not any(map(FULL_ROW_SHUFFLE.search, plans))


def test_corrections_rewrite_unchanged_lines_without_shuffle(bronze, lake, plans):
    silver.write_silver(bronze, lake.silver, RUN_TIME)
    expected = collect_row_counts(lake.silver.read().filter("NOT stockcode <=> 'A1'"))
    delete_row = make_bronze_row(change_id=1, changed_at=RUN_TIME, change_type="delete")
    changes_df = create_dataset_df(lake.spark, [delete_row], "line_corrections")
    corrections.apply_corrections(changes_df, lake.silver, RUN_TIME)
    assert "Exchange" not in plans[-1].partition("FileScan")[0]
    assert collect_row_counts(lake.silver.read()) == expected


def test_category_smoothing_does_not_shuffle_by_basket(bronze, plans):
    categories.product_categories(cleaning.purchase_lines(bronze), count=2)
    uncached_plans = [plan.partition("InMemoryRelation")[0] for plan in plans]
    assert not any(
        re.search(r"hashpartitioning\(invoice#\d+, \d+\)", p) for p in uncached_plans
    )


@pytest.mark.parametrize(
    "max_bytes", [1 << 20, 240, 100], ids=["whole", "in_parts", "shuffled"]
)
def test_basket_means_are_independent_of_broadcast_threshold(
    split_spark, monkeypatch, max_bytes
):
    monkeypatch.setattr(basket_means, "MAX_BROADCAST_BYTES", max_bytes)
    basket_items = [[0, 1, 2], [1, 2], [2, 3, 0, 1], [4], [1]]
    points = np.random.default_rng(0).normal(size=(6, 5))
    pairs = [
        (str(invoice), f"S{n}")
        for invoice, basket in enumerate(basket_items)
        for n in basket
    ]
    items_df = split_spark.createDataFrame(pairs, "invoice string, stockcode string")
    vectors_df = split_spark.createDataFrame(
        [(f"S{n}", n, point) for n, point in enumerate(points.tolist())],
        "stockcode string, number int, vector array<double>",
    )
    baskets = basket_means.Baskets(items_df, vectors_df.drop("vector"), dimensions=5)
    result_rows = (
        baskets.summed_means(vectors_df).join(baskets.weights, "number").collect()
    )
    baskets.close()
    assert sorted(row.number for row in result_rows) == [0, 1, 2, 3, 4]
    for row in result_rows:
        product_baskets = [basket for basket in basket_items if row.number in basket]
        assert row.vector == pytest.approx(
            sum(points[basket].mean(axis=0) for basket in product_baskets)
        )
        assert row.own_weight == pytest.approx(
            sum(1 / len(basket) for basket in product_baskets)
        )
        assert row.own_weight + row.weight == pytest.approx(len(product_baskets))
