"""Check that the physical plans scale to large inputs."""

import re
from datetime import date

import pytest
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F

from tests.support import RUN_TIME, create_dataset_df, make_bronze_row, plan_of
from tillhouse.analytics.baskets import frequent_itemsets
from tillhouse.commands import QUERIES, STREAMS
from tillhouse.functions.clock import is_on_days
from tillhouse.marts.countries import sales_by_country
from tillhouse.operators.cleaning import exclude_cancelled
from tillhouse.operators.joins import skew_safe_join, salted_join
from tillhouse.operators.ordering import top_n_per_group
from tillhouse.parallel import run_concurrently
from tillhouse.plans.silver import write_silver
from tillhouse.sources.datasets import DATASETS, read_purchases, read_silver
from tillhouse.streaming.batches import read_parquet_stream

# Operators that compute a Cartesian product or send rows to Python workers.
FORBIDDEN_OPERATORS = re.compile(
    r"CartesianProduct|NestedLoopJoin|EvalPython|InPandas|InArrow"
)
# An unpartitioned window, which shuffles all rows to a single task.
GLOBAL_WINDOW = re.compile(r"Window .*\n(.*Sort .*\n)?.*Exchange SinglePartition")


def get_plan_detail(df: DataFrame, label: str) -> str:
    return re.search(rf"{label}: (.*)", plan_of(df, "formatted"))[1]


@pytest.fixture
def plans(spark, monkeypatch):
    """Capture the plan of every write, and validate all plans in the list at teardown."""
    captured_plans = []
    original_save = DataFrameWriter.save

    def capture_and_save(writer, *args, **options):
        captured_plans.append(plan_of(writer._df))
        return original_save(writer, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "save", capture_and_save)
    yield captured_plans
    assert GLOBAL_WINDOW.search(
        plan_of(spark.range(9).selectExpr("rank() OVER (ORDER BY id)"))
    )
    for plan in captured_plans:
        assert not FORBIDDEN_OPERATORS.search(plan) and not GLOBAL_WINDOW.search(
            plan
        ), plan


def test_queries_avoid_cross_joins_global_windows_and_python_udfs(
    spark, odd_data, plans
):
    results = run_concurrently(
        spark, lambda query: query(spark.newSession(), odd_data), QUERIES.values()
    )
    plans.extend(map(plan_of, results))


def test_large_basket_itemsets_avoid_forbidden_operators(spark, plans):
    rows = [
        make_bronze_row(invoice=str(n), stockcode=code)
        for n in range(3)
        for code in "abcd"
    ]
    itemsets_df = frequent_itemsets(
        create_dataset_df(spark, rows), min_baskets=2, chunk_size=2
    )
    assert itemsets_df.count() == 11 and any("share" in plan for plan in plans)


@pytest.mark.parametrize("name", STREAMS)
def test_later_micro_batches_avoid_forbidden_operators(spark, lake, plans, name):
    dataset = "line_corrections" if name == "corrections" else "bronze_lines"
    input_path = lake.path("inbox")
    for invoice in ("1", "C1"):
        row = make_bronze_row(
            invoice=invoice, change_id=1, changed_at=RUN_TIME, change_type="upsert"
        )
        batch_df = create_dataset_df(spark, [row, row | {"invoice": "2"}], dataset)
        batch_df.coalesce(1).write.parquet(input_path, "append")
    result_df = STREAMS[name](
        read_parquet_stream(spark, input_path, DATASETS[dataset], 1), lake
    ).read()
    assert len(plans) >= 2
    plans.append(plan_of(result_df))


def test_validity_filter_is_pushed_down(spark, small_data):
    filters = get_plan_detail(read_silver(spark, small_data), "PushedFilters")
    assert "GreaterThan(quantity,0)" in filters and "GreaterThan(price,0.0)" in filters


def test_cleaning_shuffles_once_with_map_side_deduplication(spark, small_data):
    plan = plan_of(read_silver(spark, small_data))
    assert plan.count("Exchange") == 1 and re.search(
        r"Exchange .*\n.*HashAggregate", plan
    )


def test_date_set_filter_is_pushed_down_as_range(spark, small_data):
    lines_df = read_purchases(spark, small_data).where(
        is_on_days("invoicedate", {date(2023, 5, 1)})
    )
    assert "GreaterThanOrEqual(invoicedate,2023-05-01T00:00)" in get_plan_detail(
        lines_df, "PushedFilters"
    )


def test_silver_reads_prune_partitions_and_columns(spark, lake):
    write_silver(create_dataset_df(spark, [make_bronze_row()]), lake.silver, RUN_TIME)
    january_df = lake.silver.read_partitions(["invoice_year=2024/invoice_month=1"])
    assert "invoice_month" in get_plan_detail(january_df, "PartitionFilters")
    read_schema = get_plan_detail(
        sales_by_country(exclude_cancelled(january_df)), "ReadSchema"
    )
    assert "description" not in read_schema and "_source_file" not in read_schema


def test_top_n_per_group_applies_partial_limit_before_shuffle(spark):
    df = spark.range(100).withColumn("group", F.col("id") % 2)
    plan = plan_of(top_n_per_group(df, ["group"], ["id"], 3))
    assert re.search(r"Exchange .*\n.*WindowGroupLimit .*Partial", plan)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_skewed_join_key_is_split_even_between_aggregations(split_spark, how):
    for setting in (
        "skewJoin.skewedPartitionThresholdInBytes",
        "advisoryPartitionSizeInBytes",
    ):
        split_spark.conf.set(f"spark.sql.adaptive.{setting}", "10k")
    split_spark.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    skewed_df = split_spark.range(100_000).selectExpr(
        "if(id % 10 > 0, 0, id) AS key", "hash(id) AS v"
    )
    joined_df = skew_safe_join(skewed_df, skewed_df.groupBy("key").count(), "key", how)
    totals_df = joined_df.groupBy("key").agg(F.max(F.col("v") + F.col("count")))
    assert len(totals_df.collect()) == 10_000
    assert "skew=true" in plan_of(totals_df)


def test_salted_join_never_broadcasts_replicated_side(spark):
    df = spark.range(5000).selectExpr("id % 10 AS key", "id AS buyer")
    joined_df = salted_join(df, spark.range(10).toDF("key"), "key", "buyer", 64)
    assert len(joined_df.collect()) == 5000
    assert "Broadcast" not in plan_of(joined_df)
