"""Tests that a merge finds exactly the missing rows and avoids shuffling most existing rows."""

from tests.support import plan_of, collect_rows
from tillhouse.operators.joins import MAX_BROADCAST_KEYS
from tillhouse.storage.merge import find_missing_rows
from tillhouse.storage.table import Table


def test_existing_rows_are_prefiltered_when_source_exceeds_broadcast_limit(
    split_spark, tmp_path
):
    table = Table(split_spark, "keys", str(tmp_path / "keys"))
    table.overwrite(split_spark.range(-1000, 10))
    missing_df = find_missing_rows(
        table, split_spark.range(MAX_BROADCAST_KEYS + 10), ["id"]
    )
    _, _, anti_join_subplan = plan_of(missing_df).partition("LeftAnti")
    assert "BroadcastHashJoin" in anti_join_subplan
    assert collect_rows(missing_df.selectExpr("min(id)", "count(*)")) == [
        (10, MAX_BROADCAST_KEYS)
    ]


def test_null_nan_and_signed_zero_keys_match_existing_rows(spark, tmp_path):
    table = Table(spark, "keys", str(tmp_path / "keys"))
    schema = "name string, amount double"
    common_rows = [(None, 1.0), ("a", None), (None, None), ("b", float("nan"))]
    table.overwrite(spark.createDataFrame([*common_rows, ("c", -0.0)], schema))
    source_df = spark.createDataFrame([*common_rows, ("c", 0.0), (None, 2.0)], schema)
    assert collect_rows(find_missing_rows(table, source_df, ["name", "amount"])) == [
        (None, 2.0)
    ]
