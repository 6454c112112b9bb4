"""Tests that compaction merges whole files where possible and shuffles only the remaining rows."""

from dataclasses import replace

import pytest
from pyspark.sql import DataFrameWriter

from tests.support import collect_row_counts, plan_of, collect_rows
from tillhouse.schema import BIGINT, INT, build_schema
from tillhouse.storage import compaction
from tillhouse.storage.table import Table


@pytest.fixture(params=["parquet", "orc"])
def source(spark, lake, request) -> Table:
    """Create a table with three partitions (one null), each with ten files of 30 rows."""
    schema = build_schema({"part": INT, "key": BIGINT})
    table = replace(lake, format=request.param).table(
        "keys", "silver/keys", schema, ("part",)
    )
    df = spark.range(0, 900, numPartitions=10)
    table.overwrite(
        df.selectExpr("int(nullif(id % 3, 0)) AS part", "id AS key"), rebalance=False
    )
    return table


@pytest.fixture
def compact(source, monkeypatch):
    """Provide a function that compacts the table and checks that its rows are unchanged.

    The function returns the write's physical plan and the row count of each output file.
    """

    def run_compaction(rows_per_file: int) -> tuple[str, list[tuple[str, int]]]:
        target = replace(source, path=f"{source.path}-new")
        plans = []
        original_save = DataFrameWriter.save

        def spy_save(writer, *args, **kwargs):
            plans.append(plan_of(writer._df))
            return original_save(writer, *args, **kwargs)

        monkeypatch.setattr(DataFrameWriter, "save", spy_save)
        assert compaction.compact_table(source, target, rows_per_file).rows == 900
        assert collect_row_counts(target.read()) == collect_row_counts(source.read())
        return plans[0], collect_rows(
            target.read().groupBy("_metadata.file_path").count()
        )

    return run_compaction


@pytest.mark.parametrize(
    ("rows_per_file", "sizes"), [(1000, [300] * 3), (200, [150] * 6)]
)
def test_small_files_merge_without_shuffle_in_one_task_per_output_file(
    compact, rows_per_file, sizes
):
    plan, files = compact(rows_per_file)
    assert "Exchange" not in plan
    assert [row_count for _, row_count in files] == sizes
    task_ids = {path.rpartition("/")[2].split("-")[1] for path, _ in files}
    assert len(task_ids) == len(files)


def test_oversized_files_are_split(compact):
    _, files = compact(25)
    assert max(row_count for _, row_count in files) <= 25 and 36 <= len(files) <= 72


def test_partitions_beyond_max_bundles_are_still_compacted(compact, monkeypatch):
    monkeypatch.setattr(compaction, "MAX_BUNDLES", 1)
    _, files = compact(1000)
    assert [row_count for _, row_count in files] == [300] * 3
