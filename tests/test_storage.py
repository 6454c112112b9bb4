"""Tests for tables, table history, merges, compaction, the catalog and the shared folder."""

from collections import Counter
from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from tests.support import RUN_TIME, collect_row_counts, list_data_files, collect_rows
from tillhouse.schema import INT, TEXT, build_schema
from tillhouse.storage import catalog, workspace
from tillhouse.storage.compaction import compact_table, count_files_per_partition
from tillhouse.storage.journal import Journal
from tillhouse.storage.merge import insert_missing, upsert
from tillhouse.storage.table import TableError, Write

SCHEMA = build_schema({"part": INT, "key": INT, "note": TEXT})


@pytest.fixture
def table(lake):
    return lake.table("notes", "silver/notes", SCHEMA, ("part",))


@pytest.fixture
def notes(spark):
    return lambda *rows: workspace.create_local_dataframe(spark, rows, SCHEMA)


def test_table_starts_empty_and_preserves_column_order(table, notes):
    assert collect_rows(table.read()) == []
    table.overwrite(notes((None, 1, "a")))
    assert collect_rows(table.read()) == [(None, 1, "a")]


def test_empty_partitioned_table_exposes_schema_to_parquet_readers(spark, table, notes):
    table.overwrite(notes())
    assert spark.read.parquet(table.path).schema == SCHEMA
    table.append(notes((1, 1, "a")))
    assert collect_rows(table.read()) == [(1, 1, "a")]


def test_schema_mismatch_leaves_table_unchanged(table, notes):
    table.overwrite(notes((1, 1, "a")))
    with pytest.raises(TableError, match="key:int, note:string"):
        table.overwrite(notes().selectExpr("part", "string(key) AS key"))
    assert collect_rows(table.read()) == [(1, 1, "a")]


@pytest.mark.parametrize("partition_by", [("part",), ()])
def test_failed_overwrite_preserves_existing_rows(spark, table, notes, partition_by):
    table = replace(table, partition_by=partition_by)
    table.overwrite(notes((1, 1, "old")))
    failing_df = spark.range(0, 100, numPartitions=4).selectExpr(
        "1 AS part",
        "int(id) AS key",
        "if(id = 99, raise_error('made-up outage'), 'new') AS note",
    )
    with pytest.raises(PySparkException, match="made-up outage"):
        table.overwrite(failing_df, rebalance=False)
    assert collect_rows(table.read()) == [(1, 1, "old")]

    table.overwrite(notes((2, 2, "new")))
    assert collect_rows(table.read()) == [(2, 2, "new")]
    (backup_path,) = Path(urlparse(table.replaced_path).path).iterdir()
    assert collect_rows(spark.read.parquet(str(backup_path)), "note") == [("old",)]


def test_verify_detects_missing_rows(table, notes):
    table.overwrite(notes((1, 1, "a")))
    with pytest.raises(TableError, match="wrote 2 rows but read back 1"):
        table.verify(Write(2, {}))


def test_replace_partitions_preserves_other_partitions(table, notes):
    table.overwrite(notes((1, 1, "old"), (2, 2, "kept"), (None, 3, "emptied")))
    unchanged_files = list_data_files(f"{table.path}/part=2")
    partitions = table.partition_sizes(notes((1, 0, ""), (None, 0, "")))
    table.replace_partitions(notes((1, 4, "new")), partitions)
    assert sorted(collect_rows(table.read())) == [(1, 4, "new"), (2, 2, "kept")]
    assert unchanged_files <= list_data_files(table.path)


def test_append_does_not_commit_files_from_aborted_write(table, notes):
    table.overwrite(notes((1, 1, "a")))
    stale_task_path = f"{table.path}/_temporary/0/task_202401010000000000_0000_m_000000"
    notes((1, 2, "b")).write.partitionBy("part").parquet(stale_task_path)
    table.append(notes((1, 2, "b")))
    assert sorted(collect_rows(table.read())) == [(1, 1, "a"), (1, 2, "b")]


def test_append_without_rebalance_preserves_input_partitioning(spark, table):
    df = spark.range(0, 9, numPartitions=3).selectExpr(
        "1 part", "int(id) key", "'a' note"
    )
    assert table.append(df, rebalance=False).rows == 9
    assert table.file_counts() == {"part=1": 3}


def test_insert_missing_is_idempotent(table, notes):
    table.overwrite(notes((1, 1, "old"), (None, None, "old")))
    files_before = list_data_files(table.path)
    source_df = notes((1, 1, "new"), (None, None, "new"), (1, 2, "new"))
    assert [
        insert_missing(table, source_df, ["part", "key"]).rows for _ in range(2)
    ] == [1, 0]
    assert collect_row_counts(table.read()) == Counter(
        [(1, 1, "old"), (None, None, "old"), (1, 2, "new")]
    )
    assert files_before < list_data_files(table.path)


@pytest.mark.parametrize("partition_by", [("part",), ()])
def test_upsert_updates_and_inserts(table, notes, partition_by):
    table = replace(table, partition_by=partition_by)
    upsert(
        table, notes((1, 1, "old"), (1, None, "old"), (2, 2, "old")), ["part", "key"]
    )
    upsert(table, notes((1, None, "new"), (3, 3, "new")), ["part", "key"])
    assert collect_row_counts(table.read()) == Counter(
        [(1, 1, "old"), (1, None, "new"), (2, 2, "old"), (3, 3, "new")]
    )


def test_history_increments_version_for_writes_with_same_run_time(lake, table, notes):
    assert collect_rows(lake.history.read()) == []
    table.overwrite(notes((1, 1, "a"), (1, 1, "a")), RUN_TIME)
    table.append(notes(), RUN_TIME)
    assert collect_rows(lake.history.read("notes")) == [
        ("notes", 1, RUN_TIME, "APPEND", 0),
        ("notes", 0, RUN_TIME, "OVERWRITE", 2),
    ]


def test_journal_ignores_truncated_record(spark, tmp_path):
    (tmp_path / "0000000000.json").write_text('{"version": 0, "sta')
    journal = Journal(spark, str(tmp_path))
    assert journal.latest() == {}
    journal.append(status="done")
    assert journal.latest() == {"version": 1, "status": "done"}


@pytest.mark.parametrize("partition_by", [("part",), ()])
def test_compaction_preserves_rows_and_bounds_file_count_and_size(
    spark, table, partition_by
):
    source = replace(table, partition_by=partition_by)
    skewed_df = spark.range(0, 5040, numPartitions=20).selectExpr(
        "if(id % 126 = 0, NULL, 1) AS part", "7 AS key", "'same' AS note"
    )
    source.overwrite(skewed_df, rebalance=False)
    files_before = list_data_files(source.path)

    target = replace(source, path=source.path + "-compacted")
    compact_table(source, target, rows_per_file=1000)
    assert collect_row_counts(target.read()) == collect_row_counts(skewed_df)
    assert list_data_files(source.path) == files_before
    file_row_counts = [
        pq.read_metadata(file).num_rows for file in list_data_files(target.path)
    ]
    assert max(file_row_counts) <= 1000 and 6 <= len(file_row_counts) <= 8
    if partition_by:
        assert dict(collect_rows(count_files_per_partition(target)))[None] == 1


@pytest.mark.parametrize("suffix", ["", "/", "/inside", "/.."])
def test_compaction_rejects_overlapping_paths(table, suffix):
    with pytest.raises(ValueError, match="apart"):
        compact_table(table, replace(table, path=table.path + suffix))


def test_external_table_exposes_all_partitions_and_keeps_files_on_drop(
    spark, table, notes
):
    table.overwrite(notes((1, 1, "a")))
    catalog.register_tables(spark, "shop", {"notes": table})
    table.append(notes((None, 2, "b")))
    catalog.register_tables(spark, "shop", {"notes": table})
    assert collect_rows(spark.sql("SELECT part FROM shop.notes ORDER BY key")) == [
        (1,),
        (None,),
    ]
    spark.sql("DROP TABLE shop.notes")
    assert table.read().count() == 2


def test_register_tables_does_not_replace_managed_table(spark, table, notes):
    spark.sql("CREATE DATABASE office")
    notes((1, 1, "precious")).write.saveAsTable("office.notes")
    with pytest.raises(TableError, match="not an external table"):
        catalog.register_tables(spark, "office", {"notes": table})
    assert spark.table("office.notes").count() == 1


def test_scratch_path_is_under_configured_folder(spark):
    folder = spark.conf.get(
        workspace.CHECKPOINT_SETTING, None
    ) or workspace.get_shared_folder(spark)
    assert Path(folder).name in workspace.new_scratch_path(spark, "test")


def test_release_removes_only_scratch_tables(spark, table, notes):
    table.overwrite(notes((1, 1, "a")))
    released_df = workspace.materialize(table.read())
    active_df = workspace.materialize(table.read())
    released_file = Path(urlparse(released_df.inputFiles()[0]).path)
    workspace.release(released_df, active_df.select("key"), table.read())
    assert not released_file.exists() and active_df.count() == table.read().count() == 1


def test_temporary_scratch_removes_only_tables_created_in_scope(spark):
    existing_df = workspace.materialize(spark.range(3))
    with workspace.temporary_scratch(spark):
        scoped_file = urlparse(workspace.materialize(existing_df).inputFiles()[0]).path
        assert Path(scoped_file).exists()
    assert not Path(scoped_file).exists()
    assert existing_df.count() == 3


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_configured_shared_folder(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=workspace.CHECKPOINT_SETTING):
        workspace.get_shared_folder(
            SimpleNamespace(conf={}, sparkContext=spark_context)
        )
