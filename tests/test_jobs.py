"""Tests for batch job idempotency, failure handling and file-level side effects."""

from collections import Counter
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support import (
    CSV_LINE,
    RUN_TIME,
    collect_row_counts,
    list_data_files,
    create_dataset_df,
    make_bronze_row,
    collect_rows,
    write_csv,
)
from tillhouse.marts.definitions import DAILY_MART
from tillhouse.operators.cleaning import purchase_lines
from tillhouse.plans import bronze, corrections, gold, silver
from tillhouse.plans.lake import BRONZE_VIEW, SILVER_VIEW
from tillhouse.plans.refresh import refresh_all, read_run_log
from tillhouse.sources.landing import NoSourceError
from tillhouse.storage.table import Table

JANUARY, FEBRUARY, MARCH = (datetime(2024, month, 7, 9) for month in (1, 2, 3))


@pytest.fixture
def delivered(landing):
    write_csv(landing / "a.csv", CSV_LINE, "2,B,,1,2024-02-07 09:00:00,4,,UK")
    write_csv(landing / "b.csv", CSV_LINE)
    write_csv(landing / "strange.csv", header="Note")
    return str(landing)


@pytest.fixture
def failures(monkeypatch):
    """Return a counter of overwrite failures to inject, keyed by table name.

    Each failure leaves a partial write of one row.
    """
    remaining_failures = Counter()
    original_overwrite = Table.overwrite

    def flaky_overwrite(table, rows, *args, **kwargs):
        if not remaining_failures[table.name]:
            return original_overwrite(table, rows, *args, **kwargs)
        remaining_failures[table.name] -= 1
        original_overwrite(table, rows.limit(1), *args, **kwargs)
        raise OSError("made-up outage")

    monkeypatch.setattr(Table, "overwrite", flaky_overwrite)
    return remaining_failures


def get_stage_statuses(lake) -> dict[str, list[str]]:
    log_rows = collect_rows(read_run_log(lake), "stage", "status")
    return {
        stage: [status for name, status in log_rows if name == stage]
        for stage, _ in log_rows
    }


def list_partition_files(table: Table, month: int) -> set[Path]:
    return list_data_files(f"{table.path}/invoice_year=2024/invoice_month={month}")


def test_build_bronze_overwrites_table_returns_report_and_registers_view(
    spark, delivered, lake
):
    bronze.build_bronze(delivered, lake.bronze, RUN_TIME - timedelta(days=1))
    report = bronze.build_bronze(delivered, lake.bronze, RUN_TIME)
    assert (report.rows, list(report.skipped)) == (3, ["strange.csv"])
    assert +Counter(report.nulls) == {"Description": 1, "Customer ID": 1}
    assert {f.parent.name for f in list_data_files(lake.bronze.path)} == {
        "_ingestion_date=2024-07-01"
    }
    assert collect_rows(
        spark.sql(f"SELECT count(`Customer ID`) FROM {BRONZE_VIEW}")
    ) == [(2,)]


def test_copy_retry_is_idempotent_and_records_source_files(delivered, lake, failures):
    failures["copied"] = 1
    with pytest.raises(OSError):
        bronze.copy_csv_to_parquet(delivered, lake.copied)
    report = bronze.copy_csv_to_parquet(delivered, lake.copied)
    assert report.rows_copied == lake.copied.read().count() == 3

    assert dict(
        collect_rows(
            bronze.copy_sources_table(lake.copied).read(), "file_name", "size_bytes"
        )
    ) == {name: Path(delivered, name).stat().st_size for name in ("a.csv", "b.csv")}
    for file in list_data_files(lake.copied.path):
        assert pq.read_metadata(file).row_group(0).column(0).compression == "SNAPPY"


def test_silver_has_one_file_per_small_month_partition(split_spark, lake):
    rows = [
        make_bronze_row(invoice=str(n), invoicedate=[JANUARY, FEBRUARY, None][n % 3])
        for n in range(90)
    ]
    silver.build_silver(create_dataset_df(split_spark, rows), lake.silver, RUN_TIME)
    assert len(list_data_files(lake.silver.path)) == 3
    assert collect_row_counts(lake.spark.table(SILVER_VIEW), "_silver_timestamp") == {
        (RUN_TIME,): 90
    }
    assert collect_rows(lake.history.read()) == [
        ("silver", 0, RUN_TIME, "OVERWRITE", 90)
    ]


def test_silver_files_are_sorted_by_invoice_date(spark, lake):
    times = [JANUARY + timedelta(minutes=n * 37 % 50) for n in range(50)]
    bronze_df = create_dataset_df(
        spark, [make_bronze_row(invoicedate=time) for time in times]
    )
    silver.write_silver(bronze_df, lake.silver, RUN_TIME)
    (file,) = list_data_files(lake.silver.path)
    assert pq.ParquetFile(file).read()["invoicedate"].to_pylist() == sorted(times)


def test_build_gold_raises_when_silver_is_missing(lake):
    with pytest.raises(FileNotFoundError):
        gold.build_gold(lake.silver, lake, RUN_TIME)


def test_header_only_file_produces_empty_tables_with_full_schemas(spark, landing, lake):
    write_csv(landing / "a.csv")
    summary = refresh_all(str(landing), lake, RUN_TIME).collect()
    assert [row.row_count for row in summary] == [0] * 6
    column_counts = [len(spark.read.parquet(row.path).columns) for row in summary]
    assert column_counts == [11, 19, 12, 11, 15, 13]


def test_load_without_valid_source_files_fails_and_leaves_tables_unchanged(
    delivered, lake, tmp_path
):
    invalid_landing = tmp_path / "unusable"
    write_csv(invalid_landing / "a.csv", CSV_LINE, header="Note")
    (invalid_landing / "b.csv").touch()
    assert (
        bronze.copy_csv_to_parquet(str(invalid_landing), lake.copied).rows_copied == 0
    )
    refresh_all(delivered, lake, RUN_TIME)
    files_before = list_data_files(lake.root)

    with pytest.raises(NoSourceError, match="empty file"):
        refresh_all(str(invalid_landing), lake, RUN_TIME)
    with pytest.raises(NoSourceError, match="unexpected header"):
        bronze.copy_csv_to_parquet(str(invalid_landing), lake.copied)
    with pytest.raises(NoSourceError, match="'c.csv': 'missing'"):
        bronze.copy_csv_to_parquet(delivered, lake.copied, required=["a.csv", "c.csv"])
    assert list_data_files(lake.root) == files_before
    assert get_stage_statuses(lake)["refresh"] == ["succeeded", "no_source"]


def test_failing_stage_is_retried_once_then_blocks_downstream_stages(
    delivered, lake, failures
):
    failures.update(bronze=1, silver=2)
    with pytest.raises(OSError):
        refresh_all(delivered, lake, RUN_TIME)
    assert get_stage_statuses(lake) == {
        "bronze": ["failed", "succeeded"],
        "silver": ["failed", "failed"],
        "refresh": ["failed"],
    }
    assert not Path(lake.path("gold")).exists()


def test_resume_reruns_only_incomplete_stages(delivered, lake, failures):
    expected_summary = collect_rows(refresh_all(delivered, lake, RUN_TIME))
    failures["daily_trends"] = 2
    with pytest.raises(OSError):
        refresh_all(delivered, lake, RUN_TIME)
    completed_files = list_data_files(lake.root) - list_data_files(
        lake.mart(DAILY_MART).path
    )

    assert (
        collect_rows(refresh_all(delivered, lake, RUN_TIME, resume=True))
        == expected_summary
    )
    assert completed_files <= list_data_files(lake.root)
    statuses = get_stage_statuses(lake)
    assert (
        statuses["silver"]
        == statuses["top_products"]
        == ["succeeded", "succeeded", "kept"]
    )
    assert statuses["daily_trends"] == ["succeeded", "failed", "failed", "succeeded"]


def test_resume_rebuilds_corrupted_table_and_downstream_tables(delivered, lake):
    expected_summary = collect_rows(refresh_all(delivered, lake, RUN_TIME))
    list_partition_files(lake.silver, 2).pop().unlink()
    assert (
        collect_rows(refresh_all(delivered, lake, RUN_TIME, resume=True))
        == expected_summary
    )
    skipped_stages = {
        stage
        for stage, statuses in get_stage_statuses(lake).items()
        if "kept" in statuses
    }
    assert skipped_stages == {"bronze"}


def test_resume_does_not_reuse_stages_from_another_run(delivered, lake, failures):
    failures["silver"] = 4
    for run_time in (RUN_TIME, RUN_TIME + timedelta(days=1)):
        with pytest.raises(OSError):
            refresh_all(delivered, lake, run_time, resume=True)
    assert get_stage_statuses(lake)["bronze"] == ["succeeded", "succeeded"]


def test_merge_inserts_only_new_rows_without_rewriting_files(spark, delivered, lake):
    silver.write_silver(
        create_dataset_df(spark, [make_bronze_row(quantity=2)]), lake.silver, RUN_TIME
    )
    january_files = list_partition_files(lake.silver, 1)
    first_summary = sorted(
        collect_rows(silver.merge_landing_into_silver(delivered, lake.silver, RUN_TIME))
    )
    assert first_summary == [(2024, 1, 1, 0, 1, 5.0), (2024, 2, 0, 1, 1, 4.0)]
    rerun_summary_df = silver.merge_landing_into_silver(
        delivered, lake.silver, RUN_TIME
    )
    assert collect_row_counts(rerun_summary_df, "rows_inserted") == {(0,): 2}
    assert list_partition_files(lake.silver, 1) == january_files


def test_backfill_overwrites_only_target_partition_even_with_empty_source(spark, lake):
    existing_df = create_dataset_df(
        spark,
        [make_bronze_row(invoicedate=JANUARY), make_bronze_row(invoicedate=FEBRUARY)],
    )
    silver.write_silver(existing_df, lake.silver, RUN_TIME)
    january_files = list_partition_files(lake.silver, 1)
    times = [JANUARY, datetime(2024, 2, 29, 23, 59), datetime(2024, 3, 1), None]
    backfill_df = create_dataset_df(
        spark, [make_bronze_row(invoice="new", invoicedate=time) for time in times]
    )

    for _ in range(2):
        silver.replace_silver_month(backfill_df, lake.silver, 2024, 2, RUN_TIME)
    assert sorted(collect_rows(lake.silver.read(), "invoice_month", "invoice")) == [
        (1, "1"),
        (2, "new"),
    ]
    silver.replace_silver_month(backfill_df.limit(0), lake.silver, 2024, 2, RUN_TIME)
    assert collect_rows(lake.silver.read(), "invoice_month") == [(1,)]
    assert list_partition_files(lake.silver, 1) == january_files


def test_date_correction_moves_row_to_new_month_partition(spark, lake):
    existing_df = create_dataset_df(
        spark,
        [
            make_bronze_row(invoicedate=JANUARY),
            make_bronze_row(invoice="2", invoicedate=FEBRUARY),
        ],
    )
    silver.write_silver(existing_df, lake.silver, RUN_TIME)
    february_files = list_partition_files(lake.silver, 2)
    change_metadata = {"change_id": 9, "changed_at": RUN_TIME, "change_type": "upsert"}
    date_change = make_bronze_row(invoicedate=MARCH, price=3.0, **change_metadata)
    invalid_changes = [
        date_change | {"change_id": 10, "quantity": None},
        date_change | {"change_type": None},
    ]
    changes_df = create_dataset_df(
        spark, [date_change, date_change, *invalid_changes], "line_corrections"
    )

    for _ in range(2):
        report = corrections.apply_corrections(changes_df, lake.silver, RUN_TIME)
        assert (report.ignored_changes, report.corrected_keys) == (2, 1)
        corrected_df = (
            corrections.with_change_ids(lake.silver).read().orderBy("invoice")
        )
        assert collect_rows(
            corrected_df, "invoice_month", "line_total", "change_id"
        ) == [
            (3, 3.0, 9),
            (2, 2.5, None),
        ]
    assert list_partition_files(lake.silver, 2) == february_files


def test_stale_change_is_ignored_until_silver_is_rebuilt(spark, lake):
    delete_change = make_bronze_row(
        change_id=1, changed_at=RUN_TIME, change_type="delete"
    )
    stale_change = make_bronze_row(
        change_id=2, changed_at=MARCH, change_type="upsert", quantity=9
    )

    def apply_and_get_quantities(change: dict) -> list[tuple]:
        changes_df = create_dataset_df(spark, [change], "line_corrections")
        corrections.apply_corrections(changes_df, lake.silver, RUN_TIME)
        return collect_rows(lake.silver.read(), "quantity")

    silver.write_silver(
        create_dataset_df(spark, [make_bronze_row()]), lake.silver, RUN_TIME
    )
    assert (
        apply_and_get_quantities(delete_change)
        == apply_and_get_quantities(stale_change)
        == []
    )
    silver.write_silver(
        create_dataset_df(spark, [make_bronze_row()]), lake.silver, RUN_TIME
    )
    assert apply_and_get_quantities(stale_change) == [(9,)]


def test_incremental_update_recomputes_only_affected_days_and_is_idempotent(
    spark, lake
):
    initial_df = create_dataset_df(
        spark, [make_bronze_row(invoicedate=time) for time in (JANUARY, FEBRUARY, None)]
    )
    late_df = create_dataset_df(
        spark,
        [make_bronze_row(stockcode="B", invoicedate=time) for time in (JANUARY, None)],
    )
    for batch_id, batch_df in [(0, initial_df), (1, late_df), (1, late_df)]:
        silver.merge_into_silver(batch_df, lake.silver, RUN_TIME)
        gold.update_daily_trends(
            lake.silver.read(), purchase_lines(batch_df), lake, batch_id, RUN_TIME
        )
    mart_df = DAILY_MART.sort(gold.incremental_daily_mart(lake).read())
    assert collect_rows(
        mart_df, "date", "total_orders", "daily_revenue", "last_round"
    ) == [
        (date(2024, 1, 7), 1, 5.0, 1),
        (date(2024, 2, 7), 1, 2.5, 0),
        (None, 1, 5.0, 1),
    ]
