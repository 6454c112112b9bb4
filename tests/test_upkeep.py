"""Consistency tests for the jobs that modify an existing lake. All input data is synthetic."""

import os
from collections import Counter
from dataclasses import replace
from datetime import date, datetime, timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.support import (
    CSV_LINE,
    RUN_TIME,
    collect_row_counts,
    list_data_files,
    create_dataset_df,
    make_bronze_row,
    collect_rows,
    create_df,
    write_csv,
)
from tillhouse.marts.definitions import COUNTRY_MART, CUSTOMER_MART, DAILY_MART
from tillhouse.operators.cleaning import silver_lines
from tillhouse.plans import gold, replay, silver, star
from tillhouse.plans.audit import mart_disagreements
from tillhouse.plans.bronze import import_bronze
from tillhouse.plans.corrections import apply_corrections
from tillhouse.plans.erasure import erase_customers
from tillhouse.plans.refresh import refresh_all
from tillhouse.plans.reload import reload_changed_files
from tillhouse.sources.landing import STANDARD_HEADER, LoadOptions


def run_time_on_day(day: int) -> datetime:
    return RUN_TIME + timedelta(days=day - 1)


def test_maintenance_jobs_preserve_earlier_changes(spark, landing, lake):
    def apply_changes(table, *changes: dict) -> None:
        apply_corrections(
            create_dataset_df(spark, changes, "line_corrections"), table, RUN_TIME
        )

    other_lines = [
        "2,A1,MUG,1,2024-02-07 09:00:00,4,1,UK",
        "3,A1,MUG,1,2024-03-07 09:00:00,8,1,UK",
    ]
    write_csv(landing / "a.csv", CSV_LINE, *other_lines)
    refresh_all(str(landing), lake, RUN_TIME)
    upsert = make_bronze_row(
        change_id=1, changed_at=run_time_on_day(2), change_type="upsert", quantity=6
    )
    apply_changes(
        lake.silver,
        upsert,
        upsert | {"change_id": 2, "invoice": "2", "change_type": "delete"},
    )
    write_csv(landing / "b.csv", "4,A1,MUG,1,2024-04-07 09:00:00,1,1,UK")
    silver.merge_landing_into_silver(str(landing), lake.silver, run_time_on_day(3))
    compacted = replace(lake.silver, path=lake.path("silver/compacted"))
    silver.compact_silver(lake.silver, compacted)
    apply_changes(
        compacted,
        upsert | {"change_id": 3, "invoice": "2", "changed_at": run_time_on_day(1)},
    )
    silver.replace_silver_month(
        lake.bronze.read(), compacted, 2024, 1, run_time_on_day(4)
    )
    quantities = sorted(collect_rows(compacted.read(), "invoice", "quantity"))
    assert quantities == [("1", 6), ("3", 1), ("4", 1)]

    stale_days = (
        mart_disagreements(lake).filter("mart = 'daily_trends'").orderBy("date")
    )
    assert collect_rows(stale_days, "finding", "mart_revenue", "silver_revenue") == [
        ("different", 5.0, 15.0),
        ("orphan", 4.0, None),
        ("missing", None, 1.0),
    ]
    for round_number in (1, 2):
        summary = gold.update_marts(compacted, lake, round_number, run_time_on_day(5))
    assert collect_row_counts(summary, "revenue") == {(24.0,): 4}
    mart = DAILY_MART.sort(gold.incremental_daily_mart(lake).read())
    assert collect_rows(mart, "date", "daily_revenue", "last_round") == [
        (date(2024, 1, 7), 15.0, 1),
        (date(2024, 3, 7), 8.0, None),
        (date(2024, 4, 7), 1.0, 1),
    ]
    assert mart_disagreements(lake).isEmpty()


def test_reload_replaces_changed_files_and_skips_invalid_ones(landing, lake):
    def reload(day: int) -> tuple[dict, dict]:
        report = reload_changed_files(str(landing), lake, run_time_on_day(day))
        return dict(collect_rows(report.actions)), report.skipped

    for name in ("a.csv", "b.csv", "c.csv", "d.csv"):
        write_csv(landing / name, CSV_LINE)
    assert set(reload(1)[0].values()) == {"loaded"}

    write_csv(landing / "a.csv", CSV_LINE.replace(",2,", ",4,"))
    os.utime(landing / "a.csv", (0, 86_400))
    (landing / "b.csv").write_text("")
    write_csv(landing / "c.csv")
    expected_actions = {"a.csv": "replaced", "c.csv": "replaced", "d.csv": "unchanged"}
    assert reload(2) == (expected_actions, {"b.csv": "empty file"})
    bronze = lake.bronze.read().select(
        "_source_file", "Quantity", F.day("_ingestion_date")
    )
    assert sorted(collect_rows(bronze)) == [
        ("a.csv", 4, 2),
        ("b.csv", 2, 1),
        ("d.csv", 2, 1),
    ]
    assert collect_rows(lake.mart(COUNTRY_MART).read(), "total_revenue") == [(20.0,)]

    files = list_data_files(lake.root)
    assert (
        set(reload(3)[0].values()) == {"unchanged"}
        and list_data_files(lake.root) == files
    )


def test_interrupted_replay_recovers_each_line_exactly_once(landing, lake, monkeypatch):
    iso_date_line = "2,A,X,1,2023-03-12T02:30:00,1,,"
    invalid_date_line = "3,A,X,1,30/02/2024 09:00,1,,"
    write_csv(
        landing / "a.csv", CSV_LINE, iso_date_line, iso_date_line, invalid_date_line
    )
    write_csv(
        landing / "b.csv",
        CSV_LINE,
        "short",
        header="\N{BYTE ORDER MARK}" + STANDARD_HEADER,
    )
    write_csv(landing / "c.csv", CSV_LINE, header="Note")
    load_report = replay.load_with_quarantine(str(landing), lake, run_time_on_day(1))
    assert (
        load_report.accepted_lines,
        load_report.malformed_lines,
        len(load_report.skipped),
    ) == (1, 3, 2)

    write_csv(landing / "a.csv", "no longer of interest")
    formats = ("yyyy-MM-dd'T'HH:mm:ss", "dd/MM/yyyy HH:mm")
    options = LoadOptions(time_formats=formats, byte_order_mark=True)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(replay, "_set_aside", lambda *_: 1 / 0)
        replay.replay_quarantine(str(landing), lake, run_time_on_day(2), options)
    retry_report = replay.replay_quarantine(
        str(landing), lake, run_time_on_day(3), options
    )
    assert retry_report == replay.QuarantineReport(
        0, 2, {"c.csv": "unexpected header: Note"}
    )

    time_columns = (F.hour("InvoiceDate"), F.day("_ingestion_date"))
    loaded = lake.bronze.read().select("_source_file", *time_columns)
    assert collect_row_counts(loaded) == {
        ("a.csv", 9, 1): 1,
        ("a.csv", 2, 2): 2,
        ("b.csv", 9, 2): 1,
    }
    assert sorted(collect_rows(lake.malformed_lines.read())) == [
        ("a.csv", invalid_date_line, "invoicedate"),
        ("b.csv", "short", "field_count"),
    ]


def test_erasure_deduplicates_skips_unaffected_partitions_and_is_idempotent(
    spark, lake
):
    february_dates = {
        "invoicedate": datetime(2024, 2, 7),
        "_ingestion_date": date(2024, 2, 8),
    }
    rows = [
        make_bronze_row(customer_id=7.5),
        make_bronze_row(customer_id=None),
        make_bronze_row(customer_id=7.0, quantity=0),
    ]
    import_bronze(
        create_dataset_df(
            spark, [*rows, make_bronze_row(customer_id=8.0, **february_dates)]
        ),
        lake.bronze,
    )
    silver.write_silver(lake.bronze.read(), lake.silver, RUN_TIME)
    gold.publish_marts(lake.silver, lake, RUN_TIME)
    unaffected_files = {
        f
        for f in list_data_files(lake.root)
        if f.parent.name.endswith(("=2", "=2024-02-08"))
    }

    erasure_requests = create_df(
        spark, [(7,), (7,), (None,), (-1,), (99,)], "customer_id int"
    )
    report = {
        name: metrics
        for name, *metrics in collect_rows(
            erase_customers(lake, erasure_requests, run_time_on_day(2))
        )
    }
    assert report["bronze"] == [4, 4, 2, 1, None] and report["silver"] == [
        3,
        2,
        2,
        1,
        5.0,
    ]
    assert collect_rows(lake.mart(CUSTOMER_MART).read(), "customer_id") == [(8,)]
    files = list_data_files(lake.root)
    assert (
        len(unaffected_files) == 2
        and unaffected_files <= files
        and not list(Path(lake.root).rglob("_replaced"))
    )

    erase_customers(lake, erasure_requests, run_time_on_day(3))
    assert list_data_files(lake.root) == files


def test_star_load_preserves_surrogate_keys_and_is_idempotent(spark, lake):
    first_batch = silver_lines(
        create_dataset_df(spark, [make_bronze_row(country="UK")])
    )
    new_rows = [
        make_bronze_row(country=country, invoice="2") for country in ("UK", "AT", None)
    ]
    second_batch = silver_lines(create_dataset_df(spark, new_rows))
    for batch_id, sales in [(1, first_batch), (2, second_batch), (1, first_batch)]:
        star.load_star(sales, lake, batch_id, RUN_TIME)
    facts = spark.sql("SELECT * FROM fact_sales JOIN dim_country USING (country_key)")
    assert collect_row_counts(facts, "invoice", "country", "country_key") == Counter(
        [("1", "UK", 1), ("2", "UK", 1), ("2", None, 2), ("2", "AT", 3)]
    )
    assert collect_rows(spark.table("dim_date")) == [
        (1, date(2024, 1, 7), 1, "Sunday", 1, 2024)
    ]
