"""Tests for reading the landing folder. All files, including the malformed ones, are synthetic."""

import os
from collections import Counter
from datetime import datetime

import pytest

from tests.support import (
    CSV_LINE,
    RUN_TIME,
    collect_row_counts,
    create_dataset_df,
    collect_rows,
    write_csv,
)
from tillhouse.quality.deliveries import landing_schema_drift, redelivered_files
from tillhouse.quality.quarantine import Screening, quarantine_malformed_lines
from tillhouse.sources.datasets import read_bronze
from tillhouse.sources.delimited import Dialect, read_csv_inferred, read_csv_typed
from tillhouse.sources.files import file_inventory, validate_sources
from tillhouse.sources.inference import infer_column_types
from tillhouse.sources.landing import (
    STANDARD_HEADER,
    validate_source_files,
    read_csv_dialects,
    read_files_and_raw_lines,
)

INVOICE_TIME = datetime(2024, 1, 7, 9)


@pytest.fixture(params=["in tasks", "through Hadoop"])
def file_access(request, monkeypatch):
    """Treat all folders as large, and access them either from Spark tasks or only through Hadoop."""
    monkeypatch.setattr("tillhouse.sources.landing.MAX_CENTRAL_ENTRIES", 0)
    if request.param == "in tasks":
        for driver_method in ("entries", "first_line", "copy"):
            monkeypatch.delattr(f"tillhouse.storage.filesystem.Folder.{driver_method}")
    else:
        monkeypatch.setattr("tillhouse.storage.file_tasks._for_tasks", lambda _: None)


def test_malformed_lines_keep_parseable_fields(spark, landing):
    write_csv(
        landing / "a.csv",
        r'0012,007," 8\" X, Y ",2,2024-01-07 09:00:00,2.5,1.0,Île 😀',
        "",
        "   ",
        " \t",
        "#1,B",
        '2,B,"",1.5,2024-02-30 09:00:00,"2,5",guest,UK,surplus',
        ",,,,,,,",
        STANDARD_HEADER,
    )
    assert collect_rows(validate_source_files(spark, str(landing)).read()) == [
        ("0012", "007", ' 8" X, Y ', 2, INVOICE_TIME, 2.5, 1.0, "Île 😀"),
        ("#1", "B", None, None, None, None, None, None),
        ("2", "B", None, None, None, None, None, "UK"),
        (None,) * 8,
        ("Invoice", "StockCode", "Description", None, None, None, None, "Country"),
        (" \t", *[None] * 7),
    ]


def test_large_file_is_split_across_tasks_and_skips_header_once(split_spark, landing):
    write_csv(landing / "a.csv", *[CSV_LINE] * 500)
    split_spark.conf.set("spark.sql.files.maxPartitionBytes", "4k")
    lines_df = validate_source_files(split_spark, str(landing)).read()
    assert lines_df.rdd.getNumPartitions() > 1
    assert list(collect_row_counts(lines_df).values()) == [500]


def test_only_csv_files_with_standard_header_are_loadable(spark, landing, file_access):
    for name in ("a.csv", "b.CSV", "c.csv.tmp", "old/d.csv"):
        write_csv(landing / name, CSV_LINE)
    write_csv(landing / "extra.csv", CSV_LINE, header=STANDARD_HEADER + ",Note")
    (landing / "empty.csv").touch()
    (landing / "windows.csv").write_bytes(
        f"{STANDARD_HEADER}\r\n{CSV_LINE}\r\n".encode()
    )

    source_files = validate_source_files(spark, str(landing))
    assert source_files.names == ["a.csv", "windows.csv"]
    assert source_files.skipped.keys() == {"extra.csv", "empty.csv"}
    assert collect_row_counts(source_files.read(), "Country") == {("UK",): 2}


def test_lineage_preserves_special_characters_in_file_names(
    spark, tmp_path, file_access
):
    names = ["a b (copy).csv", "a+b.csv", "a%20b + c.csv", "[1]{x,y}*?.csv", "é#😀.csv"]
    names += ["_a.csv", ".a.csv", "a 10:30.csv", "_%3A:+.csv"]
    for name in names:
        write_csv(tmp_path / "zone [é] 50%" / name, CSV_LINE)
    lines_df = validate_source_files(
        spark, str(tmp_path / "zone [é] 50%")
    ).read_with_lineage(RUN_TIME)
    assert collect_row_counts(
        lines_df, "_source_file", "_ingestion_timestamp", "_ingestion_date"
    ) == Counter((name, RUN_TIME, RUN_TIME.date()) for name in names)


def test_missing_input_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        validate_source_files(spark, str(tmp_path / "missing"))
    with pytest.raises(FileNotFoundError):
        read_bronze(spark, str(tmp_path))


def test_explicit_schema_keeps_leading_zeros_that_inference_drops(spark, landing):
    write_csv(landing / "a.csv", "0012" + CSV_LINE[1:])
    assert collect_rows(read_csv_inferred(spark, str(landing)), "Invoice") == [(12,)]
    assert collect_rows(read_csv_typed(spark, str(landing)), "Invoice") == [("0012",)]


def test_infers_narrowest_column_types_per_file(spark, landing):
    write_csv(
        landing / "a.csv",
        "001,1,,1,2024-01-07 09:00:00,1,2024-01-07 09:00:00,1",
        "2,3000000000,,1.5,,5d,7",
    )
    write_csv(landing / "header only.csv")
    source_files = validate_source_files(spark, str(landing))
    report_df = infer_column_types(source_files).orderBy("file_name", "position")
    expected_types = [
        "int",
        "bigint",
        "string",
        "double",
        "timestamp",
        "string",
        "string",
        "int",
    ]
    assert collect_rows(report_df, "inferred_type") == [
        (name,) for name in expected_types + ["string"] * 8
    ]
    assert collect_rows(
        report_df.filter("NOT differs AND file_name = 'a.csv'"), "position"
    ) == [(3,), (5,)]


def test_all_csv_dialects_and_layouts_parse_to_same_row(spark, landing):
    write_csv(
        landing / "a.csv",
        r'1,"7\" PLATE; RED",2',
        header="Invoice,Description,Customer ID",
    )
    write_csv(
        landing / "east/_b.csv",
        '2;x;"7"" PLATE; RED";1',
        header='CUSTOMER_ID;"Note; 1";description;invoice',
    )
    write_csv(landing / "twice.csv", "1,2", header="Stock.Code,stock-code")
    write_csv(landing / "unknown.csv", "1", header="Note")

    dialects = {"east/_b.csv": Dialect(sep=";", escape='"')}
    df, skipped = read_csv_dialects(spark, str(landing), dialects)
    expected = ("1", None, '7" PLATE; RED', None, None, None, 2.0, None)
    assert collect_row_counts(df) == Counter(
        [(*expected, "a.csv"), (*expected, "east/_b.csv")]
    )
    assert skipped == {
        "twice.csv": "colliding columns: Stock.Code, stock-code",
        "unknown.csv": "no known column",
    }


def test_quarantine_separates_malformed_lines_and_keeps_raw_text(spark, landing, lake):
    malformed = {
        "1,A": "field_count",
        "\t": "field_count",
        CSV_LINE + ",": "field_count",
        r' 1,A,"8\" X, ' + "y" * 6000 + '",1.0,never,1,1,UK ': "quantity",
        "1,A,X,1,2024-02-30 09:00:00,tbc,1,UK": "invoicedate",
        '"1",A,X,1,,"1,5",guest,UK': "price",
        "1,A,X,,,,guest,UK": "customer_id",
    }
    write_csv(landing / "dirty.csv", *malformed, "", "1,A", ",,,,,,,", "1,A,X,-1,,0,,")
    write_csv(landing / "clean.csv", CSV_LINE)

    source_files = validate_source_files(spark, str(landing))
    for _ in range(2):
        counts = quarantine_malformed_lines(
            source_files, lake.accepted_lines, lake.malformed_lines
        )
    assert counts == Screening(accepted_lines=3, malformed_lines=8)
    assert collect_row_counts(lake.malformed_lines.read()) == Counter(
        ("dirty.csv", text, malformed[text]) for text in [*malformed, "1,A"]
    )
    assert collect_row_counts(lake.accepted_lines.read(), "Quantity") == Counter(
        [(None,), (-1,), (2,)]
    )


def test_detects_redelivery_and_schema_drift_in_landing_folder(spark, landing):
    write_csv(landing / "z.csv", CSV_LINE, "other", "")
    write_csv(landing / "east/again.csv", CSV_LINE, CSV_LINE)
    write_csv(landing / "part.csv", "other", "new", header="Invoice;Price")
    os.utime(landing / "z.csv", (0, 86_400))

    files_and_lines = read_files_and_raw_lines(
        spark, str(landing), {"part.csv": Dialect(";")}
    )
    assert sorted(collect_rows(redelivered_files(*files_and_lines))) == [
        ("east/again.csv", 2, 2, True),
        ("part.csv", 2, 1, False),
        ("z.csv", 2, 0, False),
    ]
    drift_df = landing_schema_drift(*files_and_lines).filter("status <> 'ok'")
    assert collect_rows(drift_df, "normalized_columns", "status") == [
        (["invoice", "price"], "missing")
    ]


def test_inventory_lists_every_file(spark, landing, file_access):
    (landing / "old").mkdir()
    for name, content in {"a b.csv": "é\n", "_empty": "", "old/c.txt": "abc"}.items():
        (landing / name).write_text(content, encoding="utf-8")
        os.utime(landing / name, (0, 86_400))
    modified_at = datetime(1970, 1, 2)
    assert collect_rows(file_inventory(spark, str(landing))) == [
        ("_empty", 0, 0.0, modified_at),
        ("a b.csv", 3, 3 / 2**20, modified_at),
        ("old/c.txt", 3, 3 / 2**20, modified_at),
    ]
    assert collect_rows(file_inventory(spark, str(landing), "*.txt"), "file_name") == [
        ("old/c.txt",)
    ]
    assert collect_rows(file_inventory(spark, str(landing / "missing"))) == []


def test_expected_files_must_exist_and_meet_minimum_size(spark, landing):
    for name, content in {"a": "12345", "b": "12345", "c": ""}.items():
        (landing / name).write_text(content)
    manifest = [("a", 5), ("a", None), ("b", 1), ("b", 6), ("c", 0), ("A", None)]
    expected_files_df = create_dataset_df(
        spark, [{"file_name": n, "min_bytes": m} for n, m in manifest], "expected_files"
    )
    assert sorted(
        collect_rows(
            validate_sources(file_inventory(spark, str(landing)), expected_files_df)
        )
    ) == [
        ("A", 1, 0, False),
        ("a", 5, 5, True),
        ("b", 6, 5, False),
        ("c", 1, 0, False),
    ]
