"""End-to-end CLI tests, from synthetic landing files to reports."""

import json

import pytest

from tests.support import (
    CSV_LINE,
    RUN_TIME,
    create_dataset_df,
    make_bronze_row,
    collect_rows,
    write_csv,
)
from tillhouse import commands
from tillhouse.cli import build_parser, main
from tillhouse.marts.definitions import DAILY_MART
from tillhouse.models.store import load_metrics
from tillhouse.parallel import run_concurrently
from tillhouse.plans.refresh import refresh_all
from tillhouse.sources.landing import STANDARD_HEADER
from tillhouse.storage.table import TableError


@pytest.fixture
def run(spark, landing, capsys):
    write_csv(landing / "a.csv", CSV_LINE)

    def run_command(*args) -> str:
        main([str(arg) for arg in args])
        return capsys.readouterr().out

    return run_command


def test_refresh_output_can_be_inspected_and_queried(run, landing, lake, tmp_path):
    lake_args = ["--root", lake.root, "--gold-folder", tmp_path / "reports"]
    summary = run("refresh", *lake_args, "--landing", landing, "--run-time", RUN_TIME)
    assert (
        str(tmp_path / "reports" / "daily_trends") in summary and "parquet" in summary
    )
    assert "succeeded" in run("runs", *lake_args)
    assert "2024-07-01 06:00:00" in run("history", *lake_args, "--table", "silver")
    assert "|UK" in run("report", "top_countries", *lake_args)
    assert "gold_top_products" in run(
        "register", *lake_args, "--database", "from_the_command_line"
    )

    statement = "SELECT daily_revenue FROM daily_trends"
    run("sql", *lake_args, "--statement", statement, "--output", tmp_path / "answer")
    assert collect_rows(lake.spark.read.parquet(str(tmp_path / "answer"))) == [(5.0,)]


def test_layers_can_be_built_and_maintained_individually(run, spark, landing, lake):
    lake_args = ["--root", lake.root]
    landing_args = ["--landing", landing]
    assert json.loads(run("ingest", *lake_args, *landing_args))["rows"] == 1
    assert "|5.0 " in run("stream", "customer_totals", *lake_args)
    assert json.loads(run("bronze", *lake_args, *landing_args))["rows"] == 1
    with pytest.raises(TableError, match="name the bronze in use"):
        run("silver", *lake_args)
    assert (
        json.loads(run("silver", *lake_args, "--bronze-in-use", "arrivals"))[
            "silver_rows"
        ]
        == 1
    )
    assert json.loads(run("screen", *lake_args, *landing_args))["accepted_lines"] == 1
    assert json.loads(run("copy", *lake_args, *landing_args))["rows_copied"] == 1
    assert (
        json.loads(run("silver", *lake_args, "--source", lake.copied.path))[
            "silver_rows"
        ]
        == 1
    )
    assert "sales_by_country" in run("gold", *lake_args)

    delete_change = make_bronze_row(
        change_id=1, changed_at=RUN_TIME, change_type="delete"
    )
    create_dataset_df(spark, [delete_change], "line_corrections").write.parquet(
        lake.path("feed")
    )
    assert "|true" in run(
        "stream", "corrections", *lake_args, "--source", lake.path("feed")
    )
    run("correct", *lake_args, "--feed", lake.path("feed"))
    run("update", *lake_args, "--number", 1)
    assert lake.silver.read().count() == lake.mart(DAILY_MART).read().count() == 0
    run(
        "backfill",
        *lake_args,
        "--source",
        lake.copied.path,
        "--year",
        2024,
        "--month",
        1,
    )
    write_csv(landing / "b.csv", "2" + CSV_LINE[1:])
    run("merge", *lake_args, *landing_args)
    run("compact", *lake_args, "--target", lake.path("compacted"))
    assert spark.read.parquet(lake.path("compacted")).count() == 1


def test_nonstandard_csv_format_loads_only_with_explicit_options(
    run, spark, landing, lake
):
    header = "\N{BYTE ORDER MARK}" + STANDARD_HEADER.replace(",", ";")
    write_csv(landing / "b.csv", "2;B;CUP;1;2024-03-10T02:30:00;1;5;UK", header=header)
    lake_args = ["--root", lake.root]
    assert list(
        json.loads(run("bronze", *lake_args, "--landing", landing))["skipped"]
    ) == ["b.csv"]

    format_args = [
        "--sep",
        ";",
        "--byte-order-mark",
        "--time-format",
        "yyyy-MM-dd'T'HH:mm:ss",
    ]
    assert "|b.csv    |loaded|" in run(
        "reload", *lake_args, "--landing", landing, *format_args
    )
    assert "|2024-03-10 02:30:00|" in run("audit", *lake_args)
    spark.sql("SELECT 5 AS customer_id").write.parquet(lake.path("leavers"))
    assert "customers_after" in run(
        "erase", *lake_args, "--customers", lake.path("leavers")
    )
    assert json.loads(run("star", *lake_args, "--number", 1))["rows"] == 2


def test_files_and_datasets_can_be_inspected_without_a_lake(run, landing, small_data):
    assert "a.csv" in run("inventory", "--landing", landing, "--pattern", "*.csv")
    assert "StockCode" in run("infer", "--landing", landing)
    assert "|ok " in run("drift", "--landing", landing)
    assert "|false " in run("redelivered", "--landing", landing)
    assert "|MUG " in run("convert", "--landing", landing, "--escape", '"')
    expected_files_path = f"{small_data}/expected_files.parquet"
    assert "false" in run(
        "validate", "--landing", landing, "--expected", expected_files_path
    )
    assert "silver_rows" in run("query", "cleaning_funnel", "--data", small_data)


def test_every_report_and_model_runs_on_stored_tables(spark, landing, lake):
    write_csv(landing / "a.csv", CSV_LINE)
    refresh_all(str(landing), lake, RUN_TIME)
    run_concurrently(
        spark, lambda name: commands.report(lake, name).collect(), commands.REPORTS
    )
    cutoff = RUN_TIME.date()
    run_concurrently(
        spark,
        lambda name: commands.model(lake, name, cutoff).collect(),
        commands.MODELS,
    )
    # The only training example churned, giving a probability of 2/3; the test label is also churn.
    assert load_metrics(spark, lake.path("models", "churn"))["mse"] == pytest.approx(
        1 / 9
    )


def test_unknown_query_name_is_rejected_before_spark_starts():
    with pytest.raises(SystemExit):
        build_parser().parse_args(["query", "unheard_of", "--data", "anywhere"])
