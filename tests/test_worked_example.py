"""End-to-end tests from CSV to marts on 14 synthetic lines, few enough to verify by hand."""

from datetime import date, datetime

import pytest

from tests.support import RUN_TIME, collect_row_counts, collect_rows, write_csv
from tillhouse.marts import customers
from tillhouse.marts.definitions import (
    COUNTRY_MART,
    CUSTOMER_MART,
    DAILY_MART,
    MARTS,
    PRODUCT_MART,
)
from tillhouse.operators.cleaning import exclude_cancelled
from tillhouse.plans.bronze import copy_csv_to_parquet
from tillhouse.plans.gold import build_gold
from tillhouse.plans.lake import Lake
from tillhouse.plans.refresh import refresh_all
from tillhouse.plans.silver import SilverReport, build_silver
from tillhouse.quality.layers import cleaning_funnel, reconcile_layers

LINES = """\
1001,A1,MUG,2,2024-01-07 09:00:00,2.50,1.0,UK
1001,A1,MUG,2,2024-01-07 09:00:00,2.50,1.0,UK
1001,B2,"LAMP, RED",1,2024-01-07 09:00:00,10.00,1.0,UK
1002,A1,MUG,4,2024-01-08 23:59:00,2.50,2.0,France
1003,C3,,3,2024-01-08 10:00:00,1.00,,UK
1003,C3,NO DESCRIPTION,3,2024-01-08 10:00:00,1.00,,UK
C1004,A1,MUG,-2,2024-01-09 11:00:00,2.50,1.0,UK
C1005,B2,"LAMP, RED",1,2024-03-01 12:00:00,10.00,2.0,France
1006,D4,PAD,5,2024-01-13 12:00:00,0.00,3.0,Spain
1007,D4,PAD,1,2024-01-13 12:30:00,0.001,3.0,Spain
1008,A1,MUG LARGE,6,2024-01-14 08:00:00,2.50,1.0,France
1009,B2,"LAMP, RED",,2024-02-01 14:00:00,10.00,4.0,UK
c1010,B2,"LAMP, RED",2,2024-02-01 15:00:00,10.00,4.0,UK
1011,E5,PEN,1,2024-02-05 00:01:00,1.005,,Spain
""".splitlines()


@pytest.fixture(scope="module")
def delivered(tmp_path_factory):
    landing_dir = tmp_path_factory.mktemp("landing")
    write_csv(landing_dir / "lines.csv", *LINES)
    return str(landing_dir)


@pytest.fixture(scope="module")
def refreshed(spark, tmp_path_factory, delivered):
    lake = Lake(spark, str(tmp_path_factory.mktemp("lake")))
    refresh_all(delivered, lake, RUN_TIME)
    return lake


def test_summary_covers_every_layer(refreshed):
    assert collect_rows(refreshed.summary().drop("format", "path")) == [
        ("bronze", "bronze", 14, 11, None),
        ("silver", "silver", 9, 19, 74.01),
        ("sales_by_country", "gold", 3, 12, 64.01),
        ("top_products", "gold", 6, 11, 64.01),
        ("customer_metrics", "gold", 4, 15, 60.0),
        ("daily_trends", "gold", 6, 13, 64.01),
    ]


def test_cleaning_row_counts_reconcile(refreshed):
    bronze = refreshed.bronze.read()
    silver = refreshed.silver.read()
    assert collect_rows(cleaning_funnel(bronze)) == [(14, 3, 11, 3, 2, 9)]
    assert collect_rows(reconcile_layers(bronze, silver).drop("added_columns")) == [
        (14, 9, 5, 35.7, 8)
    ]


def test_country_mart(refreshed):
    mart = COUNTRY_MART.sort(refreshed.mart(COUNTRY_MART).read())
    assert collect_rows(mart.drop("first_purchase_date", "last_purchase_date")) == [
        ("UK", 4, 3, 3, 8, 38.0, 9.5, 2.0, 12.67, RUN_TIME),
        ("France", 2, 2, 2, 10, 25.0, 12.5, 5.0, 12.5, RUN_TIME),
        ("Spain", 2, 2, 2, 2, 1.01, 0.51, 1.0, 0.51, RUN_TIME),
    ]


def test_product_mart_gives_ties_the_same_rank(refreshed):
    mart = PRODUCT_MART.sort(refreshed.mart(PRODUCT_MART).read())
    assert collect_rows(mart.drop("_gold_timestamp")) == [
        ("B2", "LAMP, RED", 3, 30.0, 2, 2, 10.0, 1, 3, 1),
        ("A1", "MUG", 6, 15.0, 2, 2, 2.5, 2, 1, 2),
        ("A1", "MUG LARGE", 6, 15.0, 1, 1, 2.5, 1, 1, 2),
        ("C3", "NO DESCRIPTION", 3, 3.0, 1, 1, 1.0, 1, 3, 4),
        ("E5", "PEN", 1, 1.01, 1, 1, 1.01, 1, 5, 5),
        ("D4", "PAD", 1, 0.0, 1, 1, 0.0, 1, 5, 6),
    ]


def test_customer_mart_measures_recency_as_of_latest_sale(refreshed):
    mart = refreshed.mart(CUSTOMER_MART).read().orderBy("customer_id")
    columns = ["customer_id", *customers.MEASURES, "r_score", "f_score", "m_score"]
    assert collect_rows(mart, *columns, "customer_segment") == [
        (1, 22, 2, 30.0, 3, 4, 4, "Champions"),
        (2, 28, 1, 10.0, 1, 4, 3, "Loyal Customers"),
        (3, 23, 1, 0.0, 2, 4, 2, "Loyal Customers"),
        (4, 4, 1, 20.0, 4, 4, 4, "Champions"),
    ]


def test_recency_uses_explicit_as_of_date(refreshed):
    sales = exclude_cancelled(refreshed.silver.read())
    assert collect_rows(customers.get_latest_sale_time(sales)) == [
        (datetime(2024, 2, 5, 0, 1),)
    ]
    rfm = customers.customer_rfm(sales, as_of=date(2024, 2, 15))
    assert dict(collect_rows(rfm, "customer_id", "recency_days")) == {
        1: 32,
        2: 38,
        3: 33,
        4: 14,
    }


def test_daily_mart(refreshed):
    mart = DAILY_MART.sort(refreshed.mart(DAILY_MART).read())
    assert collect_rows(mart.drop("month", "year", "_gold_timestamp")) == [
        (date(2024, 1, 7), 1, 1, 3, 15.0, 7.5, 2, 1, 1, "Sunday"),
        (date(2024, 1, 8), 2, 2, 7, 13.0, 6.5, 2, 2, 2, "Monday"),
        (date(2024, 1, 13), 1, 1, 1, 0.0, 0.0, 1, 1, 7, "Saturday"),
        (date(2024, 1, 14), 1, 1, 6, 15.0, 15.0, 1, 1, 1, "Sunday"),
        (date(2024, 2, 1), 1, 1, 2, 20.0, 20.0, 1, 1, 5, "Thursday"),
        (date(2024, 2, 5), 1, 1, 1, 1.01, 1.01, 1, 1, 2, "Monday"),
    ]


def test_direct_parquet_copy_produces_same_marts(refreshed, delivered, lake):
    copy_csv_to_parquet(delivered, lake.copied)
    assert build_silver(lake.copied.read(), lake.silver, RUN_TIME) == SilverReport(
        14, 3, 3, 2, 9
    )
    build_gold(lake.silver, lake, RUN_TIME)
    for mart in MARTS:
        assert collect_row_counts(lake.mart(mart).read()) == collect_row_counts(
            refreshed.mart(mart).read()
        )


def test_customer_on_quartile_boundary_gets_higher_score(spark):
    rfm = spark.range(8).selectExpr(
        "id AS customer_id",
        "10 * id AS recency_days",
        "8 - id AS frequency",
        "800D - 100 * id AS monetary_value",
    )
    scored = customers.score_customers(rfm).orderBy("customer_id")
    assert collect_rows(
        scored, "r_score", "f_score", "m_score", "customer_segment"
    ) == [
        (4, 4, 4, "Champions"),
        (4, 4, 4, "Champions"),
        (3, 4, 4, "Champions"),
        (3, 3, 3, "Loyal Customers"),
        (2, 3, 3, "Loyal Customers"),
        (2, 2, 2, "Potential Loyalists"),
        (1, 2, 2, "At Risk"),
        (1, 1, 1, "Lost"),
    ]
