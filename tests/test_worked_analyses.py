"""Test analytics and very large amounts on small synthetic inputs against hand-computed results."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException

from tests.support import create_dataset_df, make_bronze_row, collect_rows, create_df
from tillhouse.analytics.loyalty import customer_flows
from tillhouse.analytics.revenue import revenue_bridge
from tillhouse.marts.definitions import MARTS
from tillhouse.marts.reports import unusual_days
from tillhouse.models.demand import demand_forecast
from tillhouse.models.recommendations import product_recommendations
from tillhouse.operators.cleaning import silver_lines
from tillhouse.quality.loads import resent_revenue


def create_sales_df(spark, *lines: dict):
    return silver_lines(create_dataset_df(spark, lines))


def test_resent_revenue_counts_duplicates_after_first_occurrence(spark):
    duplicates = [
        make_bronze_row(quantity=2, _source_file=name)
        for name in ("a.csv", "b.csv", "c.csv")
    ]
    sales = create_sales_df(
        spark,
        *duplicates,
        make_bronze_row(price=25.0),
        make_bronze_row(invoicedate=datetime(2024, 2, 1)),
    )
    assert sorted(collect_rows(resent_revenue(sales))) == [
        (date(2024, 1, 1), 40.0, 2, 10.0, 0.25),
        (date(2024, 2, 1), 2.5, 0, 0.0, 0.0),
    ]


def test_revenue_bridge_splits_change_into_volume_price_and_assortment(spark):
    product_sales = [
        (2023, "A", 10, 2.0),
        (2024, "A", 15, 3.0),
        (2023, "B", 1, 7.0),
        (2024, "C", 4, 1.0),
    ]
    lines = [
        make_bronze_row(
            invoicedate=datetime(year, 5, 1),
            stockcode=code,
            quantity=units,
            price=price,
        )
        for year, code, units, price in product_sales
    ]
    # 27 (prior year) + 5 * 2 (volume) + 15 * 1 (price) + 4 (new C) - 7 (discontinued B) = 49.
    assert collect_rows(revenue_bridge(create_sales_df(spark, *lines))) == [
        (2024, 27, 10, 15, 4, -7, 49)
    ]


def test_customer_flows_classifies_new_retained_lapsed_and_returned(spark):
    customer_months = [(1.0, 1), (1.0, 2), (2.0, 1), (2.0, 3), (None, 2)]
    lines = [
        make_bronze_row(customer_id=customer_id, invoicedate=datetime(2024, month, 9))
        for customer_id, month in customer_months
    ]
    flows = collect_rows(customer_flows(create_sales_df(spark, *lines)))
    assert sorted((month.month, *rest) for month, *rest in flows) == [
        (1, "new", 2, 5.0),
        (2, "lapsed", 1, 2.5),
        (2, "retained", 1, 2.5),
        (3, "lapsed", 1, 2.5),
        (3, "returned", 1, 2.5),
    ]


def test_unusual_days_flags_gaps_and_spikes_but_not_weekly_seasonality(spark):
    revenue = {n: 500.0 if n % 7 == 0 else 100.0 for n in range(28) if n != 23}
    revenue |= {24: 200.0, 25: 200.01, 26: 50.0}
    days = [(date(2024, 1, 1 + n), amount) for n, amount in revenue.items()]
    mart = create_df(spark, days, "date date, daily_revenue double")
    assert sorted(collect_rows(unusual_days(mart, weeks=3))) == [
        (date(2024, 1, 24), 0.0, 100.0, "low"),
        (date(2024, 1, 26), 200.01, 100.0, "high"),
    ]


def test_demand_forecast_can_use_full_history(spark):
    # Weekly demand is 5 units for years, then 90 for a year, then 5 again for the last 12 weeks.
    cutoff = datetime(2024, 1, 1)
    units = [5] * 12 + [90] * 56 + [5] * 200
    weekly_rows = [
        make_bronze_row(
            invoicedate=cutoff - timedelta(weeks=weeks_ago), quantity=quantity
        )
        for weeks_ago, quantity in enumerate(units, 1)
    ]
    rows_with_gap = [
        row | {"stockcode": "B", "quantity": 1}
        for row in weekly_rows[:2] + weekly_rows[40:]
    ]
    forecast = demand_forecast(
        create_sales_df(spark, *weekly_rows, *rows_with_gap), cutoff.date()
    )
    assert set(collect_rows(forecast, "stockcode", "forecast_units")) == {
        ("A1", 5.0),
        ("B", 1.0),
    }


def test_recommendations_respect_rule_thresholds_and_do_not_truncate_large_histories(
    split_spark,
):
    baskets = {1: "ab", 2: "a", 3: "c", 4: "c", 5: [*"ac", *map(str, range(600))]}
    lines = [
        make_bronze_row(
            customer_id=float(customer_id),
            invoice=code if customer_id == 5 else f"order {customer_id}",
            stockcode=code,
        )
        for customer_id, codes in baskets.items()
        for code in codes
    ]

    def get_top_recommendations(**thresholds) -> tuple[str, str]:
        sales = create_sales_df(split_spark, *lines)
        recommendations = product_recommendations(
            sales, date(2025, 1, 1), 1, **thresholds
        )
        top_by_customer = dict(
            collect_rows(recommendations, "customer_id", "stockcode")
        )
        return top_by_customer[2], top_by_customer[5]

    assert get_top_recommendations() == ("c", "b")
    assert get_top_recommendations(min_baskets=1, min_confidence=0) == ("b", "b")


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_marts_aggregate_large_amounts_exactly_or_raise_on_overflow(spark, ansi):
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", ansi)
    sales = create_sales_df(
        session,
        make_bronze_row(price=4e15, quantity=25),
        make_bronze_row(price=4e15),
        make_bronze_row(price=64.0),
    )
    revenue_sum = 26 * Decimal("4e15") + 64
    price_sum = 2 * Decimal("4e15") + 64
    numerators = {
        "avg_transaction_value": revenue_sum,
        "avg_order_value": revenue_sum,
        "avg_price": price_sum,
    }
    for mart in MARTS:
        (row,) = mart.build(sales).collect()
        (avg_column,) = numerators.keys() & mart.column_types
        assert row[mart.revenue_column] == float(revenue_sum)
        assert row[avg_column] == float(round(numerators[avg_column] / 3, 2))

    with pytest.raises(PySparkException, match="amount of money must be below"):
        MARTS[0].build(
            create_sales_df(session, make_bronze_row(price=1e20, quantity=1000))
        ).collect()
