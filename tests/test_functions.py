"""Tests for money, parsing and time expressions against Decimal arithmetic and edge cases."""

import random
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from tests.support import collect_rows, create_df
from tillhouse.functions import clock, money
from tillhouse.functions.parsing import parse_field
from tillhouse.schema import DOUBLE, INT, TIMESTAMP_NTZ


def round_half_up(value: Decimal, decimals: int) -> Decimal:
    return value.quantize(Decimal(1).scaleb(-decimals), ROUND_HALF_UP)


def test_line_amounts_match_decimal_arithmetic(spark):
    rng = random.Random(1)
    cases = [
        (3, 1.005),
        (1, 0.00499),
        (1, 0.00005),
        (2**31 - 1, 9999.9999),
        (2**31 - 1, 1e9),
    ]
    cases += [(rng.randint(1, 999), rng.randrange(10**7) / 10**5) for _ in range(3000)]
    amounts_df = create_df(spark, cases, "q int, p double").select(
        money.line_amount("q", "p")
    )
    assert collect_rows(amounts_df) == [
        (float(round_half_up(quantity * round_half_up(Decimal(repr(price)), 4), 2)),)
        for quantity, price in cases
    ]


@pytest.mark.parametrize(
    ("convert", "decimals"), [(money.to_cents, 2), (money.to_ticks, 4)]
)
def test_fixed_point_conversion_matches_decimal_arithmetic_at_every_magnitude(
    spark, convert, decimals
):
    rng = random.Random(2)
    amounts = [
        0.0,
        -0.0,
        0.005,
        -0.005,
        1.005,
        0.00005,
        0.125,
        9999999999999.99,
        1e13,
        4e15,
        1e17,
    ]
    amounts += [
        rng.randrange(-(10**precision), 10**precision) / 10**scale
        for precision in range(1, 16)
        for scale in range(7)
        for _ in range(30)
    ]
    df = create_df(spark, [(amount,) for amount in [*amounts, None]], "amount double")
    expected = [
        round_half_up(Decimal(repr(amount)), decimals).scaleb(decimals)
        for amount in amounts
    ]
    assert collect_rows(df.select(convert("amount"))) == [
        (units,) for units in [*expected, None]
    ]


@pytest.mark.parametrize("decimals", [0, 1, 2])
def test_ratios_are_rounded_half_up(spark, decimals):
    cases = [
        (dividend, divisor)
        for dividend in range(60)
        for divisor in (0, 2, 3, 8, 40, 200)
    ]
    ratio = money.rounded_ratio("a", "b", decimals)
    ratios_df = create_df(spark, cases, "a long, b long").select(ratio)
    assert collect_rows(ratios_df) == [
        (float(round_half_up(Decimal(a) / b, decimals)) if b else None,)
        for a, b in cases
    ]


def test_sum_money_does_not_accumulate_floating_point_error(spark):
    amounts_df = spark.range(100_001).selectExpr("0.1D AS line_total")
    assert collect_rows(amounts_df.agg(money.sum_money())) == [(10_000.1,)]


@pytest.mark.parametrize(
    ("data_type", "readable", "unreadable"),
    [
        (
            INT,
            {"007": 7, "-3": -3, "+2": 2},
            ["3.0", "2147483648", "3 pcs", "1e2", "٣"],
        ),
        (
            DOUBLE,
            {"1": 1.0, "-.5": -0.5, "2.": 2.0, "1e-3": 0.001},
            ["1,5", "5d", "0x1p3", "."],
        ),
        (
            TIMESTAMP_NTZ,
            {"2023-03-12 02:30:00": datetime(2023, 3, 12, 2, 30)},
            ["2023-02-29 10:00:00", "2024-01-01 24:00:00", "2024", "01/02/2024 10:00"],
        ),
    ],
)
def test_fields_are_parsed_strictly(spark, data_type, readable, unreadable):
    raw_df = create_df(
        spark, [(text,) for text in [*readable, *unreadable]], "text string"
    )
    parsed_df = raw_df.select("text", parse_field(F.col("text"), data_type))
    assert dict(collect_rows(parsed_df)) == readable | dict.fromkeys(unreadable)


def test_hour_start_does_not_shift_timestamps_in_dst_gap(spark):
    hour = clock.hour_start(clock.timestamp_ntz_literal(datetime(2023, 3, 12, 2, 30)))
    assert collect_rows(spark.range(1).select(hour)) == [(datetime(2023, 3, 12, 2),)]


def test_is_on_days_includes_start_and_end_of_day(spark):
    matching_times = [
        datetime(2024, 1, 1),
        datetime(2024, 1, 3, 23, 59, 59, 999999),
        None,
    ]
    excluded_times = [datetime(2024, 1, 2), datetime(2024, 1, 4)]
    df = create_df(
        spark, [(time,) for time in matching_times + excluded_times], "t timestamp_ntz"
    )
    days = {date(2024, 1, 1), date(2024, 1, 3), None}
    assert collect_rows(df.filter(clock.is_on_days("t", days))) == [
        (time,) for time in matching_times
    ]
    assert collect_rows(df.filter(clock.is_on_days("t", set()))) == []
