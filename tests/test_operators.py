"""Compare the generic operators with brute-force results on multi-partition input."""

import math
import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from fractions import Fraction
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from tests.support import collect_row_counts, collect_rows, create_df
from tillhouse.operators import cleaning, distribution, joins, ordering
from tillhouse.operators.components import connected_components


def test_normalize_columns_does_not_split_camel_case(spark):
    df = spark.range(1).selectExpr(
        "1 AS `Customer ID`", "2 AS StockCode", "3 AS `a-b.c`"
    )
    assert cleaning.normalize_columns(df).columns == [
        "customer_id",
        "stockcode",
        "a_b_c",
    ]


def test_normalize_columns_rejects_name_collisions(spark):
    with pytest.raises(ValueError, match="a b.*a-b"):
        cleaning.normalize_columns(
            spark.range(1).selectExpr("1 AS `a b`", "2 AS `a-b`")
        )


def test_deduplicate_takes_non_key_columns_from_one_row(spark):
    rows = [(None, 1, "z", 1), (None, 2, "a", 2), ("k", 5, "m", 4)]
    df = create_df(spark, rows, "key string, `x.y` int, z string, n long")
    deduplicated_df = cleaning.deduplicate(df, ["key"], counters=["n"])
    assert collect_row_counts(deduplicated_df) == Counter(
        [(None, 1, "z", 3), ("k", 5, "m", 4)]
    )


def test_ranks_match_brute_force(split_spark):
    rng = random.Random(2)
    values = [
        rng.choice([1, 0, -5, rng.randrange(-99, 10**6), 10**6 + n % 9])
        for n in range(600)
    ]
    df = create_df(split_spark, enumerate([*values, None]), "id int, v long")
    ranks = dict(collect_rows(distribution.add_ranks(df, {"rank": "v"}), "id", "rank"))
    expected = [1 + sum(other > value for other in values) for value in values]
    assert ranks == dict(enumerate([*expected, None]))


def test_exact_quantiles_match_brute_force(split_spark):
    rng = random.Random(3)
    rows = [
        (
            rng.choice([None, "a", "a", "b"]),
            rng.choice([None, 0, -n, 10**9 + n]),
            rng.randint(1, 3),
        )
        for n in range(500)
    ] + [("single", 4, 1), ("unknown", None, 1)]
    quantiles = {"low": Fraction(0), "third": Fraction(1, 3), "p90": Fraction(9, 10)}
    df = create_df(split_spark, rows, "g string, v long, w int")

    groups = defaultdict(list)
    for group, value, weight in rows:
        if value is not None:
            groups[group] += [value] * weight
    assert collect_row_counts(
        distribution.exact_quantiles(df, "v", quantiles, ["g"], "w")
    ) == Counter(
        (
            g,
            len(vs),
            *(
                sorted(vs)[max(math.ceil(p * len(vs)), 1) - 1]
                for p in quantiles.values()
            ),
        )
        for g, vs in groups.items()
    )


def test_running_totals_continue_across_range_partitions(split_spark):
    rows = [(n, n % 7 if n % 2 else 3) for n in range(400)]
    df = create_df(split_spark, rows, "id int, amount long")
    totals_df = ordering.add_running_totals(
        df, [F.desc("amount"), "id"], "amount"
    ).orderBy("position")
    ids, amounts = zip(*sorted(rows, key=lambda row: (-row[1], row[0])))
    assert collect_rows(totals_df, "id", "position", "running_total") == list(
        zip(ids, range(1, 401), accumulate(amounts))
    )
    assert set(collect_rows(totals_df, "grand_total")) == {(sum(amounts),)}


def test_recurring_state_starts_new_validity_period(spark):
    observations = zip("kkkkkk", range(6), [*"aab", None, None, "a"])
    states_df = create_df(spark, observations, "k string, t int, s string")
    periods_df = (
        ordering.build_validity_periods(states_df, "k", "t", "s")
        .orderBy("valid_from")
        .drop("k")
    )
    assert collect_rows(periods_df) == [
        (0, 2, "a", 2),
        (2, 3, "b", 1),
        (3, 5, None, 2),
        (5, None, "a", 1),
    ]


def test_as_of_join_matches_brute_force(split_spark):
    rng = random.Random(4)

    def random_timestamp() -> datetime:
        return datetime(2024, 1, 1, rng.randrange(4)) + timedelta(
            days=rng.randrange(0, 60, 3)
        )

    events = [(rng.choice([0, 0, 0, 1, 2]), random_timestamp(), n) for n in range(80)]
    probes = [(rng.randrange(4), random_timestamp()) for _ in range(200)]
    joined_df = joins.join_as_of(
        create_df(split_spark, probes, "k int, asked timestamp_ntz"),
        create_df(split_spark, events, "k int, happened timestamp_ntz, n int"),
        ["k"],
        "asked",
        "happened",
    )

    def get_latest_event(key: int, as_of: datetime) -> tuple:
        return max(
            (e[1:] for e in events if e[0] == key and e[1] <= as_of),
            default=(None, None),
        )

    assert collect_row_counts(joined_df) == Counter(
        (*probe, *get_latest_event(*probe)) for probe in probes
    )


def test_connected_components_handles_long_chains_and_hubs(spark):
    chain = [(n, n + 1) for n in range(300)]
    hub = [(1000, n) for n in range(1001, 1200)]
    cycles = [(2000, 2001), (2001, 2000), (3000, 3000)]
    edges_df = create_df(spark, chain + hub + cycles, "a int, b int")
    members = defaultdict(set)
    for node, component in collect_rows(connected_components(edges_df)):
        members[component].add(node)
    expected = [set(range(301)), set(range(1000, 1200)), {2000, 2001}]
    assert sorted(members.values(), key=min) == expected
    assert all(component in nodes for component, nodes in members.items())


def test_prefilter_applies_only_to_small_key_sets(spark):
    target_df = create_df(spark, [(1,), (2,), (None,)], "k int")
    keys_df = create_df(spark, [(1,), (None,)], "k int")
    assert collect_row_counts(
        joins.prefilter_by_keys(target_df, keys_df, ["k"], 2)
    ) == collect_row_counts(keys_df)
    assert (
        joins.prefilter_by_keys(target_df, keys_df, ["k"], 2, max_keys=1) is target_df
    )


def test_scalars_from_empty_dataframe_are_null(spark):
    empty_df = spark.range(0).selectExpr("id AS total")
    assert collect_rows(joins.attach_scalars(spark.range(1), empty_df)) == [(0, None)]
