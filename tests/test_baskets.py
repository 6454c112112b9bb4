"""Tests for pairs and itemsets against brute-force counts, with baskets large enough to chunk."""

import random
import re
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pytest

from tests.support import plan_of, collect_rows, create_df
from tillhouse.analytics import cooccurrence
from tillhouse.analytics.baskets import basket_pairs, frequent_itemsets


@pytest.fixture(scope="module")
def baskets() -> list[list[str]]:
    rng = random.Random(5)
    sizes = [13, 13, 12, 11, 9, 8, 8, 7, *(rng.randint(1, 4) for _ in range(60))]
    return [sorted(rng.sample("abcdefghijké😀", size)) for size in sizes]


def create_purchases_df(spark, baskets):
    rows = [
        (str(invoice), code)
        for invoice, basket in enumerate(baskets)
        for code in basket
    ]
    edge_case_rows = [*rows[:9], (None, "a"), ("x", None)]
    return create_df(spark, rows + edge_case_rows, "invoice string, stockcode string")


def frequent_subsets(baskets, sizes, min_count) -> dict[tuple, int]:
    counts = Counter(
        codes for items in baskets for n in sizes for codes in combinations(items, n)
    )
    return {codes: count for codes, count in counts.items() if count >= min_count}


@pytest.mark.parametrize(
    ("min_baskets", "chunk_size"), [(1, 3), (5, 2), (5, 10), (7, 4), (7, 99)]
)
def test_pair_counts_are_exact_for_any_chunk_size(
    spark, baskets, min_baskets, chunk_size
):
    pairs_df = basket_pairs(
        create_purchases_df(spark, baskets), min_baskets, chunk_size
    )
    actual = collect_rows(pairs_df, "stockcode_a", "stockcode_b", "baskets")
    expected = frequent_subsets(baskets, [2], min_baskets)
    assert sorted(actual) == sorted(
        (*codes, count) for codes, count in expected.items()
    )


def test_finds_frequent_itemsets_of_every_size(spark, baskets):
    itemsets_df = frequent_itemsets(
        create_purchases_df(spark, baskets), 2, Fraction(7, 100), chunk_size=4
    )
    actual = sorted(
        (tuple(codes), n)
        for codes, n in collect_rows(itemsets_df, "stockcodes", "baskets")
    )
    assert actual == sorted(frequent_subsets(baskets, range(2, 14), 5).items())
    assert max(len(codes) for codes, _ in actual) > 5


def test_large_baskets_are_counted_without_materializing_all_pairs(spark):
    """Eight baskets have over a billion pairs each, but only adjacent codes reach a support of 5."""
    codes_df = spark.range(100_000)
    large_baskets_df = codes_df.selectExpr(
        "explode(array('w', 'x', 'y', 'z')) AS letter", "id"
    )
    purchases_df = large_baskets_df.selectExpr(
        "letter || (id div 50000) AS invoice", "string(id) AS stockcode"
    )
    pairs_df = basket_pairs(
        purchases_df.union(codes_df.selectExpr("string(id div 2)", "string(id)"))
    )
    assert collect_rows(pairs_df.groupBy("baskets").count()) == [(5, 50_000)]


def test_partition_count_scales_with_pair_count(spark, baskets, monkeypatch):
    monkeypatch.setattr(cooccurrence, "PAIRS_PER_TASK", 20)
    pairs_df = basket_pairs(create_purchases_df(spark, baskets), 1)
    expected = frequent_subsets(baskets, [2], 1)
    repartition_match = re.search(
        r"hashpartitioning\(invoice#\d+, (\d+)\), REPARTITION_BY_NUM", plan_of(pairs_df)
    )
    assert int(repartition_match[1]) >= sum(expected.values()) / 20
    actual = collect_rows(pairs_df, "stockcode_a", "stockcode_b", "baskets")
    assert sorted(actual) == sorted(
        (*codes, count) for codes, count in expected.items()
    )
