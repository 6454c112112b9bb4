"""Tests for exact deduplication: extendible hash directory growth, collisions and hot keys."""

import numpy as np
import pytest

from tests.llm.support import documents, random_text
from tests.support import collect_rows
from tillhouse.llm import exact_dedup
from tillhouse.llm.exact_dedup import find_exact_duplicates, grow_directory


@pytest.mark.parametrize(
    ("loads", "buckets"),
    [
        ([1, 1, 1, 1, 1, 1, 1, 1], [0]),
        ([2, 2, 2, 2, 2, 2, 2, 2], [0, 1]),
        ([1, 1, 1, 1, 4, 4, 6, 6], [0, 0, 0, 0, 1, 1, 2, 3]),
        ([99, 0, 0, 0, 0, 0, 0, 0], [0, 1, 2, 2, 3, 3, 3, 3]),
    ],
)
def test_buckets_split_and_directory_doubles_only_on_overflow(loads, buckets):
    directory = grow_directory(np.array(loads), capacity=10)
    assert directory.buckets.tolist() == buckets and 2**directory.depth == len(buckets)


def test_keeps_longest_duplicate_and_breaks_ties_by_doc_id(spark):
    texts = ["a b", "a\t\nb", "ab", "a  b", "a\xa0b", "A b", None, " "]
    result_df = find_exact_duplicates(documents(spark, enumerate(texts))).orderBy(
        "doc_id"
    )
    groups = collect_rows(result_df, "keep_id", "group_size")
    assert groups == [*[(1, 4)] * 4, (4, 1), (5, 1), (7, 2), (7, 2)]


@pytest.mark.parametrize("key_bits", [2, 64])
def test_duplicates_are_independent_of_hash_collisions_and_bucketing(
    split_spark, key_bits
):
    docs = documents(split_spark, [(n, random_text(n % 70, 10)) for n in range(280)])
    result_df = find_exact_duplicates(docs, bucket_bytes=3000, key_bits=key_bits)
    actual = collect_rows(result_df, "doc_id", "keep_id", "group_size", "kept")
    assert sorted(actual) == [(n, n % 70, 4, n < 70) for n in range(280)]


def test_hot_key_is_indexed_once_per_task(spark, monkeypatch):
    entry_counts = []
    original_build_index = exact_dedup._build_index

    def build_index_spy(entries, directory):
        entry_counts.append(entries.count())
        return original_build_index(entries, directory)

    monkeypatch.setattr(exact_dedup, "_build_index", build_index_spy)
    docs = spark.range(0, 30_000, numPartitions=3).selectExpr(
        "id AS doc_id", "'same' AS text"
    )
    deduplicated_df = find_exact_duplicates(docs).filter("kept")
    assert collect_rows(deduplicated_df, "doc_id", "group_size") == [(0, 30_000)]
    assert entry_counts == [3]
