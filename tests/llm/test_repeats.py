"""Tests for substring deduplication and its run-length index against a brute-force reference."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    documents,
    sort_documents,
    random_text,
)
from tests.support import assert_same_rows, collect_rows
from tillhouse.llm import repeats
from tillhouse.llm.corpus import read_documents
from tillhouse.llm.phrases import extract_phrases
from tillhouse.llm.run_length_index import RunLengthIndex

FRAGMENTS = st.sampled_from([b"a", b"ab", b"\xff", b"\0", b"a" * 9])
REPETITIVE_BYTES = st.lists(FRAGMENTS, min_size=1).map(b"".join)


def assert_matches_brute_force(docs_df, window: int, **options) -> None:
    seen, expected = set(), []
    for doc_id, text in sort_documents(collect_rows(docs_df, "doc_id", "text")):
        data = (text or "").encode()
        duplicate_mask = np.zeros(len(data), bool)
        for start in range(len(data) - window + 1):
            if data[start : start + window] in seen:
                duplicate_mask[start : start + window] = True
            seen.add(data[start : start + window])
        edges = np.flatnonzero(
            np.diff(duplicate_mask, prepend=False, append=False)
        ).tolist()
        remainder = np.frombuffer(data, np.uint8)[~duplicate_mask].tobytes()
        expected.append(
            (doc_id, len(data), list(zip(edges[::2], edges[1::2])), remainder)
        )
    assert any(spans for _, _, spans, _ in expected)
    assert_same_rows(
        collect_rows(repeats.find_repeats(docs_df, window, **options)), expected
    )


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(REPETITIVE_BYTES, min_size=1, max_size=6), st.integers(1, 20))
def test_index_finds_exactly_the_repeated_windows(strings, width):
    positions = [
        (n, offset)
        for n, string in enumerate(strings)
        for offset in range(len(string) - width + 1)
    ]
    windows = [strings[n][offset : offset + width] for n, offset in positions]
    expected = [
        position for i, position in enumerate(positions) if windows[i] in windows[:i]
    ]
    assert list(zip(*RunLengthIndex.build(strings).repeated_windows(width))) == expected


def test_duplicates_add_no_runs_to_index():
    single_index, duplicated_index = (
        RunLengthIndex.build([random_text(0, 30).encode()] * n) for n in (1, 200)
    )
    assert len(duplicated_index.shifts) == len(single_index.shifts)


@pytest.mark.parametrize("window", [1, 7, 30, 100])
def test_phrases_cover_each_window_once_and_equal_windows_share_a_key(window):
    texts = [
        random_text(0, 8000),
        "",
        "short",
        random_text(1, 9) + random_text(0, 8000),
        "ab" * 200,
    ]
    phrases = extract_phrases(pa.array(texts), window)
    key_by_window = {}
    positions = []
    for doc_index, start, length, key in zip(
        phrases.owners, phrases.starts, phrases.lengths, phrases.keys
    ):
        for offset in range(start, start + length - window + 1):
            positions.append((doc_index, offset))
            assert (
                key_by_window.setdefault(
                    texts[doc_index][offset : offset + window], key
                )
                == key
            )
    assert positions == [
        (n, offset)
        for n, t in enumerate(texts)
        for offset in range(len(t) - window + 1)
    ]


def test_find_repeats_matches_brute_force_on_typical_documents(spark, small_data):
    assert_matches_brute_force(read_documents(spark, small_data), 100)


@pytest.mark.parametrize("window", [5, 100])
def test_find_repeats_handles_edge_cases_and_window_length_matches(spark, window):
    passage = random_text(9, 40)
    boundary_cases = [
        (20, passage),
        (21, f"<{passage[: window - 1]}>"),
        (22, f"({passage[:window]})"),
    ]
    cross_document_cases = [(23, passage[100:160]), (24, passage[160:220])]
    assert_matches_brute_force(
        documents(
            spark, [*EDGE_CASE_DOCUMENTS, *boundary_cases, *cross_document_cases]
        ),
        window,
    )


def test_hot_keys_are_split_to_size_limit_without_data_loss(spark, monkeypatch):
    key_sizes = []
    original_split = repeats._split_hot_keys

    def spy_split(*args):
        within_limit_df, duplicates = original_split(*args)
        key_sizes.extend(
            row[1]
            for row in within_limit_df.groupBy("key").agg(F.sum("length")).collect()
        )
        return within_limit_df, duplicates

    monkeypatch.setattr(repeats, "_split_hot_keys", spy_split)
    rng = random.Random(0)
    boilerplate = random_text(0, 12)

    def make_padded_boilerplate() -> str:
        prefix, suffix = ("".join(rng.choices("ab", k=25)) for _ in range(2))
        return prefix + boilerplate[: rng.choice([20, 36, 39, 40, 60])] + suffix

    texts = [
        boilerplate if n % 3 == 0 else make_padded_boilerplate() for n in range(600)
    ]
    assert_matches_brute_force(documents(spark, enumerate(texts)), 40, slab_bytes=200)
    assert max(key_sizes) <= 200


def test_remove_repeats_preserves_character_boundaries_and_unaffected_rows(spark):
    passage = random_text(0, 30)
    texts = [f"é{passage}é", f"x©{passage}èy", f"{passage} ", None, " "]
    docs_df = documents(spark, enumerate(texts)).withColumn("size", F.lit(-1))
    deduplicated_df = repeats.remove_repeats(docs_df, length_column="size").orderBy(
        "doc_id"
    )
    assert collect_rows(deduplicated_df) == [
        (0, texts[0], -1),
        (1, "xy", 2),
        (3, None, -1),
        (4, " ", -1),
    ]
