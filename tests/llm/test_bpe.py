"""Tests that byte-level BPE matches tiktoken on full texts, regardless of chunk boundaries."""

import random

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import EDGE_CASE_DOCUMENTS, documents, random_text
from tests.support import assert_same_rows, collect_rows, create_df
from tillhouse.llm import bpe


@pytest.fixture(scope="module")
def whole(vocabulary):
    ranks = vocabulary.ranks
    pattern = vocabulary.pattern
    encoding = tiktoken.Encoding(
        "whole", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


@pytest.mark.parametrize(
    ("chunk", "overlap"), [(7, 7), (16, 3), (50, 25), (32_768, 256)]
)
def test_round_trip_is_independent_of_chunk_boundaries(
    spark, vocabulary, whole, chunk, overlap
):
    rng = random.Random(chunk)
    fragments = [
        " ",
        " ",
        "\n",
        "'",
        "'ll",
        "l",
        "s",
        "re",
        "12",
        "é",
        "漢",
        "😀",
        "!",
        "\xa0",
        "the",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(80))) for _ in range(400)]
    rows = [
        *EDGE_CASE_DOCUMENTS,
        *enumerate([*texts, " " * 300 + "a", "ab" * 400], 100),
    ]
    encoded_df = bpe.encode(
        documents(spark, rows), vocabulary, chunk, overlap, round_trip=True
    )
    expected = [
        (doc_id, whole(text or ""), (text or "").encode()) for doc_id, text in rows
    ]
    assert_same_rows(collect_rows(encoded_df), expected)


def test_long_text_is_encoded_in_chunks_without_full_text_fallback(
    spark, vocabulary, whole, monkeypatch
):
    empty_df = create_df(spark, [], "doc_id long, ids array<int>")
    monkeypatch.setattr(bpe, "_encode_whole", lambda *_: empty_df)
    text = random_text(0, 50_000)
    assert collect_rows(bpe.encode(documents(spark, [(1, text)]), vocabulary)) == [
        (1, whole(text))
    ]


@settings(deadline=None, database=None)
@given(st.text("aabehst", min_size=1, max_size=300) | st.text("é漢字ß", min_size=1))
def test_heap_merge_matches_tiktoken(vocabulary, whole, piece):
    assert bpe.merge_piece(piece.encode(), vocabulary.ranks) == whole(piece)


def test_decode_returns_raw_bytes_and_null_for_unknown_ids(spark, vocabulary, whole):
    id_lists = [whole("😀")[:1], None, [], [1, 50_256], [-1], [None]]
    decoded_df = bpe.decode(
        create_df(spark, zip(id_lists), "ids array<int>"), vocabulary
    )
    assert collect_rows(decoded_df, "decoded") == [
        (b"\xf0\x9f\x98",),
        (b"",),
        (b"",),
        *[(None,)] * 3,
    ]
