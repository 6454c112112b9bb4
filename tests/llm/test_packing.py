"""Tests that packing preserves every token, fills windows and groups related documents."""

import math
import random
import weakref
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tests.llm.support import EDGE_CASE_DOCUMENTS, documents, random_text, words_of
from tests.support import collect_row_counts
from tillhouse.llm import bm25
from tillhouse.llm.arrays import hash_words
from tillhouse.llm.corpus import with_row_id, tokenizer_file
from tillhouse.llm.packing import assemble_sequences, fill_windows, pack
from tillhouse.llm.queries import packing_encoder
from tillhouse.llm.retrieval import CorpusIndex
from tillhouse.llm.tokens import DocumentEncoder


def packed_ids(
    texts: list[str | None], filename: str = "word_bpe_49k.json"
) -> list[bytes]:
    tokenizer = Tokenizer.from_file(tokenizer_file(filename))
    tokenizer.encode_special_tokens = True
    id_lists = (
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    )
    return [np.array([*token_ids, 2], "<u4").tobytes() for token_ids in id_lists]


@pytest.mark.parametrize("file", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_matches_full_text_tokenization(file):
    texts = [text or "" for _, text in EDGE_CASE_DOCUMENTS]
    texts += [" ́a ΟΔΟΣ J̌", "It'S. a., b.́ 3.5, x'll,'s ..., ≮ DON'T!"]
    rng = random.Random(0)
    fragments = [*"aaeslTÉßÿ×µ'.<1 \u0301\u0338\xa0", "the", "ing", "a" * 9]
    texts += ["".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(2000)]
    encoder = DocumentEncoder(tokenizer_file(file), 2)
    for _ in range(2):
        assert encoder.encode(pa.array(texts)) == packed_ids(texts, file)


def test_pieces_cover_documents_and_sequences_without_gaps_or_overlaps(spark):
    texts = [text for _, text in EDGE_CASE_DOCUMENTS] + [
        random_text(n, 5 * n) for n in range(60)
    ]
    docs = documents(spark, enumerate(texts))
    packed_df = pack(docs, packing_encoder(), window=300, shard_bytes=30_000).cache()
    by_document = defaultdict(list)
    by_sequence = defaultdict(list)
    for piece in packed_df.orderBy("sequence_id", "offset").collect():
        by_document[piece.doc_id].append(piece)
        by_sequence[piece.sequence_id].append(piece)

    for doc_id, ids in enumerate(packed_ids(texts)):
        pieces = by_document[doc_id]
        assert b"".join(piece.ids for piece in pieces) == ids
        assert all(p.ids == ids[4 * p.start : 4 * (p.start + p.length)] for p in pieces)
        assert {piece.doc_tokens for piece in pieces} == {len(ids) // 4}
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    for sequence_id, pieces in by_sequence.items():
        assert [p.offset for p in pieces] == [
            0,
            *accumulate(p.length for p in pieces[:-1]),
        ]
        assert sequences[sequence_id] == b"".join(piece.ids for piece in pieces)
    lengths = [len(ids) // 4 for ids in sequences.values()]
    assert max(lengths) == 300 and 1 < sum(length < 300 for length in lengths) <= 5

    repacked_df = pack(
        docs.repartition(5), packing_encoder(), window=300, shard_bytes=30_000
    )
    assert collect_row_counts(repacked_df) == collect_row_counts(packed_df)
    packed_df.unpersist()


def test_documents_on_same_topic_are_packed_contiguously(spark):
    rng = random.Random(0)
    topics = [random_text(n, 40).split() for n in range(6)]
    rows = [(n, " ".join(rng.choices(topics[n % 6], k=30))) for n in range(120)]
    pieces_df = pack(documents(spark, rows), packing_encoder(), window=400).filter(
        "start = 0"
    )
    order = [
        piece.doc_id % 6
        for piece in pieces_df.orderBy("sequence_id", "offset").collect()
    ]
    assert np.count_nonzero(np.diff(order)) == 5


def test_duplicate_texts_are_distributed_evenly_across_shards(spark):
    docs = documents(spark, [(n, random_text(0, 20)) for n in range(2000)])
    pieces = (
        pack(docs, packing_encoder(), shard_bytes=50_000).filter("start = 0").collect()
    )
    shard_sizes = Counter(piece.sequence_id >> 32 for piece in pieces)
    assert len(shard_sizes) >= 7 and max(shard_sizes.values()) < 1.3 * 2000 / len(
        shard_sizes
    )


def test_index_scores_match_bm25_formula(spark):
    texts = ["a b B c", "b c c c d", "", "e a a", "c"]
    bags = [Counter(words_of(text)) for text in texts]
    mean_length = sum(bag.total() for bag in bags) / len(bags)

    def bm25_weight(term: str, bag: Counter) -> float:
        doc_freq = sum(term in other for other in bags)
        idf = math.log(1 + (len(bags) - doc_freq + 0.5) / (doc_freq + 0.5))
        return (
            idf
            * bag[term]
            * 2.2
            / (bag[term] + 1.2 * (0.25 + 0.75 * bag.total() / mean_length))
        )

    index = CorpusIndex(with_row_id(documents(spark, enumerate(texts))), 1 << 20)
    statistics = index._statistics
    shard = index._only_shard
    postings = shard.postings
    idf = statistics.idf(shard.containing)
    queries = bm25.QueryIndex(
        np.split(postings.terms[postings.numbers], postings.sizes.cumsum()[:-1])
    )
    scores = bm25.ShardScorer(postings, idf, statistics.mean_length, queries).scores(
        np.arange(5)
    )
    for query_idx, terms in enumerate(bags):
        expected = [sum(bm25_weight(term, bag) for term in terms) for bag in bags]
        assert scores[:, query_idx] == pytest.approx(expected, rel=1e-5)


def zipf_texts(count: int) -> list[str]:
    """Generate texts with Zipf-distributed words, plus duplicates and texts with no neighbours."""
    rng = random.Random(0)
    words = random_text(0, 3000).split()
    weights = [1 / rank for rank in range(1, len(words) + 1)]
    texts = [
        " ".join(rng.choices(words, weights, k=rng.randint(5, 60)))
        for _ in range(count)
    ]
    return [*texts, *texts[:10], "", random_text(1, 5, "0123456789")]


def brute_force_scores(texts: list[str]) -> np.ndarray:
    """Compute BM25 for each text (column), using each text's distinct words as a query (row)."""
    bags = [Counter(words_of(text)) for text in texts]
    words = sorted(set().union(*bags))
    term_freq = np.array([[bag[word] for word in words] for bag in bags])
    doc_freq = np.count_nonzero(term_freq, axis=0)
    lengths = term_freq.sum(axis=1, keepdims=True)
    idf = np.log(1 + (len(bags) - doc_freq + 0.5) / (doc_freq + 0.5))
    weights = (
        idf
        * term_freq
        * 2.2
        / (term_freq + 1.2 * (0.25 + 0.75 * lengths / lengths.mean()))
    )
    return (term_freq > 0) @ weights.T


def test_seed_retrieves_top_neighbours_across_shards(spark):
    # Each text has a unique keyword; the first shares one other word with each of the last ten.
    texts = [
        f"{f'own{n} ' * 20}{f'shared{n}' if n >= 110 else 'common'}" for n in range(120)
    ]
    texts[0] = "own0 " * 20 + " ".join(f"shared{n}" for n in range(110, 120))
    packed_df = pack(
        documents(spark, enumerate(texts)), packing_encoder(), shard_bytes=2000
    )
    sequence = (
        assemble_sequences(packed_df).filter("array_contains(doc_ids, 0)").first()
    )
    assert sequence.doc_ids[:11] == [0, *range(110, 120)]


@pytest.mark.parametrize("shard_bytes", [2000, 1 << 20])
def test_rankings_match_brute_force(spark, shard_bytes):
    texts = zipf_texts(300)
    index = CorpusIndex(with_row_id(documents(spark, enumerate(texts))), shard_bytes)
    assert index.shards == 1 or index.shards > 30
    doc_ids = np.arange(len(texts))
    candidate_mask = doc_ids % 7 > 0
    rankings = index.search(doc_ids, candidate_mask, 40)
    for scores, ranking in zip(
        brute_force_scores(texts) * candidate_mask, rankings, strict=True
    ):
        expected_scores = np.sort(scores[scores > 0])[::-1]
        hits = ranking.documents
        assert len(set(hits)) == len(hits) >= min(10, len(expected_scores))
        assert scores[hits] == pytest.approx(expected_scores[: len(hits)], rel=1e-5)
        assert not ranking.complete or len(hits) == len(expected_scores)


def test_seed_repeats_search_until_window_is_full(spark):
    texts = zipf_texts(100)
    index = CorpusIndex(with_row_id(documents(spark, enumerate(texts))), 1 << 20)
    lengths = np.array([len(text.split()) + 1 for text in texts])
    expected = fill_windows(index, lengths, 300)
    original_search = index.search
    index.search = lambda seeds, candidate_mask, top_k: original_search(
        seeds, candidate_mask, 2
    )
    assert fill_windows(index, lengths, 300) == expected


@pytest.mark.parametrize("shard_bytes", [1000, 1 << 20])
def test_rare_term_weight_is_unaffected_by_partial_hash_collision(spark, shard_bytes):
    words = [f"w{n}" for n in range(5000)]
    low_bits = hash_words(pa.array(words))[0] % (1 << 20)
    colliding_bits = Counter(low_bits.tolist()).most_common(1)[0][0]
    rare_term, common_term = (
        words[n] for n in np.flatnonzero(low_bits == colliding_bits)[:2]
    )
    texts = [f"{rare_term} middling", *[common_term] * 30, *["middling"] * 3, rare_term]
    packed_df = pack(
        documents(spark, enumerate(texts)), packing_encoder(), shard_bytes=shard_bytes
    )
    sequence = (
        assemble_sequences(packed_df).filter("array_contains(doc_ids, 0)").first()
    )
    assert sequence.doc_ids[:5] == [0, 34, 31, 32, 33]


def test_rankings_are_garbage_collected_before_next_search(spark):
    texts = zipf_texts(100)
    index = CorpusIndex(with_row_id(documents(spark, enumerate(texts))), 1 << 20)
    original_search, ranking_refs = index.search, []

    def search_spy(*args):
        assert all(ref() is None for ref in ranking_refs)
        rankings = original_search(*args)
        ranking_refs.extend(map(weakref.ref, rankings))
        return rankings

    index.search = search_spy
    fill_windows(index, np.array([len(text.split()) + 1 for text in texts]), 300)
    assert len(ranking_refs) > 1


def get_fetched_documents(index: CorpusIndex) -> set[int]:
    fetched_df = index._map(lambda shard: [(shard.documents,)], "document long")
    return {row.document for row in fetched_df.collect()}


def test_search_prunes_used_documents_without_changing_rankings(spark):
    docs = with_row_id(documents(spark, enumerate(zipf_texts(300))))
    sharded = CorpusIndex(docs, 8000)
    unsharded = CorpusIndex(docs, 1 << 20)
    doc_ids = np.arange(312)
    seeds = np.array([1, 3, 310, 311])
    # The third mask leaves some shards empty, and the last restores pruned documents.
    for candidate_mask in (
        doc_ids % 2 == 0,
        doc_ids % 8 == 0,
        doc_ids == 8,
        doc_ids % 5 == 4,
    ):
        actual, expected = (
            index.search(seeds, candidate_mask, 1000) for index in (sharded, unsharded)
        )
        assert [r.documents.tolist() for r in actual] == [
            r.documents.tolist() for r in expected
        ]
        assert all(ranking.complete for ranking in actual)
        assert get_fetched_documents(sharded) == {*doc_ids[candidate_mask], *seeds}


def test_top_neighbours_are_independent_of_seed_count(spark):
    # With this many seeds, documents are scored in several batches and duplicates tie across them.
    texts = zipf_texts(300) * 4
    index = CorpusIndex(with_row_id(documents(spark, enumerate(texts))), 1 << 20)
    seeds = np.arange(len(texts))
    candidate_mask = np.ones(len(texts), bool)
    for seed, ranking in zip(seeds[:312], index.search(seeds, candidate_mask, 6)):
        (single_seed_ranking,) = index.search(
            np.array([seed]), candidate_mask, len(texts)
        )
        assert ranking.documents.tolist() == single_seed_ranking.documents[:6].tolist()


def make_multilingual_texts(texts_per_lang: int) -> list[list[str]]:
    """Generate texts with Zipf-distributed words in four languages with disjoint vocabularies."""
    rng = random.Random(0)
    weights = [1 / rank for rank in range(1, 1001)]
    vocabularies = ([f"{prefix}{n}" for n in range(1000)] for prefix in "abcd")
    return [
        [
            " ".join(rng.choices(words, weights, k=rng.randint(100, 300)))
            for _ in range(texts_per_lang)
        ]
        for words in vocabularies
    ]


def test_seeds_in_other_languages_add_little_search_overhead(spark, monkeypatch):
    original_lookup = bm25.QueryIndex.askers_of
    visit_counts = []

    def lookup_spy(queries, chunks):
        query_ids = original_lookup(queries, chunks)
        visit_counts.append(np.count_nonzero(query_ids < queries.size))
        return query_ids

    def measure_search_cost(seeds: np.ndarray) -> int:
        visit_counts.clear()
        index.search(seeds, np.ones(len(texts), bool), 10)
        return sum(visit_counts)

    texts = [text for lang_texts in make_multilingual_texts(500) for text in lang_texts]
    index = CorpusIndex(with_row_id(documents(spark, enumerate(texts))), 4 << 20)
    monkeypatch.setattr(bm25.QueryIndex, "askers_of", lookup_spy)
    seeds = np.arange(len(texts))
    assert (
        0
        < measure_search_cost(seeds)
        < 1.3 * sum(map(measure_search_cost, np.split(seeds, 4)))
    )


@pytest.mark.parametrize("shard_bytes", [30_000, 1 << 20])
def test_terms_shared_across_languages_are_fully_scored(spark, shard_bytes):
    corpora = make_multilingual_texts(70)
    texts = [
        f"{text} loan{n % 3}" for corpus in corpora for n, text in enumerate(corpus)
    ]
    texts += [" ".join(mixed) for mixed in list(zip(*corpora))[:5]] + [
        "",
        "a0 b0",
        "alone",
    ]
    index = CorpusIndex(with_row_id(documents(spark, enumerate(texts))), shard_bytes)
    rankings = index.search(np.arange(len(texts)), np.ones(len(texts), bool), 1000)
    for scores, ranking in zip(brute_force_scores(texts), rankings, strict=True):
        expected = np.sort(scores[scores > 0])[::-1]
        assert ranking.complete and scores[ranking.documents] == pytest.approx(
            expected, rel=1e-5
        )


def test_search_reads_under_two_bytes_per_shard_term(spark):
    texts = [" ".join(f"w{n}x{k}" for k in range(200)) for n in range(100)]
    index = CorpusIndex(with_row_id(documents(spark, enumerate(texts))), 40_000)
    assert index.shards > 1 and index.sizes.sum() == 20_000
    assert sum(len(shard.terms) for shard in index._searched.collect()) < 2 * 20_000
