"""Tests for deleted interpolation against a pure-Python n-gram reference implementation."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.support import documents, words_of
from tests.support import collect_rows
from tillhouse.llm import language_model
from tillhouse.llm.queries import language_model_scores


def generate_markov_text(rng: random.Random) -> str:
    """Generate text from a noisy second-order Markov chain."""
    word_ids = [rng.randrange(5), rng.randrange(5)]
    for _ in range(rng.randrange(40)):
        word_ids.append(
            sum(word_ids[-2:]) % 11 if rng.random() < 0.7 else rng.randrange(30)
        )
    return " ".join(f"W{word_id}" for word_id in word_ids)


def trigrams(text: str | None) -> list[tuple]:
    tokens = ["<start>", "<start>", *words_of(text), "<end>"]
    return list(zip(tokens, tokens[1:], tokens[2:]))


def count(texts: list[str]) -> tuple[Counter, Counter]:
    ngrams = [
        gram[start:] for text in texts for gram in trigrams(text) for start in range(3)
    ]
    return Counter(ngrams), Counter(ngram[:-1] for ngram in ngrams)


def bucket_and_estimates(
    gram: tuple, ngrams: Counter, contexts: Counter
) -> tuple[int, list]:
    suffixes = [gram[start:] for start in (2, 1, 0) if contexts[gram[start:-1]]]
    bucket = 64 * len(suffixes) + contexts[suffixes[-1][:-1]].bit_length()
    return bucket, [ngrams[ngram] / contexts[ngram[:-1]] for ngram in suffixes]


def test_weights_and_scores_match_reference_implementation(spark, monkeypatch):
    fitted, fit = [], language_model.fit_weights
    monkeypatch.setattr(
        language_model, "fit_weights", lambda c: fitted.append(fit(c)) or fitted[0]
    )
    rng = random.Random(0)
    texts = [*(generate_markov_text(rng) for _ in range(150)), "never seen W1", None]
    docs = documents(spark, enumerate(texts))
    scored_df = language_model.score_documents(
        docs, F.col("doc_id") < 120, block_bytes=2000
    )
    (weights,), (ngrams, contexts) = fitted, count(texts[:120])
    uniform_prob = 1 / (1 + sum(len(ngram) == 1 for ngram in ngrams))

    def probability(gram: tuple) -> float:
        bucket, estimates = bucket_and_estimates(gram, ngrams, contexts)
        return sum(w * p for w, p in zip(weights[bucket], [uniform_prob, *estimates]))

    expected = [
        sum(math.log10(probability(gram)) for gram in trigrams(text)) for text in texts
    ]
    assert dict(collect_rows(scored_df, "doc_id", "score")) == pytest.approx(
        dict(enumerate(expected))
    )
    vocabulary = [ngram[0] for ngram in ngrams if len(ngram) == 1] + ["unknown"]
    for context in [
        ("w1", "w2"),
        ("<start>", "<start>"),
        ("unknown", "w3"),
        ("w3", "unknown"),
    ]:
        assert sum(
            probability((*context, word)) for word in vocabulary
        ) == pytest.approx(1)

    held_out_estimates = defaultdict(list)
    for text in texts[:120]:
        doc_ngrams, doc_contexts = count([text])
        other_counts = ngrams - doc_ngrams, contexts - doc_contexts
        for bucket, estimates in (
            bucket_and_estimates(g, *other_counts) for g in trigrams(text)
        ):
            held_out_estimates[bucket].append([uniform_prob, *estimates])
    for bucket, estimates in held_out_estimates.items():
        exact = language_model.maximise_likelihood(
            np.array(estimates), np.ones(len(estimates))
        )
        assert weights[bucket, : len(exact)] == pytest.approx(exact, abs=0.1)


def test_expectation_maximisation_recovers_a_known_mixture():
    components = np.array([[0.7, 0.1], [0.2, 0.1], [0.1, 0.8]])
    counts = 1e6 * components @ [0.25, 0.75]
    weights = language_model.maximise_likelihood(components, counts)
    assert weights == pytest.approx([0.25, 0.75], abs=1e-3)


def test_model_outperforms_unigram_baseline_on_held_out_documents(spark, small_data):
    held_out_df = language_model_scores(spark, small_data).filter("held_out")
    base_score, model_score = held_out_df.agg(
        F.sum("base_score"), F.sum("score")
    ).first()
    assert base_score < model_score < 0


def test_empty_training_set_maps_all_words_to_unknown_token(spark):
    docs = documents(spark, [(1, "a b"), (None, None)])
    scored_df = language_model.score_documents(docs, F.col("doc_id") > 1).orderBy(
        "doc_id"
    )
    assert collect_rows(scored_df) == [
        (None, 1, 0, 0, 0.0, 0.0),
        (1, 3, 0, 0, 0.0, 0.0),
    ]
