"""Tests for SetSketch, and for near-duplicate clustering against an all-pairs reference."""

import random
from itertools import combinations

import numpy as np
import pytest

from tests.llm.support import documents, random_text, words_of
from tests.support import collect_rows
from tillhouse.llm import near_links, set_sketch
from tillhouse.llm.arrays import lengths_to_offsets
from tillhouse.llm.near_dedup import find_near_duplicates
from tillhouse.llm.near_links import SimilarityConfig


def brute_force_near_duplicates(
    texts: list[str], similarity: SimilarityConfig
) -> list[tuple]:
    width = similarity.width
    shingle_sets = [
        {
            tuple(words[n : n + width])
            for n in range(max(len(words) - width + 1, bool(words)))
        }
        for words in map(words_of, texts)
    ]
    labels = np.arange(len(texts))
    for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2):
        if a and 100 * len(a & b) >= similarity.percent * len(a | b):
            labels[np.isin(labels, labels[[i, j]])] = labels[[i, j]].min()
    return [
        (n, len(shingle_sets[n]), label, n == label) for n, label in enumerate(labels)
    ]


def mutate_text(text: str, rng: random.Random, num_edits: int) -> str:
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.random()}"
    return " ".join(words)


def make_lsh_edge_case_texts() -> list[str]:
    """Build texts that cluster incorrectly if compared only with each LSH bucket's first member."""
    rng = random.Random(0)
    words = random_text(1, 300).split()
    boilerplate = random_text(2, 70)
    chain = [" ".join(words[start : start + 60]) for start in range(0, 200, 5)]
    star = [
        random_text(3, 100),
        *(mutate_text(random_text(3, 100), rng, 2 + n % 2) for n in range(80)),
    ]
    templated = [
        f"{boilerplate} {random_text(100 + n, 6 + n % 25)}" for n in range(100)
    ]
    near_copies = [f"{text} also" for text in templated[::7]]
    at_threshold = [
        random_text(4, 12),
        random_text(4, 14),
        random_text(5, 11),
        random_text(5, 13),
    ]
    texts = [
        *chain,
        *star,
        *templated,
        *near_copies,
        *at_threshold,
        "a b",
        "A  B",
        "b a",
        "",
        "",
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    ("similarity", "tile_shingles"),
    [
        (SimilarityConfig(), 250_000),
        (SimilarityConfig(), 2_000),
        (SimilarityConfig(3, 90), 2_000),
    ],
)
def test_clusters_match_brute_force(spark, monkeypatch, similarity, tile_shingles):
    calls, original = [], near_links._rarest_shingles
    monkeypatch.setattr(
        near_links, "_rarest_shingles", lambda *a: calls.append(1) or original(*a)
    )
    texts = make_lsh_edge_case_texts()
    result_df = find_near_duplicates(
        documents(spark, enumerate(texts)), similarity, tile_shingles
    )
    assert sorted(collect_rows(result_df)) == brute_force_near_duplicates(
        texts, similarity
    )
    assert bool(calls) == (tile_shingles < 250_000)


def build_sketches(*sets: np.ndarray) -> np.ndarray:
    return set_sketch.sketch(
        np.concatenate(sets), lengths_to_offsets(list(map(len, sets)))
    )


def test_merged_sketches_equal_sketch_of_union():
    elements = np.random.default_rng(0).integers(2**64, size=500, dtype=np.uint64)
    partial_sketches = build_sketches(elements[:300], elements[:0], elements[200:])
    assert (
        set_sketch.merge_sketches(partial_sketches) == build_sketches(elements)[0]
    ).all()


@pytest.mark.parametrize(
    ("only_a", "shared", "only_b"), [(50, 400, 50), (0, 400, 100), (300, 90, 60)]
)
def test_jaccard_estimate_is_unbiased_and_maximises_likelihood(only_a, shared, only_b):
    size_a, size_b = only_a + shared, shared + only_b
    unions = np.random.default_rng(1).integers(
        2**64, size=(400, size_a + only_b), dtype=np.uint64
    )
    a = build_sketches(*unions[:, :size_a])
    b = build_sketches(*unions[:, only_a:])
    estimates = set_sketch.estimate_jaccard(a, b, size_a, size_b)
    jaccard = shared / unions.shape[1]
    assert estimates.mean() == pytest.approx(jaccard, abs=0.006)
    assert estimates.std() <= 1.1 * np.sqrt(
        jaccard * (1 - jaccard) / set_sketch.NUM_REGISTERS
    )
    if jaccard >= 0.8:
        assert (a == b).reshape(400, -1, 5).all(axis=2).any(axis=1).all()
        assert SimilarityConfig().may_hold(a, b, size_a, size_b).all()

    u = size_a / (size_a + size_b)
    v = size_b / (size_a + size_b)
    grid = np.linspace(0, min(u / v, v / u), 10_000)[1:-1]
    counts = [(a[0] > b[0]).sum(), (a[0] < b[0]).sum(), (a[0] == b[0]).sum()]
    log_likelihood = counts @ np.log([u - v * grid, v - u * grid, grid])
    assert estimates[0] == pytest.approx(grid[log_likelihood.argmax()], abs=1e-3)
