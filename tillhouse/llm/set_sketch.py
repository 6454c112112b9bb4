"""Shingle sets and their SetSketches (Ertl, 2021).

For each register, every element is hashed to an exponentially distributed value. The register
stores the minimum, quantized on a decreasing logarithmic scale. The sketch of a union is therefore
the register-wise maximum, and the probability that a register matches between two sets
approximates their Jaccard similarity.
"""

import numpy as np
import pyarrow as pa

from tillhouse.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    hash_words,
)

NUM_REGISTERS = 160
# Base of the logarithmic scale and rate of the exponential distribution.
BASE, RATE = 1.001, 20.0

_MULTIPLIERS = (
    mix64(np.arange(1, NUM_REGISTERS + 1, dtype=np.uint64) * GOLDEN_GAMMA).astype(
        np.uint32
    )
    | 1
)


def build_shingle_sets(
    texts: pa.Array, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted 64-bit hashes of each text's distinct word shingles, and per-text offsets.

    A text with fewer than ``shingle_size`` words forms a single shingle. A text with no words
    produces an empty set.
    """
    word_hashes, word_offsets = hash_words(texts)
    n_words = np.diff(word_offsets)
    counts = np.maximum(n_words - shingle_size + 1, np.minimum(n_words, 1))
    starts = concat_ranges(word_offsets[:-1], counts)
    text_ends = np.repeat(word_offsets[1:], counts)
    shingles = np.zeros(len(starts), np.uint64)
    for i in range(shingle_size):
        next_hashes = word_hashes.take(starts + i, mode="clip") * (
            starts + i < text_ends
        )
        shingles = mix64(shingles + next_hashes)

    offsets = lengths_to_offsets(counts)
    for shingle_set in np.split(shingles, offsets[1:-1]):
        shingle_set.sort()
    is_new = np.ones(len(shingles) + 1, bool)
    is_new[1:-1] = shingles[1:] != shingles[:-1]
    is_new[offsets] = True
    return shingles[is_new[:-1]], lengths_to_offsets(is_new)[offsets]


def sketch(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return one row of 16-bit registers per set. Empty sets get all zeros."""
    is_nonempty = np.diff(offsets) > 0
    seeds = shingles.astype(np.uint32)
    starts = offsets[:-1][is_nonempty]
    min_hashes = np.stack(
        [np.minimum.reduceat(seeds * m, starts) for m in _MULTIPLIERS], axis=1
    )
    exp_values = -np.log1p(-(min_hashes + 0.5) / 2**32) / RATE
    registers = np.zeros((len(is_nonempty), NUM_REGISTERS), "<u2")
    registers[is_nonempty] = np.clip(
        np.floor(1 - np.log(exp_values) / np.log(BASE)), 0, 0xFFFF
    )
    return registers


def merge_sketches(sketches: np.ndarray) -> np.ndarray:
    """Merge the rows of ``sketches`` into one sketch of the union of their sets."""
    return sketches.max(axis=0)


def estimate_jaccard(
    a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray
) -> np.ndarray:
    """Return the joint maximum-likelihood Jaccard estimate for sketch pairs of non-empty sets.

    Let ``u`` and ``v`` be each set's fraction of the summed sizes. For a base near 1, a register of
    ``a`` is higher with probability ``u - vJ`` and lower with probability ``v - uJ``. The
    likelihood of the higher, lower and equal register counts is maximized at a root of a quadratic.
    """
    n_higher = (a > b).sum(axis=-1)
    n_lower = (a < b).sum(axis=-1)
    u = size_a / (size_a + size_b)
    v = 1 - u
    left = u * u * (NUM_REGISTERS - n_higher)
    right = v * v * (NUM_REGISTERS - n_lower)
    root = np.sqrt((left - right) ** 2 + 4 * n_higher * n_lower * (u * v) ** 2)
    return (left + right - root) / (2 * NUM_REGISTERS * u * v)


def choose_band_width(similarity: float, miss_rate: float) -> int:
    """Return the largest LSH band width, in registers, that meets the false negative target.

    Sets with the given ``similarity`` must share no band with probability at most ``miss_rate``.
    Falls back to 1 if no width qualifies.
    """
    widths = range(1, NUM_REGISTERS + 1)
    valid_widths = (
        w for w in widths if (1 - similarity**w) ** (NUM_REGISTERS // w) <= miss_rate
    )
    return max(valid_widths, default=1)
