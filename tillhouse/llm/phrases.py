"""Split texts into overlapping phrases so that identical byte windows get the same key.

A window's anchor is its minimizer, the short substring with the lowest hash, so it depends only on
the window's contents. Consecutive windows that share an anchor form a phrase. Every window belongs
to exactly one phrase, and all windows within a phrase are distinct.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    sliding_uint64,
    lengths_to_offsets,
    run_offsets,
)

_CHUNK_SIZE = 1 << 15
_POSITION_MASK = np.uint64(0xFFFFFFFF)


@dataclass(frozen=True)
class Phrases:
    """Ordered phrases for a batch of texts. Positions are byte offsets within each source text."""

    texts: list[bytes]
    owners: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    anchors: np.ndarray
    keys: np.ndarray


def anchor_length(window: int) -> int:
    """Return a power of two near a third of the window size.

    This is long enough to make chance matches rare, yet short enough for many windows to share.
    """
    return 1 << (max(1, window // 3).bit_length() - 1)


def extract_phrases(strings: pa.Array, window: int) -> Phrases:
    """Extract phrases from texts, which must be non-null. Texts under ``window`` bytes have none."""
    texts = strings.cast(pa.binary()).to_pylist()
    text_offsets = lengths_to_offsets([len(text) for text in texts])
    anchor_size = anchor_length(window)
    words = sliding_uint64(b"".join([*texts, bytes(window)]))
    unused_bits = np.uint64(max(0, 64 - 8 * anchor_size))

    minimizers = np.empty(text_offsets[-1], np.int32)
    for start in range(0, len(minimizers), _CHUNK_SIZE):
        end = min(start + _CHUNK_SIZE, len(minimizers))
        chunk = words[start : end + window] << unused_bits
        minimizers[start:end] = (
            start + _find_minimizers(chunk, anchor_size, window)[: end - start]
        )
    for start, end in zip(text_offsets[:-1], text_offsets[1:]):
        minimizers[max(start, end - window + 1) : end] = -1

    runs = run_offsets(minimizers)
    is_valid = minimizers[runs[:-1]] >= 0
    starts = runs[:-1][is_valid]
    lengths = np.diff(runs)[is_valid] + window - 1
    anchors = minimizers[starts]
    keys = np.zeros(len(starts), np.uint64)
    for byte_offset in range(0, anchor_size, 8):
        keys = mix64(
            keys + GOLDEN_GAMMA + (words[anchors + byte_offset] << unused_bits)
        )
    text_indices = np.searchsorted(text_offsets, starts, side="right") - 1
    text_starts = text_offsets[text_indices]
    return Phrases(
        texts,
        text_indices,
        starts - text_starts,
        lengths,
        anchors - text_starts,
        keys.view(np.int64),
    )


def refine_phrases(phrases: DataFrame, window: int, band_width: int) -> DataFrame:
    """Split phrases into subphrases of at most ``band_width`` windows, with more selective keys.

    Windows are grouped into bands by anchor offset. All windows in a band share a substring around
    the anchor that is nearly a window long, which is hashed into the key. Identical windows still
    get the same key, and with a band width of 1, only identical windows do.
    """
    anchor_offset = F.col("anchor") - F.col("start")
    min_offset = anchor_offset - (F.col("length") - window)
    bands = F.sequence(
        *((offset / band_width).cast("int") for offset in (min_offset, anchor_offset))
    )
    band_min = F.col("band") * band_width
    band_max = F.least(band_min + band_width - 1, F.lit(window - anchor_length(window)))
    shared_bytes = F.substring(
        "bytes", anchor_offset - band_min + 1, window - (band_max - band_min)
    )
    start_offset = anchor_offset - F.least(band_max, anchor_offset)
    length = anchor_offset - F.greatest(band_min, min_offset) - start_offset + window
    return phrases.withColumn("band", F.explode(bands)).select(
        "row_id",
        (F.col("start") + start_offset).alias("start"),
        length.alias("length"),
        "anchor",
        F.xxhash64("key", "band", shared_bytes).alias("key"),
        F.substring("bytes", start_offset + 1, length).alias("bytes"),
    )


def _find_minimizers(words: np.ndarray, anchor_size: int, window: int) -> np.ndarray:
    """Return the start of each window's ``anchor_size``-byte minimizer; ties go to the leftmost."""
    hashes = words * GOLDEN_GAMMA
    hashes ^= hashes >> 29
    span = 8
    while span < anchor_size:
        hashes = hashes[:-span] * GOLDEN_GAMMA + (hashes[span:] >> 1)
        span *= 2
    minima = (hashes * GOLDEN_GAMMA & ~_POSITION_MASK) | np.arange(
        len(hashes), dtype=np.uint64
    )
    span, n_candidates = 1, window - anchor_size + 1
    while span < n_candidates:
        step = min(span, n_candidates - span)
        minima = np.minimum(minima[:-step], minima[step:])
        span += step
    return (minima & _POSITION_MASK).astype(np.int32)
