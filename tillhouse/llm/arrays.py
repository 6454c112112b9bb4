"""NumPy utilities for ragged ranges, runs of equal values and 64-bit hashing."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def lengths_to_offsets(lengths: Sequence[int]) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the end offset of the last item."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the parent item for each flattened position."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit each run of equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    values = values ^ (values >> 30)
    for multiplier, shift in zip(_MULTIPLIERS, (27, 31)):
        values *= multiplier
        values ^= values >> shift
    return values


def sliding_uint64(data: bytes) -> np.ndarray:
    """Read a little-endian uint64 at each byte offset of ``data``, zero-padding past the end."""
    return np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=(1,))


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of every word and the offsets that delimit each text's words.

    Text is split on ASCII whitespace, and only ASCII letters are lowercased.
    """
    encoded = texts.cast(pa.binary()).to_pylist()
    joined = b" ".join([b"", *encoded, b""]).lower()
    data = np.frombuffer(joined, np.uint8)
    is_space = (data == ord(" ")) | (
        data - np.uint8(ord("\t")) <= ord("\r") - ord("\t")
    )
    boundaries = np.flatnonzero(is_space[1:] != is_space[:-1])
    starts = boundaries[::2] + 1
    lengths = boundaries[1::2] - boundaries[::2]
    offsets = np.searchsorted(
        starts, lengths_to_offsets([len(text) + 1 for text in encoded])
    )

    # Most words fit in one 8-byte block. Longer words add more blocks, aligned to the word's end.
    windows = sliding_uint64(joined)
    hashes = windows[starts] << (np.maximum(8 - lengths, 0) << 3).view(np.uint64)
    long_words = np.flatnonzero(lengths > 8)
    tail_block_counts = (lengths[long_words] - 1) >> 3
    offsets_from_end = concat_ranges(1, tail_block_counts) << 3
    tail_blocks = windows[
        np.repeat(starts[long_words] + lengths[long_words], tail_block_counts)
        - offsets_from_end
    ]
    tail_blocks += offsets_from_end.view(np.uint64) * GOLDEN_GAMMA
    hashes[long_words] += np.add.reduceat(
        mix64(tail_blocks), lengths_to_offsets(tail_block_counts)[:-1]
    )
    hashes += lengths.view(np.uint64) * GOLDEN_GAMMA
    return mix64(hashes), offsets
