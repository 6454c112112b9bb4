"""An r-index over one slab of strings: a run-length encoded Burrows-Wheeler transform (BWT) with
the suffix array sampled only at run boundaries (Gagie, Navarro and Prezza, 2018).

Index size scales with the number of runs, which barely grows with duplicate strings. Positions are
offsets into the concatenated strings, each followed by a terminator that never matches.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from tillhouse.llm.arrays import sliding_uint64, lengths_to_offsets, run_offsets

# Two ranks and a position must fit into one 64-bit sort key.
MAX_SYMBOLS = (1 << 21) - 1


@dataclass(frozen=True)
class RunLengthIndex:
    """An r-index. Rows are sorted suffixes; a run is consecutive rows with the same BWT symbol."""

    lengths: np.ndarray
    # Bitmap of the rows that start a run, and the cumulative run count before each 64-row block.
    head_bits: np.ndarray
    runs_before: np.ndarray
    # Per run: the row offset applied by the LF mapping, and the match length to use at its head.
    shifts: np.ndarray
    restart_lengths: np.ndarray

    @classmethod
    def build(cls, strings: list[bytes]) -> "RunLengthIndex":
        """Index non-empty strings totaling at most ``MAX_SYMBOLS`` bytes, including terminators."""
        text = b"\xff".join([*strings, b""])
        if len(text) > MAX_SYMBOLS:
            raise ValueError(
                f"A slab of {len(text)} symbols is too large for one index"
            )
        lengths = np.array([len(string) for string in strings])
        terminators = lengths_to_offsets(lengths + 1)[1:] - 1
        suffix_lengths = (
            np.repeat(terminators, lengths + 1) - np.arange(len(text))
        ).astype(np.int32)
        data = np.frombuffer(text, np.uint8)
        symbols = np.cumsum(np.bincount(data) > 0, dtype=np.uint16)[data]
        symbols[terminators] = 0

        suffix_array = build_suffix_array(symbols, suffix_lengths)
        bwt = symbols[suffix_array - 1]
        bounds = run_offsets(bwt)
        heads, run_symbols = bounds[:-1], bwt[bounds[:-1]]
        first_samples = suffix_array[heads]
        last_samples = suffix_array[bounds[1:] - 1]

        run_order = np.argsort(run_symbols, kind="stable")
        shifts = np.empty(len(heads), np.int32)
        shifts[run_order] = (
            lengths_to_offsets(np.diff(bounds)[run_order])[:-1] - heads[run_order]
        )

        # LF maps a run's first row directly after the last row of that symbol's previous run.
        prev_runs, runs = run_order[:-1], run_order[1:]
        same_symbol = (run_symbols[prev_runs] == run_symbols[runs]) & (
            run_symbols[runs] > 0
        )
        samples = first_samples[runs[same_symbol]]
        prev_samples = last_samples[prev_runs[same_symbol]]
        max_lengths = np.minimum(suffix_lengths[samples], suffix_lengths[prev_samples])
        restart_lengths = np.zeros(len(heads), np.int32)
        restart_lengths[runs[same_symbol]] = 1 + _common_prefix_lengths(
            text, samples, prev_samples, max_lengths
        )

        is_head = np.zeros(-(-len(text) // 64) * 64, bool)
        is_head[heads] = True
        head_bits = np.packbits(is_head, bitorder="little").view("<u8")
        runs_before = lengths_to_offsets(np.bitwise_count(head_bits))
        return cls(lengths, head_bits, runs_before, shifts, restart_lengths)

    def matching_statistics(
        self,
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Stream all strings through the index from right to left, one byte of each per step.

        Each step yields positions, their rows, and each row's longest common prefix (LCP) length
        with the previous row. The LCP grows by one within a run and resets from the samples at a
        run head.
        """
        rows = np.argsort(-self.lengths)
        positions = lengths_to_offsets(self.lengths + 1)[1:][rows] - 1
        lcp = np.zeros(len(rows), np.int32)
        active_counts = len(rows) - np.cumsum(np.bincount(self.lengths))
        for n_active in active_counts[:-1]:
            rows = rows[:n_active]
            positions = positions[:n_active] - 1
            word_indices = rows >> 6
            prefix_bits = self.head_bits[word_indices] << (63 - (rows & 63)).view(
                np.uint64
            )
            runs = self.runs_before[word_indices] + np.bitwise_count(prefix_bits) - 1
            is_head = prefix_bits.view(np.int64) < 0
            lcp = np.where(is_head, self.restart_lengths[runs], lcp[:n_active] + 1)
            rows = rows + self.shifts[runs]
            yield positions, rows, lcp

    def repeated_windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the string index and offset of each previously seen ``width``-byte window.

        Results are ordered by position.
        """
        steps = [
            step for n, step in enumerate(self.matching_statistics(), 1) if n >= width
        ]
        if not steps:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        positions, rows, lcp = map(np.concatenate, zip(*steps))
        row_order = np.argsort(rows)
        positions = positions[row_order]
        is_group_start = lcp[row_order] < width
        first_positions = np.minimum.reduceat(positions, np.flatnonzero(is_group_start))
        repeat_positions = np.sort(
            positions[positions != first_positions[np.cumsum(is_group_start) - 1]]
        )
        starts = lengths_to_offsets(self.lengths + 1)
        string_indices = np.searchsorted(starts, repeat_positions, side="right") - 1
        return string_indices, repeat_positions - starts[string_indices]


def build_suffix_array(symbols: np.ndarray, suffix_lengths: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling.

    Suffixes that are equal up to their terminator are ordered by position. ``suffix_lengths`` holds
    each position's distance to its terminator, whose symbol is 0.
    """
    size = len(symbols)
    position_bits = size.bit_length()
    symbol_bits = int(symbols.max()).bit_length()
    positions = np.arange(size)

    def extend_keys(
        keys: np.ndarray, values: np.ndarray, offset: int, bits: int
    ) -> None:
        keys <<= bits
        n_in_bounds = max(0, size - offset)
        keys[:n_in_bounds] |= values[offset:] * (suffix_lengths[:n_in_bounds] >= offset)

    keys = np.zeros(size, np.int64)
    prefix_length = (63 - position_bits) // symbol_bits
    for offset in range(prefix_length):
        extend_keys(keys, symbols, offset, symbol_bits)
    ranks = np.zeros(size, np.int32)
    max_length = suffix_lengths.max()
    while True:
        keys <<= position_bits
        keys |= positions
        keys.sort()
        suffix_array = keys & ((1 << position_bits) - 1)
        if prefix_length > max_length:
            return suffix_array
        keys >>= position_bits
        ranks[suffix_array[0]] = 0
        ranks[suffix_array[1:]] = np.cumsum(keys[1:] != keys[:-1], dtype=np.int32)
        keys[:] = ranks
        extend_keys(keys, ranks, prefix_length, position_bits)
        prefix_length *= 2


def _common_prefix_lengths(
    text: bytes, a: np.ndarray, b: np.ndarray, max_lengths: np.ndarray
) -> np.ndarray:
    """Return each position pair's LCP length, up to ``max_lengths``, comparing 8 bytes per step."""
    words = sliding_uint64(text)
    lengths = max_lengths.copy()
    active_pairs = np.arange(len(a))
    offset = 0
    while len(active_pairs):
        diff_bits = words[a[active_pairs] + offset] ^ words[b[active_pairs] + offset]
        equal_bytes = np.bitwise_count(~diff_bits & (diff_bits - np.uint64(1))) >> 3
        lengths[active_pairs] = equal_bytes.astype(np.int32) + offset
        offset += 8
        active_pairs = active_pairs[
            (diff_bits == 0) & (max_lengths[active_pairs] > offset)
        ]
    return np.minimum(lengths, max_lengths)
