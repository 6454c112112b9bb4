"""Pack documents into training sequences that group related documents together.

Each context window is filled with a seed document's top unused BM25 neighbors from the whole
corpus. The last neighbor is split at the window boundary, and its remainder seeds the next sequence.
Many sequences are open at once. Their seeds are queried in a batch and the sequences are filled in
turn. A seed is queried again if other sequences have already consumed its results.

Texts and tokens stay on the executors, but the driver holds a few numbers per document and piece.
"""

from array import array
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import lengths_to_offsets
from tillhouse.llm.batches import map_blocks
from tillhouse.llm.corpus import (
    broadcast_if_small,
    with_row_id,
    required_partitions,
    materialize_to_scratch,
)
from tillhouse.llm.retrieval import CorpusIndex, Ranking
from tillhouse.llm.tokens import DocumentEncoder
from tillhouse.llm.word_merges import ID_TYPE

WINDOW = 4096
SHARD_BYTES = 4 << 20

# Memory limits per search: seeds, query terms, total hits, and hits per ranking (depth).
# Seeds that exceed the limits, or that need more hits, are deferred to a later search.
_SEARCH_SEEDS = 2000
_SEARCH_TERMS = 4 << 20
_SEARCH_HITS = 8 << 20
_LEAST_DEPTH, _MOST_DEPTH = 1 << 10, 1 << 14


def pack(
    docs: DataFrame,
    encoder: DocumentEncoder,
    window: int = WINDOW,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Pack documents and return one row per piece. Every token belongs to exactly one piece.

    A piece holds ``length`` of the ``doc_tokens`` tokens in ``doc_id``, beginning at ``start``, as
    little-endian 32-bit ``ids``. It is placed at ``offset`` in ``sequence_id``, without gaps. A null
    or empty text yields only its end token. Score ties go to the earlier row, and the result is
    independent of the input partitioning.
    """
    if window < 1:
        raise ValueError("A window must hold at least one token")
    rows = with_row_id(docs).select("row_id", "doc_id", "text")
    index = CorpusIndex(rows, shard_bytes)

    def encode_batch(batch: pa.RecordBatch):
        ids = encoder.encode(batch["text"])
        yield batch["row_id"], batch["doc_id"], [
            len(i) // ID_TYPE.itemsize for i in ids
        ], ids

    schema = "row_id long, doc_id long, doc_tokens long, ids binary"
    encoded = materialize_to_scratch(
        map_blocks(rows, encode_batch, schema, SHARD_BYTES)
    )
    lengths = (
        encoded.select("row_id", "doc_tokens").toArrow().sort_by("row_id")["doc_tokens"]
    )
    layout = fill_windows(index, lengths.to_numpy(), window)
    index.close()
    placements = broadcast_if_small(
        materialize_to_scratch(docs.sparkSession.createDataFrame(layout))
    )
    byte_start = F.col("start") * ID_TYPE.itemsize + 1
    byte_length = F.col("length") * ID_TYPE.itemsize
    ids = (
        F.col("ids")
        .substr(byte_start.cast("int"), byte_length.cast("int"))
        .alias("ids")
    )
    columns = ("doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", ids)
    return encoded.join(placements, "row_id").select(*columns)


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return each ``sequence_id`` with its ordered ``doc_ids`` and packed, unpadded ``ids``."""
    sorted_pieces = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return pieces.groupBy("sequence_id").agg(
        sorted_pieces["doc_id"].alias("doc_ids"),
        F.aggregate(
            sorted_pieces["ids"], F.lit(b""), lambda acc, x: F.concat(acc, x)
        ).alias("ids"),
    )


def fill_windows(index: CorpusIndex, lengths: np.ndarray, window: int) -> pa.Table:
    """Compute the piece layout for the indexed documents, given their token counts.

    The number of underfilled sequences is at most the index's shard count. Sequences are divided
    into that many shards of roughly equal size, identified by the upper 32 bits of ``sequence_id``.
    """
    state, depth = _PackingState(lengths, index.linked, window), _LEAST_DEPTH
    # A single shard is searched without a Spark job, so batching seeds would save nothing.
    max_open = _SEARCH_SEEDS if index.shards > 1 else 1
    sequences: list[_OpenSequence] = []
    while state.unused.any() or len(sequences) > index.shards:
        # Keep fewer sequences open as documents run out, so that each can still be filled.
        target_count = max(index.shards, state.windows_to_fill(sequences) // 3)
        sequences = state.resize(sequences, min(target_count, max_open))
        seeds = np.array(
            [sequence.seed for sequence in sequences[: _SEARCH_HITS // depth]], np.int64
        )
        seeds = seeds[
            : np.searchsorted(np.cumsum(index.sizes[seeds]), _SEARCH_TERMS) + 1
        ]
        rankings = index.search(seeds, state.unused, depth)
        n_unfilled = sum(
            not state.fill(sequence, ranking)
            for sequence, ranking in zip(sequences, rankings)
        )
        del rankings
        sequences = sequences[len(seeds) :] + sequences[: len(seeds)]
        if n_unfilled > len(seeds) / 8:
            depth = min(2 * depth, _MOST_DEPTH)
        elif not n_unfilled:
            depth = max(depth // 2, _LEAST_DEPTH)
    for sequence in sequences:
        state.close(sequence)

    doc_indices, starts, sizes, offsets, sequence_ids = (
        np.asarray(state.pieces).reshape(-1, 5).T
    )
    shard_ids = (lengths_to_offsets(sizes)[:-1] - offsets) // required_partitions(
        sizes.sum(), index.shards
    )
    return pa.table(
        [
            index.row_ids[doc_indices],
            starts,
            sizes,
            shard_ids << 32 | sequence_ids,
            offsets,
        ],
        ["row_id", "start", "length", "sequence_id", "offset"],
    )


@dataclass
class _OpenSequence:
    """A sequence being filled. Each piece is a (document index, start, length, offset) tuple."""

    seed: int = 0
    filled: int = 0
    pieces: list[tuple[int, int, int, int]] = field(default_factory=list)


class _PackingState:
    """Tracks unused documents and the pieces of closed sequences, with their sequence numbers."""

    def __init__(self, lengths: np.ndarray, linked: np.ndarray, size: int):
        self.unused = np.ones(len(lengths), bool)
        self.pieces = array("q")
        self._lengths = lengths
        self._left = lengths.copy()
        self._linked = linked
        self._size = size
        self._sequences = self._first_unused = 0

    def windows_to_fill(self, sequences: list[_OpenSequence]) -> int:
        """Estimate how many windows still need a search, excluding those one document fills."""
        n_tokens = int(np.minimum(self._left, self._size).sum()) + sum(
            s.filled for s in sequences
        )
        return n_tokens // self._size

    def resize(
        self, sequences: list[_OpenSequence], target_count: int
    ) -> list[_OpenSequence]:
        """Open new sequences, or evict those with the fewest pieces and release their documents."""
        if len(sequences) > target_count:
            sequences = sorted(sequences, key=lambda window: -len(window.pieces))
        for window in sequences[target_count:]:
            for doc_index, _, length, _ in window.pieces:
                self.unused[doc_index], self._left[doc_index] = True, length
                self._first_unused = min(self._first_unused, doc_index)
        active = sequences[:target_count]
        while len(active) < target_count and self._start_anew(
            window := _OpenSequence()
        ):
            active.append(window)
        return active

    def fill(self, window: _OpenSequence, ranking: Ranking) -> bool:
        """Append the seed's top unused neighbors. Return False if more results are needed."""
        candidates = ranking.documents[self.unused[ranking.documents]]
        n_needed = (
            np.searchsorted(
                np.cumsum(self._left[candidates]), self._size - window.filled
            )
            + 1
        )
        selected = candidates[:n_needed].tolist()
        for doc_index in selected:
            self._lay(window, doc_index)
        if len(selected) < n_needed and not ranking.complete:
            return False
        if selected:
            window.seed = selected[-1]
        else:
            self._start_anew(window)
        return True

    def close(self, window: _OpenSequence) -> None:
        for piece in window.pieces:
            self.pieces.extend((*piece, self._sequences))
        self._sequences += bool(window.pieces)
        window.filled, window.pieces = 0, []

    def _start_anew(self, window: _OpenSequence) -> bool:
        """Reseed by appending unused documents in order, up to the first that can have neighbors."""
        seeded = False
        for doc_index in range(self._first_unused, len(self.unused)):
            self._first_unused = doc_index + 1
            if self.unused[doc_index]:
                self._lay(window, doc_index)
                window.seed, seeded = doc_index, True
                if self._linked[doc_index]:
                    break
        return seeded

    def _lay(self, window: _OpenSequence, doc_index: int) -> None:
        end = int(self._lengths[doc_index])
        start = end - int(self._left[doc_index])
        self.unused[doc_index], self._left[doc_index] = False, 0
        while length := min(end - start, self._size - window.filled):
            window.pieces.append((doc_index, start, length, window.filled))
            start, window.filled = start + length, window.filled + length
            if window.filled == self._size:
                self.close(window)
