"""Byte-level BPE over overlapping chunks, so that long texts are tokenised in parallel.

Each text is split into slightly overlapping chunks, which are pre-tokenised independently. A scan
that starts in the middle of a pre-token is initially misaligned. However, the split pattern has no
lookbehind, so two scans agree from their first common boundary onwards. Adjacent chunks are aligned
at that boundary, and BPE merges are then applied to the pre-tokens in each chunk's range.
"""

import base64
import heapq
from array import array
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.arrays import lengths_to_offsets
from tillhouse.llm.batches import flatten_list_array, map_blocks, to_list_array
from tillhouse.llm.corpus import materialize_to_scratch, texts

SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
CHUNK_CHARS = 32_768
OVERLAP_CHARS = 256

# A chunk's last pre-tokens can depend on the text that follows, e.g. "'" and "l" may become "'ll".
_UNSTABLE_PIECES = 2
_LONG_PIECE_CHARS = 256
_PIECE_CACHE_SIZE = 400_000


@dataclass(frozen=True)
class Vocabulary:
    """BPE merge ranks, which are also the token ids, and the pre-tokenisation regex.

    The pattern's matches must cover any input, and it must not use capture groups or lookbehind.
    """

    ranks: Mapping[bytes, int]
    pattern: str = SPLIT_PATTERN


def load_vocabulary(path: str, pattern: str = SPLIT_PATTERN) -> Vocabulary:
    """Load a ``.tiktoken`` file, which has one base64-encoded token and its rank per line."""
    entries = (line.split() for line in Path(path).read_bytes().splitlines() if line)
    return Vocabulary(
        {base64.b64decode(token): int(rank) for token, rank in entries}, pattern
    )


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    chunk_chars: int = CHUNK_CHARS,
    overlap_chars: int = OVERLAP_CHARS,
    round_trip: bool = False,
) -> DataFrame:
    """Tokenise each row and return ``doc_id`` and ``ids``, without special tokens.

    Null text yields an empty list. The ids do not depend on ``chunk_chars`` or ``overlap_chars``.
    Texts that fit in one chunk are encoded whole, without a shuffle. Texts in which one pre-token
    spans an entire overlap also fall back to being encoded whole. With ``round_trip``, the same
    tasks decode the ids and add a ``decoded`` column, as ``decode`` does.
    """
    if not 0 < overlap_chars <= chunk_chars:
        raise ValueError("The overlap must be positive and at most as long as a chunk")
    rows = texts(docs)
    is_long = F.length("text") > chunk_chars
    long_rows = materialize_to_scratch(
        rows.filter(is_long).withColumn("row_id", F.monotonically_increasing_id())
    )
    chunks = materialize_to_scratch(
        _pretokenise(
            _split_into_chunks(long_rows, chunk_chars, overlap_chars), vocabulary
        )
    )
    boundaries = materialize_to_scratch(
        _find_chunk_boundaries(chunks, chunk_chars, overlap_chars)
    )

    aligned_chunks = chunks.join(boundaries.filter("in_step"), ["row_id", "start"])
    encoder = _PieceEncoder(vocabulary, round_trip)
    reassembled = _reassemble_chunks(_encode_chunks(aligned_chunks, encoder))
    unaligned_rows = long_rows.join(
        boundaries.filter("NOT in_step"), "row_id", "left_semi"
    )
    unchunked_rows = rows.filter(~is_long).unionByName(unaligned_rows.drop("row_id"))
    return _encode_whole(unchunked_rows, encoder).unionByName(reassembled)


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add or replace ``decoded`` with the concatenated bytes of the tokens in ``ids``.

    The result is binary because a slice of a text's ids may not decode to valid UTF-8. Null ``ids``
    decode to empty bytes, and a list containing a null or unknown id decodes to null.
    """
    tokens = _tokens_by_id(vocabulary)

    @F.arrow_udf("binary")
    def decode_ids(id_lists: pa.Array) -> pa.Array:
        batches = [
            _join_tokens(id_lists[i : i + 256], tokens)
            for i in range(0, len(id_lists), 256)
        ]
        return pa.chunked_array(batches, pa.binary()).combine_chunks()

    return encoded.withColumn("decoded", decode_ids("ids"))


def merge_piece(piece: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """Encode one pre-token by repeatedly merging the lowest-rank adjacent pair, leftmost first.

    A heap of candidate merges keeps this at O(n log n) steps for a pre-token of any length.
    """
    if piece in ranks:
        return [ranks[piece]]
    ends = list(range(1, len(piece) + 1))
    prev_starts = list(range(-1, len(piece)))
    merge_heap = []

    def push_candidate(start: int) -> None:
        if start >= 0 and ends[start] < len(piece):
            end = ends[ends[start]]
            if (rank := ranks.get(piece[start:end])) is not None:
                heapq.heappush(merge_heap, (rank, start, ends[start], end))

    for start in range(len(piece)):
        push_candidate(start)
    while merge_heap:
        _, start, middle, end = heapq.heappop(merge_heap)
        if ends[start] == middle and ends[middle] == end:
            ends[start], ends[middle], prev_starts[end] = end, 0, start
            push_candidate(prev_starts[start])
            push_candidate(start)
    return [ranks[piece[start:end]] for start, end in enumerate(ends) if end]


def _tokens_by_id(vocabulary: Vocabulary) -> pa.Array:
    """Build a token lookup array indexed by id, with a trailing null for unknown ids."""
    id_to_token = {rank: token for token, rank in vocabulary.ranks.items()}
    return pa.array(
        [id_to_token.get(rank) for rank in range(max(id_to_token) + 2)], pa.binary()
    )


def _join_tokens(id_lists: pa.Array, tokens: pa.Array) -> pa.Array:
    unknown_id = len(tokens) - 1
    ids = id_lists.flatten().fill_null(unknown_id).to_numpy()
    token_bytes = tokens.take(np.where((ids < 0) | (ids > unknown_id), unknown_id, ids))
    offsets = lengths_to_offsets(pc.list_value_length(id_lists).fill_null(0).to_numpy())
    return pc.binary_join(to_list_array(token_bytes, offsets), b"")


class _PieceEncoder(dict):
    """Encodes pre-tokens into output columns. The dict is a bounded cache of ids by pre-token."""

    def __init__(self, vocabulary: Vocabulary, round_trip: bool):
        self.vocabulary = vocabulary
        self.tokens = _tokens_by_id(vocabulary) if round_trip else None
        self.schema = (
            "ids array<int>, decoded binary" if round_trip else "ids array<int>"
        )

    @cached_property
    def merge_short_piece(self):
        """The native tiktoken merge function, which is faster but quadratic in the worst case."""
        ranks = self.vocabulary.ranks
        settings = {
            "pat_str": r"(?s).+",
            "mergeable_ranks": ranks,
            "special_tokens": {},
        }
        return tiktoken.Encoding("pieces", **settings).encode_ordinary

    def __missing__(self, piece: str) -> bytes:
        if len(piece) > _LONG_PIECE_CHARS:
            return array(
                "i", merge_piece(piece.encode(), self.vocabulary.ranks)
            ).tobytes()
        if len(self) >= _PIECE_CACHE_SIZE:
            self.clear()
        self[piece] = packed = array("i", self.merge_short_piece(piece)).tobytes()
        return packed

    def columns(self, piece_lists: Iterable[Iterable[str]]) -> list[pa.Array]:
        packed = [b"".join(map(self.__getitem__, pieces)) for pieces in piece_lists]
        ids = np.frombuffer(b"".join(packed), np.int32)
        id_lists = to_list_array(
            ids, lengths_to_offsets([len(buf) // ids.itemsize for buf in packed])
        )
        return (
            [id_lists]
            if self.tokens is None
            else [id_lists, _join_tokens(id_lists, self.tokens)]
        )


def _encode_whole(rows: DataFrame, encoder: _PieceEncoder) -> DataFrame:
    pattern = regex.compile(encoder.vocabulary.pattern)

    def encode_block(block: pa.RecordBatch):
        yield block["doc_id"], *encoder.columns(
            map(pattern.findall, block["text"].to_pylist())
        )

    return map_blocks(rows, encode_block, f"doc_id long, {encoder.schema}")


def _split_into_chunks(
    rows: DataFrame, chunk_chars: int, overlap_chars: int
) -> DataFrame:
    def split_block(block: pa.RecordBatch):
        for row in block.to_pylist():
            starts = range(0, len(row["text"]), chunk_chars)
            chunk_texts = [
                row["text"][start : start + chunk_chars + overlap_chars]
                for start in starts
            ]
            metadata = (row["row_id"], row["doc_id"], len(row["text"]))
            yield *([value] * len(starts) for value in metadata), starts, chunk_texts

    chunks = map_blocks(
        rows,
        split_block,
        "row_id long, doc_id long, length int, start int, text string",
    )
    return chunks.repartition("row_id", "start")


def _pretokenise(chunks: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``bounds``, the stable pre-token boundaries as offsets into the full text."""
    pattern = regex.compile(vocabulary.pattern)

    def find_stable_bounds(chunk: dict) -> np.ndarray:
        bounds = chunk["start"] + lengths_to_offsets(
            list(map(len, pattern.findall(chunk["text"])))
        )
        stable_bounds = (
            bounds if bounds[-1] == chunk["length"] else bounds[:-_UNSTABLE_PIECES]
        )
        return stable_bounds.astype(np.int32)

    def add_bounds(block: pa.RecordBatch):
        yield *block.columns, [find_stable_bounds(chunk) for chunk in block.to_pylist()]

    return map_blocks(chunks, add_bounds, f"{chunks.schema.toDDL()}, bounds array<int>")


def _find_chunk_boundaries(
    chunks: DataFrame, chunk_chars: int, overlap_chars: int
) -> DataFrame:
    """Compute each chunk's non-overlapping range and whether all chunks of its text aligned."""
    start = F.col("start")
    overlap_bounds = chunks.select(
        "row_id",
        "start",
        "length",
        F.filter("bounds", lambda bound: bound <= start + overlap_chars).alias("head"),
        F.filter("bounds", lambda bound: bound >= start + chunk_chars).alias("tail"),
    )
    doc_window = Window.partitionBy("row_id")
    next_head = F.lead("head").over(doc_window.orderBy("start"))
    first_common_bound = F.array_min(F.array_intersect("tail", next_head))
    chunk_end = F.when(next_head.isNull(), F.col("length")).otherwise(
        first_common_bound
    )
    return overlap_bounds.withColumn("until", chunk_end).select(
        "row_id",
        "start",
        F.lag("until", default=0).over(doc_window.orderBy("start")).alias("since"),
        "until",
        F.every(F.col("until").isNotNull()).over(doc_window).alias("in_step"),
    )


def _encode_chunks(chunks: DataFrame, encoder: _PieceEncoder) -> DataFrame:
    def encode_block(block: pa.RecordBatch):
        bounds, offsets = flatten_list_array(block["bounds"])
        piece_lists = (
            [text[start:end] for start, end in pairwise(chunk_bounds.tolist())]
            for text, chunk_bounds in zip(
                block["text"].to_pylist(), np.split(bounds, offsets[1:-1])
            )
        )
        yield block["row_id"], block["doc_id"], block["start"], *encoder.columns(
            piece_lists
        )

    bounds_in_range = F.filter(
        "bounds", lambda bound: bound.between(F.col("since"), F.col("until"))
    )
    rebased = chunks.withColumn(
        "bounds", F.transform(bounds_in_range, lambda bound: bound - F.col("start"))
    )
    return map_blocks(
        rebased, encode_block, f"row_id long, doc_id long, start int, {encoder.schema}"
    )


def _reassemble_chunks(chunks: DataFrame) -> DataFrame:
    sorted_chunks = F.array_sort(
        F.collect_list(F.struct(*chunks.drop("row_id", "doc_id").columns))
    )
    agg_exprs = [F.flatten(sorted_chunks["ids"]).alias("ids")]
    if "decoded" in chunks.columns:
        decoded = F.aggregate(
            sorted_chunks["decoded"], F.lit(b""), lambda acc, x: F.concat(acc, x)
        )
        agg_exprs.append(decoded.alias("decoded"))
    return chunks.groupBy("row_id", "doc_id").agg(*agg_exprs).drop("row_id")
