"""Compute corpus-wide n-gram counts and route them to the document blocks that need them.

No count table is broadcast, pruned or joined per token. Each block hash-partitions its distinct
n-grams and local training counts into one request row per shard. Each shard sums the counts and
responds with the totals in request order, so keys are shuffled only once. Even the most frequent
word adds just one entry per block to its shard. N-grams are identified by 64-bit hashes.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    lengths_to_offsets,
    run_offsets,
    hash_words,
)
from tillhouse.llm.batches import (
    Columns,
    make_batch_builder,
    map_blocks,
    map_groups,
    to_list_array,
)
from tillhouse.llm.corpus import required_partitions, materialize_to_scratch

_START, _END = np.uint64(1), np.uint64(2)
_BLOCK_SCHEMA = (
    "doc_ids array<long>, trains array<boolean>, lengths array<long>, words binary, tokens binary,"
    " n_tokens long, train_tokens long, train_docs long"
)


@dataclass(frozen=True)
class Block:
    """A batch of documents as a flat array of token hashes, with an end token after each one."""

    doc_ids: pa.Array
    trains: np.ndarray
    lengths: np.ndarray
    tokens: np.ndarray

    @classmethod
    def from_row(cls, rows: pa.RecordBatch | pa.Table, row_index: int = 0) -> "Block":
        """Deserialize a block from one row of the materialized table."""
        doc_ids, is_train, lengths = (
            rows[c][row_index].values for c in ("doc_ids", "trains", "lengths")
        )
        word_hashes = np.cumsum(
            _decompress_array(rows["words"][row_index].as_py(), np.uint64)
        )
        tokens = word_hashes[
            _decompress_array(rows["tokens"][row_index].as_py(), np.uint32)
        ]
        return cls(doc_ids, np.array(is_train), np.array(lengths), tokens)

    def previous(self, values: np.ndarray, fill_value: int) -> np.ndarray:
        """Lag ``values`` by one token, using ``fill_value`` at the start of each document."""
        shifted = np.roll(values, 1)
        shifted[lengths_to_offsets(self.lengths)[:-1]] = fill_value
        return shifted

    def ngrams(self, order: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted distinct n-gram keys and the index of the one ending at each token."""
        keys = self.tokens
        for _ in range(1, order):
            keys = mix64(self.previous(keys, _START) * GOLDEN_GAMMA + self.tokens)
        return np.unique(keys, return_inverse=True)


@dataclass(frozen=True)
class CorpusTotals:
    """Document count, token count and vocabulary size of the training set."""

    documents: int
    tokens: int
    vocabulary: int


# Per order, starting with unigrams: the block-local index and the count of each token's n-gram.
CountedNgrams = list[tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class CountedCorpus:
    """Materialized blocks and the aggregated n-gram counts returned by the shards."""

    blocks: DataFrame
    answers_by_order: list[DataFrame]
    totals: CorpusTotals

    @property
    def order(self) -> int:
        """The maximum n-gram order."""
        return len(self.answers_by_order)

    def map(
        self, func: Callable[[Block, CountedNgrams], Columns], schema: str
    ) -> DataFrame:
        """Apply ``func`` to each block and the training counts of its n-grams."""
        to_batch = make_batch_builder(schema)
        orders = range(1, self.order + 1)

        def process_block(rows: pa.Table, responses: pa.Table) -> pa.Table:
            block, ngram_counts = Block.from_row(rows), []
            sorted_responses = responses.sort_by("shard").to_pylist()
            for order in orders:
                shard_counts = [
                    _decompress_array(r["counts"], np.int64)
                    for r in sorted_responses
                    if r["order"] == order
                ]
                _, key_indices = block.ngrams(order)
                ngram_counts.append(
                    (key_indices, np.concatenate(shard_counts)[key_indices])
                )
            return pa.Table.from_batches([to_batch(func(block, ngram_counts))])

        all_responses = reduce(DataFrame.union, self.answers_by_order)
        cogrouped = self.blocks.groupBy("block").cogroup(all_responses.groupBy("block"))
        return cogrouped.applyInArrow(process_block, schema)


def count_ngrams(docs: DataFrame, order: int, block_bytes: int) -> CountedCorpus:
    """Count n-grams up to ``order`` in the ``text`` of rows where ``trains`` is true."""
    tokenized = map_blocks(docs, _tokenise, _BLOCK_SCHEMA, block_bytes)
    blocks = materialize_to_scratch(
        tokenized.withColumn("block", F.monotonically_increasing_id())
    )
    sums = blocks.agg(
        *(F.sum(name) for name in ("n_tokens", "train_docs", "train_tokens"))
    ).first()
    n_tokens, n_train_docs, n_train_tokens = (value or 0 for value in sums)
    shards = required_partitions(n_tokens, max(1, block_bytes // 4))

    # Process one order at a time so that executor disks hold the keys of only one order.
    routing_schema = "block long, order int, shard int"
    responses_by_order = []
    for n in range(1, order + 1):
        build_requests = partial(_build_count_requests, order=n, shards=shards)
        requests = map_blocks(
            blocks,
            build_requests,
            f"{routing_schema}, keys binary, counts binary",
            sized_by="tokens",
        )
        responses = map_groups(
            requests,
            "shard",
            _build_count_responses,
            f"{routing_schema}, counts binary, seen long",
        )
        responses_by_order.append(materialize_to_scratch(responses))
    vocab_size = responses_by_order[0].agg(F.sum("seen")).first()[0] or 0
    return CountedCorpus(
        blocks,
        responses_by_order,
        CorpusTotals(n_train_docs, n_train_tokens, vocab_size),
    )


def _tokenise(rows: pa.RecordBatch):
    hashes, offsets = hash_words(rows["text"])
    word_hashes, token_ids = np.unique(
        np.insert(hashes, offsets[1:], _END), return_inverse=True
    )
    lengths = np.diff(offsets) + 1
    is_train = np.array(rows["trains"])
    list_columns = (
        to_list_array(column, [0, len(rows)])
        for column in (rows["doc_id"], is_train, lengths)
    )
    compressed = (
        _compress_array(_delta_encode(word_hashes)),
        _compress_array(token_ids.astype(np.uint32)),
    )
    sums = (lengths.sum(), lengths[is_train].sum(), is_train.sum())
    yield *list_columns, *([value] for value in (*compressed, *sums))


def _build_count_requests(rows: pa.RecordBatch, order: int, shards: int):
    for row_index, block_id in enumerate(rows["block"].to_pylist()):
        block = Block.from_row(rows, row_index)
        keys, key_indices = block.ngrams(order)
        counts = np.bincount(
            key_indices[np.repeat(block.trains, block.lengths)], minlength=len(keys)
        )
        shard_ids = (keys >> 32) * np.uint64(shards) >> 32
        shard_offsets = run_offsets(shard_ids)
        shard_slices = list(map(slice, shard_offsets[:-1], shard_offsets[1:]))
        yield (
            [block_id] * len(shard_slices),
            [order] * len(shard_slices),
            shard_ids[shard_offsets[:-1]],
            [
                _compress_array(_delta_encode(keys[shard_slice]))
                for shard_slice in shard_slices
            ],
            [_compress_array(counts[shard_slice]) for shard_slice in shard_slices],
        )


def _build_count_responses(asked: pa.RecordBatch):
    """Return the total counts for each request.

    The first row also holds the number of distinct training n-grams in the shard.
    """
    keys = [
        np.cumsum(_decompress_array(compressed, np.uint64))
        for compressed in asked["keys"].to_pylist()
    ]
    counts = np.concatenate(
        [
            _decompress_array(compressed, np.int64)
            for compressed in asked["counts"].to_pylist()
        ]
    )
    _, key_indices = np.unique(np.concatenate(keys), return_inverse=True)
    totals = np.bincount(key_indices, counts).astype(np.int64)
    responses = np.split(
        totals[key_indices], lengths_to_offsets(list(map(len, keys)))[1:-1]
    )
    distinct_counts = [np.count_nonzero(totals)] + [0] * (len(asked) - 1)
    return (
        asked["block"],
        asked["order"],
        asked["shard"],
        list(map(_compress_array, responses)),
        distinct_counts,
    )


def _delta_encode(sorted_values: np.ndarray) -> np.ndarray:
    return np.diff(sorted_values, prepend=np.uint64(0))


def _compress_array(values: np.ndarray) -> bytes:
    """Byte-shuffle and compress an array. Grouping by byte plane lets leading zeros compress well."""
    return zstandard.compress(
        values.view(np.uint8).reshape(len(values), -1).T.tobytes(), 1
    )


def _decompress_array(compressed: bytes, dtype: type) -> np.ndarray:
    byte_planes = np.frombuffer(zstandard.decompress(compressed), np.uint8)
    return (
        byte_planes.reshape(np.dtype(dtype).itemsize, -1).T.copy().view(dtype).ravel()
    )
