"""Exact corpus-wide BM25 retrieval, where any document can be used as a query.

Each query is broadcast with all its terms to every index shard. The per-shard top hits are merged,
and the ranking is truncated at the point where a shard could still hold a better document. Cost is
therefore proportional to queries times candidate documents. As the candidate set shrinks, searches
read progressively pruned copies of the index, which retain the global corpus statistics.

Terms are identified by 64-bit hashes. Each shard shuffles its local document frequencies by term
hash and stores the aggregated totals, so the vocabulary is never collected in one place. Each hash
partition also assigns IDs to its terms. These IDs replace the hashes, which are incompressible and
would otherwise dominate search I/O.
"""

import math
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import (
    lengths_to_offsets,
    offsets_to_parent_indices,
    run_offsets,
)
from tillhouse.llm.batches import Columns, map_blocks, map_groups, to_list_array
from tillhouse.llm.bm25 import Postings, QueryIndex, ShardScorer, CorpusStatistics
from tillhouse.llm.corpus import required_partitions, materialize_to_scratch
from tillhouse.storage.workspace import release

# Per-document overhead in bytes, added when sizing shards.
_DOCUMENT_OVERHEAD = 64
_SCORES_PER_BATCH = 1 << 18
_QUERIES_PER_MERGE = 32
# Write a pruned copy of the index when searches need less than _NEEDED_SHARE of the postings they
# read, unless they already read less than _NEGLIGIBLE_SHARE of the full index.
_NEEDED_SHARE, _NEGLIGIBLE_SHARE = 0.6, 1 / 32
_COUNT_COLUMNS = ("numbers", "frequencies", "sizes", "lengths")
_POSTINGS_SCHEMA = (
    "row_ids array<long>, numbers binary, frequencies binary, sizes binary, lengths binary,"
    " terms binary"
)
_SHARD_SCHEMA = f"shard long, words long, {_POSTINGS_SCHEMA}"
# A hit packs its float32 score into the high 32 bits and the complement of its document ID into
# the low 32 bits, so better hits compare greater. 0 means no hit.
_DOCUMENT_MASK = 0xFFFFFFFF


@dataclass(frozen=True)
class Ranking:
    """A query's top documents, best first; ``complete`` if no other document matches any term."""

    documents: np.ndarray
    complete: bool


@dataclass(frozen=True)
class _Shard:
    documents: np.ndarray
    postings: Postings
    containing: np.ndarray

    @classmethod
    def from_row(
        cls, batch: pa.RecordBatch | pa.Table, row: int, row_ids: np.ndarray
    ) -> "_Shard":
        documents = np.searchsorted(row_ids, batch["row_ids"][row].values.to_numpy())
        doc_freqs = _unpack(batch["containing"][row], np.uint32)
        return cls(documents, _deserialize_postings(batch, row), doc_freqs)

    def terms_of(self, documents: np.ndarray) -> list[np.ndarray]:
        local_ids = np.searchsorted(self.documents, documents)
        postings = self.postings
        terms = postings.terms[postings.numbers[postings.places(local_ids)]]
        return np.split(terms, lengths_to_offsets(postings.sizes[local_ids])[1:])[:-1]

    def only(self, doc_mask: np.ndarray) -> "_Shard":
        """Return the shard filtered to the documents in ``doc_mask``, dropping unused terms."""
        local_ids = np.flatnonzero(doc_mask[self.documents])
        source = self.postings
        posting_indices = source.places(local_ids)
        term_mask = np.zeros(len(source.terms), bool)
        term_mask[term_indices := source.numbers[posting_indices]] = True
        counts = (
            source.frequencies[posting_indices],
            source.sizes[local_ids],
            source.lengths[local_ids],
        )
        postings = Postings(
            source.terms[term_mask],
            lengths_to_offsets(term_mask)[term_indices],
            *counts,
        )
        return _Shard(self.documents[local_ids], postings, self.containing[term_mask])

    def best(
        self,
        queries: QueryIndex,
        candidate_mask: np.ndarray,
        stats: CorpusStatistics,
        k: int,
    ) -> np.ndarray:
        """Return one row per query containing its top ``k`` hits, unsorted."""
        idf = stats.idf(self.containing)
        scorer = ShardScorer(self.postings, idf, stats.mean_length, queries)
        local_ids = np.flatnonzero(candidate_mask[self.documents])
        top_hits = np.zeros((queries.size, k), np.int64)
        # Large documents tend to score highest, so few queries need updating after they are scored.
        for batch in scorer.lots(
            local_ids, required_partitions(_SCORES_PER_BATCH, queries.size)
        ):
            scores = scorer.scores(batch).astype(np.float32).view(np.uint32)
            queries_to_update = np.flatnonzero(
                scores.max(axis=0, initial=0) >= top_hits[:, 0] >> 32
            )
            hits = np.empty((len(queries_to_update), len(batch) + k), "<i8")
            hit_fields = hits.view("<u4")[:, : 2 * len(batch)]
            hit_fields[:, ::2] = self.documents[batch] ^ _DOCUMENT_MASK
            hit_fields[:, 1::2] = scores.take(queries_to_update, axis=1).T
            hits[:, len(batch) :] = top_hits[queries_to_update]
            # Partitioning puts each query's lowest retained hit first among its top k.
            hits.partition(len(batch))
            top_hits[queries_to_update] = hits[:, len(batch) :]
        return np.where(top_hits > _DOCUMENT_MASK, top_hits, 0)


class CorpusIndex:
    """BM25 index over the ``text`` of keyed rows. Document IDs are positions in ``row_ids``.

    ``sizes`` holds each document's distinct term count. ``linked`` flags the documents that share
    a term with another document.
    """

    def __init__(self, df: DataFrame, shard_bytes: int):
        self._context = df.sparkSession.sparkContext
        total_bytes = df.agg(
            F.sum(F.octet_length("text") + _DOCUMENT_OVERHEAD)
        ).first()[0]
        self.shards = required_partitions(total_bytes, shard_bytes)
        self._table, self._statistics = _build_index_shards(df, self.shards)
        ids = self._table.select(F.explode("row_ids")).toArrow()
        self.row_ids = np.sort(ids[0].to_numpy())
        self._row_ids = self._context.broadcast(self.row_ids)
        self._searched, self._held = self._table, np.ones(len(self.row_ids), bool)

        def compute_doc_stats(shard: _Shard):
            sizes = shard.postings.sizes
            is_shared = shard.containing[shard.postings.numbers] > 1
            shared_counts = np.bincount(
                offsets_to_parent_indices(lengths_to_offsets(sizes))[is_shared],
                minlength=len(sizes),
            )
            yield shard.documents, sizes, shared_counts > 0

        doc_stats = self._map(
            compute_doc_stats, "document long, size int, linked boolean"
        ).toArrow()
        _, self.sizes, self.linked = (
            c.to_numpy() for c in doc_stats.sort_by("document").columns
        )

    def search(
        self, query_docs: np.ndarray, candidate_mask: np.ndarray, top_k: int
    ) -> list[Ranking]:
        """Rank the documents in ``candidate_mask`` for each of the distinct ``query_docs``.

        Each ranking has up to ``top_k`` documents, and at least one if any candidate shares a term
        with the query. Ties are broken by lowest document ID.
        """
        if self.shards == 1:
            shard = self._only_shard
            queries = QueryIndex(shard.terms_of(query_docs))
            return _merge_shard_hits(
                [shard.best(queries, candidate_mask, self._statistics, top_k)], top_k
            )

        required_mask = candidate_mask.copy()
        required_mask[query_docs] = True
        self._narrow_to(required_mask)
        request = self._context.broadcast(
            (QueryIndex(self._terms_of(query_docs)), candidate_mask)
        )
        # Documents are hash-partitioned, so a shard rarely has more than shard_k of the top hits.
        expected_hits = top_k / self.shards
        stats = self._statistics
        shard_k = min(
            top_k, math.ceil(expected_hits + 3 * math.sqrt(expected_hits)) + 2
        )

        def search_shard(shard: _Shard):
            top_hits = shard.best(*request.value, stats, shard_k)
            starts = range(0, len(top_hits), _QUERIES_PER_MERGE)
            yield starts, [
                top_hits[start : start + _QUERIES_PER_MERGE].tobytes()
                for start in starts
            ]

        def merge_hits(answers: pa.RecordBatch):
            hits = [
                np.frombuffer(b, np.int64).reshape(-1, shard_k)
                for b in answers["hits"].to_pylist()
            ]
            rankings = _merge_shard_hits(hits, top_k)
            query_indices = answers["first"][0].as_py() + np.arange(len(rankings))
            packed_docs = [ranking.documents.tobytes() for ranking in rankings]
            return (
                query_indices,
                packed_docs,
                [ranking.complete for ranking in rankings],
            )

        hits_df = self._map(search_shard, "first int, hits binary")
        merged_df = materialize_to_scratch(
            map_groups(
                hits_df, "first", merge_hits, "seed int, found binary, whole boolean"
            )
        )
        # Rankings are most of the collected data, so keep them in Arrow buffers to avoid a copy.
        rankings = {
            query.as_py(): Ranking(
                np.frombuffer(packed_docs.as_buffer(), np.uint32), complete.as_py()
            )
            for query, packed_docs, complete in zip(*merged_df.toArrow().columns)
        }
        release(merged_df)
        request.destroy()
        return [rankings[i] for i in range(len(query_docs))]

    def close(self) -> None:
        """Release the index's scratch tables and broadcast variable."""
        release(self._table, self._searched)
        self._row_ids.destroy()

    @cached_property
    def _only_shard(self) -> _Shard:
        return _Shard.from_row(self._table.toArrow(), 0, self.row_ids)

    def _narrow_to(self, required_mask: np.ndarray) -> None:
        """Ensure the searched table covers ``required_mask``, pruning it when worthwhile."""
        if (required_mask & ~self._held).any():
            self._search_in(self._table, np.ones(len(required_mask), bool))
        n_postings = self.sizes[self._held].sum()
        row_ids = self._row_ids
        is_negligible = n_postings < _NEGLIGIBLE_SHARE * self.sizes.sum()
        if (
            is_negligible
            or self.sizes[required_mask].sum() >= _NEEDED_SHARE * n_postings
        ):
            return
        broadcast_mask = self._context.broadcast(required_mask)

        def prune_shard(shard: _Shard):
            shard = shard.only(broadcast_mask.value)
            postings = _serialize_postings(
                row_ids.value[shard.documents], shard.postings
            )
            yield *postings, [_pack(shard.containing)]

        self._search_in(
            materialize_to_scratch(
                self._map(prune_shard, f"{_POSTINGS_SCHEMA}, containing binary")
            ),
            required_mask,
        )
        broadcast_mask.destroy()

    def _search_in(self, table: DataFrame, doc_mask: np.ndarray) -> None:
        if self._searched is not self._table:
            release(self._searched)
        self._searched, self._held = table, doc_mask

    def _terms_of(self, query_docs: np.ndarray) -> list[np.ndarray]:
        def fetch_terms(shard: _Shard):
            documents = np.intersect1d(shard.documents, query_docs)
            yield documents, [terms.tobytes() for terms in shard.terms_of(documents)]

        terms_table = self._map(fetch_terms, "document long, terms binary").toArrow()
        terms_by_doc = dict(
            zip(terms_table["document"].to_pylist(), terms_table["terms"])
        )
        return [
            np.frombuffer(terms_by_doc[doc].as_buffer(), np.uint64)
            for doc in query_docs
        ]

    def _map(
        self, func: Callable[[_Shard], Iterable[Columns]], schema: str
    ) -> DataFrame:
        row_ids = self._row_ids

        def process_batch(batch: pa.RecordBatch):
            for row in range(len(batch)):
                yield from func(_Shard.from_row(batch, row, row_ids.value))

        return map_blocks(self._searched, process_batch, schema, sized_by="terms")


def _build_index_shards(
    df: DataFrame, shards: int
) -> tuple[DataFrame, CorpusStatistics]:
    """Materialize one row per shard, including each term's global document frequency."""

    def index_shard(shard: pa.RecordBatch):
        shard = shard.sort_by("row_id")
        postings = Postings.of(shard["text"])
        n_words = postings.lengths.sum()
        return (
            shard["shard"][:1],
            [n_words],
            *_serialize_postings(shard["row_id"], postings),
        )

    def partition_term_counts(batch: pa.RecordBatch):
        for row, shard in enumerate(batch["shard"].to_pylist()):
            postings = _deserialize_postings(batch, row)
            counts = np.bincount(postings.numbers).astype(np.uint32)
            partition_ids = (postings.terms >> 32) * np.uint64(shards) >> 32
            bounds = run_offsets(partition_ids)
            parts = list(map(slice, bounds[:-1], bounds[1:]))
            packed = (
                [_pack(column[part]) for part in parts]
                for column in (postings.terms, counts)
            )
            yield [shard] * len(parts), partition_ids[bounds[:-1]], *packed

    sharded_df = df.select(
        "row_id", "text", F.pmod(F.xxhash64("row_id"), shards).alias("shard")
    )
    indexed_df = materialize_to_scratch(
        map_groups(sharded_df, "shard", index_shard, _SHARD_SCHEMA)
    )
    totals = indexed_df.agg(F.sum(F.size("row_ids")), F.sum("words")).first()
    n_docs, n_words = (value or 0 for value in totals)

    counts_schema = "shard long, owner int, terms binary, counts binary"
    local_counts_df = map_blocks(
        indexed_df, partition_term_counts, counts_schema, sized_by="terms"
    )
    global_counts_df = materialize_to_scratch(
        map_groups(local_counts_df, "owner", _sum_term_counts, counts_schema)
    )
    cogrouped = (
        indexed_df.drop("terms")
        .groupBy("shard")
        .cogroup(global_counts_df.groupBy("shard"))
    )
    enriched_df = cogrouped.applyInArrow(
        _attach_term_totals, f"{_SHARD_SCHEMA}, containing binary"
    )
    stats = CorpusStatistics(n_docs, n_words / max(n_docs, 1))
    return (
        materialize_to_scratch(enriched_df, spent=[indexed_df, global_counts_df]),
        stats,
    )


def _sum_term_counts(asked: pa.RecordBatch):
    """Return each shard's delta-encoded term ranks and global frequencies, in input order."""
    terms = [_unpack(packed, np.uint64) for packed in asked["terms"]]
    counts = np.concatenate([_unpack(packed, np.uint32) for packed in asked["counts"]])
    _, ranks = np.unique(np.concatenate(terms), return_inverse=True)
    totals = np.bincount(ranks, counts).astype(np.uint32)
    ranks_by_shard = np.split(ranks, lengths_to_offsets(list(map(len, terms)))[1:-1])
    deltas = [
        _pack(np.diff(shard_ranks, prepend=0).astype(np.uint32))
        for shard_ranks in ranks_by_shard
    ]
    return (
        asked["shard"],
        asked["owner"],
        deltas,
        [_pack(totals[shard_ranks]) for shard_ranks in ranks_by_shard],
    )


def _attach_term_totals(shard: pa.Table, answers: pa.Table) -> pa.Table:
    """Append term IDs and global document frequencies to a shard.

    A term ID packs the term's partition ID and its rank within that partition, so IDs sort in the
    same order as the hashes.
    """
    term_ids = [np.zeros(0, np.uint64)]
    totals = [np.zeros(0, np.uint32)]
    answers = answers.sort_by("owner")
    for partition_id, deltas, counts in zip(
        answers["owner"], answers["terms"], answers["counts"]
    ):
        term_ids.append(
            _unpack(deltas, np.uint32).cumsum(dtype=np.uint64)
            | partition_id.as_py() << 32
        )
        totals.append(_unpack(counts, np.uint32))
    shard = shard.append_column(
        "terms", pa.array([_pack_sorted(np.concatenate(term_ids))])
    )
    return shard.append_column("containing", pa.array([_pack(np.concatenate(totals))]))


def _merge_shard_hits(hits_by_shard: list[np.ndarray], top_k: int) -> list[Ranking]:
    """Merge per-shard hits into one ranking per query.

    A shard may have more hits below the lowest one it returned, so each ranking is truncated at
    the highest per-shard minimum.
    """
    cutoffs = np.max([hits.min(axis=1) for hits in hits_by_shard], axis=0)
    rankings = []
    for hits, cutoff in zip(np.hstack(hits_by_shard), cutoffs.tolist()):
        top_hits = np.sort(hits[hits >= max(cutoff, 1)])[::-1]
        documents = (~top_hits[:top_k] & _DOCUMENT_MASK).astype(np.uint32)
        rankings.append(Ranking(documents, cutoff == 0 and len(top_hits) <= top_k))
    return rankings


def _serialize_postings(row_ids: np.ndarray | pa.Array, postings: Postings) -> Columns:
    counts = (
        [_pack(getattr(postings, name).astype(np.uint32))] for name in _COUNT_COLUMNS
    )
    return (
        to_list_array(row_ids, [0, len(row_ids)]),
        *counts,
        [_pack_sorted(postings.terms)],
    )


def _deserialize_postings(batch: pa.RecordBatch | pa.Table, row: int) -> Postings:
    terms = np.cumsum(_unpack(batch["terms"][row], np.uint64))
    return Postings(
        terms,
        *(_unpack(batch[c][row], np.uint32).astype(np.int64) for c in _COUNT_COLUMNS),
    )


def _pack(values: np.ndarray) -> bytes:
    """Byte-shuffle and compress a numeric array, which may be empty."""
    return zstandard.compress(
        values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes(), 1
    )


def _pack_sorted(values: np.ndarray) -> bytes:
    """Delta-encode and compress ascending 64-bit integers."""
    return _pack(np.diff(values, prepend=np.uint64(0)))


def _unpack(packed: pa.Scalar, dtype: type) -> np.ndarray:
    byte_planes = np.frombuffer(zstandard.decompress(packed.as_py()), np.uint8)
    return (
        np.stack(byte_planes.reshape(np.dtype(dtype).itemsize, -1), axis=1)
        .view(dtype)
        .ravel()
    )
