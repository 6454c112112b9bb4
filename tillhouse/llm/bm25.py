"""BM25 scoring for a single index shard, using corpus-wide term statistics."""

import math
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

from tillhouse.llm.arrays import (
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    run_offsets,
    hash_words,
)
from tillhouse.llm.batches import split_by_size

K1, B = 1.2, 0.75

# Weights are quantized to multiples of this step so that sums are order-independent.
_QUANTIZATION_STEP = 2.0**-30
# _HIT_COST: approximate cost of adding one weight via a posting list, in matrix multiply-adds.
# _DENSE_TERMS: how many of a group's most frequent terms are precomputed in its dense matrix.
_HIT_COST, _DENSE_TERMS = 90, 2048
# How many of the most frequent terms serve as clustering features and as dense term candidates.
_GROUPING_TERMS, _COMMON_TERMS = 1024, 8192
_MOST_GROUPS, _CORE_QUERIES = 8, 32
# Sized so that a batch of hits and their weights fits in the CPU cache.
_HITS_PER_BATCH = 1 << 16
# Posting lists are read in chunks of this many entries, which is faster than variable-size reads.
_CHUNK_SIZE = 8


@dataclass(frozen=True)
class CorpusStatistics:
    """The corpus document count and mean document length in words."""

    documents: int
    mean_length: float

    def idf(self, doc_freqs: np.ndarray) -> np.ndarray:
        """Compute each term's inverse document frequency from its document frequency."""
        return np.log1p((self.documents - doc_freqs + 0.5) / (doc_freqs + 0.5))


@dataclass(frozen=True)
class Postings:
    """Term frequencies for a batch of documents, sorted by document and then by term.

    ``numbers`` holds indices into the sorted hashes in ``terms``. ``sizes`` and ``lengths`` hold
    each document's posting count and word count.
    """

    terms: np.ndarray
    numbers: np.ndarray
    frequencies: np.ndarray
    sizes: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Postings":
        """Build postings by splitting on ASCII whitespace and lowercasing ASCII letters."""
        word_hashes, offsets = hash_words(texts)
        terms, term_ids = np.unique(word_hashes, return_inverse=True)
        keys = np.sort(offsets_to_parent_indices(offsets) << 32 | term_ids)
        runs = run_offsets(keys)
        keys = keys[runs[:-1]]
        sizes = np.bincount(keys >> 32, minlength=len(texts))
        return cls(terms, keys & 0xFFFFFFFF, np.diff(runs), sizes, np.diff(offsets))

    def places(self, doc_indices: np.ndarray) -> np.ndarray:
        """Return the concatenated posting indices of the given documents."""
        return concat_ranges(
            lengths_to_offsets(self.sizes)[doc_indices], self.sizes[doc_indices]
        )


@dataclass(frozen=True)
class _QueryGroup:
    """A cluster of queries with similar vocabulary.

    ``lists`` holds the IDs of the posting lists with the most ``members``, and ``counts`` the
    member count of each. Copies of those lists without the members have IDs from ``first_copy``.
    """

    members: np.ndarray
    lists: np.ndarray
    counts: np.ndarray
    first_copy: int


class QueryIndex:
    """An inverted index that maps each term to a posting list of the queries containing it.

    List IDs are assigned in descending order of length. Queries in different languages share few
    terms, so one small matrix per query group covers most of what a single large matrix would.
    Grouping affects only performance, never the scores.
    """

    def __init__(self, term_sets: list[np.ndarray]):
        self.size = len(term_sets)
        self._type = np.min_scalar_type(len(term_sets) + _CHUNK_SIZE)
        self._terms, self._askers, sizes = _build_inverted_index(term_sets, self._type)
        order = np.argsort(self.size - sizes, kind="stable")
        self._starts = lengths_to_offsets(sizes)[order].astype(np.int32)
        self._sizes = sizes[order]
        self._numbers = np.empty(len(order), np.int32)
        self._numbers[order] = np.arange(len(order))
        del order
        self.groups = self._form_groups()

    def lists_of(self, terms: np.ndarray) -> np.ndarray:
        """Look up each term's posting list ID. Unindexed terms map to a shared empty list."""
        positions = np.searchsorted(self._terms, terms)
        in_bounds = np.flatnonzero(positions < len(self._terms))
        positions[in_bounds[self._terms[positions[in_bounds]] != terms[in_bounds]]] = (
            len(self._terms)
        )
        return self._numbers[positions].astype(np.int64)

    def chunks_of(self, list_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the first chunk ID and the chunk count of each given posting list."""
        offsets = self._chunks[1]
        first_chunks = offsets.take(list_ids).astype(np.int64)
        return first_chunks, offsets[1:].take(list_ids) - first_chunks

    def askers_of(self, chunk_ids: np.ndarray) -> np.ndarray:
        """Concatenate the chunks' query IDs. A list's last chunk is padded with IDs >= ``size``."""
        return self._chunks[0].take(chunk_ids, axis=0).reshape(-1)

    @cached_property
    def matrices(self) -> list[np.ndarray]:
        """Each group's binary incidence matrix: a row per posting list and a column per member."""
        masks = (
            self._flags(group.lists).take(group.members, axis=1)
            for group in self.groups
        )
        return [mask.astype(np.float64) for mask in masks]

    @cached_property
    def ranks(self) -> np.ndarray:
        """Each common list's row in each group's matrix, or an out-of-range sentinel if absent.

        Here and in ``homes``, the last entry is shared by all lists outside the common terms.
        """
        ranks = np.full((len(self.groups), _COMMON_TERMS + 1), _DENSE_TERMS)
        for row, group in zip(ranks, self.groups):
            row[group.lists] = np.arange(len(group.lists))
        return ranks

    @cached_property
    def homes(self) -> np.ndarray:
        """For each common list, the group whose matrix best covers it; ``len(groups)`` if none."""
        counts = np.zeros(self.ranks.shape, np.int64)
        for row, group in zip(counts, self.groups):
            row[group.lists] = group.counts
        return np.where(counts.any(axis=0), counts.argmax(axis=0), len(self.groups))

    @cached_property
    def _chunks(self) -> tuple[np.ndarray, np.ndarray]:
        """A matrix with one row per chunk, and the row offsets that delimit each posting list."""
        offsets = lengths_to_offsets((self._sizes + (_CHUNK_SIZE - 1)) // _CHUNK_SIZE)
        chunks = np.tile(
            self.size + np.arange(_CHUNK_SIZE, dtype=self._type), (offsets[-1], 1)
        )
        for start, end in split_by_size(self._sizes, _HITS_PER_BATCH):
            positions = concat_ranges(
                offsets[start:end] * _CHUNK_SIZE, self._sizes[start:end]
            )
            chunks.reshape(-1)[positions] = self._entries(slice(start, end))
        return chunks, offsets.astype(np.int32)

    def _entries(self, list_ids: np.ndarray | slice) -> np.ndarray:
        return self._askers[
            concat_ranges(self._starts[list_ids], self._sizes[list_ids])
        ]

    def _flags(self, list_ids: np.ndarray) -> np.ndarray:
        """Build a boolean incidence matrix with a row per given list and a column per query."""
        incidence = np.zeros((len(list_ids), self.size), bool)
        incidence[
            offsets_to_parent_indices(lengths_to_offsets(self._sizes[list_ids])),
            self._entries(list_ids),
        ] = True
        return incidence

    def _form_groups(self) -> list[_QueryGroup]:
        """Cluster the queries and append copies of each group's lists that exclude its members."""
        common_lists = np.arange(min(len(self._terms), _COMMON_TERMS))
        labels = _cluster_by_cosine(self._flags(common_lists[:_GROUPING_TERMS]).T)
        groups = []
        query_ids = self._entries(common_lists)
        starts = lengths_to_offsets(self._sizes[common_lists])[:-1]
        for label in np.unique(labels):
            is_member = labels == label
            counts = np.add.reduceat(is_member[query_ids], starts, dtype=self._type)
            list_ids = np.argsort(self.size - counts, kind="stable")[:_DENSE_TERMS]
            groups.append(
                _QueryGroup(
                    np.flatnonzero(is_member),
                    list_ids,
                    counts[list_ids],
                    len(self._sizes),
                )
            )
            entries = self._entries(list_ids)
            self._append(
                entries[~is_member[entries]], self._sizes[list_ids] - counts[list_ids]
            )
        return groups

    def _append(self, query_ids: np.ndarray, sizes: np.ndarray) -> None:
        starts = len(self._askers) + lengths_to_offsets(sizes)[:-1].astype(np.int32)
        self._starts, self._sizes = np.append(self._starts, starts), np.append(
            self._sizes, sizes
        )
        self._askers = np.append(self._askers, query_ids)


class ShardScorer:
    """Scores a shard's documents against ``queries``, given the ``idf`` of each shard term."""

    def __init__(
        self,
        postings: Postings,
        idf: np.ndarray,
        mean_length: float,
        queries: QueryIndex,
    ):
        self._postings = postings
        self._idf = idf
        self._queries = queries
        self._damping = K1 * (1 - B + B * postings.lengths / max(mean_length, 1))
        self._lists = queries.lists_of(postings.terms)
        # Assign each document to the query group that the largest number of its terms map to.
        shape = len(postings.sizes), len(queries.groups) + 1
        votes = np.repeat(np.arange(shape[0]) * shape[1], postings.sizes)
        votes += queries.homes.take(self._lists, mode="clip")[postings.numbers]
        votes = np.bincount(votes, minlength=math.prod(shape)).reshape(shape)
        self._groups = votes[:, :-1].argmax(axis=1)

    def lots(self, doc_indices: np.ndarray, max_batch_size: int) -> list[np.ndarray]:
        """Batch documents by query group and similar posting count, largest documents first."""
        sizes, batches = self._postings.sizes, []
        doc_indices = doc_indices[np.argsort(-sizes[doc_indices])]
        for group_id in np.unique(group_ids := self._groups[doc_indices]):
            group_docs = doc_indices[group_ids == group_id]
            batches += np.array_split(
                group_docs, math.ceil(len(group_docs) / max_batch_size)
            )
        return sorted(batches, key=lambda batch: -sizes[batch[0]])

    def scores(self, doc_indices: np.ndarray) -> np.ndarray:
        """Compute the BM25 score matrix, with a row per document and a column per query.

        A cost estimate decides how many terms are scored by multiplying with one group's dense
        matrix. All other weights are accumulated through the posting lists, so scoring is most
        efficient on the batches returned by ``lots``.
        """
        postings, queries = self._postings, self._queries
        positions = postings.places(doc_indices)
        offsets = lengths_to_offsets(postings.sizes[doc_indices])
        term_ids = postings.numbers[positions]
        frequencies = postings.frequencies[positions]
        rows = offsets_to_parent_indices(offsets)
        list_ids = self._lists[term_ids]
        saturation = frequencies / (frequencies + self._damping[doc_indices][rows])
        weights = (
            np.ceil(self._idf[term_ids] * saturation * ((K1 + 1) / _QUANTIZATION_STEP))
            * _QUANTIZATION_STEP
        )

        group_id = np.bincount(self._groups[doc_indices], minlength=1).argmax()
        group = queries.groups[group_id]
        ranks = queries.ranks[group_id].take(list_ids, mode="clip")
        hits_by_rank = (
            np.bincount(ranks, minlength=_DENSE_TERMS)[: len(group.lists)]
            * group.counts
        )
        cost_savings = hits_by_rank * _HIT_COST - len(doc_indices) * len(group.members)
        dense_width = np.argmax(lengths_to_offsets(cost_savings))
        matrix = np.zeros((len(doc_indices), dense_width))
        dense_indices = np.flatnonzero(ranks < dense_width)
        matrix[rows[dense_indices], ranks[dense_indices]] = weights[dense_indices]
        # Allocate extra columns for the padding IDs in the posting lists.
        scores = np.zeros((len(doc_indices), queries.size + _CHUNK_SIZE))
        scores[:, group.members] = matrix @ queries.matrices[group_id][:dense_width]
        list_ids[dense_indices] = group.first_copy + ranks[dense_indices]

        first_chunks, chunk_counts = queries.chunks_of(list_ids)
        hit_counts = chunk_counts * _CHUNK_SIZE
        hits_by_row = np.diff(lengths_to_offsets(hit_counts)[offsets])
        for start, end in split_by_size(hits_by_row, _HITS_PER_BATCH):
            batch = slice(offsets[start], offsets[end])
            flat_scores = scores[start:end].reshape(-1)
            row_starts = np.arange(
                0,
                len(flat_scores),
                scores.shape[1],
                np.min_scalar_type(len(flat_scores)),
            )
            hits = np.repeat(row_starts, hits_by_row[start:end])
            hits += queries.askers_of(
                concat_ranges(first_chunks[batch], chunk_counts[batch])
            )
            flat_scores += np.bincount(
                hits, np.repeat(weights[batch], hit_counts[batch]), len(flat_scores)
            )
        return scores[:, : queries.size]


def _build_inverted_index(
    term_sets: list[np.ndarray], dtype: np.dtype
) -> tuple[np.ndarray, ...]:
    """Return sorted terms, their concatenated posting lists, and list sizes with a trailing 0."""
    terms = np.concatenate(term_sets)
    query_ids = np.arange(len(term_sets), dtype=dtype)
    entries = np.repeat(query_ids, list(map(len, term_sets)))[np.argsort(terms)]
    terms.sort()
    runs = run_offsets(terms)
    terms = terms[runs[:-1]]
    return terms, entries, np.diff(runs, append=len(entries)).astype(dtype)


def _cluster_by_cosine(incidence: np.ndarray) -> np.ndarray:
    """Cluster rows greedily by cosine similarity and return a label for each row.

    Each cluster starts from a core of rows nearest to the densest unassigned row. It takes every
    unassigned row whose similarity to the core's centroid is at least half the core's median.
    """
    vectors = incidence.astype(np.float32)
    sizes = incidence.sum(axis=1)
    vectors /= np.sqrt(np.maximum(sizes, 1), dtype=np.float32)[:, None]
    labels = np.zeros(len(incidence), np.int64)
    unassigned = np.arange(len(incidence))
    for label in range(1, _MOST_GROUPS):
        if len(unassigned) <= _CORE_QUERIES:
            break
        similarity = vectors @ vectors[unassigned[sizes[unassigned].argmax()]]
        for _ in range(2):
            core = unassigned[np.argsort(-similarity[unassigned])[:_CORE_QUERIES]]
            similarity = vectors @ vectors[core].mean(axis=0)
        in_cluster = similarity[unassigned] >= np.median(similarity[core]) / 2
        labels[unassigned[in_cluster]], unassigned = label, unassigned[~in_cluster]
    return labels
