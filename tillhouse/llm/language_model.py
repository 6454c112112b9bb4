"""Document scoring with an n-gram model smoothed by deleted interpolation (Jelinek-Mercer).

A token's probability is a mixture of the uniform distribution and its maximum-likelihood estimates
given 0, 1, 2, ... tokens of context. The mixture weights are bucketed by the length and count of
the longest observed context. They are fitted by expectation-maximisation on leave-one-out counts:
each training document in turn is removed from the counts and predicted from the rest.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import lengths_to_offsets, offsets_to_parent_indices
from tillhouse.llm.batches import map_groups
from tillhouse.llm.corpus import materialize_to_scratch, text_or_empty
from tillhouse.llm.ngram_counts import (
    Block,
    CountedCorpus,
    CountedNgrams,
    CorpusTotals,
    count_ngrams,
)

ORDER = 3
MAX_ORDER = 4
BLOCK_BYTES = 4 << 20

# Within each order, context counts are bucketed by powers of two.
_BUCKETS_PER_ORDER = 64
# Held-out estimates are quantised in log2 steps of 0.5; the last level represents probability zero.
_LEVELS = 128
_TOLERANCE = 1e-5


def score_documents(
    docs: DataFrame,
    train: Column | None = None,
    order: int = ORDER,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Score every row with a model trained on the rows where ``train`` is true (default: all).

    Texts are split on ASCII whitespace, with A-Z lowercased and an end token appended; a null or
    blank text has only the end token. Returns ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in
    training), ``train_tokens``, and two log10 probabilities: ``base_score`` from an add-one unigram
    model and ``score`` from the interpolated model. All out-of-vocabulary words are treated as a
    single word, so both scores are 0 when there are no training rows.
    """
    if not 1 <= order <= MAX_ORDER:
        raise ValueError(f"The order must be from 1 to {MAX_ORDER}")
    is_train = F.lit(True) if train is None else train.eqNullSafe(True)
    rows = docs.select(
        F.col("doc_id").cast("long"), text_or_empty(), is_train.alias("trains")
    )
    corpus = count_ngrams(rows, order, block_bytes)
    scores = corpus.map(
        partial(_score_block, totals=corpus.totals, weights=fit_weights(corpus)),
        "doc_id long, n_tokens long, n_known long, train_tokens long,"
        " base_score double, score double",
    )
    return materialize_to_scratch(
        scores, spent=[corpus.blocks, *corpus.answers_by_order]
    )


def fit_weights(corpus: CountedCorpus) -> np.ndarray:
    """Fit one row of mixture weights per bucket: the uniform weight, then one per n-gram order.

    Buckets with no held-out tokens weight all their available estimates equally.
    """
    bucket_orders = (
        np.arange((corpus.order + 1) * _BUCKETS_PER_ORDER) // _BUCKETS_PER_ORDER
    )
    weights = (np.arange(corpus.order + 1) <= bucket_orders[:, None]) / (
        bucket_orders[:, None] + 1
    )
    count_fn = partial(_count_held_out, totals=corpus.totals)
    partial_counts = corpus.map(count_fn, "bucket int, levels long, n long")
    held_out = partial_counts.groupBy("bucket", "levels").agg(F.sum("n").alias("n"))
    fit_fn = partial(
        _fit_bucket, order=corpus.order, uniform=1 / (corpus.totals.vocabulary + 1)
    )
    # Materializing this small result frees the large upstream shuffle; collect() alone would not.
    fitted = materialize_to_scratch(
        map_groups(held_out, "bucket", fit_fn, "bucket int, weights array<double>")
    )
    for bucket, bucket_weights in fitted.collect():
        weights[bucket, : len(bucket_weights)] = bucket_weights
    return weights


def maximise_likelihood(estimates: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Fit mixture weights for the columns of ``estimates`` by EM, weighting rows by ``counts``.

    Each column gets a pseudocount of one so that no weight reaches zero.
    """
    weights = np.full(estimates.shape[1], 1 / estimates.shape[1])
    while True:
        expected_counts = 1 + weights * ((counts / (estimates @ weights)) @ estimates)
        prev_weights = weights
        weights = expected_counts / expected_counts.sum()
        if np.abs(weights - prev_weights).max() < _TOLERANCE:
            return weights


def _estimate_probabilities(
    block: Block, counts: list[np.ndarray], tokens: np.ndarray | int, num_docs: int
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return each token's bucket and its maximum-likelihood estimate at each order.

    Every n-gram has a successor unless it ends a document, so a context's count equals the count of
    the (n-1)-gram ending at the previous token.
    """
    context_counts = [np.broadcast_to(tokens, len(block.tokens))]
    context_counts += [
        block.previous(lower_order, num_docs) for lower_order in counts[:-1]
    ]
    buckets = np.zeros(len(block.tokens), np.int64)
    for order, context_count in enumerate(context_counts, 1):
        buckets = np.where(
            context_count > 0,
            order * _BUCKETS_PER_ORDER + np.frexp(context_count)[1],
            buckets,
        )
    return buckets, [
        count / np.maximum(context_count, 1)
        for count, context_count in zip(counts, context_counts)
    ]


def _count_held_out(block: Block, counted: CountedNgrams, totals: CorpusTotals):
    """Build a histogram of the training tokens' leave-one-document-out probability estimates."""
    doc_indices = offsets_to_parent_indices(lengths_to_offsets(block.lengths))
    is_train = np.repeat(block.trains, block.lengths)
    other_doc_counts = []
    for ngram_ids, counts in counted:
        _, inverse, in_doc_counts = np.unique(
            doc_indices << 32 | ngram_ids, return_inverse=True, return_counts=True
        )
        other_doc_counts.append(counts - in_doc_counts[inverse] * is_train)
    other_doc_tokens = totals.tokens - block.lengths[doc_indices] * is_train
    cells, estimates = _estimate_probabilities(
        block, other_doc_counts, other_doc_tokens, totals.documents - 1
    )
    for estimate in estimates:
        level = np.rint(-2 * np.log2(np.maximum(estimate, 2 ** -((_LEVELS - 1) / 2))))
        cells = cells * _LEVELS + level.astype(np.int64)
    cells, counts = np.unique(cells[is_train], return_counts=True)
    return *np.divmod(cells, _LEVELS ** len(estimates)), counts


def _fit_bucket(cells: pa.RecordBatch, order: int, uniform: float):
    cells = cells.sort_by("levels")
    bucket_order = cells["bucket"][0].as_py() // _BUCKETS_PER_ORDER
    levels = np.unravel_index(cells["levels"].to_numpy(), [_LEVELS] * order)[
        :bucket_order
    ]
    estimates = [
        np.where(level < _LEVELS - 1, 2 ** (-level / 2), 0) for level in levels
    ]
    components = np.column_stack([np.full(len(cells), uniform), *estimates])
    return cells["bucket"][:1], [maximise_likelihood(components, cells["n"].to_numpy())]


def _score_block(
    block: Block, counted: CountedNgrams, totals: CorpusTotals, weights: np.ndarray
):
    counts = [counts for _, counts in counted]
    buckets, estimates = _estimate_probabilities(
        block, counts, totals.tokens, totals.documents
    )
    components = [1 / (totals.vocabulary + 1), *estimates]
    interpolated_probs = sum(
        weights[buckets, i] * component for i, component in enumerate(components)
    )
    add_one_probs = (counts[0] + 1) / (totals.tokens + totals.vocabulary + 1)
    per_token = (
        (counts[0] > 0).astype(np.int64),
        np.log10(add_one_probs),
        np.log10(interpolated_probs),
    )
    n_known, base_score, score = (
        np.add.reduceat(x, lengths_to_offsets(block.lengths)[:-1]) for x in per_token
    )
    return (
        block.doc_ids,
        block.lengths,
        n_known,
        np.full(len(n_known), totals.tokens),
        base_score,
        score,
    )
