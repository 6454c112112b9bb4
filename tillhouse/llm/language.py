"""Language identification with bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of its characteristic n-grams. The filters share their hash
functions and are stored with one bit per language in each slot, so ANDing a few probes gives a
bitmask of all languages that contain an n-gram. A text's hits are counted per language and
corrected for each filter's false positive rate, and the highest-scoring language is predicted.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.batches import map_blocks, map_groups
from tillhouse.llm.corpus import materialize_to_scratch, text_or_empty, texts
from tillhouse.storage.workspace import release

UNDETERMINED = "und"
NGRAM_ORDERS = (2, 3, 5)
# Together, these limits cap the broadcast filters at 256 MB.
MAX_LANGUAGES = 512
MAX_SLOT_BITS = 22

# Odd hash multipliers: one per Bloom filter probe, and one for the rolling n-gram hash.
_PROBE_MULTIPLIERS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], np.uint32)
_ROLLING_HASH_MULTIPLIER = np.uint32(0x27D4EB2F)
_BYTE_TO_BITS = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(float)
_CHUNK_SIZE = 1 << 17


@dataclass(frozen=True)
class LanguageFilters:
    """Bit-sliced Bloom filters, with languages ordered from most to least frequent.

    Bit ``i % 8`` of ``planes[i // 8]`` holds the filter for ``languages[i]``.
    """

    languages: tuple[str, ...]
    planes: np.ndarray
    false_positive_rates: np.ndarray


def fit_filters(
    labelled: DataFrame,
    min_freq: float = 1e-6,
    min_freq_ratio: float = 0.5,
    slots_per_ngram: float = 10,
) -> LanguageFilters:
    """Fit the filters on ``text`` and ``lang``, ignoring rows with no label or no letters.

    An n-gram is added to a language's filter if its relative frequency in that language is at least
    ``min_freq``, which bounds the filter's size, and at least ``min_freq_ratio`` times its highest
    relative frequency in any language, which excludes quotations and mislabelled text.
    """
    examples = labelled.select(F.col("lang").cast("string"), text_or_empty()).dropna()
    partial_counts = map_blocks(
        examples, _count_ngrams, "lang string, ngram long, n long", 2 << 20
    )
    counts = materialize_to_scratch(
        partial_counts.groupBy("lang", "ngram").agg(F.sum("n").alias("n"))
    )
    totals = counts.groupBy("lang").agg(F.sum("n").alias("total"))
    ranked = totals.orderBy(F.desc("total"), "lang").take(MAX_LANGUAGES + 1)
    if len(ranked) > MAX_LANGUAGES:
        raise ValueError(
            f"The column lang has more than {MAX_LANGUAGES} different values"
        )

    freqs = counts.join(F.broadcast(totals), "lang").withColumn(
        "share", F.expr("n / total")
    )
    max_freq = F.max("share").over(Window.partitionBy("ngram"))
    threshold = F.greatest(F.lit(min_freq), min_freq_ratio * max_freq)
    profiles = materialize_to_scratch(
        freqs.withColumn("bar", threshold)
        .filter("share >= bar")
        .select("lang", "ngram")
    )
    max_ngrams = profiles.groupBy("lang").count().agg(F.max("count")).first()[0] or 0
    num_slots = 1 << min(
        MAX_SLOT_BITS, max(6, int(max_ngrams * slots_per_ngram).bit_length())
    )
    filters = _bit_slice_filters(
        [row.lang for row in ranked], _build_filters(profiles, num_slots), num_slots
    )
    release(counts, profiles)
    return filters


def identify_language(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Predict each row's language from its text alone, without a shuffle.

    Returns ``doc_id``, ``lang_pred`` and ``score``, the estimated fraction of the text's n-grams
    that are characteristic of that language. Ties go to the more frequent language. The result is
    ``und`` with score 0 if the text has no letters or the filters contain no languages.
    """
    broadcast_planes = docs.sparkSession.sparkContext.broadcast(filters.planes)
    labels = np.array([*filters.languages, UNDETERMINED], object)
    fp_rates = filters.false_positive_rates

    def predict_block(block: pa.RecordBatch):
        hits, totals = _count_hits(block["text"].to_pylist(), broadcast_planes.value)
        hit_rates = hits[:, : len(fp_rates)] / np.maximum(totals, 1)[:, None]
        scores = np.clip((hit_rates - fp_rates) / np.maximum(1 - fp_rates, 1e-9), 0, 1)
        scores = np.column_stack([scores, np.zeros(len(block))])
        label_indices = np.where(totals > 0, scores.argmax(axis=1), len(fp_rates))
        yield block["doc_id"], labels[label_indices], scores.max(axis=1)

    return map_blocks(
        texts(docs), predict_block, "doc_id long, lang_pred string, score double"
    )


def _iter_ngram_hashes(
    strings: Sequence[str],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield chunks of document indices and n-gram hashes as parallel arrays.

    Texts are normalised to lowercase alphabetic words, delimited and padded by single separators.
    """
    padded = "".join(f" {text} " for text in strings)
    codepoints = np.frombuffer(padded.encode("utf-32-le"), np.uint32)
    char_map = np.zeros(codepoints.max() + 1, np.uint32)
    char_map[codepoints] = 1
    for codepoint in np.flatnonzero(char_map):
        char_map[codepoint] = (
            ord(chr(codepoint).lower()[0]) if chr(codepoint).isalpha() else 0
        )
    codepoints = char_map[codepoints]
    doc_indices = np.repeat(
        np.arange(len(strings), dtype=np.int32), [len(s) + 2 for s in strings]
    )
    keep_mask = np.ones(len(codepoints), bool)
    keep_mask[1:] = ((codepoints[1:] | codepoints[:-1]) != 0) | (
        doc_indices[1:] != doc_indices[:-1]
    )
    codepoints = codepoints[keep_mask]
    doc_indices = doc_indices[keep_mask]

    for start in range(0, len(codepoints), _CHUNK_SIZE):
        hashes = np.ones(_CHUNK_SIZE, np.uint32)
        for order in range(1, max(NGRAM_ORDERS) + 1):
            ends = slice(start + order - 1, start + order - 1 + _CHUNK_SIZE)
            hashes = (
                hashes[: len(codepoints[ends])] + codepoints[ends]
            ) * _ROLLING_HASH_MULTIPLIER
            hashes ^= hashes >> 15
            if order in NGRAM_ORDERS:
                within_doc = (
                    doc_indices[ends] == doc_indices[start : start + len(hashes)]
                )
                yield doc_indices[ends][within_doc], hashes[within_doc]


def _count_ngrams(block: pa.RecordBatch):
    for language in block["lang"].unique():
        strings = block["text"].filter(pc.equal(block["lang"], language)).to_pylist()
        hashes = np.concatenate([hashes for _, hashes in _iter_ngram_hashes(strings)])
        ngrams, counts = np.unique(hashes, return_counts=True)
        yield pa.repeat(language, len(ngrams)), ngrams, counts


def _probe_indices(hashes: np.ndarray, num_slots: int) -> list[np.ndarray]:
    shift = 33 - num_slots.bit_length()
    return [
        ((hashes * multiplier) >> shift).astype(np.intp)
        for multiplier in _PROBE_MULTIPLIERS
    ]


def _build_filters(profiles: DataFrame, num_slots: int) -> dict[str, bytes]:
    def build_bloom_filter(group: pa.RecordBatch):
        bits = np.zeros(num_slots, bool)
        bits[
            np.concatenate(
                _probe_indices(group["ngram"].to_numpy().astype(np.uint32), num_slots)
            )
        ] = True
        return group["lang"][:1], [np.packbits(bits).tobytes()]

    return dict(
        map_groups(
            profiles, "lang", build_bloom_filter, "lang string, bits binary"
        ).collect()
    )


def _bit_slice_filters(
    languages: list[str], packed_filters: dict[str, bytes], num_slots: int
) -> LanguageFilters:
    planes = np.zeros(((len(languages) + 7) // 8, num_slots), np.uint8)
    fp_rates = np.zeros(len(languages))
    for i, language in enumerate(languages):
        if language in packed_filters:
            bits = np.unpackbits(np.frombuffer(packed_filters[language], np.uint8))
            planes[i // 8] |= bits << (i % 8)
            fp_rates[i] = bits.mean() ** len(_PROBE_MULTIPLIERS)
    return LanguageFilters(tuple(languages), planes, fp_rates)


def _count_hits(
    strings: Sequence[str], planes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's hit count per filter and its total n-gram count."""
    mask_counts = np.zeros((len(strings), len(planes), 256))
    totals = np.zeros(len(strings), np.int64)
    for doc_indices, hashes in _iter_ngram_hashes(strings):
        totals += np.diff(
            np.searchsorted(doc_indices, np.arange(len(strings) + 1, dtype=np.int32))
        )
        probes = _probe_indices(hashes, planes.shape[1])
        for i, plane in enumerate(planes):
            masks = reduce(np.bitwise_and, (plane[slots] for slots in probes))
            counts = np.bincount(doc_indices << 8 | masks, minlength=len(strings) << 8)
            mask_counts[:, i] += counts.reshape(-1, 256)
    return (mask_counts @ _BYTE_TO_BITS).reshape(len(strings), -1), totals
