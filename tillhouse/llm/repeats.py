"""Exact substring deduplication using sharded run-length indexes.

1. Split texts into phrases, keyed so that identical windows share a key (see ``phrases``).
2. Drop keys that occur only once. They cannot match anything, so their bytes are never shuffled.
3. Split hot keys, i.e. keys with more bytes than fit in a slab (typically boilerplate), by
   deduplicating their phrases and re-keying them on more of their content until they fit.
4. Build an r-index per slab of phrases and use its matching statistics to find repeated windows.

The result is exact: hashes are used only for partitioning, and matches compare the actual bytes.
"""

from collections.abc import Callable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.arrays import lengths_to_offsets, run_offsets
from tillhouse.llm.batches import (
    flatten_list_array,
    map_blocks,
    map_groups,
    split_by_size,
)
from tillhouse.llm.corpus import (
    WHITESPACE,
    broadcast_if_small,
    with_row_id,
    required_partitions,
    materialize_to_scratch,
)
from tillhouse.llm.phrases import anchor_length, extract_phrases, refine_phrases
from tillhouse.llm.run_length_index import MAX_SYMBOLS, RunLengthIndex

MIN_LENGTH = 100
SLAB_BYTES = 1 << 18

_SHARD_BYTES = 4 << 20
_SPAN_SCHEMA = "row_id long, start int, length int"


def find_repeats(
    docs: DataFrame, min_length: int = MIN_LENGTH, slab_bytes: int = SLAB_BYTES
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, the repeated ``spans`` and the ``remainder`` for each row.

    ``spans`` are the maximal UTF-8 byte ranges (``start``, ``end``) covered by substrings of
    ``min_length`` bytes that also start in an earlier row, or earlier in the same row.
    ``remainder`` holds all other bytes. Matches never cross documents, so texts that are null or
    shorter than ``min_length`` have no spans. Among duplicate rows, the first is kept intact.
    ``slab_bytes`` affects only the execution plan, not the result.
    """
    return _with_spans(with_row_id(docs), min_length, slab_bytes).select(
        "doc_id",
        F.octet_length("text").cast("long").alias("n_bytes"),
        "spans",
        _text_outside_spans(b"".join).alias("remainder"),
    )


def remove_repeats(
    docs: DataFrame, min_length: int = MIN_LENGTH, length_column: str | None = None
) -> DataFrame:
    """Remove the spans reported by ``find_repeats`` from ``text``.

    Partially removed UTF-8 characters are dropped, as are rows left with only whitespace. Rows
    without repeats are unchanged, even if null or blank. For modified rows, ``length_column``
    (if given) is set to the remaining character count.
    """

    def join_valid_utf8(parts: list[bytes]) -> bytes:
        return "".join(part.decode(errors="ignore") for part in parts).encode()

    spans_df = _with_spans(with_row_id(docs), min_length, SLAB_BYTES)
    remainder_df = spans_df.withColumn(
        "rest", _text_outside_spans(join_valid_utf8).cast("string")
    )
    updated_row = F.col("row").withField("text", F.col("rest"))
    if length_column:
        length = F.length("rest").cast(docs.schema[length_column].dataType)
        updated_row = updated_row.withField(length_column, length)
    output_rows = F.when(F.size("spans") == 0, F.array("row")).when(
        F.col("rest").rlike(f"[^{WHITESPACE}]"), F.array(updated_row)
    )
    return remainder_df.select(F.inline(output_rows))


def _with_spans(df: DataFrame, window: int, slab_bytes: int) -> DataFrame:
    if not 1 <= window <= slab_bytes <= MAX_SYMBOLS // 4:
        raise ValueError(
            f"Expected 1 <= min_length <= slab_bytes <= {MAX_SYMBOLS // 4}"
        )
    texts = df.select("row_id", "text")
    unique_phrases = materialize_to_scratch(_unique_phrases(texts, window))
    schema = f"{_SPAN_SCHEMA}, anchor int, key long, bytes binary"
    candidates = texts.join(unique_phrases, "row_id", "left")
    phrases = materialize_to_scratch(
        map_blocks(candidates, partial(_shared_phrases, window=window), schema)
    )

    scratch = [unique_phrases, phrases]
    balanced_df, duplicate_dfs = _split_hot_keys(
        phrases.filter("key IS NOT NULL"), window, slab_bytes, scratch
    )
    n_shards = required_partitions(
        phrases.agg(F.sum("length")).first()[0], _SHARD_BYTES
    )
    sharded_df = balanced_df.drop("anchor").withColumn(
        "shard", F.pmod("key", F.lit(n_shards))
    )
    matches = map_groups(
        sharded_df,
        "shard",
        lambda shard: _find_repeated_spans(shard, window, slab_bytes),
        _SPAN_SCHEMA,
    )
    raw_spans = _union(
        [matches, phrases.filter("key IS NULL"), *duplicate_dfs], matches.columns
    )
    spans = materialize_to_scratch(_merge_spans(raw_spans), spent=scratch)
    empty_spans = F.array().cast(spans.schema["spans"].dataType)
    return df.join(spans, "row_id", "left").withColumn(
        "spans", F.coalesce("spans", empty_spans)
    )


def _unique_phrases(texts: DataFrame, window: int) -> DataFrame:
    """Return the indices of each text's phrases whose key occurs only once in the corpus."""

    def extract_keys(block: pa.RecordBatch):
        phrases = extract_phrases(block["text"], window)
        phrase_indices = np.arange(len(phrases.owners)) - np.searchsorted(
            phrases.owners, phrases.owners
        )
        yield phrases.keys, block["row_id"].take(phrases.owners), phrase_indices

    return (
        map_blocks(texts, extract_keys, "key long, row_id long, number int")
        .groupBy("key")
        .agg(
            F.count("*").alias("n"),
            F.min("row_id").alias("row_id"),
            F.min("number").alias("at"),
        )
        .filter("n = 1")
        .repartition("row_id")
        .groupBy("row_id")
        .agg(F.sort_array(F.collect_list("at")).alias("unique"))
    )


def _shared_phrases(block: pa.RecordBatch, window: int):
    """Yield the candidate phrases that may contain repeats.

    Periodic text produces the same phrase every few bytes, so phrases are deduplicated within each
    block. Only the first occurrence is indexed; the rest are emitted as spans with no key or bytes.
    """
    block = block.sort_by("row_id")
    phrases = extract_phrases(block["text"], window)
    row_ids = block["row_id"].to_numpy()
    phrase_indices, offsets = flatten_list_array(block["unique"].fill_null([]))
    phrase_offsets = np.searchsorted(phrases.owners, np.arange(len(block)))
    unique_indices = np.repeat(phrase_offsets, np.diff(offsets)) + phrase_indices
    columns = (
        phrases.owners,
        phrases.starts,
        phrases.lengths,
        phrases.anchors,
        phrases.keys,
    )
    text_indices, starts, lengths, anchors, keys = (
        np.delete(column, unique_indices) for column in columns
    )

    byte_ranges = zip(
        text_indices.tolist(), starts.tolist(), (starts + lengths).tolist()
    )
    contents = pa.array(
        [phrases.texts[i][start:end] for i, start, end in byte_ranges], pa.binary()
    )
    first_indices = np.unique(contents.dictionary_encode().indices, return_index=True)[
        1
    ]
    spans = (row_ids[text_indices], starts, lengths)
    yield *(column[first_indices] for column in (*spans, anchors, keys)), contents.take(
        first_indices
    )
    duplicate_spans = _coalesce_overlaps(
        *(np.delete(column, first_indices) for column in spans)
    )
    yield *duplicate_spans, *[pa.nulls(len(duplicate_spans[0]))] * 3


def _split_hot_keys(
    phrases: DataFrame, window: int, slab_bytes: int, scratch: list[DataFrame]
) -> tuple[DataFrame, list[DataFrame]]:
    """Split hot keys until each fits in a slab; return the phrases and the removed duplicates."""
    balanced_dfs, duplicate_dfs = [], []
    for band_width in _band_widths(window):
        key_sizes = phrases.groupBy("key").agg(F.sum("length").alias("load"))
        scratch.append(
            hot_keys := materialize_to_scratch(
                key_sizes.filter(F.col("load") > slab_bytes).select("key")
            )
        )
        if hot_keys.isEmpty():
            break
        hot_keys = broadcast_if_small(hot_keys)
        balanced_dfs.append(phrases.join(hot_keys, "key", "left_anti"))
        hot_phrases = phrases.join(hot_keys, "key", "left_semi")
        first_occurrence = F.min(F.struct("row_id", "start", "length", "anchor")).alias(
            "first"
        )
        deduped_df = (
            hot_phrases.groupBy("key", "bytes")
            .agg(first_occurrence)
            .select("first.*", "key", "bytes")
        )
        scratch.append(deduped_df := materialize_to_scratch(deduped_df))
        duplicate_dfs.append(
            hot_phrases.join(deduped_df, ["row_id", "start"], "left_anti")
        )
        phrases = refine_phrases(deduped_df, window, band_width)
    return _union([*balanced_dfs, phrases], phrases.columns), duplicate_dfs


def _band_widths(window: int) -> Iterator[int]:
    """Yield decreasing band widths. Width 1 is repeated to remove the duplicates it exposes."""
    width = (window - anchor_length(window)) // 2 + 1
    while width > 1:
        yield width
        width = -(-width // 6)
    yield from (1, 1)


def _find_repeated_spans(shard: pa.RecordBatch, window: int, slab_bytes: int):
    """Return the spans in a shard's phrases that match an earlier window with the same key."""
    shard = shard.sort_by([(name, "ascending") for name in ("key", "row_id", "start")])
    counts = np.diff(run_offsets(shard["key"].to_numpy()))
    shard = shard.filter(np.repeat(counts > 1, counts))
    key_offsets = lengths_to_offsets(counts[counts > 1])
    key_sizes = np.diff(lengths_to_offsets(shard["length"].to_numpy())[key_offsets])

    spans = [np.zeros((3, 0), np.int64)]
    for start_key, end_key in split_by_size(key_sizes, slab_bytes):
        slab = shard[key_offsets[start_key] : key_offsets[end_key]]
        phrase_indices, offsets = RunLengthIndex.build(
            slab["bytes"].to_pylist()
        ).repeated_windows(window)
        row_ids, starts = (
            slab[name].to_numpy()[phrase_indices] for name in ("row_id", "start")
        )
        spans.append(_coalesce_overlaps(row_ids, starts + offsets, window))
    return np.hstack(spans)


def _coalesce_overlaps(
    row_ids: np.ndarray, starts: np.ndarray, lengths: np.ndarray | int
):
    """Merge each span that extends the previous one into it, preserving the bytes covered."""
    ends = starts + lengths
    extends_previous = (
        (starts[:-1] <= starts[1:])
        & (starts[1:] <= ends[:-1])
        & (ends[:-1] <= ends[1:])
    )
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = (row_ids[1:] != row_ids[:-1]) | ~extends_previous
    return (
        row_ids[is_boundary[:-1]],
        starts[is_boundary[:-1]],
        ends[is_boundary[1:]] - starts[is_boundary[:-1]],
    )


def _merge_spans(spans: DataFrame) -> DataFrame:
    window_spec = Window.partitionBy("row_id").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    cumulative_window = window_spec.rowsBetween(Window.unboundedPreceding, 0)
    return (
        spans.withColumn("end", F.col("start") + F.col("length"))
        .withColumn("opens", F.col("start") > prev_max_end)
        .withColumn("span", F.count_if("opens").over(cumulative_window))
        .groupBy("row_id", "span")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy("row_id")
        .agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"))
    )


def _text_outside_spans(join_parts: Callable[[list[bytes]], bytes]) -> Column:
    @F.arrow_udf("binary")
    def remove_spans(texts: pa.Array, starts: pa.Array, ends: pa.Array) -> pa.Array:
        rows = zip(texts.cast(pa.binary()), starts.to_pylist(), ends.to_pylist())
        remainders = (
            join_parts(
                [
                    text[start:end]
                    for start, end in zip([0, *span_ends], [*span_starts, None])
                ]
            )
            for text, span_starts, span_ends in (
                (text.as_py(), *bounds) for text, *bounds in rows
            )
        )
        return pa.array(remainders, pa.binary(), size=len(texts))

    return remove_spans("text", "spans.start", "spans.end")


def _union(dfs: list[DataFrame], columns: list[str]) -> DataFrame:
    return reduce(DataFrame.union, (df.select(*columns) for df in dfs))
