"""Exact deduplication using an extendible hash index (Fagin et al., 1979) on shared storage.

1. Each task hashes and deduplicates its own partition, emitting one entry per distinct text. This
   limits skew: even a text that makes up a third of the corpus costs only one entry per task.
2. A directory maps the leading bits of a hash key to a bucket. Buckets over capacity are split, and
   the directory doubles whenever a bucket's local depth would exceed the global depth.
3. Each bucket is a key range processed by one task, which chains entries with the same key,
   compares their bytes, and writes the bucket's file. Hash collisions never cause false matches.
"""

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.batches import map_blocks
from tillhouse.llm.corpus import (
    WHITESPACE,
    with_row_id,
    required_partitions,
    materialize_to_scratch,
    exclude_rows,
)
from tillhouse.operators.joins import skew_safe_join

BUCKET_BYTES = 32 << 20
KEY_BITS = 64
# The directory is broadcast, so it is capped at 2 ** MAX_DEPTH entries, enough for 128 TB. Beyond
# that, buckets exceed their capacity, which is safe because tasks read them as sorted streams.
MAX_DEPTH = 22

_ENTRY_OVERHEAD_BYTES = 32
_SPARE_BITS = 3


@dataclass(frozen=True)
class Directory:
    """Hash directory: ``buckets[p]`` is the bucket for keys whose top ``depth`` bits are ``p``."""

    depth: int
    buckets: np.ndarray

    @property
    def bucket_count(self) -> int:
        """The number of buckets, which are numbered in key order."""
        return int(self.buckets[-1]) + 1


def grow_directory(prefix_sizes: np.ndarray, capacity: int) -> Directory:
    """Split buckets until each one fits within ``capacity`` or cannot be split further.

    ``prefix_sizes`` holds the size in bytes of each key prefix at the maximum allowed depth.
    """
    buckets = np.zeros(1, np.int64)
    while True:
        slot_sizes = prefix_sizes.reshape(len(buckets), -1).sum(axis=1)
        over_capacity = np.bincount(buckets, slot_sizes) > capacity
        slot_counts = np.bincount(buckets)
        if (should_split := over_capacity & (slot_counts > 1)).any():
            fanout = 1 + should_split
            buckets = np.repeat(
                np.arange(fanout.sum()), np.repeat(slot_counts // fanout, fanout)
            )
        elif over_capacity.any() and len(buckets) < len(prefix_sizes):
            buckets = np.repeat(buckets, 2)
        else:
            return Directory(len(buckets).bit_length() - 1, buckets)


def find_exact_duplicates(
    docs: DataFrame, bucket_bytes: int = BUCKET_BYTES, key_bits: int = KEY_BITS
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each row.

    Texts are compared and hashed with ASCII whitespace removed, so null, empty and blank texts form
    one group. Exactly one row per group is kept, even among identical rows: the one with the most
    code points, with ties broken by row id. The result does not depend on ``bucket_bytes`` (the
    bucket capacity) or ``key_bits`` (the hash width).
    """
    return _flag_duplicates(with_row_id(docs), bucket_bytes, key_bits).drop("row_id")


def drop_exact_duplicates(
    docs: DataFrame, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Return the rows that ``find_exact_duplicates`` keeps, with all their original columns."""
    rows = with_row_id(docs)
    return exclude_rows(
        rows, _flag_duplicates(rows, bucket_bytes, KEY_BITS).filter("NOT kept")
    )


def _flag_duplicates(rows: DataFrame, bucket_bytes: int, key_bits: int) -> DataFrame:
    locally_deduped = materialize_to_scratch(
        _deduplicate_within_partitions(rows, key_bits)
    )
    entries = locally_deduped.filter("row_id = head").select(
        "row_id", "key", "size", "content"
    )
    index = _build_index(entries, _plan_directory(entries, bucket_bytes))

    head_to_group = index.select(
        F.col("row_id").alias("head"), F.col("head").alias("group")
    )
    members = locally_deduped.join(head_to_group, "head")
    groups = members.groupBy("group").agg(
        F.count("*").alias("group_size"),
        F.min(F.struct(-F.col("n_chars"), "row_id", "doc_id")).alias("best"),
    )
    flagged = skew_safe_join(members, groups, "group").select(
        "row_id",
        "doc_id",
        F.col("best.doc_id").alias("keep_id"),
        "group_size",
        (F.col("row_id") == F.col("best.row_id")).alias("kept"),
        "text_sha256",
    )
    return materialize_to_scratch(flagged, spent=[locally_deduped, index])


def _deduplicate_within_partitions(rows: DataFrame, key_bits: int) -> DataFrame:
    stripped_text = reduce(
        lambda text, char: F.replace(text, F.lit(char)), WHITESPACE, F.col("text")
    )
    normalised = rows.select(
        "row_id",
        "doc_id",
        F.length("text").alias("n_chars"),
        stripped_text.cast("binary").alias("content"),
    )
    hashed = normalised.withColumns(
        {
            "key": F.shiftleft(F.xxhash64("content"), 64 - key_bits),
            "size": F.length("content") + _ENTRY_OVERHEAD_BYTES,
            "text_sha256": F.sha2("content", 256),
        }
    )
    return _assign_first_occurrence(hashed)


def _plan_directory(entries: DataFrame, bucket_bytes: int) -> Directory:
    min_buckets = required_partitions(
        entries.agg(F.sum("size")).first()[0], bucket_bytes
    )
    depth = min(MAX_DEPTH, min_buckets.bit_length() + _SPARE_BITS)
    prefixes, sizes = (
        entries.groupBy(_key_prefix(depth)).agg(F.sum("size")).toArrow().columns
    )
    prefix_sizes = np.zeros(1 << depth, np.int64)
    prefix_sizes[prefixes.to_numpy()] = sizes.to_numpy()
    return grow_directory(prefix_sizes, bucket_bytes)


def _build_index(entries: DataFrame, directory: Directory) -> DataFrame:
    """Write entries partitioned by bucket and sorted by key, each linked to its first occurrence."""
    bucket_lookup = pa.table(
        {"prefix": np.arange(1 << directory.depth), "bucket": directory.buckets}
    )
    bucketed = (
        entries.withColumn("prefix", _key_prefix(directory.depth))
        .join(
            F.broadcast(entries.sparkSession.createDataFrame(bucket_lookup)), "prefix"
        )
        .select("bucket", "key", "row_id", "content")
        .repartitionById(directory.bucket_count, F.col("bucket").cast("int"))
    )
    return materialize_to_scratch(
        _assign_first_occurrence(bucketed).drop("content"), partitionBy="bucket"
    )


def _key_prefix(depth: int) -> Column:
    return F.shiftrightunsigned("key", 64 - depth) if depth else F.lit(0).cast("long")


def _assign_first_occurrence(entries: DataFrame) -> DataFrame:
    """Add ``head``, the id of the first row in the partition with identical content.

    ``content`` is set to null on all but the first occurrence.
    """
    chain_key, chain = None, []

    def find_head_id(key: int, content: bytes, row_id: int) -> int:
        nonlocal chain_key, chain
        if key != chain_key:
            chain_key, chain = key, []
        for seen_content, seen_id in chain:
            if seen_content == content:
                return seen_id
        chain.append((content, row_id))
        return row_id

    def assign_head_ids(block: pa.RecordBatch):
        keys, contents, row_ids = (
            block[name].to_pylist() for name in ("key", "content", "row_id")
        )
        head_ids = list(map(find_head_id, keys, contents, row_ids))
        head_contents = [
            c if row_id == head_id else None
            for c, row_id, head_id in zip(contents, row_ids, head_ids)
        ]
        yield *block.drop_columns("content").columns, head_contents, head_ids

    schema = f"{entries.drop('content').schema.toNullable().toDDL()}, content binary, head long"
    ordered = entries.sortWithinPartitions("key", "row_id")
    return map_blocks(ordered, assign_head_ids, schema, sized_by="content")
