"""Find links between similar shingle sets using LSH buckets of SetSketch bands.

Only the connected components are needed, so the pairs in a bucket are never fully enumerated:

1. Compare each member with the first member of its bucket. This takes linear time and connects
   near-duplicate groups of any size.
2. A bucket is unresolved if its other members are not all connected yet. Members outside its
   largest group are flagged ``outsider``, and unresolved buckets with the same largest group are
   merged.
3. Compare the outsiders with the rest of their bucket in tiles of bounded size. Each tile emits
   only the links that connect previously separate groups.
4. If a bucket has too many outsiders for step 3, for example because of shared boilerplate, first
   rebucket its members by their rarest shingles. Similar sets always share one of these (prefix
   filtering), so no links are lost.

Every comparison filters on the sketches' likelihood estimate before verifying the full sets.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm import set_sketch
from tillhouse.llm.arrays import lengths_to_offsets, concat_ranges
from tillhouse.llm.batches import (
    flatten_list_array,
    map_blocks,
    map_groups,
    to_list_array,
)
from tillhouse.llm.corpus import broadcast_if_small, materialize_to_scratch
from tillhouse.operators.joins import skew_safe_join

# Maximum probability that a pair at the threshold shares no band; far lower for more similar pairs.
FALSE_NEGATIVE_RATE = 1e-5
# A pair is verified unless its estimate is this many standard errors below the threshold.
_ESTIMATE_MARGIN = 5.5
# Fixed overhead per member, in shingles, added when sizing a tile.
_MEMBER_OVERHEAD = 500
# Tiling replicates each set once per probe block. Above this limit, prefix filtering shuffles less.
_MAX_PROBE_BLOCKS = 8


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle ``width`` in words, and the minimum Jaccard similarity for a link in ``percent``."""

    width: int = 5
    percent: int = 80

    def __post_init__(self):
        if self.width < 1 or not 10 <= self.percent <= 100:
            raise ValueError(
                "Expected a positive width and a similarity of 10 to 100 percent"
            )

    def holds(self, overlap, size_a, size_b):
        """Check if sets sharing ``overlap`` shingles meet the threshold. Takes arrays or columns."""
        return 100 * overlap >= self.percent * (size_a + size_b - overlap)

    def may_hold(self, a: np.ndarray, b: np.ndarray, size_a, size_b) -> np.ndarray:
        """Check if sets could meet the threshold, based on their sizes and sketches."""
        threshold = self.percent / 100
        std_error = math.sqrt(threshold * (1 - threshold) / set_sketch.NUM_REGISTERS)
        min_estimate = threshold - _ESTIMATE_MARGIN * max(
            std_error, 2 / set_sketch.NUM_REGISTERS
        )
        is_candidate = set_sketch.estimate_jaccard(a, b, size_a, size_b) >= min_estimate
        return is_candidate & self.holds(np.minimum(size_a, size_b), size_a, size_b)


def find_links(
    sketches: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    tile_shingles: int,
) -> DataFrame:
    """Return verified links (``a``, ``b``) with the same components as the full similarity graph.

    ``sketches`` holds ``row_id``, ``n_shingles`` and ``registers`` for distinct, non-empty sets.
    ``texts`` holds the ``text`` for each ``row_id``.
    """
    members = materialize_to_scratch(_bucket_members(sketches, similarity))
    candidate_ids = materialize_to_scratch(members.select("row_id").distinct())
    candidate_texts = texts.join(
        broadcast_if_small(candidate_ids), "row_id", "left_semi"
    )
    sets = materialize_to_scratch(
        _build_shingle_sets(candidate_texts, similarity.width)
    )

    other_members = members.filter("row_id <> first")
    pairs = other_members.select(
        F.col("first").alias("a"), F.col("row_id").alias("b")
    ).distinct()
    star_links = materialize_to_scratch(
        _verify_pairs(
            _filter_candidate_pairs(pairs, sets, similarity), sets, similarity
        )
    )

    # Sets with the same label are known to be connected.
    min_neighbors = star_links.groupBy(F.col("b").alias("row_id")).agg(
        F.min("a").alias("label")
    )
    block_fraction = F.least(
        (F.col("n_shingles") + _MEMBER_OVERHEAD) / tile_shingles, F.lit(1)
    )
    labels = materialize_to_scratch(
        sets.join(min_neighbors, "row_id", "left").select(
            "row_id",
            F.coalesce("label", "row_id").alias("label"),
            block_fraction.cast("decimal(8, 7)").alias("weight"),
        )
    )
    unresolved = materialize_to_scratch(_find_unresolved_buckets(other_members, labels))
    intermediates = [members, candidate_ids, sets, star_links, labels, unresolved]
    tile_members = _add_block_counts(unresolved)
    is_oversized = F.col("outsider_blocks") > _MAX_PROBE_BLOCKS
    if not (
        rebucket_ids := tile_members.filter(is_oversized).select("row_id")
    ).isEmpty():
        intermediates.append(
            prefixes := materialize_to_scratch(
                _rarest_shingles(sets, rebucket_ids, similarity)
            )
        )
        intermediates.append(
            rebucketed := materialize_to_scratch(
                _find_unresolved_buckets(prefixes, labels)
            )
        )
        tile_members = _add_block_counts(
            rebucketed.union(
                tile_members.filter(~is_oversized)[rebucketed.columns]
            ).distinct()
        )
    return materialize_to_scratch(
        star_links.union(_link_in_tiles(tile_members, sets, similarity)),
        spent=intermediates,
    )


def _bucket_members(sketches: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return ``bucket``, ``row_id`` and the bucket's ``first`` row, omitting singleton buckets."""
    band_width = set_sketch.choose_band_width(
        similarity.percent / 100, FALSE_NEGATIVE_RATE
    )
    bucket_keys = [
        F.xxhash64(
            F.lit(band),
            F.substring("registers", 2 * band * band_width + 1, 2 * band_width),
        )
        for band in range(set_sketch.NUM_REGISTERS // band_width)
    ]
    bands = sketches.select(F.explode(F.array(*bucket_keys)).alias("bucket"), "row_id")
    bucket_stats = bands.groupBy("bucket").agg(
        F.min("row_id").alias("first"), F.count("*").alias("n")
    )
    return skew_safe_join(bands, bucket_stats.filter("n > 1").drop("n"), "bucket")


def _build_shingle_sets(texts: DataFrame, width: int) -> DataFrame:
    def shingle_batch(batch: pa.RecordBatch):
        shingles, offsets = set_sketch.build_shingle_sets(batch["text"], width)
        registers = list(map(bytes, set_sketch.sketch(shingles, offsets)))
        sets = to_list_array(shingles.view(np.int64), offsets)
        yield batch["row_id"], np.diff(offsets), registers, sets

    schema = "row_id long, n_shingles long, registers binary, shingles array<long>"
    return map_blocks(texts, shingle_batch, schema)


def _join_pair_sets(pairs: DataFrame, sets: DataFrame, column: str) -> DataFrame:
    for side in "ab":
        side_sets = sets.select("row_id", "n_shingles", column).toDF(
            side, f"n_{side}", f"of_{side}"
        )
        pairs = skew_safe_join(pairs, side_sets, side)
    return pairs


def _filter_candidate_pairs(
    pairs: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    def filter_batch(batch: pa.RecordBatch):
        sizes = (batch["n_a"].to_numpy(), batch["n_b"].to_numpy())
        is_candidate = similarity.may_hold(
            _registers_to_matrix(batch["of_a"]),
            _registers_to_matrix(batch["of_b"]),
            *sizes,
        )
        yield batch.select(["a", "b"]).filter(is_candidate).columns

    return map_blocks(
        _join_pair_sets(pairs, sets, "registers"),
        filter_batch,
        "a long, b long",
        sized_by="of_a",
    )


def _verify_pairs(
    pairs: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    overlap = F.size(F.array_intersect("of_a", "of_b")).cast("long")
    is_match = F.exists(
        F.array(overlap), lambda n: similarity.holds(n, F.col("n_a"), F.col("n_b"))
    )
    return _join_pair_sets(pairs, sets, "shingles").filter(is_match).select("a", "b")


def _find_unresolved_buckets(members: DataFrame, labels: DataFrame) -> DataFrame:
    """Return members of multi-label buckets, rekeying each bucket by its highest-weight label."""
    labeled = members.select("bucket", "row_id").join(labels, "row_id")
    label_weights = labeled.groupBy("bucket", "label").agg(
        F.sum("weight").alias("weight")
    )
    bucket_stats = label_weights.groupBy("bucket").agg(
        F.count("*").alias("labels"),
        F.max(F.struct("weight", "label"))["label"].alias("heaviest"),
    )
    unresolved = skew_safe_join(labeled, bucket_stats.filter("labels > 1"), "bucket")
    return unresolved.selectExpr(
        "heaviest AS bucket", "row_id", "label", "weight"
    ).distinct()


def _add_block_counts(unresolved: DataFrame) -> DataFrame:
    """Add the ``outsider`` flag and each bucket's block counts for all members and for outsiders."""
    members = unresolved.withColumn("outsider", F.expr("label <> bucket"))
    block_counts = members.groupBy("bucket").agg(
        F.expr("int(ceil(sum(weight))) AS all_blocks"),
        F.expr("int(ceil(sum(weight) FILTER (WHERE outsider))) AS outsider_blocks"),
    )
    return skew_safe_join(members, block_counts, "bucket")


def _rarest_shingles(
    sets: DataFrame, chosen: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return each chosen set's rarest shingles as ``bucket`` keys for prefix filtering.

    The prefix has one more shingle than a similar set can be missing. Shingles that occur in only
    one chosen set cannot match and are omitted.
    """
    shingles = sets.join(chosen.distinct(), "row_id").select(
        "row_id", "n_shingles", F.explode("shingles").alias("bucket")
    )
    shared_counts = shingles.groupBy("bucket").count().filter("count > 1")
    frequency_rank = F.row_number().over(
        Window.partitionBy("row_id").orderBy(F.desc("count"), "bucket")
    )
    ranked = skew_safe_join(shingles, shared_counts, "bucket").withColumn(
        "n", frequency_rank
    )
    in_prefix = 100 * F.col("n").cast("long") >= similarity.percent * F.col(
        "n_shingles"
    )
    return ranked.filter(in_prefix).select("bucket", "row_id")


def _link_in_tiles(
    members: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Find links in tiles that pair a bucket's outsider (probe) and member (target) blocks."""

    def assign_tile(
        probe_block: Column, target_block: Column, is_probe: bool
    ) -> Column:
        tile_id = F.xxhash64(
            "bucket", probe_block.cast("int"), target_block.cast("int")
        )
        return F.struct(tile_id.alias("tile"), F.lit(is_probe).alias("probes"))

    def block_id(count_col: str) -> Column:
        return F.pmod(F.xxhash64("row_id"), count_col)

    def all_block_ids(count_col: str) -> Column:
        return F.sequence(F.lit(0), F.col(count_col) - 1)

    target_tiles = F.transform(
        all_block_ids("outsider_blocks"),
        lambda i: assign_tile(i, block_id("all_blocks"), False),
    )
    probe_tiles = F.transform(
        all_block_ids("all_blocks"),
        lambda j: assign_tile(block_id("outsider_blocks"), j, True),
    )
    assignments = F.when(
        F.col("outsider"), F.concat(target_tiles, probe_tiles)
    ).otherwise(target_tiles)
    tiles = members.join(sets, "row_id").select(
        F.inline(assignments), "row_id", "label", "outsider", "registers", "shingles"
    )
    return map_groups(
        tiles, "tile", lambda tile: _link_tile(tile, similarity), "a long, b long"
    )


def _link_tile(tile: pa.RecordBatch, similarity: SimilarityConfig):
    row_ids, labels, is_outsider, is_probe = (
        np.array(tile[name]) for name in ("row_id", "label", "outsider", "probes")
    )
    registers, (shingles, offsets) = _registers_to_matrix(
        tile["registers"]
    ), flatten_list_array(tile["shingles"])
    sizes, (unique_shingles, shingle_ids) = np.diff(offsets), np.unique(
        shingles, return_inverse=True
    )

    links = []
    for probe in np.flatnonzero(is_probe):
        should_compare = ~is_outsider | (row_ids < row_ids[probe])
        targets = np.flatnonzero(~is_probe & should_compare & (labels != labels[probe]))
        is_candidate = similarity.may_hold(
            registers[probe], registers[targets], sizes[probe], sizes[targets]
        )
        if not len(targets := targets[is_candidate]):
            continue
        in_probe = np.zeros(len(unique_shingles), bool)
        in_probe[shingle_ids[offsets[probe] : offsets[probe + 1]]] = True
        hits = in_probe[shingle_ids[concat_ranges(offsets[targets], sizes[targets])]]
        overlap = np.add.reduceat(
            hits, lengths_to_offsets(sizes[targets])[:-1], dtype=np.int64
        )
        for target in targets[similarity.holds(overlap, sizes[probe], sizes[targets])]:
            if labels[target] != labels[probe]:
                labels[labels == labels[target]] = labels[probe]
                links.append((row_ids[probe], row_ids[target]))
    return np.array(links, np.int64).reshape(-1, 2).T


def _registers_to_matrix(registers: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(registers.to_pylist()), "<u2").reshape(
        -1, set_sketch.NUM_REGISTERS
    )
