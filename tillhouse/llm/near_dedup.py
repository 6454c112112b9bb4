"""Near-duplicate detection using connected components of documents with similar shingle sets.

Documents with identical sets are first deduplicated to one representative, so a text enters the
LSH bands once however many copies it has. ``near_links`` finds the links between representatives.
"""

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm import set_sketch
from tillhouse.llm.batches import map_blocks
from tillhouse.llm.corpus import with_row_id, materialize_to_scratch, exclude_rows
from tillhouse.llm.near_links import SimilarityConfig, find_links
from tillhouse.operators.components import connected_components
from tillhouse.operators.joins import skew_safe_join

TILE_SHINGLES = 250_000


def find_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    tile_shingles: int = TILE_SHINGLES,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every row.

    Text is split on ASCII whitespace, and A to Z are lowercased. ``component_id`` is the ``doc_id``
    of the first row in the connected component. Only that row is kept, even among identical rows.
    Null or blank texts are never linked. Every link is verified against the full shingle sets; the
    false negative rate for a pair exactly at the threshold is below 1 in 100,000. ``tile_shingles``
    limits how much data a task compares at once.
    """
    return _find_duplicate_components(
        with_row_id(docs), similarity, tile_shingles
    ).drop("row_id")


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the first row of each group of near duplicates, preserving all columns."""
    rows = with_row_id(docs)
    return exclude_rows(
        rows,
        _find_duplicate_components(rows, similarity, TILE_SHINGLES).filter("NOT kept"),
    )


def _find_duplicate_components(
    rows: DataFrame, similarity: SimilarityConfig, tile_shingles: int
) -> DataFrame:
    sketches = materialize_to_scratch(_build_sketches(rows, similarity.width))
    first_row = F.min(F.struct("row_id", "doc_id", "n_shingles", "registers")).alias(
        "first"
    )
    first_by_digest = sketches.filter("n_shingles > 0").groupBy("digest").agg(first_row)
    representatives = materialize_to_scratch(
        first_by_digest.select("digest", "first.*")
    )

    links = find_links(
        representatives, rows.select("row_id", "text"), similarity, tile_shingles
    )
    components = connected_components(links)
    members = representatives.join(components.toDF("row_id", "component"), "row_id")
    row_key = F.struct("row_id", "doc_id")
    roots = members.groupBy("component").agg(F.min(row_key).alias("leader"))
    root_by_row = skew_safe_join(
        components.toDF("row_id", "component"), roots, "component"
    )
    root = F.coalesce("leader", row_key).alias("leader")
    root_by_digest = representatives.join(root_by_row, "row_id", "left").select(
        "digest", root
    )

    result = skew_safe_join(sketches, root_by_digest, "digest", "left").select(
        "row_id",
        "doc_id",
        "n_shingles",
        root["doc_id"].alias("component_id"),
        (root["row_id"] == F.col("row_id")).alias("kept"),
    )
    return materialize_to_scratch(
        result, spent=[sketches, representatives, links, components]
    )


def _build_sketches(rows: DataFrame, width: int) -> DataFrame:
    def sketch_batch(batch: pa.RecordBatch):
        shingles, offsets = set_sketch.build_shingle_sets(batch["text"], width)
        digests = [
            hashlib.sha256(shingle_set).digest()[:16]
            for shingle_set in np.split(shingles, offsets[1:-1])
        ]
        registers = list(map(bytes, set_sketch.sketch(shingles, offsets)))
        yield batch["row_id"], batch["doc_id"], np.diff(offsets), digests, registers

    schema = (
        "row_id long, doc_id long, n_shingles long, digest binary, registers binary"
    )
    return map_blocks(rows.select("row_id", "doc_id", "text"), sketch_batch, schema)
