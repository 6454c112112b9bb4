"""Queries that run each operator with production settings on a directory's ``documents`` table.

Trained operators hold out one fold of the documents for evaluation, selected by a checksum of the
ID and flagged ``held_out``. Large outputs are reported as digests.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm import bpe, language, quality, toxicity
from tillhouse.llm.corpus import read_documents, read_table, tokenizer_file
from tillhouse.llm.exact_dedup import find_exact_duplicates
from tillhouse.llm.language_model import score_documents
from tillhouse.llm.licenses import scan_licenses
from tillhouse.llm.near_dedup import find_near_duplicates
from tillhouse.llm.near_links import SimilarityConfig
from tillhouse.llm.packing import pack
from tillhouse.llm.repeats import find_repeats
from tillhouse.llm.tokens import DocumentEncoder

END_OF_DOCUMENT_ID = 2


def in_fold(n_folds: int, fold: int) -> Column:
    """Check if the CRC-32 of ``doc_id`` as a string is ``fold`` modulo ``n_folds``; false for null."""
    remainder = F.crc32(F.col("doc_id").cast("string")) % n_folds
    return remainder.eqNullSafe(fold).alias("held_out")


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on two thirds of the documents."""
    docs = read_documents(spark, sf_dir)
    held_out = in_fold(3, 1)
    filters = language.fit_filters(docs.filter(~held_out))
    predictions = language.identify_language(docs, filters)
    return predictions.select("doc_id", held_out, "lang_pred", "score")


def token_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's byte-level token count and digests of its IDs and decoded text."""
    vocabulary = bpe.load_vocabulary(tokenizer_file("byte_bpe_50k.tiktoken"))
    encoded = bpe.encode(read_documents(spark, sf_dir), vocabulary, round_trip=True)
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def packing_encoder() -> DocumentEncoder:
    """Return the tokenizer used for sequence packing."""
    return DocumentEncoder(tokenizer_file("word_bpe_49k.json"), END_OF_DOCUMENT_ID)


def with_crc32(pieces: DataFrame) -> DataFrame:
    """Add ``ids_crc32``, the CRC-32 of each packed piece's token IDs."""
    checksum = F.crc32("ids").alias("ids_crc32")
    layout_columns = ("doc_tokens", "sequence_id", "offset")
    return pieces.select("doc_id", "start", "length", checksum, *layout_columns, "ids")


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed 4,096-token sequences."""
    return with_crc32(pack(read_documents(spark, sf_dir), packing_encoder())).drop(
        "ids"
    )


def exact_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group documents that differ only in whitespace and identify the one to keep."""
    return find_exact_duplicates(read_documents(spark, sf_dir))


def license_findings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the licenses mentioned in each document and their locations."""
    return scan_licenses(read_documents(spark, sf_dir)).drop("detections")


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the standard rules."""
    docs = read_documents(spark, sf_dir)
    return quality.assess_quality(docs, quality.plan_cascade(docs)).drop("rejected_by")


def repeated_bytes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's bytes that repeat an earlier 100-byte window, and hash the remainder."""
    return find_repeats(read_documents(spark, sf_dir)).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("remainder")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("remainder", 256).alias("kept_sha256"),
    )


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's log10 probability under models trained on 6/7 of the documents."""
    held_out = in_fold(7, 2)
    scores = score_documents(read_documents(spark, sf_dir), train=~held_out)
    return scores.select("doc_id", held_out, *scores.columns[1:])


def toxicity_lexicon(spark: SparkSession, sf_dir: str) -> toxicity.Lexicon:
    """Train the toxicity lexicon on three quarters of the ``labels`` table."""
    labels = read_table(spark, sf_dir, "labels").filter(~_toxicity_fold())
    return toxicity.learn_lexicon(read_documents(spark, sf_dir), labels)


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's toxicity score and its prediction at the default threshold."""
    scores = toxicity.score_toxicity(
        read_documents(spark, sf_dir), toxicity_lexicon(spark, sf_dir)
    )
    return scores.select("doc_id", _toxicity_fold(), "score", "predicted")


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group near duplicates using an 80% Jaccard threshold on four-word shingles."""
    return find_near_duplicates(
        read_documents(spark, sf_dir), SimilarityConfig(width=4, percent=80)
    )


def _toxicity_fold() -> Column:
    return in_fold(4, 2)
