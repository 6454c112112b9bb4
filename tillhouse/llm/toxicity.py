"""Lexicon-based toxicity scoring, using Aho-Corasick matching on normalized text.

The weighted lexicon is seeded with a short list of English insults and can be extended with words
and stems, in any language, learned from labelled documents.
"""

import math
import re
import unicodedata
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.batches import map_blocks
from tillhouse.llm.corpus import materialize_to_scratch, text_or_empty, texts
from tillhouse.llm.toxic_terms import (
    EXCEPTION_PHRASES,
    HOMOGLYPHS,
    SEED_WEIGHTS,
    SYMBOL_LETTERS,
)
from tillhouse.storage.workspace import release

THRESHOLD = 0.3
MAX_EXAMPLES_PER_LABEL = 5_000

# Added to every text's word count so that a single match does not flag a short text.
_SMOOTHING_WORDS = 110
# The match density (discounted weight per word) that gives a score of 0.5.
_MIDPOINT_DENSITY = 0.005
_STEM_LENGTHS = range(4, 9)
# Toxic-to-clean frequency ratios required to learn a term and to give it full weight.
_LEAST_RATIO, _FULL_RATIO = 10, 30
# Minimum log-likelihood ratio of a learned term's counts: per-label rates versus a pooled rate.
_MIN_LOG_LIKELIHOOD = 11

_INNER_SYMBOL = re.compile(r"[@$!](?:(?<=\w.)(?=[@$]?\w)|(?<=\$)(?=[^\W\d]))")
_WORD = re.compile(r"[^\W_]+")
# Soft hyphen, zero-width characters and directional marks.
_INVISIBLE = re.compile(r"[\xad\u200b-\u200f\u2060\ufeff]")
_HOMOGLYPH_TABLE = {
    ord(glyph): letter for letter, glyphs in HOMOGLYPHS.items() for glyph in glyphs
}


@dataclass(frozen=True)
class Lexicon:
    """Words and phrases with weights from 0 to 1; a trailing ``*`` marks a stem (prefix match).

    Matches contained in one of the ``exceptions`` phrases are ignored.
    """

    weights: Mapping[str, float] = field(default_factory=lambda: SEED_WEIGHTS)
    exceptions: Sequence[str] = EXCEPTION_PHRASES


def normalize_words(text: str) -> list[str]:
    """Split ``text`` into words, normalizing case, homoglyphs and leetspeak digits and symbols.

    Purely numeric tokens are dropped so that they are not decoded into words.
    """
    text = _INVISIBLE.sub("", unicodedata.normalize("NFKC", text)).lower()
    text = _INNER_SYMBOL.sub(lambda match: SYMBOL_LETTERS[match[0]], text)
    words = " ".join([word for word in _WORD.findall(text) if not word.isdigit()])
    return words.translate(_HOMOGLYPH_TABLE).split()


def make_scorer(lexicon: Lexicon) -> Callable[[str], float]:
    """Build a function that scores a single text; see ``score_toxicity``."""
    automaton = ahocorasick.Automaton()
    by_weight = sorted(lexicon.weights.items(), key=lambda entry: entry[1])
    for term, weight in [
        *by_weight,
        *((phrase, None) for phrase in lexicon.exceptions),
    ]:
        if words := normalize_words(term):
            pattern = " " + " ".join(words) + ("" if term.endswith("*") else " ")
            automaton.add_word(pattern, (len(pattern), weight))
    automaton.make_automaton()

    def score(text: str) -> float:
        words = normalize_words(text)
        matches, exception_ends = [], {}
        for end, (length, weight) in (
            automaton.iter(f" {' '.join(words)} ") if automaton else ()
        ):
            if weight is None:
                exception_ends.update(dict.fromkeys(range(end - length, end), end))
            else:
                matches.append((weight, end - length, end))
        max_weights = {
            start: w
            for w, start, end in sorted(matches)
            if end > exception_ends.get(start, 0)
        }
        total = sum(max_weights.values())
        density = total * total / (total + 2) / (len(words) + _SMOOTHING_WORDS)
        return density**2 / (density**2 + _MIDPOINT_DENSITY**2)

    return score


def score_toxicity(
    docs: DataFrame, lexicon: Lexicon, threshold: float = THRESHOLD
) -> DataFrame:
    """Return ``doc_id``, ``score`` (0 to 1) and ``predicted`` (1 at or above ``threshold``) per row.

    If several terms start at the same word, only the highest weight counts. The weights are summed,
    discounted if the sum is small, and divided by the text length. Null or unmatched text scores 0.
    """
    scored = texts(docs).select("doc_id", _score_column(lexicon).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_toxic(
    docs: DataFrame, lexicon: Lexicon, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep rows that score below ``threshold``. Preserves all columns and needs no shuffle."""
    return docs.filter(_score_column(lexicon) < threshold)


def learn_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    seed: Lexicon = Lexicon(),
    max_examples_per_label: int = MAX_EXAMPLES_PER_LABEL,
) -> Lexicon:
    """Extend ``seed`` with words and stems that are far more frequent where ``labels.toxic`` is 1.

    Fits on a hash-based sample of at most ``max_examples_per_label`` documents per label, which
    also bounds the lexicon size. Null labels are ignored, and conflicting labels resolve to toxic.
    Returns the ``seed`` lexicon unless there are both toxic and clean examples.
    """
    examples = _sample_examples(docs, labels, max_examples_per_label)
    word_counts = materialize_to_scratch(_count_words(examples))
    toxic_total, clean_total = word_counts.agg(F.sum("toxic"), F.sum("clean")).first()
    weights = dict(seed.weights)
    if toxic_total and clean_total:
        for term, weight in sorted(
            _select_discriminative_terms(
                word_counts, toxic_total, clean_total
            ).collect()
        ):
            weights[term] = max(weight, weights.get(term, 0))
    release(word_counts)
    return Lexicon(weights, seed.exceptions)


def _score_column(lexicon: Lexicon) -> Column:
    @F.arrow_udf("double")
    def toxicity(strings: pa.Array) -> pa.Array:
        score = make_scorer(lexicon)
        return pa.array([score(text.as_py()) for text in strings], pa.float64())

    return toxicity(text_or_empty())


def _sample_examples(docs: DataFrame, labels: DataFrame, limit: int) -> DataFrame:
    doc_labels = (
        labels.select(F.col("doc_id").cast("long"), F.col("toxic").cast("boolean"))
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .join(texts(docs).select("doc_id").distinct(), "doc_id")
    )
    toxic_sample, clean_sample = (
        doc_labels.filter(F.col("toxic") == label)
        .orderBy(F.xxhash64("doc_id"))
        .limit(limit)
        for label in (True, False)
    )
    return texts(docs).join(F.broadcast(toxic_sample.union(clean_sample)), "doc_id")


def _count_words(examples: DataFrame) -> DataFrame:
    """Count occurrences of each normalized word in toxic and in clean text.

    Occurrences are deduplicated by context (previous and next word), so that duplicates of one
    toxic document do not inflate the toxic counts of all its words.
    """

    def tokenize_batch(batch: pa.RecordBatch):
        yield batch["doc_id"], batch["toxic"], [
            normalize_words(text) for text in batch["text"].to_pylist()
        ]

    tokenized = map_blocks(
        examples, tokenize_batch, "doc_id long, is_toxic boolean, words array<string>"
    )
    words_with_context = F.transform(
        "words",
        lambda word, i: F.struct(
            word.alias("word"),
            F.hash(F.get("words", i - 1), F.get("words", i + 1)).alias("around"),
        ),
    )
    toxic_doc_id = F.when(F.col("is_toxic"), F.col("doc_id"))
    return (
        tokenized.select("doc_id", "is_toxic", F.inline(words_with_context))
        .groupBy("word", "around", "is_toxic")
        .agg(F.min(toxic_doc_id).alias("toxic_doc"))
        .groupBy("word")
        .agg(
            F.count_if("is_toxic").alias("toxic"),
            F.count_if(~F.col("is_toxic")).alias("clean"),
            F.min("toxic_doc").alias("first_doc"),
            F.max("toxic_doc").alias("last_doc"),
        )
    )


def _select_discriminative_terms(
    word_counts: DataFrame, toxic_total: int, clean_total: int
) -> DataFrame:
    """Return ``term`` and ``weight`` for discriminative words and stems in 2+ toxic documents."""
    stems = [
        F.when(
            F.length("word") >= length,
            F.concat(F.substring("word", 1, length), F.lit("*")),
        )
        for length in _STEM_LENGTHS
    ]
    term_counts = (
        word_counts.withColumn(
            "term", F.explode(F.array_compact(F.array("word", *stems)))
        )
        .groupBy("term")
        .agg(
            F.sum("toxic").alias("toxic"),
            F.sum("clean").alias("clean"),
            (F.min("first_doc") < F.max("last_doc")).alias("recurs"),
        )
    )
    toxic_count = F.col("toxic")
    clean_count = F.col("clean")
    ratio = (toxic_count / toxic_total) / ((clean_count + 0.5) / clean_total)
    pooled_rate = (toxic_count + clean_count) / (toxic_total + clean_total)
    log_likelihood = sum(
        F.coalesce(count * F.log(count / total / pooled_rate), F.lit(0))
        for count, total in ((toxic_count, toxic_total), (clean_count, clean_total))
    )
    is_discriminative = (
        F.col("recurs")
        & (ratio >= _LEAST_RATIO)
        & (log_likelihood >= _MIN_LOG_LIKELIHOOD)
    )
    weight = F.least(F.lit(1.0), F.log(ratio) / math.log(_FULL_RATIO))
    return term_counts.filter(is_discriminative).select("term", weight.alias("weight"))
