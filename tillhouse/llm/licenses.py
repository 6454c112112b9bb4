"""License detection with ordered signature rules, using only built-in Spark expressions.

Each text is normalised to lowercase words. A single pass finds the keywords it contains, and only
the rules for those keywords are evaluated, so most texts skip the rule regexes entirely. Each match
is a span of words. A match contained in another is suppressed, and when two matches partially
overlap, the one with lower confidence is suppressed.
"""

import json
from collections import defaultdict
from collections.abc import Mapping, Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.corpus import with_row_id
from tillhouse.llm.license_rules import (
    BASE_PHRASES,
    CONFIDENCE_BY_KIND,
    SIGNATURES,
    Signature,
)

_WORD_SEPARATOR_PATTERN = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def scan_licenses(
    docs: DataFrame,
    signatures: Sequence[Signature] = SIGNATURES,
    base_phrases: Mapping[str, str] = BASE_PHRASES,
) -> DataFrame:
    """Detect license mentions in each row. Only the matches are shuffled, never the texts.

    Words are runs of ASCII letters, digits and non-ASCII characters. Returns ``doc_id`` and
    ``n_words``, plus:

    * for ``base_phrases``, which are never suppressed: the occurrence count ``n_base``, the first
      and last match positions ``first_word`` and ``last_word``, and ``base_labels``;
    * ``detections``, the unsuppressed matches with zero-based ``start`` and ``end`` word offsets;
      ``labels``, the union of detection and base labels; and ``score``, the highest confidence.

    Labels are sorted and comma-separated. Texts with no match, including null texts, have empty
    labels, null positions and score 0. For identical spans, the earlier signature takes precedence.
    """
    lowercased = F.translate("text", ascii_uppercase, ascii_lowercase)
    normalised = F.regexp_replace(
        F.concat(F.lit(" "), lowercased, F.lit(" ")), _WORD_SEPARATOR_PATTERN, " "
    )
    matches = (
        with_row_id(docs)
        .select("row_id", "doc_id", normalised.alias("spaced"))
        .withColumn("words", F.split("spaced", " "))
        .select(
            "row_id",
            _match_base_phrases(base_phrases).alias("base"),
            _match_signatures(signatures).alias("found"),
        )
        .select("row_id", "base", F.inline_outer("found"))
    )
    detection = F.struct("start", "end", "label", "confidence")
    detections = F.sort_array(F.collect_list(F.when(F.col("survives"), detection)))
    scanned = (
        _flag_surviving_matches(_add_match_positions(matches))
        .groupBy("row_id")
        .agg(F.first("base").alias("base"), detections.alias("detections"))
    )
    return scanned.select(
        "base.doc_id",
        "base.n_words",
        "base.n_base",
        "base.first_word",
        "base.last_word",
        _join_distinct_labels(F.col("base.labels")).alias("base_labels"),
        _join_distinct_labels(F.concat("base.labels", "detections.label")).alias(
            "labels"
        ),
        F.coalesce(F.array_max("detections.confidence"), F.lit(0.0)).alias("score"),
        "detections",
    )


def _match_base_phrases(phrases: Mapping[str, str]) -> Column:
    """Summarise phrase matches, splitting before each one and counting spaces for word offsets."""
    n_words = F.size("words").cast("long") - 2
    label_exprs = (
        F.when(F.col("spaced").contains(f" {p} "), label)
        for p, label in phrases.items()
    )
    labels = F.array_compact(F.array(*label_exprs, F.lit(None).cast("string")))
    segments = F.when(
        F.size(labels) > 0, F.split("spaced", f" (?=(?:{'|'.join(phrases)}) )")
    )

    def build_summary(segments: Column) -> Column:
        return F.struct(
            "doc_id",
            n_words.alias("n_words"),
            F.coalesce(F.array_size(segments) - 1, F.lit(0))
            .cast("long")
            .alias("n_base"),
            _count_spaces(segments[0]).alias("first_word"),
            (n_words - _count_spaces(F.element_at(segments, -1))).alias("last_word"),
            labels.alias("labels"),
        )

    return F.transform(F.array(segments), build_summary)[0]


def _match_signatures(signatures: Sequence[Signature]) -> Column:
    """Find all matches for the rules whose keyword occurs in the text.

    Each match records its length and the gap since the same rule's previous match, both in words.
    """

    def find_rule_matches(rule: Column) -> Column:
        matches = F.regexp_extract_all("spaced", rule["pattern"], 0)
        gaps = F.split("spaced", rule["pattern"])
        pairs = F.zip_with(
            matches,
            gaps,
            lambda hit, gap: F.struct(hit.alias("hit"), gap.alias("before")),
        )
        return F.transform(
            F.filter(pairs, lambda pair: pair["hit"].isNotNull()),
            lambda pair, index: F.struct(
                *(rule[name].alias(name) for name in ("rank", "label", "confidence")),
                index.alias("number"),
                _count_spaces(pair["before"]).alias("skipped"),
                _count_spaces(pair["hit"]).alias("length"),
            ),
        )

    rule_map = _rules_by_keyword(signatures)
    keywords = F.array_intersect("words", F.map_keys(rule_map))
    candidate_rules = F.flatten(
        F.transform(keywords, lambda keyword: rule_map[keyword])
    )
    return F.flatten(F.transform(candidate_rules, find_rule_matches))


def _rules_by_keyword(signatures: Sequence[Signature]) -> Column:
    """Build a constant map from keyword to rules. Each pattern also matches the leading space."""
    rules = defaultdict(list)
    for rank, rule in enumerate(signatures):
        confidence = CONFIDENCE_BY_KIND[rule.kind]
        pattern = f" (?:{rule.pattern})(?= )"
        entry = {
            "rank": rank,
            "label": rule.label,
            "confidence": confidence,
            "pattern": pattern,
        }
        rules[rule.keyword].append(entry)
    entry_type = "struct<rank int, label string, confidence double, pattern string>"
    return F.parse_json(F.lit(json.dumps(rules))).cast(
        f"map<string, array<{entry_type}>>"
    )


def _add_match_positions(matches: DataFrame) -> DataFrame:
    cumulative_window = Window.partitionBy("row_id", "rank").orderBy("number")
    end = F.sum(F.col("skipped") + F.col("length")).over(cumulative_window)
    with_end = matches.repartition("row_id").withColumn("end", end)
    return with_end.withColumn("start", F.col("end") - F.col("length"))


def _flag_surviving_matches(matches: DataFrame) -> DataFrame:
    """Add ``survives``, using a running min/max over sorted spans to avoid pairwise comparisons."""
    doc_window = Window.partitionBy("row_id").rowsBetween(Window.unboundedPreceding, -1)
    preceding = doc_window.orderBy("start", F.desc("end"), "rank")
    following = doc_window.orderBy(F.desc("start"))
    is_outermost = F.coalesce(F.max("end").over(preceding), F.lit(0)) < F.col("end")

    is_suppressed = F.lit(False)
    for confidence in sorted(CONFIDENCE_BY_KIND.values())[:-1]:
        is_stronger = F.col("outermost") & (F.col("confidence") > confidence)
        overlaps_left = F.max(F.when(is_stronger, F.col("end"))).over(
            preceding
        ) > F.col("start")
        overlaps_right = F.min(F.when(is_stronger, F.col("start"))).over(
            following
        ) < F.col("end")
        is_suppressed |= (F.col("confidence") == confidence) & (
            overlaps_left | overlaps_right
        )
    survives = F.col("outermost") & ~is_suppressed.eqNullSafe(True)
    return matches.withColumn("outermost", is_outermost).withColumn(
        "survives", survives
    )


def _count_spaces(text: Column) -> Column:
    return (F.octet_length(text) - F.octet_length(F.replace(text, F.lit(" ")))).cast(
        "long"
    )


def _join_distinct_labels(labels: Column) -> Column:
    return F.array_join(F.sort_array(F.array_distinct(labels)), ",")
