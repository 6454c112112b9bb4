"""Tests for the quality rules and rule cascade. The low-quality samples are synthetic."""

import re

import numpy as np
from pyspark.sql import functions as F

from tests.llm.support import documents, random_text
from tests.support import plan_of, collect_rows
from tillhouse.llm import quality
from tillhouse.llm.corpus import read_table
from tillhouse.llm.quality import RuleProfile, order_by_rejection_per_cost
from tillhouse.llm.quality_rules import RULES
from tillhouse.llm.queries import quality_verdicts

WORDS = random_text(0, 60).split()
LOW_QUALITY_TEXTS = {
    "too_few_words": None,
    "repeated_passages": " ".join(WORDS + WORDS[:10]),
    "many_symbols": " | ".join(WORDS),
    "repeated_lines": " ".join(WORDS) + "\nmenu" * 5,
    "short_words": " ".join(word[0] for word in WORDS),
    "long_words": " ".join(word * 4 for word in WORDS),
    "small_vocabulary": " ".join(
        WORDS[n] for n in np.random.default_rng(0).integers(12, size=200)
    ),
    "shouting": " ".join(WORDS).upper(),
    "few_letters": " ".join(str(n**3) for n in range(20, 60)),
    "broken_encoding": "� ".join(WORDS),
    "only_bullets": "".join(f"- {word}\n" for word in WORDS),
    "trailing_ellipses": "...\n".join(WORDS),
    "placeholder_text": "Lorem ipsum dolor " + " ".join(WORDS),
}


def test_each_rule_rejects_its_sample_and_filtering_is_order_independent(spark):
    docs = documents(spark, enumerate([*LOW_QUALITY_TEXTS.values(), " ".join(WORDS)]))
    assessed_df = quality.assess_quality(docs, RULES)
    assert [row.rejected_by for row in assessed_df.collect()] == [*RULES, None]
    reversed_rules = dict(reversed(RULES.items()))
    assert collect_rows(quality.drop_low_quality(docs, reversed_rules), "doc_id") == [
        (len(LOW_QUALITY_TEXTS),)
    ]
    assert not re.search("Python|Pandas|Arrow|RDD|Exchange", plan_of(assessed_df))


def test_repeated_ngrams_ignore_ascii_whitespace_type_but_respect_word_boundaries(
    spark,
):
    texts = [
        "a b c d e f g h i j",
        " a b c d e x a\tb\nc\x0bd\x0c\r e ",
        "ab c d e f x a bc d e f",
        "a a a a a a",
        "a\xa0a a a a a",
    ]
    assessed_df = quality.assess_quality(
        documents(spark, enumerate(texts)), {}
    ).orderBy("doc_id")
    expected = [(10, 0), (11, 10), (11, 0), (6, 6), (5, 0)]
    assert collect_rows(assessed_df, "n_words", "n_repeat_words") == expected


def test_ellipsis_rule_matches_only_three_dots_or_ellipsis_character_at_line_end(spark):
    endings = ["...", "…", ".... \r", "..", ".", "….", "... on"]
    docs = documents(spark, enumerate(f"word{ending}\n" * 3 for ending in endings))
    filtered_df = quality.drop_low_quality(
        docs, {"trailing_ellipses": RULES["trailing_ellipses"]}
    )
    assert sorted(collect_rows(filtered_df, "doc_id")) == [(3,), (4,), (5,), (6,)]


def test_cascade_short_circuits_on_first_rejection(spark):
    cascade = {
        "too_few_words": RULES["too_few_words"],
        "tripwire": lambda s: F.when(
            s.n_words < 10, F.raise_error("reached")
        ).otherwise(False),
    }
    docs = documents(spark, [(1, "short"), (2, random_text(0, 20))])
    assert collect_rows(quality.drop_low_quality(docs, cascade), "doc_id") == [(2,)]


def test_rules_are_ordered_by_marginal_rejections_per_cost():
    def make_profile(num_docs: int, *rejected_by: str) -> RuleProfile:
        costs = {"dear": 50, "echo": 2, "cheap": 1, "idle": 1}
        timings = {name: cost * num_docs for name, cost in costs.items()}
        return RuleProfile(frozenset(rejected_by), num_docs, timings)

    rule_names = ["dear", "echo", "idle", "cheap"]
    profiles = [
        make_profile(50),
        make_profile(20, "cheap", "echo", "dear"),
        make_profile(30, "dear"),
    ]
    assert order_by_rejection_per_cost(rule_names, profiles) == [
        "cheap",
        "dear",
        "idle",
        "echo",
    ]
    assert order_by_rejection_per_cost(rule_names, []) == rule_names


def test_profiling_puts_cheaper_of_equally_selective_rules_first(spark):
    def expensive_rule(signals):
        large_array = F.sequence(signals.n_words, F.lit(50_000))
        return F.aggregate(large_array, signals.n_words, lambda acc, _: acc) < 10

    rules = {"laborious": expensive_rule, "plain": RULES["too_few_words"]}
    docs = documents(spark, [(n, random_text(n, n % 20)) for n in range(300)])
    assert list(quality.plan_cascade(docs, rules, sample_size=150)) == [
        "plain",
        "laborious",
    ]


def test_quality_predictions_match_labels(spark, medium_data):
    labels_df = read_table(spark, medium_data, "labels")
    labelled_df = quality_verdicts(spark, medium_data).join(labels_df, "doc_id")
    pass_rates = dict(
        collect_rows(
            labelled_df.groupBy("quality").agg(F.avg(F.col("kept").cast("int")))
        )
    )
    assert pass_rates[1] > 0.95 and pass_rates[0] < 0.05
