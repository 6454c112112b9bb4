"""Apply quality rules as a short-circuit cascade, using only native Spark expressions.

Evaluation stops at the first rule that rejects a document. Rules are profiled on a sample and
ordered by rejections per unit cost. The order affects the filter's cost and which rule is reported,
but never whether a document is kept.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.corpus import text_or_empty, texts
from tillhouse.llm.quality_rules import BASE_RULES, RULES, Rule
from tillhouse.llm.text_signals import METRIC_NAMES, TextSignals, let, with_signals

SAMPLE_SIZE = 2_000


@dataclass(frozen=True)
class RuleProfile:
    """Count and per-rule timings of the sampled documents rejected by the same set of rules."""

    rejected_by: frozenset[str]
    documents: int
    nanoseconds: Mapping[str, int]


def plan_cascade(
    docs: DataFrame, rules: Mapping[str, Rule] = RULES, sample_size: int = SAMPLE_SIZE
) -> dict[str, Rule]:
    """Order ``rules`` by profiling about ``sample_size`` rows sampled from all of ``docs``."""
    fraction = min(1.0, sample_size / max(1, docs.count()))
    profiles = _profile_rules(texts(docs).sample(fraction, seed=0), rules)
    return {
        name: rules[name] for name in order_by_rejection_per_cost(list(rules), profiles)
    }


def order_by_rejection_per_cost(
    names: Sequence[str], profiles: Sequence[RuleProfile]
) -> list[str]:
    """Greedily order rules by rejections per nanosecond on the documents not yet rejected.

    Rules with no further rejections go last, cheapest first. With no profiles, order is unchanged.
    """
    remaining, ordered = list(names), []

    def score_rule(name: str) -> tuple[float, int]:
        cost = 1 + sum(profile.nanoseconds[name] for profile in profiles)
        return (
            sum(
                profile.documents for profile in profiles if name in profile.rejected_by
            )
            / cost,
            -cost,
        )

    while remaining:
        ordered.append(best := max(remaining, key=score_rule))
        remaining.remove(best)
        profiles = [profile for profile in profiles if best not in profile.rejected_by]
    return ordered


def drop_low_quality(docs: DataFrame, cascade: Mapping[str, Rule]) -> DataFrame:
    """Keep the rows that pass every rule, preserving all columns and avoiding a shuffle.

    A rule's metrics are computed only for the documents that reach it.
    """
    rejection = with_signals(
        text_or_empty(), lambda signals: _first_rejection(signals, cascade)
    )
    return docs.filter(rejection.isNull())


def assess_quality(docs: DataFrame, cascade: Mapping[str, Rule]) -> DataFrame:
    """Return ``doc_id``, ``TextSignals`` metrics, ``base_failed``, ``kept`` and ``rejected_by``.

    ``base_failed`` is true if any of ``BASE_RULES`` rejects the row, in which case it is never
    kept. A null or blank text scores 0 on all metrics and is rejected for having too few words.
    """

    def build_report(signals: TextSignals, metrics: Column) -> Column:
        signals = replace(signals, **{name: metrics[name] for name in METRIC_NAMES})
        base_rejection = _first_rejection(signals, BASE_RULES)
        return metrics.withField("base_failed", base_rejection.isNotNull()).withField(
            "rejected_by",
            F.coalesce(_first_rejection(signals, cascade), base_rejection),
        )

    def evaluate_signals(signals: TextSignals) -> Column:
        metrics = F.struct(
            *(getattr(signals, name).alias(name) for name in METRIC_NAMES)
        )
        return let(metrics, lambda values: build_report(signals, values))

    reports = F.inline(F.array(with_signals(F.col("text"), evaluate_signals)))
    assessed = texts(docs).select("doc_id", reports)
    is_kept = F.col("rejected_by").isNull().alias("kept")
    return assessed.select(
        "doc_id", *METRIC_NAMES, "base_failed", is_kept, "rejected_by"
    )


def _first_rejection(signals: TextSignals, cascade: Mapping[str, Rule]) -> Column:
    """Return the first rejecting rule's name, or null. ``coalesce`` short-circuits the rest."""
    rejections = (F.when(rule(signals), name) for name, rule in cascade.items())
    return F.coalesce(*rejections, F.lit(None).cast("string"))


def _profile_rules(sample: DataFrame, rules: Mapping[str, Rule]) -> list[RuleProfile]:
    """Evaluate every rule on every row, timing each evaluation on the executor."""

    def nano_time() -> Column:
        return F.java_method(F.lit("java.lang.System"), F.lit("nanoTime")).cast("long")

    def time_rules(signals: TextSignals) -> Column:
        results = (rule(signals).alias("rejects") for rule in rules.values())
        return F.array(
            *(
                F.struct(nano_time().alias("t0"), r, nano_time().alias("t1"))
                for r in results
            )
        )

    if not rules:
        return []
    runs = F.col("runs")
    rejection_stats = (
        sample.select(with_signals(F.col("text"), time_rules).alias("runs"))
        .groupBy(runs["rejects"])
        .agg(
            F.count("*"),
            *(F.sum(runs[i]["t1"] - runs[i]["t0"]) for i in range(len(rules))),
        )
    )
    return [
        RuleProfile(
            frozenset(name for name, rejected in zip(rules, flags) if rejected),
            count,
            dict(zip(rules, timings)),
        )
        for flags, count, *timings in rejection_stats.collect()
    ]
