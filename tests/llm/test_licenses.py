"""Tests for license scanning on synthetic notices: keyword prefiltering, priority and nesting."""

import re
from itertools import product

from hypothesis import Phase, find, settings
from hypothesis import strategies as st

from tests.llm.support import documents
from tests.support import plan_of, collect_rows
from tillhouse.llm.license_rules import CONFIDENCE_BY_KIND, SIGNATURES, Signature
from tillhouse.llm.licenses import scan_licenses


def detections(spark, texts, **kwargs) -> list[list[tuple]]:
    scanned_df = scan_licenses(documents(spark, enumerate(texts)), **kwargs).orderBy(
        "doc_id"
    )
    return [
        [tuple(detection)[:3] for detection in row.detections]
        for row in scanned_df.collect()
    ]


def brute_force_license_matches(text: str, signatures) -> list[tuple]:
    """Apply every rule to ``text`` and resolve overlaps by comparing all pairs of matches."""
    padded = f" {text} "
    matches = [
        (padded.count(" ", 0, m.start()), padded.count(" ", 0, m.end()), rank, rule)
        for rank, rule in enumerate(signatures)
        for m in re.finditer(f" (?:{rule.pattern})(?= )", padded)
    ]
    outermost = [
        (start, end, rule.label, CONFIDENCE_BY_KIND[rule.kind])
        for start, end, rank, rule in matches
        if not any(
            end <= b and (a, -b, r) < (start, -end, rank) for a, b, r, _ in matches
        )
    ]
    return sorted(
        (start, end, label)
        for start, end, label, confidence in outermost
        if not any(
            a < end and start < b and other > confidence for a, b, _, other in outermost
        )
    )


def test_reports_most_specific_label_and_base_label(spark):
    expected = {
        "Licensed under CC BY-NC-SA 4.0.": ("cc-by", "cc-by,cc-by-nc-sa", 0.9),
        "the GNU Lesser General Public License, version 2.1": ("", "lgpl-2.1", 0.9),
        "// SPDX-License-Identifier: MIT-0": ("", "mit-0", 1.0),
        "Apache License 2.0 or the MIT\nLicense": (
            "apache,mit",
            "apache,apache-2.0,mit",
            0.9,
        ),
        "Tous droits réservés.": ("", "all-rights-reserved", 0.4),
        "Ich fahre mit dem Apache. Submit license plates by acc by noon.": (
            "",
            "",
            0.0,
        ),
        None: ("", "", 0.0),
    }
    scanned_df = scan_licenses(documents(spark, enumerate(expected))).orderBy("doc_id")
    assert collect_rows(scanned_df, "base_labels", "labels", "score") == list(
        expected.values()
    )
    assert not re.search("Python|Pandas|Arrow|RDD", plan_of(scanned_df))


def test_keyword_prefilter_has_no_false_negatives(spark):
    generate_only = settings(database=None, phases=[Phase.generate])
    examples = []
    for rule in SIGNATURES:
        strategy = st.from_regex(rule.pattern.replace(r"\S+", "some"), fullmatch=True)
        examples.append(find(strategy, bool, settings=generate_only))
        assert rule.keyword in examples[-1].split(), rule
    texts = [*examples, " ".join(examples)]
    assert len(SIGNATURES) > 200
    assert detections(spark, texts) == [
        brute_force_license_matches(text, SIGNATURES) for text in texts
    ]


def test_overlap_resolution_matches_brute_force(spark):
    rules = [
        Signature("strong", "tag", "b", "b c"),
        Signature("twin", "text", "b", "b c"),
        Signature("long", "name", "a", "a( b)+"),
        Signature("peer", "name", "b", "b a"),
        Signature("weak", "hint", "c", "c (a|c)( b c)?"),
    ]
    texts = [" ".join(words) for words in product("abc", repeat=6)]
    actual = detections(spark, texts, signatures=rules)
    assert actual == [brute_force_license_matches(text, rules) for text in texts]


def test_counts_every_match_in_text_of_repeated_notices(spark):
    scanned_df = scan_licenses(documents(spark, [(1, "é CC-BY " * 30_000)]))
    counts_df = scanned_df.selectExpr(
        "n_base", "first_word", "last_word", "size(detections)"
    )
    assert collect_rows(counts_df) == [(30_000, 1, 89_998, 30_000)]
