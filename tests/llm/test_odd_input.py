"""Tests that every operator handles edge-case rows, conflicting column names and empty input."""

from collections import Counter

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.llm.support import EDGE_CASE_DOCUMENTS, documents, sort_documents
from tests.support import Result, collect_rows
from tillhouse.llm import bpe, language, quality, toxicity
from tillhouse.llm.corpus import with_row_id, tokenizer_file
from tillhouse.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tillhouse.llm.language_model import score_documents
from tillhouse.llm.licenses import scan_licenses
from tillhouse.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from tillhouse.llm.packing import pack
from tillhouse.llm.queries import packing_encoder
from tillhouse.llm.repeats import find_repeats, remove_repeats
from tillhouse.parallel import run_concurrently

CONFLICTING_COLUMNS = "row row_id key head count score kept ids spans start words bucket n_words a.b".split()


def round_trip(docs: DataFrame) -> DataFrame:
    vocabulary = bpe.load_vocabulary(tokenizer_file("byte_bpe_50k.tiktoken"))
    return bpe.decode(bpe.encode(docs, vocabulary), vocabulary)


def train_lexicon(docs: DataFrame) -> toxicity.Lexicon:
    labels_df = docs.selectExpr(
        "doc_id", "CASE doc_id WHEN 6 THEN 1 WHEN 4 THEN 0 END AS toxic"
    )
    return toxicity.learn_lexicon(docs, labels_df)


REPORTS = {
    "language": lambda docs: language.identify_language(
        docs, language.fit_filters(docs)
    ),
    "tokens": round_trip,
    "packing": lambda docs: pack(docs, packing_encoder()).filter("start = 0"),
    "exact": find_exact_duplicates,
    "licenses": scan_licenses,
    "quality": lambda docs: quality.assess_quality(docs, quality.plan_cascade(docs)),
    "repeats": find_repeats,
    "language_model": score_documents,
    "toxicity": lambda docs: toxicity.score_toxicity(docs, train_lexicon(docs)),
    "near": find_near_duplicates,
}
# Each filter with its expected output row count for EDGE_CASE_DOCUMENTS.
FILTERS = {
    "toxicity": (lambda docs: toxicity.drop_toxic(docs, toxicity.Lexicon()), 16),
    "quality": (lambda docs: quality.drop_low_quality(docs, quality.RULES), 6),
    "exact": (drop_exact_duplicates, 11),
    "near": (drop_near_duplicates, 13),
    "repeats": (remove_repeats, 14),
}


def run_on_edge_case_and_empty_inputs(
    spark, operator
) -> tuple[DataFrame, Result, Result]:
    extra_cols = {name: F.lit("extra") for name in CONFLICTING_COLUMNS}
    extra_cols["lang"] = F.expr("if(doc_id < 6, 'x', NULL)")
    input_dfs = [
        documents(spark, rows).withColumns(extra_cols)
        for rows in (EDGE_CASE_DOCUMENTS, [])
    ]
    return input_dfs[0], *run_concurrently(
        spark, lambda docs: Result.of(operator(docs)), input_dfs
    )


@pytest.mark.parametrize("name", REPORTS)
def test_report_has_one_row_per_input_row(spark, name):
    _, result, empty_result = run_on_edge_case_and_empty_inputs(spark, REPORTS[name])
    assert Counter(row[0] for row in result.rows) == Counter(
        row[0] for row in EDGE_CASE_DOCUMENTS
    )
    assert not any("extra" in row for row in result.rows)
    assert empty_result == Result(result.dtypes, [])


@pytest.mark.parametrize("name", FILTERS)
def test_filter_preserves_all_columns(spark, name):
    operator, expected_count = FILTERS[name]
    docs, result, empty_result = run_on_edge_case_and_empty_inputs(spark, operator)
    assert result.dtypes == docs.dtypes and len(result.rows) == expected_count
    assert {row[2:-1] for row in result.rows} == {("extra",) * len(CONFLICTING_COLUMNS)}
    assert empty_result == Result(docs.dtypes, [])


def test_row_ids_are_unique_and_follow_corpus_order(split_spark):
    rows = collect_rows(
        with_row_id(documents(split_spark, EDGE_CASE_DOCUMENTS)),
        "row_id",
        "doc_id",
        "row.text",
    )
    assert len({row[0] for row in rows}) == len(rows)
    assert [row[1:] for row in sorted(rows)] == sort_documents(EDGE_CASE_DOCUMENTS)
