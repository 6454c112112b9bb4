"""Tests that exactly computed query columns match reference SQL on regular and edge-case data."""

import zlib

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.support import EDGE_CASE_DOCUMENTS
from tests.support import assert_same_rows, prefetch_query_results
from tillhouse.crosscheck import load_statement
from tillhouse.llm import queries

QUERY_BY_STATEMENT = {
    "exact_duplicates": queries.exact_duplicates,
    "license_places": queries.license_findings,
    "quality_measures": queries.quality_verdicts,
    "unigram_scores": queries.language_model_scores,
    "near_duplicates": queries.near_duplicates,
}


@pytest.fixture(scope="module")
def odd_corpus(tmp_path_factory) -> str:
    corpus_dir = tmp_path_factory.mktemp("odd corpus")
    table = pa.table(list(map(list, zip(*EDGE_CASE_DOCUMENTS))), ["doc_id", "text"])
    pq.write_table(table, corpus_dir / "documents.parquet")
    return str(corpus_dir)


@pytest.fixture(scope="module")
def results(request, spark):
    yield from prefetch_query_results(request, spark, QUERY_BY_STATEMENT)


@pytest.mark.parametrize("data", ["medium_data", "odd_corpus"])
@pytest.mark.parametrize("name", QUERY_BY_STATEMENT)
def test_query_matches_reference_sql(request, results, name, data):
    connection = duckdb.connect()
    connection.create_function(
        "crc32", lambda s: zlib.crc32(s.encode()), ["VARCHAR"], "BIGINT"
    )
    path = f"{request.getfixturevalue(data)}/documents.parquet"
    connection.read_parquet(path).create_view("documents")
    expected = connection.sql(load_statement(name))

    dtypes, rows = results[name, data].result()
    num_columns = len(expected.columns)
    assert [column for column, _ in dtypes[:num_columns]] == expected.columns
    assert_same_rows([row[:num_columns] for row in rows], expected.fetchall())
