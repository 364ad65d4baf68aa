"""Tests that apply to every built-in corpus query."""

import inspect

import pytest

from brandwise.llm import queries, queries_sql
from brandwise.queries.index import get_query_columns
from tests.llm.support import assert_matches_corpus_sql, write_corpus

QUERIES = {
    name: function
    for name, function in inspect.getmembers(queries, inspect.isfunction)
    if "sf_dir" in inspect.signature(function).parameters
}


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if hasattr(queries_sql, name.upper())]
)
def test_matches_sql_on_sample_tables(spark, medium_tables, name):
    assert_matches_corpus_sql(
        QUERIES[name](spark, medium_tables),
        getattr(queries_sql, name.upper()),
        medium_tables,
    )


@pytest.mark.parametrize("name", QUERIES)
def test_empty_input_returns_documented_columns_and_no_rows(spark, tmp_path, name):
    result = QUERIES[name](spark, write_corpus(tmp_path))
    assert result.columns == get_query_columns(QUERIES[name]) and not result.collect()
