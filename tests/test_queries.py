"""Tests that compare each built-in query with its equivalent SQL statement."""

import pytest

from brandwise.queries.index import (
    get_query_columns,
    discover_queries,
    get_sql_equivalents,
)
from tests.support import assert_matches_sql

QUERIES = discover_queries()
STATEMENTS = get_sql_equivalents()


@pytest.mark.parametrize("name", STATEMENTS)
def test_matches_sql_on_sample_tables(spark, medium_tables, name):
    assert_matches_sql(
        QUERIES[name](spark, medium_tables), STATEMENTS[name], medium_tables
    )


@pytest.mark.parametrize("name", STATEMENTS)
def test_matches_sql_on_edge_cases_with_hot_keys_and_no_broadcast(
    spark, odd_tables, tight_limits, name
):
    assert_matches_sql(QUERIES[name](spark, odd_tables), STATEMENTS[name], odd_tables)


@pytest.mark.parametrize("name", QUERIES)
def test_returns_documented_columns_and_handles_empty_tables(spark, empty_tables, name):
    result = QUERIES[name](spark, empty_tables)
    assert result.columns == get_query_columns(QUERIES[name])
    if name in STATEMENTS:
        assert_matches_sql(result, STATEMENTS[name], empty_tables)
    else:
        assert all(row.customers == 0 for row in result.collect())
