"""Test that queries with a SQL definition match its rows, column names and types exactly."""

from __future__ import annotations

import inspect

import pytest

from cardsentry import queries
from tests.support import to_multiset, run_sql

SQL_DEFINITIONS = {
    name: sql
    for name, query_fn in queries.catalog().items()
    if (sql := getattr(inspect.getmodule(query_fn), f"{name.upper()}_SQL", None))
}


@pytest.mark.parametrize("query", SQL_DEFINITIONS)
def test_query_matches_sql_definition(query, result, data_dir):
    expected = run_sql(data_dir, SQL_DEFINITIONS[query])
    assert result.schema.names == expected.schema.names
    assert result.schema.types == expected.schema.types
    assert to_multiset(result) == to_multiset(expected)
