"""Tests that every query with a SQL equivalent returns the same rows as DuckDB."""

import pytest

from postsieve.queries import (
    decoding,
    decoding_sql,
    insights,
    insights_sql,
    reports,
    reports_sql,
    suppression,
    suppression_sql,
    upkeep,
    upkeep_sql,
)
from tests.support.compare import assert_same_rows, run_sql

MODULES = {
    decoding: decoding_sql,
    insights: insights_sql,
    reports: reports_sql,
    suppression: suppression_sql,
    upkeep: upkeep_sql,
}
CASES = [
    pytest.param(query, getattr(sql_module, name.upper()), id=name)
    for module, sql_module in MODULES.items()
    for name, query in vars(module).items()
    if name.islower() and hasattr(sql_module, name.upper())
]


@pytest.mark.parametrize(("query", "sql"), CASES)
def test_query_matches_reference_sql(results, data_dir, query, sql):
    assert_same_rows(results[query].result(), run_sql(sql, data_dir))
