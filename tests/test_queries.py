"""Test that queries match their reference SQL on dirty, provided and empty datasets."""

import inspect

import pytest

from cobasket.queries.catalog import QUERIES
from tests.support.duck import assert_matches_sql

STATEMENTS = {
    name: getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None)
    for name, query in QUERIES.items()
}


@pytest.mark.parametrize("name", [name for name, sql in STATEMENTS.items() if sql])
def test_query_matches_reference_sql(spark, name, site_dir, given_dirs, empty_dir):
    data_dirs = site_dir, *given_dirs, empty_dir
    site_row_count, *_ = assert_matches_sql(
        spark, QUERIES[name], STATEMENTS[name], *data_dirs
    )
    assert site_row_count > 0


@pytest.mark.parametrize("name", [name for name, sql in STATEMENTS.items() if not sql])
def test_query_without_sql_returns_no_rows_for_empty_tables(spark, name, empty_dir):
    assert QUERIES[name](spark, empty_dir).collect() == []
