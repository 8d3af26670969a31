"""Check each built-in query against its reference SQL on real, edge-case and empty tables."""

import pytest

from fieldatlas.queries import all_queries
from tests.comparing import assert_matches_sql, collect_dicts, get_reference_sql

QUERIES = all_queries()
WITH_SQL = sorted(name for name, query in QUERIES.items() if get_reference_sql(query))
WITHOUT_SQL = sorted(QUERIES.keys() - WITH_SQL)


@pytest.mark.parametrize("tables", ["data_dir", "awkward_dir", "empty_dir"])
@pytest.mark.parametrize("name", WITH_SQL)
def test_query_matches_reference_sql(spark, request, name, tables):
    input_dir = request.getfixturevalue(tables)
    assert_matches_sql(
        QUERIES[name](spark, input_dir), get_reference_sql(QUERIES[name]), input_dir
    )


@pytest.mark.parametrize("name", WITHOUT_SQL)
def test_query_without_sql_returns_no_rows_for_empty_tables(spark, empty_dir, name):
    assert collect_dicts(QUERIES[name](spark, empty_dir)) == []


def test_every_query_has_docstring():
    assert [name for name, query in QUERIES.items() if not query.__doc__] == []
