"""Helpers for comparing query results as multisets of rows."""

import inspect
from collections import Counter

import duckdb
from pyspark.sql.pandas.types import from_arrow_schema

from tests.builders import SCHEMAS


def collect_dicts(df):
    """Collect a DataFrame as a list of dictionaries."""
    return df.toArrow().to_pylist()


def collect_tuples(df, *columns):
    """Collect a DataFrame as sorted tuples, optionally selecting only `columns`."""
    rows = collect_dicts(df.select(*columns) if columns else df)
    return sorted((tuple(row.values()) for row in rows), key=_nulls_first)


def assert_same_rows(actual, expected):
    """Assert that two lists of dictionaries match, counting duplicates but ignoring order."""
    left, right = (Counter(map(_frozen, rows)) for rows in (actual, expected))
    assert (
        left == right
    ), f"extra: {list(left - right)[:3]}\nmissing: {list(right - left)[:3]}"


def get_reference_sql(query):
    """Return the reference SQL from the query function's module, or None if it has none."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)


def run_sql(sql, data_dir):
    """Run SQL in DuckDB against the tables in `data_dir` and return an Arrow table."""
    with duckdb.connect() as conn:
        for table in SCHEMAS:
            conn.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return conn.sql(sql).to_arrow_table()


def assert_matches_sql(df, sql, data_dir):
    expected = run_sql(sql, data_dir)
    assert df.columns == expected.column_names, expected.column_names
    expected_types = [
        field.dataType.simpleString()
        for field in from_arrow_schema(expected.schema, True)
    ]
    assert df.dtypes == list(zip(df.columns, expected_types, strict=True)), (
        df.dtypes,
        expected_types,
    )
    assert_same_rows(collect_dicts(df), expected.to_pylist())


def get_final_plan(df):
    """Run the query and return the final physical plan chosen by adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def _nulls_first(row):
    return [(value is not None, value) for value in row]


def _frozen(value):
    if isinstance(value, dict):
        return tuple((key, _frozen(item)) for key, item in sorted(value.items()))
    if isinstance(value, list):
        return tuple(map(_frozen, value))
    return round(value, 9) if isinstance(value, float) else value
