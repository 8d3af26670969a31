"""Tests for URL filter rules using hand-written cases. All URLs are synthetic."""

import duckdb
import pytest
from pyspark.sql import functions as F

from fieldatlas.llm import queries
from fieldatlas.llm.url_filter import apply_url_rules
from tests.comparing import (
    assert_same_rows,
    get_final_plan,
    collect_dicts,
    collect_tuples,
)

_RULE_SCHEMA = "host string, path string, verdict string"
_COLUMNS = "url", "host", "path", "rule", "verdict"

CASES = [
    ("https://Example.ORG/es/1", "example.org", "/es/1", "example.org/es/", "block"),
    (
        "http://a.b.example.org/en/17?x=/y",
        "a.b.example.org",
        "/en/17",
        "example.org/en/1",
        "block",
    ),
    ("http://example.org/en/2#/en/1", "example.org", "/en/2", "org/", "allow"),
    ("http://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
    ("http://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
    ("http://example.org", "example.org", "", None, "allow"),
    ("http://example.org?/es/", "example.org", "", None, "allow"),
    ("http://example.org:80/es/", "example.org:80", "/es/", None, "allow"),
    ("://com/de/a://org/\nb", "com", "/de/a://org/\nb", "com/de/", "block"),
    ("x://É.com/fr/", "É.com", "/fr/", "com/fr/", "allow"),
    ("http:///de/", "", "/de/", None, "allow"),
    ("example.com/de/", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
    (None, "", "", None, "allow"),
    (f"x://{'a.' * 9000}com/de/", f"{'a.' * 9000}com", "/de/", "com/de/", "block"),
]


def _make_pages_df(spark, urls):
    return spark.createDataFrame([(url,) for url in urls], "url string")


@pytest.mark.parametrize("prefix_bytes", [4, 0])
def test_verdicts_are_unaffected_by_hash_prefix_collisions(spark, prefix_bytes):
    extra_columns = {
        name: F.lit(name) for name in ("host", "rule", "digest", "site_host")
    }
    pages_df = _make_pages_df(spark, [case[0] for case in CASES]).withColumns(
        extra_columns
    )
    rules_df = spark.createDataFrame(queries.URL_RULES, _RULE_SCHEMA)
    passthrough_values = {"digest": "digest", "site_host": "site_host"}
    assert_same_rows(
        collect_dicts(apply_url_rules(pages_df, rules_df, prefix_bytes=prefix_bytes)),
        [dict(zip(_COLUMNS, case, strict=True)) | passthrough_values for case in CASES],
    )


def test_rule_precedence_and_null_rule_fields(spark):
    rules = [
        ("a.net", "/", "allow"),
        ("net", "/xy", "block"),
        ("B.net", None, "allow"),
        ("b.net", "", "block"),
        (None, "/", "allow"),
        ("c.net", "/", None),
    ]
    pages_df = _make_pages_df(spark, ["x://a.net/xy", "x://b.net", "x://c.net/"])
    verdicts_df = apply_url_rules(
        pages_df, spark.createDataFrame(rules, _RULE_SCHEMA), default="block"
    )
    assert collect_tuples(verdicts_df, "host", "rule", "verdict") == [
        ("a.net", "a.net/", "allow"),
        ("b.net", "b.net", "block"),
        ("c.net", None, "block"),
    ]


def test_handles_empty_rules_and_empty_pages(spark):
    rules_df = spark.createDataFrame(queries.URL_RULES, _RULE_SCHEMA)
    assert collect_dicts(apply_url_rules(_make_pages_df(spark, []), rules_df)) == []
    verdicts_df = apply_url_rules(
        _make_pages_df(spark, ["x://com/de/"]), rules_df.limit(0)
    )
    assert collect_tuples(verdicts_df, "rule", "verdict") == [(None, "allow")]


def test_url_verdicts_match_sql_without_python_udfs_or_nested_loop_joins(
    spark, data_dir
):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{data_dir}/pages.parquet").create_view("pages")
        expected = conn.sql(queries.URL_VERDICTS_SQL).to_arrow_table().to_pylist()
    verdicts_df = queries.url_verdicts(spark, data_dir)
    assert_same_rows(collect_dicts(verdicts_df), expected)
    assert not any(
        node in get_final_plan(verdicts_df)
        for node in ("Python", "Arrow", "NestedLoop")
    )
