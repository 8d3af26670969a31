"""Round-trip tests for every sink format. The edge-case strings are synthetic."""

import csv
import itertools
import json
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from fieldatlas.layout import INVENTORY_COLUMNS, RECORD_COLUMNS, RECORD_SCHEMA
from fieldatlas.operators.seen_in import enrich_seen_in
from fieldatlas.sources.sinks import Format, read_inventory, write_inventory
from tests.builders import make_df, stored
from tests.comparing import assert_same_rows, collect_dicts, collect_tuples

_TEXT_FRAGMENTS = ("", *'a "\\,#\n\r\t\x00\ufeff\u2028📦')
EDGE_CASE_TEXTS = sorted(
    {"".join(fragments) for fragments in itertools.product(_TEXT_FRAGMENTS, repeat=3)}
    | {"NULL", "null", "\\N", "[]", '""""', "x" * 100_000}
)


@pytest.fixture(params=list(Format), ids=lambda fmt: fmt.value)
def sink(request, tmp_path):
    is_table = request.param is Format.TABLE
    return (tmp_path.name if is_table else str(tmp_path / "out [1]")), request.param


def _make_inventory_df(spark, *field_names):
    return make_df(
        spark, "stored_fields", [stored("m", "e", name) for name in field_names]
    )


def test_edge_case_strings_round_trip(spark, sink):
    rows = [
        stored(
            text,
            "e",
            "v.a",
            project_name=text,
            sql=text or None,
            tags=[text],
            schema_version=text,
        )
        for text in EDGE_CASE_TEXTS
    ]
    write_inventory(make_df(spark, "stored_fields", rows), *sink)
    assert_same_rows(collect_dicts(read_inventory(spark, *sink, RECORD_SCHEMA)), rows)


def test_only_csv_reads_empty_string_as_null(spark, sink):
    write_inventory(
        make_df(spark, "stored_fields", [stored("m", "e", "v.a", sql="")]), *sink
    )
    expected = None if sink[1] is Format.CSV else ""
    assert collect_tuples(read_inventory(spark, *sink, RECORD_SCHEMA), "sql") == [
        (expected,)
    ]


def test_second_write_overwrites_rows_and_schema(spark, sink):
    write_inventory(_make_inventory_df(spark, "v.old", "v.older"), *sink)
    write_inventory(enrich_seen_in(_make_inventory_df(spark, "v.new")), *sink)
    reloaded_df = read_inventory(spark, *sink)
    assert collect_tuples(reloaded_df, "field_name", "seen_explores") == [
        ("v.new", ["m::e"])
    ]
    assert read_inventory(spark, *sink, RECORD_SCHEMA).columns == list(RECORD_COLUMNS)


@pytest.mark.parametrize(
    "new_columns", [{}, {"extra": 1}], ids=["same columns", "more columns"]
)
def test_failed_write_preserves_existing_rows(spark, sink, new_columns):
    write_inventory(_make_inventory_df(spark, "v.old"), *sink)
    df = _make_inventory_df(spark, *"abcdefgh").repartition(4)
    df = df.select(
        "*", *(F.lit(value).alias(name) for name, value in new_columns.items())
    )
    fail_in_last_task = F.when(
        F.spark_partition_id() == 3, F.raise_error("task lost")
    ).otherwise("")
    with pytest.raises(Exception, match="task lost"):
        write_inventory(
            df.withColumn("label", fail_in_last_task), *sink, is_empty=False
        )
    assert collect_tuples(
        read_inventory(spark, *sink, RECORD_SCHEMA), "field_name"
    ) == [("v.old",)]

    write_inventory(df, *sink)
    assert read_inventory(spark, *sink, RECORD_SCHEMA).count() == 8


def test_empty_write_truncates_only_text_sinks(spark, sink):
    write_inventory(_make_inventory_df(spark, "v.a"), *sink)
    was_written = write_inventory(_make_inventory_df(spark), *sink)
    assert was_written == (sink[1] in (Format.JSONL, Format.CSV))
    assert read_inventory(spark, *sink, RECORD_SCHEMA).count() == (
        0 if was_written else 1
    )


def test_read_filters_by_model_and_explore(spark, sink):
    rows = [
        stored(model, explore, "v.a")
        for model in ("007", "7")
        for explore in ("e", "E")
    ]
    write_inventory(make_df(spark, "stored_fields", rows), *sink)
    reloaded_df = read_inventory(spark, *sink, RECORD_SCHEMA, model="007", explore="E")
    assert collect_tuples(reloaded_df, "model_name", "explore_name") == [("007", "E")]


def test_jsonl_output_has_all_keys_in_column_order(spark, tmp_path):
    write_inventory(
        enrich_seen_in(_make_inventory_df(spark, "v.a")), str(tmp_path), "JSONL"
    )
    (line,) = [
        line
        for part in tmp_path.glob("part-*")
        for line in part.read_text().splitlines()
    ]
    assert tuple(json.loads(line)) == INVENTORY_COLUMNS


def test_csv_output_is_readable_by_standard_parser(spark, tmp_path):
    rows = [
        stored("m", "e", "v.a", description=text, tags=["a", text])
        for text in EDGE_CASE_TEXTS
    ]
    write_inventory(make_df(spark, "stored_fields", rows), str(tmp_path), "Csv")
    parsed_rows = []
    for part in tmp_path.glob("part-*"):
        with part.open(newline="", encoding="utf-8") as file:
            for row in csv.DictReader(file):
                parsed_rows.append(
                    (row["description"], json.loads(row["tags"]), row["sql"])
                )
    assert sorted(parsed_rows) == [(text, ["a", text], "") for text in EDGE_CASE_TEXTS]


def test_unknown_format_fails_fast():
    with pytest.raises(ValueError, match="xml"):
        write_inventory(None, "unused", "xml")


@pytest.mark.parametrize("target", [".", "notes.txt"])
def test_non_spark_files_are_never_overwritten(spark, tmp_path, target):
    notes_path = Path(tmp_path, "notes.txt")
    notes_path.write_text("keep me")
    with pytest.raises(FileExistsError):
        write_inventory(_make_inventory_df(spark, "v.a"), str(tmp_path / target))
    assert notes_path.read_text() == "keep me"
