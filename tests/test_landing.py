"""Test fetching and landing API responses. The malformed files are synthetic."""

import json
import time
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from fieldatlas.operators.listing import normalize_models
from fieldatlas.operators.profiling import extract_attributes
from fieldatlas.operators.responses import get_latest_responses
from fieldatlas.sources import landing
from fieldatlas.sources.fetch import FetchPolicy, fetch_explores
from fieldatlas.sources.lines import read_lines
from tests.builders import make_df, model, read_rows, make_response
from tests.comparing import (
    assert_same_rows,
    get_final_plan,
    collect_dicts,
    collect_tuples,
)

EDGE_CASE_NAMES = (
    "",
    "007",
    "7",
    "a/b",
    "k=v %2F",
    " padded ",
    "__HIVE_DEFAULT_PARTITION__",
    "é" * 400,
)


def test_responses_round_trip_any_name_and_model_filter_prunes_partitions(
    spark, tmp_path
):
    rows = [
        make_response(n, name, name, '{\n "label": "x"}')
        for n, name in enumerate(EDGE_CASE_NAMES)
    ]
    landing.write_responses(make_df(spark, "explore_docs", rows), str(tmp_path))
    assert_same_rows(collect_dicts(landing.read_responses(spark, str(tmp_path))), rows)

    filtered_df = landing.read_responses(spark, str(tmp_path), model="007")
    assert "PartitionFilters: [isnotnull(shard" in get_final_plan(filtered_df)
    assert collect_tuples(extract_attributes(filtered_df, {"title": "label"})) == [
        ("007", "007", True, "x")
    ]


def test_reads_response_files_written_by_external_tool(spark, tmp_path):
    partition_dir = tmp_path / "model_name=007" / "explore_name=a%2Fb"
    partition_dir.mkdir(parents=True)
    (partition_dir / "answer.json").write_text('{\n"name": "a/b"\n}')
    responses = landing.read_response_files(spark, str(tmp_path))
    assert collect_tuples(responses, "model_name", "explore_name", "payload") == [
        ("007", "a/b", '{\n"name": "a/b"\n}')
    ]


def test_specs_round_trip(spark, tmp_path, awkward_dir):
    rows = read_rows(awkward_dir, "api_specs")
    rows[0]["fetched_at"] = rows[0]["fetched_at"].replace(microsecond=123_456)
    landing.write_specs(make_df(spark, "api_specs", rows), str(tmp_path))
    assert_same_rows(collect_dicts(landing.read_specs(spark, str(tmp_path))), rows)


def test_listing_response_preserves_order_and_ignores_unknown_keys(spark, tmp_path):
    models = [
        {"name": "z", "explores": [{"name": "e", "x": 1}, None], "y": {}},
        {"name": "007"},
    ]
    (tmp_path / "models.json").write_text(json.dumps(models, indent=2))
    listing = normalize_models(
        landing.read_listing_response(spark, str(tmp_path / "models.json"))
    )
    assert collect_tuples(listing) == [
        (0, "z", "", None, ["e", ""]),
        (1, "007", "", None, []),
    ]


@pytest.mark.parametrize("read", [landing.read_listing, landing.read_listing_response])
def test_malformed_listing_raises_on_read(spark, tmp_path, read):
    (tmp_path / "models.json").write_text('[{"name": "cut')
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        read(spark, str(tmp_path)).collect()


def test_fetch_records_failed_requests_and_filters_before_requesting(spark, tmp_path):
    def lookup(model_name, explore_name):
        Path(tmp_path, f"asked-{model_name}-{explore_name}").touch(exist_ok=False)
        if explore_name == "slow":
            raise TimeoutError("no answer")
        return {"http_status": 404} if explore_name == "gone" else "not even JSON"

    listing = [model(0, "m", "fine", "fine", "slow", "gone"), model(1, "other", "fine")]
    responses = fetch_explores(
        make_df(spark, "model_listing", listing),
        lookup,
        str(tmp_path / "landed"),
        model="m",
    )
    assert collect_tuples(
        responses, "explore_name", "http_status", "payload", "error"
    ) == [
        ("fine", 200, "not even JSON", None),
        ("gone", 404, None, "the answer has no body"),
        ("slow", None, None, "TimeoutError: no answer"),
    ]
    assert len(list(tmp_path.glob("asked-*"))) == 3


@pytest.mark.parametrize("concurrency", [1, 3])
def test_fetch_respects_concurrency_limit(spark, tmp_path, concurrency):
    def lookup(*_):
        start = time.time()
        time.sleep(0.05)
        return json.dumps([start, time.time()])

    listing = make_df(spark, "model_listing", [model(0, "m", *map(str, range(24)))])
    responses = fetch_explores(listing, lookup, str(tmp_path), concurrency=concurrency)
    intervals = [
        json.loads(payload) for (payload,) in collect_tuples(responses, "payload")
    ]
    assert len(intervals) == 24
    assert (
        max(sum(start <= t < end for start, end in intervals) for t, _ in intervals)
        <= concurrency
    )


def test_batched_fetch_assigns_contiguous_name_range_to_each_task(spark, tmp_path):
    names = [f"e{i:02}" for i in range(24)]
    policy = FetchPolicy(pairs_per_commit=8)
    listing = make_df(
        spark, "model_listing", [model(0, "m", *reversed(names), *names[:5])]
    )
    responses = fetch_explores(
        listing, lambda *_: "{}", str(tmp_path), None, None, 2, policy
    )
    names_by_task = responses.groupBy("_metadata.file_name").agg(
        F.sort_array(F.collect_list("explore_name")).alias("names")
    )
    name_ranges = sorted(row.names for row in names_by_task.collect())
    assert name_ranges == [names[start : start + 4] for start in range(0, 24, 4)]


def test_fetch_enters_lookup_context_manager_and_refetch_becomes_latest(
    spark, tmp_path
):
    class Client:
        def __init__(self, payload):
            self.answer, self.is_open = payload, False

        def __enter__(self):
            self.is_open = True

        def __exit__(self, *_):
            self.is_open = False

        def __call__(self, *_):
            return self.answer if self.is_open else None

    listing = make_df(spark, "model_listing", [model(0, "m", "e")])
    fetch_explores(listing, Client("first"), str(tmp_path), concurrency=1)
    responses = fetch_explores(listing, Client("second"), str(tmp_path), concurrency=1)
    assert responses.count() == 2
    assert collect_tuples(get_latest_responses(responses), "payload") == [("second",)]


def test_lines_are_numbered_per_file_across_splits(spark, settings, tmp_path):
    settings({"spark.sql.files.maxPartitionBytes": "100"})
    line_counts = {"long.jsonl": 120, "short.jsonl": 3}
    for name, n_lines in line_counts.items():
        (tmp_path / name).write_text(
            "".join(f"{line_no}\n" for line_no in range(1, n_lines + 1))
        )
    lines = read_lines(spark, str(tmp_path))
    assert collect_tuples(
        lines, F.substring_index("file_name", "/", -1), "line_no", "line_text"
    ) == [
        (name, line_no, str(line_no))
        for name, n_lines in line_counts.items()
        for line_no in range(1, n_lines + 1)
    ]
