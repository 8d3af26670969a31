"""Test the listing-to-inventory harvest and field history, using functions as fake servers."""

import dataclasses
import random
from collections import Counter
from datetime import timedelta

import pytest

from fieldatlas.operators.drift import Baseline
from fieldatlas.plans.harvest import HARVEST_POLICY, Harvester, UnsupportedSpecError
from fieldatlas.plans.history import FieldHistory
from fieldatlas.sources.fetch import FetchPolicy, fetch_explores
from fieldatlas.sources.sinks import read_inventory
from tests.builders import (
    START_TIME,
    baseline,
    make_document,
    field,
    make_df,
    model,
    make_response,
    make_snapshot,
    spec,
    stored,
)
from tests.comparing import collect_tuples
from tests.measuring import get_shuffle_write_bytes


def _make_fake_server(log_path, responses_by_explore):
    """Build a lookup that logs requests to `log_path` and replays each explore's responses."""
    log_path.touch()

    def lookup(model_name, explore_name, fields=None):
        n_prior_requests = log_path.read_text().split().count(explore_name)
        with log_path.open("a") as file:
            file.write(f"{explore_name} {fields}\n")
        responses = responses_by_explore[explore_name]
        return responses[min(n_prior_requests, len(responses) - 1)]

    return lookup


def test_harvest_validates_spec_retries_and_records_failures(spark, tmp_path):
    valid_doc = make_document(
        "busy", field("v.own"), field("v.imported", project_name="core")
    )
    # The last two responses are synthetic and deliberately malformed.
    responses_by_explore = {
        "busy": [{"http_status": 429}, None, valid_doc],
        "down": [{"http_status": 503}] * 3 + [valid_doc],
        "gone": [{"http_status": 404}, valid_doc],
        "half": ['{"name": "\ud83d"}'],
        "odd": [42],
    }
    log_path = tmp_path / "requests"
    output_path = str(tmp_path / "fields")
    policy = dataclasses.replace(HARVEST_POLICY, first_pause=0)
    harvester = Harvester(
        spark,
        str(tmp_path / "run"),
        _make_fake_server(log_path, responses_by_explore),
        2,
        policy,
    )
    listing = make_df(spark, "model_listing", [model(0, "m", *responses_by_explore)])
    spec_baseline = Baseline.from_table(make_df(spark, "spec_baseline", baseline()))

    def run_harvest(spec_body):
        snapshots = make_df(spark, "api_specs", [make_snapshot(1, "s", spec_body)])
        return harvester.run(listing, snapshots, spec_baseline, output_path)

    for unsupported_spec in ("{", spec(explore={"label": None})):
        with pytest.raises(UnsupportedSpecError):
            run_harvest(unsupported_spec)
    assert log_path.read_text() == ""

    result = run_harvest(spec(explore={"id": None}))
    expected_counts = {
        "busy": 3,
        "down": 3,
        "gone": 1,
        "half": 1,
        "odd": 1,
        policy.fields: 9,
    }
    assert Counter(log_path.read_text().split()) == expected_counts
    assert (result.n_pairs, result.n_failed, result.n_rows, result.n_definitions) == (
        5,
        4,
        2,
        2,
    )
    malformed_df = result.failures.filter("reason LIKE 'unusable answer%'")
    assert collect_tuples(malformed_df, "explore_name") == [("half",), ("odd",)]
    written_rows = collect_tuples(
        read_inventory(spark, output_path), "field_name", "project_name"
    )
    assert written_rows == [("v.imported", "core"), ("v.own", "shop")]
    assert harvester.verify("m", "busy", output_path).passed


def test_resumed_fetch_skips_committed_requests(spark, tmp_path):
    names = [f"e{n}" for n in range(12)]
    log_path = tmp_path / "requests"
    landing_path = str(tmp_path / "docs")
    lookup = _make_fake_server(log_path, dict.fromkeys(names, ["{}"]))

    class ExpiringSessionClient:
        def __enter__(self):
            if log_path.read_text():
                raise ConnectionError("logged out")

        def __exit__(self, *_):
            return False

        def __call__(self, *args):
            return lookup(*args)

    listing = make_df(spark, "model_listing", [model(0, "m", *names)])
    options = {
        "concurrency": 1,
        "policy": FetchPolicy(pairs_per_commit=4),
        "resume": True,
    }
    with pytest.raises(Exception, match="logged out"):
        fetch_explores(listing, ExpiringSessionClient(), landing_path, **options)
    assert 0 < spark.read.parquet(landing_path).count() < 12
    assert fetch_explores(listing, lookup, landing_path, **options).count() == 12
    assert sorted(log_path.read_text().split()[::2]) == sorted(names)


def test_late_arriving_response_splits_validity_period(spark, tmp_path):
    def make_response_at(hour, *fields):
        return make_response(hour, "m", "e", make_document("e", *fields), hour)

    history = FieldHistory(spark, str(tmp_path))
    history.start(make_df(spark, "stored_fields", [stored("m", "e", "v.a")] * 2))
    on_time = [
        make_response_at(1, field("v.a", times_used=9)),
        make_response_at(3, field("v.a")),
        make_response_at(5),
    ]
    late = [
        make_response_at(2, field("v.a", label="A")),
        make_response(4, "m", "e", None, 4),
        on_time[0],
    ]
    for batch in (on_time, late, late):
        history.load(make_df(spark, "explore_docs", batch))

    assert collect_tuples(
        history.read(), "label", "from_fetch_id", "to_fetch_id", "valid_to"
    ) == [
        ("", None, 2, "2025-12-01T02:00:00.000000+00:00"),
        ("", 3, 5, "2025-12-01T05:00:00.000000+00:00"),
        ("A", 2, 3, "2025-12-01T03:00:00.000000+00:00"),
    ]
    assert collect_tuples(history.as_of(START_TIME + timedelta(hours=2)), "label") == [
        ("A",)
    ]


def test_history_shuffles_text_once_per_load_and_never_on_read(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("fieldatlas.plans.history._ROWS_PER_SHARE", 50, raising=False)
    # The descriptions are synthetic random data, so they are incompressible.
    descriptions = {
        f"v.f{n:03}": random.Random(n).randbytes(20_000).hex() for n in range(200)
    }
    old_names = list(descriptions)[:150]
    new_names = list(descriptions)[50:]
    rows = [
        stored("m", "e", name, description=descriptions[name]) for name in old_names
    ]
    fields = [
        field(name, description=descriptions[name])
        for name in [*new_names, new_names[0], new_names[-1]]
    ]
    history = FieldHistory(spark, str(tmp_path))
    bytes_before = get_shuffle_write_bytes(spark)
    history.start(make_df(spark, "stored_fields", rows))
    history.load(
        make_df(
            spark,
            "explore_docs",
            [make_response(1, "m", "e", make_document("e", *fields))],
        )
    )

    periods = collect_tuples(
        history.read(), "field_name", "description", "from_fetch_id", "to_fetch_id"
    )
    assert periods == [
        (
            name,
            description,
            None if name in old_names else 1,
            None if name in new_names else 1,
        )
        for name, description in descriptions.items()
    ]
    # Each description is shuffled once to deduplicate the input and once during the load.
    assert get_shuffle_write_bytes(spark) - bytes_before < 2.2 * 40_000 * (
        len(rows) + len(fields)
    )
