"""Test the batch jobs on catalogs small enough to verify by hand."""

import json

import pytest

from fieldatlas.layout import RECORD_SCHEMA
from fieldatlas.operators.drift import Baseline
from fieldatlas.operators.verification import reconcile_by_model, verify_values
from fieldatlas.plans.extract import run_extraction
from fieldatlas.plans.info import run_info
from fieldatlas.plans.refresh import IncrementalInventory
from fieldatlas.plans.reload import run_reload
from fieldatlas.plans.resume import ResumableExtraction
from fieldatlas.plans.spec_first import extract_supported, run_startup_check
from fieldatlas.plans.verify import run_explore_verification, run_inventory_verification
from fieldatlas.queries.defaults import RUN_TIME
from fieldatlas.queries.extraction import RESUME_EXTRACTION_SQL, spec_driven_extraction
from fieldatlas.queries.sql_parts import SPECS_CTE
from fieldatlas.sources.sinks import read_inventory, write_inventory
from fieldatlas.sources.tables import EXPLORE_DOCS, MODEL_LISTING
from tests import plain_reader
from tests.builders import (
    baseline,
    make_document,
    field,
    make_df,
    model,
    read_rows,
    make_response,
    make_snapshot,
    spec,
    stored,
)
from tests.comparing import (
    assert_matches_sql,
    assert_same_rows,
    collect_dicts,
    run_sql,
    collect_tuples,
)

SEEN_IN = (
    "seen_in_model_count",
    "seen_in_explore_count",
    "total_times_used",
    "seen_explores",
)


@pytest.fixture(scope="module")
def listing(spark):
    explores = ("z", "y", "down", "silent", "bare")
    models = [model(0, "a", *explores), model(1, "a1", "b"), model(2, "idle")]
    return make_df(spark, "model_listing", models)


@pytest.fixture(scope="module")
def responses(spark):
    rows = [
        make_response(1, "a", "z", make_document("z", field("v.id", times_used=1))),
        make_response(
            2, "a", "y", make_document("y", field("v.id", times_used=2), field("v.own"))
        ),
        make_response(3, "a1", "b", make_document("b", field("v.id", times_used=4))),
        make_response(9, "a", "down", make_document("down", field("v.outdated"))),
        make_response(5, "a", "down", None, hour=1),
        make_response(6, "a", "bare", make_document("bare")),
        make_response(
            7, "unlisted", "z", make_document("z", field("v.id", times_used=100))
        ),
    ]
    return make_df(spark, "explore_docs", rows + rows[:1])


@pytest.fixture(scope="module")
def reviewed(spark):
    return Baseline.from_table(make_df(spark, "spec_baseline", baseline()))


def test_extraction_enriches_reports_and_records_failures(
    spark, listing, responses, tmp_path
):
    output_path = str(tmp_path / "fields")
    run_extraction(listing, responses, output_path)
    result = run_extraction(listing, responses, output_path)

    assert (result.n_pairs, result.n_failed, result.n_rows, result.n_definitions) == (
        6,
        2,
        4,
        2,
    )
    shared_field_df = read_inventory(spark, output_path).filter("field_name = 'v.id'")
    assert (
        collect_tuples(shared_field_df, *SEEN_IN)
        == [(2, 3, 7, ["a1::b", "a::y", "a::z"])] * 3
    )
    assert collect_tuples(spark.read.parquet(f"{output_path}_failures")) == [
        ("a", "down", 5, "fetch_error", "500 server error"),
        ("a", "silent", None, "fetch_error", "no response"),
    ]


@pytest.mark.parametrize(
    ("options", "expected"),
    [
        ({"model": "a", "explore": ""}, [(1, 2, 3, ["a::y", "a::z"])] * 2),
        ({"model": "a", "explore": "b"}, []),
        ({"lists": False}, [(2, 3, 7, [])] * 3),
    ],
)
def test_seen_in_is_scoped_to_current_run(
    spark, listing, responses, tmp_path, options, expected
):
    output_path = str(tmp_path / "fields")
    run_extraction(listing, responses, output_path, **options)
    shared_field_df = read_inventory(spark, output_path).filter("field_name = 'v.id'")
    assert collect_tuples(shared_field_df, *SEEN_IN) == expected


def test_duplicate_pairs_are_counted_once_per_listing_entry(spark, responses, tmp_path):
    listing = make_df(
        spark, "model_listing", [model(0, "a", "z", *["y", "down"] * 250)]
    )
    output_path = str(tmp_path / "fields")
    result = run_extraction(listing, responses, output_path)
    assert (result.n_pairs, result.n_failed, result.n_rows) == (501, 250, 501)
    counts = (
        read_inventory(spark, output_path)
        .groupBy("field_name", "total_times_used")
        .count()
    )
    assert collect_tuples(counts) == [("v.id", 501, 251), ("v.own", 0, 250)]


def test_empty_run_does_not_overwrite_table(spark, listing, responses, caplog):
    assert run_extraction(listing, responses, "loaded_fields", "bq").written
    assert spark.table("loaded_fields_failures").count() == 2
    assert not run_extraction(
        listing, responses, "loaded_fields", "bq", model="A"
    ).written
    assert spark.table("loaded_fields").count() == 4
    assert "left as it is" in caplog.text


def test_info_reports_totals_without_explores(spark):
    info = run_info(make_df(spark, "model_listing", [model(0, "a"), model(4, None)]))
    assert (info.total_models, info.total_explores, info.ranking.count()) == (2, 0, 0)


def test_interrupted_extraction_resumes_without_data_loss_or_duplicates(
    spark, awkward_dir, tmp_path
):
    listing, responses = (
        table.read(spark, awkward_dir) for table in (MODEL_LISTING, EXPLORE_DOCS)
    )
    first_run = ResumableExtraction(spark, str(tmp_path), n_slices=4)
    assert not first_run.run(listing, responses, max_slices=2, extracted_at=RUN_TIME)
    max(tmp_path.glob("*/_SUCCESS")).unlink()
    completed_pairs = first_run.finished().select("model_name", "explore_name")
    assert not completed_pairs.isEmpty()

    # Drop the responses of completed pairs so that reprocessing them would show up as lost rows.
    remaining_responses = responses.join(
        completed_pairs, completed_pairs.columns, "left_anti"
    )
    resumed_run = ResumableExtraction(spark, str(tmp_path), n_slices=3)
    assert resumed_run.run(listing, remaining_responses)
    output_dirs = set(tmp_path.iterdir())
    assert resumed_run.run(listing, responses)
    assert set(tmp_path.iterdir()) == output_dirs
    assert_matches_sql(resumed_run.records(), RESUME_EXTRACTION_SQL, awkward_dir)
    reasons = dict(collect_tuples(resumed_run.failures(), "explore_name", "reason"))
    assert reasons["never_fetched"] == "no response"


def test_merge_replaces_keeps_and_deletes_whole_explores(
    spark, listing, responses, tmp_path
):
    renamed_response = make_response(
        8, "a1", "b", make_document("silent", field("v.id")), hour=2
    )
    listing = listing.union(
        make_df(spark, "model_listing", [model(3, "a1", "b", "silent")])
    )
    responses = responses.union(make_df(spark, "explore_docs", [renamed_response]))
    existing_rows = [
        stored("a", name, "v.old") for name in ("z", "down", "down", "bare", "deleted")
    ]
    inventory = IncrementalInventory(spark, str(tmp_path))
    inventory.adopt(make_df(spark, "stored_fields", existing_rows))

    inventory.merge(listing, responses, RUN_TIME)
    first_merge_rows = collect_dicts(inventory.read())
    inventory.merge(listing, responses, RUN_TIME)

    assert_same_rows(collect_dicts(inventory.read()), first_merge_rows)
    assert collect_tuples(
        inventory.read(), "model_name", "explore_name", "field_name"
    ) == [
        ("a", "down", "v.old"),
        ("a", "down", "v.old"),
        ("a", "y", "v.id"),
        ("a", "y", "v.own"),
        ("a", "z", "v.id"),
        ("a1", "silent", "v.id"),
    ]
    assert ("a", "down", 5, "fetch_error", "500 server error") in collect_tuples(
        inventory.stale()
    )


def test_merge_stores_each_seen_in_list_once(spark, tmp_path):
    names = [f"e{i:03}" for i in range(600)]
    inventory = IncrementalInventory(spark, str(tmp_path))
    inventory.adopt(
        make_df(spark, "stored_fields", [stored("m", name, "v.id") for name in names])
    )
    assert collect_tuples(inventory.read(), "seen_in_explore_count") == [(0,)] * len(
        names
    )

    listing = make_df(spark, "model_listing", [model(0, "m", *names)])
    inventory.merge(listing, make_df(spark, "explore_docs", []), RUN_TIME)
    list_counts = inventory.read().groupBy("seen_explores").count().collect()
    assert list_counts == [([f"m::{name}" for name in names], len(names))]
    raw_df = spark.read.parquet(f"{tmp_path}/inventory/*")
    assert raw_df.selectExpr("explode(seen_explores)").count() == len(names)


def test_verification_passes_fresh_output_and_detects_each_discrepancy(
    spark, listing, responses, tmp_path
):
    output_path = str(tmp_path / "fields")
    tampered_path = str(tmp_path / "tampered")
    run_extraction(listing, responses, output_path, "csv")
    listed_responses = responses.filter("model_name <> 'unlisted'")
    assert run_explore_verification(responses, "a", "y", output_path, "csv").passed
    assert run_inventory_verification(
        listed_responses, output_path, str(tmp_path / "report"), "csv"
    ).passed

    rows = [
        stored("a", "y", "v.id", times_used=2, dimension_group=group)
        for group in (None, "")
    ]
    write_inventory(
        make_df(spark, "stored_fields", [*rows, stored("a", "y", "v.gone")]),
        tampered_path,
    )
    result = run_explore_verification(responses, "a", "y", tampered_path)
    assert not result.passed
    assert collect_tuples(result.findings) == [
        ("v.gone", "extra", None, None, None),
        ("v.id", "duplicate", None, None, None),
        ("v.id", "value", "dimension_group", None, ""),
        ("v.own", "missing", None, None, None),
    ]
    assert not run_inventory_verification(
        listed_responses, tampered_path, str(tmp_path / "report")
    ).passed
    for explore in ("down", "silent"):
        findings = run_explore_verification(
            responses, "a", explore, tampered_path
        ).findings
        assert collect_tuples(findings) == [(None, "unverifiable", None, None, None)]


def test_verify_values_compares_custom_columns(spark):
    expected = make_df(
        spark, "stored_fields", [stored("m", "e", "v.a", label="New", hidden=True)]
    )
    actual = make_df(spark, "stored_fields", [stored("m", "e", "v.a", label="Old")])
    differences = verify_values(expected, actual, columns=["label", "tags"])
    assert collect_tuples(differences, "column_name", "expected", "actual") == [
        ("label", "New", "Old")
    ]


def test_reconciliation_counts_unmatched_rows(spark):
    unchanged = stored("m", "e", "v.a")
    changed = stored("m", "e", "v.b", tags=["x", "y"])
    expected = make_df(spark, "stored_fields", [unchanged, changed])
    actual = make_df(
        spark, "stored_fields", [unchanged, unchanged, changed | {"tags": ["y", "x"]}]
    )
    summary_df = reconcile_by_model(expected, actual, RECORD_SCHEMA.names)
    assert collect_tuples(summary_df) == [("m", 2, 3, 3, 1)]


def test_malformed_lines_are_quarantined_with_location_and_reason(spark, tmp_path):
    # All of these lines, including the malformed ones, are synthetic.
    records = [
        stored("a", "e", "v.a"),
        stored("b", "e", "v.a"),
        stored("a", "e", "v.a", hidden=1),
    ]
    json_lines = [json.dumps(record) for record in records]
    lines = [
        {"line_id": n, "file_name": "old.jsonl", "line_no": n + 1, "line_text": text}
        for n, text in enumerate([*json_lines, "  ", "{}", "{cut"])
    ]
    result = run_reload(make_df(spark, "export_lines", lines), str(tmp_path), model="a")
    assert collect_tuples(result.records, "line_id") == [(0,)]
    assert collect_tuples(
        spark.read.parquet(str(tmp_path)), "file_name", "line_no", "reason"
    ) == [
        ("old.jsonl", 3, "hidden has the wrong type"),
        ("old.jsonl", 5, "project_name is missing"),
        ("old.jsonl", 6, "the line is not one JSON object"),
    ]


def test_startup_check_blocks_servers_and_warns_per_path(spark, reviewed, tmp_path):
    snapshots = [
        make_snapshot(1, "fine", spec()),
        make_snapshot(2, "grown", spec(explore={"new": {"type": "string"}})),
        make_snapshot(3, "broken", spec(explore={"label": None})),
        make_snapshot(9, "down", spec()),
        make_snapshot(5, "down", None, day=1),
    ]
    result = run_startup_check(
        make_df(spark, "api_specs", snapshots), reviewed, str(tmp_path)
    )
    assert collect_tuples(
        result.blocked, "server_name", "verdict", "broken_columns"
    ) == [
        ("broken", "error", ["explore_label"]),
        ("down", "unhealthy", None),
    ]
    assert collect_tuples(result.warnings, "server_name", "api_path", "change") == [
        ("broken", "label", "removed"),
        ("grown", "new", "added"),
    ]


def test_unsupported_attributes_fall_back_to_defaults(
    spark, listing, responses, reviewed, caplog
):
    retyped_spec = spec(field_properties={"times_used": {"type": "string"}})
    rows = [
        make_snapshot(3, "s", spec()),
        make_snapshot(2, "t", retyped_spec, day=1),
        make_snapshot(1, "s", "", day=2),
    ]
    records = extract_supported(
        listing, responses, make_df(spark, "api_specs", rows), reviewed
    )
    assert collect_tuples(records, "spec_id", "times_used") == [(2, 0)] * 4
    assert "fields.dimensions[].times_used" in caplog.text

    unreadable_specs = make_df(spark, "api_specs", rows[2:])
    assert extract_supported(listing, responses, unreadable_specs, reviewed).isEmpty()


@pytest.mark.parametrize("tables", ["data_dir", "awkward_dir"])
def test_spec_driven_extraction_matches_reference_on_full_tables(
    spark, request, tables
):
    input_dir = request.getfixturevalue(tables)
    latest_spec_sql = f"""
        WITH {SPECS_CTE}
        SELECT spec_id, list(api_path) FILTER (change <> 'added') AS lost
        FROM snapshots LEFT JOIN drift USING (spec_id) WHERE is_readable
        GROUP BY spec_id, fetched_at ORDER BY fetched_at DESC, spec_id DESC LIMIT 1"""
    ((spec_id, unsupported_paths),) = (
        row.values() for row in run_sql(latest_spec_sql, input_dir).to_pylist()
    )
    documents = plain_reader.listed_documents(
        read_rows(input_dir, "model_listing"), read_rows(input_dir, "explore_docs")
    )
    expected = []
    for name, document in documents:
        pruned_document = plain_reader.drop_keys(
            document, lambda path, _: path in (unsupported_paths or ())
        )
        rows = plain_reader.records(pruned_document, name) or ()
        expected += [row | {"spec_id": spec_id} for row in rows]
    records = spec_driven_extraction(spark, input_dir).drop(
        "extracted_at", "schema_version"
    )
    assert_same_rows(collect_dicts(records), expected)
