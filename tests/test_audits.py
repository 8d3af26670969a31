"""Tests for reports and audits against hand-computed expected rows."""

from datetime import date

from fieldatlas.operators import changes, drift, legacy, reports, usage
from fieldatlas.operators.specs import parse_specs
from fieldatlas.operators.validation import validate_documents
from tests.builders import (
    baseline,
    make_document,
    make_event,
    field,
    make_df,
    model,
    make_response,
    make_snapshot,
    spec,
    stored,
)
from tests.comparing import collect_tuples


def _make_inventory_df(spark, *rows):
    return make_df(spark, "stored_fields", rows)


def _make_checked_documents_df(spark, *responses):
    return validate_documents(make_df(spark, "explore_docs", responses))


def test_legacy_audits(spark):
    inventory_df = _make_inventory_df(
        spark,
        stored("a", "e", "v.x", times_used=7),
        stored("a", "e", "v.y", times_used=1),
        stored("b", "e", "v.y"),
    )
    columns = "model_name", "field_name", "times_used"
    rows = [("a", "v.x", 0), ("a", "v.x", None), ("b", "v.y", 3), ("a", "v.typo", 0)]
    rows += [(None, "v.x", 0), (None, "v.y", 0), (None, "v.y", 0), (None, "v.z", 0)]
    common_values = {"project_name": "shop", "explore_name": "e"}
    legacy_df = make_df(
        spark,
        "legacy_fields",
        [common_values | dict(zip(columns, r, strict=True)) for r in rows],
    )
    listing_df = make_df(
        spark, "model_listing", [model(0, "a", "e", "e", "own"), model(1, "b", "e")]
    )
    event = make_event(
        1, ["v.x", "v.y", "v.x", "v.other"], model_name="a", explore_name="e"
    )

    assert collect_tuples(legacy.compute_merge_fanout(inventory_df, listing_df)) == [
        ("shop", "e", 2, 3, 6, 3)
    ]
    assert collect_tuples(legacy.audit_attribution(legacy_df, inventory_df)) == [
        (8, 1, 4, 12.5, 50, 62.5, 1, 7)
    ]
    assert collect_tuples(legacy.diff_explores(legacy_df, inventory_df)) == [
        ("shop", "a", "e", 3, 2, 1, 1, 1, False),
        ("shop", "b", "e", 1, 1, 1, 0, 0, True),
    ]
    assert collect_tuples(legacy.infer_missing_models(legacy_df, inventory_df)) == [
        ("shop", "e", "v.x", 1, "resolved", "a", ["a"]),
        ("shop", "e", "v.y", 2, "ambiguous", None, ["a", "b"]),
        ("shop", "e", "v.z", 1, "unknown", None, []),
    ]
    assert collect_tuples(
        legacy.ghost_usage(legacy_df, make_df(spark, "usage_events", [event, event]))
    ) == [
        ("a", "e", "v.x", "zero_usage", 1),
        ("a", "e", "v.y", "null_model", 1),
    ]


def test_spec_field_mapping_schema_drift_and_change_history(spark):
    changed_spec = spec(explore={"id": None, "label": {"type": "integer"}, "new": {}})
    rows = [
        make_snapshot(5, "s", spec()),
        make_snapshot(9, "s", "{", 1),
        make_snapshot(2, "s", changed_spec, 2),
    ]
    specs_df = parse_specs(make_df(spark, "api_specs", rows))
    spec_baseline = drift.Baseline.from_table(
        make_df(spark, "spec_baseline", baseline())
    )

    mapping_df = drift.field_mapping(specs_df, spec_baseline).filter(
        "spec_id = 2 AND api_path NOT LIKE 'f%'"
    )
    assert collect_tuples(
        mapping_df, "api_path", "api_type", "required", "output_column"
    ) == [
        ("label", "integer", False, "explore_label"),
        ("name", "string", True, "explore_name"),
        ("new", "unknown", False, None),
    ]
    expected_changes = [
        (2, "id", "removed", "string", None),
        (2, "label", "retyped", "string", "integer"),
        (2, "new", "added", None, "unknown"),
    ]
    columns = "spec_id", "api_path", "change", "old_type", "new_type"
    assert collect_tuples(
        drift.schema_drift(specs_df, spec_baseline), *columns, "action"
    ) == [
        (*row, action)
        for row, action in zip(
            expected_changes, ["none", "major", "review"], strict=True
        )
    ]
    history = collect_tuples(
        drift.change_history(specs_df), *columns, "previous_spec_id"
    )
    assert history == [(*row, 5) for row in expected_changes]


def test_detects_changes_against_stored_inventory(spark):
    inventory_df = _make_inventory_df(
        spark,
        stored("sales", "orders", "v.old", sql="1", source_file_path="shop/v.view"),
        stored("sales", "orders", "v.same", sql="2", source_file_path="shop/v.view"),
        stored("sales", "failed", "v.elsewhere", sql="1"),
    )
    updated_document = make_document(
        "orders", field("v.new", sql="1"), field("v.same", sql="2")
    )
    documents_df = _make_checked_documents_df(
        spark,
        make_response(1, "sales", "orders", updated_document),
        make_response(2, "sales", "failed", None),
    )
    events = [
        make_event(
            1, ["v.old", "v.same", "calculation_1", "v.elsewhere"], dashboard_id=7
        ),
        make_event(2, ["v.old"], day=3, dashboard_id=7),
        make_event(3, ["v.elsewhere"], dashboard_id=7, explore_name="failed"),
        make_event(4, ["v.old"], day=9),
    ]
    events_df = make_df(spark, "usage_events", events * 2)

    assert collect_tuples(changes.renamed_fields(documents_df, inventory_df)) == [
        ("sales", "orders", "v.old", "v.new")
    ]
    assert collect_tuples(changes.seen_in_changes(documents_df, inventory_df)) == [
        ("v.new", 0, 1, ["sales::orders"], []),
        ("v.old", 1, 0, [], ["sales::orders"]),
    ]
    at_risk_df = changes.dashboards_at_risk(documents_df, inventory_df, events_df)
    assert collect_tuples(at_risk_df, "field_name", "n_queries", "cause") == [
        ("calculation_1", 1, "never_seen"),
        ("v.elsewhere", 1, "never_seen"),
        ("v.old", 2, "removed"),
    ]
    lineage_df = usage.build_dashboard_lineage(inventory_df, events_df)
    assert collect_tuples(lineage_df) == [(7, "shop/v.view", 2, 2, date(2025, 12, 4))]


def test_reports_on_small_inventory(spark):
    inventory_df = _make_inventory_df(
        spark,
        stored(
            "a", "e", "v.day", dimension_group="v.at", times_used=5, description="When"
        ),
        stored("a", "e", "v.sum", category="measure", hidden=True, description=" "),
        stored("a", "e", "w.id", primary_key=True, sql="id"),
        stored("a", "f", "v.day", dimension_group="v.at", times_used=2),
        stored("b", "e", "v.day", project_name="web"),
    )
    assert collect_tuples(reports.build_inventory_rollup(inventory_df)) == [
        ("explore", "shop", "a", "e", 3, 1, 2, 2, 5, 3),
        ("explore", "shop", "a", "f", 1, 0, 0, 1, 2, 1),
        ("explore", "web", "b", "e", 1, 0, 1, 1, 0, 1),
        ("model", "shop", "a", None, 4, 1, 2, 3, 7, 3),
        ("model", "web", "b", None, 1, 0, 1, 1, 0, 1),
        ("project", "shop", None, None, 4, 1, 2, 3, 7, 3),
        ("project", "web", None, None, 1, 0, 1, 1, 0, 1),
        ("server", None, None, None, 5, 1, 3, 4, 7, 3),
    ]
    assert collect_tuples(reports.count_by_category(inventory_df)) == [
        (None, True, 5),
        ("dimension", False, 4),
        ("measure", False, 1),
    ]
    assert collect_tuples(reports.collect_dimension_groups(inventory_df)) == [
        ("a", "e", "v.at", 1, ["v.day"]),
        ("a", "f", "v.at", 1, ["v.day"]),
    ]
    assert collect_tuples(reports.find_unused_views(inventory_df)) == [
        ("a", "e", "w", 1, False, False),
        ("b", "e", "v", 1, False, True),
    ]
    assert collect_tuples(reports.get_top_explores(inventory_df, 2)) == [
        (1, "a", "e", 3),
        (2, "a", "f", 1),
    ]
    assert collect_tuples(reports.get_top_fields_per_model(inventory_df)) == [
        ("a", 1, "v.day", 7, 2)
    ]
    assert collect_tuples(reports.find_primary_key_gaps(inventory_df)) == [
        ("a", "e", "v", 0, 1)
    ]
    gaps = collect_tuples(reports.find_sql_permission_gaps(inventory_df))
    assert gaps == [("a", 3, 2, False), ("b", 1, 1, True)]


def test_quantiles_preserve_values_beyond_double_precision(spark):
    large_count = 2**53 + 1
    quantiles_df = reports.compute_usage_quantiles(
        _make_inventory_df(spark, stored("m", "e", "v.x", times_used=large_count))
    )
    assert collect_tuples(quantiles_df) == [
        ("dimension", "string", 1, large_count, large_count, large_count, large_count)
    ]
