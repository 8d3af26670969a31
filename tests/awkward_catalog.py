"""A small catalog of edge-case rows. All data, including the malformed payloads, is synthetic."""

import json
import random

from tests.builders import (
    baseline,
    make_document,
    make_event,
    field,
    model,
    make_response,
    make_snapshot,
    spec,
    stored,
)

_MODELS = ("harbor_core", "Harbor_Core", "a", "a1", "007", "x/y=1 %", "")
_EXPLORE_NAMES = ("shipments", "shipments ", "z", "b", "", "Größe")
_PROJECTS = ("harbor", "shop", "hub", "")
_FIELD_NAMES = (
    "v.a",
    "v.b",
    "v.c",
    "v.A",
    "w.a",
    "w.é",
    "w.e\u0301",
    "w.𠮷",
    "w.ｚ",
    "",
    "turtle::look",
)
_TEXTS = ("", " ", "NULL", ' "quoted", \\ and\r\nbroken ', "plain")
_SQL = (
    None,
    "",
    "${TABLE}.x",
    "${a} + ${b}",
    "${w.a} / ${gone}",
    "${} ${{c}} ${c}",
    "${v.a}",
)
_PATHS = (
    "",
    "no_slash",
    "/leading",
    "harbor/v.view",
    "hub/w.view",
    "shop/own.view",
    "shop/x.view",
)
_BAD_PAYLOADS = (
    None,
    "",
    "<html>",
    '{"name": "cut',
    "[]",
    "null",
    '{"name": "z"} trailing',
)


def generate_edge_case_tables(seed=7):
    rng = random.Random(seed)
    stored_fields = _generate_stored_fields(rng)
    return {
        "model_listing": _generate_listing(rng),
        "explore_docs": _generate_responses(rng),
        "stored_fields": stored_fields,
        "legacy_fields": _generate_legacy_fields(rng, stored_fields),
        "export_lines": _generate_export_lines(stored_fields[0]),
        "usage_events": _generate_events(rng),
        "api_specs": _generate_snapshots(),
        "spec_baseline": baseline(),
    }


def _add_duplicates(rng, rows):
    return rows + rng.choices(rows, k=len(rows) // 5)


def _generate_listing(rng):
    rows = [
        model(
            3 * i,
            name,
            *rng.choices(_EXPLORE_NAMES, k=4),
            project=rng.choice(_PROJECTS),
        )
        for i, name in enumerate((*_MODELS, "a", None))
    ]
    return [
        *rows,
        model(
            100,
            "harbor_core",
            "shipments",
            "shipments",
            "never_fetched",
            None,
            project=None,
        ),
        model(101, "bare"),
        model(102, "no_list") | {"explores": None},
        model(103, "null_entry") | {"explores": [None]},
    ]


def _generate_field(rng):
    optional_attrs = {
        "times_used": (0, 0, 2, "7", 3.0, True, 2**40),
        "hidden": (True, 0, "Yes", "off"),
        "category": ("measure", "Dimension"),
        "description": _TEXTS,
        "sql": _SQL,
        "dimension_group": (None, "", "v.created"),
        "field_group_label": (None, False, 0, [], "Group"),
        "tags": ([], ["pii", ""], ["a", "a"]),
        "project_name": (None, "", "hub", 5),
        "drill_fields": (["v.a", 1, None], "v.a", None),
        "enumerations": ([{"label": "One", "value": 1}, "two"], {}),
        "filters": ([{"field": "v.a", "condition": ">0"}], []),
        "map_layer": ({"name": "world"}, {}, "world"),
    }
    attrs = {
        key: rng.choice(values)
        for key, values in optional_attrs.items()
        if rng.random() < 0.4
    }
    return field(rng.choice(_FIELD_NAMES), **attrs) if rng.random() < 0.95 else {}


def _generate_payload(rng, explore_name):
    random_value = rng.random()
    if random_value < 0.2:
        return rng.choice(_BAD_PAYLOADS)
    if random_value < 0.35:
        edge_case_fields = (
            None,
            [],
            {},
            "text",
            {"measures": None},
            {"filters": [None, {"label": None}]},
        )
        return make_document(explore_name, fields=rng.choice(edge_case_fields))
    array_keys = ("dimensions", "measures", "parameters")
    return make_document(
        explore_name if random_value < 0.9 else "z",
        fields={
            key: [_generate_field(rng) for _ in range(rng.randrange(4))]
            for key in array_keys
        },
        project_name=rng.choice(_PROJECTS),
        model_name=rng.choice((*_MODELS, 1)),
        joins=rng.choice(([], [1, {}], None)),
    )


def _generate_responses(rng):
    explore_keys = [
        (m, e) for m in _MODELS for e in _EXPLORE_NAMES for _ in range(rng.randrange(4))
    ]
    rng.shuffle(explore_keys)
    rows = [
        make_response(
            fetch_id, m, e, _generate_payload(rng, e), hour=rng.choice((0, 1, 30))
        )
        for fetch_id, (m, e) in enumerate(explore_keys)
    ]
    latest_doc = make_document("shipments", *(_generate_field(rng) for _ in range(12)))
    return _add_duplicates(
        rng,
        [*rows, make_response(999, "harbor_core", "shipments", latest_doc, hour=40)],
    )


def _generate_stored_fields(rng):
    def generate_row(model_name, explore_name):
        column_choices = {
            "project_name": _PROJECTS,
            "times_used": (0, 0, 0, 2, 2**40) if model_name == "a" else (0,),
            "description": _TEXTS,
            "sql": _SQL,
            "source_file_path": _PATHS if model_name != "007" else ("",),
            "view_name": ("v", "v", "w", ""),
            "original_view": ("v", "w", ""),
            "explore_view_name": ("v", ""),
            "category": ("dimension", "dimension", "measure", ""),
            "dimension_group": (None, None, "", "v.created"),
            "primary_key": (False, False, True),
            "tags": ([], ["pii", "b"], ["b", "pii"]),
            "suggest_dimension": ("", "", "v.a", "gone"),
            "suggest_explore": ("", "z"),
        }
        columns = {
            column: rng.choice(values) for column, values in column_choices.items()
        }
        return stored(model_name, explore_name, rng.choice(_FIELD_NAMES), **columns)

    explore_keys = [
        (m, e) for m in _MODELS for e in _EXPLORE_NAMES if rng.random() < 0.6
    ]
    explore_keys.append(("harbor_core", "shipments"))
    rows = [
        generate_row(*key) for key in explore_keys for _ in range(rng.randrange(1, 14))
    ]
    return _add_duplicates(rng, rows)


def _generate_legacy_fields(rng, stored_fields):
    return [
        row
        | {
            "model_name": rng.choice((row["model_name"], row["model_name"], "a", None)),
            "times_used": rng.choice((0, 0, None, 4)),
        }
        for row in rng.choices(stored_fields, k=200)
    ]


def _generate_export_lines(record):
    record_without_type = {
        key: value for key, value in record.items() if key != "field_type"
    }
    old_schema_record = {
        key: value
        for key, value in record.items()
        if key[:3] != "ext" and key != "tags"
    }
    overrides = (
        {},
        {"unknown": [1]},
        {"seen_models": ["a"], "total_times_used": 9},
        {"times_used": 3.0},
        {"times_used": "7"},
        {"hidden": 0},
        {"group_label": None},
        {"tags": ["a", None]},
        {"sql": 5},
    )
    lines = [json.dumps(record | override) for override in overrides]
    lines += [
        json.dumps(record_without_type),
        json.dumps(old_schema_record),
        lines[0],
        lines[0][:-9],
    ]
    lines += [lines[0] + lines[0], "", "   ", "\t", "INFO done", "[]"]
    return [
        {"line_id": i, "file_name": "run.jsonl", "line_no": i + 1, "line_text": line}
        for i, line in enumerate(lines)
    ]


def _generate_events(rng):
    rows = [
        make_event(
            query_id,
            rng.choice(
                (None, [], *[rng.choices((*_FIELD_NAMES, None, "unknown"), k=5)] * 8)
            ),
            day=rng.randrange(28),
            user_id=rng.choice((None, *range(40))),
            dashboard_id=rng.choice((None, 1, 2)),
            model_name=rng.choice(
                ("harbor_core", "harbor_core", "harbor_core", "a", None)
            ),
            explore_name=rng.choice(("shipments", "shipments", "shipments", "z", None)),
        )
        for query_id in range(300)
    ]
    return _add_duplicates(rng, rows)


def _generate_snapshots():
    nested_array = {
        "type": "array",
        "items": {"type": "array", "items": {"$ref": "#/definitions/Cell"}},
    }
    untyped_properties = {
        "odd": {},
        "text": "string",
        "list": {"type": "array"},
        "multi": {"type": ["a"]},
    }
    bodies = (
        spec(),
        spec(explore={"matrix": nested_array} | untyped_properties),
        None,
        spec(explore={"id": None}),
        spec(field_properties={"times_used": {"type": "string"}}),
        json.dumps(spec())[:-20],
        spec(fieldset={"measures": {"type": "array", "items": {"type": "string"}}}),
        {"info": {"version": 4}, "definitions": {"ModelExplore": {"properties": {}}}},
        {"definitions": []},
        spec(explore={"label": None}),
        spec(),
    )
    rows = [
        make_snapshot(50 - i, f"server-{i % 3}", body, day=i // 4)
        for i, body in enumerate(bodies)
    ]
    return [*rows, rows[1], rows[2]]
