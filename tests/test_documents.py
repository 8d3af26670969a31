"""Tests for validation and flattening against the reference parser. Corrupt payloads are synthetic."""

import json

import pytest
from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fieldatlas.operators.documents import LENIENT, STRICT, ParseOptions
from fieldatlas.operators.extraction import extract_fields, get_listed_documents
from fieldatlas.operators.validation import validate_documents
from fieldatlas.operators.violations import list_violations
from fieldatlas.queries.extraction import extract_fields_lenient
from tests import plain_reader
from tests.builders import (
    make_document,
    field,
    make_df,
    model,
    read_rows,
    make_response,
)
from tests.comparing import assert_same_rows, collect_dicts, collect_tuples

# JSON literals of every type, including both valid and invalid boundary cases.
JSON_LITERALS = (
    *(
        "null",
        "true",
        "false",
        "0",
        "1",
        "2",
        "-1",
        "0.0",
        "-0.0",
        "1.0",
        "3.0",
        "3.5",
        "1e0",
    ),
    *(
        "0e0",
        "1e3",
        "1e30",
        "9223372036854775807",
        "9223372036854775808",
        "-9223372036854775808",
    ),
    *(
        '""',
        '" "',
        '"x"',
        '"7"',
        '" 7 "',
        '"-7"',
        '"3.0"',
        '"3.5"',
        '"1e3"',
        '"1.0"',
        '"0"',
        '"1"',
    ),
    *(
        '"Yes"',
        '"OFF"',
        '"on"',
        '"t"',
        '"N"',
        '" yes"',
        '"yes\\n"',
        '"null"',
        '"[]"',
        '"false"',
    ),
    *(
        "[]",
        "{}",
        '["a"]',
        '["a", null]',
        '["a", 1]',
        '[["a"]]',
        "[{}]",
        "[null]",
        '{"a": 1}',
    ),
)


def _fill_template(template, value):
    return json.dumps(template).replace('"?"', value)


def _generate_payload_variants():
    """Return one payload for each combination of JSON literal and extracted path."""
    templates = [
        make_document("e", field("v.a"), {key: "?"}) for key in plain_reader.FIELD_RULES
    ]
    templates += [
        make_document("e", field("v.a")) | {key: "?"}
        for key in plain_reader.DOCUMENT_RULES
    ]
    templates += [
        make_document("e", label="?"),
        make_document("e", fields="?"),
        make_document("e", fields={"dimensions": [field("v.a")], "measures": "?"}),
        make_document("e", fields={"filters": [field("v.a"), "?"]}),
        make_document("e", fields={"parameters": ["?"]}, hidden=None),
        make_document("e", fields={"dimensions": [field("v.a")], "unknown": "?"}),
        make_document("e", field("v.a", unknown="?"), unknown="?"),
    ]
    return [
        _fill_template(template, value)
        for template in templates
        for value in JSON_LITERALS
    ] + [
        '{"name": null, "name": "e", "fields": {"measures": [{"hidden": 2, "hidden": 1}]}}',
        '{"fields": {"measures": [{"label": "first", "label": null}]}}',
        '{"fields": {"measures": null, "measures": [{"name": "v.a"}]}}',
        '{"fields": {"measures": [{"name": "v.a"}], "measures": [{"name": "v.b"}]}}',
        '{"fields": {"measures": [{"name": "v.a"}]}, "fields": null}',
        '{"fields": {"measures": [{"name": "v.a"}]}, "fields": 7}',
        '{"fields": 7, "fields": {"measures": [{"n\\u0061me": "v.\\u00e9", "Label": 1}]}}',
        '\n {\n "Name": 1,\r\n "fields" : {"Measures": 1, "filters": [{}]} }\t\n',
    ]


@pytest.fixture(scope="module")
def payloads():
    return {
        f"m{index}": payload
        for index, payload in enumerate(_generate_payload_variants())
    }


@pytest.fixture(scope="module")
def inputs(spark, payloads):
    listing = [model(index, name, "e") for index, name in enumerate(payloads)]
    responses = [
        make_response(n, name, "e", body)
        for n, (name, body) in enumerate(payloads.items())
    ]
    return make_df(spark, "model_listing", listing), make_df(
        spark, "explore_docs", responses
    )


def _expected_records(documents, should_drop):
    expected = []
    for name, parsed in documents:
        rescued = plain_reader.records(parsed, name) is None
        records = plain_reader.records(
            plain_reader.drop_keys(parsed, should_drop), name
        )
        expected += [record | {"rescued": rescued} for record in records or ()]
    return expected


def _collect_without_metadata(records_df):
    return collect_dicts(records_df.drop("extracted_at", "schema_version"))


@pytest.mark.parametrize("reading", [STRICT, LENIENT], ids=["strict", "lenient"])
def test_extraction_matches_reference_for_all_payload_variants(
    inputs, payloads, reading
):
    parsed = [(name, json.loads(payload)) for name, payload in payloads.items()]
    expected = _expected_records(
        parsed, lambda _, item: reading.nulls_as_missing and item is None
    )
    records_df = extract_fields(
        get_listed_documents(*inputs, reading=reading), keep=["rescued"]
    )
    assert_same_rows(_collect_without_metadata(records_df), expected)


@pytest.mark.parametrize(
    "ignored",
    [
        {"fields"},
        {"label", "hidden", "fields.measures", "fields.dimensions[].times_used"},
    ],
)
def test_ignored_paths_are_treated_as_missing(inputs, payloads, ignored):
    pruned = [
        (
            name,
            plain_reader.drop_keys(
                json.loads(payload), lambda path, _: path in ignored
            ),
        )
        for name, payload in payloads.items()
    ]
    documents_df = get_listed_documents(
        *inputs, reading=ParseOptions(ignored_paths=frozenset(ignored))
    )
    records_df = extract_fields(documents_df, keep=["rescued"])
    assert_same_rows(
        _collect_without_metadata(records_df),
        _expected_records(pruned, lambda *_: False),
    )


def test_lists_all_violations(inputs, payloads):
    expected = [
        {
            "model_name": name,
            "path": path,
            "field_name": field_name,
            "reason": "null_value" if value is None else "wrong_type",
        }
        for name, payload in payloads.items()
        for path, field_name, value in plain_reader.find_violations(json.loads(payload))
    ]
    assert_same_rows(
        collect_dicts(list_violations(inputs[1]).drop("explore_name")), expected
    )


@pytest.mark.parametrize("tables", ["data_dir", "awkward_dir"])
def test_lenient_extraction_matches_reference_for_full_tables(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    documents = plain_reader.listed_documents(
        read_rows(input_dir, "model_listing"), read_rows(input_dir, "explore_docs")
    )
    expected = _expected_records(documents, lambda _, value: value is None)
    assert_same_rows(
        _collect_without_metadata(extract_fields_lenient(spark, input_dir)), expected
    )


def _json_object_strategy(rules):
    """Return a strategy for JSON objects with valid values and at most one arbitrary entry."""
    any_json = st.recursive(
        st.none() | st.booleans() | st.integers() | st.floats(-1e15, 1e15) | st.text(),
        lambda children: st.lists(children, max_size=2)
        | st.dictionaries(st.text(), children, max_size=2),
        max_leaves=3,
    )
    strategy_by_type = {
        bool: st.booleans(),
        int: st.integers(0, 2**62),
        list: st.lists(st.text()),
    }
    valid_entries = {
        key: strategy_by_type.get(type(rule[2]), st.text())
        for key, rule in rules.items()
    }
    arbitrary_entry = st.dictionaries(
        st.sampled_from(list(rules)) | st.text(), any_json, max_size=1
    )
    return st.builds(
        dict.__or__, st.fixed_dictionaries({}, optional=valid_entries), arbitrary_entry
    )


_FIELD_ARRAYS_STRATEGY = st.dictionaries(
    st.sampled_from(plain_reader.FIELD_ARRAY_KEYS),
    st.lists(_json_object_strategy(plain_reader.FIELD_RULES), max_size=2),
)
_DOCUMENT_STRATEGY = st.builds(
    dict,
    _json_object_strategy(plain_reader.DOCUMENT_RULES),
    fields=_FIELD_ARRAYS_STRATEGY,
)


@given(
    bodies=st.lists(_DOCUMENT_STRATEGY, min_size=8, max_size=12), escaped=st.booleans()
)
@settings(
    max_examples=10,
    deadline=None,
    derandomize=True,
    phases=[Phase.generate],
    suppress_health_check=list(HealthCheck),
)
def test_extraction_matches_reference_for_generated_documents(spark, bodies, escaped):
    documents = [(f"m{index}", body) for index, body in enumerate(bodies)]
    listing = [model(index, name, "e") for index, (name, _) in enumerate(documents)]
    responses = [
        make_response(index, name, "e", json.dumps(body, ensure_ascii=escaped))
        for index, (name, body) in enumerate(documents)
    ]
    inputs = make_df(spark, "model_listing", listing), make_df(
        spark, "explore_docs", responses
    )
    records_df = extract_fields(
        get_listed_documents(*inputs, reading=LENIENT), keep=["rescued"]
    )
    assert_same_rows(
        _collect_without_metadata(records_df),
        _expected_records(documents, lambda _, item: item is None),
    )


def test_payload_must_be_single_complete_json_object(spark):
    valid_json = json.dumps(make_document("e", field("v.a")))
    suffixes = (" x", valid_json, f",{valid_json}", "]", "}", ",1]", ",", '],"')
    malformed = [valid_json + suffix for suffix in suffixes] + [
        valid_json[:end] for end in range(len(valid_json))
    ]
    malformed += [
        f"[{valid_json}]",
        '"text"',
        "null",
        "7",
        "{'name': 'e'}",
        '{"a": 01}',
        '{"a": "\t"}',
    ]
    malformed += [
        '{"a": NaN}',
        '{"a": [1,]}',
        '{"a": "\\x"}',
        "{a: 1}",
        '{"a": 1 /* no */}',
    ]
    responses = [
        make_response(n, "m", "e", payload) for n, payload in enumerate(malformed)
    ]
    validated_df = validate_documents(make_df(spark, "explore_docs", responses))
    assert set(collect_tuples(validated_df, "status", "n_fields")) == {("malformed", 0)}


def test_validation_reports_reason_for_each_failure(spark):
    bodies = [
        None,
        "<html>",
        make_document("e", field("v.a"), field("v.b", tags=None)),
        make_document("e", field("v.a"), label=1),
        make_document("e", fields={"measures": None}),
        make_document("e"),
        make_document("e", field("v.a"), field("v.a")),
    ]
    responses = [make_response(n, "m", "e", body) for n, body in enumerate(bodies)]
    validated_df = validate_documents(make_df(spark, "explore_docs", responses))
    assert collect_tuples(validated_df, "fetch_id", "status", "n_fields", "reason") == [
        (0, "fetch_error", 0, "500 server error"),
        (1, "malformed", 0, "the payload is not one JSON object"),
        (2, "invalid", 0, "unusable value at tags of field 1"),
        (3, "invalid", 0, "unusable value at label"),
        (4, "invalid", 0, "unusable value at fields.measures"),
        (5, "empty", 0, None),
        (6, "ok", 2, None),
    ]


@pytest.mark.parametrize("sizes", [(8, 3, 0, 0), (176, 55, 0, 0), (20_000, 97, 4, 1)])
def test_extracts_all_fields_regardless_of_document_size(spark, sizes):
    field_arrays = {
        name: [
            field(f"v.{name}_{n}", category=name, description="long " * 50)
            for n in range(size)
        ]
        for name, size in zip(plain_reader.FIELD_ARRAY_KEYS, sizes, strict=True)
    }
    documents_df = get_listed_documents(
        make_df(spark, "model_listing", [model(0, "m", "e")]),
        make_df(
            spark,
            "explore_docs",
            [make_response(1, "m", "e", make_document("e", fields=field_arrays))],
        ),
    )
    counts_df = (
        extract_fields(documents_df)
        .groupBy("category")
        .agg(F.count_distinct("field_name"))
    )
    assert dict(collect_tuples(counts_df)) == {
        name: len(items) for name, items in field_arrays.items() if items
    }


def test_deeply_nested_payload_reports_parser_limits(spark):
    body = '{"joins": ' + "[" * 1001 + "]" * 1001 + "}"
    validated_df = validate_documents(
        make_df(spark, "explore_docs", [make_response(1, "m", "e", body)])
    )
    ((status, reason),) = collect_tuples(validated_df, "status", "reason")
    assert status == "malformed"
    assert "exceeds the parser's limits of 1,000 levels" in reason
