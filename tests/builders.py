"""Builders for small test inputs. All names and values are synthetic."""

import json
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema

from fieldatlas.layout import RECORD_SCHEMA
from tests import plain_reader

START_TIME = datetime(2025, 12, 1)

_TEXT = pa.string()
_LONG = pa.int64()
_TIME = pa.timestamp("us")
_EXPLORE_TYPE = pa.struct({"name": _TEXT, "label": _TEXT, "hidden": pa.bool_()})

SCHEMAS = {
    "model_listing": pa.schema(
        {
            "model_pos": _LONG,
            "model_name": _TEXT,
            "project_name": _TEXT,
            "label": _TEXT,
            "explores": pa.list_(_EXPLORE_TYPE),
        }
    ),
    "explore_docs": pa.schema(
        {
            "fetch_id": _LONG,
            "model_name": _TEXT,
            "explore_name": _TEXT,
            "fetched_at": _TIME,
            "http_status": pa.int32(),
            "payload": _TEXT,
            "error": _TEXT,
        }
    ),
    "stored_fields": to_arrow_schema(RECORD_SCHEMA),
    "legacy_fields": pa.schema(
        {
            "project_name": _TEXT,
            "model_name": _TEXT,
            "explore_name": _TEXT,
            "field_name": _TEXT,
            "times_used": _LONG,
        }
    ),
    "export_lines": pa.schema(
        {
            "line_id": _LONG,
            "file_name": _TEXT,
            "line_no": pa.int32(),
            "line_text": _TEXT,
        }
    ),
    "usage_events": pa.schema(
        {
            "query_id": _LONG,
            "ran_at": _TIME,
            "logged_at": _TIME,
            "user_id": _LONG,
            "dashboard_id": _LONG,
            "model_name": _TEXT,
            "explore_name": _TEXT,
            "field_names": pa.list_(_TEXT),
        }
    ),
    "api_specs": pa.schema(
        {"spec_id": _LONG, "server_name": _TEXT, "fetched_at": _TIME, "payload": _TEXT}
    ),
    "spec_baseline": pa.schema(
        {"api_path": _TEXT, "api_type": _TEXT, "output_column": _TEXT}
    ),
}


def make_df(spark, table, rows):
    schema = from_arrow_schema(SCHEMAS[table], prefer_timestamp_ntz=True)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), SCHEMAS[table]), schema
    )


def write_file(path, table, rows):
    pq.write_table(pa.Table.from_pylist(list(rows), SCHEMAS[table]), path)


def write_tables(folder, **tables):
    """Write every table to `folder` as Parquet. Omitted tables are written empty."""
    for table in SCHEMAS:
        write_file(folder / f"{table}.parquet", table, tables.get(table, ()))
    return str(folder)


def read_rows(data_dir, table):
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def model(position, name, *explores, project="shop"):
    entries = [{"name": explore} for explore in explores]
    return {
        "model_pos": position,
        "model_name": name,
        "project_name": project,
        "explores": entries,
    }


def field(name, **overrides):
    view = name.partition(".")[0]
    return {
        "name": name,
        "category": "dimension",
        "type": "string",
        "view": view,
    } | overrides


def make_document(name, *dimensions, **overrides):
    return {
        "name": name,
        "project_name": "shop",
        "fields": {"dimensions": list(dimensions)},
    } | overrides


def make_response(fetch_id, model_name, explore_name, body, hour=0):
    """Build a response row. `body` is a document, a raw payload, or None for a failed request."""
    return {
        "fetch_id": fetch_id,
        "model_name": model_name,
        "explore_name": explore_name,
        "fetched_at": START_TIME + timedelta(hours=hour),
        "http_status": 500 if body is None else 200,
        "payload": json.dumps(body) if isinstance(body, dict) else body,
        "error": "500 server error" if body is None else None,
    }


def stored(model_name, explore_name, field_name, **columns):
    (record,) = plain_reader.records(
        make_document(explore_name, field(field_name)), model_name
    )
    run_metadata = {
        "extracted_at": "2025-12-01T00:00:00+00:00",
        "schema_version": "1.0.0",
    }
    return record | run_metadata | columns


def make_event(query_id, field_names, day=0, **columns):
    ran_at = START_TIME + timedelta(days=day, minutes=query_id % 1000)
    defaults = {
        "user_id": 1,
        "model_name": "sales",
        "explore_name": "orders",
        "logged_at": ran_at,
    }
    return (
        {"query_id": query_id, "ran_at": ran_at, "field_names": field_names}
        | defaults
        | columns
    )


def spec(explore=None, fieldset=None, field_properties=None):
    """Build a valid API spec. Arguments add or override properties; a None value removes one."""
    array_type = {"type": "array", "items": {"$ref": "#/definitions/ModelExploreField"}}
    string_type = {"type": "string"}
    integer_type = {"type": "integer"}
    fieldset_ref = {"$ref": "#/definitions/ModelExploreFieldset"}
    explore_defaults = {
        "name": string_type,
        "label": string_type,
        "id": string_type,
        "fields": fieldset_ref,
    }
    definitions = {
        "ModelExplore": explore_defaults | (explore or {}),
        "ModelExploreFieldset": {"dimensions": array_type, "measures": array_type}
        | (fieldset or {}),
        "ModelExploreField": {"name": string_type, "times_used": integer_type}
        | (field_properties or {}),
    }
    return {
        "info": {"version": "4.0"},
        "definitions": {
            name: {
                "required": ["name"],
                "properties": {
                    key: value for key, value in properties.items() if value is not None
                },
            }
            for name, properties in definitions.items()
        },
    }


def make_snapshot(spec_id, server_name, body, day=0):
    return {
        "spec_id": spec_id,
        "server_name": server_name,
        "fetched_at": START_TIME + timedelta(days=day),
        "payload": json.dumps(body) if isinstance(body, dict) else body,
    }


def baseline():
    """Return the baseline rows for the API paths in the default `spec()`."""
    paths = [
        ("name", "string", "explore_name"),
        ("label", "string", "explore_label"),
        ("id", "string", None),
        ("fields", "ModelExploreFieldset", None),
    ]
    for array_path in ("fields.dimensions", "fields.measures"):
        paths += [
            (array_path, "array<ModelExploreField>", None),
            (f"{array_path}[].name", "string", "field_name"),
            (f"{array_path}[].times_used", "integer", "times_used"),
        ]
    return [
        dict(zip(SCHEMAS["spec_baseline"].names, path, strict=True)) for path in paths
    ]
