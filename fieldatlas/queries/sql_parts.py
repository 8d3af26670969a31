"""Shared CTEs and SQL fragments used to build the queries' DuckDB SQL definitions."""

from __future__ import annotations

from fieldatlas.layout import (
    COLUMN_SPECS,
    FIELD_ARRAYS,
    INVENTORY_COLUMNS,
    RECORD_COLUMNS,
    SCHEMA_VERSION,
    ColumnSpec,
    ColumnKind,
    ColumnOrigin,
    get_specs_by_origin,
)
from fieldatlas.operators.verification import CRITICAL_COLUMNS
from fieldatlas.queries.defaults import RUN_TIME

RECORD_COLUMNS_SQL = ", ".join(RECORD_COLUMNS)
INVENTORY_COLUMNS_SQL = ", ".join(INVENTORY_COLUMNS)
CRITICAL_COLUMNS_SQL = ", ".join(CRITICAL_COLUMNS)
GRAIN_COLUMNS_SQL = "project_name, model_name, explore_name, field_name"
EXPLORE_LABEL_SQL = "model_name || '::' || explore_name"

SEEN_IN_COUNTS_SQL = f"""
    count(DISTINCT model_name) AS seen_in_model_count,
    count(DISTINCT {EXPLORE_LABEL_SQL}) AS seen_in_explore_count,
    sum(times_used)::BIGINT AS total_times_used"""

SEEN_IN = f"""{SEEN_IN_COUNTS_SQL},
    list_sort(list(DISTINCT model_name)) AS seen_models,
    list_sort(list(DISTINCT {EXPLORE_LABEL_SQL})) AS seen_explores"""

_TRUE_LITERALS = "'true', 't', 'yes', 'y', 'on', '1'"
_FALSE_LITERALS = "'false', 'f', 'no', 'n', 'off', '0'"
_NUMERIC_TYPES = "('BIGINT', 'UBIGINT', 'DOUBLE')"


def enriched_sql(relation: str) -> str:
    """Return SQL that selects `relation` in schema 1.1.0 with the seen-in columns populated."""
    return f"""
SELECT {INVENTORY_COLUMNS_SQL}
FROM (SELECT * REPLACE ('{SCHEMA_VERSION}' AS schema_version) FROM {relation})
JOIN (SELECT field_name, {SEEN_IN} FROM {relation} GROUP BY ALL) USING (field_name)"""


def unenriched_sql(relation: str) -> str:
    """Return a subquery that adds empty seen-in columns to `relation`."""
    return f"""(
    SELECT *, 0::BIGINT AS seen_in_model_count, 0::BIGINT AS seen_in_explore_count,
        0::BIGINT AS total_times_used, []::VARCHAR[] AS seen_models, []::VARCHAR[] AS seen_explores
    FROM {relation})"""


def csv_round_trip_sql(relation: str) -> str:
    """Return a subquery that simulates a CSV round trip: "" becomes null in nullable columns."""
    nullable_columns = [
        spec.column for spec in COLUMN_SPECS if spec.kind is ColumnKind.OPTIONAL_TEXT
    ]
    replacements = ", ".join(
        f"nullif({column}, '') AS {column}" for column in nullable_columns
    )
    return f"(SELECT * REPLACE ({replacements}) FROM {relation})"


def text(json_expr: str, path: str) -> str:
    """Return SQL that extracts the value at `path` if it is a JSON string, otherwise null."""
    return f"(CASE WHEN json_type({json_expr}, '{path}') = 'VARCHAR' THEN {json_expr} ->> '{path}' END)"


def length(json_expr: str, path: str) -> str:
    return f"coalesce(json_array_length({json_expr}, '{path}'), 0)::BIGINT"


def is_string_array(json_expr: str, key: str) -> str:
    all_strings = f"list_has_all(['VARCHAR'], json_type({json_expr}, '$.{key}[*]'))"
    return f"(json_type({json_expr}, '$.{key}') = 'ARRAY' AND {all_strings})"


def cast_attribute_sql(json_expr: str, key: str, spec: ColumnSpec) -> str:
    """Return SQL that casts the already validated value at `key` to the column's type."""
    value = f"({json_expr} ->> '$.{key}')"
    match spec.kind:
        case ColumnKind.OPTIONAL_TEXT:
            return value
        case ColumnKind.FLAG:
            return f"coalesce(lower({value}) IN ({_TRUE_LITERALS}, '1.0'), {bool(spec.default)})"
        case ColumnKind.COUNT:
            return (
                f"coalesce(try_cast({value} AS BIGINT), ({value} = 'true')::BIGINT, 0)"
            )
        case ColumnKind.TEXT_LIST:
            return f"json_extract_string({json_expr}, '$.{key}[*]')"
    return f"coalesce({text(json_expr, f'$.{key}')}, '{spec.default or ''}')"


def cell_diff_sql(join_key: str) -> str:
    """Return a subquery that diffs the critical columns of `expected_rows` and `actual_rows`."""
    cell_structs = ", ".join(
        f"{{column_name: '{c}', expected: e.{c}::VARCHAR, actual: a.{c}::VARCHAR}}"
        for c in CRITICAL_COLUMNS
    )
    return f"""(
    SELECT DISTINCT * FROM (
        SELECT {join_key}, unnest([{cell_structs}], recursive := true)
        FROM expected_rows e JOIN actual_rows a USING ({join_key}))
    WHERE expected IS DISTINCT FROM actual)"""


def _is_blank(json_expr: str, key: str) -> str:
    blank_literals = ["null", "false", "0", "0.0", '""', "[]", "{}"]
    return f"list_contains({blank_literals}, ({json_expr} -> '$.{key}')::VARCHAR)"


def _is_valid_value(json_expr: str, spec: ColumnSpec) -> str:
    json_type = f"json_type({json_expr}, '$.{spec.key}')"
    value = f"({json_expr} ->> '$.{spec.key}')"
    numeric_value = f"try_cast({value} AS DOUBLE)"
    return {
        ColumnKind.TEXT: f"{json_type} = 'VARCHAR'",
        ColumnKind.OPTIONAL_TEXT: f"{json_type} IN ('VARCHAR', 'NULL')",
        ColumnKind.TEXT_OR_BLANK: f"{json_type} = 'VARCHAR' OR {_is_blank(json_expr, spec.key)}",
        ColumnKind.FLAG: f"lower({value}) IN ({_TRUE_LITERALS}, {_FALSE_LITERALS})"
        f" OR ({json_type} IN {_NUMERIC_TYPES} AND {numeric_value} IN (0, 1))",
        ColumnKind.COUNT: f"{json_type} = 'BOOLEAN' OR try_cast({value} AS BIGINT) = {numeric_value}",
        ColumnKind.TEXT_LIST: is_string_array(json_expr, spec.key),
    }[spec.kind]


def _rejected_keys(json_expr: str, origin: ColumnOrigin) -> str:
    cases = ",\n            ".join(
        f"CASE WHEN json_exists({json_expr}, '$.{spec.key}') AND ({_is_valid_value(json_expr, spec)}) IS NOT TRUE"
        f" THEN '{spec.key}' END"
        for spec in get_specs_by_origin(origin)
    )
    return f"unnest(list_distinct([{cases}]))"


def _columns(json_expr: str, origin: ColumnOrigin) -> str:
    columns = (
        f"{cast_attribute_sql(json_expr, spec.key, spec)} AS {spec.column}"
        for spec in get_specs_by_origin(origin)
    )
    return ",\n        ".join(columns)


# pairs: one row per listed explore.
PAIRS_CTE = """
pairs AS (
    SELECT coalesce(project_name, '') AS project_name, coalesce(model_name, '') AS model_name,
        coalesce(entry.name, '') AS explore_name
    FROM (SELECT *, unnest(explores) AS entry FROM model_listing))"""

# uses: one row per query and field name that it references.
USES_CTE = """
uses AS (
    SELECT * EXCLUDE (field_names), unnest(list_distinct(field_names)) AS field_name
    FROM (SELECT DISTINCT * FROM usage_events))"""

# responses: one row per fetch_id; doc is null unless the payload is a JSON object.
# elements: one row per element of a response's four field arrays.
RESPONSES_CTE = f"""
responses AS (
    SELECT *,
        CASE WHEN json_valid(payload) THEN if(json_type(payload) = 'OBJECT', payload::JSON, NULL)
            END AS doc,
        row_number() OVER (
            PARTITION BY model_name, explore_name ORDER BY fetched_at DESC, fetch_id DESC
        ) = 1 AS is_current
    FROM (SELECT DISTINCT * FROM explore_docs)),
arrays AS (
    SELECT fetch_id, array_name, json_extract(doc, '$.fields.' || array_name) AS items
    FROM (SELECT fetch_id, doc, unnest({list(FIELD_ARRAYS)}) AS array_name FROM responses)),
elements AS (
    SELECT fetch_id, array_name, unnest(members) AS field,
        (generate_subscripts(members, 1) - 1)::INT AS position
    FROM (SELECT *, json_extract(items, '$[*]') AS members FROM arrays))"""

# violations: values that fail validation. checked: responses with their validation status.
# records: field records of all valid responses; current_records and listed_records are subsets.
DOCUMENTS_CTE = f"""{PAIRS_CTE}, {RESPONSES_CTE},
n_objects AS (
    SELECT fetch_id, count(*) AS n FROM elements WHERE json_type(field) = 'OBJECT' GROUP BY ALL),
violations AS (
    SELECT fetch_id, 'fields' AS path, NULL::VARCHAR AS field_name, doc -> '$.fields' AS found
    FROM responses
    WHERE json_type(doc, '$.fields') <> 'OBJECT' AND NOT {_is_blank("doc", "fields")}
    UNION ALL
    SELECT fetch_id, 'fields.' || array_name, NULL, items
    FROM arrays WHERE json_type(items) <> 'ARRAY'
    UNION ALL
    SELECT fetch_id, printf('fields.%s[%d]', array_name, position), NULL, field
    FROM elements WHERE json_type(field) <> 'OBJECT'
    UNION ALL
    SELECT fetch_id, printf('fields.%s[%d].%s', array_name, position, key),
        {text("field", "$.name")}, json_extract(field, '$.' || key)
    FROM (SELECT *, {_rejected_keys("field", ColumnOrigin.FIELD)} AS key FROM elements)
    UNION ALL
    SELECT fetch_id, key, NULL, json_extract(doc, '$.' || key)
    FROM (SELECT *, {_rejected_keys("doc", ColumnOrigin.DOCUMENT)} AS key
        FROM responses JOIN n_objects USING (fetch_id))),
checked AS (
    SELECT *, status IN ('ok', 'empty') AS is_valid, if(status = 'ok', n, 0) AS n_fields
    FROM (
        SELECT *, CASE
            WHEN payload IS NULL THEN 'fetch_error'
            WHEN doc IS NULL THEN 'malformed'
            WHEN fetch_id IN (SELECT fetch_id FROM violations) THEN 'invalid'
            WHEN n IS NULL THEN 'empty'
            ELSE 'ok' END AS status
        FROM responses LEFT JOIN n_objects USING (fetch_id))),
contexts AS (
    SELECT fetch_id, is_current, model_name, explore_name AS requested_explore,
        {_columns("doc", ColumnOrigin.DOCUMENT)}
    FROM checked WHERE status = 'ok'),
records AS (
    SELECT *, {_columns("field", ColumnOrigin.FIELD)},
        '{RUN_TIME}' AS extracted_at, '{SCHEMA_VERSION}' AS schema_version
    FROM contexts JOIN elements USING (fetch_id)),
current_records AS (SELECT * FROM records WHERE is_current),
requested_records AS (SELECT * REPLACE (requested_explore AS explore_name) FROM current_records),
listed_records AS (
    SELECT r.* FROM current_records r
    JOIN pairs p ON p.model_name = r.model_name AND p.explore_name = r.requested_explore),
listed AS (
    SELECT model_name, explore_name, fetch_id, coalesce(status, 'fetch_error') AS status,
        coalesce(is_valid, false) AS is_valid, coalesce(n_fields, 0) AS n_fields
    FROM pairs LEFT JOIN (FROM checked WHERE is_current) USING (model_name, explore_name))"""

_PROPERTY_TYPE_SQL = f"""coalesce({text("described", "$.type")},
        string_split({text("described", '$."$ref"')}, '/')[-1], 'unknown')"""

# snapshots: one row per spec_id. spec_paths: the API paths of the readable snapshots.
# drift: paths that were added, removed or changed type relative to the baseline.
SPECS_CTE = f"""RECURSIVE
snapshots AS (
    SELECT *, coalesce(
        json_type(doc, '$.definitions.ModelExplore.properties') = 'OBJECT'
        AND json_type(doc, '$.definitions.ModelExploreFieldset.properties') = 'OBJECT'
        AND json_type(doc, '$.definitions.ModelExploreField.properties') = 'OBJECT',
        false) AS is_readable
    FROM (
        SELECT DISTINCT *, CASE WHEN json_valid(payload)
            THEN if(json_type(payload) = 'OBJECT', payload::JSON, NULL) END AS doc
        FROM api_specs)),
properties AS (
    SELECT spec_id, definition, unnest(json_keys(body, '$.properties')) AS name,
        unnest(json_extract(body, '$.properties.*')) AS described,
        json_extract_string(body, '$.required[*]') AS required_names
    FROM (
        SELECT *, json_extract(doc, '$.definitions.' || definition) AS body
        FROM (
            SELECT *, unnest(['ModelExplore', 'ModelExploreFieldset', 'ModelExploreField'])
                AS definition
            FROM snapshots WHERE is_readable))),
levels AS (
    SELECT spec_id, definition, name, list_contains(required_names, name) AS required,
        0 AS depth, described
    FROM properties
    UNION ALL
    SELECT spec_id, definition, name, required, depth + 1, described -> '$.items'
    FROM levels WHERE {_PROPERTY_TYPE_SQL} = 'array'),
typed_properties AS (
    SELECT spec_id, definition, name, required,
        repeat('array<', depth) || {_PROPERTY_TYPE_SQL} || repeat('>', depth) AS api_type
    FROM levels WHERE {_PROPERTY_TYPE_SQL} <> 'array'),
spec_paths AS (
    SELECT spec_id, if(definition = 'ModelExplore', '', 'fields.') || name AS api_path, api_type,
        required
    FROM typed_properties WHERE definition <> 'ModelExploreField'
    UNION ALL
    SELECT spec_id, 'fields.' || a.name || '[].' || p.name, p.api_type, p.required
    FROM typed_properties a JOIN typed_properties p USING (spec_id)
    WHERE a.definition = 'ModelExploreFieldset' AND a.api_type = 'array<ModelExploreField>'
        AND p.definition = 'ModelExploreField'),
drift AS (
    SELECT spec_id, api_path,
        CASE WHEN b.api_type IS NULL THEN 'added' WHEN p.api_type IS NULL THEN 'removed'
            ELSE 'retyped' END AS change,
        b.api_type AS old_type, p.api_type AS new_type, output_column
    FROM spec_paths p
    FULL JOIN (
        SELECT spec_id, unnest((SELECT list(b) FROM spec_baseline b), recursive := true)
        FROM snapshots WHERE is_readable) b USING (spec_id, api_path)
    WHERE b.api_type IS DISTINCT FROM p.api_type),
drift_counts AS (
    SELECT spec_id,
        count(*) FILTER (change = 'added') AS n_added,
        count(*) FILTER (change = 'removed') AS n_removed,
        count(*) FILTER (change = 'retyped') AS n_retyped,
        list_sort(list_distinct(list(output_column))) AS broken_columns
    FROM snapshots LEFT JOIN drift USING (spec_id) WHERE is_readable GROUP BY ALL)"""
