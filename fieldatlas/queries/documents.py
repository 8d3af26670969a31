"""Queries on the raw API responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldatlas.operators import profiling, responses, violations
from fieldatlas.queries.sql_parts import (
    DOCUMENTS_CTE,
    PAIRS_CTE,
    RESPONSES_CTE,
    length,
    text,
)
from fieldatlas.sources.landing import write_responses, read_responses
from fieldatlas.sources.tables import EXPLORE_DOCS, MODEL_LISTING, SPEC_BASELINE
from fieldatlas.storage import new_scratch_path


def scan_explores(
    spark: SparkSession, data_dir: str, model: str | None = None
) -> DataFrame:
    """Write the latest payloads to a landing directory and read back four attributes of each."""
    path = new_scratch_path(spark, "responses")
    write_responses(
        _current(spark, data_dir).filter(F.col("payload").isNotNull()), path
    )
    column_to_json_key = {"doc_name": "name"} | {
        key: key for key in ("label", "view_name", "connection_name")
    }
    return profiling.extract_attributes(
        read_responses(spark, path, model), column_to_json_key
    )


SCAN_EXPLORES_SQL = f"""
WITH {RESPONSES_CTE}
SELECT model_name, explore_name, doc IS NOT NULL AS parsed, {text("doc", "$.name")} AS doc_name,
    {text("doc", "$.label")} AS label, {text("doc", "$.view_name")} AS view_name,
    {text("doc", "$.connection_name")} AS connection_name
FROM responses WHERE is_current AND payload IS NOT NULL"""


def validate_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every null or wrongly typed value that invalidates a document, with its JSON path."""
    return violations.list_violations(_current(spark, data_dir))


VALIDATE_FIELDS_SQL = f"""
WITH {DOCUMENTS_CTE}
SELECT model_name, explore_name, path, field_name,
    if(json_type(found) = 'NULL', 'null_value', 'wrong_type') AS reason
FROM violations JOIN responses USING (fetch_id) WHERE is_current"""


def violation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations and affected explores by API path and reason, to help prioritize fixes."""
    return violations.summarize_violations(validate_fields(spark, data_dir))


VIOLATION_SUMMARY_SQL = f"""
SELECT regexp_replace(path, '[0-9]+', '') AS api_path, reason, count(*) AS n_violations,
    count(DISTINCT (model_name, explore_name)) AS n_explores
FROM ({VALIDATE_FIELDS_SQL}) GROUP BY ALL"""


def fetch_retry_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listed explores that have no payload, and whether a retry is likely to succeed."""
    listing = MODEL_LISTING.read(spark, data_dir)
    return responses.build_retry_plan(listing, EXPLORE_DOCS.read(spark, data_dir))


FETCH_RETRY_PLAN_SQL = f"""
WITH {PAIRS_CTE}, {RESPONSES_CTE},
history AS (
    SELECT model_name, explore_name, count(*) AS n, count(payload) AS n_answered,
        max(http_status) FILTER (is_current) AS http_status,
        bool_or(is_current AND payload IS NOT NULL) AS is_answered
    FROM responses GROUP BY ALL)
SELECT DISTINCT model_name, explore_name,
    CASE WHEN n IS NULL THEN 'request' WHEN http_status = 404 THEN 'delist'
        WHEN http_status IS NULL OR http_status = 429 OR http_status >= 500 THEN 'retry'
        ELSE 'investigate' END AS action,
    http_status, coalesce(n, 0) AS n_requests, coalesce(n_answered, 0) > 0 AS answered_before
FROM pairs LEFT JOIN history USING (model_name, explore_name) WHERE is_answered IS NOT TRUE"""


def explore_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the dimensions, measures, filters, parameters and joins in each document."""
    return profiling.explore_profile(_current(spark, data_dir))


EXPLORE_PROFILE_SQL = f"""
WITH {RESPONSES_CTE}
SELECT model_name, explore_name, {length("doc", "$.fields.dimensions")} AS n_dimensions,
    {length("doc", "$.fields.measures")} AS n_measures,
    {length("doc", "$.fields.filters")} AS n_filters,
    {length("doc", "$.fields.parameters")} AS n_parameters, {length("doc", "$.joins")} AS n_joins
FROM responses WHERE is_current AND doc IS NOT NULL"""


def document_identity_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find documents that are unlisted or whose names conflict with the request or the listing."""
    listing = MODEL_LISTING.read(spark, data_dir)
    return profiling.find_identity_conflicts(_current(spark, data_dir), listing)


DOCUMENT_IDENTITY_CONFLICTS_SQL = f"""
WITH {PAIRS_CTE}, {RESPONSES_CTE},
claims AS (
    SELECT model_name, explore_name, projects, {text("doc", "$.name")} AS own_name,
        {text("doc", "$.model_name")} AS own_model, {text("doc", "$.project_name")} AS own_project
    FROM responses
    LEFT JOIN (
        SELECT model_name, explore_name, list(project_name) AS projects FROM pairs GROUP BY ALL)
        USING (model_name, explore_name)
    WHERE is_current AND doc IS NOT NULL)
SELECT model_name, explore_name, 'unlisted' AS issue, NULL::VARCHAR AS found
FROM claims WHERE projects IS NULL
UNION ALL
SELECT model_name, explore_name, 'other_name', own_name FROM claims WHERE own_name <> explore_name
UNION ALL
SELECT model_name, explore_name, 'other_model', own_model FROM claims WHERE own_model <> model_name
UNION ALL
SELECT model_name, explore_name, 'other_project', own_project
FROM claims WHERE NOT list_contains(projects, own_project)"""


def category_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fields whose declared category does not match the array that contains them."""
    return profiling.category_mismatches(_current(spark, data_dir))


CATEGORY_MISMATCHES_SQL = f"""
WITH {DOCUMENTS_CTE}
SELECT model_name, explore_name, array_name, position, field_name, category
FROM requested_records WHERE category || 's' <> array_name"""


def nested_field_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the drill fields, enumerations, filters and map layers that the inventory omits."""
    return profiling.nested_field_details(_current(spark, data_dir))


NESTED_FIELD_DETAILS_SQL = f"""
WITH {DOCUMENTS_CTE},
kinds AS (
    SELECT model_name, explore_name, field_name, field,
        unnest(['drill_fields', 'enumerations', 'filters']) AS kind
    FROM requested_records),
details AS (
    SELECT *, unnest(items) AS item, (generate_subscripts(items, 1) - 1)::INT AS position
    FROM (SELECT *, json_extract(json_extract(field, '$.' || kind), '$[*]') AS items FROM kinds))
SELECT model_name, explore_name, field_name, kind, position,
    CASE kind WHEN 'drill_fields' THEN {text("item", "$")}
        WHEN 'enumerations' THEN {text("item", "$.label")}
        WHEN 'filters' THEN {text("item", "$.field")} END AS name,
    CASE kind WHEN 'enumerations' THEN {text("item", "$.value")}
        WHEN 'filters' THEN {text("item", "$.condition")} END AS value
FROM details
UNION ALL
SELECT model_name, explore_name, field_name, 'map_layer', 0,
    {text("field", "$.map_layer.name")}, NULL
FROM requested_records WHERE json_type(field, '$.map_layer') = 'OBJECT'"""

_ENTRIES_CTE = """
entries AS (
    SELECT fetch_id, array_name, unnest(json_keys(field)) AS key,
        unnest(json_type(field, '$.*')) AS stored_as
    FROM elements JOIN responses USING (fetch_id)
    WHERE is_current AND json_type(field) = 'OBJECT')"""


def observed_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the keys observed in field objects, and whether each is in the spec and the output."""
    baseline = SPEC_BASELINE.read(spark, data_dir)
    return profiling.observed_attributes(_current(spark, data_dir), baseline)


OBSERVED_ATTRIBUTES_SQL = f"""
WITH {RESPONSES_CTE}, {_ENTRIES_CTE},
observed AS (
    SELECT key AS attribute, count(*) AS n_fields, count(DISTINCT fetch_id) AS n_explores
    FROM entries GROUP BY ALL)
SELECT attribute, n_fields, n_explores, count(api_path) > 0 AS in_spec,
    count(output_column) > 0 AS in_output
FROM (SELECT *, unnest(['dimensions', 'measures', 'filters', 'parameters']) AS a FROM observed)
LEFT JOIN spec_baseline ON api_path = 'fields.' || a || '[].' || attribute
GROUP BY ALL"""


def attribute_type_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the observed JSON types of each field attribute alongside its declared type."""
    baseline = SPEC_BASELINE.read(spark, data_dir)
    return profiling.profile_attribute_types(_current(spark, data_dir), baseline)


ATTRIBUTE_TYPE_PROFILE_SQL = f"""
WITH {RESPONSES_CTE}, {_ENTRIES_CTE}
SELECT api_path,
    CASE WHEN stored_as = 'VARCHAR' THEN 'string'
        WHEN stored_as IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(stored_as) END AS json_type,
    count(*) AS n_values, api_type AS declared_type
FROM (SELECT 'fields.' || array_name || '[].' || key AS api_path, stored_as FROM entries)
LEFT JOIN spec_baseline USING (api_path)
GROUP BY ALL"""


def _current(spark: SparkSession, data_dir: str) -> DataFrame:
    return responses.get_latest_responses(EXPLORE_DOCS.read(spark, data_dir))
