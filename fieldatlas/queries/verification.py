"""Queries that reconcile the stored inventory with the server's latest responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fieldatlas.layout import FIELD_ARRAYS
from fieldatlas.operators import changes, verification
from fieldatlas.operators.records import build_field_records
from fieldatlas.operators.responses import get_latest_responses
from fieldatlas.operators.validation import validate_documents
from fieldatlas.plans.verify import run_inventory_verification
from fieldatlas.queries.sql_parts import (
    CRITICAL_COLUMNS_SQL,
    DOCUMENTS_CTE,
    GRAIN_COLUMNS_SQL,
    EXPLORE_LABEL_SQL,
    PAIRS_CTE,
    RESPONSES_CTE,
    USES_CTE,
    cell_diff_sql,
    length,
)
from fieldatlas.sources.sinks import Format
from fieldatlas.sources.tables import (
    EXPLORE_DOCS,
    MODEL_LISTING,
    STORED_FIELDS,
    USAGE_EVENTS,
)
from fieldatlas.storage import new_scratch_path


def verify_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each explore as pass, fail or unverifiable, with the supporting counts."""
    responses_df = EXPLORE_DOCS.read(spark, data_dir)
    stored_path = STORED_FIELDS.path(data_dir)
    report_path = new_scratch_path(spark, "verification")
    return run_inventory_verification(
        responses_df, stored_path, report_path, Format.PARQUET
    ).findings


VERIFY_REPORT_SQL = f"""
WITH {DOCUMENTS_CTE},
names AS (
    SELECT model_name, explore_name, field_name, count(*) FILTER (fresh) AS e,
        count(*) FILTER (NOT fresh) AS a, count(DISTINCT ({CRITICAL_COLUMNS_SQL})) AS versions
    FROM (
        SELECT *, true AS fresh FROM requested_records
        UNION ALL BY NAME
        SELECT *, false AS fresh FROM stored_fields)
    GROUP BY ALL),
figures AS (
    SELECT model_name, explore_name, bool_or(is_valid) AS is_valid,
        coalesce(sum(e), 0)::BIGINT AS expected, coalesce(sum(a), 0)::BIGINT AS n_actual,
        count(*) FILTER (a = 0) AS missing, count(*) FILTER (e = 0) AS extra,
        count(*) FILTER (a > 1) AS n_duplicate,
        count(*) FILTER (a > 0 AND e > 0 AND versions > 1) AS changed
    FROM (FROM checked WHERE is_current) FULL JOIN names USING (model_name, explore_name)
    GROUP BY ALL)
SELECT model_name, explore_name,
    if(is_valid, if(missing + extra + n_duplicate + changed = 0, 'pass', 'fail'), 'unverifiable')
        AS result,
    if(is_valid, expected, NULL) AS n_expected, n_actual, if(is_valid, missing, NULL) AS n_missing,
    if(is_valid, extra, NULL) AS n_extra, n_duplicate, if(is_valid, changed, NULL) AS n_changed
FROM figures"""


def verify_presence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fields missing from the stored inventory, and stored fields missing from the server."""
    expected_df = build_field_records(
        _read_checked_documents(spark, data_dir), ["field_name"]
    )
    return verification.verify_presence(
        expected_df, STORED_FIELDS.read(spark, data_dir)
    )


VERIFY_PRESENCE_SQL = f"""
WITH {DOCUMENTS_CTE}
(SELECT {GRAIN_COLUMNS_SQL}, 'missing' AS issue FROM current_records
    EXCEPT SELECT {GRAIN_COLUMNS_SQL}, 'missing' FROM stored_fields)
UNION ALL
(SELECT {GRAIN_COLUMNS_SQL}, 'extra' FROM stored_fields EXCEPT SELECT {GRAIN_COLUMNS_SQL}, 'extra' FROM current_records)"""


def verify_values(
    spark: SparkSession,
    data_dir: str,
    columns: tuple[str, ...] = verification.CRITICAL_COLUMNS,
) -> DataFrame:
    """Find the values in `columns` that differ between the stored inventory and the server."""
    expected_df = build_field_records(
        _read_checked_documents(spark, data_dir), ["field_name", *columns]
    )
    return verification.verify_values(
        expected_df, STORED_FIELDS.read(spark, data_dir), columns
    )


VERIFY_VALUES_SQL = f"""
WITH {DOCUMENTS_CTE}, expected_rows AS (FROM current_records), actual_rows AS (FROM stored_fields)
SELECT * FROM {cell_diff_sql(GRAIN_COLUMNS_SQL)}"""


def verify_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the field count of each explore's latest response with its stored row count."""
    responses_df = get_latest_responses(EXPLORE_DOCS.read(spark, data_dir))
    return verification.verify_counts(responses_df, STORED_FIELDS.read(spark, data_dir))


VERIFY_COUNTS_SQL = f"""
WITH {RESPONSES_CTE}
SELECT model_name, explore_name,
    if(doc IS NULL, NULL, {" + ".join(length("doc", f"$.fields.{name}") for name in FIELD_ARRAYS)})
        AS expected,
    coalesce(n, 0) AS actual, expected IS NOT DISTINCT FROM actual AS ok
FROM (FROM responses WHERE is_current)
FULL JOIN (SELECT model_name, explore_name, count(*) AS n FROM stored_fields GROUP BY ALL)
    USING (model_name, explore_name)"""


def verify_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find listed explores that have no rows in the stored inventory."""
    listing_df = MODEL_LISTING.read(spark, data_dir)
    return verification.verify_coverage(listing_df, STORED_FIELDS.read(spark, data_dir))


VERIFY_COVERAGE_SQL = f"""
WITH {PAIRS_CTE}
SELECT *, model_name NOT IN (SELECT model_name FROM stored_fields) AS model_missing
FROM (SELECT model_name, explore_name, count(*) AS n_listed FROM pairs GROUP BY ALL)
ANTI JOIN stored_fields USING (model_name, explore_name)"""


def seen_in_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find field definitions added to or removed from explores since the inventory was stored."""
    return changes.seen_in_changes(
        _read_checked_documents(spark, data_dir), STORED_FIELDS.read(spark, data_dir)
    )


SEEN_IN_CHANGES_SQL = f"""
WITH {DOCUMENTS_CTE},
earlier AS (
    SELECT DISTINCT field_name, {EXPLORE_LABEL_SQL} AS pair, true AS was FROM stored_fields
    SEMI JOIN (FROM checked WHERE is_current AND is_valid) USING (model_name, explore_name)),
later AS (SELECT DISTINCT field_name, {EXPLORE_LABEL_SQL} AS pair, true AS remains FROM requested_records)
SELECT field_name, count(was) AS n_before, count(remains) AS n_now,
    coalesce(list_sort(list(pair) FILTER (was IS NULL)), []) AS gained,
    coalesce(list_sort(list(pair) FILTER (remains IS NULL)), []) AS lost
FROM earlier FULL JOIN later USING (field_name, pair)
GROUP BY field_name HAVING len(gained) + len(lost) > 0"""


def detect_renamed_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect renames by matching removed and added fields one-to-one on their definition."""
    return changes.renamed_fields(
        _read_checked_documents(spark, data_dir), STORED_FIELDS.read(spark, data_dir)
    )


DETECT_RENAMED_FIELDS_SQL = f"""
WITH {DOCUMENTS_CTE},
vanished AS (
    SELECT model_name, explore_name, view_name, field_type, sql, min(field_name) AS old_name
    FROM stored_fields ANTI JOIN requested_records USING (model_name, explore_name, field_name)
    GROUP BY ALL HAVING count(DISTINCT field_name) = 1),
appeared AS (
    SELECT model_name, explore_name, view_name, field_type, sql, min(field_name) AS new_name
    FROM requested_records ANTI JOIN stored_fields USING (model_name, explore_name, field_name)
    GROUP BY ALL HAVING count(DISTINCT field_name) = 1)
SELECT DISTINCT model_name, explore_name, old_name, new_name
FROM vanished JOIN appeared USING (model_name, explore_name, view_name, field_type, sql)"""


def dashboards_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dashboards that queried a field that was removed from its explore or never in it."""
    stored_df = STORED_FIELDS.read(spark, data_dir)
    events_df = USAGE_EVENTS.read(spark, data_dir)
    return changes.dashboards_at_risk(
        _read_checked_documents(spark, data_dir), stored_df, events_df
    )


DASHBOARDS_AT_RISK_SQL = f"""
WITH {DOCUMENTS_CTE}, {USES_CTE}
SELECT dashboard_id, model_name, explore_name, field_name, count(*) AS n_queries,
    max(ran_at)::DATE AS last_used_on, if(was_stored, 'removed', 'never_seen') AS cause
FROM uses
LEFT JOIN (
    SELECT DISTINCT model_name, explore_name, field_name, true AS was_stored FROM stored_fields
) USING (model_name, explore_name, field_name)
SEMI JOIN (FROM checked WHERE is_current AND is_valid) USING (model_name, explore_name)
ANTI JOIN requested_records USING (model_name, explore_name, field_name)
WHERE dashboard_id IS NOT NULL GROUP BY ALL"""


def _read_checked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return validate_documents(get_latest_responses(EXPLORE_DOCS.read(spark, data_dir)))
