"""Streaming queries that process all available input and return the written output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fieldatlas.operators.drift import Baseline
from fieldatlas.queries.defaults import RUN_TIME
from fieldatlas.queries.sql_parts import (
    CRITICAL_COLUMNS_SQL,
    DOCUMENTS_CTE,
    INVENTORY_COLUMNS_SQL,
    RECORD_COLUMNS_SQL,
    SEEN_IN,
    SPECS_CTE,
    USES_CTE,
    unenriched_sql,
)
from fieldatlas.sources.tables import (
    API_SPECS,
    EXPLORE_DOCS,
    SPEC_BASELINE,
    STORED_FIELDS,
    USAGE_EVENTS,
)
from fieldatlas.storage import new_scratch_path
from fieldatlas.streaming.drift import DriftAlertStream
from fieldatlas.streaming.inventory import SeenInStream, UpsertStream
from fieldatlas.streaming.responses import (
    ExtractStream,
    FetchHealthStream,
    VerifyStream,
)
from fieldatlas.streaming.usage import DailyUsageStream


def stream_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each incoming response and append its field records."""
    job = ExtractStream(spark, new_scratch_path(spark, "extract-stream"), RUN_TIME)
    job.catch_up(EXPLORE_DOCS.stream(spark, data_dir))
    return job.records()


STREAM_EXTRACT_SQL = f"WITH {DOCUMENTS_CTE} SELECT fetch_id, {INVENTORY_COLUMNS_SQL} FROM {unenriched_sql('records')}"


def stream_seen_in(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each field definition's seen-in aggregates as responses arrive."""
    job = SeenInStream(spark, new_scratch_path(spark, "seen-in-stream"))
    job.catch_up(EXPLORE_DOCS.stream(spark, data_dir))
    return job.summary()


STREAM_SEEN_IN_SQL = f"""
WITH {DOCUMENTS_CTE} SELECT field_name, {SEEN_IN} FROM current_records GROUP BY ALL"""


def stream_inventory_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the records of each explore's latest valid response, regardless of arrival order."""
    job = UpsertStream(spark, new_scratch_path(spark, "upsert-stream"), RUN_TIME)
    job.catch_up(EXPLORE_DOCS.stream(spark, data_dir))
    return job.records()


STREAM_INVENTORY_UPSERT_SQL = f"""
WITH {DOCUMENTS_CTE}
SELECT fetch_id, {RECORD_COLUMNS_SQL} FROM records
WHERE fetch_id IN (
    SELECT arg_max(fetch_id, (fetched_at, fetch_id)) FROM checked WHERE is_valid
    GROUP BY model_name, explore_name)"""


def stream_fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor a running extraction by counting responses and fields per hour and status."""
    job = FetchHealthStream(spark, new_scratch_path(spark, "health-stream"))
    job.catch_up(EXPLORE_DOCS.stream(spark, data_dir))
    return job.counts()


STREAM_FETCH_HEALTH_SQL = f"""
WITH {DOCUMENTS_CTE}
SELECT fetched_at::DATE AS day, hour(fetched_at)::INT AS hour, status, count(*) AS n_responses,
    sum(n_fields)::BIGINT AS n_fields
FROM checked GROUP BY ALL"""


def stream_verify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verify each incoming response against the stored inventory."""
    stored_df = STORED_FIELDS.read(spark, data_dir)
    job = VerifyStream(spark, new_scratch_path(spark, "verify-stream"), stored_df)
    job.catch_up(EXPLORE_DOCS.stream(spark, data_dir))
    return job.verdicts()


STREAM_VERIFY_SQL = f"""
WITH {DOCUMENTS_CTE},
names AS (
    SELECT fetch_id, field_name, bool_and(fresh) AS is_missing, NOT bool_or(fresh) AS is_extra,
        count(DISTINCT ({CRITICAL_COLUMNS_SQL})) > 1 AS varies
    FROM (
        SELECT fetch_id, field_name, {CRITICAL_COLUMNS_SQL}, true AS fresh FROM records
        UNION ALL
        SELECT fetch_id, field_name, {CRITICAL_COLUMNS_SQL}, false
        FROM stored_fields JOIN checked USING (model_name, explore_name))
    GROUP BY ALL)
SELECT fetch_id, model_name, explore_name, count(*) FILTER (is_missing) AS n_missing,
    count(*) FILTER (is_extra) AS n_extra,
    count(*) FILTER (varies AND NOT is_missing AND NOT is_extra) AS n_changed,
    n_missing + n_extra + n_changed = 0 AS matches
FROM checked LEFT JOIN names USING (fetch_id)
WHERE is_valid GROUP BY fetch_id, model_name, explore_name"""


def stream_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert for each incoming API spec that is unreadable or has schema drift."""
    baseline = Baseline.from_table(SPEC_BASELINE.read(spark, data_dir))
    job = DriftAlertStream(spark, new_scratch_path(spark, "drift-stream"), baseline)
    job.catch_up(API_SPECS.stream(spark, data_dir))
    return job.alerts()


STREAM_SCHEMA_DRIFT_SQL = f"""
WITH {SPECS_CTE}
SELECT spec_id, server_name,
    CASE WHEN NOT is_readable THEN 'unreadable' WHEN len(broken_columns) > 0 THEN 'major'
        WHEN n_added > 0 THEN 'review' ELSE 'none' END AS action,
    n_added, n_removed, n_retyped
FROM snapshots LEFT JOIN drift_counts USING (spec_id)
WHERE NOT is_readable OR n_added + n_removed + n_retyped > 0"""


def stream_daily_field_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain daily usage counts per field definition, handling late and duplicate events."""
    job = DailyUsageStream(spark, new_scratch_path(spark, "usage-stream"))
    job.catch_up(USAGE_EVENTS.stream(spark, data_dir))
    return job.counts()


STREAM_DAILY_FIELD_USAGE_SQL = f"""
WITH {USES_CTE}
SELECT ran_at::DATE AS day, field_name, count(*) AS n_queries,
    count(dashboard_id) AS n_dashboard_queries
FROM uses GROUP BY ALL"""
