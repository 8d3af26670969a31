"""Queries on each server's API spec snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fieldatlas.operators import drift
from fieldatlas.operators.specs import deduplicate_snapshots, parse_specs
from fieldatlas.plans.spec_first import run_startup_check
from fieldatlas.queries.sql_parts import SPECS_CTE, text
from fieldatlas.sources.landing import write_specs, read_specs
from fieldatlas.sources.tables import API_SPECS, SPEC_BASELINE
from fieldatlas.storage import new_scratch_path


def scan_api_specs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the spec snapshots to files, read them back, and return each one's parse status."""
    path = new_scratch_path(spark, "specs")
    write_specs(API_SPECS.read(spark, data_dir), path)
    specs_df = parse_specs(deduplicate_snapshots(read_specs(spark, path)))
    return specs_df.select(
        "spec_id", "server_name", "status", "api_version", "n_definitions"
    )


SCAN_API_SPECS_SQL = f"""
WITH {SPECS_CTE}
SELECT spec_id, server_name,
    CASE WHEN payload IS NULL THEN 'fetch_error' WHEN doc IS NULL THEN 'malformed'
        WHEN is_readable THEN 'ok' ELSE 'incomplete' END AS status,
    {text("doc", "$.info.version")} AS api_version,
    CASE WHEN json_type(doc, '$.definitions') = 'OBJECT'
        THEN len(json_keys(doc, '$.definitions')) END AS n_definitions
FROM snapshots"""


def spec_field_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map every API path in each readable spec to its type and target inventory column."""
    return drift.field_mapping(_load_specs(spark, data_dir), _baseline(spark, data_dir))


SPEC_FIELD_MAPPING_SQL = f"""
WITH {SPECS_CTE}
SELECT spec_id, api_path, p.api_type, required, output_column
FROM spec_paths p LEFT JOIN spec_baseline USING (api_path)"""


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find paths added, removed or retyped since the baseline, with each one's version action."""
    return drift.schema_drift(_load_specs(spark, data_dir), _baseline(spark, data_dir))


SCHEMA_DRIFT_SQL = f"""
WITH {SPECS_CTE}
SELECT *, CASE WHEN output_column IS NOT NULL THEN 'major' WHEN change = 'added' THEN 'review'
    ELSE 'none' END AS action
FROM drift"""


def spec_startup_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each server's latest spec still supports every inventory column."""
    snapshots_df = API_SPECS.read(spark, data_dir)
    report_path = new_scratch_path(spark, "startup-check")
    return run_startup_check(
        snapshots_df, _baseline(spark, data_dir), report_path
    ).verdicts


SPEC_STARTUP_CHECK_SQL = f"""
WITH {SPECS_CTE}
SELECT server_name, spec_id,
    CASE WHEN NOT is_readable THEN 'unhealthy' WHEN len(broken_columns) > 0 THEN 'error'
        WHEN n_added + n_removed + n_retyped > 0 THEN 'warn' ELSE 'ok' END AS verdict,
    n_added, n_removed, n_retyped, broken_columns
FROM snapshots LEFT JOIN drift_counts USING (spec_id)
QUALIFY row_number() OVER (PARTITION BY server_name ORDER BY fetched_at DESC, spec_id DESC) = 1"""


def spec_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the API changes between consecutive readable snapshots of each server."""
    return drift.change_history(_load_specs(spark, data_dir))


SPEC_CHANGE_HISTORY_SQL = f"""
WITH {SPECS_CTE},
steps AS (
    SELECT spec_id, server_name,
        lag(spec_id) OVER (PARTITION BY server_name ORDER BY fetched_at, spec_id)
            AS previous_spec_id
    FROM snapshots WHERE is_readable QUALIFY previous_spec_id IS NOT NULL),
earlier AS (
    SELECT s.*, api_path, api_type AS old_type
    FROM steps s JOIN spec_paths p ON p.spec_id = previous_spec_id),
later AS (SELECT s.*, api_path, api_type AS new_type FROM steps s JOIN spec_paths USING (spec_id))
SELECT spec_id, api_path, server_name, previous_spec_id,
    CASE WHEN old_type IS NULL THEN 'added' WHEN new_type IS NULL THEN 'removed'
        ELSE 'retyped' END AS change,
    old_type, new_type
FROM earlier FULL JOIN later USING (spec_id, server_name, previous_spec_id, api_path)
WHERE old_type IS DISTINCT FROM new_type"""


def _load_specs(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_specs(deduplicate_snapshots(API_SPECS.read(spark, data_dir)))


def _baseline(spark: SparkSession, data_dir: str) -> drift.Baseline:
    return drift.Baseline.from_table(SPEC_BASELINE.read(spark, data_dir))
