"""Queries that audit the legacy inventory, which was merged without the model in the join key."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fieldatlas.operators import legacy
from fieldatlas.queries.sql_parts import GRAIN_COLUMNS_SQL, PAIRS_CTE, USES_CTE
from fieldatlas.sources.tables import (
    LEGACY_FIELDS,
    MODEL_LISTING,
    STORED_FIELDS,
    USAGE_EVENTS,
)


def merge_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the row fan-out from joining the inventory on project and explore only."""
    listing_df = MODEL_LISTING.read(spark, data_dir)
    return legacy.compute_merge_fanout(STORED_FIELDS.read(spark, data_dir), listing_df)


MERGE_FANOUT_SQL = f"""
WITH {PAIRS_CTE}
SELECT *, n_rows * n_models AS merged_rows, n_rows * (n_models - 1) AS surplus_rows
FROM (
    SELECT project_name, explore_name, count(DISTINCT model_name) AS n_models
    FROM pairs GROUP BY ALL)
JOIN (SELECT project_name, explore_name, count(*) AS n_rows FROM stored_fields GROUP BY ALL)
    USING (project_name, explore_name)
WHERE n_models > 1"""


def attribution_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the legacy inventory for duplicates, null models and usage misreported as zero."""
    return legacy.audit_attribution(*_read_inventories(spark, data_dir))


ATTRIBUTION_AUDIT_SQL = f"""
WITH ghosts AS (
    SELECT sum(times_used) AS usage
    FROM stored_fields
    JOIN (
        SELECT {GRAIN_COLUMNS_SQL} FROM legacy_fields
        GROUP BY ALL HAVING bool_and(coalesce(times_used, 0) = 0)) USING ({GRAIN_COLUMNS_SQL})
    GROUP BY {GRAIN_COLUMNS_SQL} HAVING sum(times_used) > 0)
SELECT count(*) AS n_rows,
    count(model_name) - count(DISTINCT ({GRAIN_COLUMNS_SQL})) FILTER (model_name IS NOT NULL) AS n_surplus,
    count(*) - count(model_name) AS n_null_model,
    100 * n_surplus / nullif(n_rows, 0) AS duplicate_pct,
    100 * n_null_model / nullif(n_rows, 0) AS null_model_pct,
    duplicate_pct + null_model_pct AS bad_pct, (SELECT count(*) FROM ghosts) AS n_ghost_keys,
    (SELECT coalesce(sum(usage), 0)::BIGINT FROM ghosts) AS ghost_usage
FROM legacy_fields"""


def legacy_explore_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the legacy fields with the extracted fields for each explore."""
    return legacy.diff_explores(*_read_inventories(spark, data_dir))


LEGACY_EXPLORE_DIFF_SQL = f"""
SELECT project_name, model_name, explore_name, coalesce(sum(l), 0)::BIGINT AS n_legacy_rows,
    coalesce(sum(s), 0)::BIGINT AS n_stored_rows, count(l + s) AS n_both,
    count(*) - count(s) AS n_only_legacy, count(*) - count(l) AS n_only_stored,
    n_both = count(*) AND n_legacy_rows = n_stored_rows AS agrees
FROM (SELECT {GRAIN_COLUMNS_SQL}, count(*) AS l FROM legacy_fields WHERE model_name IS NOT NULL GROUP BY ALL)
FULL JOIN (SELECT {GRAIN_COLUMNS_SQL}, count(*) AS s FROM stored_fields GROUP BY ALL) USING ({GRAIN_COLUMNS_SQL})
GROUP BY project_name, model_name, explore_name"""


def legacy_model_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer missing model names in the legacy inventory where exactly one model matches."""
    return legacy.infer_missing_models(*_read_inventories(spark, data_dir))


LEGACY_MODEL_REPAIR_SQL = """
SELECT project_name, explore_name, field_name, n_rows,
    CASE count(DISTINCT s.model_name) WHEN 0 THEN 'unknown' WHEN 1 THEN 'resolved'
        ELSE 'ambiguous' END AS outcome,
    if(count(DISTINCT s.model_name) = 1, min(s.model_name), NULL) AS model_name,
    list_sort(list_distinct(list(s.model_name))) AS candidates
FROM (
    SELECT project_name, explore_name, field_name, count(*) AS n_rows
    FROM legacy_fields WHERE model_name IS NULL GROUP BY ALL)
LEFT JOIN stored_fields s USING (project_name, explore_name, field_name)
GROUP BY project_name, explore_name, field_name, n_rows"""


def ghost_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fields that have usage events but no recorded usage in the legacy inventory."""
    events_df = USAGE_EVENTS.read(spark, data_dir)
    return legacy.ghost_usage(LEGACY_FIELDS.read(spark, data_dir), events_df)


GHOST_USAGE_SQL = f"""
WITH {USES_CTE},
shown AS (
    SELECT model_name, explore_name, field_name, bool_and(coalesce(times_used, 0) = 0) AS is_zero
    FROM legacy_fields GROUP BY ALL),
orphans AS (SELECT explore_name, field_name, true AS is_orphan FROM shown WHERE model_name IS NULL)
SELECT model_name, explore_name, field_name,
    CASE WHEN is_zero THEN 'zero_usage' WHEN is_zero IS NULL AND is_orphan THEN 'null_model'
        END AS cause,
    count(*) AS n_queries
FROM uses
LEFT JOIN shown USING (model_name, explore_name, field_name)
LEFT JOIN orphans USING (explore_name, field_name)
WHERE model_name IS NOT NULL AND cause IS NOT NULL GROUP BY ALL"""


def _read_inventories(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return LEGACY_FIELDS.read(spark, data_dir), STORED_FIELDS.read(spark, data_dir)
