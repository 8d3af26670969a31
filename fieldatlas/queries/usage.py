"""Field usage queries over the server's query log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fieldatlas.operators import cooccurrence, usage
from fieldatlas.queries.sql_parts import USES_CTE
from fieldatlas.sources.tables import STORED_FIELDS, USAGE_EVENTS


def field_usage_from_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return query count, user count and last-used date per field.

    Queried fields that are missing from the inventory are included and flagged.
    """
    events_df = USAGE_EVENTS.read(spark, data_dir)
    return usage.compute_field_usage(STORED_FIELDS.read(spark, data_dir), events_df)


FIELD_USAGE_FROM_LOG_SQL = f"""
WITH {USES_CTE},
kept AS (
    SELECT model_name, explore_name, field_name, sum(times_used)::BIGINT AS stored_times_used
    FROM stored_fields GROUP BY ALL)
SELECT model_name, explore_name, field_name, stored_times_used IS NOT NULL AS in_inventory,
    stored_times_used, count(query_id) AS n_queries, count(DISTINCT user_id) AS n_users,
    max(ran_at)::DATE AS last_used_on
FROM kept FULL JOIN uses USING (model_name, explore_name, field_name)
WHERE model_name IS NOT NULL AND explore_name IS NOT NULL GROUP BY ALL"""


def dashboard_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each dashboard to the source files that define the fields it queries."""
    events_df = USAGE_EVENTS.read(spark, data_dir)
    return usage.build_dashboard_lineage(STORED_FIELDS.read(spark, data_dir), events_df)


DASHBOARD_LINEAGE_SQL = f"""
WITH {USES_CTE}
SELECT dashboard_id, source_file_path, count(DISTINCT field_name) AS n_fields,
    count(DISTINCT query_id) AS n_queries, max(ran_at)::DATE AS last_used_on
FROM uses JOIN stored_fields USING (model_name, explore_name, field_name)
WHERE dashboard_id IS NOT NULL AND source_file_path <> '' GROUP BY ALL"""


def fields_used_together(
    spark: SparkSession, data_dir: str, min_queries: int = 10
) -> DataFrame:
    """Return field pairs co-occurring in at least `min_queries` queries per explore, with lift."""
    return cooccurrence.fields_used_together(
        USAGE_EVENTS.read(spark, data_dir), min_queries
    )


FIELDS_USED_TOGETHER_SQL = f"""
WITH {USES_CTE},
counted AS (
    SELECT *, count(*) OVER (PARTITION BY model_name, explore_name, field_name) AS n FROM uses),
explores AS (
    SELECT model_name, explore_name, count(DISTINCT query_id) AS n_all
    FROM usage_events GROUP BY ALL)
SELECT model_name, explore_name, a.field_name AS field_a, b.field_name AS field_b,
    count(*) AS n_queries, count(*) * min(n_all) / min(a.n * b.n) AS lift
FROM counted a JOIN counted b USING (model_name, explore_name, query_id)
JOIN explores USING (model_name, explore_name)
WHERE a.field_name < b.field_name GROUP BY ALL HAVING count(*) >= 10"""


def approx_hot_fields(
    spark: SparkSession, data_dir: str, min_share: float = 0.005
) -> DataFrame:
    """Return the field names used in at least `min_share` of all queries."""
    frequent_df = usage.find_frequent_fields(
        USAGE_EVENTS.read(spark, data_dir), min_share
    )
    return frequent_df.withColumnRenamed("n_queries", "approx_queries")


APPROX_HOT_FIELDS_SQL = f"""
WITH {USES_CTE}
SELECT field_name, count(*) AS approx_queries FROM uses
GROUP BY field_name HAVING 200 * count(*) >= (SELECT count(DISTINCT query_id) FROM usage_events)"""


def approx_field_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each field's approximate distinct user count and when it was last used."""
    return usage.approx_users_per_field(USAGE_EVENTS.read(spark, data_dir))
