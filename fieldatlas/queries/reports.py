"""Queries that report on the size, structure and usage of the stored inventory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fieldatlas import layout
from fieldatlas.operators import duplicates, reports
from fieldatlas.queries.sql_parts import GRAIN_COLUMNS_SQL
from fieldatlas.sources.tables import STORED_FIELDS


def turtle_measures(
    spark: SparkSession, data_dir: str, drop: bool = False
) -> DataFrame:
    """Flag server-generated, visualization-only measures, or remove them if `drop` is set."""
    flagged_df = reports.flag_turtle_measures(STORED_FIELDS.read(spark, data_dir), drop)
    return flagged_df.select(*layout.GRAIN, "category", "view_name", "is_turtle")


TURTLE_MEASURES_SQL = f"""
SELECT {GRAIN_COLUMNS_SQL}, category, view_name,
    starts_with(field_name, 'turtle::') AND view_name = '' AS is_turtle
FROM stored_fields"""


def category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per category and add a grand total row."""
    return reports.count_by_category(STORED_FIELDS.read(spark, data_dir))


CATEGORY_COUNTS_SQL = """
SELECT category, grouping(category) = 1 AS is_total, count(*) AS n
FROM stored_fields GROUP BY ROLLUP (category)"""


def inventory_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up size, usage and documentation metrics by explore, model, project and server."""
    return reports.build_inventory_rollup(STORED_FIELDS.read(spark, data_dir))


INVENTORY_ROLLUP_SQL = """
SELECT
    CASE grouping(project_name, model_name, explore_name)
        WHEN 0 THEN 'explore' WHEN 1 THEN 'model' WHEN 3 THEN 'project' ELSE 'server' END AS level,
    project_name, model_name, explore_name, count(*) AS n_rows,
    count(*) FILTER (hidden) AS n_hidden, count(*) FILTER (times_used = 0) AS n_unused,
    count(*) FILTER (replace(description, ' ', '') = '') AS n_undocumented,
    sum(times_used)::BIGINT AS total_times_used, count(DISTINCT field_name) AS n_definitions
FROM stored_fields GROUP BY ROLLUP (project_name, model_name, explore_name) HAVING count(*) > 0"""


def dimension_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect the member fields of each dimension group per explore."""
    return reports.collect_dimension_groups(STORED_FIELDS.read(spark, data_dir))


DIMENSION_GROUPS_SQL = """
SELECT model_name, explore_name, dimension_group, count(*) AS n,
    list_sort(list(field_name)) AS members
FROM stored_fields WHERE dimension_group IS NOT NULL GROUP BY ALL"""


def top_explores(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Return the top `k` explores by field count."""
    return reports.get_top_explores(STORED_FIELDS.read(spark, data_dir), k)


TOP_EXPLORES_SQL = """
SELECT row_number() OVER (ORDER BY n_fields DESC, model_name, explore_name) AS rank, *
FROM (SELECT model_name, explore_name, count(*) AS n_fields FROM stored_fields GROUP BY ALL)
QUALIFY rank <= 20"""


def top_fields_per_model(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Return the `k` most used field definitions in each model."""
    return reports.get_top_fields_per_model(STORED_FIELDS.read(spark, data_dir), k)


TOP_FIELDS_PER_MODEL_SQL = """
SELECT model_name,
    row_number() OVER (PARTITION BY model_name ORDER BY total_times_used DESC, field_name) AS rank,
    field_name, total_times_used, n_explores
FROM (
    SELECT model_name, field_name, sum(times_used)::BIGINT AS total_times_used,
        count(DISTINCT explore_name) AS n_explores
    FROM stored_fields GROUP BY ALL)
WHERE total_times_used > 0 QUALIFY rank <= 5"""


def dead_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the views in each explore whose fields are all unused in that explore."""
    return reports.find_unused_views(STORED_FIELDS.read(spark, data_dir))


DEAD_VIEWS_SQL = """
SELECT model_name, explore_name, view_name, count(DISTINCT field_name) AS n_fields,
    bool_or(view_name = explore_view_name) AS is_base_view, explore_is_dead
FROM (
    SELECT *, sum(times_used) OVER (PARTITION BY model_name, explore_name) = 0 AS explore_is_dead
    FROM stored_fields)
WHERE view_name <> '' GROUP BY ALL HAVING sum(times_used) = 0"""


def sql_permission_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag models that were extracted without permission to view field SQL."""
    return reports.find_sql_permission_gaps(STORED_FIELDS.read(spark, data_dir))


SQL_PERMISSION_GAPS_SQL = """
SELECT model_name, count(*) AS n_dimensions, count(*) - count(sql) AS n_without_sql,
    count(sql) = 0 AS lacks_permission
FROM stored_fields WHERE category = 'dimension' GROUP BY ALL"""


def primary_key_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find views with zero or multiple primary keys, whose measures join fan-out can inflate."""
    return reports.find_primary_key_gaps(STORED_FIELDS.read(spark, data_dir))


PRIMARY_KEY_GAPS_SQL = """
SELECT model_name, explore_name, view_name,
    count(DISTINCT field_name) FILTER (primary_key) AS n_primary_keys,
    count(DISTINCT field_name) FILTER (category = 'measure') AS n_measures
FROM stored_fields WHERE view_name <> ''
GROUP BY ALL HAVING n_primary_keys <> 1 AND n_measures > 0"""


def usage_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute usage quantiles per category and field type, for setting cleanup thresholds."""
    return reports.compute_usage_quantiles(STORED_FIELDS.read(spark, data_dir))


def verification_sample(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Sample 5% of explores for manual review, stratified by size (small, medium, large)."""
    return reports.sample_explores_for_verification(
        STORED_FIELDS.read(spark, data_dir), seed=seed
    )


def grain_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate grain keys and count the distinct row versions of each."""
    return duplicates.find_duplicate_keys(STORED_FIELDS.read(spark, data_dir))


GRAIN_DUPLICATES_SQL = f"""
SELECT {GRAIN_COLUMNS_SQL}, sum(copies)::BIGINT AS n, count(*) AS n_versions
FROM (SELECT * EXCLUDE (extracted_at), count(*) AS copies FROM stored_fields GROUP BY ALL)
GROUP BY ALL HAVING sum(copies) > 1"""


def deduplicate_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the stored inventory, keeping the latest row for each grain key."""
    return duplicates.deduplicate(STORED_FIELDS.read(spark, data_dir))
