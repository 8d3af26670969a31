"""Queries on which models and explores expose each stored field definition."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fieldatlas import layout
from fieldatlas.operators import seen_in
from fieldatlas.queries.sql_parts import (
    GRAIN_COLUMNS_SQL,
    SEEN_IN,
    SEEN_IN_COUNTS_SQL,
    enriched_sql,
)
from fieldatlas.sources.sinks import write_report
from fieldatlas.sources.tables import STORED_FIELDS
from fieldatlas.storage import new_scratch_path


def enrich_seen_in(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upgrade the stored inventory to schema version 1.1.0, write it, and read it back."""
    enriched_df = seen_in.enrich_seen_in(STORED_FIELDS.read(spark, data_dir))
    return write_report(enriched_df, new_scratch_path(spark, "inventory"))


ENRICH_SEEN_IN_SQL = enriched_sql("stored_fields")


def enrich_seen_in_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add each definition's seen-in counts and total usage to its rows, omitting the arrays."""
    usage_df = STORED_FIELDS.read(spark, data_dir).select(*layout.GRAIN, "times_used")
    return seen_in.with_seen_in_counts(usage_df)


ENRICH_SEEN_IN_COUNTS_SQL = f"""
SELECT * FROM (SELECT {GRAIN_COLUMNS_SQL}, times_used FROM stored_fields)
JOIN (SELECT field_name, {SEEN_IN_COUNTS_SQL} FROM stored_fields GROUP BY ALL) USING (field_name)"""


def seen_in_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per field definition with its models, explores and total usage."""
    return seen_in.seen_in_summary(STORED_FIELDS.read(spark, data_dir))


SEEN_IN_SUMMARY_SQL = f"SELECT field_name, {SEEN_IN} FROM stored_fields GROUP BY ALL"


def seen_in_by_key(
    spark: SparkSession, data_dir: str, key: str = "original_view"
) -> DataFrame:
    """Return the seen-in summary grouped by `key`, which defaults to the original view."""
    return seen_in.seen_in_summary(STORED_FIELDS.read(spark, data_dir), key)


SEEN_IN_BY_KEY_SQL = f"SELECT original_view, {SEEN_IN} FROM stored_fields GROUP BY ALL"


def seen_in_by_source_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the definitions, models and explores affected by a change to each source file."""
    return seen_in.compute_change_impact(
        STORED_FIELDS.read(spark, data_dir), "source_file_path"
    )


SEEN_IN_BY_SOURCE_FILE_SQL = f"""
SELECT source_file_path, count(DISTINCT field_name) AS n_definitions, {SEEN_IN}
FROM stored_fields WHERE source_file_path <> '' GROUP BY ALL"""


def approx_seen_in(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate seen-in counts with sketches, for catalogs too large for exact distinct counts."""
    return seen_in.approx_seen_in(STORED_FIELDS.read(spark, data_dir))


def model_visibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count definitions by the number of models they appear in, flagging two or more as shared."""
    return seen_in.compute_model_visibility(STORED_FIELDS.read(spark, data_dir))


MODEL_VISIBILITY_SQL = """
SELECT n_models, n_models > 1 AS is_shared, count(*) AS n_definitions,
    100 * count(*) / sum(count(*)) OVER () AS pct
FROM (SELECT count(DISTINCT model_name) AS n_models FROM stored_fields GROUP BY field_name)
GROUP BY n_models"""


def explore_visibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each model's definitions by the number of its explores they appear in."""
    return seen_in.compute_explore_visibility(STORED_FIELDS.read(spark, data_dir))


EXPLORE_VISIBILITY_SQL = """
SELECT model_name, n_explores, count(*) AS n_definitions
FROM (
    SELECT model_name, field_name, count(DISTINCT explore_name) AS n_explores
    FROM stored_fields GROUP BY ALL)
GROUP BY ALL"""


def field_name_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find field names with conflicting source files, types or SQL.

    The seen-in aggregation groups by name, so it treats these fields as one definition.
    """
    return seen_in.find_field_name_conflicts(STORED_FIELDS.read(spark, data_dir))


FIELD_NAME_CONFLICTS_SQL = """
SELECT field_name, list_sort(list_distinct(list(nullif(source_file_path, '')))) AS source_files,
    list_sort(list(DISTINCT field_type)) AS field_types, count(DISTINCT sql) AS n_sql_variants,
    count(DISTINCT (model_name, explore_name)) AS n_explores
FROM stored_fields GROUP BY field_name
HAVING len(source_files) > 1 OR len(field_types) > 1 OR n_sql_variants > 1"""


def dead_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find field definitions with no usage in any explore."""
    return seen_in.dead_fields(STORED_FIELDS.read(spark, data_dir))


DEAD_FIELDS_SQL = f"""
SELECT field_name, seen_in_model_count, seen_in_explore_count
FROM ({SEEN_IN_SUMMARY_SQL}) WHERE total_times_used = 0"""


def top_used_fields(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Return the `k` most used field definitions with their seen-in columns."""
    return seen_in.get_top_used_fields(STORED_FIELDS.read(spark, data_dir), k)


TOP_USED_FIELDS_SQL = f"""
SELECT row_number() OVER (ORDER BY total_times_used DESC, field_name) AS rank, *
FROM ({SEEN_IN_SUMMARY_SQL}) QUALIFY rank <= 20"""
