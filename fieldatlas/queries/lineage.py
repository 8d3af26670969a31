"""Lineage and dependency queries on the stored inventory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fieldatlas.operators import lineage
from fieldatlas.queries.defaults import PROJECT
from fieldatlas.sources.tables import STORED_FIELDS

_IMPORTED_CTE = """
imported AS (
    SELECT *, split_part(source_file_path, '/', 1) AS source_project FROM stored_fields
    WHERE contains(source_file_path, '/') AND source_project NOT IN ('', project_name))"""

_MENTIONS_CTE = r"""
mentions AS (
    SELECT DISTINCT model_name, explore_name, field_name,
        if(contains(mention, '.'), mention, view_name || '.' || mention) AS target
    FROM (
        SELECT *, unnest(regexp_extract_all(sql, '\$\{([^{}]+)\}', 1)) AS mention
        FROM stored_fields)
    WHERE mention <> 'TABLE')"""


def view_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each explore's views to their original view and source file, flagging join aliases."""
    return lineage.build_view_lineage(STORED_FIELDS.read(spark, data_dir))


VIEW_LINEAGE_SQL = """
SELECT model_name, explore_name, view_name, original_view, source_file_path,
    view_name NOT IN ('', original_view) AS is_alias, count(DISTINCT field_name) AS n_fields
FROM stored_fields GROUP BY ALL"""


def cross_project_imports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize imported fields and their usage by importing project and source project."""
    return lineage.summarize_cross_project_imports(STORED_FIELDS.read(spark, data_dir))


CROSS_PROJECT_IMPORTS_SQL = f"""
WITH {_IMPORTED_CTE}
SELECT project_name, source_project, count(DISTINCT source_file_path) AS n_files,
    count(DISTINCT field_name) AS n_definitions,
    count(DISTINCT (model_name, explore_name)) AS n_explores,
    sum(times_used)::BIGINT AS total_times_used
FROM imported GROUP BY ALL"""


def broken_field_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find SQL and suggestion references whose target field is missing from the inventory."""
    return lineage.find_broken_field_references(STORED_FIELDS.read(spark, data_dir))


BROKEN_FIELD_REFERENCES_SQL = f"""
WITH {_MENTIONS_CTE},
links AS (
    SELECT model_name, explore_name, field_name, 'sql' AS kind, explore_name AS target_explore,
        target AS target_field
    FROM mentions
    UNION
    SELECT model_name, explore_name, field_name, 'suggest',
        if(suggest_explore = '', explore_name, suggest_explore), suggest_dimension
    FROM stored_fields WHERE suggest_dimension <> '')
SELECT l.* FROM links l ANTI JOIN stored_fields s
    ON s.model_name = l.model_name AND s.explore_name = l.target_explore
        AND s.field_name = l.target_field"""


def field_dependency_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the direct and transitive dependencies of each derived field.

    A field in a dependency cycle is listed as depending on itself.
    """
    return lineage.compute_field_dependency_closure(STORED_FIELDS.read(spark, data_dir))


FIELD_DEPENDENCY_CLOSURE_SQL = f"""
WITH RECURSIVE {_MENTIONS_CTE},
edges AS (
    SELECT m.* FROM mentions m SEMI JOIN stored_fields s
        ON s.model_name = m.model_name AND s.explore_name = m.explore_name
            AND s.field_name = m.target),
chains AS (
    SELECT *, 1 AS depth,
        count(DISTINCT field_name) OVER (PARTITION BY model_name, explore_name) AS longest
    FROM edges
    UNION
    SELECT c.model_name, c.explore_name, c.field_name, e.target, depth + 1, longest
    FROM chains c JOIN edges e
        ON e.model_name = c.model_name AND e.explore_name = c.explore_name
            AND e.field_name = c.target
    WHERE depth < longest)
SELECT model_name, explore_name, field_name, target AS depends_on, min(depth) AS depth
FROM chains GROUP BY ALL"""


def removable_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each unused definition as removable unless a used field's SQL depends on it."""
    return lineage.find_removable_fields(STORED_FIELDS.read(spark, data_dir))


REMOVABLE_FIELDS_SQL = f"""
WITH RECURSIVE {_MENTIONS_CTE},
names AS (SELECT field_name, sum(times_used) = 0 AS is_dead FROM stored_fields GROUP BY ALL),
needed (field_name, distance) USING KEY (field_name) AS (
    SELECT field_name, 0 FROM names WHERE NOT is_dead
    UNION ALL
    SELECT DISTINCT target, distance + 1 FROM needed JOIN mentions USING (field_name)
    WHERE target NOT IN (SELECT field_name FROM recurring.needed))
SELECT field_name, distance IS NULL AS removable, distance
FROM names LEFT JOIN needed USING (field_name) WHERE is_dead"""


def model_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of models that share source files and must migrate together."""
    return lineage.find_model_families(STORED_FIELDS.read(spark, data_dir))


MODEL_FAMILIES_SQL = """
WITH RECURSIVE
files AS (
    SELECT DISTINCT model_name, source_file_path FROM stored_fields WHERE source_file_path <> ''),
links AS (
    SELECT DISTINCT a.model_name, b.model_name AS neighbour
    FROM files a JOIN files b USING (source_file_path)),
relatives AS (
    SELECT DISTINCT model_name, model_name AS kin FROM stored_fields
    UNION
    SELECT neighbour, kin FROM relatives JOIN links USING (model_name) WHERE kin < neighbour)
SELECT *, count(*) OVER (PARTITION BY family) AS family_size
FROM (SELECT model_name, min(kin) AS family FROM relatives GROUP BY ALL)"""


def project_change_impact(
    spark: SparkSession, data_dir: str, project: str = PROJECT
) -> DataFrame:
    """Find the downstream projects that import from `project`, directly or transitively."""
    return lineage.compute_project_change_impact(
        STORED_FIELDS.read(spark, data_dir), project
    )


PROJECT_CHANGE_IMPACT_SQL = f"""
WITH RECURSIVE {_IMPORTED_CTE},
reached (project_name, hops, via) USING KEY (project_name) AS (
    SELECT '{PROJECT}', 0, ''
    UNION ALL
    SELECT i.project_name, min(hops) + 1, min(source_project)
    FROM reached r JOIN imported i ON i.source_project = r.project_name
    WHERE i.project_name NOT IN (SELECT project_name FROM recurring.reached)
    GROUP BY i.project_name)
SELECT * FROM reached WHERE hops > 0"""
