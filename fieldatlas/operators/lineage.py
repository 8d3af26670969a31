"""Field lineage: definition sources, dependencies and change impact analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldatlas.functions.names import (
    qualify_field_name,
    source_project,
    extract_sql_placeholders,
)
from fieldatlas.layout import EXPLORE_KEY
from fieldatlas.operators.graph import components, bfs_distances, shortest_paths
from fieldatlas.operators.joins import lookup
from fieldatlas.storage import materialize


def build_view_lineage(inventory: DataFrame) -> DataFrame:
    """Map each view in an explore to the original view and source file that define it."""
    view = F.col("view_name")
    return inventory.groupBy(
        *EXPLORE_KEY, "view_name", "original_view", "source_file_path"
    ).agg(
        ((view != "") & (view != F.col("original_view"))).alias("is_alias"),
        F.count_distinct("field_name").alias("n_fields"),
    )


def get_imported_fields(inventory: DataFrame) -> DataFrame:
    """Return the rows whose field is defined in another project, added as `source_project`."""
    with_source = inventory.withColumn("source_project", source_project())
    return with_source.filter(F.col("source_project") != F.col("project_name"))


def summarize_cross_project_imports(inventory: DataFrame) -> DataFrame:
    """Aggregate import counts and usage for each pair of importing project and source project."""
    return (
        get_imported_fields(inventory)
        .groupBy("project_name", "source_project")
        .agg(
            F.count_distinct("source_file_path").alias("n_files"),
            F.count_distinct("field_name").alias("n_definitions"),
            F.count_distinct(*EXPLORE_KEY).alias("n_explores"),
            F.sum("times_used").alias("total_times_used"),
        )
    )


def extract_sql_references(inventory: DataFrame) -> DataFrame:
    """Return one row per field and `target_field` referenced in its SQL, even if unresolved."""
    placeholders = inventory.withColumn(
        "mention", F.explode(extract_sql_placeholders())
    )
    return placeholders.select(
        *EXPLORE_KEY,
        "field_name",
        qualify_field_name(F.col("mention")).alias("target_field"),
    )


def find_broken_field_references(inventory: DataFrame) -> DataFrame:
    """Return SQL and suggestion references that do not resolve to a field in the same model."""
    sql_references = extract_sql_references(inventory).withColumns(
        {"kind": F.lit("sql"), "target_explore": F.col("explore_name")}
    )
    suggest_explore = F.coalesce(F.nullif("suggest_explore", F.lit("")), "explore_name")
    suggestions = inventory.filter(F.col("suggest_dimension") != "").select(
        *EXPLORE_KEY,
        "field_name",
        F.lit("suggest").alias("kind"),
        suggest_explore.alias("target_explore"),
        F.col("suggest_dimension").alias("target_field"),
    )
    join_keys = ["model_name", "target_explore", "target_field"]
    existing_fields = (
        inventory.select(*EXPLORE_KEY, "field_name").toDF(*join_keys).distinct()
    )
    references = suggestions.unionByName(sql_references).distinct()
    return lookup(references, existing_fields, join_keys, "left_anti")


def compute_field_dependency_closure(inventory: DataFrame) -> DataFrame:
    """Return each field's transitive SQL dependencies within its explore, with their depth."""
    existing_fields = inventory.select(
        *EXPLORE_KEY, F.col("field_name").alias("target")
    ).distinct()
    references = extract_sql_references(inventory).toDF(
        *EXPLORE_KEY, "source", "target"
    )
    edges = lookup(references, existing_fields, [*EXPLORE_KEY, "target"], "left_semi")
    return shortest_paths(edges, within=EXPLORE_KEY).toDF(
        *EXPLORE_KEY, "field_name", "depends_on", "depth"
    )


def find_removable_fields(inventory: DataFrame) -> DataFrame:
    """Return each unused definition with its `distance` from the nearest used dependent.

    A definition is `removable` if no used field depends on it, directly or transitively.
    """
    usage = inventory.groupBy("field_name").agg(F.sum("times_used").alias("usage"))
    unused = materialize(
        usage.filter(F.col("usage") == 0).select("field_name"), "dead-fields"
    )
    references = extract_sql_references(inventory).withColumnRenamed(
        "target_field", "target"
    )
    refs_to_unused = references.join(unused.toDF("target"), "target", "left_semi")

    # Collapse all used fields into one start node, "". It is never a target, as targets contain a
    # dot, so an unused field with an empty name is unreachable and its edges can be dropped.
    dependencies = refs_to_unused.join(
        unused.withColumn("source", F.col("field_name")), "field_name", "left"
    )
    edges = dependencies.filter(~F.col("source").eqNullSafe("")).fillna({"source": ""})
    edges = materialize(edges.select("source", "target").distinct(), "needs")
    reachable = bfs_distances("", edges).toDF("field_name", "distance")
    return unused.join(reachable, "field_name", "left").select(
        "field_name", F.isnull("distance").alias("removable"), "distance"
    )


def find_model_families(inventory: DataFrame) -> DataFrame:
    """Group the models that share source files, directly or transitively.

    Each model of a file is linked only to that file's first model by name, to avoid pairwise edges.
    """
    rows_with_file = inventory.filter(F.col("source_file_path") != "")
    file_models = rows_with_file.select(
        "source_file_path", F.col("model_name").alias("source")
    ).distinct()
    first_models = file_models.groupBy("source_file_path").agg(
        F.min("source").alias("target")
    )
    roots = components(lookup(file_models, first_models, ["source_file_path"])).toDF(
        "model_name", "root"
    )
    models = inventory.select("model_name").distinct().join(roots, "model_name", "left")
    families = models.select(
        "model_name", F.coalesce("root", "model_name").alias("family")
    )
    non_root_counts = roots.groupBy(F.col("root").alias("family")).count()
    return lookup(families, non_root_counts, ["family"], "left").select(
        "model_name", "family", (F.coalesce("count", F.lit(0)) + 1).alias("family_size")
    )


def compute_project_change_impact(
    inventory: DataFrame, changed_project: str
) -> DataFrame:
    """Return the projects that import `changed_project`, directly or transitively.

    `hops` is the length of the shortest import chain, and `via` is the project imported directly
    on that chain.
    """
    imports = (
        get_imported_fields(inventory)
        .select("source_project", "project_name")
        .distinct()
    )
    edges = materialize(imports.toDF("source", "target"), "imports")
    reachable = bfs_distances(changed_project, edges).toDF("source", "distance")
    hops = F.when(F.col("source") == changed_project, 1).otherwise(
        F.col("distance") + 1
    )
    return (
        edges.join(reachable, "source", "left")
        .filter(hops.isNotNull() & (F.col("target") != changed_project))
        .groupBy(F.col("target").alias("project_name"))
        .agg(
            F.min(F.struct(hops.alias("hops"), F.col("source").alias("via"))).alias(
                "nearest"
            )
        )
        .select("project_name", "nearest.*")
    )
