"""Audits of the inventory from a legacy tool that merged on project and explore, but not model.

That merge duplicates the rows of every explore listed by several models and leaves other rows with
a null model. These reports measure the impact from counts, without running the merge.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldatlas.functions.aggregates import percentage, collect_sorted_set, total
from fieldatlas.layout import GRAIN, EXPLORE_KEY
from fieldatlas.operators.joins import lookup, union_with_side_flags
from fieldatlas.operators.listing import enumerate_pairs
from fieldatlas.operators.usage import explode_field_uses, filter_events_with_explore

_MERGE_KEY = ["project_name", "explore_name"]


def compute_merge_fanout(inventory: DataFrame, listing: DataFrame) -> DataFrame:
    """Return (project, explore) keys listed by several models and the rows a merge would add."""
    shared_keys = (
        enumerate_pairs(listing)
        .groupBy(*_MERGE_KEY)
        .agg(F.count_distinct("model_name").alias("n_models"))
        .filter(F.col("n_models") > 1)
    )
    row_counts = inventory.groupBy(*_MERGE_KEY).agg(F.count("*").alias("n_rows"))
    n_merged_rows = F.col("n_rows") * F.col("n_models")
    return shared_keys.join(row_counts, _MERGE_KEY).withColumns(
        {"merged_rows": n_merged_rows, "surplus_rows": n_merged_rows - F.col("n_rows")}
    )


def audit_attribution(legacy: DataFrame, inventory: DataFrame) -> DataFrame:
    """Summarize duplicates, null models and the actual usage of keys shown as unused in one row."""
    columns = (*GRAIN, "times_used")
    key_stats = (
        union_with_side_flags(
            legacy=legacy.select(*columns), stored=inventory.select(*columns)
        )
        .groupBy(*GRAIN)
        .agg(
            F.count_if("legacy").alias("copies"),
            F.bool_or(F.col("legacy") & _has_usage()).alias("shows_usage"),
            total(F.when(F.col("stored"), F.col("times_used"))).alias("real_usage"),
        )
        .filter(F.col("copies") > 0)
    )
    has_null_model = F.isnull("model_name")
    has_unreported_usage = ~F.col("shows_usage") & (F.col("real_usage") > 0)
    n_rows = total("copies")
    n_surplus = total(F.when(~has_null_model, F.col("copies") - 1))
    n_null_model = total(F.when(has_null_model, F.col("copies")))
    duplicate_pct = percentage(n_surplus, n_rows)
    null_model_pct = percentage(n_null_model, n_rows)
    return key_stats.agg(
        n_rows.alias("n_rows"),
        n_surplus.alias("n_surplus"),
        n_null_model.alias("n_null_model"),
        duplicate_pct.alias("duplicate_pct"),
        null_model_pct.alias("null_model_pct"),
        (duplicate_pct + null_model_pct).alias("bad_pct"),
        F.count_if(has_unreported_usage).alias("n_ghost_keys"),
        total(F.when(has_unreported_usage, F.col("real_usage"))).alias("ghost_usage"),
    )


def diff_explores(legacy: DataFrame, inventory: DataFrame) -> DataFrame:
    """Compare the row counts and field names of the two inventories for each explore."""
    attributed = legacy.filter(F.col("model_name").isNotNull())
    in_legacy = F.col("legacy") > 0
    in_stored = F.col("stored") > 0
    names_match = F.col("n_only_legacy") + F.col("n_only_stored") == 0
    return (
        union_with_side_flags(
            legacy=attributed.select(*GRAIN), stored=inventory.select(*GRAIN)
        )
        .groupBy(*GRAIN)
        .agg(F.count_if("legacy").alias("legacy"), F.count_if("stored").alias("stored"))
        .groupBy("project_name", *EXPLORE_KEY)
        .agg(
            F.sum("legacy").alias("n_legacy_rows"),
            F.sum("stored").alias("n_stored_rows"),
            F.count_if(in_legacy & in_stored).alias("n_both"),
            F.count_if(~in_stored).alias("n_only_legacy"),
            F.count_if(~in_legacy).alias("n_only_stored"),
        )
        .withColumn(
            "agrees", names_match & (F.col("n_legacy_rows") == F.col("n_stored_rows"))
        )
    )


def infer_missing_models(legacy: DataFrame, inventory: DataFrame) -> DataFrame:
    """Find candidate models for legacy rows with a null model by matching inventory fields."""
    join_keys = [*_MERGE_KEY, "field_name"]
    null_model_fields = (
        legacy.filter(F.isnull("model_name"))
        .groupBy(*join_keys)
        .agg(F.count("*").alias("n_rows"))
    )
    candidate_models = (
        lookup(inventory.select(*GRAIN), null_model_fields, join_keys, "left_semi")
        .groupBy(*join_keys)
        .agg(collect_sorted_set("model_name").alias("candidates"))
    )
    n_candidates = F.array_size("candidates")
    outcome = F.when(n_candidates == 1, "resolved").when(n_candidates > 1, "ambiguous")
    return null_model_fields.join(candidate_models, join_keys, "left").select(
        *join_keys,
        "n_rows",
        outcome.otherwise("unknown").alias("outcome"),
        F.when(n_candidates == 1, F.get("candidates", 0)).alias("model_name"),
        F.coalesce("candidates", F.array()).alias("candidates"),
    )


def ghost_usage(legacy: DataFrame, events: DataFrame) -> DataFrame:
    """Return fields with usage in the query log but not in the legacy inventory, with the cause."""
    join_keys = [*EXPLORE_KEY, "field_name"]
    query_counts = (
        explode_field_uses(filter_events_with_explore(events), *EXPLORE_KEY)
        .groupBy(*join_keys)
        .count()
    )
    legacy_usage = legacy.groupBy(*join_keys).agg(
        F.bool_or(_has_usage()).alias("shows_usage")
    )
    null_model_fields = (
        legacy.filter(F.isnull("model_name"))
        .select("explore_name", "field_name", F.lit("null_model").alias("orphaned"))
        .distinct()
    )
    joined = lookup(
        query_counts.join(legacy_usage, join_keys, "left"),
        null_model_fields,
        ["explore_name", "field_name"],
        "left",
    )
    cause = F.when(F.isnull("shows_usage"), F.col("orphaned")).when(
        ~F.col("shows_usage"), "zero_usage"
    )
    return joined.select(
        *join_keys, cause.alias("cause"), F.col("count").alias("n_queries")
    ).filter(F.col("cause").isNotNull())


def _has_usage() -> Column:
    return F.coalesce("times_used", F.lit(0)) != 0
