"""Seen-in metrics: the models and explores that expose each field definition, and its total usage.

A *definition* is the set of rows that share a `field_name`, including across projects.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldatlas.functions.aggregates import (
    coalesce_to_zero,
    percentage,
    collect_sorted_set,
)
from fieldatlas.functions.json_values import rendered, get_json_rendered_columns
from fieldatlas.functions.names import qualified_explore_name
from fieldatlas.functions.sketches import approx_distinct
from fieldatlas.layout import (
    INVENTORY_COLUMNS,
    EXPLORE_KEY,
    SCHEMA_VERSION,
    SEEN_IN_COLUMNS,
    SEEN_IN_ARRAY_COLUMNS,
    ColumnOrigin,
    get_specs_by_origin,
)
from fieldatlas.operators.joins import (
    ROWS_PER_SALT,
    lookup,
    salted_join,
    semi_join,
    anti_join,
)
from fieldatlas.operators.ranking import top
from fieldatlas.storage import materialize_with_metrics

# Compressed text files are not splittable, so spread rows with large arrays evenly across files.
_TEXT_ROWS_PER_SALT = 40


def seen_in_summary(
    inventory: DataFrame, key: str = "field_name", **extra: Column
) -> DataFrame:
    """Return one row per `key` with any `extra` aggregates followed by the five seen-in columns.

    Only distinct names are shuffled and buffered, so the cost per key is bounded by the size of
    its output row.
    """
    aggregated = inventory.groupBy(key).agg(
        *(aggregate.alias(name) for name, aggregate in extra.items()),
        _total_usage(),
        collect_sorted_set("model_name").alias("seen_models"),
        collect_sorted_set(qualified_explore_name()).alias("seen_explores"),
    )
    count_columns = {
        "seen_in_model_count": F.array_size("seen_models").cast("long"),
        "seen_in_explore_count": F.array_size("seen_explores").cast("long"),
    }
    return aggregated.withColumns(count_columns).select(key, *extra, *SEEN_IN_COLUMNS)


def seen_in_counts(
    inventory: DataFrame, key: str = "field_name", **extra: Column
) -> DataFrame:
    """Compute exact model counts, explore counts and total usage per `key`, without building arrays."""
    return inventory.groupBy(key).agg(
        *(aggregate.alias(name) for name, aggregate in extra.items()),
        F.count_distinct("model_name").alias("seen_in_model_count"),
        F.count_distinct(qualified_explore_name()).alias("seen_in_explore_count"),
        _total_usage(),
    )


def approx_seen_in(inventory: DataFrame, key: str = "field_name") -> DataFrame:
    """Compute approximate model and explore counts and exact total usage per `key`.

    Requires a single shuffle of bounded-size sketches.
    """
    return inventory.groupBy(key).agg(
        approx_distinct("model_name").alias("approx_model_count"),
        approx_distinct(qualified_explore_name()).alias("approx_explore_count"),
        _total_usage(),
    )


def compute_change_impact(
    inventory: DataFrame, key: str = "source_file_path"
) -> DataFrame:
    """Summarize the definitions, models and explores affected by a change to each non-empty `key`."""
    rows_with_key = inventory.filter(F.col(key).cast("string") != "")
    return seen_in_summary(
        rows_with_key, key, n_definitions=F.count_distinct("field_name")
    )


def enrich_seen_in(
    records: DataFrame, key: str = "field_name", lists: bool = True
) -> DataFrame:
    """Upgrade records to schema version 1.1.0, adding or overwriting their seen-in columns.

    A field name that appears in n explores adds an n-element array to n rows. If that is too
    expensive, `lists=False` populates only the numeric columns and leaves both arrays empty.
    `records` is read twice.
    """
    return enrich_and_count(records, key, lists)[0]


def enrich_and_count(
    records: DataFrame,
    key: str = "field_name",
    lists: bool = True,
    may_render: bool = False,
) -> tuple[DataFrame, int]:
    """Return the result of `enrich_seen_in` and the number of distinct keys.

    The summary is materialized once and also used to detect hot keys and count distinct keys.

    With `may_render`, both array columns are serialized with `rendered` if any key is hot. For
    text output, each array is then converted to JSON once per key rather than once per row.
    """
    base_records = records.drop(*SEEN_IN_COLUMNS)
    summarize = seen_in_summary if lists else seen_in_counts
    summary, metrics = materialize_with_metrics(
        summarize(base_records, key, count=F.count("*")),
        "seen-in",
        n_keys=F.count("*"),
        most_rows=coalesce_to_zero(F.max("count")),
    )
    has_large_arrays = lists and metrics["most_rows"] > ROWS_PER_SALT
    if has_large_arrays and may_render:
        scalar_columns = [
            column for column in summary.columns if column not in SEEN_IN_ARRAY_COLUMNS
        ]
        summary = summary.select(*scalar_columns, *map(rendered, SEEN_IN_ARRAY_COLUMNS))
    return (
        join_seen_in_summary(records, summary, has_large_arrays, key),
        metrics["n_keys"],
    )


def join_seen_in_summary(
    records: DataFrame,
    summary: DataFrame,
    has_large_arrays: bool,
    key: str = "field_name",
) -> DataFrame:
    """Upgrade records to schema version 1.1.0 by joining their materialized summary.

    `summary` must include each key's row `count`. With `has_large_arrays`, hot keys are salted to
    spread their rows across multiple tasks.
    """
    base_records = records.drop(*SEEN_IN_COLUMNS)
    if has_large_arrays and get_json_rendered_columns(summary):
        enriched = _join_with_hot_key_isolation(base_records, summary, key)
    elif has_large_arrays:
        enriched = salted_join(base_records, summary.drop("count"), key, counts=summary)
    else:
        enriched = lookup(base_records, summary.drop("count").hint("merge"), [key])
    upgraded = add_missing_seen_in_columns(enriched).withColumn(
        "schema_version", F.lit(SCHEMA_VERSION)
    )
    extra_columns = [
        column for column in records.columns if column not in INVENTORY_COLUMNS
    ]
    return upgraded.select(*INVENTORY_COLUMNS, *extra_columns)


def with_seen_in_counts(df: DataFrame, key: str = "field_name") -> DataFrame:
    """Add the three numeric seen-in columns to each row."""
    return lookup(df.drop(*SEEN_IN_COLUMNS), seen_in_counts(df, key), [key])


def add_missing_seen_in_columns(records: DataFrame) -> DataFrame:
    """Add any missing seen-in columns, defaulting to zeros and empty arrays."""
    existing_columns = set(records.columns)
    missing_specs = [
        spec
        for spec in get_specs_by_origin(ColumnOrigin.SEEN_IN)
        if spec.column not in existing_columns
    ]
    return records.withColumns(
        {spec.column: spec.default_value() for spec in missing_specs}
    )


def compute_model_visibility(inventory: DataFrame) -> DataFrame:
    """Return a histogram of definitions by number of models, with each bucket's percentage."""
    histogram = (
        inventory.groupBy("field_name")
        .agg(F.count_distinct("model_name").alias("n_models"))
        .groupBy("n_models")
        .agg(F.count("*").alias("n_definitions"))
    )
    total_definitions = histogram.agg(F.sum("n_definitions")).scalar()
    return histogram.select(
        "n_models",
        (F.col("n_models") > 1).alias("is_shared"),
        "n_definitions",
        percentage("n_definitions", total_definitions).alias("pct"),
    )


def compute_explore_visibility(inventory: DataFrame) -> DataFrame:
    """Return a per-model histogram of definitions by the number of explores they appear in."""
    return (
        inventory.groupBy("model_name", "field_name")
        .agg(F.count_distinct("explore_name").alias("n_explores"))
        .groupBy("model_name", "n_explores")
        .agg(F.count("*").alias("n_definitions"))
    )


def dead_fields(inventory: DataFrame) -> DataFrame:
    """Return the definitions that are unused in every explore, with their model and explore counts."""
    unused_fields = (
        inventory.groupBy("field_name")
        .agg(_total_usage())
        .filter(F.col("total_times_used") == 0)
    )
    unused_records = lookup(inventory, unused_fields, ["field_name"], "left_semi")
    return seen_in_counts(unused_records).drop("total_times_used")


def get_top_used_fields(inventory: DataFrame, k: int = 20) -> DataFrame:
    """Return the top `k` definitions by usage with their seen-in columns.

    Arrays are built only for those definitions.
    """
    sort_order = [F.desc("total_times_used"), "field_name"]
    top_fields = (
        inventory.groupBy("field_name")
        .agg(_total_usage())
        .orderBy(*sort_order)
        .limit(k)
    )
    top_records = inventory.join(F.broadcast(top_fields), "field_name", "left_semi")
    return top(seen_in_summary(top_records), k, sort_order)


def find_field_name_conflicts(inventory: DataFrame) -> DataFrame:
    """Find field names with multiple source files, types or SQL expressions.

    Seen-in metrics for these names combine different fields into one definition.
    """
    variants = inventory.groupBy("field_name").agg(
        collect_sorted_set(F.nullif("source_file_path", F.lit(""))).alias(
            "source_files"
        ),
        collect_sorted_set("field_type").alias("field_types"),
        F.count_distinct(F.md5("sql")).alias("n_sql_variants"),
        F.count_distinct(*EXPLORE_KEY).alias("n_explores"),
    )
    max_variants = F.greatest(
        F.array_size("source_files"), F.array_size("field_types"), "n_sql_variants"
    )
    return variants.filter(max_variants > 1)


def _join_with_hot_key_isolation(
    df: DataFrame, summary: DataFrame, key: str
) -> DataFrame:
    """Join hot keys in separate tasks so that their large rows are written to separate files."""
    is_hot_key = F.col("count") > ROWS_PER_SALT
    hot_summary = summary.filter(is_hot_key)
    cold_summary = summary.filter(~is_hot_key).hint("merge")
    hot_keys = hot_summary.select(key)
    hot_joined = salted_join(
        semi_join(df, hot_keys),
        hot_summary.drop("count"),
        key,
        rows_per_salt=_TEXT_ROWS_PER_SALT,
        counts=hot_summary,
    )
    return hot_joined.unionByName(
        lookup(anti_join(df, hot_keys), cold_summary.drop("count"), [key])
    )


def _total_usage() -> Column:
    return F.sum("times_used").alias("total_times_used")
