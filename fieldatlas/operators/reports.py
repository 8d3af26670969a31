"""Reports on the size, structure and usage of an inventory."""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldatlas.functions.aggregates import total
from fieldatlas.functions.names import is_turtle
from fieldatlas.layout import EXPLORE_KEY
from fieldatlas.operators.joins import lookup
from fieldatlas.operators.ranking import add_rank_and_group_size, top, top_k_per_group

_ROLLUP_LEVELS = {
    "explore": ("project_name", *EXPLORE_KEY),
    "model": ("project_name", "model_name"),
    "project": ("project_name",),
    "server": (),
}

# Maximum field counts (inclusive) for the small and medium size bands.
_SMALL_EXPLORE_THRESHOLD = 20
_MEDIUM_EXPLORE_THRESHOLD = 200


def flag_turtle_measures(inventory: DataFrame, drop: bool = False) -> DataFrame:
    """Add an `is_turtle` flag for visualization-only measures; with `drop`, filter them out."""
    flagged = inventory.withColumn("is_turtle", is_turtle())
    return flagged.filter(~F.col("is_turtle")) if drop else flagged


def count_by_category(inventory: DataFrame) -> DataFrame:
    """Count rows per category and append a total row, even if the inventory is empty."""
    counts = inventory.groupBy("category").agg(
        F.lit(False).alias("is_total"), F.count("*").alias("n")
    )
    grand_total = counts.agg(F.lit(True).alias("is_total"), total("n").alias("n"))
    return counts.unionByName(grand_total, allowMissingColumns=True)


def build_inventory_rollup(inventory: DataFrame) -> DataFrame:
    """Roll up size, usage and documentation metrics by explore, model, project and server.

    Each level re-aggregates the previous level's per-field metrics, so the input is shuffled once.
    """
    metrics = {
        "n_rows": F.count("*"),
        "n_hidden": F.count_if("hidden"),
        "n_unused": F.count_if(F.col("times_used") == 0),
        "n_undocumented": F.count_if(F.trim("description") == ""),
        "total_times_used": F.sum("times_used"),
    }
    sums = [F.sum(name).alias(name) for name in metrics]
    per_field = inventory
    aggregates = [metric.alias(name) for name, metric in metrics.items()]
    rollups = []
    for level, keys in _ROLLUP_LEVELS.items():
        per_field = per_field.groupBy(*keys, "field_name").agg(*aggregates)
        aggregates = sums
        grouped = per_field.groupBy(F.lit(level).alias("level"), *keys)
        rollups.append(grouped.agg(*sums, F.count("field_name").alias("n_definitions")))
    return functools.reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), rollups
    )


def collect_dimension_groups(inventory: DataFrame) -> DataFrame:
    """Return each explore's dimension groups with their sorted members, keeping duplicates.

    Duplicates are shuffled as counts and only expanded after the final aggregation.
    """
    group_keys = (*EXPLORE_KEY, "dimension_group")
    member_counts = F.sort_array(F.collect_list(F.struct("field_name", "count")))
    expanded_members = F.transform(
        member_counts,
        lambda member: F.array_repeat(
            member["field_name"], member["count"].cast("int")
        ),
    )
    return (
        inventory.filter(F.col("dimension_group").isNotNull())
        .groupBy(*group_keys, "field_name")
        .count()
        .groupBy(*group_keys)
        .agg(F.sum("count").alias("n"), F.flatten(expanded_members).alias("members"))
    )


def count_fields_per_explore(inventory: DataFrame) -> DataFrame:
    return inventory.groupBy(*EXPLORE_KEY).agg(F.count("*").alias("n_fields"))


def get_top_explores(inventory: DataFrame, k: int = 20) -> DataFrame:
    """Return the top `k` explores by row count."""
    return top(
        count_fields_per_explore(inventory), k, [F.desc("n_fields"), *EXPLORE_KEY]
    )


def get_top_fields_per_model(inventory: DataFrame, k: int = 5) -> DataFrame:
    """Return each model's top `k` field definitions by usage, excluding unused ones."""
    used_fields = (
        inventory.groupBy("model_name", "field_name")
        .agg(
            F.sum("times_used").alias("total_times_used"),
            F.count_distinct("explore_name").alias("n_explores"),
        )
        .filter(F.col("total_times_used") > 0)
    )
    ranked = top_k_per_group(
        used_fields, k, ["model_name"], [F.desc("total_times_used"), "field_name"]
    )
    return ranked.select(
        "model_name",
        F.col("rank").cast("long"),
        "field_name",
        "total_times_used",
        "n_explores",
    )


def find_unused_views(inventory: DataFrame) -> DataFrame:
    """Find views that an explore exposes but whose fields are all unused in that explore."""
    is_unused = F.sum("times_used") == 0
    views = (
        inventory.filter(F.col("view_name") != "")
        .groupBy(*EXPLORE_KEY, "view_name")
        .agg(
            F.count_distinct("field_name").alias("n_fields"),
            F.bool_or(F.col("view_name") == F.col("explore_view_name")).alias(
                "is_base_view"
            ),
            is_unused.alias("unused"),
        )
    )
    explores = inventory.groupBy(*EXPLORE_KEY).agg(is_unused.alias("explore_is_dead"))
    return lookup(views.filter("unused").drop("unused"), explores, EXPLORE_KEY)


def find_sql_permission_gaps(inventory: DataFrame) -> DataFrame:
    """Count dimensions without SQL per model. If all of them lack SQL, flag a missing permission."""
    return (
        inventory.filter(F.col("category") == "dimension")
        .groupBy("model_name")
        .agg(
            F.count("*").alias("n_dimensions"),
            F.count_if(F.isnull("sql")).alias("n_without_sql"),
        )
        .withColumn("lacks_permission", F.col("n_dimensions") == F.col("n_without_sql"))
    )


def find_primary_key_gaps(inventory: DataFrame) -> DataFrame:
    """Find views that have measures but not exactly one primary key.

    Join fan-out can inflate the measures of these views.
    """

    def count_distinct_fields(condition: Column) -> Column:
        return F.count_distinct(F.when(condition, F.col("field_name")))

    is_primary_key = F.col("primary_key")
    is_measure = F.col("category") == "measure"
    return (
        inventory.filter((F.col("view_name") != "") & (is_primary_key | is_measure))
        .groupBy(*EXPLORE_KEY, "view_name")
        .agg(
            count_distinct_fields(is_primary_key).alias("n_primary_keys"),
            count_distinct_fields(is_measure).alias("n_measures"),
        )
        .filter((F.col("n_primary_keys") != 1) & (F.col("n_measures") > 0))
    )


def compute_usage_quantiles(inventory: DataFrame, sketch_size: int = 8192) -> DataFrame:
    """Compute `times_used` quantiles per category and type using a KLL sketch of 64-bit integers.

    Each quantile is an observed value from its group. Results are exact for groups of up to
    `sketch_size` rows. For larger groups, the rank error is about 3 / `sketch_size`, and results
    may vary by that much between runs.
    """
    sketches = inventory.groupBy("category", "field_type").agg(
        F.count("*").alias("n_rows"),
        F.kll_sketch_agg_bigint("times_used", sketch_size).alias("sketch"),
        F.max("times_used").alias("max_times_used"),
    )
    nonempty_sketch = F.when(F.isnotnull("max_times_used"), F.col("sketch"))
    quantiles = [
        F.kll_sketch_get_quantile_bigint(nonempty_sketch, F.lit(probability)).alias(
            name
        )
        for name, probability in {"p50": 0.5, "p90": 0.9, "p99": 0.99}.items()
    ]
    return sketches.select(
        "category", "field_type", "n_rows", *quantiles, "max_times_used"
    )


def sample_explores_for_verification(
    inventory: DataFrame, sampling_interval: int = 20, seed: int = 0
) -> DataFrame:
    """Return a sample of explores stratified by size band.

    Exactly one in `sampling_interval` explores, rounded up, is selected from each band. Selection
    uses a seeded hash of the explore key, so it does not depend on the input order.
    """
    n_fields = F.col("n_fields")
    size_band = F.when(n_fields <= _SMALL_EXPLORE_THRESHOLD, "small").when(
        n_fields <= _MEDIUM_EXPLORE_THRESHOLD, "medium"
    )
    explores = count_fields_per_explore(inventory).withColumn(
        "size_band", size_band.otherwise("large")
    )
    ranked = add_rank_and_group_size(
        explores,
        [F.xxhash64(F.lit(seed), *EXPLORE_KEY), *EXPLORE_KEY],
        within=["size_band"],
    )
    return ranked.filter(
        (F.col("rank") - 1) * sampling_interval < F.col("group_size")
    ).select(*explores.columns, F.col("group_size").alias("band_size"))
