"""Compute field usage and lineage from the server's query log and the inventory.

Each query is counted once, even if its row was delivered more than once. A query *uses* each
distinct non-null name in its `field_names` once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldatlas.functions.aggregates import coalesce_to_zero
from fieldatlas.functions.sketches import approx_distinct
from fieldatlas.layout import FIELD_KEY, EXPLORE_KEY


def used_field_names() -> Column:
    return F.array_except("field_names", F.array(F.lit(None).cast("string")))


def last_used_date() -> Column:
    return F.max("ran_at").cast("date").alias("last_used_on")


def filter_events_with_explore(events: DataFrame) -> DataFrame:
    """Return the events that have both a model name and an explore name."""
    return events.filter(
        F.col("model_name").isNotNull() & F.col("explore_name").isNotNull()
    )


def deduplicate_queries(events: DataFrame, *columns: str) -> DataFrame:
    """Return one row per query, with its `field_names` and `columns`.

    Rows with the same `query_id` are assumed to be exact duplicates.
    """
    return events.select("query_id", "field_names", *columns).distinct()


def explode_field_uses(events: DataFrame, *columns: str) -> DataFrame:
    """Return one row per query and used `field_name`, along with `columns`."""
    return deduplicate_queries(events, *columns).select(
        "query_id", *columns, F.explode(used_field_names()).alias("field_name")
    )


def baskets(events: DataFrame, *columns: str) -> DataFrame:
    """Group queries into baskets by `columns` and their sorted field names (`names`).

    Each row has a `basket` ID, the query count as `weight`, and the latest `ran_at`.
    """
    return (
        deduplicate_queries(events, *columns, "ran_at")
        .groupBy(*columns, F.sort_array(used_field_names()).alias("names"))
        .agg(
            F.min("query_id").alias("basket"),
            F.count("*").alias("weight"),
            F.max("ran_at").alias("ran_at"),
        )
    )


def compute_field_usage(inventory: DataFrame, events: DataFrame) -> DataFrame:
    """Return stored usage, query and user counts, and last use for each stored or queried field."""
    stored_usage = inventory.groupBy(*FIELD_KEY).agg(
        F.sum("times_used").alias("stored_times_used")
    )
    logged_usage = (
        explode_field_uses(
            filter_events_with_explore(events), *EXPLORE_KEY, "user_id", "ran_at"
        )
        .groupBy(*FIELD_KEY)
        .agg(
            F.count("*").alias("n_queries"),
            F.count_distinct("user_id").alias("n_users"),
            last_used_date(),
        )
    )
    return stored_usage.join(logged_usage, list(FIELD_KEY), "full").select(
        *FIELD_KEY,
        F.col("stored_times_used").isNotNull().alias("in_inventory"),
        "stored_times_used",
        coalesce_to_zero("n_queries").alias("n_queries"),
        coalesce_to_zero("n_users").alias("n_users"),
        "last_used_on",
    )


def build_dashboard_lineage(inventory: DataFrame, events: DataFrame) -> DataFrame:
    """Map each dashboard to the source files that define the fields it queries.

    Dashboards repeat the same few queries, so these are aggregated into baskets before the join.
    """
    dashboard_events = events.filter(F.col("dashboard_id").isNotNull())
    source_files = inventory.filter(F.col("source_file_path") != "").select(
        *FIELD_KEY, "source_file_path"
    )
    key = ["dashboard_id", "source_file_path"]
    basket_grouping = [*key, "basket", "weight"]
    field_grouping = [*key, "field_name"]
    return (
        baskets(dashboard_events, "dashboard_id", *EXPLORE_KEY)
        .withColumn("field_name", F.explode("names"))
        .join(source_files.distinct(), list(FIELD_KEY))
        .groupingSets([basket_grouping, field_grouping], *basket_grouping, "field_name")
        .agg(F.max("ran_at").alias("ran_at"))
        .groupBy(*key)
        .agg(
            F.count("field_name").alias("n_fields"),
            F.sum("weight").alias("n_queries"),
            last_used_date(),
        )
    )


def find_frequent_fields(events: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Return the field names used by at least `min_share` of all queries, with their `n_queries`.

    Deduplication is the only large shuffle, and a sketch would not avoid it. The counts are then
    partially aggregated within each task, so exact counts cost no more than approximate ones.
    """
    # Add a null name to every query, so that the null group holds the total query count.
    field_names = F.array_union(
        F.coalesce("field_names", F.array()), F.array(F.lit(None))
    )
    counts = (
        deduplicate_queries(events)
        .select(F.explode(field_names).alias("field_name"))
        .groupBy("field_name")
        .agg(F.count("*").alias("n_queries"))
    )
    share = F.col("n_queries") / counts.agg(F.max("n_queries")).scalar()
    return counts.filter(F.when(F.col("field_name").isNotNull(), share) >= min_share)


def approx_users_per_field(events: DataFrame) -> DataFrame:
    """Estimate the number of distinct users per field name.

    Duplicates do not affect the sketch, so the events need no deduplication.
    """
    return (
        events.filter(F.col("user_id").isNotNull())
        .select("user_id", "ran_at", F.explode("field_names").alias("field_name"))
        .filter(F.col("field_name").isNotNull())
        .groupBy("field_name")
        .agg(approx_distinct("user_id").alias("approx_users"), last_used_date())
    )
