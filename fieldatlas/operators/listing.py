"""Transformations on the model listing, which determines the explores to request."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldatlas.functions.aggregates import coalesce_to_zero, total
from fieldatlas.functions.names import or_blank
from fieldatlas.layout import EXPLORE_KEY
from fieldatlas.operators.ranking import add_rank_and_group_size, top


def normalize_models(listing: DataFrame) -> DataFrame:
    """Replace null names with "" and extract each model's explore names into an array."""
    explore_names = F.transform(F.coalesce("explores.name", F.array()), or_blank)
    return listing.select(
        "model_pos",
        or_blank("model_name").alias("model_name"),
        or_blank("project_name").alias("project_name"),
        "label",
        explore_names.alias("explore_names"),
    )


def enumerate_pairs(listing: DataFrame) -> DataFrame:
    """Return one row per listed explore with its project and model, keeping duplicates."""
    name_columns = ("project_name", *EXPLORE_KEY)
    exploded = listing.withColumn("explore_name", F.explode("explores.name"))
    return exploded.select(*(or_blank(column).alias(column) for column in name_columns))


def filter_pairs(
    df: DataFrame, model: str | None = None, explore: str | None = None
) -> DataFrame:
    """Filter by exact model and explore name. A filter that is None or "" is ignored."""
    for column, value in zip(EXPLORE_KEY, (model, explore), strict=True):
        if value:
            df = df.filter(F.col(column) == value)
    return df


def get_listed_pairs(listing: DataFrame) -> DataFrame:
    """Return the distinct (model, explore) pairs with their occurrence count in `n_listed`."""
    return (
        enumerate_pairs(listing)
        .groupBy(*EXPLORE_KEY)
        .agg(F.count("*").alias("n_listed"))
    )


def get_nonempty_models(listing: DataFrame) -> DataFrame:
    """Return the models that have at least one explore, with their explore count."""
    n_explores = F.array_size("explores.name").cast("long")
    return listing.filter(n_explores > 0).select(
        "model_pos",
        or_blank("model_name").alias("model_name"),
        or_blank("project_name").alias("project_name"),
        n_explores.alias("n_explores"),
    )


def rank_models(listing: DataFrame, k: int | None = None) -> DataFrame:
    """Rank non-empty models by descending explore count, breaking ties by listing order.

    If `k` is given, return only the top `k`.
    """
    models = get_nonempty_models(listing)
    sort_order = [F.desc("n_explores"), "model_pos"]
    ranked = (
        add_rank_and_group_size(models, sort_order)
        if k is None
        else top(models, k, sort_order)
    )
    return ranked.select(
        "model_pos", "rank", "model_name", "project_name", "n_explores"
    )


def compute_instance_totals(listing: DataFrame) -> DataFrame:
    """Return a single row counting the models (including empty ones) and listed explores."""
    return listing.agg(
        F.count("*").alias("n_models"),
        total(coalesce_to_zero(F.array_size("explores.name"))).alias("n_explores"),
    )
