"""Queries on the model listing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fieldatlas.operators import listing
from fieldatlas.plans.info import run_info
from fieldatlas.queries.defaults import EXPLORE, MODEL
from fieldatlas.queries.sql_parts import PAIRS_CTE
from fieldatlas.sources.landing import write_listing, read_listing
from fieldatlas.sources.tables import MODEL_LISTING
from fieldatlas.storage import new_scratch_path


def scan_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the listing as JSON, read it back, and return each model with its explore names."""
    path = new_scratch_path(spark, "listing")
    write_listing(MODEL_LISTING.read(spark, data_dir), path)
    return listing.normalize_models(read_listing(spark, path))


SCAN_MODELS_SQL = """
SELECT model_pos, coalesce(model_name, '') AS model_name,
    coalesce(project_name, '') AS project_name, label,
    coalesce([coalesce(entry.name, '') FOR entry IN explores], []) AS explore_names
FROM model_listing"""


def enumerate_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the (model, explore) pairs a full extraction requests, one per listed explore."""
    return listing.enumerate_pairs(MODEL_LISTING.read(spark, data_dir))


ENUMERATE_PAIRS_SQL = f"WITH {PAIRS_CTE} SELECT * FROM pairs"


def filter_model(spark: SparkSession, data_dir: str, model: str = MODEL) -> DataFrame:
    """Return the (model, explore) pairs to request for one model."""
    return listing.filter_pairs(enumerate_pairs(spark, data_dir), model=model)


FILTER_MODEL_SQL = f"{ENUMERATE_PAIRS_SQL} WHERE model_name = '{MODEL}'"


def filter_explore(
    spark: SparkSession, data_dir: str, explore: str = EXPLORE
) -> DataFrame:
    """Return the (model, explore) pairs to request for one explore name across all models."""
    return listing.filter_pairs(enumerate_pairs(spark, data_dir), explore=explore)


FILTER_EXPLORE_SQL = f"{ENUMERATE_PAIRS_SQL} WHERE explore_name = '{EXPLORE}'"


def nonempty_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the models that have at least one explore, with their explore counts."""
    return listing.get_nonempty_models(MODEL_LISTING.read(spark, data_dir))


NONEMPTY_MODELS_SQL = """
SELECT model_pos, coalesce(model_name, '') AS model_name,
    coalesce(project_name, '') AS project_name, len(explores) AS n_explores
FROM model_listing WHERE len(explores) > 0"""

_RANKED_MODELS_SQL = f"""
SELECT model_pos, row_number() OVER (ORDER BY n_explores DESC, model_pos) AS rank,
    model_name, project_name, n_explores
FROM ({NONEMPTY_MODELS_SQL})"""


def rank_models(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Return the top `k` models by explore count, breaking ties by listing order."""
    return listing.rank_models(MODEL_LISTING.read(spark, data_dir), k)


RANK_MODELS_SQL = f"{_RANKED_MODELS_SQL} QUALIFY rank <= 5"


def instance_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the models (including empty ones) and the listed explores."""
    return listing.compute_instance_totals(MODEL_LISTING.read(spark, data_dir))


INSTANCE_TOTALS_SQL = """
SELECT count(*) AS n_models, coalesce(sum(len(explores)), 0)::BIGINT AS n_explores
FROM model_listing"""


def instance_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all non-empty models by explore count and add the instance totals."""
    return run_info(MODEL_LISTING.read(spark, data_dir)).ranking


INSTANCE_INFO_SQL = f"""
SELECT *, (SELECT count(*) FROM model_listing) AS total_models,
    (sum(n_explores) OVER ())::BIGINT AS total_explores
FROM ({_RANKED_MODELS_SQL})"""
