"""Duplicate detection and deduplication on the inventory's grain key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldatlas.functions.aggregates import hash_columns
from fieldatlas.layout import GRAIN

_DEDUP_ORDER_COLUMNS = ("extracted_at", "times_used")


def find_duplicate_keys(inventory: DataFrame) -> DataFrame:
    """Return each duplicate grain key with its row count `n`.

    `n_versions` is the number of distinct rows for the key, ignoring `extracted_at`.
    """
    value_columns = [
        column for column in inventory.columns if column not in (*GRAIN, "extracted_at")
    ]
    return (
        inventory.select(*GRAIN, hash_columns(inventory, value_columns).alias("digest"))
        .groupBy(*GRAIN)
        .agg(F.count("*").alias("n"), F.count_distinct("digest").alias("n_versions"))
        .filter(F.col("n") > 1)
    )


def deduplicate(inventory: DataFrame) -> DataFrame:
    """Keep the latest row for each grain key, and add the key's row count as `n_copies`.

    Values from different rows are never merged. Ties are broken by highest usage and then by the
    remaining columns, so the result is deterministic across task retries.
    """
    inventory = inventory.drop("n_copies")
    tiebreakers = [
        column
        for column in inventory.columns
        if column not in (*GRAIN, *_DEDUP_ORDER_COLUMNS)
    ]
    return (
        inventory.groupBy(*GRAIN)
        .agg(
            F.max(F.struct(*_DEDUP_ORDER_COLUMNS, *tiebreakers)).alias("kept"),
            F.count("*").alias("n_copies"),
        )
        .select(*GRAIN, "kept.*", "n_copies")
        .select(*inventory.columns, "n_copies")
    )
