"""Ranking and top-k operators that avoid processing an entire group in a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldatlas.operators.joins import lookup
from fieldatlas.storage import materialize

SortOrder = Sequence[Column | str]


def top(df: DataFrame, k: int, sort_order: SortOrder) -> DataFrame:
    """Return the top `k` rows with their `rank`. Each task emits only its local top `k`."""
    rank = F.row_number().over(Window.orderBy(*sort_order)).cast("long")
    return df.orderBy(*sort_order).limit(k).select(rank.alias("rank"), "*")


def top_k_per_group(
    df: DataFrame, k: int, within: Sequence[str], sort_order: SortOrder
) -> DataFrame:
    """Return the top `k` rows of each group with their `rank`.

    Spark also applies the limit before the shuffle (for `k` up to 1000 by default), so a skewed
    group shuffles at most `k` rows from each input task.
    """
    rank = F.row_number().over(Window.partitionBy(*within).orderBy(*sort_order))
    return df.withColumn("rank", rank).filter(F.col("rank") <= k)


def first_per_group(
    df: DataFrame, within: Sequence[str], sort_order: SortOrder
) -> DataFrame:
    """Return the first row of each group by `sort_order`, with all its columns."""
    return top_k_per_group(df, 1, within, sort_order).drop("rank")


def add_rank_and_group_size(
    df: DataFrame, sort_order: SortOrder, within: Sequence[str] = ()
) -> DataFrame:
    """Add a consecutive, 1-based `rank` within each group, and `group_size`.

    `sort_order` must define a total order.

    Range partitioning splits a large group into sorted runs, one per partition. The window
    operates only on per-run counts, whose cumulative sum gives each run's offset. The sorted rows
    are materialized first so that their positions cannot change between the two reads.
    """
    indexed = df.orderBy(*within, *sort_order).withColumns(
        {"_run": F.spark_partition_id(), "_position": F.monotonically_increasing_id()}
    )
    indexed = materialize(indexed, "ranked")
    group_window = Window.partitionBy(*within)
    n_preceding_rows = F.sum("length").over(group_window.orderBy("_run")) - F.col(
        "length"
    )
    offsets = (
        indexed.groupBy(*within, "_run")
        .agg(F.min("_position").alias("start"), F.count("*").alias("length"))
        .select(
            *within,
            "_run",
            (n_preceding_rows - F.col("start") + 1).alias("_offset"),
            F.sum("length").over(group_window).alias("group_size"),
        )
    )
    return (
        lookup(indexed, offsets, [*within, "_run"])
        .withColumn("rank", F.col("_position") + F.col("_offset"))
        .drop("_run", "_position", "_offset")
    )
