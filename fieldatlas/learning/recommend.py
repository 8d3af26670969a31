"""Recommend fields to users based on their popularity in the explores each user queries.

A field's score is the number of times the user would be expected to have used it in one of their
explores: their query count there, times the fraction of that explore's queries that use the field.
No user-user or item-item similarity is computed.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldatlas.layout import EXPLORE_KEY
from fieldatlas.operators.joins import lookup, repartition_for_fanout
from fieldatlas.operators.ranking import add_rank_and_group_size, top_k_per_group
from fieldatlas.operators.usage import deduplicate_queries, used_field_names
from fieldatlas.storage import materialize

# Every query also counts toward a global context. Its tiny weight makes it a fallback that only
# fills the recommendations of users who have already used every field in their own explores.
_GLOBAL_CONTEXT = 0
_GLOBAL_CONTEXT_WEIGHT = 1e-9


def recommend_fields(
    events: DataFrame, before: date | None = None, k: int = 10
) -> DataFrame:
    """Return each user's top `k` unused fields, optionally using only queries `before` a date."""
    events = events.filter(F.col("user_id").isNotNull())
    if before:
        events = events.filter(F.col("ran_at") < F.lit(before).cast("timestamp_ntz"))
    user_usage = materialize(_aggregate_user_usage(events), "habits")
    used_fields = user_usage.filter(F.col("context") == _GLOBAL_CONTEXT)

    # A user's top k unused fields in a context are within its top k + (number of fields they have
    # used), so truncating each ranking at that depth does not change the result.
    ranking = _rank_fields_by_context(user_usage)
    context_totals = ranking.groupBy("context").agg(
        F.count("*").alias("n_names"), F.sum("n_queries").alias("n_all")
    )
    user_contexts = user_usage.groupBy("user_id", "context").agg(
        F.sum("n_queries").alias("n_own")
    )
    rank_limits = used_fields.groupBy("user_id").agg((F.count("*") + k).alias("depth"))
    user_contexts = lookup(
        lookup(user_contexts, rank_limits, ["user_id"]), context_totals, ["context"]
    )
    candidate_ranks = repartition_for_fanout(
        user_contexts, "user_id", "context"
    ).withColumn("rank", F.explode(F.sequence(F.lit(1), F.least("depth", "n_names"))))

    weight = F.when(
        F.col("context") == _GLOBAL_CONTEXT, _GLOBAL_CONTEXT_WEIGHT
    ).otherwise(1.0)
    score = weight * F.col("n_own") * F.col("n_uses") / (F.col("n_all") + 1)
    candidates = (
        candidate_ranks.join(ranking, ["context", "rank"])
        .groupBy("user_id", "field_name")
        .agg(F.max(score).alias("score"))
        .join(used_fields, ["user_id", "field_name"], "left_anti")
    )
    recommendations = top_k_per_group(
        candidates, k, ["user_id"], [F.desc("score"), "field_name"]
    )
    return recommendations.select("user_id", "rank", "field_name")


def _aggregate_user_usage(events: DataFrame) -> DataFrame:
    """Count uses per user, context and field. `n_queries` counts a query at its first field."""
    contexts = F.array(F.xxhash64(*EXPLORE_KEY), F.lit(_GLOBAL_CONTEXT))
    return (
        deduplicate_queries(events, "user_id", *EXPLORE_KEY)
        .withColumn("context", F.explode(contexts))
        .select(
            "user_id",
            "context",
            F.posexplode(used_field_names()).alias("place", "field_name"),
        )
        .groupBy("user_id", "context", "field_name")
        .agg(
            F.count("*").alias("n_uses"),
            F.count_if(F.col("place") == 0).alias("n_queries"),
        )
    )


def _rank_fields_by_context(user_usage: DataFrame) -> DataFrame:
    totals = user_usage.groupBy("context", "field_name").agg(
        F.sum("n_uses").alias("n_uses"), F.sum("n_queries").alias("n_queries")
    )
    return add_rank_and_group_size(
        totals, [F.desc("n_uses"), "field_name"], within=["context"]
    )
