"""Deduplicate landed responses, select the latest one per explore and plan retries."""

from __future__ import annotations

from http import HTTPStatus

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldatlas.layout import EXPLORE_KEY
from fieldatlas.operators.listing import filter_pairs, get_listed_pairs
from fieldatlas.operators.ranking import first_per_group

# Sort key that orders the responses for a (model, explore) pair from oldest to newest.
RESPONSE_ORDER = ("fetched_at", "fetch_id")


def get_latest_responses(responses: DataFrame) -> DataFrame:
    """Return the latest response per pair, even if it failed. Older responses are never parsed."""
    return first_per_group(
        responses, EXPLORE_KEY, [F.desc(column) for column in RESPONSE_ORDER]
    )


def deduplicate_responses(responses: DataFrame) -> DataFrame:
    """Keep one row per `fetch_id`; rows with the same ID are duplicates."""
    return first_per_group(responses, ["fetch_id"], ["fetched_at"])


def join_latest_responses(pairs: DataFrame, responses: DataFrame) -> DataFrame:
    """Left join each distinct pair to its latest response, leaving nulls if it has none.

    The payloads are already partitioned and sorted by the join key, so a sort-merge join avoids
    shuffling them again.
    """
    return pairs.join(
        get_latest_responses(responses).hint("merge"), list(EXPLORE_KEY), "left"
    )


def get_listed_responses(
    listing: DataFrame,
    responses: DataFrame,
    model: str | None = None,
    explore: str | None = None,
) -> DataFrame:
    """Return each distinct listed pair matching the filters, with `n_listed` and its latest response."""
    return join_latest_responses(
        filter_pairs(get_listed_pairs(listing), model, explore),
        filter_pairs(responses, model, explore),
    )


def build_retry_plan(listing: DataFrame, responses: DataFrame) -> DataFrame:
    """Return the listed pairs that were never requested or whose latest request failed.

    `action` is `request` if the pair was never requested, `retry` after a timeout, throttling or
    a server error, `delist` if the explore was not found, and `investigate` otherwise.
    """
    requests = responses.withColumn("answered", F.col("payload").isNotNull())
    request_history = (
        requests.select(*EXPLORE_KEY, *RESPONSE_ORDER, "http_status", "answered")
        .distinct()
        .groupBy(*EXPLORE_KEY)
        .agg(
            F.max(F.struct(*RESPONSE_ORDER, "http_status", "answered")).alias("newest"),
            F.count("*").alias("n_requests"),
            F.bool_or("answered").alias("answered_before"),
        )
    )
    latest_status = F.col("newest.http_status")
    action = (
        F.when(F.isnull("newest"), "request")
        .when(latest_status == HTTPStatus.NOT_FOUND.value, "delist")
        .when(
            latest_status.isNull()
            | (latest_status == HTTPStatus.TOO_MANY_REQUESTS.value),
            "retry",
        )
        .when(latest_status >= HTTPStatus.INTERNAL_SERVER_ERROR.value, "retry")
        .otherwise("investigate")
    )
    return (
        get_listed_pairs(listing)
        .join(request_history, list(EXPLORE_KEY), "left")
        .filter(~F.col("newest.answered").eqNullSafe(True))
        .select(
            *EXPLORE_KEY,
            action.alias("action"),
            latest_status,
            "n_requests",
            "answered_before",
        )
        .fillna({"n_requests": 0, "answered_before": False})
    )
