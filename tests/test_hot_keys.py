"""Test skew handling: when a hot key fans out, no single task may write most of the rows."""

import pytest
from pyspark.sql import functions as F

from fieldatlas.learning.recommend import recommend_fields
from fieldatlas.operators.extraction import extract_fields, get_listed_documents
from fieldatlas.operators.graph import shortest_paths
from fieldatlas.operators.joins import lookup
from fieldatlas.operators.similarity import find_near_duplicate_explores
from fieldatlas.operators.verification import verify_values
from fieldatlas.storage import materialize
from tests.builders import (
    make_document,
    make_event,
    field,
    make_df,
    model,
    make_response,
    stored,
)
from tests.measuring import stages_run


@pytest.fixture
def n_rows_spread(spark, settings):
    """Run a job without auto-broadcast, check fan-out stages for skew and return its row count."""
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )

    def run(job):
        with stages_run(spark) as stages:
            result = materialize(job(), "result")
        fan_out_stages = [
            task_rows
            for n_read, _, task_rows in stages
            if sum(task_rows) >= max(20_000, 2 * n_read)
        ]
        assert fan_out_stages
        assert (
            max(max(task_rows) / sum(task_rows) for task_rows in fan_out_stages) < 0.45
        )
        return result.count()

    return run


def test_extraction_avoids_skew_on_heavily_duplicated_pair(spark, n_rows_spread):
    listing = make_df(spark, "model_listing", [model(0, "m", *["e"] * 20_000)])
    responses = make_df(
        spark,
        "explore_docs",
        [make_response(1, "m", "e", make_document("e", field("v.a")))],
    )
    assert (
        n_rows_spread(lambda: extract_fields(get_listed_documents(listing, responses)))
        == 20_000
    )


def test_verification_avoids_skew_on_many_versions_of_unnamed_field(
    spark, n_rows_spread
):
    fields_df = make_df(
        spark, "stored_fields", [stored("m", "e", "", times_used=n) for n in range(900)]
    )
    assert n_rows_spread(lambda: verify_values(fields_df, fields_df)) == 900 * 899


def test_shortest_paths_avoids_skew_on_hub_node(spark, n_rows_spread):
    spokes = spark.range(1, 901)
    edges = spokes.select("id", F.lit(0)).union(spokes.select(F.lit(0), -F.col("id")))
    assert (
        n_rows_spread(lambda: shortest_paths(edges.toDF("source", "target")))
        == 900 * 902
    )


def test_near_duplicate_search_avoids_skew_on_identical_explores(spark, n_rows_spread):
    fields_df = make_df(
        spark, "stored_fields", [stored("m", str(n), "v.a") for n in range(900)]
    )
    assert (
        n_rows_spread(lambda: find_near_duplicate_explores(fields_df)) == 900 * 899 // 2
    )


def test_recommendations_avoid_skew_when_all_users_share_one_explore(
    spark, n_rows_spread
):
    events = [make_event(n, [f"v.f{n % 40}"], user_id=n) for n in range(2000)]
    assert (
        n_rows_spread(lambda: recommend_fields(make_df(spark, "usage_events", events)))
        == 20_000
    )


def test_lookup_matches_join_keys_of_different_types(spark):
    bigint_df = spark.range(5)
    int_df = bigint_df.select(F.col("id").cast("int"))
    assert (
        lookup(int_df, bigint_df, ["id"]).count()
        == lookup(bigint_df, int_df, ["id"]).count()
        == 5
    )
