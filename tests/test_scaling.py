"""Tests for the query plan properties that keep jobs fast on large and skewed data."""

import re
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from fieldatlas.operators.joins import lookup, salted_join, semi_join
from fieldatlas.operators.ranking import add_rank_and_group_size
from fieldatlas.queries import all_queries, extraction, reports, seen_in
from tests.comparing import get_final_plan, collect_tuples

SMALL_PARTITION_SETTINGS = {
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    "spark.sql.shuffle.partitions": "32",
}


@pytest.fixture
def lopsided(spark, settings):
    """Return 60,000 skewed rows, a third with one hot key, and scale AQE thresholds to match."""
    settings(SMALL_PARTITION_SETTINGS)
    key = F.when(F.col("id") % 3 == 0, "hot").otherwise(F.col("id").cast("string"))
    return spark.range(0, 60_000, 1, 8).select(
        "id", key.alias("key"), F.hash("id").alias("noise")
    )


def test_lookup_against_aggregate_splits_skewed_partition(lopsided):
    joined_df = lookup(
        lopsided, lopsided.groupBy("key").agg(F.count("*").alias("size")), ["key"]
    )
    assert "skew=true" in get_final_plan(joined_df)
    assert collect_tuples(joined_df.groupBy("size").count()) == [
        (1, 40_000),
        (20_000, 20_000),
    ]


def test_salted_join_distributes_hot_key_without_losing_rows(lopsided, settings):
    settings({"spark.sql.adaptive.skewJoin.enabled": "false"})
    two_per_key_df = (
        lopsided.select("key").distinct().withColumn("side", F.explode(F.lit([1, 2])))
    )
    joined_df = salted_join(lopsided, two_per_key_df, "key")
    rows = collect_tuples(joined_df, "id", "side", "key", F.spark_partition_id())
    assert [row[:2] for row in rows] == [
        (n, side) for n in range(60_000) for side in (1, 2)
    ]
    assert (
        max(
            Counter(partition for _, _, key, partition in rows if key == "hot").values()
        )
        < 40_000 / 4
    )


def test_salted_join_distributes_duplicate_rows(lopsided, settings):
    settings({"spark.sql.adaptive.skewJoin.enabled": "false"})
    keys_df = lopsided.select("key")
    rows = collect_tuples(
        salted_join(keys_df, keys_df.distinct(), "key"), "key", F.spark_partition_id()
    )
    assert len(rows) == 60_000
    assert (
        max(Counter(partition for key, partition in rows if key == "hot").values())
        < 20_000 / 4
    )


@pytest.mark.parametrize(("limit", "is_broadcast"), [(3, True), (2, False)])
def test_semi_join_broadcasts_keys_only_within_limit(
    lopsided, settings, limit, is_broadcast
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    matched_df = semi_join(lopsided, lopsided.filter("id < 3").select("key"), limit)
    assert ("BroadcastHashJoin" in get_final_plan(matched_df)) == is_broadcast
    assert matched_df.count() == 20_002


def test_ranks_match_window_function_when_group_spans_partitions(lopsided):
    window = Window.partitionBy("key")
    expected_df = lopsided.select(
        "id",
        F.row_number().over(window.orderBy(F.desc("noise"), "id")),
        F.count("*").over(window),
    )
    ranked_df = add_rank_and_group_size(
        lopsided, [F.desc("noise"), "id"], within=["key"]
    )
    assert collect_tuples(ranked_df, "id", "rank", "group_size") == collect_tuples(
        expected_df
    )


@pytest.mark.parametrize(
    "name",
    [
        "category_mismatches",
        "document_identity_conflicts",
        "explore_context",
        "explore_profile",
        "extract_fields",
        "extract_fields_lenient",
        "nested_field_details",
        "observed_attributes",
        "run_summary",
        "schema_drift",
        "spec_field_mapping",
        "validate_fields",
        "verify_presence",
        "verify_values",
    ],
)
def test_payloads_are_parsed_once(spark, awkward_dir, settings, name):
    settings({"spark.sql.debug.maxToStringFields": "1000"})
    assert (
        get_final_plan(all_queries()[name](spark, awkward_dir)).count("parseJson(") == 1
    )


def test_extraction_pushes_down_filters_and_shuffles_payloads_once(
    spark, awkward_dir, settings
):
    settings({"spark.sql.maxMetadataStringLength": "1000"})
    plan = get_final_plan(
        extraction.extract_fields(spark, awkward_dir).filter("model_name = 'a'")
    )
    assert re.search(r"explore_docs.*PushedFilters: \[.*EqualTo\(model_name,a\)", plan)
    assert re.search(r"WindowGroupLimit .*Partial", plan)
    assert plan.count("Exchange") == 2


@pytest.mark.parametrize(
    ("query", "columns"),
    [
        (reports.top_explores, {"model_name", "explore_name"}),
        (
            seen_in.seen_in_summary,
            {"model_name", "explore_name", "field_name", "times_used"},
        ),
    ],
)
def test_reports_prune_unused_columns(spark, awkward_dir, query, columns):
    (read_schema,) = re.findall(
        r"ReadSchema: struct<(.*)>", get_final_plan(query(spark, awkward_dir))
    )
    assert set(re.findall(r"(\w+):", read_schema)) == columns
