"""Tests for the error bounds and invariants of results that have no exact SQL equivalent."""

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from fieldatlas.functions.sketches import approx_distinct
from fieldatlas.layout import GRAIN
from fieldatlas.operators.duplicates import deduplicate
from fieldatlas.operators.reports import sample_explores_for_verification
from fieldatlas.operators.seen_in import enrich_seen_in
from fieldatlas.queries import reports, seen_in, usage
from fieldatlas.queries.sql_parts import USES_CTE
from fieldatlas.sources.tables import STORED_FIELDS
from tests.builders import read_rows
from tests.comparing import assert_same_rows, collect_dicts, run_sql, collect_tuples


@pytest.fixture(params=["data_dir", "awkward_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_approx_seen_in_is_exact_at_low_cardinality(spark, folder):
    exact_sql = f"""
        SELECT field_name, seen_in_model_count AS approx_model_count,
            seen_in_explore_count AS approx_explore_count, total_times_used
        FROM ({seen_in.SEEN_IN_SUMMARY_SQL})"""
    estimates_df = seen_in.approx_seen_in(spark, folder)
    assert_same_rows(
        collect_dicts(estimates_df), run_sql(exact_sql, folder).to_pylist()
    )


def test_approx_user_counts_are_exact_at_low_cardinality(spark, folder):
    exact_sql = f"""
        WITH {USES_CTE}
        SELECT field_name, count(DISTINCT user_id) AS approx_users,
            max(ran_at)::DATE AS last_used_on
        FROM uses WHERE user_id IS NOT NULL GROUP BY ALL"""
    estimates_df = usage.approx_field_audience(spark, folder)
    assert_same_rows(
        collect_dicts(estimates_df), run_sql(exact_sql, folder).to_pylist()
    )


def test_approx_distinct_is_within_tolerance_and_ignores_order_and_duplicates(spark):
    values_df = spark.range(2_000_000).withColumn("group", F.col("id") % 40)
    duplicated_df = values_df.union(values_df.filter("id % 3 = 0")).repartition(5)
    estimates, estimates_with_duplicates = (
        collect_tuples(df.groupBy("group").agg(approx_distinct("id")))
        for df in (values_df, duplicated_df)
    )
    assert estimates == estimates_with_duplicates
    assert all(abs(estimate - 50_000) <= 2_500 for _, estimate in estimates)


def test_quantiles_are_input_values_within_rank_error(spark, folder):
    groups = defaultdict(list)
    for row in read_rows(folder, "stored_fields"):
        groups[row["category"], row["field_type"]].append(row["times_used"])
    summaries = collect_dicts(reports.usage_quantiles(spark, folder))
    assert len(summaries) == len(groups)
    for summary in summaries:
        values = groups[summary["category"], summary["field_type"]]
        assert (summary["n_rows"], summary["max_times_used"]) == (
            len(values),
            max(values),
        )
        for column, quantile in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            assert summary[column] in values
            assert sum(value < summary[column] for value in values) <= (
                quantile + 0.005
            ) * len(values)
            assert sum(value <= summary[column] for value in values) >= (
                quantile - 0.005
            ) * len(values)


def test_stratified_sample_has_exact_sizes_and_is_deterministic_per_seed(spark, folder):
    def get_stratum(size):
        return "small" if size <= 20 else "medium" if size <= 200 else "large"

    rows = read_rows(folder, "stored_fields")
    explore_sizes = Counter((row["model_name"], row["explore_name"]) for row in rows)
    stratum_sizes = Counter(map(get_stratum, explore_sizes.values()))
    inventory_df = STORED_FIELDS.read(spark, folder)
    sample = collect_tuples(sample_explores_for_verification(inventory_df))

    assert set(sample) <= {
        (*key, n, get_stratum(n), stratum_sizes[get_stratum(n)])
        for key, n in explore_sizes.items()
    }
    assert Counter(row[3] for row in set(sample)) == {
        stratum: math.ceil(n / 20) for stratum, n in stratum_sizes.items()
    }
    assert (
        collect_tuples(sample_explores_for_verification(inventory_df.repartition(5)))
        == sample
    )
    assert (
        collect_tuples(sample_explores_for_verification(inventory_df, seed=1)) != sample
    )


def test_deduplication_keeps_latest_row_intact_per_key(spark, folder):
    rows_by_key = defaultdict(list)
    for row in read_rows(folder, "stored_fields"):
        rows_by_key[tuple(row[column] for column in GRAIN)].append(row)
    deduplicated_df = reports.deduplicate_inventory(spark, folder)
    deduplicated_rows = collect_dicts(deduplicated_df)

    assert_same_rows(
        collect_dicts(deduplicate(deduplicated_df)),
        [row | {"n_copies": 1} for row in deduplicated_rows],
    )
    for row in deduplicated_rows:
        candidates = rows_by_key.pop(tuple(row[column] for column in GRAIN))
        assert row.pop("n_copies") == len(candidates)
        assert row in candidates
        max_sort_key = max(
            (candidate["extracted_at"], candidate["times_used"])
            for candidate in candidates
        )
        assert (row["extracted_at"], row["times_used"]) == max_sort_key
    assert not rows_by_key


@pytest.mark.parametrize("key", ["field_name", "dimension_group"])
def test_enrich_seen_in_preserves_row_count_and_is_idempotent(spark, awkward_dir, key):
    inventory_df = STORED_FIELDS.read(spark, awkward_dir)
    enriched_df = enrich_seen_in(inventory_df, key)
    assert enriched_df.count() == inventory_df.count()
    assert_same_rows(
        collect_dicts(enrich_seen_in(enriched_df.repartition(3), key)),
        collect_dicts(enriched_df),
    )
