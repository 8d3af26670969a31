"""Tests for scratch storage, commit logs and keyed tables."""

from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from fieldatlas.sources.commits import CommitLog, KeyedTable
from fieldatlas.storage import (
    CHECKPOINT_SETTING,
    Workspace,
    list_paths,
    new_scratch_path,
)
from tests.comparing import collect_tuples

SCHEMA = "key bigint, value bigint"


def _make_key_value_df(spark, key_range, value):
    return (
        spark.range(*key_range)
        .toDF("key")
        .withColumn("value", F.lit(value).cast("long"))
    )


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    first_path = new_scratch_path(spark, "x")
    second_path = new_scratch_path(spark, "x")
    assert first_path != second_path
    assert first_path.startswith(spark.conf.get(CHECKPOINT_SETTING, None) or "file:")


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        new_scratch_path(SimpleNamespace(conf={}, sparkContext=spark_context), "x")


def test_workspace_deletes_intermediate_files_but_preserves_retained_results(spark):
    with Workspace(spark, "job") as workspace:
        intermediate_path = workspace.write(spark.range(3), "step")
        retained_df = workspace.keep(spark.read.parquet(intermediate_path))
    assert list_paths(spark, intermediate_path, "*") == []
    assert retained_df.count() == 3


def test_commits_are_atomic_and_idempotent(spark, tmp_path):
    log = CommitLog(spark, str(tmp_path), SCHEMA)
    assert collect_tuples(log.read()) == []
    log.append(_make_key_value_df(spark, (0, 1), 10), 0)
    log.append(_make_key_value_df(spark, (0, 1), 10), 0)
    failing_df = _make_key_value_df(spark, (1, 9), 11).filter(
        F.assert_true(F.col("key") < 8).isNull()
    )
    with pytest.raises(Exception, match="is not true"):
        log.append(failing_df, 1)
    assert collect_tuples(log.read()) == [(0, 10)]

    log.append(_make_key_value_df(spark, (1, 2), 11))
    assert collect_tuples(log.read()) == [(0, 10), (1, 11)]
    log.replace_all(_make_key_value_df(spark, (5, 6), 12))
    assert collect_tuples(log.read()) == [(5, 12)]
    assert collect_tuples(log.read(before=1)) == [(0, 10)]


def test_upsert_replaces_all_rows_for_key_across_compactions_and_replays(
    spark, tmp_path
):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"], compact_every=2)
    table.upsert(
        _make_key_value_df(spark, (0, 6), 0)
        .union(_make_key_value_df(spark, (0, 6), -1))
        .coalesce(1),
        0,
    )
    for batch_id in (1, 2, 2, 3):
        table.upsert(_make_key_value_df(spark, (batch_id, 5), batch_id), batch_id)
        assert len(table.commits()) <= 2
    expected = [(0, -1), (0, 0), (1, 1), (2, 2), (3, 3), (4, 3), (5, -1), (5, 0)]
    assert collect_tuples(table.read()) == expected
    assert (4, 1) in collect_tuples(table.read(before=2))


def test_large_table_is_compacted_only_when_deltas_exceed_snapshot_size(
    spark, tmp_path
):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"], compact_every=1)
    table.upsert(_make_key_value_df(spark, (0, 50_000), 0), 0)
    table.upsert(_make_key_value_df(spark, (0, 1), 1), 1)
    assert len(table.commits()) == 2
    table.upsert(_make_key_value_df(spark, (10, 70_000), 2), 2)
    assert len(table.commits()) == 1
    assert collect_tuples(table.read().groupBy("value").count()) == [
        (0, 9),
        (1, 1),
        (2, 69_990),
    ]


def test_bulk_update_writes_snapshot_and_small_update_writes_delta(spark, tmp_path):
    def make_rows(n_keys, value):
        return spark.range(n_keys).selectExpr("id AS key", f"{value} AS value")

    table = KeyedTable(spark, str(tmp_path), "key bigint, value int", ["key"])
    table.replace_all(make_rows(10, 0))
    table.replace_keys(make_rows(5, 1), make_rows(5, 1), n_replaced=5)
    table.replace_keys(make_rows(1, 2), make_rows(1, 2), n_replaced=1)
    assert [(c.number, c.is_whole) for c in table.commits()] == [(1, True), (2, False)]
    assert collect_tuples(table.read()) == list(
        enumerate([2, 1, 1, 1, 1, 0, 0, 0, 0, 0])
    )
