"""Evaluate the machine learning jobs on holdout data."""

import hashlib
import itertools
import random
from collections import defaultdict
from pathlib import Path

import pandas as pd
import pytest
from pyspark.sql import functions as F

from fieldatlas.learning.classify import is_held_out, predict_dead_fields, suggest_tag
from fieldatlas.queries.defaults import LEARN_BEFORE
from fieldatlas.sources.tables import STORED_FIELDS
from tests.builders import make_df, read_rows, stored
from tests.comparing import collect_tuples


def _area_under_curve(predictions):
    _, labels, scores = map(pd.Series, zip(*predictions, strict=True))
    n_positive = labels.sum()
    return (scores.rank()[labels].sum() - n_positive * (n_positive + 1) / 2) / (
        n_positive * (~labels).sum()
    )


def _get_holdout_rows(input_dir):
    rows_by_field = defaultdict(list)
    for row in read_rows(input_dir, "stored_fields"):
        if hashlib.md5(row["field_name"].encode()).hexdigest()[0] in "0123":
            rows_by_field[row["field_name"]].append(row)
    return rows_by_field


@pytest.mark.parametrize(
    ("score", "column", "value"),
    [(predict_dead_fields, "times_used", 5), (suggest_tag, "tags", ["pii"])],
    ids=["dead", "pii"],
)
def test_holdout_labels_do_not_leak_into_scores(spark, data_dir, score, column, value):
    inventory = STORED_FIELDS.read(spark, data_dir)
    altered_label = F.when(is_held_out(), F.lit(value)).otherwise(F.col(column))
    altered_inventory = inventory.withColumn(column, altered_label)
    before, after = (
        collect_tuples(score(df), "field_name", "score")
        for df in (inventory, altered_inventory)
    )
    assert before == after


def test_single_class_training_set_predicts_base_rate(spark):
    inventory = make_df(
        spark, "stored_fields", [stored("m", "e", f"v.f{n}") for n in range(30)]
    )
    assert set(collect_tuples(predict_dead_fields(inventory), "score")) == {(1.0,)}
    assert set(collect_tuples(suggest_tag(inventory), "score")) == {(0.0,)}


def _split_field_names_by_user(input_dir):
    train = defaultdict(set)
    holdout = defaultdict(set)
    for row in read_rows(input_dir, "usage_events"):
        names = set(row["field_names"] or ()) - {None}
        if names and row["user_id"] is not None:
            (train if row["ran_at"].date() < LEARN_BEFORE else holdout)[
                row["user_id"]
            ] |= names
    return train, holdout


def _group_suggestions_by_user(rows):
    by_user = defaultdict(list)
    for user, rank, name in rows:
        by_user[user].append(name)
        assert rank == len(set(by_user[user]))
    return by_user


def test_training_warns_when_not_converged_within_max_iterations(
    spark, data_dir, caplog
):
    predict_dead_fields(STORED_FIELDS.read(spark, data_dir), max_iterations=2)
    assert "not converged" in caplog.text
