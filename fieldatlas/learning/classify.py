"""Classify field definitions from their metadata with logistic regression.

A quarter of the field names are held out by MD5 hash, so the split is deterministic. The model is
trained on the rest and scores the holdout set, returning the true label alongside each score.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldatlas.functions.names import short_field_name, words
from fieldatlas.storage import materialize

logger = logging.getLogger(__name__)

# Training stops when the relative loss improvement falls below the tolerance, or with a warning
# at the iteration limit.
_TOLERANCE = 1e-4
_MAX_ITERATIONS = 200

# Size of the hashed feature space, which also caps the features collected per definition.
_N_FEATURES = 1 << 15

_TEXT_COLUMNS = ("label_short", "description")
_CATEGORICAL_COLUMNS = (
    "category",
    "field_type",
    "group_label",
    "hidden",
    "dynamic",
    "primary_key",
)


def predict_dead_fields(
    inventory: DataFrame, max_iterations: int = _MAX_ITERATIONS
) -> DataFrame:
    """Predict the probability that each held-out definition is unused. Usage is not a feature."""
    is_dead = F.sum("times_used") == 0
    return _score_held_out(
        inventory, "is_dead", is_dead, max_iterations, lists=["tags"]
    )


def suggest_tag(
    inventory: DataFrame, tag: str = "pii", max_iterations: int = _MAX_ITERATIONS
) -> DataFrame:
    """Predict the probability that `tag` fits each held-out definition. Tags are not features."""
    is_tagged = F.bool_or(F.array_contains("tags", tag).eqNullSafe(True))
    return _score_held_out(inventory, "is_tagged", is_tagged, max_iterations)


def is_held_out() -> Column:
    return F.md5(F.col("field_name").cast("binary")) < "4"


def _score_held_out(
    inventory: DataFrame,
    label_name: str,
    label: Column,
    max_iterations: int,
    lists: Sequence[str] = (),
) -> DataFrame:
    definitions = materialize(
        _build_labeled_features(inventory, label, lists), "definitions"
    )
    hashing_tf = HashingTF(
        inputCol="clues", outputCol="features", numFeatures=_N_FEATURES, binary=True
    )
    examples_df = hashing_tf.transform(definitions).withColumn(
        "target", F.col("label").cast("double")
    )
    train_df = examples_df.filter(~is_held_out())
    holdout_df = examples_df.filter(is_held_out())

    base_rate = train_df.agg(F.avg("target")).first()[0] or 0.0
    if base_rate in (0.0, 1.0):
        scored_df = holdout_df.withColumn("score", F.lit(base_rate))
    else:
        estimator = LogisticRegression(
            labelCol="target",
            regParam=1e-3,
            standardization=False,
            tol=_TOLERANCE,
            maxIter=max_iterations,
        )
        model = estimator.fit(train_df)
        if model.summary.totalIterations >= max_iterations:
            logger.warning(
                "Training for %s has not converged in %d steps",
                label_name,
                max_iterations,
            )
        # Round away floating-point noise from the nondeterministic order of gradient summation.
        score = F.round(vector_to_array("probability")[1], 6)
        scored_df = model.transform(holdout_df).withColumn("score", score)
    return scored_df.select("field_name", F.col("label").alias(label_name), "score")


def _build_labeled_features(
    inventory: DataFrame, label: Column, lists: Sequence[str]
) -> DataFrame:
    """Return one row per field name with its label and the hashed features of all its rows.

    `lists` names additional array columns to use as features.
    """
    next_words = F.slice("name_words", 2, F.array_size("name_words"))
    bigrams = F.zip_with("name_words", next_words, lambda a, b: F.concat_ws(" ", a, b))
    features = F.concat(
        _hash_features("name", F.col("name_words")),
        _hash_features("name pair", bigrams),
        _hash_features("undocumented", F.array(F.trim("description") == "")),
        *(_hash_features(column, words(column)) for column in _TEXT_COLUMNS),
        *(_hash_features(column, F.array(column)) for column in _CATEGORICAL_COLUMNS),
        *(_hash_features(column, F.col(column)) for column in lists),
    )
    features_df = (
        inventory.select("field_name", *_TEXT_COLUMNS, *_CATEGORICAL_COLUMNS, *lists)
        .distinct()
        .withColumn("name_words", words(short_field_name()))
        .select("field_name", F.explode(F.array_distinct(features)).alias("clue"))
        .groupBy("field_name")
        .agg(F.collect_set("clue").alias("clues"))
    )
    labels_df = inventory.groupBy("field_name").agg(
        label.alias("label"), F.count("*").alias("n_rows")
    )
    row_count_feature = _hash_features("reach", F.array(F.floor(F.log2("n_rows"))))
    return labels_df.join(features_df.hint("merge"), "field_name").select(
        "field_name", "label", F.concat("clues", row_count_feature).alias("clues")
    )


def _hash_features(namespace: str, values: Column) -> Column:
    return F.transform(
        values, lambda value: F.pmod(F.hash(F.lit(namespace), value), _N_FEATURES)
    )
