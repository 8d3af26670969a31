"""Combine records and failures in one outcome table so that a single write commits both.

Each response produces its records or, if it has none, one placeholder row with its status.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from fieldatlas.layout import EXPLORE_KEY, RECORD_SCHEMA
from fieldatlas.operators.records import (
    use_requested_explore_name,
    build_field_records,
    is_first_of_response,
    own_project,
    add_run_metadata,
)
from fieldatlas.operators.validation import OK, failures

OUTCOME_SCHEMA = StructType(
    [
        *RECORD_SCHEMA,
        StructField("requested_explore", StringType()),
        StructField("fetch_id", LongType()),
        StructField("fetched_at", TimestampNTZType()),
        StructField("n_listed", LongType()),
        StructField("position", IntegerType()),
        StructField("reason", StringType()),
        StructField("status", StringType()),
    ]
)

# Outcome columns that identify the requested (model, explore) pair.
REQUESTED_PAIR = ("model_name", "requested_explore")


def build_outcomes(
    documents: DataFrame,
    extracted_at: str | None = None,
    use_field_projects: bool = False,
) -> DataFrame:
    """Build outcome rows from validated documents. `n_listed` defaults to 1 if the column is absent.

    With `use_field_projects`, each record's `project_name` is set by `own_project`.
    """
    if "n_listed" not in documents.columns:
        documents = documents.withColumn("n_listed", F.lit(1).cast("long"))
    outcomes = add_run_metadata(
        build_field_records(documents, placeholders=True), extracted_at
    )
    if use_field_projects:
        outcomes = outcomes.withColumn("project_name", own_project())
    return outcomes.select(*OUTCOME_SCHEMA.names)


def select_records(outcomes: DataFrame) -> DataFrame:
    return outcomes.filter(F.col("status") == OK)


def select_failures(outcomes: DataFrame) -> DataFrame:
    return failures(use_requested_explore_name(outcomes))


def select_responses(outcomes: DataFrame) -> DataFrame:
    """Return one row per response, identified by the requested model and explore names."""
    first_rows = use_requested_explore_name(outcomes.filter(is_first_of_response()))
    return first_rows.select(*EXPLORE_KEY, "fetch_id", "status", "reason")
