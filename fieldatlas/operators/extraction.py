"""Extraction of field records from every listed explore, with run metrics.

Call `get_listed_documents` first and pass its result to the functions that take `documents`.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldatlas.functions.aggregates import total
from fieldatlas.layout import GRAIN, EXPLORE_KEY, RECORD_COLUMNS
from fieldatlas.operators.documents import STRICT, ParseOptions
from fieldatlas.operators.joins import repartition_for_fanout
from fieldatlas.operators.listing import get_listed_pairs
from fieldatlas.operators.records import (
    build_field_records,
    is_first_of_response,
    is_record,
    own_project,
    add_run_metadata,
)
from fieldatlas.operators.responses import get_listed_responses
from fieldatlas.operators.validation import validate_documents, is_valid

# Parse options required by `resolve_project`.
WITH_FIELD_PROJECT = ParseOptions(extra_keys=("project_name",))

COPIES_PER_TASK = 100


def get_listed_documents(
    listing: DataFrame,
    responses: DataFrame,
    model: str | None = None,
    explore: str | None = None,
    reading: ParseOptions = STRICT,
) -> DataFrame:
    """Return the validated current response for each distinct listed pair matching the filters."""
    return validate_documents(
        get_listed_responses(listing, responses, model, explore), reading
    )


def most_listed(listing: DataFrame) -> int:
    """Return the maximum number of times any (model, explore) pair is listed."""
    return get_listed_pairs(listing).agg(F.max("n_listed")).first()[0] or 0


def replicate_by_listing_count(
    records: DataFrame, most_copies: int | None = None
) -> DataFrame:
    """Replicate each record once per occurrence of its pair in the listing.

    Repartitions so that no single task writes all the copies. The shuffle is skipped if
    `most_copies`, as returned by `most_listed`, is at most `COPIES_PER_TASK`.
    """
    n_copies = F.col("n_listed")
    if most_copies is None or most_copies > COPIES_PER_TASK:
        offsets = F.sequence(F.lit(0), n_copies - 1, F.lit(COPIES_PER_TASK))
        batches = records.withColumn("_done", F.explode(offsets))
        records = repartition_for_fanout(batches, "fetch_id", "position", "_done")
        n_copies = F.least(n_copies - F.col("_done"), F.lit(COPIES_PER_TASK))
    return records.withColumn("_done", F.explode(F.sequence(F.lit(1), n_copies))).drop(
        "_done"
    )


def extract_fields(
    documents: DataFrame,
    extracted_at: str | None = None,
    keep: Collection[str] = (),
    most_copies: int | None = None,
) -> DataFrame:
    """Return full field records without seen-in columns, plus the document columns in `keep`."""
    records = add_run_metadata(build_field_records(documents), extracted_at)
    return replicate_by_listing_count(records, most_copies).select(
        *RECORD_COLUMNS, *keep
    )


def extraction_status(documents: DataFrame) -> DataFrame:
    """Return the extraction status and field count of each (model, explore) pair."""
    return documents.select(*EXPLORE_KEY, "fetch_id", "status", "n_fields")


def resolve_project(documents: DataFrame, most_copies: int | None = None) -> DataFrame:
    """Attribute each record to its field's project, falling back to its explore's project."""
    records = build_field_records(documents, ["field_name"]).withColumn(
        "own_project", own_project()
    )
    resolved = replicate_by_listing_count(records, most_copies).select(
        F.col("own_project").alias("project_name"),
        *EXPLORE_KEY,
        "field_name",
        F.col("project_name").alias("explore_project"),
    )
    return resolved.withColumn(
        "is_imported", F.col("project_name") != F.col("explore_project")
    )


def run_summary(documents: DataFrame) -> DataFrame:
    """Return one row of exact extraction metrics, computed in a single pass over the documents.

    Rows are pre-aggregated by grain key, then by explore and by field name, before any distinct
    count is taken.
    """

    def sum_listed(condition: Column) -> Column:
        return total(F.when(condition, F.col("n_listed")))

    def sum_over_explores(metric: str) -> Column:
        return total(F.when(F.col("by_explore"), F.col(metric))).alias(metric)

    records = build_field_records(documents, ["field_name"], placeholders=True)
    key_counts = records.groupBy(
        *(F.when(is_record(), F.col(name)).alias(name) for name in GRAIN)
    ).agg(
        sum_listed(is_first_of_response()).alias("n_pairs"),
        sum_listed(~is_valid()).alias("n_failed"),
        sum_listed(is_record()).alias("n_rows"),
    )
    sum_columns = ("n_pairs", "n_failed", "n_rows")
    subtotals = key_counts.groupingSets(
        [["project_name", *EXPLORE_KEY], ["field_name"]], *GRAIN
    ).agg(
        (F.grouping("field_name") == 1).alias("by_explore"),
        *(F.sum(name).alias(name) for name in sum_columns),
        F.count_if(F.col("n_rows") > 0).alias("n_grain_keys"),
    )
    return subtotals.agg(
        *map(sum_over_explores, (*sum_columns, "n_grain_keys")),
        F.count("field_name").alias("n_definitions"),
        F.count_distinct("model_name").alias("n_models"),
        F.count_distinct(*EXPLORE_KEY).alias("n_explores"),
        F.count_distinct("project_name").alias("n_projects"),
    )
