"""Detect changes on the server since an inventory was stored.

Only explores with a valid current document are compared, so a failed request is never reported as
a removal.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldatlas.functions.names import qualified_explore_name
from fieldatlas.layout import FIELD_KEY, EXPLORE_KEY
from fieldatlas.operators.joins import lookup, union_with_side_flags
from fieldatlas.operators.records import (
    use_requested_explore_name,
    build_field_records,
    is_first_of_response,
    is_record,
)
from fieldatlas.operators.usage import explode_field_uses, last_used_date
from fieldatlas.operators.validation import is_valid
from fieldatlas.storage import materialize

# Columns that stay the same when a field is only renamed.
_SIGNATURE_COLUMNS = ("view_name", "field_type", "sql")


def seen_in_changes(documents: DataFrame, inventory: DataFrame) -> DataFrame:
    """Return fields that `gained` or `lost` explores, with previous and current explore counts."""
    valid_explores, current_fields = _parse_explores_and_fields(documents)
    previous_fields = lookup(
        inventory.select(*FIELD_KEY), valid_explores, EXPLORE_KEY, "left_semi"
    )
    in_previous = F.col("before")
    in_current = F.col("now")

    def collect_explores(condition: Column) -> Column:
        return F.sort_array(F.collect_list(F.when(condition, qualified_explore_name())))

    return (
        union_with_side_flags(before=previous_fields, now=current_fields)
        .groupBy(*FIELD_KEY)
        .agg(F.bool_or(in_previous).alias("before"), F.bool_or(in_current).alias("now"))
        .groupBy("field_name")
        .agg(
            F.count_if(in_previous).alias("n_before"),
            F.count_if(in_current).alias("n_now"),
            collect_explores(~in_previous).alias("gained"),
            collect_explores(~in_current).alias("lost"),
        )
        .filter(F.array_size("gained") + F.array_size("lost") > 0)
    )


def renamed_fields(documents: DataFrame, inventory: DataFrame) -> DataFrame:
    """Detect renames by matching removed and added field names one-to-one on their signature."""
    columns = (*FIELD_KEY, *_SIGNATURE_COLUMNS)
    current_fields = materialize(
        use_requested_explore_name(build_field_records(documents, columns)).select(
            *columns
        ),
        "fresh",
    )
    all_fields = union_with_side_flags(
        old=inventory.select(*columns), new=current_fields
    )
    added_or_removed = (
        all_fields.groupBy(*FIELD_KEY)
        .agg((F.bool_or("old") != F.bool_or("new")).alias("one_sided"))
        .filter("one_sided")
    )

    def get_unique_name(side: str) -> Column:
        name = F.when(F.col(side), F.col("field_name"))
        return F.when(F.min(name) == F.max(name), F.min(name)).alias(f"{side}_name")

    return (
        lookup(all_fields.filter(F.col("sql").isNotNull()), added_or_removed, FIELD_KEY)
        .groupBy(*EXPLORE_KEY, *_SIGNATURE_COLUMNS)
        .agg(get_unique_name("old"), get_unique_name("new"))
        .select(*EXPLORE_KEY, "old_name", "new_name")
        .dropna(subset=["old_name", "new_name"])
        .distinct()
    )


def dashboards_at_risk(
    documents: DataFrame, inventory: DataFrame, events: DataFrame
) -> DataFrame:
    """Return fields that a dashboard has queried but that are currently missing from their explore.

    `cause` is `removed` if the stored inventory has the field in that explore, and `never_seen`
    otherwise, e.g. for ad-hoc calculations and misspelt names.
    """
    valid_explores, current_fields = _parse_explores_and_fields(documents)
    dashboard_events = events.filter(F.col("dashboard_id").isNotNull())
    queried_fields = (
        explode_field_uses(dashboard_events, *EXPLORE_KEY, "dashboard_id", "ran_at")
        .groupBy("dashboard_id", *FIELD_KEY)
        .agg(F.count("*").alias("n_queries"), last_used_date())
    )
    missing_fields = lookup(
        queried_fields, current_fields.distinct(), FIELD_KEY, "left_anti"
    )
    previous_fields = inventory.select(
        *FIELD_KEY, F.lit("removed").alias("cause")
    ).distinct()
    at_risk = lookup(missing_fields, valid_explores, EXPLORE_KEY, "left_semi")
    return lookup(at_risk, previous_fields, FIELD_KEY, "left").fillna(
        {"cause": "never_seen"}
    )


def _parse_explores_and_fields(documents: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the explore keys and field keys of the valid documents, parsing them only once."""
    records = build_field_records(
        documents.filter(is_valid()), ["field_name"], placeholders=True
    )
    field_keys = materialize(
        use_requested_explore_name(records).select(*FIELD_KEY, "position"),
        "fresh-names",
    )
    valid_explores = field_keys.filter(is_first_of_response()).select(*EXPLORE_KEY)
    return valid_explores, field_keys.filter(is_record()).select(*FIELD_KEY)
