"""Flatten validated documents into typed records. None of these transformations shuffle."""

from __future__ import annotations

import functools
from collections.abc import Collection
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldatlas.functions import json_values as jv
from fieldatlas.layout import (
    FIELD_COLUMNS,
    SCHEMA_VERSION,
    ColumnSpec,
    ColumnKind,
    ColumnOrigin,
    get_specs_by_origin,
)
from fieldatlas.operators.documents import concat_field_arrays
from fieldatlas.operators.validation import OK

_CONVERTERS_BY_KIND = {
    ColumnKind.TEXT: jv.to_text,
    ColumnKind.OPTIONAL_TEXT: jv.to_text,
    ColumnKind.TEXT_OR_BLANK: jv.only_text,
    ColumnKind.FLAG: jv.to_flag,
    ColumnKind.COUNT: jv.to_count,
    ColumnKind.TEXT_LIST: jv.to_text_list,
}


def with_explore_context(documents: DataFrame) -> DataFrame:
    """Add the document-level columns shared by all of a document's records.

    In the result, `explore_name` comes from the document and `requested_explore` holds the
    requested name. `model_name` always comes from the request.
    """
    context_columns = {
        spec.column: _cast_attribute("explore", spec)
        for spec in get_specs_by_origin(ColumnOrigin.DOCUMENT)
    }
    renamed = documents.withColumnRenamed("explore_name", "requested_explore")
    return renamed.withColumns(context_columns).drop("explore")


def flatten_explores(documents: DataFrame, placeholders: bool = False) -> DataFrame:
    """Explode valid documents into one row per field, with the untyped `field` and its `position`.

    With `placeholders`, a response without records produces one row with a null `position`.
    """
    explode_fn = F.posexplode_outer if placeholders else F.posexplode
    valid_fields = F.when(F.col("status") == OK, concat_field_arrays())
    return documents.select(
        "*", explode_fn(valid_fields).alias("position", "field")
    ).drop("field_arrays")


def project_fields(
    flattened: DataFrame, columns: Collection[str] = FIELD_COLUMNS
) -> DataFrame:
    """Add the `columns` that are sourced from `field`, applying renames, casts and defaults."""
    selected_specs = [
        spec
        for spec in get_specs_by_origin(ColumnOrigin.FIELD)
        if spec.column in columns
    ]
    return flattened.withColumns(
        {spec.column: _cast_attribute("field", spec) for spec in selected_specs}
    )


def build_field_records(
    documents: DataFrame,
    columns: Collection[str] = FIELD_COLUMNS,
    placeholders: bool = False,
) -> DataFrame:
    """Build field records from validated documents, keeping the source response's columns."""
    return project_fields(
        flatten_explores(with_explore_context(documents), placeholders), columns
    )


def own_project() -> Column:
    """Return the field's project name, falling back to the explore's.

    Requires the `project_name` key to have been parsed into `field`.
    """
    field_project = F.nullif(jv.only_text(F.col("field.project_name")), F.lit(""))
    return F.coalesce(field_project, "project_name")


def is_record() -> Column:
    """Return a predicate that excludes the placeholder rows of responses without records."""
    return F.col("position").isNotNull()


def is_first_of_response() -> Column:
    """Return a predicate matching exactly one row per response: its first record or placeholder."""
    return F.col("position").isNull() | (F.col("position") == 0)


def use_requested_explore_name(records: DataFrame) -> DataFrame:
    """Overwrite the document's `explore_name` with the requested explore name."""
    return records.withColumn("explore_name", F.col("requested_explore"))


def get_run_timestamp() -> str:
    """Return the current UTC time in the ISO 8601 format used by `extracted_at`."""
    return datetime.now(UTC).isoformat(timespec="microseconds")


def add_run_metadata(records: DataFrame, extracted_at: str | None = None) -> DataFrame:
    """Set `extracted_at` and `schema_version`.

    The timestamp is constant for the whole run so that retries produce the same value.
    """
    return records.withColumns(
        {
            "extracted_at": F.lit(extracted_at or get_run_timestamp()),
            "schema_version": F.lit(SCHEMA_VERSION),
        }
    )


@functools.cache
def _cast_attribute(holder: str, attribute: ColumnSpec) -> Column:
    value = _CONVERTERS_BY_KIND[attribute.kind](F.col(holder)[attribute.key])
    return F.coalesce(value, attribute.default_value())
