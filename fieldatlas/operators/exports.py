"""Line-by-line recovery of records from earlier JSON Lines exports.

Unlike server documents, these lines were written by an extraction run, so no type coercion is
applied: each value must have exactly its column's JSON type.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldatlas.functions import json_values as jv
from fieldatlas.layout import (
    COLUMN_SPECS,
    GRAIN,
    INVENTORY_COLUMNS,
    ColumnSpec,
    ColumnKind,
)
from fieldatlas.operators.records import get_run_timestamp

_REQUIRED_COLUMNS = (*GRAIN, "category", "field_type")

_TYPE_CHECKS = {
    ColumnKind.TEXT: jv.is_text,
    ColumnKind.OPTIONAL_TEXT: jv.is_text_or_null,
    ColumnKind.TEXT_OR_BLANK: jv.is_text,
    ColumnKind.FLAG: jv.is_boolean,
    ColumnKind.COUNT: jv.is_integer,
    ColumnKind.TEXT_LIST: jv.is_text_list,
}


def parse_lines(lines: DataFrame, extracted_at: str | None = None) -> DataFrame:
    """Parse each non-blank `line_text` into inventory columns, setting `reason` if it is invalid.

    Missing keys are filled with defaults, which upgrades older lines to the current schema.
    """
    values = jv.get_json_field(
        F.col("json"), data_type=jv.build_object_type(INVENTORY_COLUMNS)
    )
    reason = F.coalesce(
        F.when(F.isnull("values"), "the line is not one JSON object"),
        *map(_validation_error, COLUMN_SPECS),
    )
    validated = (
        jv.with_json_object(lines.filter(F.trim("line_text") != ""), "line_text")
        .withColumn("values", values)
        .withColumn("reason", jv.prevent_pushdown(reason))
    )
    defaults = {spec.column: spec.default_value() for spec in COLUMN_SPECS}
    defaults["extracted_at"] = F.lit(extracted_at or get_run_timestamp())
    typed_columns = [
        F.coalesce(
            _get_raw_value(spec).try_cast(spec.data_type), defaults[spec.column]
        ).alias(spec.column)
        for spec in COLUMN_SPECS
    ]
    return validated.select(*lines.columns, "reason", *typed_columns)


def _get_raw_value(attribute: ColumnSpec) -> Column:
    return F.col("values")[attribute.column]


def _validation_error(attribute: ColumnSpec) -> Column:
    value = _get_raw_value(attribute)
    missing_error = (
        f"{attribute.column} is missing"
        if attribute.column in _REQUIRED_COLUMNS
        else None
    )
    return F.when(value.isNull(), missing_error).when(
        ~_TYPE_CHECKS[attribute.kind](value), f"{attribute.column} has the wrong type"
    )
