"""Validate explore documents and report the reason for each failure.

A single invalid value rejects the whole explore. Validation runs on each document's row before
any arrays are exploded, so it needs no shuffle and supports streaming DataFrames.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldatlas.functions.json_values import prevent_pushdown
from fieldatlas.layout import EXPLORE_KEY, ColumnKind, ColumnOrigin
from fieldatlas.operators import rules
from fieldatlas.operators.documents import (
    STRICT,
    ParseOptions,
    concat_field_arrays,
    parse_documents,
)

OK = "ok"
EMPTY = "empty"
INVALID = "invalid"
MALFORMED = "malformed"
FETCH_ERROR = "fetch_error"

_NOT_AN_OBJECT_REASON = "the payload is not one JSON object"
_PARSE_FAILURE_REASON = (
    f"{_NOT_AN_OBJECT_REASON}, or exceeds the parser's limits"
    " of 1,000 levels and 20 million characters per text"
)

# Each nesting level takes at least one byte, so a shorter payload cannot hit either parser limit.
_MIN_BYTES_FOR_PARSER_LIMIT = 1000

FAILURE_COLUMNS = (*EXPLORE_KEY, "fetch_id", "status", "reason")
FAILURE_SCHEMA = "model_name string, explore_name string, fetch_id bigint, status string, reason string"


def validate_documents(
    responses: DataFrame, reading: ParseOptions = STRICT
) -> DataFrame:
    """Parse and validate each response, adding `status`, a failure `reason` and `n_fields`.

    `rescued` is true if the document is valid only because nulls are treated as missing.
    """
    violation = F.col("fault")
    is_short = F.octet_length("payload") < _MIN_BYTES_FOR_PARSER_LIMIT
    documents = (
        parse_documents(responses.withColumn("_is_short", is_short), reading)
        .withColumn(
            "fault", prevent_pushdown(_first_violation(reading, allow_nulls=False))
        )
        .withColumn("rescued", violation.isNotNull())
    )
    if reading.nulls_as_missing:
        remaining_violation = F.when(
            violation.isNotNull(), _first_violation(reading, allow_nulls=True)
        )
        documents = documents.withColumn("fault", prevent_pushdown(remaining_violation))

    fetch_failed = ~F.col("answered")
    parse_failed = F.col("json").isNull()
    n_fields = F.when(
        violation.isNull(), F.array_size(concat_field_arrays())
    ).otherwise(0)
    status = (
        F.when(fetch_failed, FETCH_ERROR)
        .when(parse_failed, MALFORMED)
        .when(violation.isNotNull(), INVALID)
        .when(n_fields == 0, EMPTY)
        .otherwise(OK)
    )
    reason = (
        F.when(fetch_failed, F.coalesce("error", F.lit("no response")))
        .when(
            parse_failed,
            F.when(F.col("_is_short"), _NOT_AN_OBJECT_REASON).otherwise(
                _PARSE_FAILURE_REASON
            ),
        )
        .otherwise(F.concat(F.lit("unusable value at "), violation))
    )
    result_columns = {
        "status": status,
        "reason": reason,
        "n_fields": n_fields.cast("long"),
        "rescued": F.col("rescued") & violation.isNull(),
    }
    return documents.withColumns(result_columns).drop(
        "json", "answered", "fault", "_is_short"
    )


def is_valid() -> Column:
    """Return true for responses that passed validation, including documents with no fields."""
    return F.col("status").isin(OK, EMPTY)


def failures(documents: DataFrame) -> DataFrame:
    """Return the responses that failed validation, each with its failure reason."""
    return documents.filter(~is_valid()).select(*FAILURE_COLUMNS)


def _first_rejected_key(
    parent: Column, origin: ColumnOrigin, allow_nulls: bool
) -> Column:
    def find_rejected_key(kind: ColumnKind, keys: Column, values: Column) -> Column:
        rejected = F.transform(
            values, lambda value: rules.is_rejected(value, kind, allow_nulls)
        )
        return F.get(keys, F.array_position(rejected, True).cast("int") - 1)

    return F.coalesce(*rules.for_each_kind(parent, origin, find_rejected_key))


@functools.cache
def _first_violation(reading: ParseOptions, allow_nulls: bool) -> Column:
    """Return the location of a parsed document's first violation, or null if it has none.

    Cached because the expression is slow to build.
    """

    def locate_field_violation(field: Column, index: Column) -> Column:
        key = _first_rejected_key(field, ColumnOrigin.FIELD, allow_nulls)
        prefix = F.when(field.isNull(), "").otherwise(F.concat(key, F.lit(" of ")))
        return F.concat(prefix, F.lit("field "), index.cast("string"))

    container_violations = [
        F.when(
            value.isNotNull() & ~(F.is_variant_null(value) & F.lit(allow_nulls)), path
        )
        for path, value in rules.find_invalid_containers(reading).items()
    ]
    field_violation = F.get(
        F.array_compact(F.transform(concat_field_arrays(), locate_field_violation)), 0
    )
    document_violation = _first_rejected_key(
        F.col("explore"), ColumnOrigin.DOCUMENT, allow_nulls
    )
    return F.coalesce(
        *container_violations,
        field_violation,
        F.when(rules.has_field_object(), document_violation),
    )
