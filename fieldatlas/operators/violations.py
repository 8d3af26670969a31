"""List every rule violation in a document, unlike validation, which reports only the first."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldatlas.functions import json_values as jv
from fieldatlas.layout import FIELD_ARRAYS, EXPLORE_KEY, ColumnKind, ColumnOrigin
from fieldatlas.operators import rules
from fieldatlas.operators.documents import STRICT, parse_documents


def list_violations(responses: DataFrame) -> DataFrame:
    """Return one row per invalid value, with its `path`, `field_name` and `reason`."""
    containers = rules.find_invalid_containers(STRICT).items()
    container_violations = F.array(
        *(_build_violation(F.lit(path), value) for path, value in containers)
    )
    document_violations = F.when(
        rules.has_field_object(),
        _key_violations(F.col("explore"), ColumnOrigin.DOCUMENT),
    )
    field_violations = [
        _array_violations(index, name) for index, name in enumerate(FIELD_ARRAYS)
    ]
    violations = F.flatten(
        F.array_compact(
            F.array(container_violations, document_violations, *field_violations)
        )
    )
    return parse_documents(responses).select(
        *EXPLORE_KEY, F.inline(F.array_compact(violations))
    )


def summarize_violations(violations: DataFrame) -> DataFrame:
    """Count violations by API path and reason, to show which ones invalidate the most explores."""
    api_path = F.regexp_replace("path", r"\[[0-9]+\]", "[]").alias("api_path")
    return violations.groupBy(api_path, "reason").agg(
        F.count("*").alias("n_violations"),
        F.count_distinct(*EXPLORE_KEY).alias("n_explores"),
    )


def _array_violations(index: int, name: str) -> Column:
    """Return the violations in the elements of one field array.

    The array is re-read as variants only if it contains an element that is not an object.
    """
    fields = F.col("field_arrays")[index]
    variant_array = jv.get_json_field(F.col("json"), f"fields.{name}", "array<variant>")
    raw_elements = F.when(F.exists(fields, F.isnull), variant_array).otherwise(
        F.array()
    )

    def check_element(element: Column, position: Column) -> Column:
        path = F.concat(F.lit(f"fields.{name}["), position.cast("string"), F.lit("]"))
        non_object_violation = F.when(
            element["field"].isNull(), F.array(_build_violation(path, element["stray"]))
        )
        return non_object_violation.otherwise(
            _key_violations(element["field"], ColumnOrigin.FIELD, path)
        )

    elements = F.arrays_zip(fields.alias("field"), raw_elements.alias("stray"))
    return F.flatten(F.transform(elements, check_element))


def _key_violations(parent: Column, origin: ColumnOrigin, *path: Column) -> Column:
    """Return an array with one entry per known key of `parent`: its violation, or null if valid."""
    field_name = jv.only_text(parent["name"]) if origin is ColumnOrigin.FIELD else None

    def check_keys(kind: ColumnKind, keys: Column, values: Column) -> Column:
        def check_key(key: Column, value: Column) -> Column:
            violation = _build_violation(
                F.concat_ws(".", *path, key), value, field_name
            )
            return F.when(rules.is_rejected(value, kind), violation)

        return F.zip_with(keys, values, check_key)

    return F.concat(*rules.for_each_kind(parent, origin, check_keys))


def _build_violation(
    path: Column, value: Column, field_name: Column | None = None
) -> Column:
    """Build the violation struct for an invalid `value`, or null if `value` is SQL NULL."""
    name = F.lit(None).cast("string") if field_name is None else field_name
    reason = F.when(F.is_variant_null(value), "null_value").otherwise("wrong_type")
    violation = F.struct(
        path.alias("path"), name.alias("field_name"), reason.alias("reason")
    )
    return F.when(value.isNotNull(), violation)
