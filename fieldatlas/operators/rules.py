"""Validation rules for parsed explore documents, written as column expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from fieldatlas.functions import json_values as jv
from fieldatlas.layout import (
    FIELD_ARRAYS,
    ColumnKind,
    ColumnOrigin,
    get_specs_by_origin,
)
from fieldatlas.operators.documents import ParseOptions, concat_field_arrays

_VALIDATORS_BY_KIND = {
    ColumnKind.TEXT: jv.is_text,
    ColumnKind.OPTIONAL_TEXT: jv.is_text_or_null,
    ColumnKind.TEXT_OR_BLANK: jv.is_text_or_blank,
    ColumnKind.FLAG: jv.is_flag,
    ColumnKind.COUNT: jv.is_count,
    ColumnKind.TEXT_LIST: jv.is_text_list,
}


def is_rejected(value: Column, kind: ColumnKind, allow_nulls: bool = False) -> Column:
    """Check whether `value` is invalid for the given column kind. A missing key is never rejected."""
    is_invalid = value.isNotNull() & ~_VALIDATORS_BY_KIND[kind](value)
    return is_invalid & ~F.is_variant_null(value) if allow_nulls else is_invalid


def for_each_kind(
    parent: Column,
    origin: ColumnOrigin,
    check: Callable[[ColumnKind, Column, Column], Column],
) -> list[Column]:
    """Call `check` with each column kind, an array of its keys and an array of their values.

    Values are read from `parent`. Grouping by kind means each rule appears in the query plan once
    rather than once per key.
    """
    results = []
    for kind in ColumnKind:
        keys = [spec.key for spec in get_specs_by_origin(origin) if spec.kind is kind]
        if keys:
            results.append(
                check(kind, F.lit(keys), F.array(*(parent[key] for key in keys)))
            )
    return results


def has_field_object() -> Column:
    """Check whether the document contains at least one field object.

    Document-level keys are validated only if at least one record would include them.
    """
    return F.exists(concat_field_arrays(), F.isnotnull)


def find_invalid_containers(options: ParseOptions) -> dict[str, Column]:
    """Map the paths of `fields` and each field array to their value if malformed, or null otherwise.

    `fields` may be an object or any falsy value. An array may be missing, but not null.
    """
    json = F.col("json")
    invalid_by_path = {}
    if "fields" not in options.ignored_paths:
        non_object_value = F.when(
            ~jv.has_object(json, "fields"), jv.get_json_field(json, "fields")
        )
        invalid_by_path["fields"] = F.when(
            ~jv.is_falsy(non_object_value), non_object_value
        )
    for index, name in enumerate(FIELD_ARRAYS):
        if options.reads_array(name):
            path = f"fields.{name}"
            invalid_by_path[path] = F.when(
                F.col("field_arrays")[index].isNull(), jv.get_json_field(json, path)
            )
    return invalid_by_path
