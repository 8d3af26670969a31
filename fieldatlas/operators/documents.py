"""Parse explore documents once per payload, leaving every value as an untyped variant."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldatlas.functions.json_values import (
    get_json_field,
    build_object_type,
    with_json_object,
)
from fieldatlas.layout import FIELD_ARRAYS, ColumnOrigin, get_specs_by_origin


@dataclass(frozen=True)
class ParseOptions:
    """Options for parsing documents. The default is strict and extracts only the inventory's keys.

    Attributes:
        nulls_as_missing: Treat a key whose value is JSON null as absent.
        ignored_paths: API paths to treat as absent, such as `label`, `fields.filters` or
            `fields.measures[].sql`.
        extra_keys: Additional keys to extract from each field object. They are not validated.
    """

    nulls_as_missing: bool = False
    ignored_paths: frozenset[str] = frozenset()
    extra_keys: tuple[str, ...] = ()

    def reads_array(self, name: str) -> bool:
        return self.ignored_paths.isdisjoint({"fields", f"fields.{name}"})


STRICT = ParseOptions()
LENIENT = ParseOptions(nulls_as_missing=True)


def parse_documents(responses: DataFrame, options: ParseOptions = STRICT) -> DataFrame:
    """Replace `payload` with its parsed columns.

    `answered` is true if the payload is not null, and `json` is null unless it is a JSON object.
    `explore` holds the document's top-level keys. `field_arrays` has one entry for each of the four
    arrays, which is null if the value is missing or not an array. Non-object elements are null.
    """
    explore_keys = [spec.key for spec in get_specs_by_origin(ColumnOrigin.DOCUMENT)]
    explore = get_json_field(F.col("json"), data_type=build_object_type(explore_keys))
    parsed_columns = {
        "explore": _drop_keys(
            explore, [key for key in explore_keys if key in options.ignored_paths]
        ),
        "field_arrays": F.array(
            *(_field_array(name, options) for name in FIELD_ARRAYS)
        ),
    }
    flagged_responses = responses.withColumn("answered", F.col("payload").isNotNull())
    return (
        with_json_object(flagged_responses, "payload")
        .withColumns(parsed_columns)
        .drop("payload")
    )


def concat_field_arrays() -> Column:
    """Concatenate a parsed document's dimensions, measures, filters and parameters, in that order."""
    return F.flatten(F.array_compact("field_arrays"))


def explode_field_arrays(documents: DataFrame, arrays: Column) -> DataFrame:
    """Explode the four `arrays` to one row per element, adding `array_name`, `position` and `field`."""
    arrays_by_name = F.map_from_arrays(F.lit(list(FIELD_ARRAYS)), arrays)
    return (
        documents.select("*", F.explode(arrays_by_name).alias("array_name", "elements"))
        .select("*", F.posexplode("elements").alias("position", "field"))
        .drop("elements")
    )


def _field_array(name: str, options: ParseOptions) -> Column:
    keys = [spec.key for spec in get_specs_by_origin(ColumnOrigin.FIELD)] + list(
        options.extra_keys
    )
    data_type = f"array<{build_object_type(keys)}>"
    if not options.reads_array(name):
        return F.lit(None).cast(data_type)
    array = get_json_field(F.col("json"), f"fields.{name}", data_type)
    ignored_keys = [
        key for key in keys if f"fields.{name}[].{key}" in options.ignored_paths
    ]
    return (
        F.transform(array, lambda field: _drop_keys(field, ignored_keys))
        if ignored_keys
        else array
    )


def _drop_keys(struct_col: Column, keys: Sequence[str]) -> Column:
    for key in keys:
        struct_col = struct_col.withField(key, F.lit(None).cast("variant"))
    return struct_col
