"""Parse snapshots of a server's Swagger spec into API paths and their types.

Three definitions describe an explore document. Their properties give the paths `p` (the explore),
`fields.a` (its fieldset) and `fields.a[].p` (a field in each of the fieldset's field arrays).
"""

from __future__ import annotations

from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldatlas.functions import json_values as jv
from fieldatlas.operators.ranking import first_per_group

SNAPSHOT_ORDER = ("fetched_at", "spec_id")

# The keys of a Swagger property that determine its type.
_PROPERTY_SCHEMA = "struct<type: variant, `$ref`: variant, items: variant>"
_DEFINITION_SCHEMA = (
    f"struct<properties: map<string, {_PROPERTY_SCHEMA}>, required: array<string>>"
)


@dataclass(frozen=True)
class DefinitionNames:
    """Names of the explore, fieldset and field definitions in a server's spec."""

    explore: str = "ModelExplore"
    fieldset: str = "ModelExploreFieldset"
    field: str = "ModelExploreField"


DEFAULT_DEFINITION_NAMES = DefinitionNames()


def deduplicate_snapshots(snapshots: DataFrame) -> DataFrame:
    """Return one row per `spec_id`. Rows with the same ID are assumed to be duplicates."""
    return first_per_group(snapshots, ["spec_id"], ["fetched_at"])


def get_latest_snapshots(snapshots: DataFrame) -> DataFrame:
    """Return the latest snapshot for each server, even if it cannot be parsed."""
    return first_per_group(
        snapshots, ["server_name"], [F.desc(column) for column in SNAPSHOT_ORDER]
    )


def parse_specs(
    snapshots: DataFrame, names: DefinitionNames = DEFAULT_DEFINITION_NAMES
) -> DataFrame:
    """Parse `payload`, replacing it with `status`, `api_version`, `n_definitions` and `paths`.

    `paths` is an array of (api_path, api_type, required), and is null unless the status is ok. It
    stays nested in the snapshot row, so this needs no shuffle and supports streaming DataFrames.
    """
    json = F.col("json")
    parsed = jv.with_json_object(snapshots, "payload").withColumns(
        {
            column: jv.get_json_field(json, f"definitions.{name}", _DEFINITION_SCHEMA)
            for column, name in asdict(names).items()
        }
    )
    parsed = parsed.withColumns(
        {
            "explore": _extract_property_paths(F.col("explore")),
            "fieldset": _prefix_paths(
                _extract_property_paths(F.col("fieldset")), F.lit("fields.")
            ),
            "field": _extract_property_paths(F.col("field")),
        }
    )
    field_arrays = F.filter(
        "fieldset", lambda a: a["api_type"] == f"array<{names.field}>"
    )
    field_paths = F.transform(
        field_arrays,
        lambda a: _prefix_paths(F.col("field"), F.concat(a["api_path"], F.lit("[]."))),
    )
    paths = F.when(
        F.isnotnull("field"), F.concat("explore", "fieldset", F.flatten(field_paths))
    )
    status = (
        F.when(F.isnull("payload"), "fetch_error")
        .when(json.isNull(), "malformed")
        .when(F.isnull("paths"), "incomplete")
        .otherwise("ok")
    )
    definitions = F.map_keys(
        jv.get_json_field(json, "definitions", "map<string, boolean>")
    )
    return (
        parsed.withColumn("paths", jv.prevent_pushdown(paths))
        .withColumns(
            {
                "status": status,
                "api_version": jv.only_text(jv.get_json_field(json, "info.version")),
                "n_definitions": F.array_size(definitions).cast("long"),
            }
        )
        .drop("payload", "json", "explore", "fieldset", "field")
    )


def filter_readable_specs(specs: DataFrame) -> DataFrame:
    return specs.filter(F.col("paths").isNotNull())


def _extract_property_paths(definition: Column) -> Column:
    """Return a definition's properties as paths, or null if it has no `properties` object."""
    required = definition["required"]

    def build_path(entry: Column) -> Column:
        return F.struct(
            entry["key"].alias("api_path"),
            _property_type(entry["value"]).alias("api_type"),
            F.array_contains(required, entry["key"]).eqNullSafe(True).alias("required"),
        )

    return F.transform(F.map_entries(definition["properties"]), build_path)


def _prefix_paths(paths: Column, prefix: Column) -> Column:
    return F.transform(
        paths, lambda p: p.withField("api_path", F.concat(prefix, p["api_path"]))
    )


def _property_type(property_schema: Column) -> Column:
    """Return a property's type name, formatting arrays as `array<T>` at any nesting depth."""

    def get_type_name(schema: Column) -> Column:
        ref_name = F.substring_index(jv.only_text(schema["$ref"]), "/", -1)
        return F.coalesce(jv.only_text(schema["type"]), ref_name, F.lit("unknown"))

    def build_level(depth: Column, schema: Column) -> Column:
        return F.struct(
            depth.alias("depth"),
            get_type_name(schema).alias("name"),
            schema["items"].alias("items"),
        )

    def unwrap_array(acc: Column, _: Column) -> Column:
        next_level = build_level(
            acc["depth"] + 1, acc["items"].try_cast(_PROPERTY_SCHEMA)
        )
        return F.when(acc["name"] == "array", next_level).otherwise(acc)

    def format_type(innermost: Column) -> Column:
        prefix, suffix = (
            F.repeat(F.lit(token), innermost["depth"]) for token in ("array<", ">")
        )
        return F.concat(prefix, innermost["name"], suffix)

    # Each nested level opens a JSON object, so splitting on "{" gives at least one step per level.
    steps = F.split(F.coalesce(F.to_json(property_schema["items"]), F.lit("")), r"\{")
    return F.aggregate(
        steps, build_level(F.lit(0), property_schema), unwrap_array, format_type
    )
