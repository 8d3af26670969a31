"""Profile the raw explore documents, including content that is not loaded into the inventory.

Each function expects one response per (model, explore) pair, as returned by
`responses.get_latest_responses`, and reports results using the requested names.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldatlas.functions import json_values as jv
from fieldatlas.layout import FIELD_ARRAYS, EXPLORE_KEY
from fieldatlas.operators.documents import STRICT, ParseOptions, explode_field_arrays
from fieldatlas.operators.listing import enumerate_pairs
from fieldatlas.operators.records import project_fields
from fieldatlas.operators.validation import OK, validate_documents

_READING_WITH_DETAILS = ParseOptions(
    extra_keys=("drill_fields", "enumerations", "filters", "map_layer")
)


def extract_attributes(
    responses: DataFrame, keys_by_column: Mapping[str, str]
) -> DataFrame:
    """Extract top-level string attributes into columns; missing or non-string values become null.

    `keys_by_column` maps output columns to JSON keys. The `parsed` column indicates whether the
    payload is a JSON object.
    """
    json = F.col("json")
    values = jv.get_json_field(
        json, data_type=jv.build_object_type(dict.fromkeys(keys_by_column.values()))
    )
    return jv.with_json_object(responses, "payload").select(
        *EXPLORE_KEY,
        json.isNotNull().alias("parsed"),
        *(
            jv.only_text(values[key]).alias(column)
            for column, key in keys_by_column.items()
        ),
    )


def compute_array_sizes(responses: DataFrame) -> DataFrame:
    """Return the sizes of each response's four field arrays and its joins array.

    The sizes are null if the payload is not a JSON object.
    """
    json = F.col("json")
    paths = {f"n_{name}": f"fields.{name}" for name in FIELD_ARRAYS} | {
        "n_joins": "joins"
    }
    return jv.with_json_object(responses, "payload").select(
        *EXPLORE_KEY,
        *(
            F.when(json.isNotNull(), jv.array_length(json, path)).alias(column)
            for column, path in paths.items()
        ),
    )


def explore_profile(responses: DataFrame) -> DataFrame:
    """Return `compute_array_sizes` for the responses that are JSON objects, valid or not."""
    return compute_array_sizes(responses).filter(F.col("n_joins").isNotNull())


def find_identity_conflicts(responses: DataFrame, listing: DataFrame) -> DataFrame:
    """Find documents that are unlisted or have a mismatched explore, model or project name."""
    document_names = extract_attributes(
        responses,
        {"own_name": "name", "own_model": "model_name", "own_project": "project_name"},
    ).filter("parsed")
    listed_project = F.col("project_name")
    compared = (
        document_names.join(
            enumerate_pairs(listing).distinct(), list(EXPLORE_KEY), "left"
        )
        .groupBy(*document_names.columns)
        .agg(
            F.bool_and(listed_project.isNull()).alias("unlisted"),
            F.bool_and(listed_project != F.col("own_project")).alias("other_project"),
        )
    )

    def build_issue(name: str, condition: Column, actual_value: Column) -> Column:
        return F.when(
            condition, F.struct(F.lit(name).alias("issue"), actual_value.alias("found"))
        )

    issues = F.array(
        build_issue("unlisted", F.col("unlisted"), F.lit(None).cast("string")),
        build_issue(
            "other_name", F.col("own_name") != F.col("explore_name"), F.col("own_name")
        ),
        build_issue(
            "other_model", F.col("own_model") != F.col("model_name"), F.col("own_model")
        ),
        build_issue("other_project", F.col("other_project"), F.col("own_project")),
    )
    return compared.select(*EXPLORE_KEY, F.inline(F.array_compact(issues)))


def category_mismatches(responses: DataFrame) -> DataFrame:
    """Find fields in valid documents whose category does not match their source array."""
    expected_categories = F.map_from_arrays(
        F.lit(list(FIELD_ARRAYS)), F.lit(list(FIELD_ARRAYS.values()))
    )
    return (
        project_fields(_explode_valid_fields(responses), ["field_name", "category"])
        .filter(~F.col("category").eqNullSafe(expected_categories[F.col("array_name")]))
        .select(*EXPLORE_KEY, "array_name", "position", "field_name", "category")
    )


def nested_field_details(responses: DataFrame) -> DataFrame:
    """Return one row per drill field, enumeration, measure filter and map layer in valid documents."""

    def build_details(
        elements: Column, name_key: str | None = None, value_key: str | None = None
    ) -> Column:
        def build_detail(element: Column) -> Column:
            value = (
                jv.only_text(element[value_key])
                if value_key
                else F.lit(None).cast("string")
            )
            name = jv.only_text(element[name_key] if name_key else element)
            return F.struct(name.alias("name"), value.alias("value"))

        return F.transform(elements, build_detail)

    def build_object_details(key: str, *nested_keys: str) -> Column:
        return build_details(
            field[key].try_cast(f"array<{jv.build_object_type(nested_keys)}>"),
            *nested_keys,
        )

    field = F.col("field")
    map_layer = field["map_layer"].try_cast(jv.build_object_type(["name"]))
    details_by_kind = {
        "drill_fields": build_details(field["drill_fields"].try_cast("array<variant>")),
        "enumerations": build_object_details("enumerations", "label", "value"),
        "filters": build_object_details("filters", "field", "condition"),
        "map_layer": build_details(F.array_compact(F.array(map_layer)), "name"),
    }
    details_map = F.map_from_arrays(
        F.lit(list(details_by_kind)), F.array(*details_by_kind.values())
    )
    field_key = (*EXPLORE_KEY, "field_name")
    return (
        project_fields(
            _explode_valid_fields(responses, _READING_WITH_DETAILS), ["field_name"]
        )
        .select(*field_key, F.explode(details_map).alias("kind", "details"))
        .select(*field_key, "kind", F.posexplode("details").alias("position", "detail"))
        .select(*field_key, "kind", "position", "detail.*")
    )


def observed_attributes(responses: DataFrame, baseline: DataFrame) -> DataFrame:
    """Count the keys found in field objects and flag whether each is in the spec and the output."""
    observed = (
        _explode_field_entries(responses, value_type="struct<>")
        .groupBy(F.col("key").alias("attribute"))
        .agg(
            F.count("*").alias("n_fields"),
            F.count_distinct("fetch_id").alias("n_explores"),
        )
    )
    prefix_pattern = rf"\Afields\.({'|'.join(FIELD_ARRAYS)})\[\]\."
    declared = (
        baseline.filter(F.col("api_path").rlike(prefix_pattern))
        .groupBy(F.regexp_replace("api_path", prefix_pattern, "").alias("attribute"))
        .agg(F.bool_or(F.col("output_column").isNotNull()).alias("mapped"))
    )
    return observed.join(declared, "attribute", "left").select(
        *observed.columns,
        F.col("mapped").isNotNull().alias("in_spec"),
        F.col("mapped").eqNullSafe(True).alias("in_output"),
    )


def profile_attribute_types(responses: DataFrame, baseline: DataFrame) -> DataFrame:
    """Count each field attribute's values by JSON type, alongside its declared type."""
    type_counts = (
        _explode_field_entries(responses, value_type="variant")
        .groupBy("array_name", "key", jv.json_type(F.col("value")).alias("json_type"))
        .agg(F.count("*").alias("n_values"))
    )
    api_path = F.format_string("fields.%s[].%s", "array_name", "key")
    declared = baseline.select("api_path", F.col("api_type").alias("declared_type"))
    return type_counts.select(api_path.alias("api_path"), "json_type", "n_values").join(
        declared, "api_path", "left"
    )


def _explode_valid_fields(
    responses: DataFrame, options: ParseOptions = STRICT
) -> DataFrame:
    documents = validate_documents(responses, options)
    return explode_field_arrays(
        documents, F.when(F.col("status") == OK, F.col("field_arrays"))
    )


def _explode_field_entries(responses: DataFrame, value_type: str) -> DataFrame:
    """Explode each field object into `key` and `value` rows, including those in invalid documents."""
    data_type = f"array<map<string, {value_type}>>"
    field_arrays = F.array(
        *(
            jv.get_json_field(F.col("json"), f"fields.{name}", data_type)
            for name in FIELD_ARRAYS
        )
    )
    fields = explode_field_arrays(
        jv.with_json_object(responses, "payload"), field_arrays
    )
    return fields.select("fetch_id", "array_name", F.explode("field"))
