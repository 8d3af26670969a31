"""Helpers for parsing loosely typed JSON as VARIANT.

A typed `from_json` cannot distinguish a missing key from an explicit null, or the number 5 from the
string "5". VARIANT preserves both distinctions: a missing key is SQL null and JSON null is a value.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from json import dumps

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_BODY_PATH = "$[1]"
_RENDERED_METADATA_KEY = "rendered_as_json"

_CHARSET_ERROR_MESSAGE = (
    "This JVM's default charset is not UTF-8, so reading JSON would damage non-ASCII text."
    " Start Spark with LC_ALL=C.UTF-8 or with -Dfile.encoding=UTF-8."
)

# Strings that can be coerced to a boolean and to an integer, respectively.
_BOOLEAN_PATTERN = r"(?i)\A(true|false|t|f|yes|no|y|n|on|off|1|0)\z"
_INTEGER_PATTERN = r"\A\s*([+-]?[0-9]+)(\.0+)?\s*\z"

# String representations of the falsy JSON values other than null and "".
_FALSY_JSON_STRINGS = ("false", "0", "0.0", "-0.0", "[]", "{}")


def prevent_pushdown(value: Column) -> Column:
    """Wrap an expensive top-level column so that downstream filters do not recompute it.

    Spark pushes a filter below a projection by inlining the projected expression once per
    reference. It never pushes a filter below a generator whose output the filter references.
    """
    return F.explode(F.array(value))


def with_json_object(df: DataFrame, text_col: str) -> DataFrame:
    """Add a `json` column: the parsed `text_col` if it is exactly one JSON object, else null.

    Read the result with `get_json_field`. This works around three quirks of Spark's parser:

    - It rejects duplicate keys unless a session config allows them, in which case the last wins.
    - It ignores trailing content after the first value. The text is therefore wrapped as
      `[sentinel, text, sentinel, "é"]`, with its hash as sentinel, and both sentinels must match.
    - It decodes with the JVM's default charset. If that corrupts the "é", the job fails.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    sentinel = F.xxhash64(text_col).cast("string")
    wrapped = F.concat(
        F.lit("["), sentinel, F.lit(","), text_col, F.lit(","), sentinel, F.lit(',"é"]')
    )
    json = F.col("json")
    start_sentinel, end_sentinel = (
        F.try_variant_get(json, path, "bigint") for path in ("$[0]", "$[2]")
    )
    is_charset_valid = F.try_variant_get(json, "$[3]", "string") == "é"
    checked_json = F.when(is_charset_valid, json).otherwise(
        F.raise_error(_CHARSET_ERROR_MESSAGE)
    )
    valid_json = F.when(
        (start_sentinel == end_sentinel) & has_object(json), checked_json
    )
    parsed_df = df.withColumn("json", F.try_parse_json(wrapped))
    return parsed_df.withColumn("json", prevent_pushdown(valid_json))


def get_json_field(json: Column, path: str = "", data_type: str = "variant") -> Column:
    """Return the value at a dotted `path`, or null if missing or not castable to `data_type`."""
    return F.try_variant_get(
        json, f"{_BODY_PATH}.{path}" if path else _BODY_PATH, data_type
    )


def has_object(json: Column, path: str = "") -> Column:
    return get_json_field(json, path, "struct<>").isNotNull()


def array_length(json: Column, path: str) -> Column:
    """Return the length of the array at `path` (0 if absent) without copying its elements."""
    return F.coalesce(
        F.array_size(get_json_field(json, path, "array<boolean>")), F.lit(0)
    ).cast("long")


def build_object_type(keys: Iterable[str]) -> str:
    """Build the DDL struct type that extracts `keys` from a JSON object as VARIANT values."""
    return "struct<" + ", ".join(f"`{key}`: variant" for key in keys) + ">"


def string_map_literal(entries: Mapping[str, str]) -> Column:
    """Build a map literal from a single JSON string, avoiding two expressions per entry."""
    return F.from_json(F.lit(dumps(entries)), "map<string, string>")


def rendered(name: str) -> Column:
    """Serialize a column to JSON, with metadata so writers can tell it from a plain string."""
    return F.to_json(name).alias(name, metadata={_RENDERED_METADATA_KEY: True})


def get_json_rendered_columns(df: DataFrame) -> list[str]:
    return [
        field.name for field in df.schema if _RENDERED_METADATA_KEY in field.metadata
    ]


def json_type(value: Column) -> Column:
    """Return the JSON type name: string, boolean, null, array, object or number."""
    schema = F.schema_of_variant(value)
    return (
        F.when(schema == "STRING", "string")
        .when(schema == "BOOLEAN", "boolean")
        .when(schema == "VOID", "null")
        .when(schema.startswith("ARRAY"), "array")
        .when(schema.startswith("OBJECT"), "object")
        .when(schema.isNotNull(), "number")
    )


def is_text(value: Column) -> Column:
    return F.schema_of_variant(value) == "STRING"


def is_text_or_null(value: Column) -> Column:
    return F.is_variant_null(value) | is_text(value)


def is_text_or_blank(value: Column) -> Column:
    return is_text_or_null(value) | value.try_cast("string").isin(*_FALSY_JSON_STRINGS)


def is_falsy(value: Column) -> Column:
    """Return true for null, false, 0, "", [] and {}."""
    return F.when(is_text(value), to_text(value) == "").otherwise(
        is_text_or_blank(value)
    )


def is_boolean(value: Column) -> Column:
    return F.schema_of_variant(value) == "BOOLEAN"


def is_integer(value: Column) -> Column:
    return F.schema_of_variant(value) == "BIGINT"


def is_text_list(value: Column) -> Column:
    return F.forall(value.try_cast("array<variant>"), is_text).eqNullSafe(True)


def is_flag(value: Column) -> Column:
    """Return true for a boolean, the numbers 0 and 1, and strings such as "yes" or "Off"."""
    is_boolean_string = F.when(is_text(value), to_text(value).rlike(_BOOLEAN_PATTERN))
    return is_boolean(value) | is_boolean_string.otherwise(
        _as_double(value).isin(0.0, 1.0)
    ).eqNullSafe(True)


def is_count(value: Column) -> Column:
    """Return true for a 64-bit integer or a value coercible to one: 3.0, "7" or a boolean."""
    is_coercible = (
        F.when(F.schema_of_variant(value) == "DOUBLE", _is_integral(_as_double(value)))
        .when(is_boolean(value), True)
        .otherwise(to_text(value).rlike(_INTEGER_PATTERN) & to_count(value).isNotNull())
    )
    return is_integer(value) | is_coercible.eqNullSafe(True)


def to_text(value: Column) -> Column:
    return value.try_cast("string")


def only_text(value: Column) -> Column:
    """Return the value if it is a JSON string, else null."""
    return F.when(is_text(value), to_text(value))


def to_text_list(value: Column) -> Column:
    return value.try_cast("array<string>")


def to_flag(value: Column) -> Column:
    """Coerce a value that passes `is_flag` to boolean. The cast handles all but "on" and "off"."""
    return F.coalesce(value.try_cast("boolean"), to_text(value).rlike(r"(?i)\Aon\z"))


def to_count(value: Column) -> Column:
    """Coerce a value that passes `is_count` to bigint."""
    digits = F.regexp_extract(to_text(value), _INTEGER_PATTERN, 1)
    return F.coalesce(value.try_cast("bigint"), digits.try_cast("bigint"))


def _as_double(value: Column) -> Column:
    return value.try_cast("double")


def _is_integral(number: Column) -> Column:
    return (number == F.rint(number)) & (number >= -(2.0**63)) & (number < 2.0**63)
