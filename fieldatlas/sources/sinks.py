"""Write an inventory to JSON Lines, CSV, Parquet or a warehouse table, and read it back."""

from __future__ import annotations

import itertools
import logging
from collections.abc import Collection, Mapping
from enum import Enum

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from fieldatlas.functions.json_values import get_json_rendered_columns
from fieldatlas.layout import COLUMN_SPECS, INVENTORY_SCHEMA, ColumnKind
from fieldatlas.operators.listing import filter_pairs
from fieldatlas.sources.long_lines import read_long_lines
from fieldatlas.sources.replacement import replace_table, replacing
from fieldatlas.storage import change_extension, literal_glob

logger = logging.getLogger(__name__)

# RFC 4180 quoting. Spark's defaults would trim values and treat backslash and NUL as escapes.
_CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Spark reads zstd text out of the box, but Hadoop's codec needs a native library to write it.
_ZSTD_CODEC = "org.apache.parquet.hadoop.codec.ZstandardCodec"

# Options that behave the same in Spark's text and JSON writers.
_JSON_LINES_OPTIONS = frozenset({"compression", "lineSep", "maxRecordsPerFile"})

_NULLABLE_TEXT_COLUMNS = frozenset(
    spec.column for spec in COLUMN_SPECS if spec.kind is ColumnKind.OPTIONAL_TEXT
)


class Format(Enum):
    """An output format. The target is a catalog table name for `TABLE` and a path otherwise."""

    JSONL = "jsonl"
    CSV = "csv"
    PARQUET = "parquet"
    TABLE = "table"

    @classmethod
    def named(cls, name: Format | str) -> Format:
        """Look up a format by case-insensitive name. `bq` and `bigquery` are aliases of `table`."""
        if isinstance(name, cls):
            return name
        formats_by_name = {member.value: member for member in cls} | {
            "bq": cls.TABLE,
            "bigquery": cls.TABLE,
        }
        if name.lower() not in formats_by_name:
            raise ValueError(
                f"No output format is called {name!r}; use one of {', '.join(formats_by_name)}"
            )
        return formats_by_name[name.lower()]


def write_inventory(
    df: DataFrame,
    target: str,
    format: Format | str = Format.JSONL,
    is_empty: bool | None = None,
    **options: str,
) -> bool:
    """Overwrite `target` with `df` and return whether the write took place.

    A failed write leaves the existing data in place; see `sources.replacement`.

    If `df` is empty, Parquet and table targets are left unchanged, since an empty result is far
    more often a failed run than an empty server; JSON Lines and CSV targets are emptied. Pass
    `is_empty`, if known, to skip the check. `options` are passed to Spark's writer; for a table,
    `path` sets its location and `provider` its data source.

    JSON Lines also supports `compression="zstd"`. Unlike gzip, its window is large enough to match
    a long seen-in list in the previous line. Lists may be pre-rendered as JSON if
    `supports_rendered_lists` is true.
    """
    format = Format.named(format)
    skip_if_empty = format in (Format.PARQUET, Format.TABLE)
    if skip_if_empty and (df.isEmpty() if is_empty is None else is_empty):
        logger.warning("No rows to write: %s is left as it is", target)
        return False

    if format is Format.TABLE:
        replace_table(df, target, **options)
        return True
    with replacing(df.sparkSession, target) as output_dir:
        if format is Format.PARQUET:
            df.write.options(**options).parquet(output_dir, "append")
        elif format is Format.JSONL:
            _write_json_lines(df, output_dir, **options)
        else:
            json_arrays = {
                f.name: F.to_json(f.name) for f in df.schema if _is_array_field(f)
            }
            df.withColumns(json_arrays).write.options(**_CSV_DIALECT | options).csv(
                output_dir, "append"
            )
    return True


def supports_rendered_lists(format: Format, options: Mapping[str, str]) -> bool:
    """Return whether `write_inventory` gives the same output for lists pre-rendered as JSON."""
    return format is Format.CSV or (
        format is Format.JSONL and options.keys() <= _JSON_LINES_OPTIONS
    )


def read_inventory(
    spark: SparkSession,
    source: str,
    format: Format | str = Format.JSONL,
    schema: StructType = INVENTORY_SCHEMA,
    model: str | None = None,
    explore: str | None = None,
    long_lists: bool = False,
) -> DataFrame:
    """Read the output of `write_inventory`, optionally filtered by model or explore name.

    A malformed row fails the read; use `operators.exports` to recover corrupt JSON Lines. CSV
    stores both null and "" as an empty cell, which is read as null in nullable columns and as "" in
    the others.

    Set `long_lists` for JSON Lines written by a run that `has_long_lists`. It returns the same
    rows, but scans the files eagerly so that each long list is parsed only once.
    """
    format = Format.named(format)
    reader = spark.read.schema(schema)
    if format is Format.TABLE:
        df = spark.table(source).to(schema)
    elif format is Format.PARQUET:
        df = reader.parquet(literal_glob(source))
    elif format is Format.JSONL and long_lists:
        df = read_long_lines(spark, literal_glob(source), schema)
    elif format is Format.JSONL:
        df = reader.json(literal_glob(source), mode="FAILFAST")
    else:
        df = _read_csv(spark, literal_glob(source), schema)
    return filter_pairs(df, model, explore)


def write_report(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet directory `path` with `df`, even if it is empty, and read it back."""
    with replacing(df.sparkSession, path) as output_dir:
        df.write.parquet(output_dir, "append")
    return df.sparkSession.read.schema(df.schema).parquet(literal_glob(path))


def _is_array_field(field: StructField) -> bool:
    return isinstance(field.dataType, ArrayType)


def _write_json_lines(df: DataFrame, folder: str, **options: str) -> None:
    if options.get("compression") == "zstd":
        options["compression"] = _ZSTD_CODEC
    rendered_cols = get_json_rendered_columns(df)
    if not rendered_cols:
        df.write.options(**options).json(folder, "append", ignoreNullFields=False)
        return
    df.select(_to_json_line(df, rendered_cols)).write.options(**options).mode(
        "append"
    ).text(folder)
    change_extension(df.sparkSession, folder, ".txt", ".json")


def _to_json_line(df: DataFrame, rendered_cols: Collection[str]) -> Column:
    """Serialize each row as a JSON object, inserting the values of `rendered_cols` verbatim."""
    fragments = []
    for is_rendered, names in itertools.groupby(
        df.columns, lambda name: name in rendered_cols
    ):
        if is_rendered:
            for name in names:
                fragments += [
                    F.lit(","),
                    F.lit(f'"{name}":'),
                    F.coalesce(name, F.lit("null")),
                ]
        else:
            # Strip the braces as binary to avoid counting the characters between them.
            json_bytes = F.to_json(
                F.struct(*names), {"ignoreNullFields": "false"}
            ).cast("binary")
            fragments += [
                F.lit(","),
                F.substring(json_bytes, 2, F.length(json_bytes) - 2).cast("string"),
            ]
    return F.concat(F.lit("{"), *fragments[1:], F.lit("}"))


def _read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read columns as strings by header name, to support either layout, then cast to `schema`."""

    def cast_column(field: StructField) -> Column:
        column = F.col(field.name)
        if _is_array_field(field):
            return F.from_json(column, field.dataType, {"mode": "FAILFAST"})
        if field.dataType == StringType() and field.name not in _NULLABLE_TEXT_COLUMNS:
            return F.coalesce(column, F.lit(""))
        return column.cast(field.dataType)

    header = (
        spark.read.text(path).filter(F.col("_metadata.file_block_start") == 0).first()
    )
    column_names = header.value.split(",") if header else schema.names
    reader = spark.read.schema(
        StructType([StructField(n, StringType()) for n in column_names])
    )
    raw_df = reader.options(**_CSV_DIALECT).csv(
        path, multiLine=True, enforceSchema=False, mode="FAILFAST"
    )
    return raw_df.select(*(cast_column(field).alias(field.name) for field in schema))
