"""Read JSON Lines files in which many rows repeat the same long seen-in lists."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fieldatlas.layout import INVENTORY_COLUMNS, SEEN_IN_ARRAY_COLUMNS, build_schema
from fieldatlas.operators.joins import salted_join
from fieldatlas.storage import materialize, settings

# These two keys delimit the lists. JSON escapes quotes, so neither can occur in a string value.
_LISTS_START_KEY = f',"{SEEN_IN_ARRAY_COLUMNS[0]}":'
_KEY_AFTER_LISTS = (
    f',"{INVENTORY_COLUMNS[INVENTORY_COLUMNS.index(SEEN_IN_ARRAY_COLUMNS[-1]) + 1]}":'
)

# Lists up to this size are parsed inline.
_LONG_LIST_BYTES = 16 << 10

# Repeated lists compress so well that bin-packing files by size would produce too few tasks.
_ONE_FILE_PER_TASK_SETTINGS = {"spark.sql.files.openCostInBytes": "1g"}


def read_long_lines(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read JSON Lines files whose keys follow the layout's column order.

    Long lists are eagerly extracted from their lines, deduplicated, parsed once and joined back to
    their rows. Only files that contain short lines are scanned a second time.
    """
    lines_df = spark.read.text(path)
    file_name = F.col("_metadata.file_name")
    with settings(spark, _ONE_FILE_PER_TASK_SETTINGS):
        fragments_df = materialize(_pieces(lines_df), "long-lines")
    is_long = F.isnotnull("digest")
    file_name_aggs = (
        F.collect_set(F.when(condition, F.col("file")))
        for condition in (is_long, ~is_long)
    )
    long_line_files, short_line_files = map(
        set, fragments_df.agg(*file_name_aggs).first()
    )

    text = F.col("text").cast("string")
    lists_json = F.concat(F.lit("{"), text, F.lit("}"))
    lists_df = fragments_df.filter(is_long & F.isnull("line_id"))
    stripped_lines_df = fragments_df.filter(F.isnotnull("line_id"))
    long_rows_df = salted_join(
        _parse_json_column(stripped_lines_df, text, schema, "digest").drop(
            *SEEN_IN_ARRAY_COLUMNS
        ),
        _parse_json_column(
            lists_df, lists_json, build_schema(SEEN_IN_ARRAY_COLUMNS), "digest"
        ),
        "digest",
        counts=lists_df,
    )
    short_lines_df = lines_df.filter(
        file_name.isin(long_line_files & short_line_files) & ~_has_long_lists()
    )
    short_rows_df = _parse_json_column(
        short_lines_df.filter(F.col("value").rlike(r"\S")), F.col("value"), schema
    )
    other_files_df = (
        spark.read.schema(schema)
        .json(path, mode="FAILFAST")
        .filter(~file_name.isin(long_line_files))
    )
    return long_rows_df.select(*schema.names).union(short_rows_df).union(other_files_df)


def _pieces(lines_df: DataFrame) -> DataFrame:
    """Return a row per long line (without its lists), distinct list text and file with short lines.

    Only the first kind of row has a `line_id`, so the other two are deduplicated by partial
    aggregation before the shuffle. `digest` is the join key between a line and its lists.
    """
    list_bytes = F.substring(
        F.col("value").cast("binary"),
        F.octet_length(_line_prefix()) + 2,
        _list_byte_length() - 1,
    )
    split_columns = {
        "line_id": F.monotonically_increasing_id(),
        "rest": _line_without_lists(),
        "lists": list_bytes,
    }
    flagged_df = lines_df.select(
        "value", "_metadata.file_name", _has_long_lists().alias("is_long")
    )
    split_df = flagged_df.withColumns(
        {
            name: F.when(F.col("is_long"), column)
            for name, column in split_columns.items()
        }
    )
    null = F.lit(None)
    stacked = F.stack(F.lit(2), "file_name", "line_id", "rest", null, null, "lists")
    hashed_df = split_df.withColumn(
        "digest", F.when(F.col("is_long"), F.xxhash64("lists"))
    )
    fragments_df = hashed_df.select("digest", stacked.alias("file", "line_id", "text"))
    return fragments_df.groupBy(*fragments_df.columns).count()


def _line_prefix() -> Column:
    return F.substring_index("value", _LISTS_START_KEY, 1)


def _line_without_lists() -> Column:
    suffix = F.substring_index("value", _KEY_AFTER_LISTS, -1)
    return F.concat(_line_prefix(), F.lit(_KEY_AFTER_LISTS), suffix).cast("binary")


def _list_byte_length() -> Column:
    """Return the byte count from the first delimiter key to the second; negative if one is missing."""
    return F.octet_length("value") - F.octet_length(_line_without_lists())


def _has_long_lists() -> Column:
    return (F.octet_length("value") > _LONG_LIST_BYTES) & (
        _list_byte_length() > _LONG_LIST_BYTES
    )


def _parse_json_column(
    df: DataFrame, json_col: Column, schema: StructType, *passthrough_cols: str
) -> DataFrame:
    parsed = F.from_json(json_col, schema, {"mode": "FAILFAST"})
    return df.select(*passthrough_cols, parsed.alias("parsed")).select(
        *passthrough_cols, "parsed.*"
    )
