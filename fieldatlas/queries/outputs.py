"""Queries that export the stored inventory or reload previous exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fieldatlas.layout import COLUMN_SPECS, ColumnSpec, ColumnKind
from fieldatlas.plans.publish import Sink, publish, write_and_reload
from fieldatlas.plans.reload import run_reload
from fieldatlas.queries.defaults import RUN_TIME
from fieldatlas.queries.sql_parts import (
    RECORD_COLUMNS_SQL,
    is_string_array,
    csv_round_trip_sql,
    cast_attribute_sql,
)
from fieldatlas.sources.tables import EXPORT_LINES, STORED_FIELDS
from fieldatlas.storage import new_scratch_path, new_scratch_table


def scan_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload a JSON Lines export into the current schema, quarantining corrupt records."""
    lines_df = EXPORT_LINES.read(spark, data_dir)
    return run_reload(
        lines_df, new_scratch_path(spark, "quarantine"), extracted_at=RUN_TIME
    ).records


def _type_check_sql(attribute: ColumnSpec) -> str:
    json_type_sql = f"json_type(line, '$.{attribute.column}')"
    condition = {
        ColumnKind.OPTIONAL_TEXT: f"{json_type_sql} IN ('VARCHAR', 'NULL')",
        ColumnKind.FLAG: f"{json_type_sql} = 'BOOLEAN'",
        ColumnKind.COUNT: f"{json_type_sql} IN ('BIGINT', 'UBIGINT')",
        ColumnKind.TEXT_LIST: is_string_array("line", attribute.column),
    }.get(attribute.kind, f"{json_type_sql} = 'VARCHAR'")
    return f"({json_type_sql} IS NULL OR {condition})"


SCAN_INVENTORY_SQL = f"""
WITH lines AS (SELECT line_id, try_cast(line_text AS JSON) AS line FROM export_lines)
SELECT * EXCLUDE (line) REPLACE (coalesce(line ->> '$.extracted_at', '{RUN_TIME}') AS extracted_at)
FROM (
    SELECT line, line_id,
        {", ".join(f"{cast_attribute_sql('line', a.column, a)} AS {a.column}" for a in COLUMN_SPECS)}
    FROM lines
    WHERE list_has_all(json_keys(line),
            ['project_name', 'model_name', 'explore_name', 'field_name', 'category', 'field_type'])
        AND {" AND ".join(map(_type_check_sql, COLUMN_SPECS))})"""


def sink_jsonl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the stored inventory as JSON Lines, including null fields, and read it back."""
    return write_and_reload(
        STORED_FIELDS.read(spark, data_dir), _folder(spark, "jsonl")
    )


SINK_JSONL_SQL = f"SELECT {RECORD_COLUMNS_SQL} FROM stored_fields"


def sink_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the stored inventory as CSV, serializing array columns as JSON, and read it back."""
    return write_and_reload(STORED_FIELDS.read(spark, data_dir), _folder(spark, "csv"))


SINK_CSV_SQL = f"SELECT {RECORD_COLUMNS_SQL} FROM {csv_round_trip_sql('stored_fields')}"


def sink_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the stored inventory as Parquet with its declared types, and read it back."""
    return write_and_reload(
        STORED_FIELDS.read(spark, data_dir), _folder(spark, "parquet")
    )


SINK_PARQUET_SQL = SINK_JSONL_SQL


def sink_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the stored inventory into a warehouse table, and read it back."""
    return write_and_reload(STORED_FIELDS.read(spark, data_dir), _table(spark, "table"))


SINK_TABLE_SQL = SINK_JSONL_SQL


def sink_dispatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the stored inventory using unnormalized format names and return control totals."""
    sinks = [
        _folder(spark, format_name)
        for format_name in ("JSONL", "Csv", "parquet", "xml")
    ]
    return publish(STORED_FIELDS.read(spark, data_dir), [*sinks, _table(spark, "BQ")])


SINK_DISPATCH_SQL = """
SELECT unnest(['JSONL', 'Csv', 'parquet', 'BQ']) AS format, true AS accepted, count(*) AS n_rows,
    coalesce(sum(times_used), 0)::BIGINT AS total_times_used,
    coalesce(sum(len(tags)), 0)::BIGINT AS n_tags,
    coalesce(sum(strlen(concat(description, sql))), 0)::BIGINT AS text_bytes
FROM stored_fields
UNION ALL
SELECT 'xml', false, NULL, NULL, NULL, NULL"""


def _folder(spark: SparkSession, format_name: str) -> Sink:
    return Sink(format_name, new_scratch_path(spark, "export"))


def _table(spark: SparkSession, format_name: str) -> Sink:
    table_name, path = new_scratch_table(spark, "export")
    return Sink(format_name, table_name, {"path": path})
