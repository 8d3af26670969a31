"""Queries that extract the field inventory from the model listing and raw API responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldatlas.layout import (
    FIELD_COLUMNS,
    INVENTORY_SCHEMA,
    ColumnOrigin,
    get_columns_by_origin,
)
from fieldatlas.operators import extraction, records
from fieldatlas.operators.documents import LENIENT, STRICT, ParseOptions
from fieldatlas.operators.drift import Baseline
from fieldatlas.operators.outcomes import REQUESTED_PAIR
from fieldatlas.operators.validation import OK
from fieldatlas.plans.extract import run_acceptance, run_extraction
from fieldatlas.plans.resume import ResumableExtraction
from fieldatlas.plans.spec_first import extract_supported
from fieldatlas.queries.defaults import EXPLORE, JSONL_COMPRESSION, MODEL, RUN_TIME
from fieldatlas.queries.sql_parts import (
    DOCUMENTS_CTE,
    GRAIN_COLUMNS_SQL,
    INVENTORY_COLUMNS_SQL,
    RECORD_COLUMNS_SQL,
    enriched_sql,
    csv_round_trip_sql,
    unenriched_sql,
)
from fieldatlas.sources.sinks import Format, read_inventory
from fieldatlas.sources.tables import (
    API_SPECS,
    EXPLORE_DOCS,
    MODEL_LISTING,
    SPEC_BASELINE,
    STORED_FIELDS,
)
from fieldatlas.storage import new_scratch_path

_CONTEXT_COLUMNS = get_columns_by_origin(ColumnOrigin.DOCUMENT)


def field_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main job: extract all listed explores, add seen-in columns and write JSON Lines."""
    return _extract_and_reload(
        spark, data_dir, Format.JSONL, compression=JSONL_COMPRESSION
    )


FIELD_INVENTORY_SQL = f"WITH {DOCUMENTS_CTE} {enriched_sql('listed_records')}"


def field_inventory_one_model(
    spark: SparkSession, data_dir: str, model: str = MODEL
) -> DataFrame:
    """Extract one model to CSV. The seen-in columns cover only that model."""
    return _extract_and_reload(spark, data_dir, Format.CSV, model=model)


FIELD_INVENTORY_ONE_MODEL_SQL = f"""
WITH {DOCUMENTS_CTE}, chosen AS (FROM {csv_round_trip_sql("listed_records")} WHERE model_name = '{MODEL}')
{enriched_sql("chosen")}"""


def field_inventory_one_explore_name(
    spark: SparkSession, data_dir: str, explore: str = EXPLORE
) -> DataFrame:
    """Extract the named explore from every model that lists it and write Parquet."""
    return _extract_and_reload(spark, data_dir, Format.PARQUET, explore=explore)


FIELD_INVENTORY_ONE_EXPLORE_NAME_SQL = f"""
WITH {DOCUMENTS_CTE}, chosen AS (FROM listed_records WHERE requested_explore = '{EXPLORE}')
{enriched_sql("chosen")}"""


def extract_and_accept(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract, write, reload and reconcile the inventory, then accept or reject each model."""
    output_path = new_scratch_path(spark, "inventory")
    listing_df, responses_df = _read_inputs(spark, data_dir)
    return run_acceptance(
        listing_df, responses_df, output_path, RUN_TIME, compression=JSONL_COMPRESSION
    )


EXTRACT_AND_ACCEPT_SQL = f"""
WITH {DOCUMENTS_CTE},
repeated AS (
    SELECT model_name, count(*) AS n
    FROM (SELECT {GRAIN_COLUMNS_SQL} FROM listed_records GROUP BY ALL HAVING count(*) > 1) GROUP BY ALL),
models AS (
    SELECT model_name, count(DISTINCT explore_name) AS n_pairs,
        count(DISTINCT explore_name) FILTER (NOT is_valid) AS n_failed,
        sum(n_fields)::BIGINT AS n_expected
    FROM listed GROUP BY ALL)
SELECT models.*, n_expected AS n_rows, 0::BIGINT AS n_differences,
    coalesce(n, 0) AS n_duplicate_keys, n_failed = 0 AND n IS NULL AS accepted
FROM models LEFT JOIN repeated USING (model_name)"""


def resume_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a partial extraction, resume it to completion in a second run, and return all rows."""
    output_dir = new_scratch_path(spark, "extraction")
    listing_df, responses_df = _read_inputs(spark, data_dir)
    initial_run = ResumableExtraction(spark, output_dir, n_slices=1024)
    initial_run.run(listing_df, responses_df, max_slices=1, extracted_at=RUN_TIME)
    resumed_run = ResumableExtraction(spark, output_dir, n_slices=2)
    resumed_run.run(listing_df, responses_df)
    return resumed_run.records()


RESUME_EXTRACTION_SQL = f"WITH {DOCUMENTS_CTE} SELECT {INVENTORY_COLUMNS_SQL} FROM {unenriched_sql('listed_records')}"


def spec_driven_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract only the attributes and arrays that the latest readable API spec still supports."""
    baseline = Baseline.from_table(SPEC_BASELINE.read(spark, data_dir))
    snapshots_df = API_SPECS.read(spark, data_dir)
    return extract_supported(
        *_read_inputs(spark, data_dir), snapshots_df, baseline, RUN_TIME
    )


def extract_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the field records of all listed explores, without seen-in enrichment."""
    documents_df = _load_documents(spark, data_dir)
    return extraction.extract_fields(
        documents_df, RUN_TIME, most_copies=_get_max_listed_count(spark, data_dir)
    )


EXTRACT_FIELDS_SQL = (
    f"WITH {DOCUMENTS_CTE} SELECT {RECORD_COLUMNS_SQL} FROM listed_records"
)


def extract_fields_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract field records, treating JSON nulls as missing keys.

    The `rescued` column flags the rows that strict parsing would have dropped.
    """
    documents_df = _load_documents(spark, data_dir, LENIENT)
    return extraction.extract_fields(
        documents_df, RUN_TIME, ["rescued"], _get_max_listed_count(spark, data_dir)
    )


def explore_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the explore-level columns shared by all records of each extracted explore."""
    valid_df = _load_documents(spark, data_dir).filter(F.col("status") == OK)
    return records.with_explore_context(valid_df).select(
        *REQUESTED_PAIR, *_CONTEXT_COLUMNS
    )


EXPLORE_CONTEXT_SQL = f"""
WITH {DOCUMENTS_CTE}
SELECT model_name, requested_explore, {", ".join(_CONTEXT_COLUMNS)}
FROM contexts SEMI JOIN listed USING (fetch_id)"""


def flatten_explores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each extracted explore into one row per field.

    Positions are assigned in this order: dimensions, measures, filters, parameters.
    """
    flattened_df = records.flatten_explores(_load_documents(spark, data_dir))
    projected_df = records.project_fields(flattened_df, ["field_name"])
    return projected_df.select("model_name", "explore_name", "position", "field_name")


FLATTEN_EXPLORES_SQL = f"""
WITH {DOCUMENTS_CTE}
SELECT model_name, explore_name,
    (row_number() OVER (PARTITION BY fetch_id ORDER BY
        list_position(['dimensions', 'measures', 'filters', 'parameters'], array_name), r.position
    ) - 1)::INT AS position,
    field_name
FROM requested_records r SEMI JOIN listed USING (fetch_id)"""


def project_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each field object to its 30 columns, renaming, casting and filling defaults."""
    flattened_df = records.flatten_explores(_load_documents(spark, data_dir))
    return records.project_fields(flattened_df).select(
        "model_name", "explore_name", *FIELD_COLUMNS
    )


PROJECT_FIELDS_SQL = f"""
WITH {DOCUMENTS_CTE}
SELECT model_name, explore_name, {", ".join(FIELD_COLUMNS)}
FROM requested_records SEMI JOIN listed USING (fetch_id)"""


def stamp_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set the run timestamp and current schema version on the stored rows."""
    return records.add_run_metadata(STORED_FIELDS.read(spark, data_dir), RUN_TIME)


STAMP_METADATA_SQL = f"""
SELECT * REPLACE ('{RUN_TIME}' AS extracted_at, '1.1.0' AS schema_version)
FROM (SELECT {RECORD_COLUMNS_SQL} FROM stored_fields)"""


def extraction_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listed explore's status: ok, empty, invalid, malformed or fetch_error."""
    return extraction.extraction_status(_load_documents(spark, data_dir))


EXTRACTION_STATUS_SQL = f"""
WITH {DOCUMENTS_CTE} SELECT DISTINCT model_name, explore_name, fetch_id, status, n_fields FROM listed"""


def resolve_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the project that defines each field and flag imported fields."""
    documents_df = _load_documents(spark, data_dir, extraction.WITH_FIELD_PROJECT)
    return extraction.resolve_project(
        documents_df, _get_max_listed_count(spark, data_dir)
    )


RESOLVE_PROJECT_SQL = f"""
WITH {DOCUMENTS_CTE}
SELECT *, project_name <> explore_project AS is_imported
FROM (
    SELECT
        if(json_type(field, '$.project_name') = 'VARCHAR' AND (field ->> '$.project_name') <> '',
            field ->> '$.project_name', r.project_name) AS project_name,
        model_name, explore_name, field_name, r.project_name AS explore_project
    FROM listed_records r)"""


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row of summary metrics for a full extraction."""
    return extraction.run_summary(_load_documents(spark, data_dir))


RUN_SUMMARY_SQL = f"""
WITH {DOCUMENTS_CTE}
SELECT (SELECT count(*) FROM listed) AS n_pairs,
    (SELECT count(*) FROM listed WHERE NOT is_valid) AS n_failed,
    count(*) AS n_rows, count(DISTINCT ({GRAIN_COLUMNS_SQL})) AS n_grain_keys,
    count(DISTINCT field_name) AS n_definitions, count(DISTINCT model_name) AS n_models,
    count(DISTINCT (model_name, explore_name)) AS n_explores,
    count(DISTINCT project_name) AS n_projects
FROM listed_records"""


def _read_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return MODEL_LISTING.read(spark, data_dir), EXPLORE_DOCS.read(spark, data_dir)


def _get_max_listed_count(spark: SparkSession, data_dir: str) -> int:
    return extraction.most_listed(MODEL_LISTING.read(spark, data_dir))


def _load_documents(
    spark: SparkSession, data_dir: str, parse_options: ParseOptions = STRICT
) -> DataFrame:
    return extraction.get_listed_documents(
        *_read_inputs(spark, data_dir), reading=parse_options
    )


def _extract_and_reload(
    spark: SparkSession, data_dir: str, output_format: Format, **options: str
) -> DataFrame:
    output_path = new_scratch_path(spark, "inventory")
    listing_df, responses_df = _read_inputs(spark, data_dir)
    result = run_extraction(
        listing_df,
        responses_df,
        output_path,
        output_format,
        extracted_at=RUN_TIME,
        **options,
    )
    if not result.written:
        return spark.createDataFrame([], INVENTORY_SCHEMA)
    return read_inventory(
        spark, output_path, output_format, long_lists=result.has_long_lists
    )
