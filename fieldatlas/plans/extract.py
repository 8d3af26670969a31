"""Extraction job: build an enriched inventory and a list of failed explores from documents."""

from __future__ import annotations

import logging
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldatlas.functions.aggregates import coalesce_to_zero, total
from fieldatlas.functions.json_values import get_json_rendered_columns
from fieldatlas.layout import RECORD_COLUMNS
from fieldatlas.operators.documents import STRICT, ParseOptions
from fieldatlas.operators.extraction import (
    get_listed_documents,
    replicate_by_listing_count,
)
from fieldatlas.operators.outcomes import (
    select_failures,
    build_outcomes,
    select_records,
    select_responses,
)
from fieldatlas.operators.records import is_first_of_response, is_record
from fieldatlas.operators.seen_in import enrich_and_count
from fieldatlas.operators.validation import is_valid
from fieldatlas.operators.verification import reconcile_by_model
from fieldatlas.sources.replacement import replace_table
from fieldatlas.sources.sinks import (
    Format,
    read_inventory,
    supports_rendered_lists,
    write_inventory,
    write_report,
)
from fieldatlas.storage import materialize_with_metrics, settings

logger = logging.getLogger(__name__)

# AQE coalesces partitions by shuffle size, which underestimates the work for compressed payloads
# and for rows about to get their seen-in lists. Most cores would sit idle behind a few stragglers.
_SMALL_TASKS = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "4m"}


@dataclass(frozen=True)
class ExtractionResult:
    """Metrics and DataFrames produced by an extraction run.

    The counts include a (model, explore) pair once per occurrence in the listing. `pairs` has one
    row per pair with its status, `failures` the failed pairs, and `records` the rows before seen-in
    enrichment. `has_long_lists` is true if a text output repeats some seen-in lists on many lines.
    """

    n_pairs: int
    n_failed: int
    n_rows: int
    n_definitions: int
    written: bool
    pairs: DataFrame = field(repr=False)
    failures: DataFrame = field(repr=False)
    records: DataFrame = field(repr=False)
    has_long_lists: bool = field(default=False, repr=False)


def run_extraction(
    listing: DataFrame,
    responses: DataFrame,
    output: str,
    format: Format | str = Format.JSONL,
    model: str | None = None,
    explore: str | None = None,
    *,
    failures_path: str | None = None,
    reading: ParseOptions = STRICT,
    project_source: str = "explore",
    lists: bool = True,
    extracted_at: str | None = None,
    **sink_options: str,
) -> ExtractionResult:
    """Extract listed explores that match the filters, add seen-in columns and overwrite `output`.

    A failed explore is skipped entirely and the run continues. Failures are written as Parquet to
    `failures_path`, or to `<output>_failures` by default. Seen-in covers only the rows of this run.
    Documents are parsed once and materialized to a scratch table that downstream steps reuse.

    With `project_source="field"`, each record uses its field's project name when there is one.
    """
    format = Format.named(format)
    use_field_projects = uses_field_projects(project_source)
    if use_field_projects and "project_name" not in reading.extra_keys:
        reading = replace(reading, extra_keys=(*reading.extra_keys, "project_name"))
    documents = get_listed_documents(listing, responses, model, explore, reading)
    with settings(listing.sparkSession, _SMALL_TASKS):
        outcomes, metrics = materialize_with_metrics(
            build_outcomes(documents, extracted_at, use_field_projects),
            "outcomes",
            n_pairs=total(F.when(is_first_of_response(), F.col("n_listed"))),
            n_failed=total(F.when(~is_valid(), F.col("n_listed"))),
            n_rows=total(F.when(is_record(), F.col("n_listed"))),
            most_listed=coalesce_to_zero(F.max("n_listed")),
        )
    failures = _write_failures(
        select_failures(outcomes),
        output,
        format,
        failures_path,
        sink_options.get("path"),
    )
    records = replicate_by_listing_count(
        select_records(outcomes), metrics.pop("most_listed")
    )
    records = records.select(*RECORD_COLUMNS)
    can_render_lists = supports_rendered_lists(format, sink_options)
    inventory, metrics["n_definitions"] = enrich_and_count(
        records, lists=lists, may_render=can_render_lists
    )
    metrics["has_long_lists"] = bool(get_json_rendered_columns(inventory))
    with settings(listing.sparkSession, _SMALL_TASKS if can_render_lists else {}):
        written = write_inventory(
            inventory, output, format, metrics["n_rows"] == 0, **sink_options
        )
    result = ExtractionResult(
        **metrics,
        written=written,
        pairs=select_responses(outcomes),
        failures=failures,
        records=records,
    )
    logger.info("%s: %s", output, result)
    return result


def uses_field_projects(project_source: str) -> bool:
    if project_source not in ("explore", "field"):
        raise ValueError(
            f"A project comes from the explore or the field, not {project_source!r}"
        )
    return project_source == "field"


def run_acceptance(
    listing: DataFrame,
    responses: DataFrame,
    output: str,
    extracted_at: str | None = None,
    **sink_options: str,
) -> DataFrame:
    """Extract all explores to JSON Lines, reload the output and reconcile each listed model.

    A model is accepted if none of its explores failed, its reloaded rows exactly match the records
    extracted from the responses, and it has no duplicate grain keys.
    """
    result = run_extraction(
        listing, responses, output, extracted_at=extracted_at, **sink_options
    )
    reloaded = read_inventory(
        listing.sparkSession, output, long_lists=result.has_long_lists
    )
    compare_columns = [column for column in RECORD_COLUMNS if column != "extracted_at"]
    reconciliation = reconcile_by_model(result.records, reloaded, compare_columns)
    coverage = result.pairs.groupBy("model_name").agg(
        F.count("*").alias("n_pairs"), F.count_if(~is_valid()).alias("n_failed")
    )
    metrics = coverage.join(reconciliation, "model_name", "full")
    return metrics.withColumns(
        {name: coalesce_to_zero(name) for name in metrics.columns[1:]}
    ).withColumn(
        "accepted", F.greatest("n_failed", "n_differences", "n_duplicate_keys") == 0
    )


def _write_failures(
    failures: DataFrame,
    output: str,
    format: Format,
    path: str | None,
    table_path: str | None,
) -> DataFrame:
    default_target = f"{output.rstrip('/')}_failures"
    if format is Format.TABLE and not path:
        table_options = (
            {"path": f"{table_path.rstrip('/')}_failures"} if table_path else {}
        )
        replace_table(failures, default_target, **table_options)
        return failures.sparkSession.table(default_target)
    return write_report(failures, path or default_target)
