"""Reload earlier JSON Lines output into the current schema, quarantining malformed lines."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldatlas.layout import INVENTORY_COLUMNS
from fieldatlas.operators.exports import parse_lines
from fieldatlas.operators.listing import filter_pairs
from fieldatlas.sources.sinks import write_report
from fieldatlas.storage import materialize


@dataclass(frozen=True)
class ReloadResult:
    records: DataFrame
    quarantine: DataFrame


def run_reload(
    lines: DataFrame,
    quarantine_path: str,
    model: str | None = None,
    explore: str | None = None,
    extracted_at: str | None = None,
) -> ReloadResult:
    """Parse `lines` once and return the valid records matching the filters, with their `line_id`.

    Malformed lines are written to `quarantine_path` with their file, line number, text and reason.
    """
    is_malformed = F.col("reason").isNotNull()
    parsed = parse_lines(lines, extracted_at)
    text_if_malformed = F.when(is_malformed, F.col("line_text"))
    parsed = materialize(parsed.withColumn("line_text", text_if_malformed), "lines")
    malformed_lines = parsed.filter(is_malformed).select(*lines.columns, "reason")
    quarantine = write_report(malformed_lines, quarantine_path)
    records = filter_pairs(parsed.filter(~is_malformed), model, explore)
    return ReloadResult(records.select("line_id", *INVENTORY_COLUMNS), quarantine)
