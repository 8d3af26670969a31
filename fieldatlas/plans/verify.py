"""Verification jobs: reconcile stored output against the server's latest responses."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldatlas.layout import RECORD_SCHEMA
from fieldatlas.operators.responses import get_latest_responses
from fieldatlas.operators.validation import validate_documents, is_valid
from fieldatlas.operators.verification import (
    CRITICAL_COLUMNS,
    build_critical_records,
    diff_fields,
    build_verification_report,
)
from fieldatlas.sources.sinks import Format, read_inventory, write_report
from fieldatlas.storage import materialize

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class VerificationResult:
    passed: bool
    findings: DataFrame


def run_explore_verification(
    responses: DataFrame,
    model: str,
    explore: str,
    inventory_path: str,
    format: Format | str = Format.JSONL,
) -> VerificationResult:
    """Compare one explore's rows at `inventory_path` with its latest response, field by field.

    If that response is missing or invalid, the result has a single `unverifiable` finding.
    """
    is_target_explore = (F.col("model_name") == model) & (
        F.col("explore_name") == explore
    )
    columns = ("field_name", *CRITICAL_COLUMNS)
    document = validate_documents(
        get_latest_responses(responses.filter(is_target_explore))
    ).filter(is_valid())
    expected = materialize(
        build_critical_records(document).select(*columns), "expected"
    )
    stored_records = read_inventory(
        responses.sparkSession, inventory_path, format, RECORD_SCHEMA
    ).filter(is_target_explore)
    actual = materialize(stored_records.select(*columns), "actual")

    findings = diff_fields(expected.filter(F.col("field_name").isNotNull()), actual)
    if expected.isEmpty():
        unverifiable = responses.sparkSession.range(1).select(
            F.lit("unverifiable").alias("issue")
        )
        findings = findings.limit(0).unionByName(unverifiable, allowMissingColumns=True)
    findings = materialize(findings, "findings")
    passed = findings.isEmpty()
    logger.info(
        "%s::%s %s verification", model, explore, "passed" if passed else "failed"
    )
    return VerificationResult(passed, findings)


def run_inventory_verification(
    responses: DataFrame,
    inventory_path: str,
    report_path: str,
    format: Format | str = Format.JSONL,
) -> VerificationResult:
    """Verify every explore at `inventory_path` and write a report. Passes if no explore fails."""
    actual = read_inventory(
        responses.sparkSession, inventory_path, format, RECORD_SCHEMA
    )
    documents = validate_documents(get_latest_responses(responses))
    report = write_report(build_verification_report(documents, actual), report_path)
    return VerificationResult(
        report.filter(F.col("result") == "fail").isEmpty(), report
    )
