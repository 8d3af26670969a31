"""Jobs that check the API spec before extraction."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from fieldatlas.operators.documents import ParseOptions
from fieldatlas.operators.drift import Baseline, schema_drift, startup_statuses
from fieldatlas.operators.extraction import (
    extract_fields,
    get_listed_documents,
    most_listed,
)
from fieldatlas.operators.specs import (
    DEFAULT_DEFINITION_NAMES,
    SNAPSHOT_ORDER,
    DefinitionNames,
    get_latest_snapshots,
    parse_specs,
    filter_readable_specs,
)
from fieldatlas.sources.sinks import write_report
from fieldatlas.storage import materialize

logger = logging.getLogger(__name__)

# Parse this many of the latest snapshots first; fall back to a full scan only if none is readable.
_INITIAL_SNAPSHOT_LIMIT = 16


@dataclass(frozen=True)
class StartupCheckResult:
    """One verdict per server, and one warning per API path with schema drift."""

    verdicts: DataFrame
    warnings: DataFrame

    @property
    def blocked(self) -> DataFrame:
        """The verdicts of the servers that are blocked from extraction."""
        return self.verdicts.filter(F.col("verdict").isin("unhealthy", "error"))


def run_startup_check(
    snapshots: DataFrame,
    baseline: Baseline,
    report_folder: str,
    definition_names: DefinitionNames = DEFAULT_DEFINITION_NAMES,
) -> StartupCheckResult:
    """Compare each server's latest spec with the baseline, and write verdicts and warnings."""
    specs = materialize(
        parse_specs(get_latest_snapshots(snapshots), definition_names), "newest-specs"
    )
    drift = schema_drift(specs, baseline, keep=("server_name",))
    warnings = write_report(drift, f"{report_folder}/warnings")
    if not warnings.isEmpty():
        logger.warning(
            "Some APIs have drifted; each path is listed in %s/warnings", report_folder
        )
    verdicts = write_report(
        startup_statuses(specs, baseline), f"{report_folder}/verdicts"
    )
    return StartupCheckResult(verdicts, warnings)


def extract_supported(
    listing: DataFrame,
    responses: DataFrame,
    snapshots: DataFrame,
    baseline: Baseline,
    extracted_at: str | None = None,
    definition_names: DefinitionNames = DEFAULT_DEFINITION_NAMES,
) -> DataFrame:
    """Extract only the paths that keep their baseline type in the latest readable spec (`spec_id`).

    Keys at other paths are treated as missing. If no spec is readable, the result is empty.
    """
    latest_first = [F.desc(column) for column in SNAPSHOT_ORDER]

    def find_latest_readable_spec(candidates: DataFrame) -> Row | None:
        specs = filter_readable_specs(
            parse_specs(candidates, definition_names)
        ).orderBy(*latest_first)
        return specs.select("spec_id", "paths").first()

    recent_snapshots = snapshots.orderBy(*latest_first).limit(_INITIAL_SNAPSHOT_LIMIT)
    spec = find_latest_readable_spec(recent_snapshots) or find_latest_readable_spec(
        snapshots
    )
    if spec is None:
        logger.error("No API spec is readable, so nothing is extracted")
        return _extract(listing.limit(0), responses, None, frozenset(), extracted_at)

    spec_types = {path.api_path: path.api_type for path in spec.paths}
    unsupported_paths = frozenset(
        path for path, _ in baseline.types.items() - spec_types.items()
    )
    for path in sorted(unsupported_paths & baseline.columns.keys()):
        column = baseline.columns[path]
        logger.warning(
            "Spec %d does not support %s, which feeds %s", spec.spec_id, path, column
        )
    return _extract(listing, responses, spec.spec_id, unsupported_paths, extracted_at)


def _extract(
    listing: DataFrame,
    responses: DataFrame,
    spec_id: int | None,
    unsupported_paths: frozenset[str],
    extracted_at: str | None,
) -> DataFrame:
    documents = get_listed_documents(
        listing, responses, reading=ParseOptions(ignored_paths=unsupported_paths)
    )
    records = extract_fields(documents, extracted_at, most_copies=most_listed(listing))
    return records.select(F.lit(spec_id).cast("long").alias("spec_id"), "*")
