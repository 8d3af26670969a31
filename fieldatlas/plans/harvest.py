"""End-to-end harvest job: check a server's spec, fetch its explores and write the inventory."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldatlas.layout import EXPLORE_KEY, ColumnOrigin, get_specs_by_origin
from fieldatlas.operators.drift import Baseline, schema_drift
from fieldatlas.operators.specs import (
    DEFAULT_DEFINITION_NAMES,
    SNAPSHOT_ORDER,
    DefinitionNames,
    parse_specs,
    filter_readable_specs,
)
from fieldatlas.plans.extract import (
    ExtractionResult,
    run_extraction,
    uses_field_projects,
)
from fieldatlas.plans.verify import VerificationResult, run_explore_verification
from fieldatlas.sources.fetch import FetchPolicy, Lookup, fetch_explores, fetch_pairs
from fieldatlas.sources.sinks import Format
from fieldatlas.storage import materialize, new_scratch_path

logger = logging.getLogger(__name__)

# Request only the keys the inventory needs, and retry up to twice in case the server is overloaded.
HARVEST_POLICY = FetchPolicy(
    fields=",".join(
        [
            *(
                column_spec.key
                for column_spec in get_specs_by_origin(ColumnOrigin.DOCUMENT)
            ),
            "fields",
        ]
    ),
    max_attempts=3,
)


class UnsupportedSpecError(Exception):
    """Raised when the server's spec is unreadable or has a breaking change for the inventory."""


class Harvester:
    """A resumable harvest of one server, with responses stored in `folder`.

    Rerunning with the same folder after an interruption fetches only the explores that have no
    stored response. Use a new folder for each new run.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        lookup: Lookup,
        concurrency: int = 10,
        policy: FetchPolicy = HARVEST_POLICY,
    ) -> None:
        self._spark = spark
        self._answers = f"{folder}/explore_docs.parquet"
        self._lookup = lookup
        self._concurrency = concurrency
        self._policy = policy

    def run(
        self,
        listing: DataFrame,
        snapshots: DataFrame,
        baseline: Baseline,
        output: str,
        format: Format | str = Format.JSONL,
        model: str | None = None,
        explore: str | None = None,
        *,
        project_source: str = "field",
        names: DefinitionNames = DEFAULT_DEFINITION_NAMES,
        **options,
    ) -> ExtractionResult:
        """Overwrite `output` with the inventory of the listed explores that match the filters.

        The latest spec in `snapshots` is checked first, so `UnsupportedSpecError` is raised before
        anything is fetched or written. `options` are passed to `run_extraction`.
        """
        format = Format.named(format)
        uses_field_projects(project_source)
        check_spec(snapshots, baseline, names)
        fetch_args = (
            self._lookup,
            self._answers,
            model,
            explore,
            self._concurrency,
            self._policy,
        )
        responses = fetch_explores(listing, *fetch_args, resume=True)
        options["project_source"] = project_source
        return run_extraction(
            listing, responses, output, format, model, explore, **options
        )

    def verify(
        self, model: str, explore: str, output: str, format: Format | str = Format.JSONL
    ) -> VerificationResult:
        """Refetch one explore and compare the response with its rows in `output`."""
        pair = (
            self._spark.range(1).select(F.lit(model), F.lit(explore)).toDF(*EXPLORE_KEY)
        )
        responses_path = new_scratch_path(self._spark, "verification")
        responses = fetch_pairs(pair, self._lookup, responses_path, 1, self._policy)
        return run_explore_verification(responses, model, explore, output, format)


def check_spec(
    snapshots: DataFrame,
    baseline: Baseline,
    names: DefinitionNames = DEFAULT_DEFINITION_NAMES,
) -> None:
    """Check the latest snapshot for schema drift, logging a warning for each changed path.

    Raises `UnsupportedSpecError` if the spec is missing or unreadable, or if a path mapped to an
    output column was removed or changed type.
    """
    latest_snapshot = snapshots.orderBy(*map(F.desc, SNAPSHOT_ORDER)).limit(1)
    spec = materialize(
        filter_readable_specs(parse_specs(latest_snapshot, names)), "spec"
    )
    if spec.isEmpty():
        raise UnsupportedSpecError("The server's API spec is missing or unreadable")
    drift = sorted(schema_drift(spec, baseline).collect(), key=lambda row: row.api_path)
    for row in drift:
        logger.warning("In spec %d, %s is %s", row.spec_id, row.api_path, row.change)
    if broken_paths := [row.api_path for row in drift if row.output_column is not None]:
        raise UnsupportedSpecError(
            f"The server's API has removed or retyped {', '.join(broken_paths)}"
        )
