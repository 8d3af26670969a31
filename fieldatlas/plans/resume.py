"""Checkpointed extraction that can be interrupted at any point and resumed later."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldatlas.layout import INVENTORY_COLUMNS, EXPLORE_KEY
from fieldatlas.operators.extraction import replicate_by_listing_count
from fieldatlas.operators.listing import get_listed_pairs
from fieldatlas.operators.outcomes import (
    OUTCOME_SCHEMA,
    build_outcomes,
    select_records,
    select_responses,
)
from fieldatlas.operators.records import get_run_timestamp
from fieldatlas.operators.responses import join_latest_responses
from fieldatlas.operators.seen_in import add_missing_seen_in_columns
from fieldatlas.operators.validation import validate_documents, failures
from fieldatlas.sources.commits import CommitLog
from fieldatlas.storage import materialize

logger = logging.getLogger(__name__)


class ResumableExtraction:
    """Extracts the listed explores into `folder`, committing one slice (hash bucket) at a time.

    Each commit atomically writes a slice's records and the completion markers for its explores,
    including failed and empty ones. Data and checkpoint therefore stay consistent, and an
    interruption loses at most one slice.
    """

    def __init__(self, spark: SparkSession, folder: str, n_slices: int = 16) -> None:
        self._log = CommitLog(spark, folder, OUTCOME_SCHEMA)
        self._n_slices = n_slices

    def run(
        self,
        listing: DataFrame,
        responses: DataFrame,
        max_slices: int | None = None,
        extracted_at: str | None = None,
    ) -> bool:
        """Extract the pending explores, up to `max_slices` slices. Return True if none remain.

        A resumed run keeps its original `extracted_at`.
        """
        pending = get_listed_pairs(listing)
        if self._log.commits():
            pending = pending.join(self.finished(), list(EXPLORE_KEY), "left_anti")
            extracted_at = self._log.read().select("extracted_at").first().extracted_at
        extracted_at = extracted_at or get_run_timestamp()

        slice_expr = F.pmod(F.xxhash64(*EXPLORE_KEY), self._n_slices)
        max_listed_by_slice = dict(
            pending.groupBy(slice_expr).agg(F.max("n_listed")).collect()
        )
        selected_slices = sorted(max_listed_by_slice)[:max_slices]
        is_selected = slice_expr.isin(selected_slices)
        requests = join_latest_responses(
            pending.filter(is_selected), responses.filter(is_selected)
        )
        staged = materialize(
            requests.withColumn("slice", slice_expr), "pending", ["slice"]
        )
        for slice_id in selected_slices:
            documents = validate_documents(staged.filter(F.col("slice") == slice_id))
            outcomes = build_outcomes(documents, extracted_at)
            self._log.append(
                replicate_by_listing_count(outcomes, max_listed_by_slice[slice_id])
            )
        logger.info(
            "Extracted %d of %d unfinished slices",
            len(selected_slices),
            len(max_listed_by_slice),
        )
        return len(selected_slices) == len(max_listed_by_slice)

    def records(self) -> DataFrame:
        """Return the records committed so far, in schema 1.1.0 with unpopulated seen-in columns."""
        return add_missing_seen_in_columns(select_records(self._log.read())).select(
            *INVENTORY_COLUMNS
        )

    def finished(self) -> DataFrame:
        """Return every completed (model, explore) pair with its status."""
        return select_responses(self._log.read()).distinct()

    def failures(self) -> DataFrame:
        return failures(self.finished())
