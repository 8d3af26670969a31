"""Streaming jobs that process every response once, whether or not it is the latest for its explore.

Responses are deduplicated on `fetch_id`, so the state store holds one ID per response.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from fieldatlas.layout import INVENTORY_COLUMNS, EXPLORE_KEY
from fieldatlas.operators.outcomes import (
    OUTCOME_SCHEMA,
    select_failures,
    build_outcomes,
    select_records,
)
from fieldatlas.operators.seen_in import add_missing_seen_in_columns
from fieldatlas.operators.validation import validate_documents
from fieldatlas.operators.verification import compute_field_digests, verify_responses
from fieldatlas.sources.commits import CommitLog, KeyedTable
from fieldatlas.storage import cached, literal_glob
from fieldatlas.streaming.job import StreamJob


class ExtractStream(StreamJob):
    """Appends each incoming response's records, or the reason it produced none."""

    def __init__(
        self, spark: SparkSession, folder: str, extracted_at: str | None = None
    ) -> None:
        super().__init__(spark, folder)
        self._extracted_at = extracted_at
        self._sink = f"{folder}/outcomes"

    def records(self) -> DataFrame:
        """Return the records so far with their `fetch_id`, in layout 1.1.0 with empty seen-in columns."""
        return add_missing_seen_in_columns(select_records(self._outcomes())).select(
            "fetch_id", *INVENTORY_COLUMNS
        )

    def failures(self) -> DataFrame:
        return select_failures(self._outcomes())

    def _outcomes(self) -> DataFrame:
        return self.spark.read.schema(OUTCOME_SCHEMA).parquet(literal_glob(self._sink))

    def _writer(self, source_df: DataFrame) -> DataStreamWriter:
        outcomes_df = build_outcomes(
            validate_documents(_deduplicate_responses(source_df)), self._extracted_at
        )
        return outcomes_df.writeStream.format("parquet").option("path", self._sink)


class FetchHealthStream(StreamJob):
    """Counts responses and their fields by request hour and status."""

    _KEY = ("day", "hour", "status")
    _SCHEMA = "day date, hour int, status string, n_responses bigint, n_fields bigint"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self._counts = KeyedTable(spark, f"{folder}/counts", self._SCHEMA, self._KEY)

    def counts(self) -> DataFrame:
        return self._counts.read()

    def _writer(self, source_df: DataFrame) -> DataStreamWriter:
        counts_df = (
            validate_documents(_deduplicate_responses(source_df))
            .withColumns(
                {"day": F.col("fetched_at").cast("date"), "hour": F.hour("fetched_at")}
            )
            .groupBy(*self._KEY)
            .agg(F.count("*").alias("n_responses"), F.sum("n_fields").alias("n_fields"))
        )
        return counts_df.writeStream.outputMode("update").foreachBatch(
            self._counts.upsert
        )


class VerifyStream(StreamJob):
    """Verifies each valid response against a static inventory and appends the result.

    The first start stores the inventory's digests in the job's folder, and each batch reads only
    the digests for its own explores. Use a new folder to verify against a different inventory.
    """

    _SCHEMA = (
        "fetch_id bigint, model_name string, explore_name string,"
        " n_missing bigint, n_extra bigint, n_changed bigint, matches boolean"
    )

    def __init__(self, spark: SparkSession, folder: str, stored: DataFrame) -> None:
        super().__init__(spark, folder)
        self._fresh_digests = compute_field_digests(stored)
        self._digests = KeyedTable(
            spark, f"{folder}/digests", self._fresh_digests.schema, EXPLORE_KEY
        )
        self._verdicts = CommitLog(spark, f"{folder}/verdicts", self._SCHEMA)

    def verdicts(self) -> DataFrame:
        return self._verdicts.read()

    def _writer(self, source_df: DataFrame) -> DataStreamWriter:
        if not self._digests.commits():
            self._digests.replace_all(self._fresh_digests)
        return _deduplicate_responses(source_df).writeStream.foreachBatch(self._verify)

    def _verify(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            digests_df = self._digests.read_keys(
                batch_df.select(*EXPLORE_KEY).distinct()
            )
            self._verdicts.append(
                verify_responses(validate_documents(batch_df), digests_df), batch_id
            )


def _deduplicate_responses(responses_df: DataFrame) -> DataFrame:
    return responses_df.dropDuplicates(["fetch_id"])
