"""Streaming jobs that track the latest response per explore, regardless of arrival order.

Their state is as large as the inventory, so it is kept in tables rather than in the state store.
Each micro-batch reads those tables as they were before its batch ID and commits under that ID,
which makes replays idempotent. A batch reads and shuffles only the rows for its own explores and
field names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from fieldatlas.layout import EXPLORE_KEY, RECORD_COLUMNS, SEEN_IN_COLUMNS, build_schema
from fieldatlas.operators.outcomes import (
    OUTCOME_SCHEMA,
    REQUESTED_PAIR,
    build_outcomes,
    select_records,
)
from fieldatlas.operators.records import (
    use_requested_explore_name,
    build_field_records,
    is_first_of_response,
    is_record,
)
from fieldatlas.operators.responses import (
    RESPONSE_ORDER,
    get_latest_responses,
    deduplicate_responses,
)
from fieldatlas.operators.seen_in import seen_in_summary
from fieldatlas.operators.validation import (
    FAILURE_SCHEMA,
    validate_documents,
    failures,
    is_valid,
)
from fieldatlas.sources.commits import CommitLog, KeyedTable
from fieldatlas.storage import cached
from fieldatlas.streaming.job import StreamJob


class UpsertStream(StreamJob):
    """Upserts each explore's latest valid document. Failed responses leave the table unchanged."""

    def __init__(
        self, spark: SparkSession, folder: str, extracted_at: str | None = None
    ) -> None:
        super().__init__(spark, folder)
        self._extracted_at = extracted_at
        self._table = KeyedTable(
            spark, f"{folder}/inventory", OUTCOME_SCHEMA, REQUESTED_PAIR
        )
        self._failures = CommitLog(spark, f"{folder}/failures", FAILURE_SCHEMA)

    def records(self) -> DataFrame:
        return select_records(self._table.read()).select("fetch_id", *RECORD_COLUMNS)

    def failures(self) -> DataFrame:
        return self._failures.read().distinct()

    def _writer(self, source_df: DataFrame) -> DataStreamWriter:
        return source_df.writeStream.foreachBatch(self._apply)

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(
            validate_documents(deduplicate_responses(batch_df))
        ) as documents_df:
            self._failures.append(failures(documents_df), batch_id)
            versions_df = documents_df.filter(is_valid()).select(
                *EXPLORE_KEY, *RESPONSE_ORDER
            )
            latest_versions_df = _get_newer_responses(
                versions_df, self._table, batch_id
            )
            latest_documents_df = documents_df.join(
                latest_versions_df, "fetch_id", "left_semi"
            )
            self._table.upsert(
                build_outcomes(latest_documents_df, self._extracted_at), batch_id
            )


class SeenInStream(StreamJob):
    """Maintains each field definition's seen-in values. Even a failed response retracts records.

    A batch recomputes only the field names that its explores had before or have now. Field
    occurrences are therefore stored twice: keyed by explore to find the affected names, and indexed
    by field name to recompute them.
    """

    _SIGHTING_SCHEMA = (
        "model_name string, requested_explore string, fetched_at timestamp_ntz, fetch_id bigint,"
        " position int, explore_name string, field_name string, times_used bigint"
    )

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        summary_schema = build_schema(["field_name", *SEEN_IN_COLUMNS])
        self._summary = KeyedTable(
            spark, f"{folder}/summary", summary_schema, ["field_name"]
        )
        self._sightings = KeyedTable(
            spark, f"{folder}/sightings", self._SIGHTING_SCHEMA, REQUESTED_PAIR
        )
        self._by_name = KeyedTable(
            spark,
            f"{folder}/sightings-by-name",
            self._SIGHTING_SCHEMA,
            key=["field_name", *REQUESTED_PAIR],
            index=["field_name"],
        )

    def summary(self) -> DataFrame:
        """Return one row per field name that still has records, skipping null tombstone rows."""
        return self._summary.read().filter(F.col("seen_models").isNotNull())

    def _writer(self, source_df: DataFrame) -> DataStreamWriter:
        return source_df.writeStream.foreachBatch(self._apply)

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        documents_df = validate_documents(
            _get_newer_responses(batch_df, self._sightings, batch_id)
        )
        occurrences_df = build_field_records(
            documents_df, ["field_name", "times_used"], placeholders=True
        )
        upserted_df = self._sightings.upsert(occurrences_df, batch_id)
        records_df = upserted_df.filter(is_record())
        if self._by_name.commits(before=batch_id):
            changed_keys_df = upserted_df.filter(is_first_of_response())
            replaced_df = self._sightings.read_keys(
                changed_keys_df, before=batch_id
            ).filter(is_record())
            summary_df = self._revised(records_df, replaced_df, batch_id)
        else:
            records_df = self._by_name.upsert(
                self._sightings.read().filter(is_record()), batch_id
            )
            summary_df = seen_in_summary(records_df)
        self._summary.upsert(summary_df, batch_id)

    def _revised(
        self, records_df: DataFrame, replaced_df: DataFrame, batch_id: int
    ) -> DataFrame:
        """Upsert new and retracted records by field name, and return the recomputed summary rows."""
        tombstones_df = replaced_df.withColumn("position", F.lit(None))
        changes_df = self._by_name.upsert(
            records_df.unionByName(tombstones_df), batch_id
        )
        changed_names_df = changes_df.select("field_name").distinct()
        active_df = self._by_name.read_keys(changed_names_df).filter(is_record())
        return changed_names_df.join(
            seen_in_summary(active_df).hint("merge"), "field_name", "left"
        )


def _get_newer_responses(
    incoming_df: DataFrame, table: KeyedTable, batch_id: int
) -> DataFrame:
    """Return each explore's latest response, unless `table` had one at least as new before `batch_id`."""
    latest_df = get_latest_responses(incoming_df)
    if not table.commits(before=batch_id):
        return latest_df
    version = F.struct(*RESPONSE_ORDER)
    keys_df = incoming_df.select(*EXPLORE_KEY).distinct().toDF(*REQUESTED_PAIR)
    existing_df = use_requested_explore_name(
        table.read_keys(keys_df, before=batch_id).filter(is_first_of_response())
    )
    return (
        latest_df.join(
            existing_df.select(*EXPLORE_KEY, version.alias("held")),
            list(EXPLORE_KEY),
            "left",
        )
        .filter(F.isnull("held") | (version > F.col("held")))
        .drop("held")
    )
