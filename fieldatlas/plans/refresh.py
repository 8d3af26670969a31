"""Incrementally refresh a stored inventory, retaining the explores whose request failed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from fieldatlas.layout import (
    INVENTORY_COLUMNS,
    INVENTORY_SCHEMA,
    RECORD_COLUMNS,
    SEEN_IN_COLUMNS,
)
from fieldatlas.operators.extraction import get_listed_documents
from fieldatlas.operators.joins import ROWS_PER_SALT, semi_join
from fieldatlas.operators.outcomes import (
    REQUESTED_PAIR,
    select_failures,
    build_outcomes,
    select_records,
)
from fieldatlas.operators.seen_in import (
    add_missing_seen_in_columns,
    seen_in_summary,
    join_seen_in_summary,
)
from fieldatlas.operators.validation import FAILURE_SCHEMA, is_valid
from fieldatlas.sources.commits import CommitLog
from fieldatlas.storage import materialize

# A non-null `count` marks a field name's seen-in summary row and gives its number of records.
_METADATA_FIELDS = (
    StructField("requested_explore", StringType()),
    StructField("count", LongType()),
)
_TABLE_SCHEMA = StructType([*INVENTORY_SCHEMA, *_METADATA_FIELDS])


class IncrementalInventory:
    """An inventory table in `folder` into which new responses are merged.

    Seen-in values can change on any row, so each merge commits a full new version. Readers see the
    previous version until the commit, and an interrupted merge is safe to rerun. Each row stores
    the requested explore name, so a document that declares a different name still replaces its own
    rows.

    A field name in n explores would repeat an n-element list on n rows. A merge therefore stores
    each name's seen-in values once, in the same commit as the records, and `read` joins them back.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._table = CommitLog(spark, f"{folder}/inventory", _TABLE_SCHEMA)
        self._stale = CommitLog(spark, f"{folder}/stale", FAILURE_SCHEMA)

    def adopt(self, inventory: DataFrame) -> None:
        """Overwrite the table with an existing inventory in either schema version."""
        metadata_columns = {
            "requested_explore": F.col("explore_name"),
            "count": F.lit(None).cast("long"),
        }
        self._table.replace_all(
            add_missing_seen_in_columns(inventory).withColumns(metadata_columns)
        )

    def merge(
        self, listing: DataFrame, responses: DataFrame, extracted_at: str | None = None
    ) -> None:
        """Upsert explores with a valid document, retain failed ones, and delete unlisted ones."""
        documents = get_listed_documents(listing, responses).drop("n_listed")
        outcomes = materialize(build_outcomes(documents, extracted_at), "outcomes")
        failed_pairs = outcomes.filter(~is_valid()).select(*REQUESTED_PAIR)
        retained_records = semi_join(self._table.read(), failed_pairs)
        columns = (*RECORD_COLUMNS, "requested_explore")
        merged = (
            select_records(outcomes)
            .select(*columns)
            .union(retained_records.select(*columns))
        )
        summary = seen_in_summary(merged, count=F.count("*"))
        self._stale.replace_all(select_failures(outcomes))
        self._table.replace_all(merged.unionByName(summary, allowMissingColumns=True))

    def read(self) -> DataFrame:
        """Return the last merged inventory in schema 1.1.0, or the adopted one if not yet merged."""
        stored = self._table.read()
        records = stored.filter(F.isnull("count")).select(*INVENTORY_COLUMNS)
        summary = stored.filter(F.isnotnull("count")).select(
            "field_name", "count", *SEEN_IN_COLUMNS
        )
        max_rows_per_name = summary.agg(F.max("count")).first()[0]
        return (
            join_seen_in_summary(records, summary, max_rows_per_name > ROWS_PER_SALT)
            if max_rows_per_name
            else records
        )

    def stale(self) -> DataFrame:
        """Return the explores that the last merge could not refresh, with the failure reason."""
        return self._stale.read()
