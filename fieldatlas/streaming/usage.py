"""Streaming aggregation of daily field usage from the query log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from fieldatlas.operators.usage import used_field_names
from fieldatlas.sources.commits import KeyedTable
from fieldatlas.streaming.job import StreamJob


class DailyUsageStream(StreamJob):
    """Count queries per field name and run date. Late events update that date's counts."""

    _KEY = ("day", "field_name")
    _SCHEMA = (
        "day date, field_name string, n_queries bigint, n_dashboard_queries bigint"
    )

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self._counts = KeyedTable(spark, f"{folder}/counts", self._SCHEMA, self._KEY)

    def counts(self) -> DataFrame:
        return self._counts.read()

    def _writer(self, events_df: DataFrame) -> DataStreamWriter:
        counts_df = (
            events_df.select("query_id", "ran_at", "dashboard_id", "field_names")
            .dropDuplicates(["query_id"])
            .withColumn("day", F.col("ran_at").cast("date"))
            .withColumn("field_name", F.explode(used_field_names()))
            .groupBy(*self._KEY)
            .agg(
                F.count("*").alias("n_queries"),
                F.count("dashboard_id").alias("n_dashboard_queries"),
            )
        )
        return counts_df.writeStream.outputMode("update").foreachBatch(
            self._counts.upsert
        )
