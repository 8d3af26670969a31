"""Base class for streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from fieldatlas.storage import is_local_mode

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and its tables under `folder`.

    When restarted on the same folder, it resumes from the checkpoint with exactly-once semantics.
    No job sets a watermark, so late data is never dropped.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    def start(
        self, source_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start the query, triggering every `interval`, or with `availableNow` if none is given."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = self._writer(source_df).option(
            "checkpointLocation", f"{self.folder}/checkpoint"
        )
        with _scale_partitions_to_cores(self.spark):
            return writer.trigger(**trigger).start()

    def catch_up(self, source_df: DataFrame) -> None:
        """Process all available data and block until the query terminates."""
        self.start(source_df).awaitTermination()

    @abstractmethod
    def _writer(self, source_df: DataFrame) -> DataStreamWriter:
        """Build the stream writer with the job's transformations and sink."""


@contextmanager
def _scale_partitions_to_cores(spark: SparkSession) -> Iterator[None]:
    """Match shuffle partitions to the core count for streams started in the block, unless configured.

    A stream's partition count is fixed at its first start, and adaptive execution never adjusts it.
    A cluster may scale up later, so it never gets fewer partitions than Spark's default.
    """
    if spark.conf.get(_SHUFFLE_PARTITIONS_KEY, None) is not None:
        yield
        return
    min_partitions = (
        1 if is_local_mode(spark) else int(spark.conf.get(_SHUFFLE_PARTITIONS_KEY))
    )
    spark.conf.set(
        _SHUFFLE_PARTITIONS_KEY,
        max(min_partitions, spark.sparkContext.defaultParallelism),
    )
    try:
        yield
    finally:
        spark.conf.unset(_SHUFFLE_PARTITIONS_KEY)
