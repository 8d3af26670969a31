"""Streaming drift alerts for incoming API specs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from fieldatlas.operators.drift import Baseline, drift_alerts
from fieldatlas.operators.specs import (
    DEFAULT_DEFINITION_NAMES,
    DefinitionNames,
    parse_specs,
)
from fieldatlas.storage import literal_glob
from fieldatlas.streaming.job import StreamJob


class DriftAlertStream(StreamJob):
    """Appends one alert for each snapshot that cannot be parsed or differs from the baseline."""

    _SCHEMA = (
        "spec_id bigint, server_name string, action string,"
        " n_added bigint, n_removed bigint, n_retyped bigint"
    )

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        baseline: Baseline,
        names: DefinitionNames = DEFAULT_DEFINITION_NAMES,
    ) -> None:
        super().__init__(spark, folder)
        self._baseline = baseline
        self._names = names
        self._sink = f"{folder}/alerts"

    def alerts(self) -> DataFrame:
        return self.spark.read.schema(self._SCHEMA).parquet(literal_glob(self._sink))

    def _writer(self, source_df: DataFrame) -> DataStreamWriter:
        specs_df = parse_specs(source_df.dropDuplicates(["spec_id"]), self._names)
        alerts_df = drift_alerts(specs_df, self._baseline)
        return alerts_df.writeStream.format("parquet").option("path", self._sink)
