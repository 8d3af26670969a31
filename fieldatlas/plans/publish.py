"""Publish an inventory to multiple sinks, with control totals to detect data loss."""

from __future__ import annotations

import functools
import logging
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldatlas.functions.aggregates import total
from fieldatlas.sources.sinks import Format, read_inventory, write_inventory

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Sink:
    """An output destination: a format name, a path or table name, and writer options."""

    format: str
    target: str
    options: Mapping[str, str] = field(default_factory=dict)


def write_and_reload(inventory: DataFrame, sink: Sink) -> DataFrame:
    """Write the inventory to the sink and read it back."""
    if not write_inventory(inventory, sink.target, sink.format, **sink.options):
        return inventory.limit(0)
    return read_inventory(
        inventory.sparkSession, sink.target, sink.format, inventory.schema
    )


def compute_control_totals(inventory: DataFrame) -> DataFrame:
    """Return one row of control totals that detect lost rows, tags or characters."""
    return inventory.agg(
        F.count("*").alias("n_rows"),
        total("times_used").alias("total_times_used"),
        total(F.array_size("tags")).alias("n_tags"),
        (total(F.octet_length("description")) + total(F.octet_length("sql"))).alias(
            "text_bytes"
        ),
    )


def publish(inventory: DataFrame, sinks: Iterable[Sink]) -> DataFrame:
    """Write to each sink and return one row per sink with control totals of the data read back.

    A sink with an unknown format is skipped and has `accepted` false; the others are still written.
    """
    sink_reports = []
    for sink in sinks:
        try:
            Format.named(sink.format)
        except ValueError as exc:
            logger.error("Nothing is written to %s: %s", sink.target, exc)
            totals, accepted = compute_control_totals(inventory.limit(0)), False
        else:
            totals, accepted = (
                compute_control_totals(write_and_reload(inventory, sink)),
                True,
            )
        metric_columns = [
            F.when(F.lit(accepted), F.col(name)).alias(name) for name in totals.columns
        ]
        label_columns = (
            F.lit(sink.format).alias("format"),
            F.lit(accepted).alias("accepted"),
        )
        sink_reports.append(totals.select(*label_columns, *metric_columns))
    return functools.reduce(DataFrame.union, sink_reports)
