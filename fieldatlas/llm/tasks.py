"""Helpers for running vectorized code in Spark tasks on size-bounded chunks of rows."""

from __future__ import annotations

import functools
import re
from collections.abc import Callable, Iterable, Iterator, Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import fieldatlas
from fieldatlas.llm.arrays import lengths_to_offsets, find_runs

Batches = Iterable[pa.RecordBatch]
Columns = Mapping[str, np.ndarray | pa.Array | list]

# Small enough that the arrays derived from one chunk fit in the CPU cache.
CHUNK_BYTES = 1 << 19

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def iter_chunks(
    batches: Batches,
    max_bytes: int = CHUNK_BYTES,
    column: str = "text",
    row_bytes: int = 256,
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows into chunks that exceed `max_bytes` of `column` data by at most one row.

    Each row adds `row_bytes` of overhead, so chunks of empty texts are also bounded.
    """
    buffer, remaining_bytes = [], max_bytes
    for batch in batches:
        offsets = lengths_to_offsets(
            pc.binary_length(batch[column]).fill_null(0).to_numpy() + row_bytes
        )
        start = 0
        while start < len(batch):
            stop = min(
                np.searchsorted(offsets, offsets[start] + remaining_bytes), len(batch)
            )
            buffer.append(batch.slice(start, stop - start))
            remaining_bytes -= offsets[stop] - offsets[start]
            start = stop
            if remaining_bytes <= 0:
                yield _drain_batches(buffer)
                remaining_bytes = max_bytes
    if buffer:
        yield _drain_batches(buffer)


def align_batches_to_groups(batches: Batches, *keys: str) -> Iterator[pa.RecordBatch]:
    """Rebatch rows so that no group spans two batches. The input must be sorted by `keys`."""
    buffer, current_key = [], None
    for batch in batches:
        key_columns = [batch[key].to_numpy() for key in keys]
        last_start = find_runs(*key_columns)[0][-1]
        last_key = [column[-1] for column in key_columns]
        if last_start:
            buffer.append(batch.slice(0, last_start))
        if buffer and last_key != current_key:
            yield _drain_batches(buffer)
        buffer.append(batch.slice(last_start))
        current_key = last_key
    if buffer:
        yield _drain_batches(buffer)


def map_partitions(
    df: DataFrame, func: Callable[[Batches], Iterable[Columns]], schema: str
) -> DataFrame:
    """Apply `func` with `mapInArrow`, converting its name-to-column mappings to record batches."""
    _configure_session(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield _to_record_batch(columns, arrow_schema)

    return df.mapInArrow(process_partition, schema)


def map_chunks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    max_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply `func` to each chunk of `df`, which must have a `text` column."""
    return map_partitions(
        df, lambda batches: map(func, iter_chunks(batches, max_bytes)), schema
    )


def with_text_features(
    docs: DataFrame, func: Callable[[pa.Array], Columns], schema: str
) -> DataFrame:
    """Add the columns that `func` computes from `text`, replacing any with the same names."""
    return unnest_with_features(
        nest_columns(docs), lambda chunk: func(chunk["text"]), schema
    )


def nest_columns(docs: DataFrame) -> DataFrame:
    """Select `doc_id`, `text` and a `row` struct of all columns but `text`, avoiding name clashes."""
    row = F.struct(*map(_quote_identifier, docs.drop("text").columns))
    return docs.select("doc_id", "text", row.alias("row"))


def unnest_with_features(
    nested_df: DataFrame, func: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Reverse `nest_columns` and add the features `func` computes from the top-level columns."""
    _configure_session(nested_df.sparkSession)
    feature_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(feature_schema)
    passthrough_cols = [
        name for name in ("row", "text") if name not in feature_schema.names
    ]

    def process_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            features = _to_record_batch(func(chunk), arrow_schema)
            columns = chunk.select(passthrough_cols).columns + features.columns
            yield pa.record_batch(
                columns, names=passthrough_cols + feature_schema.names
            )

    result = nested_df.mapInArrow(
        process_partition,
        StructType([*nested_df.select(passthrough_cols).schema, *feature_schema]),
    )
    nested_cols = nested_df.select("row.*").drop(*feature_schema.names).columns
    return result.select(
        *(f"row.{_quote_identifier(name)}" for name in nested_cols), *result.columns[1:]
    )


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _drain_batches(buffer: list[pa.RecordBatch]) -> pa.RecordBatch:
    combined = pa.concat_batches(buffer)
    buffer.clear()
    return combined


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch([columns[name] for name in schema.names], schema=schema)


@functools.cache
def _configure_session(spark: SparkSession) -> None:
    """Default to small Arrow batches and, in local mode, make this package importable on workers."""
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, "4m")
    if re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        spark.sparkContext.addFile(
            str(Path(fieldatlas.__file__).parent), recursive=True
        )
