"""Fetch explore documents from the server using a caller-supplied lookup function."""

from __future__ import annotations

import contextlib
import json
import math
import secrets
import time
from collections.abc import Callable, Iterator, Mapping
from dataclasses import astuple, dataclass
from datetime import UTC, datetime
from http import HTTPStatus
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fieldatlas.layout import EXPLORE_KEY
from fieldatlas.operators.listing import enumerate_pairs, filter_pairs
from fieldatlas.operators.ranking import add_rank_and_group_size
from fieldatlas.sources.tables import EXPLORE_DOCS
from fieldatlas.storage import list_paths, literal_glob, materialize

# Called with a model name and an explore name, plus `fields=` if the policy sets it. Returns the
# response body as str or bytes, the parsed document, or an envelope mapping with payload,
# http_status or error, and optionally fetch_id and fetched_at. May raise to report a failure.
Lookup = Callable[..., str | bytes | Mapping[str, Any] | None]

_ENVELOPE_KEYS = ("payload", "http_status", "error")

# A task flushes its buffered responses when they reach either limit.
_BYTES_PER_BATCH = 16 << 20
_ROWS_PER_BATCH = 1000


@dataclass(frozen=True)
class FetchPolicy:
    """Request, retry and commit settings for a fetch.

    Attributes:
        fields: Comma-separated document attributes to request, or None for all.
        max_attempts: Maximum attempts per pair. Retries occur on no response, a 429 or a 5xx.
        first_pause: Initial backoff in seconds. Doubles after each retry.
        pairs_per_commit: Approximate number of pairs per write, which bounds the work lost if the
            job is interrupted.
    """

    fields: str | None = None
    max_attempts: int = 1
    first_pause: float = 1.0
    pairs_per_commit: int = 5000


def fetch_explores(
    listing_df: DataFrame,
    lookup: Lookup,
    path: str,
    model: str | None = None,
    explore: str | None = None,
    concurrency: int = 10,
    policy: FetchPolicy = FetchPolicy(),
    resume: bool = False,
) -> DataFrame:
    """Run `fetch_pairs` on the listed explores that match the `model` and `explore` filters."""
    pairs_df = filter_pairs(enumerate_pairs(listing_df), model, explore)
    return fetch_pairs(pairs_df, lookup, path, concurrency, policy, resume)


def fetch_pairs(
    pairs_df: DataFrame,
    lookup: Lookup,
    path: str,
    concurrency: int = 10,
    policy: FetchPolicy = FetchPolicy(),
    resume: bool = False,
) -> DataFrame:
    """Fetch each distinct (model, explore) pair, append the responses to `path`, and read it back.

    Runs `concurrency` tasks that each make one request at a time; disable speculative execution to
    stay within that limit. Failed requests and unusable responses are recorded as rows. If `lookup`
    is a context manager, each task enters it once, so it can handle login and logout. A retried
    task repeats its requests but does not write duplicate rows.

    Responses are written slice by slice in name order, so a lookup that loads a model or part of an
    archive does not have to reload it for every slice. With `resume`, pairs that already have a
    response in `path` are skipped.
    """
    if min(concurrency, policy.max_attempts, policy.pairs_per_commit) < 1:
        raise ValueError(
            "concurrency, max_attempts and pairs_per_commit must be at least 1"
        )
    spark = pairs_df.sparkSession
    schema = StructType.fromDDL(EXPLORE_DOCS.schema)
    pending_df = pairs_df.select(*EXPLORE_KEY).distinct()
    if resume and list_paths(spark, path, "part-*"):
        pending_df = pending_df.join(
            _read_fetched_responses(spark, path), list(EXPLORE_KEY), "left_anti"
        )

    fetch_partition = _make_fetch_task(lookup, policy, to_arrow_schema(schema))
    for slice_df in _split_into_slices(
        pending_df, policy.pairs_per_commit, concurrency
    ):
        requests_df = slice_df.select(*EXPLORE_KEY).sortWithinPartitions(*EXPLORE_KEY)
        requests_df.mapInArrow(fetch_partition, schema).write.parquet(path, "append")
    return _read_fetched_responses(spark, path)


def describe_responses(responses_df: DataFrame) -> DataFrame:
    """Return a fetch log with each response's status and payload size, omitting the payload."""
    return responses_df.select(
        *EXPLORE_KEY,
        "fetch_id",
        "http_status",
        F.isnull("payload").alias("failed"),
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        "error",
    )


def _read_fetched_responses(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(EXPLORE_DOCS.schema).parquet(literal_glob(path))


def _split_into_slices(
    pairs_df: DataFrame, pairs_per_slice: int, n_partitions: int
) -> Iterator[DataFrame]:
    """Yield evenly sized, contiguous key ranges of pairs, each with `n_partitions` partitions."""
    n_pairs = pairs_df.count()
    n_slices = math.ceil(n_pairs / pairs_per_slice)
    if n_slices <= 1:
        yield pairs_df.repartition(n_partitions)
        return

    def bucket_by_rank(n_buckets: int) -> Column:
        return F.expr(f"(rank - 1) * {n_buckets} DIV {n_pairs}")

    bucket_columns = {
        "slice": bucket_by_rank(n_slices),
        "queue": bucket_by_rank(n_slices * n_partitions) % n_partitions,
    }
    bucketed_df = (
        add_rank_and_group_size(pairs_df, EXPLORE_KEY)
        .withColumns(bucket_columns)
        .select(*EXPLORE_KEY, *bucket_columns)
    )
    staged_df = materialize(
        bucketed_df.hint("rebalance", "slice"), "requests", ["slice"]
    )
    for slice_id in range(n_slices):
        slice_df = staged_df.where(F.col("slice") == slice_id)
        yield slice_df.repartitionById(n_partitions, F.col("queue").cast("int"))


def _make_fetch_task(
    lookup: Lookup, policy: FetchPolicy, schema: pa.Schema
) -> Callable:
    """Build the `mapInArrow` function that maps batches of pairs to batches of responses."""
    fields, max_attempts, initial_backoff, _ = astuple(policy)
    lookup_kwargs = {"fields": fields} if fields else {}

    def build_row(pair: dict[str, str], response: Any) -> pa.RecordBatch:
        if isinstance(response, Mapping) and response.keys().isdisjoint(_ENVELOPE_KEYS):
            response = json.dumps(dict(response))
        if not isinstance(response, Mapping):
            response = (
                {} if response is None else {"http_status": 200, "payload": response}
            )
        failed = response.get("payload") is None
        error = (response.get("error") or "the answer has no body") if failed else None
        now = datetime.now(UTC).replace(tzinfo=None)
        defaults = {"fetch_id": secrets.randbits(63), "fetched_at": now}
        return pa.RecordBatch.from_pylist(
            [{**defaults, **response, **pair, "error": error}], schema
        )

    def format_error(exc: Exception) -> str:
        return f"{type(exc).__name__}: {exc}".encode(errors="replace").decode()

    def fetch_once(pair: dict[str, str]) -> tuple[pa.RecordBatch, bool]:
        """Make one request and return the response row and whether it is retryable."""
        try:
            response = lookup(pair["model_name"], pair["explore_name"], **lookup_kwargs)
        except Exception as exc:
            response = {"error": format_error(exc)}
        try:
            row = build_row(pair, response)
        except (TypeError, ValueError, OverflowError, RecursionError) as exc:
            return (
                build_row(pair, {"error": f"unusable answer: {format_error(exc)}"}),
                False,
            )
        status = row["http_status"][0].as_py()
        is_transient = (
            status in (None, HTTPStatus.TOO_MANY_REQUESTS) or status // 100 == 5
        )
        return row, is_transient and row["payload"].null_count == 1

    def fetch_with_retries(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for pair in (pair for batch in batches for pair in batch.to_pylist()):
            for attempt in range(1, max_attempts + 1):
                row, is_retryable = fetch_once(pair)
                yield row
                if not is_retryable or attempt == max_attempts:
                    break
                time.sleep(initial_backoff * 2 ** (attempt - 1))

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        is_context_manager = isinstance(lookup, contextlib.AbstractContextManager)
        buffer, buffer_bytes = [], 0
        with lookup if is_context_manager else contextlib.nullcontext():
            for row in fetch_with_retries(batches):
                buffer.append(row)
                buffer_bytes += row.nbytes
                if buffer_bytes >= _BYTES_PER_BATCH or len(buffer) >= _ROWS_PER_BATCH:
                    yield pa.concat_batches(buffer)
                    buffer, buffer_bytes = [], 0
        if buffer:
            yield pa.concat_batches(buffer)

    return fetch_partition
