"""Partition documents into shards of nearly equal byte size using histogram sort.

Each document has a 128-bit sort key: its text hash followed by its id hash. Sorting by this key
randomizes the corpus order while keeping identical texts adjacent. Splitters are found without
shuffling any text (Kale and Krishnan, 1993): each pass counts the exact bytes between probe keys
across all partitions, then adds finer probes wherever a splitter still misses its target. The
documents are then shuffled once.

A shard of a large corpus is far too large for one task, so the same search also splits each shard
into parts. The histogram gives each part's row offset, so slots are numbered without gaps.
"""

from __future__ import annotations

import bisect
import itertools
import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldatlas.llm.arrays import find_runs
from fieldatlas.llm.documents import make_temp_column_names, text_or_empty
from fieldatlas.llm.tasks import Batches, map_partitions
from fieldatlas.llm.texts import to_utf8_bytes
from fieldatlas.storage import Workspace

# Cap the part count to bound the histogram size. Parts grow beyond `part_bytes` if necessary.
MAX_PARTS = 1 << 16

_KEY_BYTES = 16
_ID_BITS = 64
_PROBES_PER_PASS = 2048
_PROBES_PER_SPLITTER = 4

# Part boundaries within a shard only affect load balancing, so a looser tolerance is enough.
_PART_TOLERANCE = 0.25


class _Bin(NamedTuple):
    """Key range and totals for the documents between two adjacent probes."""

    lowest: int
    highest: int
    n_bytes: int
    n_rows: int


class _SplitTarget(NamedTuple):
    n_bytes: float
    slack: float


def assign_shards(
    docs: DataFrame, n_shards: int, tolerance: float = 0.002, part_bytes: int = 16 << 20
) -> DataFrame:
    """Add each document's `size`, `shard` and `slot` (its gapless, 0-based index in the shard).

    `size` is the UTF-8 length of the text plus one, so a null or empty text has size 1. The
    cumulative bytes at each shard boundary differ from the target by at most `tolerance` times the
    mean shard size or, if a single document straddles the target, by at most half that document.
    Identical texts are split across shards only if the tolerance cannot be met otherwise. Rows
    with the same id and text are treated as one indivisible document and get consecutive slots.
    Null ids are treated like any other id.

    The result does not depend on the partitioning of `docs`. Empty input gives empty output, and
    existing `size`, `shard` and `slot` columns are overwritten.
    """
    size = F.octet_length(text_or_empty()).cast("long") + 1
    with Workspace(docs.sparkSession, "sharding") as workspace:
        keys = workspace.store(
            docs.select(_sort_key().alias("key"), size.alias("size")), "keys"
        )
        bins = _compute_histogram(keys, [])
        total_bytes = sum(bin_.n_bytes for bin_ in bins)
        n_parts = max(
            1,
            min(math.ceil(total_bytes / n_shards / part_bytes), MAX_PARTS // n_shards),
        )
        targets = _compute_split_targets(
            total_bytes / n_shards, n_shards, n_parts, tolerance
        )
        while probes := _refine_probes(bins, targets):
            bins = _compute_histogram(keys, probes)

    temp_columns = make_temp_column_names(["key", "place"])
    key = F.col(temp_columns["key"])
    assignment = F.col(temp_columns["place"])
    assigned_docs = docs.withColumn(temp_columns["key"], _sort_key()).withColumn(
        temp_columns["place"], _build_partitioner(bins, targets, n_parts)(key)
    )
    row_number = F.row_number().over(
        Window.partitionBy(assignment["part"]).orderBy(key)
    )
    return assigned_docs.withColumns(
        {
            "size": size,
            "shard": assignment["shard"],
            "slot": assignment["first_slot"] + row_number - 1,
        }
    ).drop(*temp_columns.values())


def write_shards(docs: DataFrame, path: str, n_shards: int, **options) -> None:
    """Write `docs` as Parquet to a new directory, partitioned as `shard=<number>`."""
    sharded = assign_shards(docs, n_shards, **options).sortWithinPartitions(
        "shard", "slot"
    )
    sharded.write.partitionBy("shard").parquet(path)


def _sort_key() -> Column:
    hashes = F.xxhash64(text_or_empty()), F.xxhash64("doc_id")
    return F.unhex(F.concat(*(F.lpad(F.hex(hash_col), 16, "0") for hash_col in hashes)))


def _keys_to_numpy(keys: pa.Array | list[int]) -> np.ndarray:
    if isinstance(keys, list):
        return np.array([key.to_bytes(_KEY_BYTES) for key in keys], f"S{_KEY_BYTES}")
    return to_utf8_bytes(keys).values.view(f"S{_KEY_BYTES}")


def _compute_histogram(keys: DataFrame, probes: list[int]) -> list[_Bin]:
    """Return the non-empty bins between sorted `probes`, in order. Only bin totals are shuffled."""
    boundaries = _keys_to_numpy(probes)

    def aggregate_bins(batches: Batches):
        for batch in batches:
            batch = batch.sort_by("key")
            bin_ids = np.searchsorted(boundaries, _keys_to_numpy(batch["key"]), "right")
            starts, lengths = find_runs(bin_ids)
            yield {
                "bin": bin_ids[starts],
                "lowest": batch["key"].take(starts),
                "highest": batch["key"].take(starts + lengths - 1),
                "n_bytes": np.add.reduceat(batch["size"].to_numpy(), starts),
                "n_rows": lengths,
            }

    schema = "bin long, lowest binary, highest binary, n_bytes long, n_rows long"
    totals = (
        map_partitions(keys, aggregate_bins, schema)
        .groupBy("bin")
        .agg(F.min("lowest"), F.max("highest"), F.sum("n_bytes"), F.sum("n_rows"))
    )
    return sorted(
        _Bin(int.from_bytes(min_key), int.from_bytes(max_key), n_bytes, n_rows)
        for _, min_key, max_key, n_bytes, n_rows in totals.collect()
    )


def _compute_split_targets(
    shard_bytes: float, n_shards: int, n_parts: int, tolerance: float
) -> list[_SplitTarget]:
    """Compute the target cumulative bytes and allowed error for each part boundary."""
    bytes_per_part = shard_bytes / n_parts
    part_slack = bytes_per_part * _PART_TOLERANCE
    return [
        _SplitTarget(
            i * bytes_per_part,
            part_slack if i % n_parts else min(part_slack, shard_bytes * tolerance),
        )
        for i in range(1, n_shards * n_parts)
    ]


def _refine_probes(bins: list[_Bin], targets: list[_SplitTarget]) -> list[int]:
    """Return the probes for the next pass, or an empty list if the search has converged.

    The bin boundaries around each target are retained, and bins that miss a target are subdivided.
    """
    if not bins:
        return []
    byte_offsets = [0, *itertools.accumulate(bin_.n_bytes for bin_ in bins)]
    probes, bins_to_split = set(), []
    for target in targets:
        i = bisect.bisect_right(byte_offsets, target.n_bytes) - 1
        probes.update(bin_.lowest for bin_ in bins[i : i + 2])
        error = min(
            target.n_bytes - byte_offsets[i], byte_offsets[i + 1] - target.n_bytes
        )
        if error > target.slack and bins[i].lowest < bins[i].highest:
            bins_to_split.append(bins[i])
    if not bins_to_split:
        return []
    probes_per_target = max(
        _PROBES_PER_SPLITTER, _PROBES_PER_PASS // len(bins_to_split)
    )
    for bin_, group in itertools.groupby(bins_to_split):
        probes.update(_subdivide_bin(bin_, probes_per_target * len(list(group))))
    return sorted(probes)


def _subdivide_bin(bin_: _Bin, n_probes: int) -> list[int]:
    """Return evenly spaced probes, aligned to text hashes if the bin holds more than one text."""
    shift = _ID_BITS if bin_.lowest >> _ID_BITS != bin_.highest >> _ID_BITS else 0
    low = bin_.lowest >> shift
    high = bin_.highest >> shift
    return [
        (low + (high - low) * step // n_probes) << shift
        for step in range(1, n_probes + 1)
    ]


def _build_partitioner(bins: list[_Bin], targets: list[_SplitTarget], n_parts: int):
    """Build a UDF that maps a sort key to its `part`, its `shard` and the part's `first_slot`."""
    byte_offsets = np.cumsum([0, *(bin_.n_bytes for bin_ in bins)])
    row_offsets = np.cumsum([0, *(bin_.n_rows for bin_ in bins)])
    midpoints = (byte_offsets[:-1] + byte_offsets[1:]) / 2
    first_bins = np.searchsorted(
        midpoints, [0, *(target.n_bytes for target in targets)]
    )
    splitters = _keys_to_numpy(
        [bins[i].lowest for i in first_bins[1:] if i < len(bins)]
    )
    first_rows = row_offsets[first_bins].reshape(-1, n_parts)
    first_slots = (first_rows - first_rows[:, :1]).ravel()

    @F.arrow_udf("part long, shard int, first_slot long")
    def assign_part(keys: pa.Array) -> pa.Array:
        parts = np.searchsorted(splitters, _keys_to_numpy(keys), "right")
        columns = [parts, (parts // n_parts).astype(np.int32), first_slots[parts]]
        return pa.StructArray.from_arrays(columns, ["part", "shard", "first_slot"])

    return assign_part
