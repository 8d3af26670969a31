"""Minimizer-based partitioning that co-locates duplicate text windows without shuffling them all.

A window's *anchor* is its n-gram with the smallest hash (its minimizer; Roberts et al., 2004).
Identical windows have the same anchor, and adjacent windows usually do. Each text is therefore
split into overlapping *segments*, one per anchor, and two windows can only match if their segments
share an anchor. Segments whose anchor occurs only once in the corpus are never materialized. Hashes
are used only for partitioning; equality is checked on the text itself.

Positions are measured in symbols of an `Alphabet`. Spans are half-open: [`start`, `stop`).
"""

from __future__ import annotations

import itertools
from collections import defaultdict
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldatlas.llm.arrays import (
    RaggedArray,
    run_start_mask,
    hash_ngrams,
    merge_spans,
    lengths_to_offsets,
    ranges,
    lengths_to_row_indices,
)
from fieldatlas.llm.copies import Corpus, deduplicate_batch, get_shared_fingerprints
from fieldatlas.llm.documents import DOC_KEY, join_columns, doc_key_columns
from fieldatlas.llm.tasks import map_chunks, nest_columns
from fieldatlas.llm.texts import to_list_array, from_list_array
from fieldatlas.operators.joins import lookup
from fieldatlas.storage import Workspace

SPANS_SCHEMA = "rank long, owner long, start int, stop int"
SPAN_ARRAY_TYPE = "array<struct<start: int, stop: int>>"

# `size` is the segment length in symbols and `lead` is the byte offset of its anchor. `starts` is
# an array because the same segment can occur several times in a text.
_SEGMENTS_SCHEMA = "anchor long, content binary, size int, lead int, rank long, owner long, starts array<int>"

# Anchors are computed in tiles of this many windows. Each hash's low bits are replaced by its
# position in the tile.
_TILE_SIZE = 1 << 15
_POSITION_MASK = np.uint64((1 << 20) - 1)


class Alphabet(NamedTuple):
    """Defines how texts are tokenized into symbols.

    `read` returns a column's symbols as integers, and a function that decodes a symbol range to
    bytes. `windows` takes a segment's `content`, its `size` and a window size, and returns the bytes
    of each window.
    """

    read: Callable[[pa.Array], tuple[RaggedArray, Callable[[int, int], bytes]]]
    windows: Callable[[Column, Column, int], Column]


class AnchoredSegments(NamedTuple):
    """Segments and their anchors, with positions indexing a chunk's flattened symbol array."""

    rows: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    anchor_starts: np.ndarray
    anchors: np.ndarray


class RemovalResult(NamedTuple):
    """Merged `spans` and removed symbol `counts` per row, plus a per-symbol `covered` mask."""

    spans: pa.Array
    counts: np.ndarray
    covered: np.ndarray


def choose_anchor_length(window_size: int) -> int:
    """Return an anchor length long enough to be rare but short enough for many windows to share."""
    if not 1 <= window_size <= _TILE_SIZE:
        raise ValueError(f"A window has 1 to {_TILE_SIZE} symbols")
    return max(1, window_size * 8 // 25)


def find_anchors(symbols: RaggedArray, window_size: int) -> AnchoredSegments:
    """Split each row into segments so that every window belongs to exactly one.

    If several n-grams tie for the smallest hash, the leftmost is the anchor.
    """
    anchor_length = choose_anchor_length(window_size)
    n_windows = len(symbols.values) - window_size + 1
    if n_windows <= 0:
        return AnchoredSegments(*[np.zeros(0, np.int64)] * 4, np.zeros(0, np.uint64))
    tiles = []
    for tile_start in range(0, n_windows, _TILE_SIZE):
        hashes = hash_ngrams(
            symbols.values[tile_start : tile_start + _TILE_SIZE + window_size - 1],
            anchor_length,
        )
        rolling_min = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
        width = 1
        while (step := min(width, window_size - anchor_length + 1 - width)) > 0:
            rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
            width = width + step
        run_starts = np.flatnonzero(run_start_mask(rolling_min))
        anchor_starts = (rolling_min[run_starts] & _POSITION_MASK).astype(np.int64)
        tiles.append(
            (tile_start + run_starts, tile_start + anchor_starts, hashes[anchor_starts])
        )
    run_starts, anchor_starts, anchors = map(np.concatenate, zip(*tiles, strict=True))
    is_new_anchor = run_start_mask(anchor_starts)
    run_starts, anchor_starts, anchors = (
        run_starts[is_new_anchor],
        anchor_starts[is_new_anchor],
        anchors[is_new_anchor],
    )

    rows = np.searchsorted(symbols.offsets, anchor_starts, "right") - 1
    starts = np.maximum(run_starts, symbols.offsets[rows])
    stops = np.minimum(
        np.append(run_starts[1:], n_windows) + window_size - 1,
        symbols.offsets[rows + 1],
    )
    has_full_window = stops - starts >= window_size
    return AnchoredSegments(
        *(
            column[has_full_window]
            for column in (rows, starts, stops, anchor_starts, anchors)
        )
    )


def find_shared_segments(
    corpus: Corpus, alphabet: Alphabet, window_size: int
) -> DataFrame:
    """Return segments whose anchor occurs more than once, using each distinct text's first document."""

    def compute_anchor_hashes(texts: pa.Array) -> RaggedArray:
        segments = find_anchors(alphabet.read(texts)[0], window_size)
        return RaggedArray(
            segments.anchors, np.searchsorted(segments.rows, np.arange(len(texts) + 1))
        )

    def extract_segments(chunk: pa.RecordBatch) -> dict:
        chunk = deduplicate_batch(chunk, "text_id")
        symbols, decode_range = alphabet.read(chunk["text"])
        segments = find_anchors(symbols, window_size)
        is_shared = pc.is_in(
            segments.anchors.astype(np.uint32),
            pa.array(get_shared_fingerprints(chunk).values),
        )
        segments = AnchoredSegments(
            *(column[is_shared.to_numpy(False)] for column in segments)
        )

        occurrences = defaultdict(list)
        locations = (
            segments.rows.tolist(),
            segments.starts.tolist(),
            segments.stops.tolist(),
        )
        for index, (row, start, stop) in enumerate(zip(*locations, strict=True)):
            occurrences[row, decode_range(start, stop)].append(index)
        indices = np.fromiter(
            itertools.chain.from_iterable(occurrences.values()), np.int64
        )
        offsets = lengths_to_offsets(list(map(len, occurrences.values())))
        starts = (segments.starts - symbols.offsets[segments.rows])[indices].astype(
            np.int32
        )
        unique_segments = AnchoredSegments(
            *(column[indices[offsets[:-1]]] for column in segments)
        )
        prefixes = map(
            decode_range,
            unique_segments.starts.tolist(),
            unique_segments.anchor_starts.tolist(),
        )
        return {name: chunk[name].take(unique_segments.rows) for name in DOC_KEY} | {
            "anchor": unique_segments.anchors.view(np.int64),
            "content": [content for _, content in occurrences],
            "size": unique_segments.stops - unique_segments.starts,
            "lead": list(map(len, prefixes)),
            "starts": to_list_array(RaggedArray(starts, offsets)),
        }

    return map_chunks(
        corpus.with_shared_marks(compute_anchor_hashes),
        extract_segments,
        _SEGMENTS_SCHEMA,
    )


def to_document_spans(
    segments: pa.RecordBatch, rows: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> dict:
    """Convert segment-relative spans to document spans (`SPANS_SCHEMA`) at each segment occurrence."""
    rows, starts, stops = merge_spans(rows, starts, stops)
    segment_starts = from_list_array(segments["starts"])
    n_occurrences = segment_starts.lengths[rows]
    base_offsets = segment_starts.values[
        ranges(segment_starts.offsets[rows], n_occurrences)
    ]
    return {
        name: segments[name].take(np.repeat(rows, n_occurrences)) for name in DOC_KEY
    } | {
        "start": np.repeat(starts, n_occurrences) + base_offsets,
        "stop": np.repeat(stops, n_occurrences) + base_offsets,
    }


def find_skewed_anchor_spans(
    segments_df: DataFrame,
    alphabet: Alphabet,
    window_size: int,
    precedence: Column,
    workspace: Workspace,
) -> DataFrame:
    """Return the spans (`SPANS_SCHEMA`) of windows that also occur at a lower `precedence`.

    Handles anchors of any frequency. An anchor in boilerplate can have more segments than a single
    task can index, so duplicates are found by aggregation, which combines map-side before the
    shuffle. Whole segments are compared first, then the individual windows of the remaining ones.
    """

    def flag_duplicates(df: DataFrame) -> DataFrame:
        earliest_df = df.groupBy("content").agg(F.min(precedence).alias("earliest"))
        is_duplicate = (precedence > F.col("earliest")).alias("later")
        return lookup(df, earliest_df, ["content"]).select(*df.columns, is_duplicate)

    def select_duplicate_spans(df: DataFrame) -> DataFrame:
        stop = F.col("start") + F.col("size")
        return df.filter("later").select(*DOC_KEY, "start", stop.alias("stop"))

    occurrences_df = segments_df.select(
        *DOC_KEY, "content", "size", F.explode("starts").alias("start")
    )
    flagged_segments_df = workspace.store(flag_duplicates(occurrences_df), "crowded")
    window_contents = alphabet.windows(F.col("content"), F.col("size"), window_size)
    windows_df = (
        flagged_segments_df.filter(~F.col("later"))
        .repartition(workspace.spark.sparkContext.defaultParallelism, *DOC_KEY, "start")
        .select(
            *DOC_KEY, "start", F.posexplode(window_contents).alias("step", "content")
        )
        .withColumns(
            {"start": F.col("start") + F.col("step"), "size": F.lit(window_size)}
        )
    )
    return select_duplicate_spans(flagged_segments_df).unionByName(
        select_duplicate_spans(flag_duplicates(windows_df))
    )


def group_spans_by_document(spans_df: DataFrame, corpus: Corpus) -> DataFrame:
    """Collect each document's distinct `spans` into an array, bounded in size by the document length.

    Only the first document of each distinct text was searched, so later exact duplicates get a
    single span covering the entire text.
    """
    first_ranks_df = corpus.texts.select("digest", F.col("rank").alias("first_rank"))
    duplicates_df = lookup(corpus.rows, first_ranks_df, ["digest"]).filter(
        F.col("rank") > F.col("first_rank")
    )
    full_spans_df = duplicates_df.select(
        *DOC_KEY, F.lit(0).alias("start"), F.col("n_bytes").alias("stop")
    )
    span_list = F.collect_list(F.struct("start", "stop")).alias("spans")
    return (
        spans_df.unionByName(full_spans_df).distinct().groupBy(*DOC_KEY).agg(span_list)
    )


def with_spans(docs: DataFrame, doc_spans_df: DataFrame) -> DataFrame:
    """Nest the columns of `docs` and add each document's `spans`, or null if it has none.

    Uses a shuffle hash join to avoid sorting the texts.
    """
    return join_columns(
        nest_columns(docs), doc_spans_df.hint("shuffle_hash"), doc_key_columns()
    )


def compute_removal(
    spans: pa.Array, lengths: np.ndarray, window_size: int
) -> RemovalResult:
    """Clip spans to their row's length, drop those shorter than a window, and merge the rest."""
    rows = lengths_to_row_indices(spans.value_lengths().fill_null(0).to_numpy())
    starts, stops = (column.to_numpy() for column in spans.flatten().flatten())
    stops = np.minimum(stops, lengths[rows])
    has_full_window = stops - starts >= window_size
    rows, starts, stops = merge_spans(
        rows[has_full_window], starts[has_full_window], stops[has_full_window]
    )

    row_offsets = lengths_to_offsets(lengths)
    span_offsets = np.searchsorted(rows, np.arange(len(lengths) + 1))
    merged_spans = pa.StructArray.from_arrays(
        [starts, stops.astype(np.int32)], ["start", "stop"]
    )
    return RemovalResult(
        to_list_array(RaggedArray(merged_spans, span_offsets)),
        np.diff(lengths_to_offsets(stops - starts)[span_offsets]),
        coverage_mask(
            row_offsets[rows] + starts, row_offsets[rows] + stops, row_offsets[-1]
        ),
    )


def coverage_mask(starts: np.ndarray, stops: np.ndarray, length: int) -> np.ndarray:
    """Return a mask of the positions covered by the spans, which must be sorted and non-overlapping."""
    run_lengths = np.diff(
        np.column_stack([starts, stops]).ravel(), prepend=0, append=length
    )
    return np.repeat(np.arange(len(run_lengths)) % 2 == 1, run_lengths)
