"""Deduplicate long byte substrings using suffix arrays.

A suffix array over the whole corpus would not fit on one machine, and column-wise construction
takes one pass per byte of the longest string. Texts are therefore split into short segments such
that identical windows land in the same group (see `repeats`), and each task builds the
Burrows-Wheeler transform of a few megabytes of segments at a time (see `bwt`). Adjacent suffixes
whose longest common prefix (LCP) covers a full window start with the same window, and all but the
earliest occurrence are duplicates.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldatlas.llm import repeats
from fieldatlas.llm.arrays import (
    RaggedArray,
    run_start_mask,
    lengths_to_offsets,
    ranges,
    lengths_to_row_indices,
    find_runs,
    hash_slices,
)
from fieldatlas.llm.bwt import MAX_LCP, build_suffix_array
from fieldatlas.llm.copies import Corpus
from fieldatlas.llm.documents import DOC_KEY
from fieldatlas.llm.shared_files import task_folder
from fieldatlas.llm.tasks import (
    Batches,
    unnest_with_features,
    iter_chunks,
    map_partitions,
    align_batches_to_groups,
)
from fieldatlas.llm.texts import (
    to_binary_array,
    factorize,
    from_list_array,
    to_utf8_bytes,
)
from fieldatlas.operators.joins import lookup
from fieldatlas.storage import Workspace


def remove_repeated_bytes(
    docs: DataFrame, window: int = 100, group_bytes: int = 2 << 20
) -> DataFrame:
    """Remove every substring of `window` bytes that has an earlier occurrence.

    An occurrence is earlier if it is in a document with a smaller id, or at a smaller offset in the
    same document, even if the two overlap. Windows never span documents and are matched against
    the original input. Adds `n_bytes`, `n_removed`, the maximal `removed` spans, and the
    `remaining` bytes, which may be cut in the middle of a UTF-8 character. `group_bytes` limits
    how much text a task indexes at once and does not affect the result.

    A null text is treated as empty, and null ids sort last. Duplicate rows are treated as one
    document and get the same result. Different texts with the same id are ordered by hash. Each
    input row is returned exactly once, and existing columns with the output names are overwritten.
    """
    if window > MAX_LCP:
        raise ValueError(f"A window has at most {MAX_LCP} bytes")
    with Workspace(docs.sparkSession, "suffix-arrays") as workspace:
        corpus = Corpus(docs, workspace)
        segments = workspace.store(
            repeats.find_shared_segments(corpus, _BYTE_ALPHABET, window), "segments"
        )
        anchor_sizes = segments.groupBy("anchor").agg(F.sum("size").alias("weight"))
        skewed_anchors = workspace.store(
            anchor_sizes.filter(F.col("weight") > group_bytes), "anchors"
        )

        non_skewed_segments = lookup(segments, skewed_anchors, ["anchor"], "left_anti")
        spans = _find_spans_by_suffix_array(
            non_skewed_segments, window, group_bytes, workspace.path("transforms")
        )
        if not skewed_anchors.isEmpty():
            skewed_segments = lookup(segments, skewed_anchors, ["anchor"], "left_semi")
            precedence = F.struct(*DOC_KEY, "start")
            spans = spans.unionByName(
                repeats.find_skewed_anchor_spans(
                    skewed_segments, _BYTE_ALPHABET, window, precedence, workspace
                )
            )
        doc_spans = workspace.keep(repeats.group_spans_by_document(spans, corpus))

    schema = f"n_bytes long, n_removed long, removed {repeats.SPAN_ARRAY_TYPE}, remaining binary"
    return unnest_with_features(
        repeats.with_spans(docs, doc_spans),
        lambda chunk: _remove_spans(chunk, window),
        schema,
    )


def _read_bytes(texts: pa.Array):
    symbols = to_utf8_bytes(texts)
    data = symbols.values.tobytes()
    return symbols, lambda start, stop: data[start:stop]


def _byte_windows(content: Column, size: Column, window: int) -> Column:
    window_starts = F.sequence(F.lit(1), size - window + 1)
    return F.transform(window_starts, lambda start: F.substring(content, start, window))


_BYTE_ALPHABET = repeats.Alphabet(_read_bytes, _byte_windows)


def _find_spans_by_suffix_array(
    segments: DataFrame, window: int, group_bytes: int, location: str
) -> DataFrame:
    def find_spans(batches: Batches):
        with task_folder(location) as scratch_fs:
            chunks = iter_chunks(batches, group_bytes, "content", row_bytes=32)
            for group in align_batches_to_groups(chunks, "anchor"):
                yield _find_repeated_windows(group, window, scratch_fs)
                yield _find_repeated_segments(group)

    partitioned = segments.repartition("anchor").sortWithinPartitions("anchor")
    return map_partitions(partitioned, find_spans, repeats.SPANS_SCHEMA)


def _candidate_segment_mask(
    strings: RaggedArray, anchor_offsets: np.ndarray, window: int
) -> np.ndarray:
    """Return a mask of the distinct segments that may share a window with another segment.

    A shared window must have at least half of its non-anchor bytes on one side of the anchor.
    """
    anchor_length = repeats.choose_anchor_length(window)
    extension = (window - anchor_length) // 2
    is_candidate = np.zeros(len(anchor_offsets), bool)
    for starts in (anchor_offsets - extension, anchor_offsets):
        rows = np.flatnonzero(
            (starts >= 0) & (starts + anchor_length + extension <= strings.lengths)
        )
        slice_starts = strings.offsets[rows] + starts[rows]
        _, codes = factorize(
            hash_slices(
                strings.values, slice_starts, slice_starts + anchor_length + extension
            )
        )
        is_candidate[rows] |= np.bincount(codes)[codes] > 1
    return is_candidate


def _assign_window_ids(
    strings: RaggedArray,
    anchor_offsets: np.ndarray,
    window: int,
    scratch_fs: fs.FileSystem,
) -> np.ndarray:
    """Assign each position an id shared by exactly the positions that start the same window."""
    is_candidate = _candidate_segment_mask(strings, anchor_offsets, window)
    positions = ranges(
        strings.offsets[:-1][is_candidate], strings.lengths[is_candidate]
    )
    candidates = RaggedArray(
        strings.values[positions], lengths_to_offsets(strings.lengths[is_candidate])
    )
    suffix_array, lcp = build_suffix_array(candidates, scratch_fs)
    sorted_positions = positions[suffix_array]
    is_new_window = lcp < window
    window_ids = np.arange(len(strings.values), dtype=np.int32)
    window_ids[sorted_positions] = sorted_positions[is_new_window][
        np.cumsum(is_new_window) - 1
    ]
    return window_ids


def _find_repeated_windows(
    segments: pa.RecordBatch, window: int, scratch_fs: fs.FileSystem
) -> dict:
    """Return the spans of all duplicate windows, excluding each window's first occurrence.

    Identical segments are indexed only once.
    """
    contents = segments["content"].dictionary_encode()
    strings = to_utf8_bytes(contents.dictionary)
    anchor_offsets = np.empty(len(contents.dictionary), np.int64)
    anchor_offsets[contents.indices.to_numpy()] = segments["lead"].to_numpy()
    id_by_position = _assign_window_ids(strings, anchor_offsets, window, scratch_fs)

    occurrences = from_list_array(segments["starts"])
    sort_keys = [segments[name].to_numpy() for name in DOC_KEY] + [
        occurrences.values[occurrences.offsets[:-1]]
    ]
    order = np.lexsort(sort_keys[::-1])
    segment_ranks = np.empty(len(order), np.int64)
    segment_ranks[order] = np.cumsum(
        run_start_mask(*(column[order] for column in sort_keys))
    )

    n_windows = segments["size"].to_numpy() - window + 1
    rows = lengths_to_row_indices(n_windows)
    window_offsets = ranges(0, n_windows)
    window_ids = id_by_position[
        strings.offsets[contents.indices.to_numpy()][rows] + window_offsets
    ]
    order_keys = segment_ranks[rows] << 32 | window_offsets
    min_order_keys = np.full(len(id_by_position), order_keys.max())
    np.minimum.at(min_order_keys, window_ids, order_keys)

    is_duplicate = order_keys > min_order_keys[window_ids]
    run_starts, run_lengths = find_runs(rows, is_duplicate)
    run_starts, run_lengths = (
        run_starts[is_duplicate[run_starts]],
        run_lengths[is_duplicate[run_starts]],
    )
    stops = window_offsets[run_starts] + run_lengths + window - 1
    return repeats.to_document_spans(
        segments, rows[run_starts], window_offsets[run_starts], stops
    )


def _find_repeated_segments(segments: pa.RecordBatch) -> dict:
    """Return a full-segment span for each repeat of a segment within the same document."""
    occurrences = from_list_array(segments["starts"])
    is_duplicate = ~run_start_mask(occurrences.rows)
    rows = occurrences.rows[is_duplicate]
    starts = occurrences.values[is_duplicate]
    stops = starts + segments["size"].to_numpy()[rows]
    return {name: segments[name].take(rows) for name in DOC_KEY} | {
        "start": starts,
        "stop": stops,
    }


def _remove_spans(chunk: pa.RecordBatch, window: int) -> dict:
    texts = to_utf8_bytes(chunk["text"])
    removal = repeats.compute_removal(chunk["spans"], texts.lengths, window)
    remaining = RaggedArray(
        texts.values[~removal.covered],
        lengths_to_offsets(texts.lengths - removal.counts),
    )
    return {
        "n_bytes": texts.lengths,
        "n_removed": removal.counts,
        "removed": removal.spans,
        "remaining": to_binary_array(remaining),
    }
