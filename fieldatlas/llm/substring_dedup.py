"""Deduplicate passages across documents using prefix-partitioned suffix trees.

The word-level tree indexes only suffixes that start at an anchor; every sufficiently long passage
contains one (see `repeats`). Following the vertical partitioning of Mansour et al. (2011), each
prefix is extended until its suffixes fit in one task. The subtree for each prefix is then built in
memory, and its deep nodes give the maximal repeats (see `suffix_tree`).
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldatlas.llm import repeats
from fieldatlas.llm.arrays import RaggedArray, run_start_mask, lengths_to_offsets
from fieldatlas.llm.copies import Corpus
from fieldatlas.llm.suffix_tree import find_maximal_repeats
from fieldatlas.llm.tasks import (
    Batches,
    unnest_with_features,
    iter_chunks,
    map_partitions,
    align_batches_to_groups,
)
from fieldatlas.llm.texts import to_binary_array, to_utf8_bytes, words
from fieldatlas.operators.joins import lookup
from fieldatlas.storage import Workspace


def remove_repeated_passages(
    docs: DataFrame, window: int = 50, group_bytes: int = 4 << 20
) -> DataFrame:
    """Remove every run of `window` words that also occurs in a document with a smaller `doc_id`.

    Words are split on ASCII whitespace and compared without normalization. Windows are matched
    against the original input, and repeats within a single document are kept. Removed words and
    their trailing whitespace are deleted from `text`, which is otherwise unchanged. Adds
    `n_words`, `n_removed` and the maximal `removed` spans as word offsets. `group_bytes` limits
    the amount of text per subtree and does not affect the result.

    A null text has no words and stays null. Null ids sort last. Rows with the same id are not
    deduplicated against each other. Each input row is returned exactly once, and existing columns
    with the output names are overwritten.
    """
    with Workspace(docs.sparkSession, "suffix-trees") as workspace:
        corpus = Corpus(docs, workspace)
        segments = workspace.store(
            repeats.find_shared_segments(corpus, _WORD_ALPHABET, window), "segments"
        )
        prefixed_segments, skewed_segments = _partition_by_prefix(
            segments, window, group_bytes, workspace
        )

        def find_spans(batches: Batches):
            for group in align_batches_to_groups(
                iter_chunks(batches, group_bytes, "content"), "prefix"
            ):
                yield _find_repeated_passages(group, window)

        partitioned = (
            prefixed_segments.drop("anchor")
            .repartition("prefix")
            .sortWithinPartitions("prefix")
        )
        spans = map_partitions(partitioned, find_spans, repeats.SPANS_SCHEMA)
        if skewed_segments is not None:
            skewed_spans = repeats.find_skewed_anchor_spans(
                skewed_segments, _WORD_ALPHABET, window, F.col("rank"), workspace
            )
            spans = spans.unionByName(skewed_spans)
        doc_spans = workspace.keep(repeats.group_spans_by_document(spans, corpus))

    schema = (
        f"text string, n_words long, n_removed long, removed {repeats.SPAN_ARRAY_TYPE}"
    )
    return unnest_with_features(
        repeats.with_spans(docs, doc_spans),
        lambda chunk: _remove_spans(chunk, window),
        schema,
    )


def _read_words(texts: pa.Array):
    """Return word hashes and a function that renders a word range with a space after each word."""
    tokens = words(to_utf8_bytes(texts))
    data = tokens.symbols.tobytes()

    def render_range(start: int, stop: int) -> bytes:
        if start == stop:
            return b""
        return (
            b" ".join(data[tokens.starts[start] : tokens.stops[stop - 1]].split())
            + b" "
        )

    return tokens.hashed(), render_range


def _word_windows(content: Column, size: Column, window: int) -> Column:
    def window_text(end: Column) -> Column:
        prefix = F.call_function(
            "substring_index", content.cast("string"), F.lit(" "), end
        )
        return F.substring_index(prefix, " ", -window)

    # Hash each window, since the digest is about a tenth the size of the text.
    window_ends = F.sequence(F.lit(window), size)
    return F.transform(window_ends, lambda end: F.unhex(F.sha2(window_text(end), 256)))


_WORD_ALPHABET = repeats.Alphabet(_read_words, _word_windows)


def _partition_by_prefix(
    segments: DataFrame, window: int, group_bytes: int, workspace: Workspace
) -> tuple[DataFrame, DataFrame | None]:
    """Add a `prefix` partition key that hashes the first 1, 2, 4... words of each suffix.

    The shortest prefix whose group fits in `group_bytes` is used. Suffixes whose group is still
    too large at the full anchor length are returned separately, or None if there are none.
    """
    suffix = F.substr("content", F.col("lead") + 1).cast("string")
    anchor_length = repeats.choose_anchor_length(window)

    def hash_prefix(n_words: int) -> Column:
        return F.xxhash64(F.substring_index(suffix, " ", n_words))

    prefixed, n_words = segments.withColumn("prefix", hash_prefix(1)), 1
    while True:
        prefix_sizes = prefixed.groupBy("prefix").agg(
            F.sum(F.octet_length("content")).alias("weight")
        )
        skewed_prefixes = workspace.store(
            prefix_sizes.filter(F.col("weight") > group_bytes), "prefixes"
        )
        if skewed_prefixes.isEmpty():
            return prefixed, None
        if n_words == anchor_length:
            non_skewed = lookup(prefixed, skewed_prefixes, ["prefix"], "left_anti")
            return non_skewed, lookup(
                prefixed, skewed_prefixes, ["prefix"], "left_semi"
            )
        n_words = min(2 * n_words, anchor_length)
        extended_prefix = F.when(F.isnull("weight"), F.col("prefix")).otherwise(
            hash_prefix(n_words)
        )
        prefixed = lookup(prefixed, skewed_prefixes, ["prefix"], "left").withColumn(
            "prefix", extended_prefix
        )
        prefixed = prefixed.drop("weight")


def _find_repeated_passages(segments: pa.RecordBatch, window: int) -> dict:
    tokens = pc.split_pattern(segments["content"], b" ").flatten()
    symbols = tokens.dictionary_encode().indices.to_numpy()
    sizes = segments["size"].to_numpy()
    contents = to_utf8_bytes(segments["content"])
    space_positions = np.flatnonzero(contents.values == ord(" "))
    anchors = np.searchsorted(
        space_positions, contents.offsets[:-1] + segments["lead"].to_numpy()
    )
    n_before = anchors - lengths_to_offsets(sizes)[:-1]
    leaves, left, right = find_maximal_repeats(
        symbols,
        # Account for the empty token produced by each segment's trailing space.
        starts=anchors + np.arange(len(sizes)),
        n_before=n_before,
        n_after=sizes - n_before,
        subtrees=np.cumsum(run_start_mask(segments["prefix"].to_numpy())),
        ranks=segments["rank"].to_numpy(),
        min_depth=repeats.choose_anchor_length(window),
        min_length=window,
    )
    return repeats.to_document_spans(
        segments, leaves, n_before[leaves] - left, n_before[leaves] + right
    )


def _remove_spans(chunk: pa.RecordBatch, window: int) -> dict:
    texts = to_utf8_bytes(chunk["text"])
    tokens = words(texts)
    n_words = np.diff(tokens.offsets)
    removal = repeats.compute_removal(chunk["spans"], n_words, window)

    # Extend each word to the next word or the end of its text to include trailing whitespace.
    word_ends = np.append(tokens.starts[1:], 0)[: len(tokens.starts)]
    word_ends[tokens.offsets[1:][n_words > 0] - 1] = texts.offsets[1:][n_words > 0]
    starts = tokens.starts[removal.covered]
    stops = word_ends[removal.covered]
    remaining_bytes = texts.values[
        ~repeats.coverage_mask(starts, stops, len(texts.values))
    ]
    cumulative_removed = lengths_to_offsets(stops - starts)[
        lengths_to_offsets(removal.counts)
    ]
    text = to_binary_array(
        RaggedArray(remaining_bytes, texts.offsets - cumulative_removed)
    ).view(pa.string())
    return {
        "text": pc.if_else(chunk["text"].is_valid(), text, None),
        "n_words": n_words,
        "n_removed": removal.counts,
        "removed": removal.spans,
    }
