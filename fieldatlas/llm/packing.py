"""Sequence packing that places similar documents in the same training sequence.

Each document's tokens are hashed into a feature vector and randomly projected to a few dimensions.
A Hilbert curve maps that space to a locality-preserving sort key. Documents are range-sorted by the
key, concatenated and split at sequence boundaries, so only the last sequence needs padding.

Only keys and lengths go through the sort. Token ids are computed once and shuffled once.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldatlas.llm.arrays import (
    RaggedArray,
    mix64,
    lengths_to_offsets,
    ranges,
    lengths_to_row_indices,
)
from fieldatlas.llm.documents import DOC_KEY, with_doc_key
from fieldatlas.llm.hilbert import hilbert_keys
from fieldatlas.llm.tasks import Batches, iter_chunks, map_partitions
from fieldatlas.llm.texts import to_binary_array, to_utf8_bytes
from fieldatlas.llm.vocabulary import Vocabulary, read_tokenizer_json
from fieldatlas.storage import Workspace

_HASHED_DIMENSIONS = 1024
_KEY_BITS = 60

# The slope at which the logistic function best approximates the standard normal CDF.
_LOGISTIC_SLOPE = 1.702

_PIECES_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long,"
    " ids binary"
)


def pack_documents(
    docs: DataFrame,
    eos_token_id: int,
    sequence_length: int = 4096,
    tokenizer_path: str | None = None,
    n_dimensions: int = 6,
    seed: int = 0,
) -> DataFrame:
    """Pack documents into sequences, returning one row per document piece with its position.

    Each document is encoded as its token ids followed by `eos_token_id`, for a total of
    `doc_tokens` tokens. A piece holds `length` of these tokens beginning at `start`, stored in
    `ids` as little-endian 32-bit integers, and is placed at `offset` in sequence `sequence_id`.
    Every sequence except the last is full.

    A null or empty text is encoded as just `eos_token_id`, and a long text spans as many sequences
    as needed. Rows with null or duplicate ids are packed too. Sort key ties are broken by id, so
    the result is independent of partitioning. Other input columns are dropped.
    """
    tokenizer_json = read_tokenizer_json(tokenizer_path)
    vocab_size = max(len(Vocabulary(tokenizer_json)), eos_token_id + 1)
    id_dtype = np.min_scalar_type(vocab_size - 1).newbyteorder("<")
    broadcast_tokenizer = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def tokenize_partition(batches: Batches):
        vocabulary = Vocabulary(broadcast_tokenizer.value)
        indexer = _HilbertIndexer(vocab_size, n_dimensions, seed)
        model = vocabulary.tokenizer.model

        def encode_pretoken(pretoken: str) -> list[int]:
            return [token.id for token in model.tokenize(pretoken)]

        for chunk, ids in vocabulary.encode_chunks(batches, encode_pretoken):
            ids_with_eos = np.insert(
                ids.values.astype(id_dtype), ids.offsets[1:], eos_token_id
            )
            yield {name: chunk[name] for name in ("doc_id", *DOC_KEY)} | {
                "key": indexer.keys(ids),
                "doc_tokens": ids.lengths + 1,
                "ids": to_binary_array(
                    RaggedArray(ids_with_eos, lengths_to_offsets(ids.lengths + 1))
                ),
            }

    def split_documents(batches: Batches):
        return (
            _split_into_pieces(chunk, sequence_length, id_dtype)
            for chunk in iter_chunks(batches, column="ids")
        )

    schema = "doc_id long, rank long, owner long, key long, doc_tokens long, ids binary"
    with Workspace(docs.sparkSession, "packing") as workspace:
        tokenized_df = map_partitions(with_doc_key(docs), tokenize_partition, schema)
        tokenized_df = workspace.keep(
            tokenized_df.withColumn("row_id", F.monotonically_increasing_id())
        )
        positions_df = workspace.keep(_compute_token_offsets(tokenized_df, workspace))
    # A shuffle hash join on the positions (about 1% of the bytes) avoids sorting the token ids.
    ids_df = tokenized_df.select("row_id", "doc_id", "ids")
    positioned_df = ids_df.join(positions_df.hint("shuffle_hash"), "row_id")
    return map_partitions(positioned_df, split_documents, _PIECES_SCHEMA)


def assemble_sequences(
    pieces_df: DataFrame, pad_id: int, sequence_length: int = 4096
) -> DataFrame:
    """Return one row per sequence with its padded `ids` and the start `offsets` of its pieces."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias(
        "pieces"
    )
    concatenated_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padded_ids = F.rpad(
        concatenated_ids, 4 * sequence_length, F.lit(pad_id.to_bytes(4, "little"))
    )
    return (
        pieces_df.groupBy("sequence_id")
        .agg(sorted_pieces)
        .select(
            "sequence_id",
            padded_ids.alias("ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )


class _HilbertIndexer:
    """Computes Hilbert curve sort keys for documents. The mapping is identical across tasks."""

    def __init__(self, vocab_size: int, n_dimensions: int, seed: int) -> None:
        self._slots = (
            mix64(np.arange(vocab_size, dtype=np.uint64)) % _HASHED_DIMENSIONS
        ).astype(np.int16)
        shape = _HASHED_DIMENSIONS, n_dimensions
        self._projection = np.random.default_rng(seed).standard_normal(shape)
        self._n_bits = min(_KEY_BITS // n_dimensions, 16)

    def keys(self, ids: RaggedArray) -> np.ndarray:
        n_cells = len(ids.lengths) * _HASHED_DIMENSIONS
        flat_indices = ids.rows * _HASHED_DIMENSIONS + self._slots[ids.values]
        vectors = np.sqrt(
            np.bincount(flat_indices, minlength=n_cells).reshape(-1, _HASHED_DIMENSIONS)
        )
        # Mean-center the vectors: all texts share a baseline, and only deviations distinguish them.
        vectors -= vectors.mean(axis=1, keepdims=True)
        vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)
        unit_coordinates = 1 / (
            1 + np.exp(-_LOGISTIC_SLOPE * (vectors @ self._projection))
        )
        return hilbert_keys(
            np.rint(unit_coordinates * (2**self._n_bits - 1)), self._n_bits
        )


def _compute_token_offsets(tokenized_df: DataFrame, workspace: Workspace) -> DataFrame:
    """Compute each row's global token offset.

    The offset is a prefix sum within the row's range partition plus the total of all preceding
    partitions.
    """
    sorted_df = tokenized_df.drop("doc_id", "ids").orderBy("key", *DOC_KEY, "row_id")
    ordering_columns = {
        "range": F.spark_partition_id(),
        "order": F.monotonically_increasing_id(),
    }
    partitioned_df = workspace.store(
        sorted_df.select("row_id", "doc_tokens").withColumns(ordering_columns), "ranges"
    )

    def exclusive_prefix_sum(window: Window):
        return F.sum("doc_tokens").over(window) - F.col("doc_tokens")

    partition_totals_df = partitioned_df.groupBy("range").agg(
        F.sum("doc_tokens").alias("doc_tokens")
    )
    base_offsets_df = partition_totals_df.select(
        "range", exclusive_prefix_sum(Window.orderBy("range")).alias("base")
    )
    local_offset = exclusive_prefix_sum(Window.partitionBy("range").orderBy("order"))
    return partitioned_df.join(base_offsets_df, "range").select(
        "row_id", (F.col("base") + local_offset).alias("position")
    )


def _split_into_pieces(
    chunk: pa.RecordBatch, sequence_length: int, id_dtype: np.dtype
) -> dict:
    id_bytes = to_utf8_bytes(chunk["ids"])
    doc_starts = chunk["position"].to_numpy()
    doc_tokens = id_bytes.lengths // id_dtype.itemsize
    doc_ends = doc_starts + doc_tokens
    n_pieces = (doc_ends - 1) // sequence_length - doc_starts // sequence_length + 1
    rows = lengths_to_row_indices(n_pieces)
    sequence_ids = ranges(doc_starts // sequence_length, n_pieces)
    piece_starts = np.maximum(doc_starts[rows], sequence_ids * sequence_length)
    piece_lengths = (
        np.minimum(doc_ends[rows], (sequence_ids + 1) * sequence_length) - piece_starts
    )
    return {
        "doc_id": chunk["doc_id"].take(rows),
        "start": piece_starts - doc_starts[rows],
        "length": piece_lengths,
        "doc_tokens": doc_tokens[rows],
        "sequence_id": sequence_ids,
        "offset": piece_starts % sequence_length,
        "ids": to_binary_array(
            RaggedArray(
                id_bytes.values.view(id_dtype).astype("<u4"),
                lengths_to_offsets(piece_lengths),
            )
        ),
    }
