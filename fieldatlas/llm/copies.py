"""Detect exact duplicate texts, and content that the remaining texts share.

Most of a corpus is unique, so operators that compare documents first reduce each text to
*fingerprints*, a content-defined sample of hashes, and find out which are shared. This shuffles
only the fingerprints, and only shared content goes on to the expensive stages.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldatlas.llm.arrays import (
    RaggedArray,
    run_start_mask,
    mix64,
    lengths_to_offsets,
    find_runs,
)
from fieldatlas.llm.documents import DOC_KEY, with_doc_key
from fieldatlas.llm.tasks import Batches, iter_chunks, map_partitions
from fieldatlas.llm.texts import to_binary_array, to_utf8_bytes
from fieldatlas.operators.joins import lookup
from fieldatlas.storage import Workspace, compact_partitions

FingerprintFunction = Callable[[pa.Array], RaggedArray]

# Bytes of text per map-side combine. A shuffle bucket holds about as many fingerprints as a block.
_BLOCK_BYTES = 8 << 20


class Corpus:
    """Documents grouped into exact duplicates by the SHA-256 digest of their text.

    `rows` holds the `doc_id`, `DOC_KEY`, `digest` and `n_bytes` of each input row. `texts` holds
    one row per `digest`, with a `text_id`, the row count `n_rows`, and the `DOC_KEY` and `doc_id`
    of its first document.
    """

    def __init__(self, docs: DataFrame, workspace: Workspace) -> None:
        self._docs = with_doc_key(docs)
        self._work = workspace
        metadata = {
            "digest": F.unhex(F.sha2("text", 256)),
            "n_bytes": F.octet_length("text"),
        }
        self.rows = workspace.store(
            self._docs.withColumns(metadata).drop("text"), "rows"
        )
        distinct_texts = self.rows.groupBy("digest", "owner").agg(
            F.min("rank").alias("rank"),
            F.min("doc_id").alias("doc_id"),
            F.count("*").alias("n_rows"),
        )
        texts_with_id = distinct_texts.withColumn(
            "text_id", F.monotonically_increasing_id()
        )
        self.texts = workspace.store(compact_partitions(texts_with_id), "texts")

    def with_shared_marks(
        self, fingerprint_fn: FingerprintFunction, how: str = "inner"
    ) -> DataFrame:
        """Return each distinct `text` with `text_id`, `DOC_KEY` and its `shared` fingerprints.

        `DOC_KEY` identifies the text's first document. A fingerprint is shared if it also occurs in
        a different text, or twice in the same text. `shared` holds the low 32 bits of each; read it
        with `get_shared_fingerprints`. Texts without shared fingerprints are dropped unless `how`
        is "left". Fully duplicated input rows may be returned more than once.
        """
        n_bytes = self.rows.agg(F.sum("n_bytes")).first()[0] or 0
        n_cores = self._work.spark.sparkContext.defaultParallelism
        n_buckets = max(math.ceil(n_bytes / _BLOCK_BYTES), 8 * n_cores)
        shared = _find_shared_fingerprints(
            self._docs.select("owner", "text"), fingerprint_fn, n_buckets
        )
        lookup_df = self.texts.select("text_id", *DOC_KEY).join(shared, "owner", how)
        lookup_df = self._work.store(compact_partitions(lookup_df), "shared")
        return lookup(
            self._docs.drop("doc_id"), lookup_df.hint("shuffle_hash"), DOC_KEY
        )


def get_shared_fingerprints(chunk: pa.RecordBatch) -> RaggedArray:
    packed = to_utf8_bytes(chunk["shared"])
    return RaggedArray(packed.values.view(np.uint32), packed.offsets // 4)


def deduplicate_batch(batch: pa.RecordBatch, column: str) -> pa.RecordBatch:
    return batch.take(
        np.sort(np.unique(batch[column].to_numpy(), return_index=True)[1])
    )


def _find_shared_fingerprints(
    docs: DataFrame, fingerprint_fn: FingerprintFunction, n_buckets: int
) -> DataFrame:
    """Return each `owner` (text hash) with its `shared` fingerprints.

    Fingerprints are packed into one row per block and bucket for the shuffle. A fingerprint that
    repeats within a block is already known to be shared and is flagged as `settled`. Only one of
    its occurrences is compared with other blocks, so frequent fingerprints do not skew the buckets.
    """

    def emit_fingerprints(batches: Batches):
        for block in iter_chunks(batches, _BLOCK_BYTES):
            block = deduplicate_batch(block, "owner")
            chunk_hashes = [
                fingerprint_fn(chunk["text"]) for chunk in iter_chunks([block])
            ]
            hashes = np.concatenate([part.values for part in chunk_hashes])
            lengths = np.concatenate([part.lengths for part in chunk_hashes])
            order = np.argsort(hashes)
            owners = np.repeat(block["owner"].to_numpy().view(np.uint64), lengths)[
                order
            ]
            hashes = hashes[order]
            starts, counts = find_runs(hashes)
            yield _pack_buckets(
                hashes[starts] % n_buckets,
                hashes[starts],
                owners[starts],
                settled=False,
            )
            is_repeated = np.repeat(counts > 1, counts)
            hashes = hashes[is_repeated]
            owners = owners[is_repeated]
            yield _pack_buckets(
                mix64(hashes ^ owners) % n_buckets, hashes, owners, settled=True
            )

    def filter_shared(bucket: pa.Table) -> pa.Table:
        hashes, owners, settled = _unpack_bucket(bucket)
        order = np.argsort(hashes)
        hashes = hashes[order]
        owners = owners[order]
        settled = settled[order]
        starts, counts = find_runs(hashes)
        is_multi_owner = np.minimum.reduceat(owners, starts) != np.maximum.reduceat(
            owners, starts
        )
        is_shared = settled | np.repeat(is_multi_owner, counts)
        hashes = hashes[is_shared]
        owners = owners[is_shared]
        return pa.table(_pack_buckets(owners % n_buckets, hashes, owners, settled=True))

    def group_by_owner(bucket: pa.Table) -> pa.Table:
        hashes, owners, _ = _unpack_bucket(bucket)
        order = np.lexsort((hashes, owners))
        order = order[run_start_mask(owners[order], hashes[order])]
        starts, counts = find_runs(owners[order])
        shared = to_binary_array(
            RaggedArray(hashes[order].astype(np.uint32), lengths_to_offsets(counts))
        )
        return pa.table(
            {"owner": owners[order[starts]].view(np.int64), "shared": shared}
        )

    schema = "bucket long, marks binary, owners binary, settled boolean"
    shared_df = (
        map_partitions(docs, emit_fingerprints, schema)
        .groupBy("bucket")
        .applyInArrow(filter_shared, schema)
    )
    return shared_df.groupBy("bucket").applyInArrow(
        group_by_owner, "owner long, shared binary"
    )


def _pack_buckets(
    buckets: np.ndarray, hashes: np.ndarray, owners: np.ndarray, settled: bool
) -> dict:
    """Pack fingerprints into one row per bucket, sorted by owner for better compression."""
    order = np.argsort(buckets << 32 | owners >> 32)
    starts, counts = find_runs(buckets[order])
    return {
        "bucket": buckets[order[starts]].astype(np.int64),
        "marks": to_binary_array(
            RaggedArray(hashes[order], lengths_to_offsets(counts))
        ),
        "owners": to_binary_array(
            RaggedArray(owners[order], lengths_to_offsets(counts))
        ),
        "settled": np.full(len(starts), settled),
    }


def _unpack_bucket(bucket: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    hashes, owners = (
        to_utf8_bytes(bucket[name].combine_chunks()) for name in ("marks", "owners")
    )
    settled = np.repeat(bucket["settled"].to_numpy(), hashes.lengths // 8)
    return hashes.values.view(np.uint64), owners.values.view(np.uint64), settled
