"""Exact BM25 top-k search over a sharded inverted index.

The document count, mean document length and per-term document frequencies are computed over the
whole corpus first, so scores are comparable across shards and per-shard hits merge into the exact
top k. Each task indexes one size-bounded shard at a time and runs the queries against it in
batches (see `wand`). Queries are read from shared storage, so neither the queries nor the index
are collected on a single node.

Shards are searched in stages, starting with a few and growing geometrically. The hits from earlier
stages give a lower bound on each query's k-th score, which the next stage uses as its initial
pruning threshold. Each stage therefore returns a small multiple of k hits per query regardless of
its shard count, whereas searching all shards at once would return k hits per shard.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldatlas.llm.arrays import RaggedArray, lengths_to_offsets
from fieldatlas.llm.documents import rank_to_doc_id, doc_key_columns
from fieldatlas.llm.shared_files import open_filesystem
from fieldatlas.llm.tasks import Batches, iter_chunks, map_chunks, map_partitions
from fieldatlas.llm.texts import (
    character_table,
    to_code_points,
    count_per_row,
    from_list_array,
    split,
)
from fieldatlas.llm.wand import ShardIndex
from fieldatlas.operators.joins import lookup
from fieldatlas.operators.ranking import top_k_per_group
from fieldatlas.storage import Workspace

_STAGE_GROWTH_FACTOR = 8
_QUERIES_PER_BATCH = 256

# Limit shards to one document per this many bytes to bound the size of a batch's score matrix.
_BYTES_PER_DOCUMENT = 1024


class _Bm25(NamedTuple):
    k1: float
    b: float
    mean_length: float

    def impacts(self, term_freqs: np.ndarray, doc_lengths: np.ndarray) -> np.ndarray:
        length_norm = self.k1 * (1 - self.b + self.b * doc_lengths / self.mean_length)
        return term_freqs * (self.k1 + 1) / (term_freqs + length_norm)


def search(
    docs: DataFrame,
    queries: DataFrame,
    k: int = 10,
    k1: float = 1.2,
    b: float = 0.75,
    shard_bytes: int = 20 << 20,
) -> DataFrame:
    """Return the top `k` documents for each query, ranked by BM25 score.

    `queries` must have an integer `query_id` and a `text` column. The result has `query_id`, a
    1-based `rank`, `doc_id` and `score`. Terms are lowercased alphanumeric runs, and each distinct
    query term counts once. A term that occurs in `df` of `n` documents has an IDF weight of
    `ln(1 + (n - df + 0.5) / (df + 0.5))`. Scores are rounded to six decimals, and ties are broken
    by ascending id, nulls last.

    A document must share at least one term with the query, so null and empty texts never match on
    either side, though they are included in the document count. Duplicate rows are counted and
    returned once per occurrence. Other columns are ignored. If either input is empty, the result
    is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    corpus = docs.select(doc_key_columns()["rank"].alias("doc_rank"), "text")
    with Workspace(docs.sparkSession, "search") as workspace:
        stats = workspace.store(_compute_corpus_stats(corpus), "counts")
        totals = dict(
            stats.filter(F.col("total").isNotNull()).select("total", "n").collect()
        )
        n_docs = totals.get("documents", 0)
        n_bytes = totals.get("bytes", 0)
        model = _Bm25(k1, b, max(totals.get("terms", 0), 1) / max(n_docs, 1))
        weighted_queries = workspace.store(
            _compute_query_weights(queries, stats, n_docs, workspace), "queries"
        )
        n_shards = (n_bytes + n_docs * _BYTES_PER_DOCUMENT) / shard_bytes

        def search_stage(
            stage_docs: DataFrame, fraction: float, stage_queries: DataFrame
        ) -> DataFrame:
            # Use 10% more partitions than shards so nearly every partition fits in one shard.
            shards = stage_docs.repartition(
                max(1, math.ceil(1.1 * fraction * n_shards))
            )
            return _search_shards(
                shards, workspace.write(stage_queries, "wave"), model, k, shard_bytes
            )

        first_stage, *later_stages = _split_into_stages(corpus, n_shards)
        hits = _merge_top_k(
            search_stage(
                *first_stage, weighted_queries.withColumn("floor", F.lit(0.0))
            ),
            k,
        )
        for stage in later_stages:
            hits = workspace.store(hits, "hits")
            thresholds = hits.filter(F.col("rank") == k).select(
                "query", F.col("score").alias("floor")
            )
            stage_queries = weighted_queries.join(thresholds, "query", "left").fillna(
                0.0, "floor"
            )
            hits = _merge_top_k(
                search_stage(*stage, stage_queries).unionByName(hits.drop("rank")), k
            )
        return workspace.keep(
            hits.select("query_id", "rank", rank_to_doc_id("doc_rank"), "score")
        )


def _split_into_stages(
    corpus: DataFrame, n_shards: float
) -> Iterator[tuple[DataFrame, float]]:
    """Yield each stage's documents, sampled by id hash, and their fraction of the corpus."""

    def in_sample(modulus: int) -> Column:
        return F.pmod(F.xxhash64("doc_rank"), F.lit(modulus)) == 0

    modulus = _STAGE_GROWTH_FACTOR
    while n_shards / modulus > _STAGE_GROWTH_FACTOR:
        modulus *= _STAGE_GROWTH_FACTOR
    yield corpus.filter(in_sample(modulus)), 1 / modulus
    while modulus > 1:
        prev_modulus, modulus = modulus, modulus // _STAGE_GROWTH_FACTOR
        yield corpus.filter(
            in_sample(modulus) & ~in_sample(prev_modulus)
        ), 1 / modulus - 1 / prev_modulus


def _normalize_char(character: str) -> int:
    return ord(character.lower()[0]) if character.isalnum() else 0


def _count_terms(batch: pa.RecordBatch) -> tuple[RaggedArray, np.ndarray]:
    """Return each text's distinct terms as 64-bit hashes, along with their term frequencies."""
    terms, term_freqs = [], []
    for chunk in iter_chunks([batch]):
        code_points = to_code_points(chunk["text"])
        normalized = character_table(_normalize_char, np.uint32).take(
            code_points.values
        )
        tokens = split(RaggedArray(normalized, code_points.offsets), normalized > 0)
        distinct_terms, counts = count_per_row(tokens.hashed())
        terms.append(distinct_terms)
        term_freqs.append(counts.astype(np.int32))
    values = np.concatenate([part.values for part in terms]).view(np.int64)
    lengths = np.concatenate([part.lengths for part in terms])
    return RaggedArray(values, lengths_to_offsets(lengths)), np.concatenate(term_freqs)


def _compute_corpus_stats(corpus: DataFrame) -> DataFrame:
    """Compute the document frequency `n` of each `term`, plus corpus totals.

    The totals are three extra rows whose `total` column is "documents", "terms" or "bytes".
    """

    def count_partition(batches: Batches):
        for chunk in iter_chunks(batches, 16 << 20):
            terms, term_freqs = _count_terms(chunk)
            vocabulary, doc_freqs = pc.value_counts(terms.values).flatten()
            yield {
                "total": pa.nulls(len(vocabulary), pa.string()),
                "term": vocabulary,
                "n": doc_freqs,
            }
            totals = {
                "documents": len(chunk),
                "terms": term_freqs.sum(),
                "bytes": chunk["text"].nbytes,
            }
            yield {
                "total": list(totals),
                "term": [None] * len(totals),
                "n": list(totals.values()),
            }

    partial_counts = map_partitions(
        corpus.select("text"), count_partition, "total string, term long, n long"
    )
    return partial_counts.groupBy("total", "term").agg(F.sum("n").alias("n"))


def _compute_query_weights(
    queries: DataFrame, stats: DataFrame, n_docs: int, workspace: Workspace
) -> DataFrame:
    """Return each query's sorted `terms` and IDF `weights` under a surrogate key, `query`."""

    def explode_terms(chunk: pa.RecordBatch) -> dict:
        terms, _ = _count_terms(chunk)
        key_columns = {
            name: chunk[name].take(terms.rows) for name in ("query", "query_id")
        }
        return key_columns | {"term": terms.values}

    keyed_queries = queries.select(
        F.monotonically_increasing_id().alias("query"), "query_id", "text"
    )
    schema = "query long, query_id long, term long"
    terms = map_chunks(workspace.store(keyed_queries, "asked"), explode_terms, schema)
    idf = F.log1p((n_docs - F.col("n") + 0.5) / (F.col("n") + 0.5)).alias("weight")
    return (
        lookup(terms, stats.select("term", "n"), ["term"])
        .groupBy("query", "query_id")
        .agg(F.sort_array(F.collect_list(F.struct("term", idf))).alias("both"))
        .withColumns({"terms": F.col("both.term"), "weights": F.col("both.weight")})
        .drop("both")
    )


def _read_queries(location: str) -> Iterator[pa.RecordBatch]:
    filesystem = open_filesystem(location)
    for file_info in filesystem.get_file_info(fs.FileSelector("")):
        if file_info.extension == "parquet":
            with pq.ParquetFile(file_info.path, filesystem=filesystem) as file:
                yield from file.iter_batches(_QUERIES_PER_BATCH, use_threads=False)


def _build_shard_index(batch: pa.RecordBatch, model: _Bm25) -> ShardIndex:
    terms, term_freqs = _count_terms(batch)
    doc_lengths = np.diff(lengths_to_offsets(term_freqs)[terms.offsets])
    impacts = model.impacts(term_freqs, np.repeat(doc_lengths, terms.lengths))
    return ShardIndex(batch["doc_rank"].to_numpy(), terms, impacts)


def _search_shards(
    corpus: DataFrame, queries_location: str, model: _Bm25, k: int, shard_bytes: int
) -> DataFrame:
    def search_shard(index: ShardIndex):
        for batch in _read_queries(queries_location):
            terms = from_list_array(batch["terms"])
            weights = batch["weights"].flatten().to_numpy()
            hits = index.search(terms, weights, batch["floor"].to_numpy(), k)
            key_columns = {
                name: batch[name].take(hits.queries) for name in ("query", "query_id")
            }
            yield key_columns | {"doc_rank": hits.ranks, "score": hits.scores}

    def search_partition(batches: Batches):
        for shard in iter_chunks(batches, shard_bytes, row_bytes=_BYTES_PER_DOCUMENT):
            yield from search_shard(_build_shard_index(shard, model))

    return map_partitions(
        corpus,
        search_partition,
        "query long, query_id long, doc_rank long, score double",
    )


def _merge_top_k(hits: DataFrame, k: int) -> DataFrame:
    return top_k_per_group(hits, k, ["query"], [F.desc("score"), "doc_rank"])
