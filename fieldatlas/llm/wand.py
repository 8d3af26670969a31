"""One shard of an inverted index, searched with block-max WAND (Ding and Suel, 2011).

Documents are ordered by length and processed in blocks. Each long posting list stores its maximum
impact per block. Before a document is scored, two upper bounds are checked against a threshold,
the query's k-th best score so far, which rises as the search proceeds:

1. the summed block maxima of all the query's lists must reach it, or the whole block is skipped;
2. the summed block maxima of the lists containing the document must reach it, making it a pivot.

Vectorized operations replace the cursors, so each block is processed for a batch of queries at
once. A short list has about one posting per block, so its postings serve as their own block maxima.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from fieldatlas.llm.arrays import RaggedArray, lengths_to_offsets, ranges, find_runs
from fieldatlas.llm.texts import factorize

# Scores are rounded so that ties do not depend on the order in which a shard sums terms.
SCORE_DIGITS = 6

BLOCK_SIZE = 64

# A posting list is long if it contains at least 1/divisor of the documents. Long lists are stored
# in a dense matrix, up to the cell limit.
_LONG_POSTING_LIST_DIVISOR = 8
_MAX_DENSE_CELLS = 1 << 22

# Upper bounds are summed in float32, so they are inflated by more than the possible rounding error.
_BOUND_MARGIN = 1 + 2**-10


class Hits(NamedTuple):
    """The top documents for each query, and the number of documents that were fully scored."""

    queries: np.ndarray
    ranks: np.ndarray
    scores: np.ndarray
    n_scored: int


class ShardIndex:
    """Inverted index for one shard. A score is the sum over terms of query weight times impact."""

    def __init__(
        self, ranks: np.ndarray, terms: RaggedArray, impacts: np.ndarray
    ) -> None:
        """Build the index. Document `i` has row `i` of distinct `terms` and tie-breaker `ranks[i]`."""
        length_order = np.argsort(-terms.lengths, kind="stable")
        self._n_slots = -(-len(ranks) // BLOCK_SIZE) * BLOCK_SIZE
        self._ranks = ranks[length_order]
        documents = np.repeat(np.argsort(length_order).astype(np.int32), terms.lengths)

        vocabulary, codes = factorize(terms.values)
        self._codes = np.argsort(vocabulary)
        self._vocabulary = vocabulary[self._codes]
        list_sizes = np.bincount(codes, minlength=len(vocabulary))
        long_terms = np.flatnonzero(
            list_sizes * _LONG_POSTING_LIST_DIVISOR >= self._n_slots
        )
        long_terms = long_terms[np.argsort(-list_sizes[long_terms])][
            : min(_MAX_DENSE_CELLS // self._n_slots, 2**12)
        ]
        self._columns = np.full(len(vocabulary), -1, np.int32)
        self._columns[long_terms] = np.arange(len(long_terms))

        columns = self._columns[codes]
        is_long = columns >= 0
        self._impacts = np.zeros((self._n_slots, len(long_terms)))
        self._impacts[documents[is_long], columns[is_long]] = impacts[is_long]
        blocks = self._impacts.reshape(
            self._n_slots // BLOCK_SIZE, BLOCK_SIZE, len(long_terms)
        )
        self._block_maxima = (blocks.max(axis=1) * _BOUND_MARGIN).astype(np.float32)
        self._ceilings = (blocks > 0) * self._block_maxima[:, None, :]

        short_postings = np.sort(
            codes[~is_long].astype(np.int64) << 32 | np.flatnonzero(~is_long)
        )
        short_postings &= 0xFFFFFFFF
        list_sizes[long_terms] = 0
        self._short_sizes = list_sizes
        self._short_starts = lengths_to_offsets(list_sizes)
        self._short_documents = documents[short_postings]
        self._short_impacts = impacts[short_postings]

    def search(
        self, terms: RaggedArray, weights: np.ndarray, min_scores: np.ndarray, k: int
    ) -> Hits:
        """Return each query's top `k` documents that match a term and reach its minimum score."""
        long_weights, short_scores = self._open_lists(terms, weights)
        long_weights_f32 = long_weights.astype(np.float32)
        short_scores = short_scores.reshape(len(min_scores), -1, BLOCK_SIZE)
        block_bounds = long_weights_f32 @ self._block_maxima.T + short_scores.max(
            axis=2
        )

        top_k, n_scored = _TopK(min_scores, k), 0
        for block, impact_bounds in enumerate(self._ceilings):
            thresholds = np.maximum(top_k.thresholds - 10**-SCORE_DIGITS, 0)
            active_queries = np.flatnonzero(block_bounds[:, block] > thresholds)
            doc_bounds = (
                long_weights_f32[active_queries] @ impact_bounds.T
                + short_scores[active_queries, block]
            )
            pivot_rows, slots = np.nonzero(
                doc_bounds > thresholds[active_queries, None]
            )
            queries = active_queries[pivot_rows]
            documents = block * BLOCK_SIZE + slots
            scores = np.einsum(
                "ij,ij->i", long_weights[queries], self._impacts[documents]
            )
            scores = (scores + short_scores[queries, block, slots]).round(SCORE_DIGITS)
            top_k.offer(queries, self._ranks[documents], scores)
            n_scored += len(scores)
        return Hits(*top_k.entries(), n_scored)

    def _open_lists(
        self, terms: RaggedArray, weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's long-list weights and its per-document scores from short lists."""
        n_queries = len(terms.lengths)
        long_weights = np.zeros((n_queries, self._impacts.shape[1]))
        short_scores = np.zeros((n_queries, self._n_slots))
        if not len(self._vocabulary):
            return long_weights, short_scores
        vocab_idx = np.searchsorted(self._vocabulary[:-1], terms.values)
        in_vocab = self._vocabulary[vocab_idx] == terms.values
        queries = terms.rows[in_vocab]
        codes = self._codes[vocab_idx[in_vocab]]
        weights = weights[in_vocab]
        is_long = self._columns[codes] >= 0
        long_weights[queries[is_long], self._columns[codes[is_long]]] = weights[is_long]

        queries = queries[~is_long]
        codes = codes[~is_long]
        weights = weights[~is_long]
        starts = self._short_starts[codes]
        sizes = self._short_sizes[codes]
        for run_start, run_length in zip(*find_runs(queries), strict=True):
            query_slice = slice(run_start, run_start + run_length)
            postings = ranges(starts[query_slice], sizes[query_slice])
            term_scores = self._short_impacts[postings] * np.repeat(
                weights[query_slice], sizes[query_slice]
            )
            documents = self._short_documents[postings]
            short_scores[queries[run_start]] = np.bincount(
                documents, term_scores, self._n_slots
            )
        return long_weights, short_scores


class _TopK:
    """Tracks the top `k` results per query by score, breaking ties by lower rank."""

    def __init__(self, min_scores: np.ndarray, k: int) -> None:
        self.thresholds = min_scores.copy()
        self._scores = np.full((len(min_scores), k), -np.inf)
        self._ranks = np.zeros((len(min_scores), k), np.int64)

    def offer(self, queries: np.ndarray, ranks: np.ndarray, scores: np.ndarray) -> None:
        meets_threshold = scores >= self.thresholds[queries]
        if not meets_threshold.any():
            return
        updated_queries = np.unique(queries[meets_threshold])
        k = self._scores.shape[1]
        queries = np.append(np.repeat(updated_queries, k), queries[meets_threshold])
        ranks = np.append(self._ranks[updated_queries], ranks[meets_threshold])
        scores = np.append(self._scores[updated_queries], scores[meets_threshold])
        order = np.lexsort((ranks, -scores, queries))
        top_idx = order[
            np.searchsorted(queries[order], updated_queries)[:, None] + np.arange(k)
        ]
        self._scores[updated_queries], self._ranks[updated_queries] = (
            scores[top_idx],
            ranks[top_idx],
        )
        self.thresholds[updated_queries] = np.maximum(
            self.thresholds[updated_queries], scores[top_idx[:, -1]]
        )

    def entries(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        filled_idx = np.nonzero(self._scores > -np.inf)
        return filled_idx[0], self._ranks[filled_idx], self._scores[filled_idx]
