"""Batched top-down construction of sparse suffix trees and maximal repeat detection."""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from fieldatlas.llm.arrays import (
    run_start_mask,
    lengths_to_offsets,
    lengths_to_row_indices,
    find_runs,
)


class TreeLevel(NamedTuple):
    """The internal nodes at one string depth.

    `leaves` holds the leaves of all nodes concatenated, and `sizes` the leaf count of each node.
    """

    depth: int
    leaves: np.ndarray
    sizes: np.ndarray

    def above_least(self, ranks: np.ndarray) -> np.ndarray:
        """Return a mask of the leaves whose rank exceeds the minimum rank under their node."""
        min_ranks = np.minimum.reduceat(
            ranks[self.leaves], lengths_to_offsets(self.sizes)[:-1]
        )
        return ranks[self.leaves] > np.repeat(min_ranks, self.sizes)


def iter_internal_nodes(
    symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray, subtrees: np.ndarray
) -> Iterator[TreeLevel]:
    """Yield the internal nodes of the tree over `symbols[start:start + length]`, level by level.

    Leaf ids are indices into `starts`, and `subtrees` gives each leaf's root. At each depth, the
    leaves on an edge are sorted by their next symbol. An internal node is created where they
    diverge or end, and a leaf that no longer shares an edge is dropped from further processing.
    """
    leaves = np.arange(len(starts))
    edges = subtrees.astype(np.int64)
    for depth in itertools.count():
        if not len(leaves):
            return
        has_next = depth < lengths[leaves]
        next_symbols = np.where(
            has_next, symbols.take(starts[leaves] + depth, mode="clip") + 1, 0
        )
        keys = edges << 32 | next_symbols
        order = np.argsort(keys, kind="stable")
        leaves, keys = leaves[order], keys[order]

        children = np.cumsum(run_start_mask(keys) | ~has_next[order])
        run_starts, sizes = find_runs(keys >> 32)
        is_branching = children[run_starts] != children[run_starts + sizes - 1]
        if is_branching.any():
            yield TreeLevel(
                depth, leaves[np.repeat(is_branching, sizes)], sizes[is_branching]
            )
        shares_edge = np.bincount(children)[children] > 1
        leaves = leaves[shares_edge]
        edges = children[shares_edge]


def find_maximal_repeats(
    symbols: np.ndarray,
    starts: np.ndarray,
    n_before: np.ndarray,
    n_after: np.ndarray,
    subtrees: np.ndarray,
    ranks: np.ndarray,
    min_depth: int,
    min_length: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find maximal repeats of at least `min_length` that a suffix shares with a lower-ranked one.

    Each node at least `min_depth` deep is a right-maximal repeat. A second tree per node, built
    over the symbols preceding its leaves in reverse, gives the left extension. Returns each
    repeat's leaf, the number of symbols before the leaf's start, and the number from there on.
    """
    deep_levels = [
        level
        for level in iter_internal_nodes(symbols, starts, n_after, subtrees)
        if level.depth >= min_depth
    ]
    if not deep_levels:
        return (np.zeros(0, np.int64),) * 3
    leaves = np.concatenate([level.leaves for level in deep_levels])
    nodes = lengths_to_row_indices(
        np.concatenate([level.sizes for level in deep_levels])
    )
    right = np.repeat(
        [level.depth for level in deep_levels],
        [len(level.leaves) for level in deep_levels],
    )
    is_candidate = n_before[leaves] + right >= min_length
    leaves = leaves[is_candidate]
    nodes = nodes[is_candidate]
    right = right[is_candidate]

    left = np.full(len(leaves), -1)
    leaf_ranks = ranks[leaves]
    reversed_prefixes = (
        symbols[::-1].copy(),
        len(symbols) - starts[leaves],
        n_before[leaves],
    )
    for level in iter_internal_nodes(*reversed_prefixes, nodes):
        left[level.leaves[level.above_least(leaf_ranks)]] = level.depth
    is_match = (left >= 0) & (left + right >= min_length)
    return leaves[is_match], left[is_match], right[is_match]
