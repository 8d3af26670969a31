"""A trie of sorted sets with a batched traversal for Jaccard similarity search."""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np

from fieldatlas.llm.arrays import (
    run_start_mask,
    lengths_to_offsets,
    lengths_to_row_indices,
)


class TrieNode(NamedTuple):
    """A trie node. Every set in its subtree contains all elements on the path from the root.

    `edge` holds the elements on the incoming edge and `members` the ids of the sets that end here.
    Across the subtree, `smallest` is the minimum set size, `longest_rest` the maximum number of
    remaining elements, and `last` the maximum set id.
    """

    edge: np.ndarray
    members: np.ndarray
    smallest: int
    longest_rest: int
    last: int
    children: list[TrieNode]


class SetFamily:
    """A collection of sets of small integers, each sorted ascending and identified by its index.

    A set's entry in `sizes` may exceed its length if elements unique to that set were omitted.
    """

    def __init__(self, sets: list[np.ndarray], sizes: np.ndarray) -> None:
        self._sets, self._sizes = sets, sizes
        self._lengths = np.array([len(elements) for elements in sets])
        self._ends = lengths_to_offsets(self._lengths)[1:]
        elements = np.concatenate(sets)
        self._stride = (int(elements.max()) // 64 + 1) * 64
        self._cells = lengths_to_row_indices(self._lengths) * self._stride + elements
        self._bits = np.zeros((len(sets), self._stride // 64), np.uint64)
        np.put(self._bits, *_to_sparse_bitset(self._cells))

    def trie(self, set_ids: np.ndarray) -> TrieNode:
        """Build a path-compressed trie of the given sets and return its root."""
        sorted_ids = np.array(
            sorted(set_ids, key=lambda i: self._sets[i].astype(">u4").tobytes())
        )
        lengths = self._lengths[sorted_ids]
        sizes = self._sizes[sorted_ids]
        adjacent_pairs = itertools.pairwise(self._sets[set_id] for set_id in sorted_ids)
        lcp = np.array(
            [_common_prefix_length(*pair) for pair in adjacent_pairs], np.int64
        )

        roots = []
        stack = [(0, len(sorted_ids), 0, roots)]
        while stack:
            start, stop, parent_depth, siblings = stack.pop()
            depth = lcp[start : stop - 1].min(initial=lengths[start])
            child_start = start + np.count_nonzero(lengths[start:stop] == depth)
            node = TrieNode(
                edge=self._sets[sorted_ids[start]][parent_depth:depth],
                members=sorted_ids[start:child_start],
                smallest=sizes[start:stop].min(),
                longest_rest=lengths[start:stop].max() - depth,
                last=sorted_ids[start:stop].max(),
                children=[],
            )
            siblings.append(node)
            if child_start < stop:
                split_points = (
                    child_start
                    + 1
                    + np.flatnonzero(lcp[child_start : stop - 1] == depth)
                )
                for child_range in itertools.pairwise(
                    [child_start, *split_points, stop]
                ):
                    stack.append((*child_range, depth, node.children))
        return roots[0]

    def similar(
        self, root: TrieNode, probes: np.ndarray, threshold: Fraction
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each matching set's id with the lower-id `probes` that meet the Jaccard `threshold`.

        All probes traverse the trie together, and each edge's overlap is computed once for the
        whole subtree. A probe is pruned when even matching all remaining elements would miss the
        threshold for the subtree's smallest set. Subtrees with no active probes are skipped.
        """

        def meets_threshold(
            overlaps: np.ndarray, active: np.ndarray, size: int
        ) -> np.ndarray:
            union_sizes = self._sizes[active] + size - overlaps
            return overlaps * threshold.denominator >= union_sizes * threshold.numerator

        stack = [(root, probes, np.zeros(len(probes), np.int64))]
        while stack:
            node, active, overlaps = stack.pop()
            if len(node.edge):
                word_indices, bits = _to_sparse_bitset(node.edge)
                intersection = self._bits[active[:, None], word_indices] & bits
                overlaps = overlaps + np.bitwise_count(intersection).sum(
                    axis=1, dtype=np.int64
                )
                cursors = np.searchsorted(
                    self._cells, active * self._stride + node.edge[-1], "right"
                )
                max_overlaps = overlaps + np.minimum(
                    self._ends[active] - cursors, node.longest_rest
                )
                is_candidate = meets_threshold(max_overlaps, active, node.smallest) & (
                    active < node.last
                )
                active, overlaps = active[is_candidate], overlaps[is_candidate]
            if len(active):
                stack += [(child, active, overlaps) for child in node.children]
                for member in node.members:
                    is_match = meets_threshold(
                        overlaps, active, self._sizes[member]
                    ) & (active < member)
                    if is_match.any():
                        yield member, active[is_match]

    def first_common(self, set_id: int, other_ids: np.ndarray) -> np.ndarray:
        """Return the smallest element that set `set_id` shares with each set in `other_ids`."""
        intersection = self._bits[other_ids] & self._bits[set_id]
        word_indices = (intersection != 0).argmax(axis=1)
        bits = intersection[np.arange(len(other_ids)), word_indices]
        return 64 * word_indices + np.bitwise_count(~bits & (bits - 1))


def _to_sparse_bitset(elements: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode sorted elements as the indices and values of a bitset's non-zero 64-bit words."""
    run_starts = np.flatnonzero(run_start_mask(elements >> 6))
    bits = np.uint64(1) << (elements & 63).astype(np.uint64)
    return elements[run_starts] >> 6, np.bitwise_or.reduceat(bits, run_starts)


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    length = min(len(left), len(right))
    mismatches = np.flatnonzero(left[:length] != right[:length])
    return mismatches[0] if len(mismatches) else length
