"""NumPy utilities for manipulating and hashing ragged arrays."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


class RaggedArray(NamedTuple):
    """Variable-length rows in a flat array: row `i` is `values[offsets[i]:offsets[i + 1]]`."""

    values: np.ndarray
    offsets: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def rows(self) -> np.ndarray:
        """The row index of each value."""
        return lengths_to_row_indices(self.lengths)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_row_indices(lengths: np.ndarray) -> np.ndarray:
    return np.repeat(np.arange(len(lengths)), lengths)


def ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges `start .. start + length - 1` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask that is true at index 0 and wherever any column changes value."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return changed


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal values."""
    starts = np.flatnonzero(run_start_mask(*columns))
    return starts, np.diff(starts, append=len(columns[0]))


def merge_spans(
    rows: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open spans within each row and return them sorted."""
    row_offsets = rows.astype(np.int64) << 32
    order = np.argsort(row_offsets + starts, kind="stable")
    max_stops = np.maximum.accumulate((row_offsets + stops)[order])
    is_new_span = np.ones(len(order), bool)
    is_new_span[1:] = (row_offsets + starts)[order[1:]] > max_stops[:-1]
    first_idx = order[is_new_span]
    return (
        rows[first_idx],
        starts[first_idx],
        max_stops[np.roll(is_new_span, -1)] - row_offsets[first_idx],
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit integers."""
    values = values + _GOLDEN_GAMMA
    for shift, multiplier in ((30, _MIX_MULTIPLIER_1), (27, _MIX_MULTIPLIER_2)):
        values ^= values >> shift
        values *= multiplier
    values ^= values >> 31
    return values


def hash_ngrams(symbols: np.ndarray, n: int) -> np.ndarray:
    """Hash `symbols[i:i + n]` for every `i` by repeatedly doubling the window width."""
    hashes = symbols.astype(np.uint64, copy=False)
    width = 1
    while width < n:
        step = min(width, n - width)
        combined = hashes[:-step] * (mix64(np.array([width], np.uint64)) | 1)
        combined += hashes[step:]
        hashes, width = combined, width + step
    return mix64(hashes)


def hash_row_ngrams(symbols: RaggedArray, n: int) -> RaggedArray:
    """Hash the n-grams of each row, excluding those that cross a row boundary."""
    counts = np.maximum(symbols.lengths - n + 1, 0)
    ngram_starts = ranges(symbols.offsets[:-1], counts)
    return RaggedArray(
        hash_ngrams(symbols.values, n)[ngram_starts], lengths_to_offsets(counts)
    )


def hash_slices(
    symbols: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    """Compute a 64-bit hash of each `symbols[start:stop]`, reading eight bytes at a time."""
    padded = np.concatenate([symbols.view(np.uint8), np.zeros(8, np.uint8)])
    blocks = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))
    starts, lengths = starts * symbols.itemsize, (stops - starts) * symbols.itemsize

    def hash_block(positions: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
        return mix64(
            blocks[positions] & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
        )

    hashes = hash_block(starts, lengths) + lengths.astype(np.uint64)
    long_idx = np.flatnonzero(lengths > 8)
    n_tail_blocks = (lengths[long_idx] - 1) // 8
    byte_offsets = 8 * ranges(1, n_tail_blocks)
    tail_hashes = hash_block(
        np.repeat(starts[long_idx], n_tail_blocks) + byte_offsets,
        np.repeat(lengths[long_idx], n_tail_blocks) - byte_offsets,
    )
    hashes[long_idx] += np.add.reduceat(
        mix64(tail_hashes + byte_offsets.astype(np.uint64)),
        lengths_to_offsets(n_tail_blocks)[:-1],
    )
    return mix64(hashes)
