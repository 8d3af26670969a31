"""Convert Arrow text columns to bytes, code points or words. Null texts are treated as empty."""

from __future__ import annotations

import functools
import sys
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from fieldatlas.llm.arrays import (
    RaggedArray,
    lengths_to_offsets,
    find_runs,
    hash_slices,
)


class WordBoundaries(NamedTuple):
    """Start and stop indices of each word in `symbols`, and the index of each text's first word."""

    symbols: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    offsets: np.ndarray

    def hashed(self) -> RaggedArray:
        return RaggedArray(
            hash_slices(self.symbols, self.starts, self.stops), self.offsets
        )


def to_byte_strings(texts: pa.Array) -> list[bytes]:
    return _as_binary(texts).to_pylist()


def to_utf8_bytes(texts: pa.Array) -> RaggedArray:
    texts = _as_binary(texts)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
    return RaggedArray(values, offsets - offsets[0])


def to_code_points(texts: pa.Array) -> RaggedArray:
    """Decode texts to code points, mapping invalid UTF-8 to the replacement character."""
    decoded = [text.decode(errors="replace") for text in to_byte_strings(texts)]
    values = np.frombuffer("".join(decoded).encode("utf-32-le"), "<u4")
    return RaggedArray(values, lengths_to_offsets([len(text) for text in decoded]))


def to_binary_array(rows: RaggedArray) -> pa.Array:
    """Pack the raw bytes of each row into one binary value."""
    buffers = [
        None,
        pa.py_buffer(rows.offsets * rows.values.itemsize),
        pa.py_buffer(rows.values),
    ]
    column = pa.Array.from_buffers(pa.large_binary(), len(rows.offsets) - 1, buffers)
    return column.cast(pa.binary())


def to_list_array(rows: RaggedArray) -> pa.Array:
    return pa.ListArray.from_arrays(rows.offsets.astype(np.int32), rows.values)


def from_list_array(lists: pa.Array) -> RaggedArray:
    """Convert a numeric list column to a ragged array. Null lists are treated as empty."""
    lengths = lists.value_lengths().fill_null(0).to_numpy()
    return RaggedArray(lists.flatten().to_numpy(), lengths_to_offsets(lengths))


@functools.cache
def character_table(function: Callable[[str], int], dtype: type) -> np.ndarray:
    """Build a lookup table of `function` applied to every code point."""
    return np.fromiter(map(function, map(chr, range(sys.maxunicode + 1))), dtype)


def is_space(symbols: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace: space, and tab through carriage return."""
    return (symbols == 0x20) | ((symbols >= 0x09) & (symbols <= 0x0D))


def split(texts: RaggedArray, word_mask: np.ndarray) -> WordBoundaries:
    """Split each text into maximal runs of symbols where `word_mask` is true."""
    is_start = word_mask.copy()
    is_end = word_mask.copy()
    is_start[1:] &= ~word_mask[:-1]
    is_end[:-1] &= ~word_mask[1:]
    non_empty = texts.lengths > 0
    first_idx = texts.offsets[:-1][non_empty]
    last_idx = texts.offsets[1:][non_empty] - 1
    is_start[first_idx], is_end[last_idx] = word_mask[first_idx], word_mask[last_idx]
    starts = np.flatnonzero(is_start)
    stops = np.flatnonzero(is_end) + 1
    return WordBoundaries(
        texts.values, starts, stops, np.searchsorted(starts, texts.offsets)
    )


def words(texts: RaggedArray) -> WordBoundaries:
    """Split each text on ASCII whitespace."""
    return split(texts, ~is_space(texts.values))


def factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values in order of appearance, and each value's index into them."""
    encoded = pa.array(values).dictionary_encode()
    return encoded.dictionary.to_numpy(), encoded.indices.to_numpy()


def count_per_row(items: RaggedArray) -> tuple[RaggedArray, np.ndarray]:
    """Return the distinct values of each row and their counts within that row."""
    distinct, codes = factorize(items.values)
    keys = np.sort(items.rows << 32 | codes)
    starts, counts = find_runs(keys)
    offsets = np.searchsorted(starts, items.offsets)
    return RaggedArray(distinct[keys[starts] & 0xFFFFFFFF], offsets), counts


def _as_binary(texts: pa.Array) -> pa.Array:
    return texts.cast(pa.large_binary()).fill_null(b"")
