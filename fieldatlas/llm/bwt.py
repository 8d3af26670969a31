"""Burrows-Wheeler transform (BWT), LCP array and suffix array of a collection of strings.

Implements the column-wise construction of Bauer, Cox and Rosone (2013), with the longest common
prefix (LCP) computation of Cox, Garofalo, Rosone and Sciortino (2016). Strings are processed from
right to left. Each pass inserts one symbol per string by reading the partial BWT sequentially from
a file and writing the next one, with only one page in memory at a time.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyarrow import NativeFile, fs

from fieldatlas.llm.arrays import RaggedArray, lengths_to_offsets

# LCP values are capped so that they fit in one byte.
MAX_LCP = 255

# One entry per suffix: its preceding symbol (low byte) and LCP with the previous entry (high byte).
_ENTRY_DTYPE = np.dtype("<u2")
_N_SYMBOLS = 256
_PAGE_ENTRIES = 1 << 17


class _Edits(NamedTuple):
    """The changes applied in one pass, sorted by position in the output file.

    Each edit sets an LCP value, held in `prefixes`. An edit with a string index inserts a new
    entry; an edit with string index -1 updates the existing entry that follows an inserted one.
    """

    positions: np.ndarray
    prefixes: np.ndarray
    strings: np.ndarray


def build_suffix_array(
    strings: RaggedArray, scratch_fs: fs.FileSystem, page_entries: int = _PAGE_ENTRIES
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array, as offsets into `strings.values`, and the LCP array.

    Each suffix stops at the end of its string, so common prefixes never cross string boundaries.
    """
    # Longer strings start in earlier passes, so all strings finish in the same pass and no end
    # marker appears among the symbols before then.
    by_length = np.argsort(-strings.lengths, kind="stable")
    offsets = strings.offsets[by_length]
    lengths = strings.lengths[by_length]
    max_length = int(lengths.max(initial=0))
    if not max_length:
        return np.zeros(0, np.int32), np.zeros(0, np.uint8)
    n_active = np.searchsorted(-lengths, -np.arange(max_length + 2), "right")

    edits = _Edits(*[np.zeros(0, np.int64)] * 3)
    n_entries = 0
    scratch_fs.open_output_stream(f"column-{max_length + 1}").close()
    for column in range(max_length, -1, -1):
        # Empty suffixes sort first, ordered by string index.
        new_strings = np.arange(n_active[column + 1], n_active[column])
        edits = _Edits(
            np.concatenate([new_strings, edits.positions + n_active[column]]),
            np.concatenate([np.zeros_like(new_strings), edits.prefixes]),
            np.concatenate([new_strings, edits.strings]),
        )
        n_entries += n_active[column]
        symbols = strings.values[offsets[: n_active[column]] + column - 1]
        full_string_positions = edits.positions[edits.strings >= 0]
        with (
            scratch_fs.open_input_stream(f"column-{column + 1}") as source,
            scratch_fs.open_output_stream(f"column-{column}") as sink,
        ):
            edits = _insert_column(
                source, sink, n_entries, edits, symbols, page_entries
            )
        scratch_fs.delete_file(f"column-{column + 1}")

    with scratch_fs.open_input_stream("column-0") as bwt_file:
        entries = np.frombuffer(bwt_file.read(), _ENTRY_DTYPE)
    scratch_fs.delete_file("column-0")
    suffix_array = _invert_bwt(entries, full_string_positions, offsets, n_active)
    return suffix_array[len(lengths) :], (entries[len(lengths) :] >> 8).astype(np.uint8)


def _insert_column(
    source: NativeFile,
    sink: NativeFile,
    n_entries: int,
    edits: _Edits,
    symbols: np.ndarray,
    page_entries: int,
) -> _Edits:
    """Copy `source` to `sink` with `edits` applied, and return the edits for the next pass."""
    scanner = _BwtScanner()
    for page_start in range(0, n_entries, page_entries):
        page = np.empty(min(page_entries, n_entries - page_start), _ENTRY_DTYPE)
        in_page = slice(
            *np.searchsorted(edits.positions, [page_start, page_start + len(page)])
        )
        edited = edits.positions[in_page] - page_start
        string_ids = edits.strings[in_page]
        inserted = edited[string_ids >= 0]
        string_ids = string_ids[string_ids >= 0]

        is_new = np.zeros(len(page), bool)
        is_new[inserted] = True
        n_bytes = (len(page) - len(inserted)) * _ENTRY_DTYPE.itemsize
        page[~is_new] = np.frombuffer(source.read(n_bytes), _ENTRY_DTYPE)
        page[inserted] = symbols[string_ids]
        page[edited] = page[edited] & 0xFF | edits.prefixes[in_page] << 8
        sink.write(page)
        scanner.add(page, is_new, inserted, string_ids)
    return scanner.next_edits()


class _BwtScanner:
    """Scans BWT pages to find each new suffix's position and LCP once it is extended by a symbol.

    By LF mapping, the rank of suffix cS among the suffixes that start with c equals the rank of the
    entry for S among the entries with symbol c. Its LCP with its neighbour is one more than the
    minimum LCP between their two entries.
    """

    def __init__(self) -> None:
        self._counts = np.zeros(_N_SYMBOLS, np.int64)
        self._least_since_last = np.full(_N_SYMBOLS, -1, np.int16)
        self._last_was_new = np.zeros(_N_SYMBOLS, bool)
        self._found = []

    def add(
        self,
        page: np.ndarray,
        is_new: np.ndarray,
        inserted: np.ndarray,
        string_ids: np.ndarray,
    ) -> None:
        symbols = page.astype(np.uint8)
        lcp = np.full(len(page) + 2, MAX_LCP, np.uint8)
        lcp[:-2] = page >> 8
        order = np.argsort(symbols, kind="stable")
        run_starts = np.searchsorted(
            symbols, np.arange(_N_SYMBOLS, dtype=np.uint8), sorter=order
        )
        counts = np.diff(run_starts, append=len(page))
        present = np.flatnonzero(counts)

        # Emit an edit for each new entry and for the next entry with the same symbol.
        is_new_sorted = is_new[order]
        follows_new = np.roll(is_new_sorted, 1)
        follows_new[run_starts[present]] = self._last_was_new[present]
        sorted_idx = np.flatnonzero(is_new_sorted | follows_new)
        page_idx = order[sorted_idx]
        symbol = symbols[page_idx]
        is_first = sorted_idx == run_starts[symbol]
        min_lcp = _range_minima(
            lcp, np.where(is_first, 0, order[sorted_idx - 1] + 1), page_idx + 1
        )
        min_lcp = np.where(
            is_first, np.minimum(min_lcp, self._least_since_last[symbol]), min_lcp
        )
        string_id_at = np.empty(len(page), np.int32)
        string_id_at[page_idx], string_id_at[inserted] = -1, string_ids
        ranks = self._counts[symbol] + sorted_idx - run_starts[symbol]
        self._found.append(
            (symbol, ranks, np.minimum(min_lcp + 1, MAX_LCP), string_id_at[page_idx])
        )

        last_idx = order[run_starts[present] + counts[present] - 1]
        self._least_since_last = np.minimum(self._least_since_last, lcp.min())
        stops = np.full_like(last_idx, len(page) + 1)
        self._least_since_last[present] = _range_minima(lcp, last_idx + 1, stops)
        self._last_was_new[present] = is_new[last_idx]
        self._counts += counts

    def next_edits(self) -> _Edits:
        symbols, ranks, lcp, string_ids = map(
            np.concatenate, zip(*self._found, strict=True)
        )
        order = np.argsort(symbols, kind="stable")
        positions = lengths_to_offsets(self._counts)[symbols] + ranks
        return _Edits(positions[order], lcp[order], string_ids[order])


def _range_minima(
    values: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    """Return the minimum of `values[start:stop]` for each range.

    `reduceat` also reduces the gaps between ranges; ordering them by descending start avoids that.
    """
    minima = values[starts]
    wide_ranges = np.flatnonzero(stops - starts > 1)
    wide_ranges = wide_ranges[np.argsort(-starts[wide_ranges])]
    bounds = np.column_stack([starts[wide_ranges], stops[wide_ranges]]).ravel()
    minima[wide_ranges] = np.minimum.reduceat(values, bounds)[::2]
    return minima


def _invert_bwt(
    entries: np.ndarray,
    full_string_positions: np.ndarray,
    offsets: np.ndarray,
    n_active: np.ndarray,
) -> np.ndarray:
    """Return each entry's suffix offset by traversing all strings backwards with the LF mapping."""
    symbols = (entries & 0xFF).astype(np.int16)
    symbols[full_string_positions] = -1
    lf_mapping = np.empty(len(entries), np.int32)
    lf_mapping[np.argsort(symbols, kind="stable")] = np.arange(
        len(entries), dtype=np.int32
    )

    suffix_array = np.zeros(len(entries), np.int32)
    positions = np.arange(len(offsets))
    for column in range(len(n_active) - 3, -1, -1):
        active = slice(n_active[column + 1])
        positions[active] = lf_mapping[positions[active]]
        suffix_array[positions[active]] = offsets[active] + column
    return suffix_array
