"""Test byte- and passage-level deduplication and their indexes against brute-force window scans."""

import hashlib
import itertools
import os

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from fieldatlas.llm import queries
from fieldatlas.llm.bwt import build_suffix_array
from fieldatlas.llm.repeats import find_anchors
from fieldatlas.llm.shared_files import task_folder
from fieldatlas.llm.substring_dedup import remove_repeated_passages
from fieldatlas.llm.suffix_array_dedup import remove_repeated_bytes
from fieldatlas.llm.suffix_tree import iter_internal_nodes
from fieldatlas.llm.texts import to_utf8_bytes
from tests.comparing import assert_same_rows, collect_dicts
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    make_documents_df,
    id_order,
    make_edge_case_documents,
    make_overlapping_documents,
    to_id_text_pairs,
    generate_text,
    split_words,
)


def _mask_to_spans(removed_mask):
    spans, offset = [], 0
    for is_removed, run in itertools.groupby(removed_mask):
        length = len(list(run))
        spans += [{"start": offset, "stop": offset + length}] * is_removed
        offset += length
    return spans


def _reference_remove_repeated_bytes(pairs, window_size):
    def sort_key(document):
        digest = xxhash.xxh64_digest(document[1], seed=42)
        return id_order(document[0]), int.from_bytes(digest, signed=True)

    rows = [(doc_id, (text or "").encode()) for doc_id, text in pairs]
    seen, results = set(), {}
    for doc_id, data in sorted(set(rows), key=sort_key):
        removed_mask = [False] * len(data)
        for start in range(len(data) - window_size + 1):
            if data[start : start + window_size] in seen:
                removed_mask[start : start + window_size] = [True] * window_size
            seen.add(data[start : start + window_size])
        results[doc_id, data] = {
            "doc_id": doc_id,
            "n_bytes": len(data),
            "n_removed": sum(removed_mask),
            "removed": _mask_to_spans(removed_mask),
            "remaining": bytes(
                byte
                for byte, is_removed in zip(data, removed_mask, strict=True)
                if not is_removed
            ),
        }
    return [results[row] for row in rows]


def _reference_remove_repeated_passages(pairs, window_size):
    def get_windows(words):
        return [
            b" ".join(words[i : i + window_size])
            for i in range(len(words) - window_size + 1)
        ]

    min_id_by_passage = {}
    for doc_id, text in sorted(pairs, key=lambda pair: id_order(pair[0]), reverse=True):
        min_id_by_passage.update(
            dict.fromkeys(get_windows(split_words(text)), id_order(doc_id))
        )
    for doc_id, text in pairs:
        words = split_words(text)
        removed_mask = [False] * len(words)
        for start, passage in enumerate(get_windows(words)):
            if min_id_by_passage[passage] < id_order(doc_id):
                removed_mask[start : start + window_size] = [True] * window_size
        yield {
            "doc_id": doc_id,
            "n_words": len(words),
            "n_removed": sum(removed_mask),
            "removed": _mask_to_spans(removed_mask),
            "text": [
                word
                for word, is_removed in zip(words, removed_mask, strict=True)
                if not is_removed
            ],
        }


def _make_boilerplate_documents():
    boilerplate = generate_text("notice", 30)
    return [
        (n, f"{generate_text(n, n % 9)} {boilerplate} {generate_text(-n, n % 7)}")
        for n in range(150)
    ]


CASES = {
    "odd rows": (make_edge_case_documents(), 100, 50, 1 << 20),
    "no rows": ([], 100, 50, 1 << 20),
    "few words": (make_overlapping_documents(1, 150, 3), 30, 8, 6000),
    "many words": (make_overlapping_documents(2, 150, 500), 40, 13, 1 << 20),
    "boilerplate": (_make_boilerplate_documents(), 40, 13, 2000),
}


@pytest.mark.parametrize("case", CASES)
def test_removes_repeated_bytes(spark, case):
    pairs, window_size, _, group_bytes = CASES[case]
    docs_df = make_documents_df(
        spark, pairs, clashing=(*CONFLICTING_COLUMNS, "N_REMOVED")
    ).drop("lang")
    rows = collect_dicts(
        remove_repeated_bytes(docs_df, window_size, group_bytes).drop("text")
    )
    passthrough_columns = {name: name for name in CONFLICTING_COLUMNS}
    assert_same_rows(
        rows,
        [
            row | passthrough_columns
            for row in _reference_remove_repeated_bytes(pairs, window_size)
        ],
    )


@pytest.mark.parametrize("case", CASES)
def test_removes_repeated_passages(spark, case):
    pairs, _, window_size, group_bytes = CASES[case]
    docs_df = make_documents_df(
        spark, pairs, clashing=(*CONFLICTING_COLUMNS, "n_words")
    ).drop("lang")
    rows = collect_dicts(remove_repeated_passages(docs_df, window_size, group_bytes))
    assert {
        (row["doc_id"], row["text"]) for row in rows if not row["n_removed"]
    } <= set(pairs)
    passthrough_columns = {name: name for name in CONFLICTING_COLUMNS}
    assert_same_rows(
        [row | {"text": split_words(row["text"])} for row in rows],
        [
            row | passthrough_columns
            for row in _reference_remove_repeated_passages(pairs, window_size)
        ],
    )


def test_repeated_bytes_query_matches_reference(spark, data_dir, documents):
    expected = _reference_remove_repeated_bytes(to_id_text_pairs(documents), 100)
    for row in expected:
        row["n_spans"] = len(row.pop("removed"))
        row["kept_sha256"] = hashlib.sha256(row.pop("remaining")).hexdigest()
    assert_same_rows(collect_dicts(queries.repeated_bytes(spark, data_dir)), expected)


def test_repeated_passages_query_matches_reference(spark, data_dir, documents):
    expected = list(
        _reference_remove_repeated_passages(to_id_text_pairs(documents), 50)
    )
    for row in expected:
        del row["removed"]
        row["kept_sha256"] = hashlib.sha256(b" ".join(row.pop("text"))).hexdigest()
    assert_same_rows(
        collect_dicts(queries.repeated_passages(spark, data_dir)), expected
    )


@settings(deadline=None, max_examples=150)
@given(
    st.lists(
        st.lists(st.sampled_from([0, 1, 255]), max_size=12).map(bytes), max_size=8
    ),
    st.sampled_from([1, 3, 7, 1000]),
)
def test_suffix_and_lcp_arrays_match_naive_sort(
    tmp_path_factory, strings, page_entries
):
    collection = to_utf8_bytes(pa.array(strings, pa.binary()))
    with task_folder(tmp_path_factory.getbasetemp().as_uri()) as folder:
        suffix_array, lcp_array = build_suffix_array(collection, folder, page_entries)
    suffixes = [string[i:] for string in strings for i in range(len(string))]
    sorted_suffixes = sorted(suffixes)
    assert sorted(suffix_array) == list(range(len(suffixes)))
    assert [suffixes[start] for start in suffix_array] == sorted_suffixes
    adjacent_pairs = itertools.pairwise([b"", *sorted_suffixes])
    assert list(lcp_array) == [
        len(os.path.commonprefix(pair)) for pair in adjacent_pairs
    ]


def test_suffix_tree_internal_nodes():
    text = b"mississippi"
    starts = np.arange(len(text))
    levels = iter_internal_nodes(
        np.array(list(text)), starts, len(text) - starts, starts * 0
    )
    leaf_counts = {
        text[leaves[0] : leaves[0] + level.depth]: len(leaves)
        for level in levels
        for leaves in np.split(level.leaves, np.cumsum(level.sizes)[:-1])
    }
    assert leaf_counts == {
        b"": 11,
        b"i": 4,
        b"p": 2,
        b"s": 4,
        b"si": 2,
        b"ssi": 2,
        b"issi": 2,
    }


def test_segments_cover_each_window_once_and_equal_windows_share_an_anchor():
    texts = to_utf8_bytes(
        pa.array([generate_text(seed, 40 * seed, 2) for seed in range(45)])
    )
    segments = find_anchors(texts, 25)
    data = texts.values.tobytes()
    anchor_by_window, covered_positions = {}, []
    for start, stop, anchor in zip(
        segments.starts, segments.stops, segments.anchors, strict=True
    ):
        for pos in range(start, stop - 24):
            covered_positions.append(pos)
            assert anchor_by_window.setdefault(data[pos : pos + 25], anchor) == anchor
    spans = itertools.pairwise(texts.offsets)
    assert covered_positions == [
        pos for start, stop in spans for pos in range(start, stop - 24)
    ]
