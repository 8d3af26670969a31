"""Tests for encoding, decoding and packing, with the tokenizers library as the reference."""

import functools
import hashlib
import itertools
import os
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fieldatlas.llm import queries
from fieldatlas.llm.bpe import PrefixEncoder, decode, encode
from fieldatlas.llm.hilbert import hilbert_keys
from fieldatlas.llm.packing import assemble_sequences, pack_documents
from fieldatlas.llm.vocabulary import Vocabulary, read_tokenizer_json
from tests.comparing import assert_same_rows, collect_dicts, collect_tuples
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    make_documents_df,
    make_edge_case_documents,
    to_id_text_pairs,
)

TOKENIZER_FILES = ["word_bpe_49k.json", "byte_bpe_50k.json"]

_FRAGMENTS = [
    "a",
    "aa",
    "in",
    "'s",
    "!",
    "</w>",
    "<|endoftext|>",
    "É",
    "ß",
    "7",
    " ",
    "\n",
    "\x85",
]


@functools.cache
def _load_codec(name):
    vocabulary = Vocabulary(
        read_tokenizer_json(os.path.join(os.environ["TOKENIZER_DIR"], name))
    )
    return vocabulary, vocabulary.encoder(PrefixEncoder(vocabulary))


def _encode_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def _assert_matches_reference_tokenizer(name, texts):
    vocabulary, encode_batch = _load_codec(name)
    actual = encode_batch(pa.array(texts))
    reference = vocabulary.tokenizer
    expected = [_encode_ids(reference, text) for text in texts]
    assert [
        list(ids) for ids in np.split(actual.values, actual.offsets[1:-1])
    ] == expected
    decoded = [reference.decode(ids, skip_special_tokens=False) for ids in expected]
    assert vocabulary.decode(actual).to_pylist() == decoded


@pytest.mark.parametrize("name", TOKENIZER_FILES)
@settings(deadline=None, max_examples=300)
@given(text=st.text() | st.lists(st.sampled_from(_FRAGMENTS)).map("".join))
def test_encoding_matches_reference_for_arbitrary_text(name, text):
    _assert_matches_reference_tokenizer(name, [text])


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_encoding_matches_reference_for_latin_chars_repeats_and_concatenated_tokens(
    name,
):
    tokens = [
        token.removesuffix("</w>")
        for token in _load_codec(name)[0].ids
        if token.isascii()
    ]
    rng = random.Random(0)
    texts = [f"{chr(code)} a{chr(code)}b 1{chr(code)}!" for code in range(0x250)]
    texts += [unit * n for unit in ("a", "ha", ".", "-=", "é") for n in range(70)]
    _assert_matches_reference_tokenizer(
        name, texts + ["".join(rng.sample(tokens, 3)) for _ in range(9000)]
    )


@pytest.mark.parametrize(
    "pairs", [make_edge_case_documents(), []], ids=["odd rows", "no rows"]
)
def test_encode_and_decode_documents(spark, tokenizer, pairs):
    encoded_df = encode(
        make_documents_df(spark, pairs, clashing=(*CONFLICTING_COLUMNS, "ids"))
    )
    expected = [
        {"doc_id": doc_id, "ids": _encode_ids(tokenizer, text)}
        for doc_id, text in pairs
    ]
    assert_same_rows(collect_dicts(encoded_df), expected)
    for row in expected:
        row["text"] = tokenizer.decode(row.pop("ids"), skip_special_tokens=False)
    assert_same_rows(collect_dicts(decode(encoded_df)), expected)


def test_token_round_trip_matches_reference(spark, tokenizer, data_dir, documents):
    def build_expected_row(doc_id, text):
        ids = _encode_ids(tokenizer, text)
        decoded = tokenizer.decode(ids, skip_special_tokens=False)
        return {
            "doc_id": doc_id,
            "n_tokens": len(ids),
            "ids_sha256": hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest(),
            "decoded_sha256": hashlib.sha256(decoded.encode()).hexdigest(),
        }

    expected = list(itertools.starmap(build_expected_row, to_id_text_pairs(documents)))
    assert_same_rows(collect_dicts(queries.token_round_trip(spark, data_dir)), expected)


@pytest.mark.parametrize(("n_axes", "n_bits"), [(1, 4), (2, 4), (3, 3), (6, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(n_axes, n_bits):
    cells = np.array(list(itertools.product(range(2**n_bits), repeat=n_axes)))
    keys = hilbert_keys(cells, n_bits)
    assert sorted(keys) == list(range(len(cells)))
    assert set(np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1)) == {1}


def _sort_and_assert_contiguous(pieces, sequence_length):
    """Return the pieces sorted by position, asserting that they have no gaps or overlaps."""
    pieces = sorted(pieces, key=lambda piece: (piece["sequence_id"], piece["offset"]))
    total_tokens = 0
    for piece in pieces:
        assert (piece["sequence_id"], piece["offset"]) == divmod(
            total_tokens, sequence_length
        )
        assert 0 < piece["length"] <= sequence_length - piece["offset"]
        total_tokens += piece["length"]
    return pieces


@pytest.mark.parametrize(
    "pairs", [make_edge_case_documents(), []], ids=["odd rows", "no rows"]
)
def test_packing_preserves_all_document_tokens(spark, tokenizer, pairs):
    packed_df = pack_documents(
        make_documents_df(spark, pairs, clashing=(*CONFLICTING_COLUMNS, "ids")),
        2,
        sequence_length=512,
    )
    pieces, unpacked = _sort_and_assert_contiguous(collect_dicts(packed_df), 512), []
    for piece in pieces:
        unpacked += [(piece["doc_id"], [])] * (piece["start"] == 0)
        assert piece["start"] == len(unpacked[-1][1])
        unpacked[-1][1].extend(np.frombuffer(piece["ids"], "<u4").tolist())
    expected = Counter(
        (doc_id, *_encode_ids(tokenizer, text), 2) for doc_id, text in pairs
    )
    assert Counter((doc_id, *ids) for doc_id, ids in unpacked) == expected

    token_bytes = b"".join(piece["ids"] for piece in pieces)
    sequences = collect_tuples(
        assemble_sequences(packed_df, 0, 512), "sequence_id", "ids"
    )
    assert b"".join(ids for _, ids in sequences) == token_bytes + bytes(
        -len(token_bytes) % 2048
    )


def test_packing_clusters_similar_documents(spark, tokenizer, data_dir, documents):
    pieces = _sort_and_assert_contiguous(
        collect_dicts(queries.packed_pieces(spark, data_dir)), 4096
    )
    ids_by_doc = {
        row["doc_id"]: np.array([*_encode_ids(tokenizer, row["text"]), 2], "<u4")
        for row in documents
    }
    assert sum(piece["length"] for piece in pieces) == sum(
        map(len, ids_by_doc.values())
    )
    for piece in pieces:
        token_ids = ids_by_doc[piece["doc_id"]]
        assert piece["doc_tokens"] == len(token_ids)
        assert piece["ids_crc32"] == zlib.crc32(
            token_ids[piece["start"] :][: piece["length"]]
        )

    def adjacent_match_rate(languages):
        return np.mean([a == b for a, b in itertools.pairwise(languages)])

    language_by_doc = {row["doc_id"]: row["lang"] for row in documents}
    packed_languages = [
        language_by_doc[piece["doc_id"]] for piece in pieces if piece["start"] == 0
    ]
    assert (
        adjacent_match_rate(language_by_doc.values())
        < 0.5
        < 0.8
        < adjacent_match_rate(packed_languages)
    )
