"""Load a byte-level BPE tokenizer file and handle every encoding step except applying merges."""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from fieldatlas.llm.arrays import RaggedArray, lengths_to_offsets
from fieldatlas.llm.tasks import Batches, iter_chunks
from fieldatlas.llm.texts import to_byte_strings, to_list_array, to_utf8_bytes

DEFAULT_TOKENIZER_FILE = "word_bpe_49k.json"

# Byte-level vocabularies map printable bytes to themselves, and the rest to U+0100 onwards.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_UNPRINTABLE = [byte for byte in range(0x100) if byte not in _PRINTABLE]
_SYMBOL_OF_BYTE = {byte: byte for byte in _PRINTABLE} | {
    byte: 0x100 + index for index, byte in enumerate(_UNPRINTABLE)
}
_BYTE_OF_SYMBOL = {symbol: byte for byte, symbol in _SYMBOL_OF_BYTE.items()}

# A tokenizer pipeline that lowercases and drops whitespace, so words can be encoded independently.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]

# Fast path: most words are Latin-1 letters plus optional ASCII punctuation, which `_WORD_PATTERN`
# splits into those two pieces in any Unicode version. Other words use the `tokenizers` pipeline.
_PLAIN_WORD_PATTERN = "^(?P<letters>[A-Za-zÀ-ÖØ-öø-ÿ]+)(?P<marks>[!-/:-@]*)$"

# Words are deduplicated within blocks of this size, so each is encoded once per block.
_BLOCK_BYTES = 8 << 20

_CACHE_MAX_ENTRIES = 400_000
_CACHE_MAX_KEY_LENGTH = 48


def read_tokenizer_json(path: str | None = None) -> str:
    """Read a tokenizer file's JSON, defaulting to `DEFAULT_TOKENIZER_FILE` in `$TOKENIZER_DIR`."""
    return Path(
        path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE)
    ).read_text("utf-8")


class BoundedCache(dict):
    """Memoizes a function for short keys, clearing the cache when it is full."""

    def __init__(self, func: Callable) -> None:
        self._function = func

    def __missing__(self, key):
        value = self._function(key)
        if len(key) <= _CACHE_MAX_KEY_LENGTH:
            if len(self) >= _CACHE_MAX_ENTRIES:
                self.clear()
            self[key] = value
        return value


class Vocabulary:
    """The tokens, merges and pre-tokenization rules of a tokenizer file."""

    def __init__(self, tokenizer_json: str) -> None:
        config = json.loads(tokenizer_json)
        _check_supported(config)
        model = config["model"]
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.ids: dict[str, int] = model["vocab"]
        self.merges = [
            pair.split(" ") if type(pair) is str else pair for pair in model["merges"]
        ]
        self.word_end: str = model.get("end_of_word_suffix") or ""
        self._added = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        self._wordwise = (
            (config["normalizer"] or {}).get("normalizers") == _WORD_NORMALIZERS
            and config["pre_tokenizer"].get("pretokenizers") == _WORD_PRE_TOKENIZERS
            and all(re.fullmatch(r"<\|\w+\|>", token) for token in self._added)
        )
        self._decodes_bytes = config["decoder"] is not None
        id_to_token = {
            token_id: token for token, token_id in (self.ids | self._added).items()
        }
        self._spellings = pa.array(
            map(id_to_token.get, range(max(id_to_token) + 1)), pa.string()
        )

    def __len__(self) -> int:
        return len(self._spellings)

    def encoder(
        self, merge_fn: Callable[[str], Iterable[int]]
    ) -> Callable[[pa.Array], RaggedArray]:
        """Build a function that encodes texts to token IDs, using `merge_fn` to encode each piece.

        Pieces repeat often, so results are cached and `merge_fn` is only called on a cache miss.
        """
        added_tokens = sorted(self._added, key=len, reverse=True)
        split_on_added_tokens = re.compile(
            f"({'|'.join(map(re.escape, added_tokens)) or '(?!)'})"
        ).split
        piece_cache = BoundedCache(
            lambda piece: array("i", merge_fn(piece) if piece else ()).tobytes()
        )

        def encode_text(text: bytes) -> bytes:
            encoded = []
            for part in split_on_added_tokens(text.decode(errors="replace")):
                if part in self._added:
                    encoded.append(array("i", [self._added[part]]))
                else:
                    encoded += (piece_cache[piece] for piece in self._pieces(part))
            return b"".join(encoded)

        def encode_texts(texts: pa.Array) -> pa.Array:
            return pa.array(list(map(encode_text, to_byte_strings(texts))), pa.binary())

        def encode_plain_pieces(pieces: pa.Array) -> pa.Array:
            distinct = pieces.dictionary_encode()
            byte_level_pieces = map(
                _to_byte_symbols, distinct.dictionary.to_numpy(zero_copy_only=False)
            )
            encoded = pa.array(
                [piece_cache[piece] for piece in byte_level_pieces], pa.binary()
            )
            return encoded.take(distinct.indices)

        def encode_words(words: pa.Array) -> pa.Array:
            letters, punctuation = pc.extract_regex(
                words, _PLAIN_WORD_PATTERN
            ).flatten()
            encoded_parts = encode_plain_pieces(
                pc.utf8_lower(letters)
            ), encode_plain_pieces(punctuation)
            encoded = pc.binary_join_element_wise(*encoded_parts, b"")
            needs_fallback = letters.is_null()
            return pc.replace_with_mask(
                encoded, needs_fallback, encode_texts(words.filter(needs_fallback))
            )

        def encode(texts: pa.Array) -> RaggedArray:
            if self._wordwise:
                words = pc.ascii_split_whitespace(texts.fill_null(""))
                distinct = words.flatten().dictionary_encode()
                packed, offsets = to_utf8_bytes(
                    encode_words(distinct.dictionary).take(distinct.indices)
                )
                offsets = offsets[lengths_to_offsets(words.value_lengths().to_numpy())]
            else:
                packed, offsets = to_utf8_bytes(encode_texts(texts))
            return RaggedArray(packed.view(np.int32), offsets // 4)

        return encode

    def encode_chunks(
        self, batches: Batches, merge_fn: Callable[[str], Iterable[int]]
    ) -> Iterator[tuple[pa.RecordBatch, RaggedArray]]:
        """Yield small chunks of rows, each with the token IDs of its `text` column."""
        encode = self.encoder(merge_fn)
        for block in iter_chunks(batches, _BLOCK_BYTES):
            ids, start_row = encode(block["text"]), 0
            for chunk in iter_chunks([block]):
                offsets = ids.offsets[start_row : start_row + len(chunk) + 1]
                yield chunk, RaggedArray(
                    ids.values[offsets[0] : offsets[-1]], offsets - offsets[0]
                )
                start_row += len(chunk)

    def decode(self, ids: RaggedArray) -> pa.Array:
        """Decode each row of token IDs. If the file has no decoder, join the tokens with spaces."""
        tokens = to_list_array(
            RaggedArray(self._spellings.take(ids.values), ids.offsets)
        )
        if not self._decodes_bytes:
            return pc.binary_join(tokens, " ")
        byte_level_texts = pc.binary_join(tokens, "").to_pylist()
        raw_bytes = (
            text.translate(_BYTE_OF_SYMBOL).encode("latin-1")
            for text in byte_level_texts
        )
        return pa.array(
            [text.decode(errors="replace") for text in raw_bytes], pa.string()
        )

    def _pieces(self, text: str) -> list[str]:
        if normalizer := self.tokenizer.normalizer:
            text = normalizer.normalize_str(text)
        return [
            piece for piece, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(text)
        ]


def _to_byte_symbols(piece: str) -> str:
    return (
        piece
        if piece.isascii()
        else piece.encode().decode("latin-1").translate(_SYMBOL_OF_BYTE)
    )


def _check_supported(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    step_types = [
        step.get("type") for step in pre_tokenizer.get("pretokenizers", [pre_tokenizer])
    ]
    unsupported_options = [
        model.get(key)
        for key in ("dropout", "continuing_subword_prefix", "ignore_merges")
    ]
    unsupported_options += [
        token[key]
        for token in config["added_tokens"]
        for key in ("single_word", "lstrip", "rstrip", "normalized")
    ]
    decoder_type = (config["decoder"] or {}).get("type", "ByteLevel")
    if (
        model["type"] != "BPE"
        or "ByteLevel" not in step_types
        or decoder_type != "ByteLevel"
        or any(unsupported_options)
    ):
        raise ValueError("Only plain byte-level BPE tokenizers are supported")
