"""Single-pass, left-to-right byte-pair encoding (BPE), and decoding.

Removing the last token of a BPE encoding gives the encoding of the shorter text, and a token
sequence is a valid encoding if and only if every adjacent pair is (Berglund and van der Merwe,
2023). Every prefix therefore has a unique last token: the suffix in the vocabulary that is
compatible with the last token of the preceding text. An Aho-Corasick automaton finds the candidate
suffixes, and token lengths serve as back-pointers to recover the token ids.
"""

from __future__ import annotations

import functools
import math

import ahocorasick
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldatlas.llm.tasks import Batches, map_partitions
from fieldatlas.llm.texts import to_list_array, from_list_array
from fieldatlas.llm.vocabulary import Vocabulary, read_tokenizer_json

# Code point offset that marks a word's last symbol by shifting it past all byte symbols.
_WORD_END_SHIFT = 0x200

_PAIR_CACHE_SIZE = 1 << 17


class PrefixEncoder:
    """Encodes one piece of text by dynamic programming over its prefixes."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        ids = vocabulary.ids
        word_end = vocabulary.word_end
        self._marks_ends = bool(word_end)
        self._rank = {
            (ids[a], ids[b]): rank for rank, (a, b) in enumerate(vocabulary.merges)
        }
        self._made_by = [-1] * len(vocabulary)
        self._halves: dict[int, tuple[int, int]] = {}
        self._compatible = functools.lru_cache(_PAIR_CACHE_SIZE)(self._stay_apart)

        def to_pattern(token: str) -> str:
            stem = token.removesuffix(word_end)
            return token if stem in (token, "") else _mark_word_end(stem)

        # Skip unreachable tokens: if merging a token's own symbols never produces it, it cannot
        # appear in any encoding.
        reachable = {
            idx: text
            for token, idx in ids.items()
            if len(text := to_pattern(token)) == 1
        }
        for rank, (a, b) in enumerate(vocabulary.merges):
            left, right, token = ids[a], ids[b], ids[a + b]
            is_new = token not in reachable and left in reachable and right in reachable
            if is_new and self._stay_apart(left, right, rank):
                reachable[token] = to_pattern(a + b)
                self._made_by[token], self._halves[token] = rank, (left, right)

        self._lengths = {token: len(text) for token, text in reachable.items()}
        self._suffixes = ahocorasick.Automaton()
        for token, text in reachable.items():
            self._suffixes.add_word(text, (token, len(text)))
        self._suffixes.make_automaton()

    def __call__(self, piece: str) -> list[int]:
        last_token = [None] * len(piece)
        is_compatible = self._compatible
        matches = self._suffixes.iter(
            _mark_word_end(piece) if self._marks_ends else piece
        )
        # Matches arrive longest first, so a single symbol is the last candidate and needs no check.
        for end, (token, length) in matches:
            if last_token[end] is None and (
                length > end
                or length == 1
                or is_compatible(last_token[end - length], token)
            ):
                last_token[end] = token
        ids, end = [], len(piece) - 1
        while end >= 0:
            ids.append(last_token[end])
            end -= self._lengths[ids[-1]]
        return ids[::-1]

    def _stay_apart(self, left: int, right: int, rank_limit: float = math.inf) -> bool:
        """Return True if no merge ranked below `rank_limit` crosses the two tokens' boundary.

        Undoes the merges that produced the tokens, latest first. If the two subtokens now adjacent
        at the boundary have a merge ranked below the one just undone, that merge would have been
        applied first. Ties go to the leftmost merge.
        """
        while self._rank.get((left, right), math.inf) >= rank_limit:
            if self._made_by[left] > self._made_by[right]:
                rank_limit = self._made_by[left]
                left = self._halves[left][1]
            elif self._made_by[right] >= 0:
                rank_limit = self._made_by[right] + 1
                right = self._halves[right][0]
            else:
                return True
        return False


def encode(
    docs: DataFrame, tokenizer_path: str | None = None, decoded: bool = False
) -> DataFrame:
    """Tokenize each text and return `doc_id`, token `ids` and, optionally, the `decoded` text.

    The ids match those of the tokenizers library, without added special tokens, truncation or
    padding. A null or empty text has no ids and decodes to an empty string. Each input row produces
    one output row, even if its id is null or duplicated. Other columns are dropped, and no shuffle
    is needed.
    """
    tokenizer_json = _broadcast_tokenizer_json(docs, tokenizer_path)

    def encode_partition(batches: Batches):
        vocabulary = Vocabulary(tokenizer_json.value)
        for chunk, ids in vocabulary.encode_chunks(batches, PrefixEncoder(vocabulary)):
            columns = {"doc_id": chunk["doc_id"], "ids": to_list_array(ids)}
            yield columns | ({"decoded": vocabulary.decode(ids)} if decoded else {})

    schema = "doc_id long, ids array<int>" + (", decoded string" if decoded else "")
    return map_partitions(docs.select("doc_id", "text"), encode_partition, schema)


def decode(encoded_df: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Decode each row's `ids` and return `doc_id` and `text`.

    Special tokens are included, and null `ids` decode to an empty string.
    """
    tokenizer_json = _broadcast_tokenizer_json(encoded_df, tokenizer_path)

    def decode_partition(batches: Batches):
        vocabulary = Vocabulary(tokenizer_json.value)
        for batch in batches:
            yield {
                "doc_id": batch["doc_id"],
                "text": vocabulary.decode(from_list_array(batch["ids"])),
            }

    ids_df = encoded_df.select("doc_id", F.array_compact("ids").alias("ids"))
    return map_partitions(ids_df, decode_partition, "doc_id long, text string")


def _broadcast_tokenizer_json(df: DataFrame, tokenizer_path: str | None) -> Broadcast:
    """Read the tokenizer file once and broadcast it, so executors need no local copy."""
    return df.sparkSession.sparkContext.broadcast(read_tokenizer_json(tokenizer_path))


def _mark_word_end(piece: str) -> str:
    return piece[:-1] + chr(ord(piece[-1]) + _WORD_END_SHIFT)
