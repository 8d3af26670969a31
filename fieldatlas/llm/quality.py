"""Judging documents by how far they diverge from ordinary text of their language.

Each language has two reference histograms, counted over the corpus: one of character classes, and
one of its commonest words with a last bin for all others. Shouting, symbol soup and tables shift
the first; keyword lists and menus, which lack the little words of prose, shift the second. A
document is compared with the nearest language by Jensen-Shannon distance. Histograms of few words
are noisy, so very short texts are refused and the limits widen for short ones.
"""

from __future__ import annotations

import unicodedata
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldatlas.llm.arrays import (
    RaggedArray,
    lengths_to_offsets,
    ranges,
    hash_row_ngrams,
    hash_slices,
)
from fieldatlas.llm.tasks import (
    Batches,
    with_text_features,
    iter_chunks,
    map_partitions,
)
from fieldatlas.llm.texts import (
    character_table,
    to_code_points,
    count_per_row,
    factorize,
    split,
    words,
)
from fieldatlas.operators.ranking import top_k_per_group
from fieldatlas.storage import Workspace

# The characters that count as symbols, and the punctuation of ordinary sentences.
_SYMBOLS = "#*$%&|<>"
_PUNCTUATION = ".,;:?'\"()-"

_LETTER, _CAPITAL, _DIGIT, _SPACE, _SENTENCE_MARK, _SYMBOL, _OTHER = range(
    _N_CLASSES := 7
)

# Counts are summed over this much text before they leave Python.
_COUNT_CHUNK_BYTES = 8 << 20

# Shares are counted in whole steps, and each document spreads this weight over its words.
_FRACTION_SCALE = 10_000
_DOCUMENT_WEIGHT = 1 << 24

_QUALITY_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,"
    " base_failed boolean, kept boolean, nearest_lang string, char_distance double,"
    " word_distance double"
)


@dataclass(frozen=True)
class QualityRules:
    """A text of `n` words may be `distance + noise / sqrt(n)` from its reference."""

    min_words: int = 50
    max_repeat_percent: int = 50
    char_distance: float = 0.10
    char_noise: float = 1.5
    word_distance: float = 0.25
    word_noise: float = 1.5


@dataclass(frozen=True)
class ReferenceDistributions:
    """Per language, the shares of each character class, and of each common word and the rest."""

    languages: list[str | None]
    class_shares: list[np.ndarray]
    common_words: list[np.ndarray]
    word_shares: list[np.ndarray]


def fit_references(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    n_common_words: int = 16,
    min_documents: int = 10,
    max_languages: int = 512,
) -> ReferenceDistributions:
    """Count the histograms of each `lang` over all documents that pass the base rules.

    Junk must not shape the reference that it is judged by. So all documents weigh the same however
    long they are, and a character class gets its median share.

    Null is a language like any other. One with fewer than `min_documents` such documents gets no
    reference, since they would only be compared with themselves. More than `max_languages`
    references are an error, which bounds what is collected and sent to the tasks.
    """

    def tally(batches: Batches):
        for block in iter_chunks(batches, _COUNT_CHUNK_BYTES):
            parts = [
                part
                for chunk in iter_chunks([block])
                for part in _count_histogram_items(chunk, rules)
            ]
            summed = pa.concat_tables(parts).group_by(
                ["lang", "kind", "item"], use_threads=False
            )
            yield from summed.aggregate([("n", "sum")]).to_batches()

    schema = "lang string, kind string, item long, n_sum long"
    partial = map_partitions(
        docs.select(F.col("lang").cast("string"), "text"), tally, schema
    )
    with Workspace(docs.sparkSession, "quality") as work:
        counts = partial.groupBy("lang", "kind", "item").agg(F.sum("n_sum").alias("n"))
        summaries = _summarize_by_language(work.store(counts, "counts"), n_common_words)
        large = summaries.filter(F.col("n_documents") >= max(min_documents, 1))
        found = large.orderBy("lang").take(max_languages + 1)
    if len(found) > max_languages:
        raise ValueError(f"The documents have more than {max_languages} languages")

    weights = [[word.n for word in row.words] for row in found]
    return ReferenceDistributions(
        [row.lang for row in found],
        [
            _normalize_counts(np.array([entry.n for entry in row.classes]))
            for row in found
        ],
        [np.array([word.item for word in row.words], np.int64) for row in found],
        [
            _normalize_counts(np.array([*common, row.weight - sum(common)]))
            for row, common in zip(found, weights, strict=True)
        ],
    )


def score_quality(
    docs: DataFrame,
    references: ReferenceDistributions | None = None,
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Add each text's counts, its distances to the nearest reference, and whether it is `kept`.

    Words are separated by ASCII white space. `word_chars` counts their code points, `n_symbols`
    the characters `#*$%&|<>`, `n_dup_lines` the lines with a word that equal an earlier line, and
    `n_repeat_words` the words inside a three-word window that occurs twice. `base_failed` marks
    texts with too few words or too many repeated ones; they are never kept.

    References are fitted on `docs` unless given. A document's own `lang` plays no part in its
    verdict. Without any reference the distances are null and the base rules decide alone. A null
    or empty text has all counts 0 and fails. Every row comes back once and is judged on its whole
    text; columns with the added names are replaced.
    """
    references = references or fit_references(docs, rules)

    def judge(texts: pa.Array) -> dict:
        profile = _TextProfile(texts, rules)
        verdict = profile.counts() | _compute_reference_distances(
            profile, references, rules
        )
        return verdict | {"kept": verdict["within_limits"] & ~profile.base_failed}

    return with_text_features(docs, judge, _QUALITY_SCHEMA)


def jensen_shannon_distance(shares: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """The distance, from 0 to 1, between each row of `shares` and `reference`."""

    def entropy(p: np.ndarray) -> np.ndarray:
        return -(p * np.log2(np.where(p > 0, p, 1))).sum(axis=-1)

    divergence = (
        entropy((shares + reference) / 2) - (entropy(shares) + entropy(reference)) / 2
    )
    return np.sqrt(np.clip(divergence, 0, 1))


class _TextProfile:
    """The words and character classes of a chunk of texts."""

    def __init__(self, texts: pa.Array, rules: QualityRules) -> None:
        self._characters = characters = to_code_points(texts)
        self._words = words(characters)
        hashed = self._words.hashed()
        self.words = RaggedArray(hashed.values.view(np.int64), hashed.offsets)
        self.n_words = self.words.lengths

        classes = character_table(_classify_char, np.int8).take(characters.values)
        cells = characters.rows * _N_CLASSES + classes
        self.classes = np.bincount(cells, minlength=len(texts) * _N_CLASSES).reshape(
            len(texts), -1
        )
        self.n_repeat_words = _count_repeat_words(hashed)
        self.base_failed = (self.n_words < rules.min_words) | (
            100 * self.n_repeat_words > rules.max_repeat_percent * self.n_words
        )

    def counts(self) -> dict[str, np.ndarray]:
        _, starts, stops, offsets = self._words
        return {
            "n_words": self.n_words,
            "word_chars": np.diff(lengths_to_offsets(stops - starts)[offsets]),
            "n_symbols": self.classes[:, _SYMBOL],
            "n_dup_lines": self._count_repeated_lines(),
            "n_repeat_words": self.n_repeat_words,
            "base_failed": self.base_failed,
        }

    def _count_repeated_lines(self) -> np.ndarray:
        symbols, starts, stops, offsets = split(
            self._characters, self._characters.values != 0x0A
        )
        first_word, next_word = np.searchsorted(self._words.starts, [starts, stops])
        worded = first_word < next_word
        hashes = hash_slices(symbols, starts[worded], stops[worded])
        lines = RaggedArray(hashes, lengths_to_offsets(worded)[offsets])
        return lines.lengths - count_per_row(lines)[0].lengths


def _classify_char(character: str) -> int:
    category = unicodedata.category(character)
    if character in _SYMBOLS:
        return _SYMBOL
    if category[0] in "LM":
        return _CAPITAL if category == "Lu" else _LETTER
    if character in _PUNCTUATION or (category[0] == "P" and not character.isascii()):
        return _SENTENCE_MARK
    return _SPACE if character.isspace() else _DIGIT if category[0] == "N" else _OTHER


def _count_repeat_words(hashed: RaggedArray, width: int = 3) -> np.ndarray:
    windows = hash_row_ngrams(hashed, width)
    codes = (
        pa.array(windows.values + windows.rows.view(np.uint64))
        .dictionary_encode()
        .indices
    )
    codes = codes.to_numpy()
    starts = ranges(hashed.offsets[:-1], windows.lengths)[np.bincount(codes)[codes] > 1]
    covered = np.zeros(len(hashed.values), bool)
    for step in range(width):
        covered[starts + step] = True
    return np.diff(lengths_to_offsets(covered)[hashed.offsets])


def _count_histogram_items(chunk: pa.RecordBatch, rules: QualityRules):
    """Tables of `lang`, `kind`, `item` and `n` for the documents that pass the base rules.

    A "class" item is a character class together with its share of a document.
    """
    profile = _TextProfile(chunk["text"], rules)
    class_items = np.rint(_normalize_counts(profile.classes) * _FRACTION_SCALE).astype(
        np.int64
    )
    class_items = class_items * _N_CLASSES + np.arange(_N_CLASSES)
    per_word = np.maximum(_DOCUMENT_WEIGHT // np.maximum(profile.n_words, 1), 1)
    languages = chunk["lang"].dictionary_encode(null_encoding="encode")
    for code, language in enumerate(languages.dictionary):
        chosen = (languages.indices.to_numpy() == code) & ~profile.base_failed
        used, codes = factorize(
            profile.words.values[np.repeat(chosen, profile.n_words)]
        )
        weights = np.bincount(
            codes, np.repeat(per_word[chosen], profile.n_words[chosen])
        )
        for kind, (items, counts) in {
            "documents": ([0], [chosen.sum()]),
            "weight": ([0], [int(weights.sum())]),
            "class": np.unique(class_items[chosen], return_counts=True),
            "word": (used, weights.astype(np.int64)),
        }.items():
            labels = {
                "lang": pa.repeat(language, len(items)),
                "kind": pa.repeat(kind, len(items)),
            }
            yield pa.table(labels | {"item": items, "n": counts})


def _summarize_by_language(counts: DataFrame, n_common_words: int) -> DataFrame:
    """Per language, its totals, the median share of each class, and its heaviest words."""
    kind = F.col("kind")
    item = F.col("item")
    n = F.col("n")
    medians = (
        counts.filter(kind == "class")
        .withColumns({"item": item % _N_CLASSES, "share": F.floor(item / _N_CLASSES)})
        .groupBy("lang", "kind", "item")
        .agg(F.percentile("share", 0.5, n).cast("long").alias("n"))
    )
    heaviest = top_k_per_group(
        counts.filter(kind != "class"),
        n_common_words,
        ["lang", "kind"],
        [n.desc(), item],
    )

    def listed(wanted: str):
        return F.sort_array(F.collect_list(F.when(kind == wanted, F.struct(item, n))))

    return (
        medians.unionByName(heaviest.drop("rank"))
        .groupBy("lang")
        .agg(
            F.sum(F.when(kind == "documents", n)).alias("n_documents"),
            F.sum(F.when(kind == "weight", n)).alias("weight"),
            listed("class").alias("classes"),
            listed("word").alias("words"),
        )
    )


def _normalize_counts(counts: np.ndarray) -> np.ndarray:
    return counts / np.maximum(counts.sum(axis=-1, keepdims=True), 1)


def _compute_reference_distances(
    profile: _TextProfile, references: ReferenceDistributions, rules: QualityRules
) -> dict:
    """Both distances to the language whose limits are met best, and whether they are met."""
    n_texts = len(profile.n_words)
    if not references.languages:
        unknown = "nearest_lang", "char_distance", "word_distance"
        return dict.fromkeys(unknown, [None] * n_texts) | {
            "within_limits": np.ones(n_texts, bool)
        }

    listed = np.unique(np.concatenate(references.common_words))
    found = (
        pc.index_in(profile.words.values, pa.array(listed))
        .fill_null(len(listed))
        .to_numpy()
    )
    rows, found = profile.words.rows[found < len(listed)], found[found < len(listed)]

    def word_distance(common: np.ndarray, reference: np.ndarray) -> np.ndarray:
        bins = np.full(len(listed), len(common))
        bins[np.searchsorted(listed, common)] = np.arange(len(common))
        cells = rows * len(reference) + bins[found]
        counts = np.bincount(cells, minlength=n_texts * len(reference)).reshape(
            n_texts, -1
        )
        counts[:, -1] = profile.n_words - counts[:, :-1].sum(axis=1)
        return jensen_shannon_distance(_normalize_counts(counts), reference)

    class_shares = _normalize_counts(profile.classes)
    by_class = np.array(
        [
            jensen_shannon_distance(class_shares, other)
            for other in references.class_shares
        ]
    )
    by_word = np.array(
        list(map(word_distance, references.common_words, references.word_shares))
    )
    noise = 1 / np.sqrt(np.maximum(profile.n_words, 1))
    strain = np.maximum(
        by_class / (rules.char_distance + rules.char_noise * noise),
        by_word / (rules.word_distance + rules.word_noise * noise),
    )
    nearest = strain.argmin(axis=0), np.arange(n_texts)
    return {
        "nearest_lang": pa.array(references.languages, pa.string()).take(nearest[0]),
        "char_distance": by_class[nearest],
        "word_distance": by_word[nearest],
        "within_limits": strain[nearest] <= 1,
    }
