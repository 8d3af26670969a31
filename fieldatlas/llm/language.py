"""Language identification using a string kernel.

The blended-spectrum presence kernel of two texts is the number of character n-grams they share, of
every length up to a maximum, divided by the geometric mean of their distinct n-gram counts. The
n-grams are hashed into a fixed number of slots. One-versus-rest kernel ridge regression is solved
in the span of a few landmark texts (the Nystrom method), so training only sums small matrices
across partitions and the model size is independent of the corpus size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldatlas.llm.tasks import (
    Batches,
    with_text_features,
    iter_chunks,
    map_chunks,
    map_partitions,
)
from fieldatlas.llm.texts import character_table, to_code_points, to_utf8_bytes
from fieldatlas.operators.joins import lookup
from fieldatlas.operators.ranking import top_k_per_group
from fieldatlas.storage import Workspace

UNDETERMINED = "und"

_SLOT_BITS = 16
_N_SLOTS = 1 << _SLOT_BITS

# Number of texts per matrix multiplication. Kept small because presence vectors are dense.
_MATMUL_BATCH_SIZE = 8

# 2 ** 32 divided by the golden ratio, for multiplicative hashing.
_HASH_FACTOR = np.uint32(0x9E3779B1)

_SPACE_CODE_POINT = ord(" ")


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language classifier.

    `weights` is the product of the landmarks' presence vectors and their coefficients. Multiplying
    a text's presence vector by it is equivalent to multiplying the text's kernel row by the
    coefficients, but much cheaper.
    """

    languages: list[str]
    max_gram: int
    weights: np.ndarray


def fit_language_model(
    labelled_df: DataFrame,
    texts_per_language: int = 1000,
    n_landmarks: int = 384,
    max_gram: int = 4,
    ridge: float = 1e-5,
) -> LanguageModel:
    """Fit a model on the full `text` and `lang` of up to `texts_per_language` rows per language.

    Rows are sampled by text hash, so the sample is independent of ids, partitioning and duplicates.
    Rows with a null `lang` or no letters in their text are ignored. Languages are weighted equally
    regardless of frequency. Landmarks are selected round-robin across languages, so `n_landmarks`
    also limits the number of languages. If no rows are usable, the model has no languages.
    """
    valid_df = labelled_df.filter(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    ).select(F.col("lang").cast("string"), F.xxhash64("text").alias("draw"), "text")
    with Workspace(labelled_df.sparkSession, "language") as workspace:
        sample_keys_df = workspace.store(
            _sample_per_language(valid_df, texts_per_language), "drawn"
        )
        lang_counts = dict(
            sample_keys_df.groupBy("lang").count().orderBy("lang").take(n_landmarks + 1)
        )
        if len(lang_counts) > n_landmarks:
            raise ValueError(
                f"There are more languages than the {n_landmarks} landmarks"
            )
        if not lang_counts:
            return LanguageModel([], max_gram, np.zeros((_N_SLOTS, 0), np.float32))

        # The broadcast side has at most `texts_per_language` * `n_landmarks` rows.
        texts_df = valid_df.join(
            F.broadcast(sample_keys_df), ["lang", "draw"]
        ).dropDuplicates(["lang", "rank"])
        sample_df = workspace.store(
            _pack_presence_vectors(texts_df, max_gram), "sample"
        )
        landmark_table = sample_df.orderBy("rank", "lang").limit(n_landmarks).toArrow()
        landmarks = _to_bit_matrix(landmark_table["bits"].combine_chunks())
        normal_equations = _compute_normal_equations(sample_df, landmarks, lang_counts)

    gram, targets = np.split(normal_equations, [len(landmarks)], axis=1)
    coefficients = np.linalg.lstsq(
        gram + ridge * presence_kernel(landmarks, landmarks), targets
    )[0]
    weights = np.zeros((_N_SLOTS, len(lang_counts)))
    for bits, row in zip(landmarks, coefficients, strict=True):
        slots = np.flatnonzero(np.unpackbits(bits.view(np.uint8)))
        weights[slots] += row / np.sqrt(len(slots))
    return LanguageModel(list(lang_counts), max_gram, weights.astype(np.float32))


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred` and its `score`, the highest regression output clipped to [0, 1].

    Predictions use only `text`, without truncation. The result is `und` with score 0 if the text is
    null or has no letters, or if the model has no languages. Ties go to the language that sorts
    first. Returns one row per input row and overwrites existing columns with the same names. Does
    not shuffle.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def predict(texts: pa.Array) -> dict:
        return _predict(texts, broadcast_model.value)

    return with_text_features(docs, predict, "lang_pred string, score double")


def presence_kernel(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute the normalized presence kernel between two sets of bit-packed presence vectors."""
    intersection_sizes = np.array(
        [np.bitwise_count(right & bits).sum(axis=1) for bits in left]
    )
    set_sizes = [
        np.maximum(np.bitwise_count(vectors).sum(axis=1), 1)
        for vectors in (left, right)
    ]
    return intersection_sizes / np.sqrt(np.outer(*set_sizes))


def _sample_per_language(df: DataFrame, n_texts: int) -> DataFrame:
    """Return the `n_texts` smallest text hashes (`draw`) per language, with their `rank`.

    Hashes are uniformly distributed, so a threshold prefilter keeps a small multiple of `n_texts`.
    Only those candidates have to be ranked in a single task.
    """
    hashes_df = df.select("lang", "draw").distinct()
    with_counts_df = lookup(hashes_df, hashes_df.groupBy("lang").count(), ["lang"])
    expected_rank = (F.col("draw") / 2.0**64 + 0.5) * F.col("count")
    candidates_df = with_counts_df.filter(expected_rank <= 2 * n_texts + 100).drop(
        "count"
    )
    return top_k_per_group(candidates_df, n_texts, ["lang"], ["draw"])


def _normalize_char(character: str) -> int:
    """Return the lowercase code point of a letter, or that of a space for any other character."""
    return ord(character.lower()[0]) if character.isalpha() else _SPACE_CODE_POINT


def _iter_presence_vectors(
    texts: pa.Array, max_gram: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield small batches of n-gram presence vectors, with a mask of the texts containing a letter."""
    for batch_start in range(0, len(texts), _MATMUL_BATCH_SIZE):
        code_points = to_code_points(texts.slice(batch_start, _MATMUL_BATCH_SIZE))
        normalized = character_table(_normalize_char, np.uint32).take(
            code_points.values
        )
        presence = np.zeros((len(code_points.lengths), _N_SLOTS), bool)
        has_letter = np.zeros(len(presence), bool)
        for row, text in enumerate(np.split(normalized, code_points.offsets[1:-1])):
            has_letter[row] = (text != _SPACE_CODE_POINT).any()
            padded = np.full(len(text) + 2, _SPACE_CODE_POINT, np.uint32)
            padded[1:-1] = text
            hashes = np.ones(len(padded) + 1, np.uint32)
            for n in range(max_gram):
                hashes = (hashes[:-1] ^ padded[n:]) * _HASH_FACTOR
                presence[row][(hashes >> 32 - _SLOT_BITS).astype(np.intp)] = True
        yield presence, has_letter


def _pack_presence_vectors(sample_df: DataFrame, max_gram: int) -> DataFrame:
    def pack_chunk(chunk: pa.RecordBatch) -> dict:
        packed_batches = [
            np.packbits(presence, axis=1)
            for presence, _ in _iter_presence_vectors(chunk["text"], max_gram)
        ]
        bits = [row.tobytes() for batch in packed_batches for row in batch]
        return {"lang": chunk["lang"], "rank": chunk["rank"], "bits": bits}

    return map_chunks(sample_df, pack_chunk, "lang string, rank int, bits binary")


def _to_bit_matrix(bits: pa.Array) -> np.ndarray:
    return to_utf8_bytes(bits).values.copy().view(np.uint64).reshape(len(bits), -1)


def _compute_normal_equations(
    sample_df: DataFrame, landmarks: np.ndarray, lang_counts: dict[str, int]
) -> np.ndarray:
    """Return the weighted block matrix [K'K | K'Y] for kernel rows K and one-hot targets Y."""
    broadcast_landmarks = sample_df.sparkSession.sparkContext.broadcast(landmarks)
    shape = len(landmarks), len(landmarks) + len(lang_counts)
    lang_to_index = {language: index for index, language in enumerate(lang_counts)}
    class_weights = 1 / (len(lang_counts) * np.array(list(lang_counts.values())))

    def sum_partition(batches: Batches):
        total = None
        for chunk in iter_chunks(batches, column="bits"):
            labels = [lang_to_index[language] for language in chunk["lang"].to_pylist()]
            kernel_rows = presence_kernel(
                _to_bit_matrix(chunk["bits"]), broadcast_landmarks.value
            )
            chunk_sum = (kernel_rows.T * class_weights[labels]) @ np.hstack(
                [kernel_rows, np.eye(len(lang_counts))[labels]]
            )
            total = chunk_sum if total is None else total + chunk_sum
        if total is not None:
            yield {"cell": np.arange(total.size), "value": total.ravel()}

    partial_sums_df = map_partitions(
        sample_df, sum_partition, "cell long, value double"
    )
    totals = (
        partial_sums_df.groupBy("cell")
        .agg(F.sum("value").alias("value"))
        .toArrow()
        .sort_by("cell")
    )
    return totals["value"].to_numpy().reshape(shape)


def _predict(texts: pa.Array, model: LanguageModel) -> dict:
    if not model.languages:
        return {"lang_pred": [UNDETERMINED] * len(texts), "score": np.zeros(len(texts))}
    scores, is_valid = [], []
    for presence, has_letter in _iter_presence_vectors(texts, model.max_gram):
        norms = np.sqrt([[np.count_nonzero(row)] for row in presence])
        scores.append(presence.astype(np.float32) @ model.weights / norms)
        is_valid.append(has_letter)
    scores = np.concatenate(scores)
    is_valid = np.concatenate(is_valid)
    predicted_indices = np.where(is_valid, scores.argmax(axis=1), len(model.languages))
    return {
        "lang_pred": pa.array([*model.languages, UNDETERMINED]).take(predicted_indices),
        "score": np.where(is_valid, scores.max(axis=1).clip(0, 1).round(4), 0),
    }
