"""Test quality filters and language identification against reference counts and held-out labels."""

import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from fieldatlas.llm import queries
from fieldatlas.llm.language import fit_language_model, identify_language
from fieldatlas.llm.quality import (
    fit_references,
    jensen_shannon_distance,
    score_quality,
)
from tests.comparing import assert_same_rows, collect_dicts, collect_tuples
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    make_documents_df,
    make_edge_case_documents,
    to_id_text_pairs,
    split_words,
)


def _counts(doc_id, text):
    words = split_words(text)
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, gram in enumerate(trigrams)
        if trigram_counts[gram] > 1
        for offset in range(3)
    }
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    return {
        "doc_id": doc_id,
        "n_words": len(words),
        "word_chars": sum(len(word.decode()) for word in words),
        "n_symbols": sum(char in "#*$%&|<>" for char in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(words) < 50 or 2 * len(repeated_positions) > len(words),
    }


def _assert_counts(rows, pairs):
    actual_counts = [{name: row[name] for name in _counts(0, "")} for row in rows]
    assert_same_rows(actual_counts, [_counts(*pair) for pair in pairs])


_MULTILINE_DOCUMENTS = [
    (20, "a\n \na\na \n \n\na\r\na\r"),
    (21, "a"),
    (22, "<b>#1</b> & 5%"),
]


@pytest.mark.parametrize(
    "pairs",
    [make_edge_case_documents() + _MULTILINE_DOCUMENTS, [(1, None)], []],
    ids=len,
)
def test_only_base_rules_apply_without_references(spark, pairs):
    docs_df = make_documents_df(
        spark, pairs, lang=None, clashing=(*CONFLICTING_COLUMNS, "kept", "item")
    )
    rows = collect_dicts(score_quality(docs_df))
    _assert_counts(rows, pairs)
    for row in rows:
        assert (row["kept"], row["char_distance"]) == (not row["base_failed"], None)
        assert all(row[name] == name for name in CONFLICTING_COLUMNS)


def test_document_quality_agrees_with_labels(spark, data_dir, documents):
    rows = collect_dicts(queries.document_quality(spark, data_dir))
    _assert_counts(rows, to_id_text_pairs(documents))
    assert not any(row["kept"] and row["base_failed"] for row in rows)

    kept_by_id = {row["doc_id"]: row["kept"] for row in rows if not row["base_failed"]}
    labels = pq.read_table(f"{data_dir}/labels.parquet").to_pylist()
    for quality, min_agreement in [(1, 0.99), (0, 0.9)]:
        doc_ids = {
            row["doc_id"] for row in labels if row["quality"] == quality
        } & kept_by_id.keys()
        assert (
            np.mean([kept_by_id[doc_id] == quality for doc_id in doc_ids])
            >= min_agreement
        )


def test_rejects_corrupted_text_regardless_of_language_label(
    spark, data_dir, documents
):
    docs_df = queries.DOCUMENTS.read(spark, data_dir)
    references = fit_references(docs_df)
    high_quality_df = score_quality(docs_df, references).filter(
        "kept AND lang = 'de' AND n_words > 300"
    )
    clean_text = high_quality_df.orderBy("doc_id").first().text
    # Synthetic, deliberately corrupted variants of a clean text.
    corrupted_texts = [
        clean_text.upper(),
        clean_text.replace(" ", " | "),
        " ".join(word for word in clean_text.split() if len(word) > 5),
        " ".join(map(str, range(10_000, 10_300))),
    ]
    scored_df = score_quality(
        make_documents_df(
            spark, list(enumerate([clean_text, *corrupted_texts])), lang="fr"
        ),
        references,
    )
    assert collect_tuples(scored_df.filter("kept"), "doc_id", "nearest_lang") == [
        (0, "de")
    ]


def test_jensen_shannon_distance():
    distances = jensen_shannon_distance(
        np.array([[1.0, 0], [0, 1], [0.5, 0.5]]), np.array([1.0, 0])
    )
    assert distances == pytest.approx([0, 1, 0.557923])


def test_identifies_language_of_held_out_documents(spark, data_dir, documents):
    predictions = {
        row["doc_id"]: row
        for row in collect_dicts(queries.document_languages(spark, data_dir))
    }
    held_out = [
        row for row in documents if zlib.crc32(str(row["doc_id"]).encode()) % 4 == 2
    ]
    assert len(predictions) == len(documents)
    assert {doc_id for doc_id in predictions if predictions[doc_id]["held_out"]} == {
        row["doc_id"] for row in held_out
    }
    assert (
        np.mean(
            [predictions[row["doc_id"]]["lang_pred"] == row["lang"] for row in held_out]
        )
        >= 0.98
    )
    assert all(0 <= row["score"] <= 1 for row in predictions.values())


def test_held_out_labels_do_not_leak_into_training(spark, data_dir, tmp_path):
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    docs_df = queries.DOCUMENTS.read(spark, data_dir)
    relabelled_df = docs_df.withColumn(
        "lang", F.when(is_held_out, "xx").otherwise(F.col("lang"))
    )
    relabelled_df.write.parquet(queries.DOCUMENTS.path(str(tmp_path)))
    assert (
        queries.document_languages(spark, str(tmp_path))
        .filter("lang_pred = 'xx'")
        .isEmpty()
    )


def test_identify_language_handles_edge_cases(spark):
    greek_df = make_documents_df(spark, [(None, "η οδος και το σπιτι")] * 2, lang="el")
    train_df = greek_df.union(
        make_documents_df(spark, make_edge_case_documents())
    ).union(make_documents_df(spark, [(1, "x")], lang=None))
    model = fit_language_model(train_df)
    assert model.languages == ["el", "en"]

    pairs = [*make_edge_case_documents(), (30, "ΚΑΙ ΤΟ ΣΠΙΤΙ"), (31, "12 ½ … 😀")]
    rows = collect_dicts(
        identify_language(
            make_documents_df(spark, pairs, clashing=(*CONFLICTING_COLUMNS, "score")),
            model,
        )
    )
    expected = {None: "und", "": "und", " \t\n\x0b\x0c\r ": "und", pairs[-1][1]: "und"}
    expected[pairs[-2][1]] = "el"
    assert Counter((row["doc_id"], row["text"]) for row in rows) == Counter(pairs)
    for row in rows:
        assert row["lang_pred"] == expected.get(row["text"], "en")
        assert (row["score"] == 0) == (row["lang_pred"] == "und")


def test_language_is_undetermined_without_training_data(spark):
    model = fit_language_model(make_documents_df(spark, []))
    assert collect_dicts(identify_language(make_documents_df(spark, []), model)) == []
    predictions_df = identify_language(
        make_documents_df(spark, [(1, "some words")]), model
    )
    assert collect_tuples(predictions_df, "lang_pred", "score") == [("und", 0)]
