"""Test BM25 search against brute-force scoring of every document."""

import math
import re
from collections import Counter

import numpy as np
import pytest

from fieldatlas.llm import queries
from fieldatlas.llm.arrays import RaggedArray
from fieldatlas.llm.search import _split_into_stages, search
from fieldatlas.llm.wand import BLOCK_SIZE, ShardIndex
from tests.comparing import assert_same_rows, collect_dicts
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    make_documents_df,
    id_order,
    make_edge_case_documents,
    to_id_text_pairs,
    generate_text,
)


def _brute_force_search(pairs, query_pairs, k):
    def count_terms(text):
        lowercased = "".join(char.lower()[0] for char in text or "")
        return Counter(re.findall(r"[^\W_]+", lowercased))

    doc_stats = [
        (doc_id, term_freqs := count_terms(text), term_freqs.total())
        for doc_id, text in pairs
    ]
    doc_freqs = Counter(term for _, term_freqs, _ in doc_stats for term in term_freqs)
    mean_length = sum(length for _, _, length in doc_stats) / max(len(doc_stats), 1)

    def score_term(term, tf, length):
        idf = math.log(
            1 + (len(doc_stats) - doc_freqs[term] + 0.5) / (doc_freqs[term] + 0.5)
        )
        return idf * tf * 2.2 / (tf + 1.2 * (0.25 + 0.75 * length / mean_length))

    for query_id, text in query_pairs:
        query_terms = count_terms(text).keys()
        hits = [
            (
                round(
                    math.fsum(
                        score_term(term, term_freqs[term], length)
                        for term in matched_terms
                    ),
                    6,
                ),
                doc_id,
            )
            for doc_id, term_freqs, length in doc_stats
            if (matched_terms := query_terms & term_freqs.keys())
        ]
        hits.sort(key=lambda hit: (-hit[0], id_order(hit[1])))
        for rank, (score, doc_id) in enumerate(hits[:k], 1):
            yield {"query_id": query_id, "rank": rank, "doc_id": doc_id, "score": score}


_TIED_SCORE_DOCUMENTS = [
    (doc_id, generate_text(doc_id % 40, 5 + doc_id % 40, 30)) for doc_id in range(600)
]

CASES = {
    "odd rows": (make_edge_case_documents(), make_edge_case_documents()),
    "no documents": ([], [(1, "anything")]),
    "no terms": ([(1, None), (2, "?!")], [(1, "anything")]),
    "no queries": (_TIED_SCORE_DOCUMENTS[:5], []),
    "ties across shards": (
        _TIED_SCORE_DOCUMENTS,
        [*_TIED_SCORE_DOCUMENTS[:30], (999, "W1 unknown")],
    ),
}


@pytest.mark.parametrize("case", CASES)
def test_search_returns_exact_top_k(spark, case):
    pairs, query_pairs = CASES[case]
    docs_df = make_documents_df(
        spark, pairs, clashing=(*CONFLICTING_COLUMNS, "score", "doc_rank")
    )
    queries_df = make_documents_df(
        spark, query_pairs, clashing=["query"]
    ).withColumnRenamed("doc_id", "query_id")
    result_df = search(docs_df, queries_df, k=4, shard_bytes=150_000)
    assert_same_rows(
        collect_dicts(result_df), list(_brute_force_search(pairs, query_pairs, 4))
    )


def test_search_returns_exact_top_k_with_many_small_shards(spark):
    pairs = [
        *_TIED_SCORE_DOCUMENTS,
        (None, _TIED_SCORE_DOCUMENTS[7][1]),
        *((-n, generate_text(-n, 20, 30)) for n in range(1, 200)),
    ]
    query_pairs = pairs[::37]
    queries_df = make_documents_df(spark, query_pairs).withColumnRenamed(
        "doc_id", "query_id"
    )
    result_df = search(
        make_documents_df(spark, pairs), queries_df, k=4, shard_bytes=12_000
    )
    assert_same_rows(
        collect_dicts(result_df), list(_brute_force_search(pairs, query_pairs, 4))
    )


@pytest.mark.parametrize(("n_shards", "n_waves"), [(0, 2), (64, 2), (65, 3), (4000, 4)])
def test_stages_start_small_and_cover_each_document_once(spark, n_shards, n_waves):
    stages = list(
        _split_into_stages(spark.range(-2000, 2000).toDF("doc_rank"), n_shards)
    )
    doc_ranks = [row.doc_rank for stage_df, _ in stages for row in stage_df.collect()]
    fractions = [fraction for _, fraction in stages]
    assert sorted(doc_ranks) == list(range(-2000, 2000))
    assert (len(fractions), sum(fractions)) == (n_waves, 1)
    assert fractions[0] * n_shards <= 8


def test_most_similar_documents_query_matches_brute_force(spark, data_dir, documents):
    pairs = to_id_text_pairs(documents)
    expected = _brute_force_search(
        pairs, [pair for pair in pairs if pair[0] % 50 == 0], 10
    )
    assert_same_rows(
        collect_dicts(queries.most_similar_documents(spark, data_dir)), list(expected)
    )


def test_prunes_blocks_below_top_k_threshold():
    n_docs = 50 * BLOCK_SIZE
    single_term_docs = RaggedArray(np.full(n_docs, 7), np.arange(n_docs + 1))
    shard = ShardIndex(np.arange(n_docs), single_term_docs, np.linspace(2, 1, n_docs))
    hits = shard.search(
        RaggedArray(np.array([7]), np.array([0, 1])), np.ones(1), np.zeros(1), 3
    )
    assert list(hits.ranks) == [0, 1, 2]
    assert hits.n_scored == BLOCK_SIZE
