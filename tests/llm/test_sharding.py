"""Test shard balance, slot assignment and determinism."""

import itertools
import zlib
from collections import Counter, defaultdict

import pytest

from fieldatlas.llm import queries
from fieldatlas.llm.sharding import assign_shards, write_shards
from tests.comparing import get_final_plan, collect_dicts, collect_tuples
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    make_documents_df,
    make_edge_case_documents,
    to_id_text_pairs,
    generate_text,
)

_DOCUMENTS_WITH_DUPLICATES = [
    (n, generate_text(n if n % 3 else "copy", 20)) for n in range(3000)
]


def _assert_balanced(rows, pairs, n_shards, tolerance=0.002):
    expected_sizes = Counter(
        (doc_id, len((text or "").encode()) + 1) for doc_id, text in pairs
    )
    assert Counter((row["doc_id"], row["size"]) for row in rows) == expected_sizes
    shards = [
        [row for row in rows if row["shard"] == shard_id]
        for shard_id in range(n_shards)
    ]
    assert sum(map(len, shards)) == len(rows)
    for shard in shards:
        assert sorted(row["slot"] for row in shard) == list(range(len(shard)))

    target_bytes = sum(row["size"] for row in rows) / n_shards
    max_group_bytes = max(
        (size * n for (_, size), n in expected_sizes.items()), default=0
    )
    cumulative_bytes = itertools.accumulate(
        sum(row["size"] for row in shard) for shard in shards
    )
    for i, n_bytes in enumerate(cumulative_bytes, 1):
        assert abs(n_bytes - i * target_bytes) <= max(
            tolerance * target_bytes, max_group_bytes / 2
        )


@pytest.mark.parametrize(
    "pairs",
    [make_edge_case_documents(), [], [(1, "x")], _DOCUMENTS_WITH_DUPLICATES],
    ids=len,
)
def test_shards_are_balanced_with_contiguous_slots(spark, pairs):
    docs_df = make_documents_df(spark, pairs, clashing=(*CONFLICTING_COLUMNS, "shard"))
    rows = collect_dicts(assign_shards(docs_df, 7, part_bytes=9000))
    _assert_balanced(rows, pairs, 7)
    assert all(row[name] == name for row in rows for name in CONFLICTING_COLUMNS)


def test_duplicate_texts_are_colocated_when_tolerance_allows(spark):
    pairs = [(n, generate_text(n // 3, 20)) for n in range(3000)]
    shards_by_text = defaultdict(set)
    for text, shard in collect_tuples(
        assign_shards(make_documents_df(spark, pairs), 8, 0.01), "text", "shard"
    ):
        shards_by_text[text].add(shard)
    assert max(map(len, shards_by_text.values())) == 1


def test_written_shards_are_independent_of_input_partitioning(spark, tmp_path):
    docs_df = make_documents_df(spark, _DOCUMENTS_WITH_DUPLICATES)
    output_dir = str(tmp_path / "shards")
    write_shards(docs_df.repartition(5, "text"), output_dir, 4)
    columns = "doc_id", "text", "shard", "slot"
    written_rows = collect_tuples(spark.read.parquet(output_dir), *columns)
    assert written_rows == collect_tuples(assign_shards(docs_df, 4), *columns)


def test_document_shards_query_shuffles_once(spark, data_dir, documents):
    sharded_df = queries.document_shards(spark, data_dir)
    rows = collect_dicts(sharded_df)
    _assert_balanced(rows, to_id_text_pairs(documents), 16)
    checksums = {row["doc_id"]: zlib.crc32(row["text"].encode()) for row in documents}
    assert {row["doc_id"]: row["text_crc32"] for row in rows} == checksums
    assert get_final_plan(sharded_df).count("Exchange") == 1
