"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import itertools
from collections import Counter
from fractions import Fraction

import pytest

from fieldatlas.llm import queries
from fieldatlas.llm.jaccard_join import drop_near_duplicates, near_duplicates
from tests.comparing import assert_same_rows, collect_dicts, collect_tuples
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    apply_random_edits,
    make_documents_df,
    id_order,
    make_edge_case_documents,
    make_overlapping_documents,
    to_id_text_pairs,
    generate_text,
    split_words,
)


def _brute_force_components(pairs, shingle_size, threshold):
    def get_shingles(text):
        words = [word.lower() for word in split_words(text)]
        starts = range(max(len(words) - shingle_size + 1, 1) if words else 0)
        return {b" ".join(words[start : start + shingle_size]) for start in starts}

    shingle_sets = [get_shingles(text) for _, text in pairs]
    min_similarity = Fraction(str(threshold))
    components = [{index} for index in range(len(pairs))]
    link_counts = Counter()
    for (i, left), (j, right) in itertools.combinations(enumerate(shingle_sets), 2):
        if not left.isdisjoint(right) and len(left & right) >= min_similarity * len(
            left | right
        ):
            link_counts.update([i, j])
            for member in (merged := components[i] | components[j]):
                components[member] = merged
    return [
        {
            "doc_id": doc_id,
            "n_shingles": len(shingle_sets[index]),
            "component_id": min(
                (pairs[member][0] for member in components[index]), key=id_order
            ),
            "n_links": link_counts[index],
        }
        for index, (doc_id, _) in enumerate(pairs)
    ]


def _drop_link_counts(rows):
    return [
        {name: value for name, value in row.items() if name != "n_links"}
        for row in rows
    ]


def _make_large_cluster_with_outliers():
    """Return near-duplicates of one text, a chain of cumulative edits, and outlier pairs.

    The outliers' similarity to the base text is just below the threshold.
    """
    base_text = generate_text("base", 120)
    texts = [apply_random_edits(base_text, seed, 1 + seed % 4) for seed in range(90)]
    texts += itertools.accumulate(
        range(100, 112),
        lambda text, seed: apply_random_edits(text, seed, 2),
        initial=base_text,
    )
    for seed in range(200, 206):
        texts += [outlier := apply_random_edits(base_text, seed, 4), f"{outlier} more"]
    return list(enumerate(reversed(texts)))


CASES = {
    "odd rows": (make_edge_case_documents(), 4, 0.85, 1 << 19),
    "no rows": ([], 4, 0.85, 1 << 19),
    "few words": (make_overlapping_documents(3, 120, 4), 2, 0.75, 3000),
    "large group": (_make_large_cluster_with_outliers(), 4, 0.85, 4000),
}


@pytest.mark.parametrize("count_links", [False, True])
@pytest.mark.parametrize("case", CASES)
def test_components_and_link_counts_match_brute_force(spark, case, count_links):
    pairs, shingle_size, threshold, shingles_per_partition = CASES[case]
    docs_df = make_documents_df(
        spark, pairs, clashing=(*CONFLICTING_COLUMNS, "component_id")
    )
    result_df = near_duplicates(
        docs_df, shingle_size, threshold, count_links, shingles_per_partition
    )
    passthrough_columns = {name: name for name in CONFLICTING_COLUMNS}
    expected = [
        row | passthrough_columns
        for row in _brute_force_components(pairs, shingle_size, threshold)
    ]
    expected = expected if count_links else _drop_link_counts(expected)
    assert_same_rows(collect_dicts(result_df.drop("text", "lang")), expected)


def test_similarity_threshold_is_inclusive(spark):
    def make_numbered_text(prefix, n_words):
        return " ".join(f"{prefix}{i}" for i in range(n_words))

    pairs = enumerate(
        [
            make_numbered_text("a", 23),
            make_numbered_text("a", 20),
            make_numbered_text("b", 23),
            make_numbered_text("b", 19),
        ]
    )
    result_df = near_duplicates(make_documents_df(spark, list(pairs)), 4, 0.85)
    assert collect_tuples(result_df, "doc_id", "component_id") == [
        (0, 0),
        (1, 0),
        (2, 2),
        (3, 3),
    ]


def test_drop_near_duplicates_keeps_one_row_per_component(spark):
    text = generate_text(1, 100)
    pairs = [
        (4, text),
        (3, apply_random_edits(text, 1, 1)),
        (3, apply_random_edits(text, 1, 1)),
        (None, text),
    ]
    docs_df = make_documents_df(
        spark,
        [*pairs, (5, None), (6, ""), (None, "alone")],
        clashing=CONFLICTING_COLUMNS,
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_tuples(deduplicated_df, "doc_id", "text") == [
        (None, "alone"),
        pairs[1],
        (5, None),
        (6, ""),
    ]


def test_near_duplicate_groups_query_matches_brute_force(spark, data_dir, documents):
    expected = _drop_link_counts(
        _brute_force_components(to_id_text_pairs(documents), 4, 0.85)
    )
    assert_same_rows(
        collect_dicts(queries.near_duplicate_groups(spark, data_dir)), expected
    )
