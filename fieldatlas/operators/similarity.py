"""Find near-duplicate explores with an exact set similarity join that avoids comparing all pairs.

Identical sets of field names are deduplicated first. Candidates are then generated using the
prefix filter of Bayardo et al., "Scaling Up All Pairs Similarity Search" (2007), with the
positional bound of Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection" (2008).
Two similar sets must share one of their few rarest names, so names common to most explores
generate no candidates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldatlas.layout import EXPLORE_KEY
from fieldatlas.operators.joins import lookup, salted_join
from fieldatlas.operators.ranking import add_rank_and_group_size
from fieldatlas.storage import materialize

# Prevents floating-point rounding from rejecting a candidate that lies exactly on a bound.
_FLOAT_TOLERANCE_FACTOR = 1 - 1e-9

# Kept small because each row fans out by the number of field names or explores for its set.
_ROWS_PER_SALT = 64


def find_near_duplicate_explores(
    inventory: DataFrame, threshold: float = 0.8
) -> DataFrame:
    """Find all explore pairs whose field name sets have a Jaccard similarity of at least `threshold`."""
    explore_fields = inventory.select(*EXPLORE_KEY, "field_name").distinct()
    explores = materialize(
        explore_fields.groupBy(*EXPLORE_KEY).agg(
            _set_digest().alias("set_id"), F.count("*").alias("size")
        ),
        "sets",
    )
    distinct_sets = explores.groupBy("set_id", "size").agg(
        F.min(F.struct(*EXPLORE_KEY)).alias("example")
    )
    set_members = lookup(
        explore_fields, distinct_sets.select("set_id", "size", "example.*"), EXPLORE_KEY
    ).drop(*EXPLORE_KEY)
    shared_names = _rank_shared_names(materialize(set_members, "set-members"))

    overlaps = _count_overlaps(
        materialize(_generate_candidate_pairs(shared_names, threshold), "candidates"),
        shared_names,
    )
    similar_pairs = overlaps.filter(F.col("similarity") >= threshold)
    identical_pairs = (
        explores.groupBy("set_id", "size")
        .count()
        .filter(F.col("count") > 1)
        .select("set_id", "set_id", "size", F.lit(1.0))
    )
    return _expand_to_explores(
        materialize(similar_pairs.union(identical_pairs), "similar-sets"), explores
    )


def _set_digest() -> Column:
    """Compute an order-independent 128-bit hash of a group's distinct names without collecting them."""
    hashes = [
        F.hex(F.bit_xor(F.xxhash64(F.lit(seed), "field_name"))) for seed in (0, 1)
    ]
    return F.concat_ws("-", *hashes)


def _rank_shared_names(set_members: DataFrame) -> DataFrame:
    """Return the names that occur in multiple sets, ranked within each set by descending frequency.

    A name's `rank` is therefore an upper bound on the overlap of two sets when it is their rarest
    shared name.
    """
    name_counts = set_members.groupBy("field_name").count().filter(F.col("count") > 1)
    shared_names = lookup(set_members, name_counts, ["field_name"])
    ranked = add_rank_and_group_size(
        shared_names, [F.desc("count"), "field_name"], within=["set_id"]
    )
    return ranked.select("field_name", "set_id", "size", "rank")


def _generate_candidate_pairs(shared_names: DataFrame, threshold: float) -> DataFrame:
    """Return the set pairs that pass the prefix and positional filters, with the smaller as `set_a`."""
    min_overlap_ratio = _FLOAT_TOLERANCE_FACTOR * threshold / (1 + threshold)
    index_prefixes = shared_names.filter(
        F.col("rank") >= 2 * min_overlap_ratio * F.col("size")
    )
    probe_prefixes = shared_names.filter(
        F.col("rank") >= _FLOAT_TOLERANCE_FACTOR * threshold * F.col("size")
    )
    prefix_matches = salted_join(
        probe_prefixes.toDF("field_name", "set_b", "size_b", "rank_b"),
        index_prefixes.toDF("field_name", "set_a", "size_a", "rank_a"),
        "field_name",
    )
    size_a, size_b = F.col("size_a"), F.col("size_b")
    is_ordered = (size_a < size_b) | (
        (size_a == size_b) & (F.col("set_a") < F.col("set_b"))
    )
    passes_positional_filter = F.least("rank_a", "rank_b") >= min_overlap_ratio * (
        size_a + size_b
    )
    return (
        prefix_matches.filter(is_ordered & passes_positional_filter)
        .select("set_a", "set_b", (size_a + size_b).alias("both_sizes"))
        .distinct()
    )


def _count_overlaps(candidates: DataFrame, shared_names: DataFrame) -> DataFrame:
    def select_names(set_column: str) -> DataFrame:
        return shared_names.select(F.col("set_id").alias(set_column), "field_name")

    n_shared = F.count("*")
    return (
        salted_join(
            candidates, select_names("set_a"), "set_a", rows_per_salt=_ROWS_PER_SALT
        )
        .join(select_names("set_b"), ["set_b", "field_name"], "left_semi")
        .groupBy("set_a", "set_b", "both_sizes")
        .agg(
            n_shared.alias("n_shared"),
            (n_shared / (F.col("both_sizes") - n_shared)).alias("similarity"),
        )
        .drop("both_sizes")
    )


def _expand_to_explores(set_pairs: DataFrame, explores: DataFrame) -> DataFrame:
    """Expand set pairs into explore pairs. No further similarity filtering is needed."""

    def select_explores(side: str) -> DataFrame:
        return explores.select(
            F.col("set_id").alias(f"set_{side}"), F.struct(*EXPLORE_KEY).alias(side)
        )

    partial_pairs = salted_join(
        select_explores("a"), set_pairs, "set_a", rows_per_salt=_ROWS_PER_SALT
    )
    partial_pairs = materialize(partial_pairs, "half-pairs")
    explore_pairs = salted_join(
        partial_pairs, select_explores("b"), "set_b", rows_per_salt=_ROWS_PER_SALT
    )
    first = F.least("a", "b")
    second = F.greatest("a", "b")
    return explore_pairs.filter(
        (F.col("set_a") != F.col("set_b")) | (F.col("a") < F.col("b"))
    ).select(
        first["model_name"].alias("model_a"),
        first["explore_name"].alias("explore_a"),
        second["model_name"].alias("model_b"),
        second["explore_name"].alias("explore_b"),
        "n_shared",
        "similarity",
    )
