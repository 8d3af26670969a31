"""Reconcile a stored inventory with the server's current responses.

*Expected* rows come from the server and *actual* rows from the stored inventory. Most comparisons
union the two sides and aggregate, so duplicate keys collapse early and cause no join fan-out.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldatlas.functions.aggregates import hash_columns, coalesce_to_zero, total
from fieldatlas.layout import FIELD_ARRAYS, FIELD_KEY, GRAIN, EXPLORE_KEY
from fieldatlas.operators.joins import (
    lookup,
    get_max_salt_buckets,
    repartition_for_fanout,
    union_with_side_flags,
)
from fieldatlas.operators.listing import get_listed_pairs
from fieldatlas.operators.profiling import compute_array_sizes
from fieldatlas.operators.records import (
    use_requested_explore_name,
    build_field_records,
    is_record,
)
from fieldatlas.operators.validation import is_valid

# The columns that must match for a stored field to pass verification.
CRITICAL_COLUMNS = (
    "category",
    "field_type",
    "view_name",
    "original_view",
    "hidden",
    "primary_key",
    "dimension_group",
    "times_used",
)

_EXPECTED, _ACTUAL = 1, 2
_VERSIONS_PER_SALT = 64


def verify_presence(
    expected: DataFrame, actual: DataFrame, key: Sequence[str] = GRAIN
) -> DataFrame:
    """Return the keys found only in `expected` (`missing`) or only in `actual` (`extra`)."""
    issue = F.when(F.col("n_actual") == 0, "missing").when(
        F.col("n_expected") == 0, "extra"
    )
    flagged_keys = _count_occurrences(expected, actual, key).select(
        *key, issue.alias("issue")
    )
    return flagged_keys.filter(F.col("issue").isNotNull())


def verify_values(
    expected: DataFrame,
    actual: DataFrame,
    columns: Sequence[str] = CRITICAL_COLUMNS,
    key: Sequence[str] = GRAIN,
) -> DataFrame:
    """Return the distinct value mismatches between rows with the same key. Null differs from "".

    Only keys with multiple row versions are compared, and only their distinct values are joined,
    so nearly every joined pair is a mismatch. Keys with many versions are salted to avoid skew.
    """
    combined = union_with_side_flags(
        expected=expected.select(*key, *columns), actual=actual.select(*key, *columns)
    )
    # Spark infers this filter for only some consumers of `versions`, and would then compute
    # `versions` twice, so apply it explicitly.
    for name in key:
        combined = combined.filter(F.isnotnull(name))
    side_bit = F.when(F.col("expected"), _EXPECTED).otherwise(_ACTUAL)
    versions = combined.groupBy(*key, *columns).agg(F.bit_or(side_bit).alias("sides"))
    n_salts = F.least(
        F.ceil(F.count("*") / _VERSIONS_PER_SALT), F.lit(get_max_salt_buckets(expected))
    )
    has_mismatch = (F.count("*") > 1) & (F.bit_or("sides") == _EXPECTED + _ACTUAL)
    salt_counts = versions.groupBy(*key).agg(
        F.when(has_mismatch, n_salts).alias("n_salts")
    )
    values_by_column = F.map_from_arrays(
        F.lit(list(columns)),
        F.array(*(F.col(column).cast("string") for column in columns)),
    )
    distinct_values = (
        lookup(versions, salt_counts.filter(F.isnotnull("n_salts")), key)
        .select(
            *key,
            "n_salts",
            "sides",
            F.explode(values_by_column).alias("column_name", "value"),
        )
        .groupBy(*key, "column_name", "n_salts", "value")
        .agg(F.bit_or("sides").alias("sides"))
    )
    join_key = [*key, "column_name", "salt"]

    def build_join_side(name: str, bit: int, salt: Column) -> DataFrame:
        side_values = distinct_values.filter(
            F.col("sides").bitwiseAND(bit) > 0
        ).withColumn("salt", salt)
        return repartition_for_fanout(
            side_values.select(*join_key, F.col("value").alias(name)), *join_key
        )

    salted = build_join_side(
        "expected", _EXPECTED, F.pmod(F.xxhash64("value"), F.col("n_salts"))
    )
    replicated = build_join_side(
        "actual", _ACTUAL, F.explode(F.sequence(F.lit(0), F.col("n_salts") - 1))
    )
    values_differ = ~F.col("expected").eqNullSafe(F.col("actual"))
    return (
        salted.join(replicated.hint("merge"), join_key)
        .filter(values_differ)
        .drop("salt")
    )


def diff_fields(expected: DataFrame, actual: DataFrame) -> DataFrame:
    """Return the missing, extra, duplicate and mismatched fields of a single explore."""
    n_expected = F.col("n_expected")
    n_actual = F.col("n_actual")
    issues = F.array(
        F.when(n_actual == 0, "missing"),
        F.when(n_expected == 0, "extra"),
        F.when(n_actual > 1, "duplicate"),
    )
    key_issues = _count_occurrences(expected, actual, ["field_name"]).select(
        "field_name", F.explode(F.array_compact(issues)).alias("issue")
    )
    mismatches = verify_values(expected, actual, key=["field_name"])
    value_issues = mismatches.withColumn("issue", F.lit("value"))
    return key_issues.unionByName(value_issues, allowMissingColumns=True)


def verify_counts(responses: DataFrame, actual: DataFrame) -> DataFrame:
    """Compare each explore's row count with the total size of its response's four field arrays."""
    n_elements = sum(F.col(f"n_{name}") for name in FIELD_ARRAYS)
    expected_counts = compute_array_sizes(responses).select(
        *EXPLORE_KEY, n_elements.alias("expected")
    )
    return (
        expected_counts.join(
            actual.groupBy(*EXPLORE_KEY).count(), list(EXPLORE_KEY), "full"
        )
        .select(*EXPLORE_KEY, "expected", coalesce_to_zero("count").alias("actual"))
        .withColumn("ok", F.col("expected").eqNullSafe(F.col("actual")))
    )


def verify_coverage(listing: DataFrame, actual: DataFrame) -> DataFrame:
    """Return listed explores with no stored rows; `model_missing` is true if the model has none."""
    stored_pairs = actual.select(*EXPLORE_KEY).distinct()
    stored_models = stored_pairs.groupBy("model_name").count()
    missing_pairs = get_listed_pairs(listing).join(
        stored_pairs, list(EXPLORE_KEY), "left_anti"
    )
    return lookup(missing_pairs, stored_models, ["model_name"], "left").select(
        *EXPLORE_KEY, "n_listed", F.isnull("count").alias("model_missing")
    )


def compute_field_digests(df: DataFrame, key: Sequence[str] = FIELD_KEY) -> DataFrame:
    """Return `n_rows` and a `digest` of the critical columns for each key.

    The digest is null if the key's rows have conflicting values.
    """
    min_digest = F.min("digest")
    max_digest = F.max("digest")
    return (
        df.withColumn("digest", hash_columns(df, CRITICAL_COLUMNS))
        .groupBy(*key)
        .agg(
            F.count("*").alias("n_rows"),
            F.when(min_digest == max_digest, min_digest).alias("digest"),
        )
    )


def build_critical_records(documents: DataFrame) -> DataFrame:
    """Build field records with the critical columns, keyed by the requested explore name.

    A response with no records produces one placeholder row with a null `field_name`.
    """
    records = build_field_records(
        documents, ["field_name", *CRITICAL_COLUMNS], placeholders=True
    )
    return use_requested_explore_name(records).withColumn(
        "field_name", F.when(is_record(), F.col("field_name"))
    )


def build_verification_report(documents: DataFrame, actual: DataFrame) -> DataFrame:
    """Report pass, fail or unverifiable for each explore in either input.

    `documents` holds the current responses, after validation.
    """
    records = build_critical_records(documents)
    digest = hash_columns(actual, CRITICAL_COLUMNS).alias("digest")
    has_field_name = F.col("field_name").isNotNull()
    field_stats = (
        union_with_side_flags(
            expected=records.select(*FIELD_KEY, digest, is_valid().alias("verifiable")),
            actual=actual.select(*FIELD_KEY, digest, F.lit(False).alias("verifiable")),
        )
        .groupBy(*FIELD_KEY)
        .agg(
            F.bool_or("verifiable").alias("verifiable"),
            F.count_if(F.col("expected") & has_field_name).alias("expected"),
            F.count_if("actual").alias("actual"),
            (F.min("digest") != F.max("digest")).alias("varies"),
        )
    )
    is_expected = F.col("expected") > 0
    is_stored = F.col("actual") > 0

    def if_verifiable(metric: Column) -> Column:
        return F.when(F.bool_or("verifiable"), metric)

    metrics = field_stats.groupBy(*EXPLORE_KEY).agg(
        if_verifiable(F.sum("expected")).alias("n_expected"),
        F.sum("actual").alias("n_actual"),
        if_verifiable(F.count_if(is_expected & ~is_stored)).alias("n_missing"),
        if_verifiable(F.count_if(is_stored & ~is_expected)).alias("n_extra"),
        F.count_if(F.col("actual") > 1).alias("n_duplicate"),
        if_verifiable(F.count_if(is_expected & is_stored & F.col("varies"))).alias(
            "n_changed"
        ),
    )
    result = (
        F.when(F.isnull("n_expected"), "unverifiable")
        .when(
            F.greatest("n_missing", "n_extra", "n_duplicate", "n_changed") == 0, "pass"
        )
        .otherwise("fail")
    )
    return metrics.select(
        *EXPLORE_KEY, result.alias("result"), *metrics.columns[len(EXPLORE_KEY) :]
    )


def verify_responses(documents: DataFrame, stored_digests: DataFrame) -> DataFrame:
    """Compare each valid response with the stored inventory's `compute_field_digests` output.

    Returns one row per response. Extra fields are counted as stored fields minus matched fields,
    which avoids replicating an explore's stored rows for each of its responses.
    """
    current = compute_field_digests(
        build_critical_records(documents.filter(is_valid())), ["fetch_id", *FIELD_KEY]
    )
    stored = stored_digests.toDF(*FIELD_KEY, "n_stored", "stored_digest")
    is_matched = F.col("n_stored").isNotNull()
    digests_equal = (F.col("digest") == F.col("stored_digest")).eqNullSafe(True)
    response_metrics = (
        lookup(current, stored, FIELD_KEY, "left")
        .groupBy("fetch_id", *EXPLORE_KEY)
        .agg(
            F.count_if(F.col("field_name").isNotNull() & ~is_matched).alias(
                "n_missing"
            ),
            F.count_if(is_matched).alias("n_matched"),
            F.count_if(is_matched & ~digests_equal).alias("n_changed"),
        )
    )
    n_extra = coalesce_to_zero("count") - F.col("n_matched")
    return (
        lookup(
            response_metrics, stored.groupBy(*EXPLORE_KEY).count(), EXPLORE_KEY, "left"
        )
        .select(
            "fetch_id", *EXPLORE_KEY, "n_missing", n_extra.alias("n_extra"), "n_changed"
        )
        .withColumn("matches", F.greatest("n_missing", "n_extra", "n_changed") == 0)
    )


def reconcile_by_model(
    expected: DataFrame, actual: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Count the rows on each side, unmatched rows and duplicate keys in `actual`, per model."""
    digest = hash_columns(actual, columns).alias("digest")
    combined = union_with_side_flags(
        expected=expected.select(*GRAIN, digest), actual=actual.select(*GRAIN, digest)
    )
    n_expected = F.count_if("expected")
    n_rows = F.count_if("actual")
    versions = combined.groupBy(*GRAIN, "digest").agg(
        n_expected.alias("n_expected"),
        n_rows.alias("n_rows"),
        F.abs(n_expected - n_rows).alias("n_differences"),
    )
    sums = [
        total(name).alias(name) for name in ("n_expected", "n_rows", "n_differences")
    ]
    return (
        versions.groupBy(*GRAIN)
        .agg(*sums)
        .groupBy("model_name")
        .agg(*sums, F.count_if(F.col("n_rows") > 1).alias("n_duplicate_keys"))
    )


def _count_occurrences(
    expected: DataFrame, actual: DataFrame, key: Sequence[str]
) -> DataFrame:
    return (
        union_with_side_flags(
            expected=expected.select(*key), actual=actual.select(*key)
        )
        .groupBy(*key)
        .agg(
            F.count_if("expected").alias("n_expected"),
            F.count_if("actual").alias("n_actual"),
        )
    )
