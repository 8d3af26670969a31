"""Helper expressions for aggregations."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType


def coalesce_to_zero(count: Column | str) -> Column:
    return F.coalesce(count, F.lit(0)).cast("long")


def total(value: Column | str) -> Column:
    """Sum the values, returning 0 instead of null if there are none."""
    return coalesce_to_zero(F.sum(value))


def collect_sorted_set(value: Column | str) -> Column:
    """Collect distinct non-null values in code point order, deduplicating before the shuffle."""
    return F.sort_array(F.collect_set(value))


def percentage(numerator: Column | str, denominator: Column | str) -> Column:
    """Return `numerator` as a percentage of `denominator`, or null if the denominator is 0."""
    return F.try_divide(F.try_multiply(numerator, F.lit(100.0)), denominator)


def hash_columns(df: DataFrame, columns: Iterable[str]) -> Column:
    """Return a 64-bit hash of the columns, to be shuffled in place of their values.

    Hashes are only compared between rows with the same key, so the collision risk is negligible.
    Spark's hash skips nulls, so each value is paired with a null flag and arrays hash as JSON.
    """
    schema = df.schema
    hash_inputs = []
    for column in columns:
        is_array = isinstance(schema[column].dataType, ArrayType)
        hash_inputs += [F.isnull(column), F.to_json(column) if is_array else column]
    return F.xxhash64(*hash_inputs)
