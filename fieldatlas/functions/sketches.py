"""Approximate aggregates with bounded state, regardless of group size."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_LOG_SKETCH_ENTRIES = 13


def approx_distinct(value: Column | str) -> Column:
    """Estimate the distinct count: exact up to 8,192, with a standard error of 1.1% above that.

    A theta sketch retains only the smallest hashes, so it stays compact for the many small groups
    and its estimate is independent of input order and duplicates. Values are hashed first because
    the sketch would ignore empty strings.
    """
    return F.theta_sketch_estimate(
        F.theta_sketch_agg(F.xxhash64(value), _LOG_SKETCH_ENTRIES)
    )
