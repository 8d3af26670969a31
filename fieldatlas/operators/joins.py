"""Join helpers that keep partitions balanced when the join keys are skewed."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldatlas.storage import materialize

ROWS_PER_SALT = 500

_MIN_SALT_BUCKETS = 128
_MAX_BROADCAST_KEYS = 1_000_000
_MAX_BROADCAST_BYTES = 32 << 20


def lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `df` to `lookup_df`, which has one row per key, using null-safe equality.

    Adaptive query execution (AQE) splits a skewed partition only if both sides are shuffled for the
    join itself, and a table that was just aggregated on `keys` would not be. Adding the keys' hash
    to the join condition forces that shuffle and provides a cheap leading sort key. Keys are cast
    to a common type before hashing, so an int matches the equal bigint.
    """
    aliases = {key: f"_lookup_{key}" for key in keys}
    key_schema = df.select(*keys).union(lookup_df.select(*keys)).schema.toNullable()

    def hash_keys(names: Iterable[str]) -> Column:
        key_fields = zip(names, key_schema, strict=True)
        return F.xxhash64(
            *(F.col(name).cast(field.dataType) for name, field in key_fields)
        )

    condition = [hash_keys(aliases) == hash_keys(aliases.values())]
    condition += [F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    return df.join(lookup_df.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def semi_join(
    df: DataFrame, keys_df: DataFrame, max_broadcast: int = _MAX_BROADCAST_KEYS
) -> DataFrame:
    """Return the rows of `df` that match a row of `keys_df` on all columns of `keys_df`.

    Eagerly measures `keys_df` and, if its row count and byte size are small enough, broadcasts it
    to avoid shuffling `df`.
    """
    return lookup(
        df, _broadcast_if_small(keys_df, max_broadcast), keys_df.columns, "left_semi"
    )


def anti_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows of `df` with no match in `keys_df`, the complement of `semi_join`."""
    return lookup(
        df,
        _broadcast_if_small(keys_df, _MAX_BROADCAST_KEYS),
        keys_df.columns,
        "left_anti",
    )


def get_max_salt_buckets(df: DataFrame) -> int:
    """Return the maximum number of salt buckets that one hot key is split into."""
    return max(_MIN_SALT_BUCKETS, 4 * df.sparkSession.sparkContext.defaultParallelism)


def repartition_for_fanout(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition across all cores ahead of a fan-out, regardless of the current data size."""
    spark = df.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions", None) or 0)
    return df.repartition(
        max(shuffle_partitions, spark.sparkContext.defaultParallelism), *keys
    )


def salted_join(
    left: DataFrame,
    right: DataFrame,
    *keys: str,
    rows_per_salt: int = ROWS_PER_SALT,
    counts: DataFrame | None = None,
) -> DataFrame:
    """Run a salted inner join, for keys whose output is far larger than their input.

    AQE detects skew by partition input size, so it misses these keys. The `left` rows of each hot
    key are spread over salt buckets, and its `right` rows are replicated to every bucket. Salts are
    assigned round-robin, which splits identical rows (unlike a hash) and is deterministic across
    retries (unlike a random salt). Neither side is ever broadcast. `left` is counted eagerly unless
    `counts` already provides the `count` of each key.
    """
    counts = left.groupBy(*keys).count() if counts is None else counts
    hot_keys = counts.select(*keys, F.col("count").alias("_n_rows"))
    hot_keys = hot_keys.filter(F.col("_n_rows") > rows_per_salt)
    if hot_keys.isEmpty():
        return lookup(left, right.hint("merge"), keys)

    hot_keys = materialize(hot_keys, "hot-keys")
    max_salts = get_max_salt_buckets(left)
    n_salts = F.least(
        F.ceil(F.coalesce("_n_rows", F.lit(1)) / rows_per_salt), F.lit(max_salts)
    )
    hot_rows = lookup(left, hot_keys, keys).repartition(max_salts)
    salted_rows = hot_rows.withColumn("_salt", F.spark_partition_id() % n_salts).drop(
        "_n_rows"
    )
    cold_rows = lookup(left, hot_keys, keys, "left_anti").withColumn("_salt", F.lit(0))
    replicated_right = lookup(right, hot_keys, keys, "left").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    joined = lookup(
        cold_rows.union(salted_rows), replicated_right.hint("merge"), [*keys, "_salt"]
    )
    return joined.drop("_salt", "_n_rows")


def union_with_side_flags(**sides: DataFrame) -> DataFrame:
    """Union two DataFrames, adding a boolean column per keyword that flags the rows of that side.

    Grouping the result replaces a full outer join with a single shuffle. Duplicate keys are
    partially aggregated before that shuffle, whereas a join would multiply them. Columns missing
    from a side are null.
    """
    first, second = (
        df.withColumns({flag: F.lit(flag == side) for flag in sides})
        for side, df in sides.items()
    )
    return first.unionByName(second, allowMissingColumns=True)


def _broadcast_if_small(keys_df: DataFrame, max_keys: int) -> DataFrame:
    n_keys, n_bytes = keys_df.agg(
        F.count("*"), F.sum(F.octet_length(F.to_csv(F.struct("*"))))
    ).first()
    is_small = n_keys <= max_keys and (n_bytes or 0) <= _MAX_BROADCAST_BYTES
    return F.broadcast(keys_df) if is_small else keys_df
