"""The landing zone: raw server responses, written to files once and read by downstream jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldatlas.operators.listing import filter_pairs
from fieldatlas.sources.replacement import replacing
from fieldatlas.sources.tables import API_SPECS, EXPLORE_DOCS
from fieldatlas.storage import literal_glob

_MODEL_JSON_SCHEMA = (
    "name string, project_name string, label string,"
    " explores array<struct<name: string, label: string, hidden: boolean>>"
)
_KEY_TO_COLUMN = {"position": "model_pos", "name": "model_name"}

# Responses are hash-partitioned by model name into this many shards.
_NUM_SHARDS = 16

_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]"


def write_listing(listing_df: DataFrame, path: str) -> None:
    """Write the listing as JSON Lines: one object per model, with its position."""
    models_df = listing_df.withColumnsRenamed(
        {column: key for key, column in _KEY_TO_COLUMN.items()}
    )
    with replacing(listing_df.sparkSession, path) as output_dir:
        models_df.write.json(output_dir, "append", ignoreNullFields=False)


def read_listing(spark: SparkSession, path: str) -> DataFrame:
    """Read a landed listing. Fails on malformed rows, as a partial listing would omit explores."""
    reader = spark.read.schema(f"position bigint, {_MODEL_JSON_SCHEMA}")
    return reader.json(literal_glob(path), mode="FAILFAST").withColumnsRenamed(
        _KEY_TO_COLUMN
    )


def read_listing_response(spark: SparkSession, path: str) -> DataFrame:
    """Read the listing from a saved server response containing a JSON array of models."""
    models = F.from_json(
        "value", f"array<struct<{_MODEL_JSON_SCHEMA}>>", {"mode": "FAILFAST"}
    )
    return (
        spark.read.text(literal_glob(path), wholetext=True)
        .select(F.posexplode(models).alias("position", "model"))
        .select(F.col("position").cast("long"), "model.*")
        .withColumnsRenamed(_KEY_TO_COLUMN)
    )


def write_responses(responses_df: DataFrame, path: str) -> None:
    """Write raw responses, partitioned by shard so that reading one model scans one partition.

    Names are stored as column values and never appear in paths, so any name is safe. Each file
    holds many payloads, and a large model is split across multiple files.
    """
    sharded_df = responses_df.withColumn("shard", _shard_id(F.col("model_name")))
    sorted_df = sharded_df.hint("rebalance", "shard").sortWithinPartitions(
        "shard", "model_name"
    )
    with replacing(responses_df.sparkSession, path) as output_dir:
        sorted_df.write.partitionBy("shard").parquet(output_dir, "append")


def read_responses(
    spark: SparkSession, path: str, model: str | None = None
) -> DataFrame:
    """Read landed responses. If `model` is given, the scan is pruned to its shard."""
    responses_df = spark.read.schema(f"{EXPLORE_DOCS.schema}, shard int").parquet(
        literal_glob(path)
    )
    if model:
        responses_df = responses_df.filter(F.col("shard") == _shard_id(F.lit(model)))
    return filter_pairs(responses_df, model).drop("shard")


def read_response_files(
    spark: SparkSession, path: str, model: str | None = None
) -> DataFrame:
    """Read payloads that another tool saved as `model_name=<m>/explore_name=<e>/<any>.json`.

    `fetched_at` is the file's modification time, and `fetch_id` is a hash of its path.
    """
    reader = spark.read.schema("value string, model_name string, explore_name string")
    files_df = reader.text(literal_glob(path), wholetext=True, pathGlobFilter="*.json")
    return filter_pairs(files_df, model).select(
        F.xxhash64("_metadata.file_path").alias("fetch_id"),
        "model_name",
        "explore_name",
        F.col("_metadata.file_modification_time")
        .cast("timestamp_ntz")
        .alias("fetched_at"),
        F.lit(200).alias("http_status"),
        F.col("value").alias("payload"),
        F.lit(None).cast("string").alias("error"),
    )


def write_specs(snapshots_df: DataFrame, path: str) -> None:
    """Write API spec snapshots as JSON Lines. Payloads stay unparsed, so truncated ones are safe."""
    snapshots_df = snapshots_df.withColumn(
        "fetched_at", F.col("fetched_at").cast("timestamp_ntz")
    )
    with replacing(snapshots_df.sparkSession, path) as output_dir:
        snapshots_df.write.option("timestampNTZFormat", _TIMESTAMP_FORMAT).json(
            output_dir, "append"
        )


def read_specs(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(API_SPECS.schema).json(literal_glob(path), mode="FAILFAST")


def _shard_id(model: Column) -> Column:
    return F.pmod(F.xxhash64(model), _NUM_SHARDS).cast("int")
