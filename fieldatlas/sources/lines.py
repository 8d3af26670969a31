"""Read text files with line numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldatlas.operators.ranking import add_rank_and_group_size
from fieldatlas.storage import literal_glob, materialize


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the files under `path` into a DataFrame with the `export_lines` schema.

    Large files are read and numbered in parallel. Lines are materialized as soon as their IDs are
    assigned, so that a task retry cannot change the IDs.
    """
    lines_df = spark.read.text(literal_glob(path)).select(
        F.monotonically_increasing_id().alias("line_id"),
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("block"),
        F.col("value").alias("line_text"),
    )
    ranked_df = add_rank_and_group_size(
        materialize(lines_df, "lines"), ["block", "line_id"], within=["file_name"]
    )
    line_no = F.col("rank").cast("int").alias("line_no")
    return ranked_df.select("line_id", "file_name", line_no, "line_text")
