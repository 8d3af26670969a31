"""Shared scratch storage and file system helpers."""

from __future__ import annotations

import functools
import re
import tempfile
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_SPARK_OUTPUT_GLOB = "{part-*,*=*,.*.crc,_SUCCESS,_temporary,_committed_*,_started_*}"

_BYTES_PER_FILE = 32 << 20

# A step's shuffle files can be cleaned up once its result is materialized, as nothing rereads them.
_STEP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
    "parquet.block.size": str(16 << 20),
}


def is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path that all executors can access, kept until the application exits."""
    return f"{_create_scratch_root(spark, _get_shared_folder(spark))}/{purpose}-{uuid.uuid4().hex}"


def new_scratch_table(spark: SparkSession, purpose: str) -> tuple[str, str]:
    """Return a unique table name and a scratch path for the table's files."""
    return f"{purpose}_{uuid.uuid4().hex}", new_scratch_path(spark, purpose)


def materialize(
    rows: DataFrame, purpose: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write `rows` to scratch and read it back, to truncate lineage and survive executor loss."""
    return _read_with_same_schema(
        rows, [_write_to_scratch(rows, purpose, partition_by)]
    )


def compact_partitions(rows: DataFrame) -> DataFrame:
    """Coalesce a table of IDs and counts, which is far smaller than shuffles are sized for.

    The target is one partition per core, or more if the source tables are large.
    """
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    n_bytes = sum(
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    )
    n_files = max(
        rows.sparkSession.sparkContext.defaultParallelism, n_bytes // _BYTES_PER_FILE
    )
    return rows.coalesce(min(n_files, 2**31 - 1))


def materialize_with_metrics(
    rows: DataFrame, purpose: str, **aggregates: Column
) -> tuple[DataFrame, dict[str, int]]:
    """Materialize `rows` and return the result along with the values of `aggregates` over it.

    An `Observation` would avoid the extra scan, but in Spark 4.1 it makes the session
    unserializable, along with every fitted model that has a training summary.
    """
    materialized_df = materialize(rows, purpose)
    agg_exprs = (aggregate.alias(name) for name, aggregate in aggregates.items())
    return materialized_df, materialized_df.agg(*agg_exprs).first().asDict()


class AppendOnlyTable:
    """A scratch table to which an iterative job appends one part per iteration."""

    def __init__(self, first_part: DataFrame, purpose: str) -> None:
        self._purpose = purpose
        self._paths = [_write_to_scratch(first_part, purpose)]
        self.last_part = _read_with_same_schema(first_part, self._paths)

    def add(self, part: DataFrame) -> None:
        self._paths.append(_write_to_scratch(part, self._purpose))
        self.last_part = _read_with_same_schema(part, self._paths[-1:])

    def read(self) -> DataFrame:
        """Read all parts written so far in a single scan."""
        return _read_with_same_schema(self.last_part, self._paths)


class Workspace:
    """Scratch space for a job's intermediate results, deleted when the `with` block exits.

    Each step's shuffle files are cleaned up as soon as it is materialized, so the job needs disk
    space for its largest shuffle rather than for all of them combined.
    """

    def __init__(self, spark: SparkSession, purpose: str) -> None:
        self.spark = spark
        self._purpose = purpose
        self._folder = new_scratch_path(spark, purpose)

    def __enter__(self) -> Workspace:
        return self

    def __exit__(self, *_) -> None:
        fs, path = _get_filesystem_and_path(self.spark, self._folder)
        fs.delete(path, True)

    def path(self, name: str) -> str:
        """Return a unique path inside the workspace."""
        return f"{self._folder}/{name}-{uuid.uuid4().hex}"

    def write(self, rows: DataFrame, name: str) -> str:
        """Write `rows` to the workspace and return the output path."""
        path = self.path(name)
        with settings(self.spark, _STEP_SETTINGS):
            rows.write.parquet(path)
        return path

    def store(self, rows: DataFrame, name: str) -> DataFrame:
        """Materialize `rows` for use inside the `with` block."""
        return _read_with_same_schema(rows, [self.write(rows, name)])

    def keep(self, rows: DataFrame) -> DataFrame:
        """Materialize `rows` to a scratch table that outlives the `with` block."""
        with settings(self.spark, _STEP_SETTINGS):
            return materialize(rows, self._purpose)


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override the session config for the actions inside the block."""
    previous_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` for the duration of the block. Lost partitions are recomputed."""
    rows.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield rows
    finally:
        rows.unpersist()


def list_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """List the paths under `folder` that match a glob pattern; empty if `folder` does not exist."""
    return [status.getPath().toString() for status in _glob(spark, folder, pattern)]


def get_folder_size(spark: SparkSession, folder: str) -> int:
    fs, path = _get_filesystem_and_path(spark, folder)
    return fs.getContentSummary(path).getLength()


def contains_only_spark_output(spark: SparkSession, folder: str) -> bool:
    """Return True unless `folder` is a file or holds more than part files, partitions and markers."""
    fs, path = _get_filesystem_and_path(spark, folder)
    spark_entries = _glob(spark, folder, _SPARK_OUTPUT_GLOB)
    return not fs.isFile(path) and len(spark_entries) == len(_glob(spark, folder, "*"))


def move_folder(spark: SparkSession, source: str, target: str) -> None:
    fs, source_path = _get_filesystem_and_path(spark, source)
    _, target_path = _get_filesystem_and_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if not fs.rename(source_path, target_path):
        raise OSError(f"{source} could not be moved to {target}")


def change_extension(
    spark: SparkSession, folder: str, old_ext: str, new_ext: str
) -> None:
    """Change the extension of the part files just written to `folder`, keeping any codec suffix."""
    for part_file in list_paths(spark, folder, f"part-*{old_ext}*"):
        move_folder(spark, part_file, new_ext.join(part_file.rsplit(old_ext, 1)))


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path, with its scheme and without a trailing slash."""
    fs, path = _get_filesystem_and_path(spark, location)
    return fs.makeQualified(path).toString()


def literal_glob(path: str) -> str:
    """Escape glob metacharacters in `path`, since Spark's readers treat every path as a pattern."""
    return re.sub(r"([\[\]{}*?\\])", r"\\\1", path)


def _write_to_scratch(
    rows: DataFrame, purpose: str, partition_by: Sequence[str] = ()
) -> str:
    path = new_scratch_path(rows.sparkSession, purpose)
    rows.write.partitionBy(*partition_by).parquet(path)
    return path


def _read_with_same_schema(rows: DataFrame, paths: Sequence[str]) -> DataFrame:
    return rows.sparkSession.read.schema(rows.schema).parquet(*map(literal_glob, paths))


def _get_shared_folder(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local_mode(spark):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    return Path(tempfile.gettempdir()).as_uri()


@functools.cache
def _create_scratch_root(spark: SparkSession, shared_folder: str) -> str:
    """Create the application's scratch directory. Nothing outside it is ever deleted."""
    root = f"{shared_folder}/fieldatlas-{uuid.uuid4().hex}"
    fs, path = _get_filesystem_and_path(spark, root)
    fs.mkdirs(path)
    fs.deleteOnExit(path)
    return root


def _glob(spark: SparkSession, folder: str, pattern: str):
    fs, path = _get_filesystem_and_path(spark, f"{literal_glob(folder)}/{pattern}")
    return fs.globStatus(path) or ()


def _get_filesystem_and_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
