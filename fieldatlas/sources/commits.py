"""Parquet tables updated through numbered, atomic commits.

Each commit is a regular Spark write to its own directory and becomes visible once its `_SUCCESS`
marker exists. Nothing is overwritten or deleted, so a job can stop at any point and readers never
see a partial write. Commits are idempotent: a repeated commit number, as when a stream replays a
micro-batch, is applied only once.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from fieldatlas.operators.joins import lookup, semi_join, anti_join
from fieldatlas.storage import get_folder_size, list_paths, literal_glob

_SUCCESS_MARKER_PATTERN = re.compile(
    r"(?P<folder>.*/(?P<number>\d+)-(?P<kind>part|whole)-\w+)/_SUCCESS"
)

# Small Parquet pages let readers skip most of a file that is sorted by the filter column.
_ROWS_PER_PAGE = 512

# Above this many keys, predicate pushdown skips too few pages to be worthwhile.
_MAX_PUSHDOWN_KEYS = 10_000

# Once an update replaces this fraction of rows, a full rewrite is cheaper than one merge-on-read.
_BULK_UPDATE_RATIO = 0.25


@dataclass(frozen=True)
class Commit:
    number: int
    is_whole: bool
    folder: str


class CommitLog:
    """A table in which each commit either appends rows or writes a full snapshot."""

    _STAMPS = ("commit",)

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | str
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema

    def commits(self, before: int | None = None) -> list[Commit]:
        """Return the active commits, oldest first: the latest snapshot and all later commits."""
        commits_by_number = {}
        for marker in sorted(list_paths(self.spark, self.path, "*/_SUCCESS")):
            match = _SUCCESS_MARKER_PATTERN.fullmatch(marker)
            if match and (before is None or int(match["number"]) < before):
                commit = Commit(
                    int(match["number"]), match["kind"] == "whole", match["folder"]
                )
                if commit.is_whole:
                    commits_by_number.clear()
                commits_by_number[commit.number] = commit
        return list(commits_by_number.values())

    def append(self, df: DataFrame, commit_number: int | None = None) -> DataFrame:
        """Append `df`, by default as the next commit, and return the written rows."""
        return self._write(df, commit_number, is_whole=False)

    def replace_all(self, df: DataFrame, commit_number: int | None = None) -> DataFrame:
        """Write `df` as a snapshot, by default as the next commit, and return the written rows."""
        return self._write(df, commit_number, is_whole=True)

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table, or its state prior to commit number `before`."""
        return self._scan(self.commits(before)).select(*self.schema.names)

    def _write(
        self, df: DataFrame, commit_number: int | None, is_whole: bool
    ) -> DataFrame:
        if commit_number is None:
            commit_number = max(
                (commit.number + 1 for commit in self.commits()), default=0
            )
        commit_dir = f"{self.path}/{commit_number:012d}-{'whole' if is_whole else 'part'}-{uuid.uuid4().hex}"
        commit_df = df.select(
            *self.schema.names, F.lit(commit_number).cast("long").alias("commit")
        )
        writer = self._writer(commit_df)
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True).parquet(
            commit_dir
        )
        return self._scan([Commit(commit_number, is_whole, commit_dir)]).select(
            *self.schema.names
        )

    def _writer(self, commit_df: DataFrame) -> DataFrameWriter:
        return commit_df.write

    def _scan(self, commits: Sequence[Commit]) -> DataFrame:
        metadata_fields = (StructField(name, LongType()) for name in self._STAMPS)
        schema = StructType([*self.schema, *metadata_fields])
        return self.spark.read.schema(schema).parquet(
            *(literal_glob(c.folder) for c in commits)
        )


class KeyedTable(CommitLog):
    """A merge-on-read table in which a commit replaces all rows for the keys it contains.

    An upsert writes only its own rows as a delta, and reads merge the deltas with the base. Every
    `compact_every` upserts, the table is compacted into a snapshot if the deltas have outgrown the
    base. Each row is therefore rewritten only a few times on average, regardless of table size.
    Directories that predate the snapshot are no longer read.

    Files are sorted by a hash of the `index` columns (a subset of the key, by default all of it),
    so `read_keys` scans only the pages that can contain the requested keys.
    """

    _STAMPS = ("commit", "index_hash")

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        key: Sequence[str],
        compact_every: int = 32,
        index: Sequence[str] | None = None,
    ) -> None:
        super().__init__(spark, path, schema)
        self.key = key
        self.index = index or key
        self.compact_every = compact_every

    def upsert(self, df: DataFrame, commit_number: int | None = None) -> DataFrame:
        """Upsert `df` by key and return the written rows. Usable as a `foreachBatch` callback."""
        written_df = self.append(df, commit_number)
        commits = self.commits()
        base_dir, *delta_dirs = (commit.folder for commit in commits)
        if delta_dirs and len(delta_dirs) % self.compact_every == 0:
            delta_size = sum(
                get_folder_size(self.spark, delta_dir) for delta_dir in delta_dirs
            )
            if delta_size >= get_folder_size(self.spark, base_dir):
                self.replace_all(self.read(), commits[-1].number)
        return written_df

    def replace_keys(
        self, keys_df: DataFrame, updates_df: DataFrame, n_replaced: int
    ) -> None:
        """Upsert `updates_df`, whose distinct keys `keys_df` match `n_replaced` existing rows.

        If that is a large fraction of the table, write a snapshot instead, which avoids a shuffle
        on every later read.
        """
        if n_replaced < _BULK_UPDATE_RATIO * self._scan(self.commits()).count():
            self.upsert(updates_df)
        else:
            unchanged_df = anti_join(self.read(), keys_df.select(*self.key))
            self.replace_all(unchanged_df.union(updates_df.select(*self.schema.names)))

    def read(self, before: int | None = None) -> DataFrame:
        return self._current(before, F.lit(True))

    def read_keys(self, keys_df: DataFrame, before: int | None = None) -> DataFrame:
        """Read the rows that match the distinct keys in `keys_df` on the `index` columns."""
        keys_df = keys_df.select(*self.index)
        hashes = [
            value
            for (value,) in keys_df.select(self._hash()).take(_MAX_PUSHDOWN_KEYS + 1)
        ]
        if not 0 < len(hashes) <= _MAX_PUSHDOWN_KEYS:
            return semi_join(self.read(before), keys_df)
        # Parsing one SQL string is much faster than building thousands of literal columns.
        hash_filter = F.expr(
            f"index_hash IN ({', '.join(f'{value}L' for value in hashes)})"
        )
        return semi_join(
            self._current(before, hash_filter | F.isnull("index_hash")), keys_df
        )

    def _current(self, before: int | None, predicate: Column) -> DataFrame:
        commits = self.commits(before)
        df = self._scan(commits).filter(predicate)
        if len(commits) > 1:
            deltas_df = self._scan(commits[1:]).filter(predicate)
            latest_commits_df = deltas_df.groupBy(*self.key).agg(
                F.max("commit").alias("last")
            )
            is_current = F.col("commit") == F.coalesce("last", "commit")
            df = lookup(df, latest_commits_df, self.key, "left").filter(is_current)
        return df.select(*self.schema.names)

    def _hash(self) -> Column:
        return F.xxhash64(
            *(F.col(name).cast(self.schema[name].dataType) for name in self.index)
        )

    def _writer(self, commit_df: DataFrame) -> DataFrameWriter:
        sorted_df = commit_df.withColumn(
            "index_hash", self._hash()
        ).sortWithinPartitions("index_hash")
        return sorted_df.write.option("parquet.page.row.count.limit", _ROWS_PER_PAGE)
