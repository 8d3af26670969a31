"""Definitions of the Parquet tables that describe one BI server and share a data directory."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fieldatlas.layout import RECORD_SCHEMA
from fieldatlas.storage import literal_glob

_BATCH_BYTES_PER_CORE = 128 << 20

# Spark's default would silently skip files that are a week older than the newest one.
_UNLIMITED_FILE_AGE = "365000d"


@dataclass(frozen=True)
class Table:
    """A table stored as `<name>.parquet`, which may be a single file or a directory."""

    name: str
    schema: StructType | str

    def path(self, data_dir: str) -> str:
        return f"{data_dir}/{self.name}.parquet"

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        return spark.read.schema(self.schema).parquet(literal_glob(self.path(data_dir)))

    def stream(
        self,
        spark: SparkSession,
        data_dir: str,
        files_per_batch: int | None = None,
        bytes_per_batch: int | None = None,
    ) -> DataFrame:
        """Read the table as a stream that picks up new files as they arrive.

        Micro-batches are limited by file count if given, and otherwise by a byte limit that scales
        with the core count by default. There is no file age limit, because moved, restored and
        backfilled files keep their modification times.
        """
        n_cores = spark.sparkContext.defaultParallelism
        bytes_per_batch = bytes_per_batch or n_cores * _BATCH_BYTES_PER_CORE
        reader = spark.readStream.schema(self.schema).option(
            "maxFileAge", _UNLIMITED_FILE_AGE
        )
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        else:
            reader = reader.option("maxBytesPerTrigger", bytes_per_batch)
        # The file stream source rejects a single-file path but accepts a glob that matches one.
        return reader.parquet(f"{literal_glob(str(data_dir))}/{{{self.name}.parquet}}")


# The server's models, each with its list of explores.
MODEL_LISTING = Table(
    "model_listing",
    "model_pos bigint, model_name string, project_name string, label string,"
    " explores array<struct<name: string, label: string, hidden: boolean>>",
)

# One row per response to an explore request. The payload is null if the request failed.
EXPLORE_DOCS = Table(
    "explore_docs",
    "fetch_id bigint, model_name string, explore_name string, fetched_at timestamp_ntz,"
    " http_status int, payload string, error string",
)

# The inventory stored by a previous run, without seen-in columns.
STORED_FIELDS = Table("stored_fields", RECORD_SCHEMA)

# The inventory from a legacy tool, whose merge key had the project and explore but not the model.
LEGACY_FIELDS = Table(
    "legacy_fields",
    "project_name string, model_name string, explore_name string, field_name string,"
    " times_used bigint",
)

# Raw lines of the JSON Lines files exported by previous runs.
EXPORT_LINES = Table(
    "export_lines", "line_id bigint, file_name string, line_no int, line_text string"
)

# The server's query log. Events may arrive late and may be duplicated.
USAGE_EVENTS = Table(
    "usage_events",
    "query_id bigint, ran_at timestamp_ntz, logged_at timestamp_ntz, user_id bigint,"
    " dashboard_id bigint, model_name string, explore_name string, field_names array<string>",
)

# Snapshots of the servers' Swagger specs.
API_SPECS = Table(
    "api_specs",
    "spec_id bigint, server_name string, fetched_at timestamp_ntz, payload string",
)

# The reviewed API paths, with the inventory column that each maps to, if any.
SPEC_BASELINE = Table(
    "spec_baseline", "api_path string, api_type string, output_column string"
)
