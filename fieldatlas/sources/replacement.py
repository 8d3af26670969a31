"""Replace a directory or table without losing data if the write fails.

New data is written in full to a staging location and then swapped in. Nothing is deleted: previous
versions remain next to the output until your own retention policy removes them.
"""

from __future__ import annotations

import json
import logging
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from fieldatlas.storage import (
    contains_only_spark_output,
    list_paths,
    move_folder,
    qualify_path,
)

logger = logging.getLogger(__name__)

_FILE_PROVIDERS = ("parquet", "orc", "json", "csv", "avro")
_VERSION_SUFFIX = re.compile(r"_v\d{8}_\d{6}_[0-9a-f]{8}\Z")


@contextmanager
def replacing(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield an empty directory to append to, whose contents end up at `path` if the block succeeds.

    Existing Spark output at `path` is moved under `<path>_replaced`. Any other content at `path`
    raises `FileExistsError`.
    """
    if not contains_only_spark_output(spark, path):
        raise FileExistsError(
            f"{path} holds something other than earlier output; choose another"
        )
    if not list_paths(spark, path, "*"):
        yield path
        return
    path = qualify_path(spark, path)
    version = _generate_version_id()
    yield f"{path}_{version}"
    move_folder(spark, path, f"{path}_replaced/{version}")
    move_folder(spark, f"{path}_{version}", path)
    spark.catalog.refreshByPath(path)
    logger.info(
        "The earlier content of %s is now in %s_replaced/%s", path, path, version
    )


def replace_table(
    df: DataFrame, name: str, provider: str | None = None, **options: str
) -> None:
    """Create or replace the table `name` with the contents of `df`.

    A file-based table is pointed to a new location, which preserves its grants. If its schema,
    provider or options change, a new table is swapped in and the old one is renamed to
    `<name>_replaced_...`. Any other data source is overwritten, subject to its own guarantees.
    """
    spark = df.sparkSession
    if not spark.catalog.tableExists(name):
        df.write.saveAsTable(name, provider, **options)
        return
    old_provider = _get_table_provider(spark, name)
    provider = (provider or old_provider).lower()
    path_option = {"path": options.pop("path")} if "path" in options else {}
    is_compatible = (
        provider == old_provider
        and not options
        and spark.table(name).dtypes == df.dtypes
    )
    if not {provider, old_provider} <= set(_FILE_PROVIDERS):
        if is_compatible:
            df.write.insertInto(name, overwrite=True)
        else:
            df.write.saveAsTable(name, provider, "overwrite", **path_option, **options)
        return

    old_metadata = json.loads(
        spark.sql("DESCRIBE EXTENDED IDENTIFIER(?) AS JSON", [name]).first()[0]
    )
    version = _generate_version_id()
    base_path = _VERSION_SUFFIX.sub(
        "", qualify_path(spark, path_option.get("path", old_metadata["location"]))
    )
    location = f"{base_path}_{version}"
    if is_compatible and old_metadata.keys().isdisjoint(
        {"partition_columns", "num_buckets"}
    ):
        df.write.options(**old_metadata.get("storage_properties", {})).save(
            location, provider
        )
        spark.sql("ALTER TABLE IDENTIFIER(?) SET LOCATION ?", [name, location])
    else:
        df.write.saveAsTable(f"{name}_{version}", provider, path=location, **options)
        for rename_args in (
            [name, f"{name}_replaced_{version}"],
            [f"{name}_{version}", name],
        ):
            spark.sql("ALTER TABLE IDENTIFIER(?) RENAME TO IDENTIFIER(?)", rename_args)
    spark.catalog.refreshTable(name)


def _get_table_provider(spark: SparkSession, name: str) -> str:
    details = spark.sql("DESCRIBE EXTENDED IDENTIFIER(?)", [name]).collect()
    return {row.col_name: row.data_type for row in details}.get("Provider", "").lower()


def _generate_version_id() -> str:
    return f"v{datetime.now(UTC):%Y%m%d_%H%M%S}_{uuid.uuid4().hex[:8]}"
