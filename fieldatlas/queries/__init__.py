"""Built-in queries, each a function that takes a Spark session and a data directory.

The directory contains the tables defined in `fieldatlas.sources.tables`. Queries that write output
use a scratch path and return the data read back; to persist the output, call the underlying job
with your own path.

Where a query can be expressed in SQL, a `<QUERY>_SQL` constant next to it gives the DuckDB
equivalent over the same tables. Tests use it as the reference implementation; Spark never runs it.
"""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Return this package's queries (public functions that take a `data_dir`), keyed by name."""
    queries = {}
    for module_info in pkgutil.iter_modules(__path__):
        module = importlib.import_module(f"{__name__}.{module_info.name}")
        for name, function in inspect.getmembers(module, inspect.isfunction):
            if (
                not name.startswith("_")
                and "data_dir" in inspect.signature(function).parameters
            ):
                queries[name] = function
    return queries
