"""Query that builds the change history of field definitions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldatlas.plans.history import VERSION_COLUMNS, FieldHistory
from fieldatlas.queries.sql_parts import DOCUMENTS_CTE
from fieldatlas.sources.tables import EXPLORE_DOCS, STORED_FIELDS
from fieldatlas.storage import new_scratch_path


def field_history(spark: SparkSession, data_dir: str, n_loads: int = 2) -> DataFrame:
    """Build an SCD Type 2 history with the validity period of each field version per explore."""
    history = FieldHistory(spark, new_scratch_path(spark, "history"))
    history.start(STORED_FIELDS.read(spark, data_dir))
    responses_df = EXPLORE_DOCS.read(spark, data_dir)
    for load_index in range(n_loads):
        history.load(
            responses_df.filter(F.pmod(F.xxhash64("fetch_id"), n_loads) == load_index)
        )
    return history.read()


_VERSION_COLUMNS_SQL = ", ".join(("model_name", "explore_name", *VERSION_COLUMNS))

FIELD_HISTORY_SQL = f"""
WITH {DOCUMENTS_CTE},
states AS (
    SELECT model_name, explore_name, fetch_id,
        strftime(fetched_at, '%Y-%m-%dT%H:%M:%S.%f+00:00') AS moment,
        row_number() OVER (
            PARTITION BY model_name, explore_name ORDER BY fetched_at, fetch_id) AS state
    FROM checked WHERE is_valid),
held AS (
    SELECT {_VERSION_COLUMNS_SQL}, 0 AS state FROM stored_fields
    UNION
    SELECT {_VERSION_COLUMNS_SQL}, state
    FROM (SELECT * EXCLUDE (model_name, explore_name) FROM records) JOIN states USING (fetch_id)),
periods AS (
    SELECT {_VERSION_COLUMNS_SQL}, min(state) AS opening, max(state) + 1 AS closing
    FROM (
        SELECT *, state - row_number() OVER (PARTITION BY {_VERSION_COLUMNS_SQL} ORDER BY state) AS period
        FROM held)
    GROUP BY {_VERSION_COLUMNS_SQL}, period)
SELECT {_VERSION_COLUMNS_SQL}, valid_from, from_fetch_id, valid_to, to_fetch_id
FROM periods
LEFT JOIN states AS o(model_name, explore_name, from_fetch_id, valid_from, opening)
    USING (model_name, explore_name, opening)
LEFT JOIN states AS c(model_name, explore_name, to_fetch_id, valid_to, closing)
    USING (model_name, explore_name, closing)"""
