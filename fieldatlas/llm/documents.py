"""Document keys, and helpers for joining results back to the input rows.

A document is identified by its `doc_id` and its text. Duplicate rows are therefore one document and
get the same result, while different texts with the same id are separate documents. A null text is
treated as empty, and null ids sort last.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldatlas.operators.joins import lookup

DOC_KEY = ("rank", "owner")

# The columns that the operators read or modify.
_STANDARD_COLUMNS = ("doc_id", "text", "lang", "n_chars")

_NULL_ID_RANK = 2**63 - 1


def text_or_empty() -> Column:
    return F.coalesce("text", F.lit(""))


def doc_key_columns() -> dict[str, Column]:
    """Return the `DOC_KEY` expressions: `rank` is the sort key and `owner` is the text hash."""
    return {
        "rank": F.coalesce(F.col("doc_id").cast("long"), F.lit(_NULL_ID_RANK)),
        "owner": F.xxhash64(text_or_empty()),
    }


def rank_to_doc_id(rank_col: str) -> Column:
    return F.nullif(F.col(rank_col), F.lit(_NULL_ID_RANK)).alias("doc_id")


def with_doc_key(docs: DataFrame) -> DataFrame:
    """Return `doc_id`, a non-null `text`, and the `DOC_KEY` columns."""
    return docs.select("doc_id", text_or_empty().alias("text")).withColumns(
        doc_key_columns()
    )


def join_columns(
    df: DataFrame, lookup_df: DataFrame, join_keys: Mapping[str, Column]
) -> DataFrame:
    """Left join the non-key columns of `lookup_df` onto `df`, replacing same-named columns.

    `join_keys` maps each key column of `lookup_df` to the expression on `df` that it must equal.
    """
    temp_names = make_temp_column_names(join_keys)
    keyed_df = df.withColumns(
        {temp_names[name]: column for name, column in join_keys.items()}
    )
    keyed_df = keyed_df.drop(*lookup_df.drop(*join_keys).columns)
    joined_df = lookup(
        keyed_df,
        lookup_df.withColumnsRenamed(temp_names),
        list(temp_names.values()),
        "left",
    )
    return joined_df.drop(*temp_names.values())


def apply_preserving_columns(
    docs: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply `transform` and return only the columns of `docs`, even if it adds same-named ones."""
    temp_names = make_temp_column_names(
        name for name in docs.columns if name not in _STANDARD_COLUMNS
    )
    names = [temp_names.get(name, name) for name in docs.columns]
    return transform(docs.toDF(*names)).select(names).toDF(*docs.columns)


def make_temp_column_names(names: Iterable[str]) -> dict[str, str]:
    """Map each name to a unique temporary name that won't collide with the caller's columns."""
    return {name: f"_{uuid.uuid4().int}" for name in names}
