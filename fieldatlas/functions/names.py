"""Column expressions for parsing the names, paths and SQL of an inventory row."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_PLACEHOLDER_PATTERN = r"\$\{([^{}]+)\}"
_TABLE_PLACEHOLDER = "TABLE"
_TURTLE_PREFIX = "turtle::"


def or_blank(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))


def qualified_explore_name() -> Column:
    """Return `model::explore`. Explores are counted and sorted by this string, not by its parts."""
    return F.concat("model_name", F.lit("::"), "explore_name")


def source_project() -> Column:
    """Return the project prefix of `source_file_path`, or null if the path has none."""
    path = F.col("source_file_path")
    return F.when(F.instr(path, "/") > 1, F.substring_index(path, "/", 1))


def short_field_name() -> Column:
    """Return `field_name` without its view prefix."""
    return F.substring_index("field_name", ".", -1)


def extract_sql_placeholders() -> Column:
    """Return the distinct names that `sql` references as `${name}`, excluding `${TABLE}`."""
    names = F.regexp_extract_all("sql", F.lit(_PLACEHOLDER_PATTERN), 1)
    return F.array_distinct(F.array_remove(names, _TABLE_PLACEHOLDER))


def qualify_field_name(name: Column) -> Column:
    """Qualify a placeholder name with the row's view, unless it already contains a dot."""
    return F.when(name.contains("."), name).otherwise(
        F.concat("view_name", F.lit("."), name)
    )


def is_turtle() -> Column:
    """Return true for the viewless measures that the server generates for visualizations."""
    return F.col("field_name").startswith(_TURTLE_PREFIX) & (F.col("view_name") == "")


def words(text: Column | str, numbers: bool = False) -> Column:
    """Tokenize `text` into lowercase runs of Unicode letters and, optionally, runs of digits."""
    pattern = r"[\p{L}\p{M}]+" + (r"|\p{N}+" if numbers else "")
    return F.regexp_extract_all(F.lower(or_blank(text)), F.lit(pattern), 0)
