"""The layout of an inventory record.

`ATTRIBUTES` is the one place that says which columns exist, where their values come from and
what a missing value becomes. Schemas, projections and validation are all derived from it.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from enum import Enum, auto

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    LongType,
    StringType,
    StructField,
    StructType,
)

SCHEMA_VERSION = "1.1.0"

EXPLORE_KEY = ("model_name", "explore_name")
FIELD_KEY = ("model_name", "explore_name", "field_name")
GRAIN = ("project_name", "model_name", "explore_name", "field_name")

# The arrays under a document's "fields" key, with the category their members normally have.
FIELD_ARRAYS = {
    "dimensions": "dimension",
    "measures": "measure",
    "filters": "filter",
    "parameters": "parameter",
}


class ColumnKind(Enum):
    """What a column holds."""

    TEXT = auto()
    OPTIONAL_TEXT = auto()
    TEXT_OR_BLANK = auto()
    FLAG = auto()
    COUNT = auto()
    TEXT_LIST = auto()


class ColumnOrigin(Enum):
    """Where a column's value comes from."""

    REQUEST = auto()
    DOCUMENT = auto()
    FIELD = auto()
    SEEN_IN = auto()
    RUN = auto()


_TYPES_AND_DEFAULTS = {
    ColumnKind.TEXT: (StringType(), ""),
    ColumnKind.OPTIONAL_TEXT: (StringType(), None),
    ColumnKind.TEXT_OR_BLANK: (StringType(), ""),
    ColumnKind.FLAG: (BooleanType(), False),
    ColumnKind.COUNT: (LongType(), 0),
    ColumnKind.TEXT_LIST: (ArrayType(StringType()), []),
}


@dataclass(frozen=True)
class ColumnSpec:
    """One inventory column. `json_key` and `default` are given only where they are unusual."""

    column: str
    kind: ColumnKind
    origin: ColumnOrigin
    json_key: str | None = None
    default: bool | str | None = None

    @property
    def key(self) -> str:
        return self.json_key or self.column

    @property
    def data_type(self) -> DataType:
        return _TYPES_AND_DEFAULTS[self.kind][0]

    def default_value(self) -> Column:
        """The value that stands in for a missing key."""
        value = (
            _TYPES_AND_DEFAULTS[self.kind][1] if self.default is None else self.default
        )
        return F.lit(value).cast(self.data_type.simpleString())


# The columns of layout 1.1.0, in output order.
COLUMN_SPECS = (
    ColumnSpec("project_name", ColumnKind.TEXT, ColumnOrigin.DOCUMENT),
    ColumnSpec("model_name", ColumnKind.TEXT, ColumnOrigin.REQUEST),
    ColumnSpec("explore_name", ColumnKind.TEXT, ColumnOrigin.DOCUMENT, "name"),
    ColumnSpec("field_name", ColumnKind.TEXT, ColumnOrigin.FIELD, "name"),
    ColumnSpec("category", ColumnKind.TEXT, ColumnOrigin.FIELD),
    ColumnSpec("field_type", ColumnKind.TEXT, ColumnOrigin.FIELD, "type"),
    ColumnSpec("is_numeric", ColumnKind.FLAG, ColumnOrigin.FIELD),
    ColumnSpec("is_timeframe", ColumnKind.FLAG, ColumnOrigin.FIELD),
    ColumnSpec("is_fiscal", ColumnKind.FLAG, ColumnOrigin.FIELD),
    ColumnSpec("is_filter", ColumnKind.FLAG, ColumnOrigin.FIELD),
    ColumnSpec("dynamic", ColumnKind.FLAG, ColumnOrigin.FIELD),
    ColumnSpec("label", ColumnKind.TEXT, ColumnOrigin.FIELD),
    ColumnSpec("label_short", ColumnKind.TEXT, ColumnOrigin.FIELD),
    ColumnSpec("description", ColumnKind.TEXT, ColumnOrigin.FIELD),
    ColumnSpec("view_name", ColumnKind.TEXT, ColumnOrigin.FIELD, "view"),
    ColumnSpec("view_label", ColumnKind.TEXT, ColumnOrigin.FIELD),
    ColumnSpec("original_view", ColumnKind.TEXT, ColumnOrigin.FIELD),
    ColumnSpec(
        "group_label", ColumnKind.TEXT_OR_BLANK, ColumnOrigin.FIELD, "field_group_label"
    ),
    ColumnSpec("hidden", ColumnKind.FLAG, ColumnOrigin.FIELD),
    ColumnSpec("sql", ColumnKind.OPTIONAL_TEXT, ColumnOrigin.FIELD),
    ColumnSpec("source_file", ColumnKind.TEXT, ColumnOrigin.FIELD),
    ColumnSpec("source_file_path", ColumnKind.TEXT, ColumnOrigin.FIELD),
    ColumnSpec("dimension_group", ColumnKind.OPTIONAL_TEXT, ColumnOrigin.FIELD),
    ColumnSpec("scope", ColumnKind.TEXT, ColumnOrigin.FIELD),
    ColumnSpec("primary_key", ColumnKind.FLAG, ColumnOrigin.FIELD),
    ColumnSpec("value_format", ColumnKind.OPTIONAL_TEXT, ColumnOrigin.FIELD),
    ColumnSpec("value_format_name", ColumnKind.OPTIONAL_TEXT, ColumnOrigin.FIELD),
    ColumnSpec("sortable", ColumnKind.FLAG, ColumnOrigin.FIELD, default=True),
    ColumnSpec("can_filter", ColumnKind.FLAG, ColumnOrigin.FIELD, default=True),
    ColumnSpec("suggest_dimension", ColumnKind.TEXT, ColumnOrigin.FIELD),
    ColumnSpec("suggest_explore", ColumnKind.TEXT, ColumnOrigin.FIELD),
    ColumnSpec("tags", ColumnKind.TEXT_LIST, ColumnOrigin.FIELD),
    ColumnSpec("times_used", ColumnKind.COUNT, ColumnOrigin.FIELD),
    ColumnSpec("seen_in_model_count", ColumnKind.COUNT, ColumnOrigin.SEEN_IN),
    ColumnSpec("seen_in_explore_count", ColumnKind.COUNT, ColumnOrigin.SEEN_IN),
    ColumnSpec("total_times_used", ColumnKind.COUNT, ColumnOrigin.SEEN_IN),
    ColumnSpec("seen_models", ColumnKind.TEXT_LIST, ColumnOrigin.SEEN_IN),
    ColumnSpec("seen_explores", ColumnKind.TEXT_LIST, ColumnOrigin.SEEN_IN),
    ColumnSpec("explore_label", ColumnKind.TEXT, ColumnOrigin.DOCUMENT, "label"),
    ColumnSpec(
        "explore_description",
        ColumnKind.OPTIONAL_TEXT,
        ColumnOrigin.DOCUMENT,
        "description",
    ),
    ColumnSpec(
        "explore_group_label",
        ColumnKind.OPTIONAL_TEXT,
        ColumnOrigin.DOCUMENT,
        "group_label",
    ),
    ColumnSpec("explore_hidden", ColumnKind.FLAG, ColumnOrigin.DOCUMENT, "hidden"),
    ColumnSpec(
        "explore_connection", ColumnKind.TEXT, ColumnOrigin.DOCUMENT, "connection_name"
    ),
    ColumnSpec(
        "explore_view_name", ColumnKind.TEXT, ColumnOrigin.DOCUMENT, "view_name"
    ),
    ColumnSpec("extracted_at", ColumnKind.TEXT, ColumnOrigin.RUN),
    ColumnSpec(
        "schema_version", ColumnKind.TEXT, ColumnOrigin.RUN, default=SCHEMA_VERSION
    ),
)


def get_specs_by_origin(*origins: ColumnOrigin) -> tuple[ColumnSpec, ...]:
    return tuple(attribute for attribute in COLUMN_SPECS if attribute.origin in origins)


def get_columns_by_origin(*origins: ColumnOrigin) -> tuple[str, ...]:
    return tuple(attribute.column for attribute in get_specs_by_origin(*origins))


def build_schema(columns: Iterable[str]) -> StructType:
    """The declared schema of the given inventory columns."""
    types = {attribute.column: attribute.data_type for attribute in COLUMN_SPECS}
    return StructType([StructField(column, types[column]) for column in columns])


# Layout 1.1.0 has every column. Layout 1.0.0, the plain record, lacks the seen-in columns.
INVENTORY_COLUMNS = get_columns_by_origin(*ColumnOrigin)
RECORD_COLUMNS = get_columns_by_origin(
    ColumnOrigin.REQUEST, ColumnOrigin.DOCUMENT, ColumnOrigin.FIELD, ColumnOrigin.RUN
)
SEEN_IN_COLUMNS = get_columns_by_origin(ColumnOrigin.SEEN_IN)
SEEN_IN_ARRAY_COLUMNS = tuple(
    a.column
    for a in get_specs_by_origin(ColumnOrigin.SEEN_IN)
    if a.kind is ColumnKind.TEXT_LIST
)
FIELD_COLUMNS = get_columns_by_origin(ColumnOrigin.FIELD)

INVENTORY_SCHEMA = build_schema(INVENTORY_COLUMNS)
RECORD_SCHEMA = build_schema(RECORD_COLUMNS)
