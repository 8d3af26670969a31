"""SCD Type 2 history of field definitions: each explore's field versions and validity periods."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fieldatlas.layout import EXPLORE_KEY, RECORD_COLUMNS, build_schema
from fieldatlas.operators.joins import lookup, union_with_side_flags
from fieldatlas.operators.ranking import add_rank_and_group_size
from fieldatlas.operators.records import (
    use_requested_explore_name,
    build_field_records,
    is_first_of_response,
    is_record,
)
from fieldatlas.operators.responses import deduplicate_responses
from fieldatlas.operators.validation import validate_documents, is_valid
from fieldatlas.sources.commits import KeyedTable
from fieldatlas.storage import materialize

# Usage counts and run metadata change constantly, so they do not trigger a new version.
VERSION_COLUMNS = tuple(
    column
    for column in RECORD_COLUMNS
    if column not in (*EXPLORE_KEY, "times_used", "extracted_at", "schema_version")
)

_SPAN_KEY = (*EXPLORE_KEY, "span")
_VALID_FROM_COLUMNS = ("valid_from", "from_fetch_id")
_VALID_TO_COLUMNS = ("valid_to", "to_fetch_id")
_METADATA_SCHEMA = (
    "version binary, valid_from timestamp_ntz, from_fetch_id bigint,"
    " valid_to timestamp_ntz, to_fetch_id bigint"
)
_ISO_UTC_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'+00:00'"}

# Explores with more rows than this are salted across tasks to limit skew.
_ROWS_PER_SHARE = 20_000


class FieldHistory:
    """An SCD Type 2 table in `folder` with one row per explore, field version and validity period.

    An explore's *states* are its initial inventory rows followed by its valid responses in time
    order. The table also records each response state as a row with a null version. This lets a
    late-arriving response be placed in order and split the periods it contradicts, and makes
    reloading a response idempotent. Each load is a single commit that updates only the affected
    explores.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        fields = [
            *build_schema([*EXPLORE_KEY, *VERSION_COLUMNS]),
            *StructType.fromDDL(_METADATA_SCHEMA),
        ]
        self._table = KeyedTable(spark, folder, StructType(fields), EXPLORE_KEY)

    def start(self, inventory: DataFrame) -> None:
        """Seed the history with an open period per version in `inventory`. No-op if initialized."""
        if not self._table.commits():
            versions = _with_shuffle_key(
                inventory.select(*EXPLORE_KEY, *VERSION_COLUMNS)
            )
            versions = versions.repartition("share").distinct()
            null_bounds = dict.fromkeys(
                _VALID_FROM_COLUMNS + _VALID_TO_COLUMNS, F.lit(None)
            )
            rows = versions.withColumns({"version": _version_hash(), **null_bounds})
            self._table.replace_all(rows.to(self._table.schema.toNullable()))

    def load(self, responses: DataFrame) -> None:
        """Merge the valid documents in `responses` into the history, including late arrivals."""
        documents = validate_documents(deduplicate_responses(responses)).filter(
            is_valid()
        )
        records = use_requested_explore_name(
            build_field_records(documents, placeholders=True)
        ).withColumnsRenamed({"fetched_at": "valid_from", "fetch_id": "from_fetch_id"})
        records = records.select(
            *EXPLORE_KEY, *_VALID_FROM_COLUMNS, "position", *VERSION_COLUMNS
        )
        records = materialize(records, "arrivals")
        incoming_states = records.filter(is_first_of_response()).select(
            *EXPLORE_KEY, *_VALID_FROM_COLUMNS
        )
        affected_keys = materialize(
            incoming_states.select(*EXPLORE_KEY).distinct(), "touched"
        )
        existing = self._table.read_keys(affected_keys).withColumn(
            "is_period", F.isnotnull("version")
        )
        existing = materialize(existing.drop("version"), "held")

        states = _number_states(
            existing.filter(~F.col("is_period")).select(
                *EXPLORE_KEY, *_VALID_FROM_COLUMNS
            ),
            incoming_states,
        )
        periods = existing.filter("is_period").withColumn(
            "span", _span_id("to_fetch_id")
        )
        incoming_versions = records.filter(is_record()).withColumn(
            "span", _span_id("from_fetch_id")
        )
        spans = periods.select(*_SPAN_KEY, "from_fetch_id", "to_fetch_id").distinct()
        intervals = materialize(
            _pieces(_build_span_deltas(spans, states), states), "pieces"
        )
        columns = (*_SPAN_KEY, *VERSION_COLUMNS)
        versions = _with_shuffle_key(
            periods.select(*columns).union(incoming_versions.select(*columns))
        )
        updated_periods = _merge_adjacent_intervals(
            _split_versions_by_interval(versions, intervals)
        )
        rows = updated_periods.unionByName(states, allowMissingColumns=True)
        self._table.replace_keys(affected_keys, rows, n_replaced=existing.count())

    def read(self) -> DataFrame:
        """Return all periods. `valid_from` is null for seeded rows, `valid_to` for current ones."""
        formatted_timestamps = {
            name: _format_timestamp(name) for name in ("valid_from", "valid_to")
        }
        return self._periods().withColumns(formatted_timestamps)

    def as_of(self, timestamp: datetime) -> DataFrame:
        """Return each explore's field versions as of a UTC timestamp."""
        as_of_ts = F.lit(timestamp.isoformat()).cast("timestamp_ntz")
        is_outside_period = (F.col("valid_from") > as_of_ts) | (
            F.col("valid_to") <= as_of_ts
        )
        return (
            self._periods()
            .filter(~is_outside_period.eqNullSafe(True))
            .select(*EXPLORE_KEY, *VERSION_COLUMNS)
        )

    def _periods(self) -> DataFrame:
        periods = self._table.read().filter(F.isnotnull("version"))
        return periods.select(
            *EXPLORE_KEY, *VERSION_COLUMNS, *_VALID_FROM_COLUMNS, *_VALID_TO_COLUMNS
        )


def _version_hash() -> Column:
    return F.unhex(F.sha2(F.to_json(F.struct(*VERSION_COLUMNS)), 256))


def _span_id(end_fetch_id_col: str) -> Column:
    """Build a span ID from a period's start and end fetch IDs, or one response's fetch ID twice.

    A load applies the same intervals to all versions in a span.
    """
    return F.array("from_fetch_id", end_fetch_id_col).cast("string")


def _with_shuffle_key(versions: DataFrame) -> DataFrame:
    """Add the shuffle key `share`: a hash of the explore key, salted for large explores.

    Identical versions within an explore get the same key. An explore's rows are similar, so
    colocating them greatly improves compression in shuffles and files.
    """
    large_explores = (
        versions.groupBy(*EXPLORE_KEY).count().filter(F.col("count") > _ROWS_PER_SHARE)
    )
    salt = F.pmod(
        F.xxhash64(*VERSION_COLUMNS), F.ceil(F.col("count") / _ROWS_PER_SHARE)
    )
    with_counts = lookup(versions, F.broadcast(large_explores), EXPLORE_KEY, "left")
    return with_counts.withColumn("share", F.xxhash64(*EXPLORE_KEY, salt)).drop("count")


def _format_timestamp(column_name: str) -> Column:
    """Format a timestamp column as an ISO 8601 string in UTC.

    Avoids `date_format`, which uses the session time zone and shifts times that fall in a DST gap.
    """
    return F.when(
        F.isnotnull(column_name), F.to_csv(F.struct(column_name), _ISO_UTC_OPTIONS)
    )


def _number_states(existing_states: DataFrame, incoming_states: DataFrame) -> DataFrame:
    """Number each explore's responses from 1 as `state`; `n_new` is a running count of new ones."""
    combined = union_with_side_flags(known=existing_states, arrived=incoming_states)
    states = combined.groupBy(*EXPLORE_KEY, *_VALID_FROM_COLUMNS).agg(
        F.bool_and("arrived").alias("is_new")
    )
    numbered = add_rank_and_group_size(
        states, _VALID_FROM_COLUMNS, EXPLORE_KEY
    ).withColumnRenamed("rank", "state")
    ranked_by_is_new = add_rank_and_group_size(
        numbered.drop("group_size"), ["state"], [*EXPLORE_KEY, "is_new"]
    )
    n_new = F.when(F.col("is_new"), F.col("rank")).otherwise(
        F.col("state") - F.col("rank")
    )
    return materialize(
        ranked_by_is_new.withColumn("n_new", n_new).drop("rank", "group_size"), "states"
    )


def _build_span_deltas(spans: DataFrame, states: DataFrame) -> DataFrame:
    """Encode each span's validity as deltas: +1 at a `state` where it starts, -1 where it ends.

    An existing span has deltas at its bounds, plus a gap for each new state within it. A new
    state's span covers only that state. Opposite deltas at the same state cancel out.
    """
    new_states = states.filter("is_new")

    def build_bound_lookup(fetch_id_col: str, alias: str) -> DataFrame:
        positions = states.select(
            *EXPLORE_KEY, "from_fetch_id", F.struct("state", "n_new")
        )
        return positions.toDF(*EXPLORE_KEY, fetch_id_col, alias)

    def explode_deltas(
        df: DataFrame, start_state: Column, end_state: Column
    ) -> DataFrame:
        deltas = F.explode(F.create_map(F.lit(1), start_state, F.lit(-1), end_state))
        return df.select(*_SPAN_KEY, deltas.alias("step", "state"))

    span_bounds = lookup(
        spans,
        build_bound_lookup("from_fetch_id", "first"),
        [*EXPLORE_KEY, "from_fetch_id"],
        "left",
    )
    span_bounds = lookup(
        span_bounds,
        build_bound_lookup("to_fetch_id", "after"),
        [*EXPLORE_KEY, "to_fetch_id"],
        "left",
    )
    span_bounds = lookup(
        span_bounds,
        states.groupBy(*EXPLORE_KEY).agg(F.max("n_new").alias("all_new")),
        EXPLORE_KEY,
    )
    min_new_rank = F.coalesce("first.n_new", F.lit(0)) + 1
    max_new_rank = F.coalesce("after.n_new", "all_new")
    new_ranks = F.explode(
        F.when(min_new_rank <= max_new_rank, F.sequence(min_new_rank, max_new_rank))
    )
    gaps = span_bounds.select(*_SPAN_KEY, new_ranks.alias("n_new")).join(
        new_states, [*EXPLORE_KEY, "n_new"]
    )
    new_spans = new_states.withColumn("span", _span_id("from_fetch_id"))

    state = F.col("state")
    return (
        explode_deltas(
            span_bounds, F.coalesce("first.state", F.lit(0)), F.col("after.state")
        )
        .union(explode_deltas(gaps, state + 1, state))
        .union(explode_deltas(new_spans, state, state + 1))
        .filter(state.isNotNull())
        .groupBy(*_SPAN_KEY, "state")
        .agg(F.sum("step").alias("step"))
        .filter(F.col("step") != 0)
    )


def _pieces(deltas: DataFrame, states: DataFrame) -> DataFrame:
    """Pair each +1 delta with the next -1 (`after`) into an interval, and add validity bounds."""
    next_state = F.lead("state").over(Window.partitionBy(*_SPAN_KEY).orderBy("state"))
    intervals = (
        deltas.withColumn("after", next_state).filter(F.col("step") > 0).drop("step")
    )
    state_lookup = states.select(*EXPLORE_KEY, "state", *_VALID_FROM_COLUMNS)
    # A gap at the last state produces a +1 delta at a state that does not exist yet.
    state_exists = (F.col("state") == 0) | F.isnotnull("from_fetch_id")
    with_start = lookup(
        intervals, state_lookup, [*EXPLORE_KEY, "state"], "left"
    ).filter(state_exists)
    return lookup(
        with_start,
        state_lookup.toDF(*EXPLORE_KEY, "after", *_VALID_TO_COLUMNS),
        [*EXPLORE_KEY, "after"],
        "left",
    )


def _split_versions_by_interval(versions: DataFrame, intervals: DataFrame) -> DataFrame:
    """Return one row per version and interval of its span, partitioned by `share`.

    Joining on span would shuffle the wide rows again. Instead, each span's intervals are collected
    into one header row per `share`, which sorts before the versions and is forward-filled.
    """
    interval = F.struct("state", "after", *_VALID_FROM_COLUMNS, *_VALID_TO_COLUMNS)
    intervals_by_span = intervals.groupBy(*_SPAN_KEY).agg(
        F.collect_list(interval).alias("pieces")
    )
    header_rows = lookup(
        versions.select("share", *_SPAN_KEY).distinct(), intervals_by_span, _SPAN_KEY
    )
    header_first_window = Window.partitionBy("share", *_SPAN_KEY).orderBy(
        F.isnull("pieces")
    )
    running_window = header_first_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        versions.unionByName(header_rows, allowMissingColumns=True)
        .repartition("share")
        .withColumn("own_pieces", F.first("pieces").over(running_window))
        .filter(F.isnull("pieces"))
        .select("share", *EXPLORE_KEY, *VERSION_COLUMNS, F.inline("own_pieces"))
    )


def _merge_adjacent_intervals(intervals: DataFrame) -> DataFrame:
    """Merge each version's adjacent or duplicate intervals into periods (gaps and islands)."""
    version_window = Window.partitionBy(
        "share", *EXPLORE_KEY, "field_name", "version"
    ).orderBy("state")
    merges_with_previous = (
        F.lag("after").over(version_window) >= F.col("state")
    ).eqNullSafe(True)
    merges_with_next = (
        F.lead("state").over(version_window) <= F.col("after")
    ).eqNullSafe(True)
    running_window = version_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        intervals.withColumn("version", _version_hash())
        .withColumns(
            {
                "opening": F.when(
                    ~merges_with_previous, F.struct(*_VALID_FROM_COLUMNS)
                ),
                "is_last": ~merges_with_next,
            }
        )
        .withColumn("opening", F.last("opening", ignorenulls=True).over(running_window))
        .filter("is_last")
        .select(
            *EXPLORE_KEY, *VERSION_COLUMNS, "version", "opening.*", *_VALID_TO_COLUMNS
        )
    )
