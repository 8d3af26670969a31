"""Schema drift detection: compare parsed API specs with the reviewed baseline and each other."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldatlas.functions.json_values import prevent_pushdown, string_map_literal
from fieldatlas.operators.ranking import add_rank_and_group_size
from fieldatlas.operators.specs import SNAPSHOT_ORDER, filter_readable_specs
from fieldatlas.storage import cached

ADDED = "added"
REMOVED = "removed"
RETYPED = "retyped"
_COUNT_COLUMNS = ("n_added", "n_removed", "n_retyped")
_CHANGE_COLUMNS = ("change", "old_type", "new_type")

# A baseline describes a single spec, which has a few hundred paths.
_MAX_BASELINE_PATHS = 100_000


@dataclass(frozen=True)
class Baseline:
    """The reviewed API paths with their types and, where mapped, their inventory columns.

    The size is validated on load, so the baseline is safe to broadcast.
    """

    table: DataFrame
    types: dict[str, str]
    columns: dict[str, str]

    @classmethod
    def from_table(cls, table: DataFrame) -> Baseline:
        rows = table.take(_MAX_BASELINE_PATHS + 1)
        if len(rows) > _MAX_BASELINE_PATHS:
            raise ValueError(
                f"Over {_MAX_BASELINE_PATHS} paths cannot be the baseline of one API"
            )
        return cls(
            table,
            types={row.api_path: row.api_type for row in rows},
            columns={
                r.api_path: r.output_column for r in rows if r.output_column is not None
            },
        )


def field_mapping(specs: DataFrame, baseline: Baseline) -> DataFrame:
    """Return one row per readable spec and path, with the inventory column the path maps to."""
    paths = specs.select("spec_id", F.inline("paths"))
    mapping = F.broadcast(baseline.table.select("api_path", "output_column"))
    return paths.join(mapping, "api_path", "left").select(
        *paths.columns, "output_column"
    )


def schema_drift(
    specs: DataFrame, baseline: Baseline, keep: tuple[str, ...] = ()
) -> DataFrame:
    """Return one row per readable spec and drifted path, with the required versioning `action`.

    The action is `major` for a removed or retyped mapped path, `review` for a new path, and `none`
    otherwise.
    """
    return specs.select(*keep, "spec_id", F.inline(_diff_against_baseline(baseline)))


def drift_summary(specs: DataFrame, baseline: Baseline) -> DataFrame:
    """Return one row per spec with its change counts by type and the columns the changes break.

    The three counts and `broken_columns` are null for an unreadable spec.
    """

    def count_changes(change_type: str) -> Column:
        matching = F.filter("drift", lambda diff: diff["change"] == change_type)
        return F.array_size(matching).cast("long").alias(f"n_{change_type}")

    broken_columns = F.sort_array(
        F.array_distinct(F.array_compact("drift.output_column"))
    )
    return specs.withColumn(
        "drift", prevent_pushdown(_diff_against_baseline(baseline))
    ).select(
        "spec_id",
        "server_name",
        *map(count_changes, (ADDED, REMOVED, RETYPED)),
        broken_columns.alias("broken_columns"),
    )


def startup_statuses(specs: DataFrame, baseline: Baseline) -> DataFrame:
    """Return the startup status of each spec.

    The status is `unhealthy` if the spec is unreadable, `error` if it breaks a column, `warn` for
    any other drift, and `ok` otherwise.
    """
    status = (
        F.when(F.isnull("broken_columns"), "unhealthy")
        .when(F.array_size("broken_columns") > 0, "error")
        .when(_has_drift(), "warn")
        .otherwise("ok")
    )
    return drift_summary(specs, baseline).select(
        "server_name",
        "spec_id",
        status.alias("verdict"),
        *_COUNT_COLUMNS,
        "broken_columns",
    )


def drift_alerts(specs: DataFrame, baseline: Baseline) -> DataFrame:
    """Return one alert per unreadable or drifted spec, with its most severe action."""
    action = (
        F.when(F.isnull("broken_columns"), "unreadable")
        .when(F.array_size("broken_columns") > 0, "major")
        .when(F.col("n_added") > 0, "review")
        .when(_has_drift(), "none")
    )
    alerts = drift_summary(specs, baseline).select(
        "spec_id", "server_name", action.alias("action"), *_COUNT_COLUMNS
    )
    return alerts.filter(F.col("action").isNotNull())


def change_history(specs: DataFrame) -> DataFrame:
    """Return the changes between consecutive readable specs of each server.

    Uses a self-join on rank, because a window would put all specs of a busy server in one task.
    """
    versions = filter_readable_specs(specs).select(
        "server_name", *SNAPSHOT_ORDER, _path_type_map().alias("types")
    )
    with cached(versions):
        ranked = add_rank_and_group_size(
            versions, SNAPSHOT_ORDER, within=["server_name"]
        )
    previous = ranked.select(
        "server_name",
        (F.col("rank") + 1).alias("rank"),
        F.col("spec_id").alias("previous_spec_id"),
        F.col("types").alias("previous_types"),
    )
    return (
        ranked.join(previous.hint("merge"), ["server_name", "rank"])
        .select(
            "*", F.inline(_diff_path_types(F.col("previous_types"), F.col("types")))
        )
        .select(
            "spec_id", "api_path", "server_name", "previous_spec_id", *_CHANGE_COLUMNS
        )
    )


def _has_drift() -> Column:
    return F.greatest(*_COUNT_COLUMNS) > 0


def _path_type_map() -> Column:
    """Build a spec's path-to-type map, keeping the first occurrence if dotted names collide."""
    paths = F.col("paths.api_path")
    types = F.col("paths.api_type")
    unique_paths = F.array_distinct(paths)
    positions = F.transform(
        unique_paths, lambda path: F.array_position(paths, path).cast("int")
    )
    first_types = F.transform(positions, lambda position: F.element_at(types, position))
    has_duplicates = F.array_size(unique_paths) < F.array_size(paths)
    return F.map_from_arrays(
        unique_paths, F.when(has_duplicates, first_types).otherwise(types)
    )


def _diff_path_types(old_types: Column, new_types: Column) -> Column:
    def diff_path(path: Column, old: Column, new: Column) -> Column:
        change = (
            F.when(old.isNull(), ADDED).when(new.isNull(), REMOVED).otherwise(RETYPED)
        )
        diff = F.struct(
            path.alias("api_path"),
            change.alias("change"),
            old.alias("old_type"),
            new.alias("new_type"),
        )
        return F.when(~old.eqNullSafe(new), diff)

    return F.array_compact(
        F.map_values(F.map_zip_with(old_types, new_types, diff_path))
    )


def _diff_against_baseline(baseline: Baseline) -> Column:
    def with_action(diff: Column) -> Column:
        output_column = string_map_literal(baseline.columns)[diff["api_path"]]
        action = F.when(output_column.isNotNull(), "major").when(
            diff["change"] == ADDED, "review"
        )
        return diff.withField("output_column", output_column).withField(
            "action", action.otherwise("none")
        )

    return F.transform(
        _diff_path_types(string_map_literal(baseline.types), _path_type_map()),
        with_action,
    )
