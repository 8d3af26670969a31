"""Iterative graph algorithms over an edge table with the columns `source` and `target`.

The algorithms run to convergence, with no depth limit. Each iteration is materialized to shared
scratch storage, which keeps query plans short and limits recomputation after an executor failure
to one iteration.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldatlas.operators.joins import lookup, salted_join, union_with_side_flags
from fieldatlas.storage import AppendOnlyTable, compact_partitions, materialize

# Number of single-hop BFS steps before path doubling is attempted.
_STEPS_BEFORE_DOUBLING = 6

# Each path into a hub node joins with every path out of it, so keep the salt buckets small.
_HEADS_PER_SALT = 64


def shortest_paths(edges: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Return every reachable (`source`, `target`) pair, with its shortest path length as `depth`.

    The `within` columns partition the edges into independent graphs. A node on a cycle reaches
    itself. Uses path doubling, so a chain of n edges takes about log2(n) iterations.
    """
    direct_paths = (
        edges.select(*within, "source", "target")
        .distinct()
        .withColumn("depth", F.lit(1))
    )
    paths = AppendOnlyTable(direct_paths, "paths")
    depth = 1
    while not (longest_paths := _filter_by_depth(paths.last_part, depth)).isEmpty():
        paths.add(_extend_paths(paths.read(), longest_paths, within))
        depth *= 2
    return paths.read()


def bfs_distances(
    start: str, edges: DataFrame, max_extensions: int = 5_000_000
) -> DataFrame:
    """Return every other `node` reachable from `start`, with its shortest `distance`.

    The breadth-first search reads `edges` once per step, so pass a materialized table. A deep
    search doubles its stride whenever the required join yields at most `max_extensions` rows, and
    otherwise continues with its current stride.
    """
    forward_edges = edges.filter(F.col("target") != start)
    paths = forward_edges.select("source", "target", F.lit(1).alias("depth"))
    neighbours = (
        paths.filter(F.col("source") == start).select("target", "depth").distinct()
    )
    reached = AppendOnlyTable(neighbours, "reached")
    n_steps = level = stride = 1
    while not (frontier := _filter_by_depth(reached.last_part, level)).isEmpty():
        visited = reached.read()
        if n_steps >= _STEPS_BEFORE_DOUBLING:
            remaining_paths = paths.join(visited, "target", "left_anti")
            longest_paths = _filter_by_depth(remaining_paths, stride)
            if _count_extensions(remaining_paths, longest_paths) <= max_extensions:
                extended_paths = _extend_paths(remaining_paths, longest_paths)
                paths = materialize(
                    remaining_paths.unionByName(extended_paths), "jumps"
                )
                stride = stride * 2
        reached.add(
            paths.join(
                frontier.select(F.col("target").alias("source")), "source", "left_semi"
            )
            .groupBy("target")
            .agg((F.min("depth") + level).alias("depth"))
            .join(visited, "target", "left_anti")
        )
        n_steps, level = n_steps + 1, level + stride
    return reached.read().toDF("node", "distance")


def components(edges: DataFrame) -> DataFrame:
    """Map each non-root `node` to the `root` (smallest node) of its connected component.

    Edges are treated as undirected. Each iteration applies the large-star and small-star operations
    of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014), which converge in a
    polylogarithmic number of iterations.
    """

    def materialize_links(df: DataFrame) -> DataFrame:
        return materialize(compact_partitions(df), "links")

    endpoints = F.col("source"), F.col("target")
    ordered_endpoints = F.greatest(*endpoints).alias("source"), F.least(
        *endpoints
    ).alias("target")
    links = materialize_links(
        edges.filter(endpoints[0] != endpoints[1]).select(*ordered_endpoints).distinct()
    )
    while not _is_star_forest(links):
        links = materialize_links(_small_star(materialize_links(_large_star(links))))
    return links.select(F.col("source").alias("node"), F.col("target").alias("root"))


def _filter_by_depth(paths: DataFrame, depth: int) -> DataFrame:
    return paths.filter(F.col("depth") == depth)


def _extend_paths(
    paths: DataFrame, longest_paths: DataFrame, within: Sequence[str] = ()
) -> DataFrame:
    """Return the new shortest paths that extend `longest_paths`, up to twice their depth."""
    path_key = [*within, "source", "target"]
    heads = longest_paths.select(
        *within, "source", F.col("target").alias("via"), "depth"
    )
    tails = paths.withColumnsRenamed({"source": "via", "depth": "rest"})
    return (
        salted_join(heads, tails, *within, "via", rows_per_salt=_HEADS_PER_SALT)
        .groupBy(*path_key)
        .agg(F.min(F.col("depth") + F.col("rest")).alias("depth"))
        .join(paths, path_key, "left_anti")
    )


def _count_extensions(paths: DataFrame, longest_paths: DataFrame) -> float:
    """Count the rows that the join in `_extend_paths` would produce, without running it."""
    endpoints = union_with_side_flags(
        arrives=longest_paths.select(F.col("target").alias("via")),
        leaves=paths.select(F.col("source").alias("via")),
    )
    n_joined_rows = F.count_if("arrives").cast("double") * F.count_if("leaves")
    return (
        endpoints.groupBy("via")
        .agg(n_joined_rows.alias("n"))
        .agg(F.sum("n"))
        .first()[0]
        or 0
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node is either a root or has a single edge, to its root."""
    endpoints = union_with_side_flags(
        below=edges.select(F.col("source").alias("node")),
        above=edges.select(F.col("target").alias("node")),
    )
    not_converged = F.bool_or("below") & (F.count("*") > 1)
    return (
        endpoints.groupBy("node")
        .agg(not_converged.alias("unsettled"))
        .filter("unsettled")
        .isEmpty()
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours.

    Edges always point from the larger node to the smaller one.
    """
    min_neighbours = edges.groupBy(F.col("source").alias("target")).agg(
        F.min("target").alias("lowest")
    )
    joined = lookup(edges, min_neighbours, ["target"], "left")
    return joined.select(
        "source", F.coalesce("lowest", "target").alias("target")
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("source").agg(F.min("target").alias("lowest"))
    new_source = F.when(F.col("target") == F.col("lowest"), F.col("source")).otherwise(
        F.col("target")
    )
    return (
        lookup(edges, min_neighbours, ["source"])
        .select(new_source.alias("source"), F.col("lowest").alias("target"))
        .distinct()
    )
