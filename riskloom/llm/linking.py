"""Find connected components within groups of any size, without enumerating all pairs.

Members are compared in tiles of bounded size, and each tile emits only a spanning forest. A group
too large for one tile is split into chunks, with a few pivots replicated to every chunk. Members of
the group's largest component need no further comparison with each other. Only the remaining,
unmatched members are then compared with every chunk, so a large cluster of near-duplicates takes
linear work and no connectivity is lost. A group with many unmatched members would take quadratic
work, so it is passed to the caller's fallback if one is provided.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.documents import get_shuffle_partitions, working_table
from riskloom.operators.components import connected_components
from riskloom.operators.joins import lookup_join
from riskloom.scratch import coalesce_to_cores

# Takes payloads and a count n; returns the first n rows of their boolean adjacency matrix.
LinkFunction = Callable[[pa.ChunkedArray, int], np.ndarray]

_PIVOTS = 8
_PIVOT, _PROBE, _PASSIVE = range(3)


def components_within_groups(
    members: DataFrame,
    linked: LinkFunction,
    fallback_fn: Callable[[DataFrame], DataFrame] | None = None,
    max_unmatched_tiles: int = 2,
) -> DataFrame:
    """Return the ``connected_components`` of the edges between nodes in the same group.

    ``members`` has the columns ``group``, ``node``, ``payload`` and ``share``, the fraction of a tile
    that the row occupies. It is read several times and should be materialized.

    ``fallback_fn`` receives the members of groups whose unmatched nodes fill more than
    ``max_unmatched_tiles`` tiles. It must return node pairs that connect at least all linked nodes.
    """
    group_sizes = members.groupBy("group").agg(
        _required_tile_count("n_chunks"), F.count("*").alias("n_members")
    )
    large_groups = working_table(coalesce_to_cores(group_sizes.filter("n_chunks > 1")))
    if large_groups.isEmpty():
        tiles = members.withColumns({"tile": F.lit(0), "role": F.lit(_PROBE)})
        return connected_components(
            working_table(_forests(tiles, linked)).select("node", "root")
        )

    forests = working_table(
        _forests(_chunks_with_pivots(members, large_groups), linked)
    )
    edges = forests.select("node", "root")
    large_group_members = lookup_join(members, large_groups, ["group"])
    unmatched = large_group_members.join(
        _find_largest_components(forests, large_groups), ["group", "node"], "left_anti"
    )
    unmatched = working_table(coalesce_to_cores(unmatched))
    partition_counts = working_table(
        coalesce_to_cores(
            unmatched.groupBy("group").agg(_required_tile_count("n_parts"))
        )
    )
    use_fallback = (F.col("n_parts") > max_unmatched_tiles) & F.lit(
        fallback_fn is not None
    )
    fallback_groups = partition_counts.filter(use_fallback)
    tiled_groups = partition_counts.filter(~use_fallback)
    if not fallback_groups.isEmpty():
        edges = edges.union(
            fallback_fn(lookup_join(members, fallback_groups, ["group"], "left_semi"))
        )
    if not tiled_groups.isEmpty():
        tiles = _tile_unmatched_nodes(unmatched, large_group_members, tiled_groups)
        edges = edges.union(
            working_table(_forests(tiles, linked)).select("node", "root")
        )
    return connected_components(edges)


def _required_tile_count(name: str) -> Column:
    return F.ceil(F.sum(F.least("share", F.lit(1.0)))).alias(name)


def _node_partition(count: Column | str) -> Column:
    return F.pmod(F.xxhash64("node"), count)


def _all_partitions(count: Column) -> Column:
    return F.sequence(F.lit(0), count - 1)


def _chunks_with_pivots(members: DataFrame, large_groups: DataFrame) -> DataFrame:
    n_chunks = F.coalesce("n_chunks", F.lit(1))
    is_pivot = F.pmod(F.xxhash64("group", "node"), "n_members") < _PIVOTS
    chunk_ids = F.when(is_pivot, _all_partitions(n_chunks)).otherwise(
        F.array(_node_partition(n_chunks))
    )
    return lookup_join(members, large_groups, ["group"], "left").withColumns(
        {
            "role": F.when(is_pivot, _PIVOT).otherwise(_PROBE),
            "tile": F.explode(chunk_ids),
        }
    )


def _find_largest_components(forests: DataFrame, large_groups: DataFrame) -> DataFrame:
    large_group_forests = lookup_join(forests, large_groups, ["group"], "left_semi")
    component_sizes = coalesce_to_cores(
        large_group_forests.groupBy("group", "root").count()
    )
    largest_components = component_sizes.groupBy("group").agg(
        F.max(F.struct("count", "root"))["root"].alias("root")
    )
    return lookup_join(
        large_group_forests,
        coalesce_to_cores(largest_components),
        ["group", "root"],
        "left_semi",
    )


def _tile_unmatched_nodes(
    unmatched: DataFrame, members: DataFrame, partition_counts: DataFrame
) -> DataFrame:
    def assign_tiles(
        df: DataFrame, role: int, partition_id: Column, chunk_id: Column
    ) -> DataFrame:
        assigned = lookup_join(df, partition_counts, ["group"]).withColumns(
            {"part": partition_id, "chunk": chunk_id}
        )
        return assigned.withColumns(
            {"role": F.lit(role), "tile": F.expr("part * n_chunks + chunk")}
        )

    probes = assign_tiles(
        unmatched,
        _PROBE,
        _node_partition("n_parts"),
        F.explode(_all_partitions(F.col("n_chunks"))),
    )
    targets = assign_tiles(
        members,
        _PASSIVE,
        F.explode(_all_partitions(F.col("n_parts"))),
        _node_partition("n_chunks"),
    )
    return probes.unionByName(targets)


def _forests(tiles: DataFrame, linked: LinkFunction) -> DataFrame:
    """Return each ``node`` with an edge in a tile, and its component's first node there as ``root``."""

    def build_spanning_forest(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by([("role", "ascending"), ("node", "ascending")])
        n_probes = int((tile["role"].to_numpy() != _PASSIVE).sum())
        adjacency = np.zeros((len(tile), len(tile)), bool)
        adjacency[:n_probes] = linked(tile["payload"], n_probes)
        np.fill_diagonal(adjacency, False)
        roots = _find_component_roots(adjacency | adjacency.T)
        connected_indices = np.flatnonzero(roots >= 0)
        root_nodes = tile["node"].take(roots[connected_indices])
        return (
            tile.select(["group", "node"])
            .take(connected_indices)
            .append_column("root", root_nodes)
        )

    schema = tiles.select("group", "node", F.col("node").alias("root")).schema
    tile_members = tiles.select("group", "tile", "role", "node", "payload")
    # Tiles are compute-heavy for their size, so set the partition count to prevent AQE coalescing.
    repartitioned = tile_members.repartition(
        get_shuffle_partitions(tiles.sparkSession), "group", "tile"
    )
    return repartitioned.groupBy("group", "tile").applyInArrow(
        build_spanning_forest, schema
    )


def _find_component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Return the lowest index in each node's component (-1 if isolated), by breadth-first search."""
    roots = np.full(len(adjacency), -1)
    for root in np.flatnonzero(adjacency.any(axis=1)).tolist():
        frontier = [root] if roots[root] < 0 else []
        while len(frontier):
            roots[frontier] = root
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (roots < 0))
    return roots
