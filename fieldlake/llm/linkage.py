"""Finds connected components of group members that match a pairwise predicate, without enumerating all pairs.

The result is equivalent to testing every pair in every group. However, pairs already known to be connected
are skipped, tasks return spanning trees, and large groups are split into tiles of bounded weight.

The first pass uses at most two groups per member and finds nearly all connections. The second pass resolves
the groups that still contain multiple components. A million near-duplicates therefore need only a few
million comparisons, spread over many tasks, regardless of how many groups they share.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    ceil,
    coalesce,
    col,
    count,
    explode,
    inline,
    lit,
    min_by,
    pmod,
    struct,
    when,
    xxhash64,
)

from fieldlake.folders import materialize
from fieldlake.llm.arrays import lengths_to_bounds, mark_run_starts
from fieldlake.llm.corpus import count_partitions
from fieldlake.operators.components import connected_components
from fieldlake.operators.joins import join_on, join_aggregates
from fieldlake.session import shuffle_partitions

# Takes the rows of a batch of tiles and returns a predicate on row index pairs. Pairs with the same left row are contiguous.
PairPredicateFactory = Callable[
    [pa.Table], Callable[[np.ndarray, np.ndarray], np.ndarray]
]

# Assigns `node`s to new groups, returning `group`, `node` and `weight`. Any two nodes that must be linked share a group.
Regroup = Callable[[DataFrame], DataFrame]

_TILES_PER_TASK = 16

# A group is skewed if the first pass leaves more than this fraction of a tile's weight outside its heaviest component.
_SKEW_THRESHOLD = 1 / 32

# Only groups that contain at least this fraction of a component are pooled, which bounds the number of groups per pool.
_POOLING_THRESHOLD = 0.1


def find_spanning_links(
    tiles: np.ndarray, predicate: Callable[[np.ndarray, np.ndarray], np.ndarray]
) -> np.ndarray:
    """Return a spanning forest of the matching pairs in each tile, as a 2 x N array of row indices.

    `tiles` holds each row's tile id, in sorted order. Runs a breadth-first search on all tiles in lockstep. Each
    step tests one row per tile against its unvisited rows, and a tile is finished when none remain.
    """
    rows = np.arange(len(tiles))
    visited = np.zeros(len(tiles), bool)
    links = [np.zeros((2, 0), np.int64)]
    while len(rows):
        is_head = mark_run_starts(tiles[rows])
        tile_indices = np.cumsum(is_head) - 1
        is_candidate = ~is_head & ~visited[rows]
        pairs = np.stack(
            [rows[is_head][tile_indices[is_candidate]], rows[is_candidate]]
        )
        links.append(pairs[:, predicate(*pairs)])
        visited[links[-1][1]] = True
        has_unvisited = np.bincount(tile_indices, ~is_head & ~visited[rows]) > 0
        is_active = ~is_head & has_unvisited[tile_indices]
        rows = rows[is_active][
            np.argsort((2 * tile_indices + ~visited[rows])[is_active], kind="stable")
        ]
    return np.concatenate(links, axis=1)


def to_star_links(links: np.ndarray) -> np.ndarray:
    """Rewrite links as star graphs, in which each node links directly to the smallest node of its component."""
    nodes, endpoints = np.unique(links, return_inverse=True)
    endpoints = endpoints.reshape(links.shape)
    parent = np.arange(len(nodes))
    while (parent[endpoints[0]] != parent[endpoints[1]]).any():
        np.minimum.at(
            parent, parent[endpoints].max(axis=0), parent[endpoints].min(axis=0)
        )
        while (parent[parent] != parent).any():
            parent = parent[parent]
    return np.stack([nodes, nodes[parent]])[:, nodes != nodes[parent]]


def iter_tile_batches(
    batches: Iterator[pa.RecordBatch], weight: int
) -> Iterator[pa.Table]:
    """Rebatch rows sorted by tile into tables with a total weight of about `weight`, never splitting a tile."""
    buffer = None
    for batch in batches:
        buffer = pa.Table.from_batches(
            [batch] if buffer is None else [*buffer.to_batches(), batch]
        )
        tile_starts = np.flatnonzero(mark_run_starts(buffer["tile"].to_numpy()))
        batch_starts = tile_starts[
            mark_run_starts(
                lengths_to_bounds(buffer["weight"].to_numpy())[tile_starts] // weight
            )
        ]
        yield from (
            buffer[start:end] for start, end in zip(batch_starts, batch_starts[1:])
        )
        buffer = buffer[batch_starts.max(initial=0) :]
    if buffer:
        yield buffer


def _link_tiles(
    places: DataFrame,
    items: DataFrame,
    test: PairPredicateFactory,
    tile_weight: int,
    weight: int,
) -> DataFrame:
    """Return links between components that have a matching pair in some tile.

    `places` holds the tile assignments (`tile`, `node`, `weight`, `component`), with a total weight of about `weight`.
    """

    def link_rows(rows: pa.Table) -> pa.RecordBatch:
        component_ids = rows["component"].to_numpy()
        predicate = test(rows)

        def are_connected(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            connected = component_ids[left] == component_ids[right]
            connected[~connected] = predicate(left[~connected], right[~connected])
            return connected

        star_links = to_star_links(
            component_ids[find_spanning_links(rows["tile"].to_numpy(), are_connected)]
        )
        return pa.record_batch(list(star_links), ["node", "component"])

    def link_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(link_rows, iter_tile_batches(batches, tile_weight))

    n_partitions = max(
        count_partitions(weight, _TILES_PER_TASK * tile_weight),
        shuffle_partitions(places.sparkSession),
    )
    tiles = (
        join_on(places, items, ["node"])
        .repartition(n_partitions, "tile")
        .sortWithinPartitions("tile", "node")
    )
    return tiles.mapInArrow(link_partition, "node long, component long")


def _select_initial_groups(members: DataFrame, tile_weight: int) -> DataFrame:
    """Select each node's heaviest group, plus one of its large groups at random.

    Near-duplicates belong to many groups, but not all to the same ones. The random group connects their
    partial components, which the second pass would otherwise compare block by block.
    """
    group = struct("group_weight", "group")
    random_key = when(col("group_weight") > tile_weight, xxhash64("node", "group"))
    selected_groups = array_distinct(
        array_compact(array(F.max(group), min_by(group, random_key)))
    )
    return (
        members.groupBy("node", "weight")
        .agg(selected_groups.alias("groups"))
        .select("node", "weight", inline("groups"))
    )


def _build_initial_tiles(members: DataFrame, tile_weight: int) -> DataFrame:
    """Build one tile per small group. Hash members of large groups to two tiles, so components merge across tiles."""
    n_blocks = ceil(col("group_weight") / tile_weight)
    block_ids = array(
        *(pmod(xxhash64("group", "node", lit(salt)), n_blocks) for salt in range(2))
    )
    assignments = members.withColumn("block", explode(array_distinct(block_ids)))
    return assignments.selectExpr(
        "xxhash64(group, block) AS tile", "node", "weight", "node AS component"
    )


def with_components(df: DataFrame, components: DataFrame) -> DataFrame:
    """Add the `component` of each row's `node`, defaulting to the node itself if it is not in `components`."""
    return join_on(df, components, ["node"], "left").withColumn(
        "component", coalesce("component", "node")
    )


def _find_unresolved_groups(labelled: DataFrame) -> DataFrame:
    """Return groups with multiple components: the `heaviest` one, its weight (`settled`) and the remaining weight (`open`)."""
    component_weights = labelled.groupBy("group", "component").agg(
        F.sum("weight").alias("weight")
    )
    groups = component_weights.groupBy("group").agg(
        F.max(struct("weight", "component"))["component"].alias("heaviest"),
        F.max("weight").alias("settled"),
        (F.sum("weight") - F.max("weight")).alias("open"),
    )
    return groups.where("open > 0")


def _build_remaining_tiles(labelled: DataFrame, block_weight: int) -> DataFrame:
    """Build tiles that cover every pair in a group, except pairs within its heaviest component.

    The heaviest component is hashed to the group's last blocks and all other members to the first. A tile is two blocks.
    """
    block_counts = {
        name: ceil(col(name) / block_weight) for name in ("open", "settled")
    }
    blocked = join_on(
        labelled, _find_unresolved_groups(labelled).withColumns(block_counts), ["group"]
    ).selectExpr(
        "*",
        "if(component = heaviest, open + pmod(xxhash64(node), settled), pmod(xxhash64(node), open)) AS block",
        "if(component = heaviest, open, open + settled) AS partners",
    )
    paired = blocked.selectExpr(
        "*", "explode(array_remove(sequence(0L, partners - 1), block)) AS partner"
    )
    tile_expr = (
        "xxhash64(group, least(block, partner), greatest(block, partner)) AS tile"
    )
    return paired.selectExpr(tile_expr, "node", "weight", "component")


def _build_pooled_tiles(
    members: DataFrame, components: DataFrame, tile_weight: int, folder: str
) -> DataFrame:
    """Like `_build_remaining_tiles`, for overlapping groups. Groups dominated by the same component are merged first.

    Otherwise a few nodes outside a large component would cause it to be tiled once for every group it dominates.
    """
    labelled = with_components(members, components)
    groups = join_aggregates(
        _find_unresolved_groups(labelled),
        components,
        {"heaviest": "component"},
        size=count("*"),
    )
    is_dominated = f"(settled >= greatest(2, open, {_POOLING_THRESHOLD} * size))"
    fits_in_tile = f"NOT {is_dominated} AND open + settled <= {tile_weight} AS fits"
    pools = groups.selectExpr(
        "group", f"if({is_dominated}, xxhash64(heaviest), group) AS pool", fits_in_tile
    )
    pooled = join_on(labelled, pools, ["group"]).selectExpr(
        "pool AS group", "node", "weight", "component", "fits"
    )
    pooled = materialize(pooled.distinct(), folder)
    single_tile_groups = pooled.where("fits").selectExpr(
        "group AS tile", "node", "weight", "component"
    )
    return single_tile_groups.union(
        materialize(
            _build_remaining_tiles(pooled.where("NOT fits"), tile_weight // 2), folder
        )
    )


def _regroup_skewed(
    members: DataFrame,
    components: DataFrame,
    regroup: Regroup,
    tile_weight: int,
    folder: str,
) -> DataFrame:
    """Replace skewed groups using `regroup`, to avoid an all-pairs comparison of unrelated members."""
    threshold = tile_weight * _SKEW_THRESHOLD
    unresolved_groups = _find_unresolved_groups(
        with_components(members.where(col("group_weight") > threshold), components)
    )
    skewed_groups = materialize(
        unresolved_groups.where(col("open") > threshold).select("group"), folder
    )
    if skewed_groups.isEmpty():
        return members
    regrouped = regroup(
        join_on(members, skewed_groups, ["group"], "left_semi")
        .select("node")
        .distinct()
    )
    non_skewed = join_on(members, skewed_groups, ["group"], "left_anti")
    return materialize(
        non_skewed.select("group", "node", "weight").unionByName(regrouped), folder
    )


def find_group_components(
    members: DataFrame,
    items: DataFrame,
    test: PairPredicateFactory,
    tile_weight: int,
    folder: str,
    *,
    overlapping: bool,
    regroup: Regroup | None = None,
) -> DataFrame:
    """Return each non-root `node` with its `component`, the smallest node reachable through matching pairs.

    Args:
        members: distinct (`group`, `node`) pairs of longs, with the node's `weight` (from 1 to half of
            `tile_weight`) and the `group_weight`.
        items: one row per `node`, with the columns that `test` reads.
        folder: directory for intermediate tables and the result.
        overlapping: whether a node may belong to multiple groups.
        regroup: with `overlapping`, a more selective grouping for the members of skewed groups.
    """
    total_weight, max_group_weight = (
        members.agg(F.sum("weight"), F.max("group_weight")).fillna(0).first()
    )
    initial_members = (
        _select_initial_groups(members, tile_weight) if overlapping else members
    )
    links = _link_tiles(
        _build_initial_tiles(initial_members, tile_weight),
        items,
        test,
        tile_weight,
        total_weight,
    )
    components = connected_components(links, "node", "component", folder)
    if not overlapping and max_group_weight <= tile_weight:
        return components
    if overlapping:
        members = (
            _regroup_skewed(members, components, regroup, tile_weight, folder)
            if regroup
            else members
        )
        remaining_tiles = _build_pooled_tiles(members, components, tile_weight, folder)
    else:
        large_groups = with_components(
            members.where(col("group_weight") > tile_weight), components
        )
        remaining_tiles = materialize(
            _build_remaining_tiles(large_groups, tile_weight // 2), folder
        )
    if not (total_weight := remaining_tiles.agg(F.sum("weight")).first()[0]):
        return components
    merged = connected_components(
        _link_tiles(remaining_tiles, items, test, tile_weight, total_weight),
        "node",
        "component",
        folder,
    )
    relabelled = with_components(components.toDF("member", "node"), merged).select(
        "member", "component"
    )
    return merged.union(relabelled)
