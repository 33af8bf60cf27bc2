"""Connected components of a graph represented as an edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, greatest, least

from fieldlake.folders import materialize
from fieldlake.operators.joins import join_aggregates


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node is either a leaf with one edge to a lower node or has only incoming edges."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, points)")
    return (
        endpoints.groupBy("node")
        .agg((F.max("points") & (count("*") > 1)).alias("tangled"))
        .where("tangled")
        .isEmpty()
    )


def _contract(edges: DataFrame) -> DataFrame:
    """Reconnect each node's higher neighbours (large-star), then its lower ones (small-star), to its lowest one."""
    edges_with_min = join_aggregates(edges, edges, {"low": "high"}, lowest=F.min("low"))
    large_star = edges_with_min.select(
        "high", coalesce("lowest", "low").alias("low")
    ).distinct()
    large_star_with_min = join_aggregates(
        large_star, large_star, ["high"], lowest=F.min("low")
    )
    return large_star_with_min.selectExpr(
        "if(low = lowest, high, low) AS high", "lowest AS low"
    ).distinct()


def connected_components(
    edges: DataFrame, src: str, dst: str, checkpoint_dir: str
) -> DataFrame:
    """Return each `node` with its `component`, identified by its lowest node. Those lowest nodes are omitted.

    Uses alternating large-star and small-star contraction (Kiveris et al., "Connected Components in
    MapReduce and Beyond", 2014). A chain of n nodes takes about log n iterations, the edge count never grows,
    and no component is collected into one task. Each iteration is written under `checkpoint_dir`, which
    truncates the lineage and tolerates executor loss. The directory must outlive the result.
    """
    oriented_edges = edges.select(
        greatest(src, dst).alias("high"), least(src, dst).alias("low")
    )
    current = materialize(oriented_edges.where("high > low").distinct(), checkpoint_dir)
    while not _is_star_forest(current):
        current = materialize(_contract(current), checkpoint_dir)
    return current.toDF("node", "component")
