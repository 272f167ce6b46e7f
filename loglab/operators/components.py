"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Each
iteration roughly halves path lengths and never increases the number of edges.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglab.operators.joins import COLUMN_BYTES, ROW_BYTES, lookup_join
from loglab.session import truncate_lineage

BYTES_PER_EDGE = ROW_BYTES + 2 * COLUMN_BYTES


def build_edges_by_key(df: DataFrame, node_col: str, keys: Sequence[str]) -> DataFrame:
    """Build an edge from each node to the smallest node with the same non-null keys.

    This gives the same connectivity as linking all pairs within a key, with only one edge per row.
    """
    members = df.select(node_col, *keys).dropna()
    hubs = members.groupBy(*keys).agg(
        F.min(node_col).alias("_hub"), F.max(node_col).alias("_top")
    )
    return lookup_join(members, hubs.filter("_hub < _top").drop("_top"), keys).select(
        node_col, "_hub"
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` to `root`, the smallest node in its connected component.

    `edges` must have two integer columns. Nodes that are their own root are omitted.
    """
    endpoints = edges.toDF("a", "b").filter("a <> b")
    current_edges = truncate_lineage(
        endpoints.selectExpr("greatest(a, b) AS high", "least(a, b) AS low").distinct()
    )
    previous_stats = None
    while (stats := _compute_convergence_stats(current_edges)) != previous_stats:
        previous_stats = stats
        size_bytes = stats[0] * BYTES_PER_EDGE
        current_edges = truncate_lineage(
            _small_star(_large_star(current_edges, size_bytes), size_bytes)
        )
    return current_edges.toDF("node", "root")


def _compute_convergence_stats(edges: DataFrame) -> tuple:
    """Return the edge count and the sum of all endpoints. Any step that changes an edge lowers one of them."""
    return tuple(
        edges.selectExpr("count(*)", "sum(CAST(high AS DECIMAL(20)) + low)").first()
    )


def _with_parent(edges: DataFrame, endpoint_col: str, size_bytes: int) -> DataFrame:
    """Add `parent`, the smallest lower-numbered neighbour of each edge's `endpoint_col`, or null if none."""
    parents = edges.groupBy("high").agg(F.min("low")).toDF(endpoint_col, "parent")
    return lookup_join(edges, parents, [endpoint_col], "left", lookup_bytes=size_bytes)


def _large_star(edges: DataFrame, size_bytes: int) -> DataFrame:
    """Reconnect each node's larger neighbours to its parent."""
    return _with_parent(edges, "low", size_bytes).selectExpr(
        "high", "coalesce(parent, low) AS low"
    )


def _small_star(edges: DataFrame, size_bytes: int) -> DataFrame:
    """Reconnect each node's smaller neighbours to its parent, keeping its own edge to that parent."""
    with_parents = _with_parent(edges, "high", size_bytes)
    return with_parents.selectExpr(
        "if(low = parent, high, low) AS high", "parent AS low"
    ).distinct()
