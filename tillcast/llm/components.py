"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

The number of steps is logarithmic in the component size. No step collects a node's adjacency
list; each only aggregates the minimum neighbour.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.llm.tables import join_lookup, materialise


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node ID has degree one."""
    endpoints = edges.selectExpr(
        "inline(array(struct(high AS node, 1 AS down), struct(low AS node, 0 AS down)))"
    )
    return (
        endpoints.groupBy("node")
        .agg((F.max("down") * F.count("*")).alias("edges"))
        .filter("edges > 1")
        .isEmpty()
    )


def _with_min_neighbour(
    edges: DataFrame, node_col: str, neighbour_col: str
) -> DataFrame:
    """Add a ``least`` column with the minimum ID among each edge's ``node_col`` node and its neighbours."""
    min_neighbours = materialise(
        edges.groupBy(F.col("high").alias(node_col)).agg(F.min("low").alias("least"))
    )
    return join_lookup(
        edges, min_neighbours, [node_col], neighbour_col, "left"
    ).withColumn("least", F.coalesce("least", node_col))


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with the minimum node ID in its ``component``, omitting the minimum node itself.

    ``edges`` has two columns of node IDs. Edge direction, duplicate edges and self-loops are ignored.
    """
    oriented_edges = edges.select(
        F.greatest(*edges.columns).alias("high"), F.least(*edges.columns).alias("low")
    )
    edges = materialise(oriented_edges.filter("high > low").distinct())
    while not _is_star_forest(edges):
        large_star = _with_min_neighbour(edges, "low", "high").selectExpr(
            "high", "least AS low"
        )
        small_star = _with_min_neighbour(large_star, "high", "low").selectExpr(
            "explode(array(high, low)) AS high", "least AS low"
        )
        edges = materialise(small_star.filter("high > low").distinct())
    return edges.toDF("node", "component")
