"""Connected components using the large-star/small-star algorithm of Kiveris et al. (SoCC 2014).

Each step links nodes to the smallest node in their neighborhood. This uses a min aggregation and a
join rather than adjacency lists, so high-degree nodes are safe, and a chain converges in O(log n) steps.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dishledger.operators.lookup import lookup
from dishledger.storage.scratch import materialize


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Given (`node`, `other`) edges, return each node with the smallest node of its component as `root`.

    Root nodes, including isolated nodes, are omitted from the result.
    """
    directed_edges = input_edges.filter("node != other").selectExpr(
        "greatest(node, other) AS node", "least(node, other) AS other"
    )
    edges = materialize(directed_edges.distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges.withColumnRenamed("other", "root")


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace the smaller endpoint of each edge with the smallest node in that endpoint's neighborhood."""
    min_neighbors = (
        edges.groupBy("node")
        .agg(F.expr("min(other) AS lowest"))
        .withColumnRenamed("node", "other")
    )
    return (
        lookup(edges, min_neighbors, ["other"])
        .selectExpr("node", "coalesce(lowest, other) AS other")
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and all its smaller neighbors to the smallest of them."""
    min_neighbors = edges.groupBy("node").agg(F.expr("min(other) AS lowest"))
    edges_with_min = lookup(edges, min_neighbors, ["node"], "inner")
    return edges_with_min.selectExpr(
        "IF(other = lowest, node, other) AS node", "lowest AS other"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has degree one."""
    endpoints = edges.selectExpr(
        "inline(array(struct(node, true AS points), struct(other AS node, false AS points)))"
    )
    return (
        endpoints.groupBy("node")
        .agg(F.expr("any(points) AND count(*) > 1 AS unsettled"))
        .filter("unsettled")
        .isEmpty()
    )
