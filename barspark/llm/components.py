"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

Each step is a partial aggregation followed by a join against one row per node, so no task collects
a node's adjacency list and the edge count never grows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barspark.runtime.workspace import Stage


def find_connected_components(links: DataFrame, materialize: Stage) -> DataFrame:
    """Label each ``node`` with its ``component``, the smallest node reachable from it.

    ``links`` is a two-column edge list. The smallest node of each component has no output row.
    """
    pairs = links.toDF("one", "other").filter("one != other")
    high = F.greatest("one", "other")
    low = F.least("one", "other")
    edges = materialize(pairs.select(high.alias("high"), low.alias("low")).distinct())
    while not _is_star_forest(edges):
        edges = materialize(
            _small_star(materialize(_large_star(edges, materialize)), materialize)
        )
    return edges.toDF("node", "component")


def _large_star(edges: DataFrame, materialize: Stage) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = materialize(
        edges.groupBy("high").agg(F.min("low")).toDF("low", "least")
    )
    return edges.join(min_neighbours, "low", "left").select(
        "high", F.coalesce("least", "low").alias("low")
    )


def _small_star(edges: DataFrame, materialize: Stage) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = materialize(edges.groupBy("high").agg(F.min("low").alias("least")))
    new_high = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(
        F.col("low")
    )
    return (
        edges.join(min_neighbours, "high")
        .select(new_high, "least")
        .toDF("high", "low")
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    nodes = endpoints.groupBy("node").agg(F.max("is_high"), F.count("*"))
    return (
        nodes.toDF("node", "is_high", "degree")
        .filter("is_high = 1 AND degree > 1")
        .count()
        == 0
    )
