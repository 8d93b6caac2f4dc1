"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The
number of iterations is logarithmic in the component size, and adjacency lists are never collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, count, greatest, least

from tickmart.session import checkpoint


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to the ``root`` of its component.

    The root is the component's minimum node and has no row of its own.
    """
    src, dst = edge_list.columns
    edges = edge_list.select(
        greatest(src, dst).alias("node"), least(src, dst).alias("root")
    )
    edges = checkpoint(edges.where("node != root").distinct())
    while not _is_star_forest(edges):
        edges = checkpoint(_small_star(checkpoint(_large_star(edges))))
    return edges


def _min_neighbours(edges: DataFrame) -> DataFrame:
    """Return each node's minimum neighbour.

    The result is checkpointed because Spark only splits a high-degree node's skewed partition
    when both sides of the join are plain shuffles.
    """
    return checkpoint(edges.groupBy("node").agg(F.min("root").alias("least")))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if smaller."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("node", "root")
    joined_df = edges.join(min_neighbours, "root", "left")
    return joined_df.select("node", coalesce("least", "root").alias("root")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to its minimum neighbour."""
    min_neighbours = _min_neighbours(edges)
    new_edges = (
        edges.join(min_neighbours, "node")
        .where("root != least")
        .select("root", "least")
    )
    return min_neighbours.union(new_edges).toDF("node", "root").distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node that points to a root appears in exactly one edge."""
    endpoints = edges.selectExpr("stack(2, node, true, root, false) AS (id, points)")
    degrees = endpoints.groupBy("id").agg(
        bool_or("points").alias("points"), count("*").alias("edges")
    )
    return degrees.where("points AND edges > 1").isEmpty()
