"""Compute the connected components of a graph from its edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, greatest, least

from spokecast.operators.joins import lookup_join
from spokecast.operators.staging import stage_as_table


def connected_components(
    input_edges: DataFrame, src_col: str, dst_col: str
) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the minimum node in its component.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014). The iteration count is logarithmic in path length, the edge
    count never grows, and adjacency lists are never collected. Joins are salted to handle skew,
    since all edges of a giant component point to the same root.
    """
    edges = stage_as_table(
        input_edges.select(
            greatest(src_col, dst_col).alias("node"),
            least(src_col, dst_col).alias("root"),
        )
        .filter("node != root")
        .distinct()
    )
    while True:
        observation = Observation()
        edges = stage_as_table(
            _small_star(_large_star(edges))
            .groupBy("node", "root")
            .agg(F.max("moved").alias("moved"))
            .observe(observation, count_if("moved").alias("moved"))
            .drop("moved")
        )
        if not observation.get["moved"]:
            return edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if smaller."""
    min_neighbors = edges.groupBy("node").agg(F.min("root")).toDF("root", "lowest")
    return lookup_join(
        edges, min_neighbors, "root", "left", salt_by=["node"]
    ).selectExpr(
        "node", "coalesce(lowest, root) AS root", "lowest IS NOT NULL AS moved"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    min_neighbors = edges.groupBy("node").agg(F.min("root").alias("lowest"))
    return lookup_join(edges, min_neighbors, "node", salt_by=["root"]).selectExpr(
        "IF(root = lowest, node, root) AS node",
        "lowest AS root",
        "moved OR root != lowest AS moved",
    )
