"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labelmend.core.joins import lookup_join
from labelmend.llm.tables import Materializer


def connected_components(
    input_edges: DataFrame, materialize: Materializer
) -> DataFrame:
    """Map each ``node`` of the edges (``a``, ``b``) to its ``root``, the minimum in its component.

    Roots themselves are omitted. Neighbourhoods are only aggregated and joined, never collected,
    and high-degree join keys are salted. ``materialize`` persists the graph between steps.
    """
    edges = input_edges.filter("a != b").select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")
    )
    edges = materialize(edges.distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges, materialize)))
    return edges


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("least"))


def _large_star(edges: DataFrame, materialize: Materializer) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = materialize(
        _min_neighbours(edges).withColumnRenamed("node", "root")
    )
    joined = lookup_join(edges, min_neighbours, "root")
    return joined.select("node", F.coalesce("least", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    node = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    joined = edges.join(_min_neighbours(edges), "node")
    return joined.select(node.alias("node"), F.col("least").alias("root")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has no other neighbour."""
    endpoints = edges.select(
        F.posexplode(F.array("root", "node")).alias("is_larger", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.count("*").alias("all"), F.sum("is_larger").alias("down")
    )
    return degrees.filter("down > 0 AND `all` > 1").count() == 0
