"""Compute topological levels for many independent dependency graphs using Kahn's algorithm."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from contextlib import suppress
from graphlib import CycleError, TopologicalSorter
from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labelmend.llm.batches import rebatch_by_group
from labelmend.llm.tables import Materializer, broadcast_if_small

MAX_LOCAL_GRAPH_SIZE = 100_000


def compute_topological_levels(
    edges: DataFrame, materialize: Materializer, graph_limit: int = MAX_LOCAL_GRAPH_SIZE
) -> DataFrame:
    """Return the ``level`` (longest dependency chain) of each ``node`` that ``needs`` another.

    The level is null for nodes that are in or depend on a cycle. Nodes are strings, and ``graph``
    is a long ID shared by connected nodes. Graphs with more than ``graph_limit`` edges are
    processed with distributed joins instead of in a single task.
    """
    edge_counts = edges.groupBy("graph").count()
    large_graphs = broadcast_if_small(
        materialize(edge_counts.filter(F.col("count") > graph_limit))
    )
    local_edges = (
        edges.join(large_graphs, "graph", "anti")
        .repartition("graph")
        .sortWithinPartitions("graph")
    )
    levels = local_edges.mapInArrow(_compute_levels_locally, "node string, level long")
    if large_graphs.isEmpty():
        return levels
    return levels.union(
        _compute_levels_with_joins(
            materialize(edges.join(large_graphs, "graph", "semi")), materialize
        )
    )


def _compute_levels_locally(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch, _ in rebatch_by_group(batches, ["graph"]):
        nodes = batch["node"].to_pylist()
        sorter = TopologicalSorter()
        levels = {}
        for node, dependency in zip(nodes, batch["needs"].to_pylist(), strict=True):
            sorter.add(node, dependency)
        # After a CycleError, the sorter still returns every node that does not depend on a cycle.
        with suppress(CycleError):
            sorter.prepare()
        for level, ready in enumerate(iter(sorter.get_ready, ())):
            levels |= dict.fromkeys(ready, level)
            sorter.done(*ready)
        nodes = list(dict.fromkeys(nodes))
        node_levels = pa.array(map(levels.get, nodes), pa.int64())
        yield pa.record_batch({"node": nodes, "level": node_levels})


def _compute_levels_with_joins(
    edges: DataFrame, materialize: Materializer
) -> DataFrame:
    """Assign one level per iteration to the nodes whose dependencies are all resolved."""
    levels = edges.select("node", F.lit(None).cast("long").alias("level")).distinct()
    for level in count(1):
        unresolved = levels.filter("level IS NULL").select(F.col("node").alias("needs"))
        blocked = edges.join(unresolved, "needs", "semi").select(
            "node", F.lit(True).alias("blocked")
        )
        updated_level = F.coalesce("level", F.when(F.isnull("blocked"), level)).alias(
            "level"
        )
        levels = materialize(
            levels.join(blocked.distinct(), "node", "left").select(
                "node", updated_level
            )
        )
        if levels.filter(F.col("level") == level).isEmpty():
            return levels
