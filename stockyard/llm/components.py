"""Connected components of a graph given as pairs, with DataFrame operations only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockyard.llm.storage import stored


def _roots(parents: DataFrame) -> DataFrame:
    """Follow (node, parent) upwards, doubling the step each time, until each parent is a root."""
    while True:
        above = parents.select(F.col("node").alias("parent"), F.col("parent").alias("_next"))
        moved = stored(
            parents.join(above, "parent", "left").select(
                "node", F.coalesce("_next", "parent").alias("parent"), F.col("_next").isNotNull().alias("moved")
            ),
            "roots",
        )
        parents = moved.select("node", "parent")
        if moved.where("moved").isEmpty():
            return parents


def connected_components(edges: DataFrame) -> DataFrame:
    """(a, b) pairs -> (node, component) for each node with an edge; the component is its smallest node.

    Every node takes its smallest neighbour as parent if that is smaller than
    itself, trees shrink to their roots, and the pairs between different roots
    go on to the next round.  Each round at least halves the nodes left.  Sums
    are partial, so a node with very many edges loads no single task.
    """
    edges = stored(edges.select("a", "b").where("a <> b").distinct(), "edges")
    labels = None
    while not edges.isEmpty():
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        nearest = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("parent"))
        nearest = nearest.select("node", F.least("node", "parent").alias("parent"))
        roots = stored(_roots(nearest.where("node > parent")).unionByName(nearest.where("node = parent")), "hooked")
        to = roots.select(F.col("node").alias("component"), F.col("parent").alias("_root"))
        if labels is None:
            labels = roots.select("node", F.col("parent").alias("component"))
        else:
            labels = stored(
                labels.join(to, "component", "left").select("node", F.coalesce("_root", "component").alias("component")), "labels"
            )
        left, right = (roots.select(F.col("node").alias(c), F.col("parent").alias(f"_{c}")) for c in "ab")
        edges = stored(
            edges.join(left, "a").join(right, "b").select(F.col("_a").alias("a"), F.col("_b").alias("b")).where("a <> b").distinct(),
            "edges",
        )
    return labels if labels is not None else edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
