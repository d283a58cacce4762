"""Connected components of a graph whose edges are spread over the cluster.

Every round points each node at the smallest node it knows of, first among
larger neighbours and then among smaller ones, until every component is a star
around its smallest node.  No component is ever gathered in one place.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditlake.llm.tables import stored


def _star(edges: DataFrame, larger: bool) -> DataFrame:
    """Link the neighbours of each node on one side, and the node, with its smallest neighbour."""
    both = edges.unionByName(edges.select(F.col("low").alias("high"), F.col("high").alias("low"))) if larger else edges
    smallest = both.groupBy("high").agg(F.min("low").alias("least"))
    smallest = smallest.select(F.col("high").alias("node"), F.least("high", "least").alias("least"))
    joined = both.join(smallest, F.col("high") == F.col("node"))
    if larger:
        found = joined.filter("low > high").select(F.col("low").alias("high"), F.col("least").alias("low"))
    else:
        found = joined.select(F.explode(F.array("low", "high")).alias("high"), F.col("least").alias("low"))
    return found.filter("high <> low").distinct()


def components(edges: DataFrame) -> DataFrame:
    """Component of every node that an edge touches: node, component (its smallest node).

    ``edges`` has two columns of one orderable type.  Edges with a null end
    and edges from a node to itself are left out; repeated edges do no harm.
    """
    left, right = edges.columns
    whole = edges.filter(F.col(left) != F.col(right))
    graph = stored(whole.select(F.greatest(left, right).alias("high"), F.least(left, right).alias("low")).distinct(), "links")
    before = None
    while True:
        graph = stored(_star(_star(graph, larger=True), larger=False), "links")
        now = graph.agg(F.count(F.lit(1)), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = graph.select(F.col("low").alias("node")).distinct()
    return graph.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(
        roots.withColumn("component", F.col("node"))
    )


def spanning_links(count: int, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A link from each linked item to the first item of its group, for ``count`` items.

    Stands for all links between ``left`` and ``right`` when only groups matter.
    """
    root = np.arange(count)
    while True:
        a, b = root[left], root[right]
        apart = a != b
        if not apart.any():
            break
        np.minimum.at(root, np.maximum(a, b)[apart], np.minimum(a, b)[apart])
        while not np.array_equal(above := root[root], root):
            root = above
    linked = np.flatnonzero(root != np.arange(count))
    return root[linked], linked
