"""Connected components of a graph held in DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.tables import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges`` (``a``, ``b``: long, any order, repeats allowed).

    Each pass folds every node into its smallest neighbour and rewrites the
    remaining edges, so the graph shrinks until no edge is left. Nodes must be
    hashes: their random order is what makes the number of passes logarithmic.
    A node with very many edges costs no more than others, for minima are taken
    before the shuffle. The component is named by one of its nodes. Edges with a
    null end are left out; an edge from a node to itself only names the node.
    """
    edges = edges.select("a", "b").where("a IS NOT NULL AND b IS NOT NULL")
    edges = stored(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    labels = edges.select(F.explode(F.array("a", "b")).alias("node")).distinct().withColumn("component", F.col("node"))
    edges = edges.where("a > b")
    while not edges.isEmpty():
        parents = stored(edges.groupBy("a").agg(F.min("b").alias("parent")), "parents")
        to = parents.select(F.col("a").alias("node"), "parent")
        for end in ("a", "b"):
            edges = edges.join(to.withColumnRenamed("node", end), end, "left").withColumn(
                end, F.coalesce("parent", end)
            ).drop("parent")
        edges = stored(
            edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
            "edges",
        )
        labels = stored(
            labels.join(to.withColumnRenamed("node", "component"), "component", "left").select(
                "node", F.coalesce("parent", "component").alias("component")
            ),
            "labels",
        )
    return labels
