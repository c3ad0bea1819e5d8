"""Connected components of links held in a table, by joins alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlens.llm.tables import Scratch


def connected_components(links: DataFrame, scratch: Scratch) -> DataFrame:
    """(node, component) for every node of ``links`` (columns a, b); a component is named by its smallest node.

    Each round points every node at its smallest neighbour, follows the
    pointers to their ends, and keeps only the links between different ends, so
    the links left shrink by at least half a round. A node with very many links
    sends one minimum per task.
    """
    links = scratch.keep(links.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    labels = None
    while True:
        both = links.select(F.col("b").alias("node"), F.col("a").alias("other")).union(
            links.select(F.col("a").alias("node"), F.col("b").alias("other")))
        roots = scratch.keep(both.groupBy("node").agg(F.min("other").alias("other")).select(
            "node", F.least("node", "other").alias("component")))
        while True:
            ends = roots.select(F.col("node").alias("component"), F.col("component").alias("end"))
            step = scratch.keep(roots.join(ends, "component").select("node", F.col("end").alias("component"),
                                                                     (F.col("end") != F.col("component")).alias("moved")))
            moved = not step.where("moved").isEmpty()
            roots = step.drop("moved")
            if not moved:
                break
        if labels is None:
            labels = roots
        else:
            renamed = roots.select(F.col("node").alias("component"), F.col("component").alias("end"))
            labels = scratch.keep(labels.join(renamed, "component", "left").select(
                "node", F.coalesce("end", "component").alias("component")))
        ends = lambda side: roots.select(F.col("node").alias(side), F.col("component").alias(f"{side}_end"))
        links = scratch.keep(links.join(ends("a"), "a").join(ends("b"), "b").where("a_end <> b_end").select(
            F.least("a_end", "b_end").alias("a"), F.greatest("a_end", "b_end").alias("b")).distinct())
        if links.isEmpty():
            return labels
