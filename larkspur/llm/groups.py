"""Connected components of a graph of links, by contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larkspur.llm.storage import stored


def follow(parents: DataFrame) -> DataFrame:
    """Point every (node, parent) at the end of its chain of parents, which always grow smaller."""
    while True:
        up = parents.select(F.col("node").alias("parent"), F.col("parent").alias("up"))
        jumped = stored(parents.join(up, "parent", "left").select(
            "node", F.coalesce("up", "parent").alias("next"), "parent"), "parents")
        parents = jumped.select("node", F.col("next").alias("parent"))
        if jumped.where("next != parent").isEmpty():
            return parents


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of the links (a, b); the component is its smallest node.

    Each round every node joins its smallest neighbour, and the joined nodes
    shrink to one; at least half of the connected nodes vanish in a round, so
    long chains take few rounds.  A node with very many links is only ever
    aggregated or split over tasks by the join.
    """
    links, labels = stored(links.where("a != b").select("a", "b").distinct(), "links"), None
    while not links.isEmpty():
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        parents = follow(both.groupBy(F.col("a").alias("node"))
                          .agg(F.min("b").alias("least"))
                          .select("node", F.least("node", "least").alias("parent")))
        if labels is None:
            labels = parents.withColumnRenamed("parent", "component")
        else:
            labels = labels.join(parents.withColumnRenamed("node", "component"), "component", "left").select(
                "node", F.coalesce("parent", "component").alias("component"))
        labels = stored(labels, "labels")
        renamed = links
        for end in ("a", "b"):
            renamed = (renamed.join(parents.withColumnRenamed("node", end), end)
                       .drop(end).withColumnRenamed("parent", end))
        links = stored(renamed.where("a != b").select("a", "b").distinct(), "links")
    return links.toDF("node", "component") if labels is None else labels
