"""Connected components of an undirected graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ortsblick.llm.shared import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest reachable id of every linked node: ``node``, ``component_id``.

    ``links`` has the long columns ``a`` and ``b``; order, repeats and self links
    don't matter, and nodes without links are absent from the result.  Each pass
    moves every node to its smallest neighbour and renames the links accordingly,
    so a star takes one pass and a chain of n links about log n.  Smallest
    neighbours are partial aggregates and the renaming joins can be split, so one
    node may hold any share of the links.
    """
    both = links.where("a <> b").select("a", "b")
    edges = stored(both.union(both.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(), "links")
    labels = None
    while not edges.isEmpty():
        moves = stored(edges.groupBy(F.col("a").alias("node"))
                       .agg(F.least(F.min("b"), F.first("a")).alias("to")), "moves")
        if labels is None:
            labels = moves.select("node", F.col("to").alias("component_id"))
        else:
            onward = moves.select(F.col("node").alias("component_id"), "to")
            labels = stored(labels.join(onward, "component_id", "left")
                            .select("node", F.coalesce("to", "component_id").alias("component_id")), "labels")
        first = moves.select(F.col("node").alias("a"), F.col("to").alias("a2"))
        second = moves.select(F.col("node").alias("b"), F.col("to").alias("b2"))
        edges = stored(edges.join(first, "a").join(second, "b").where("a2 <> b2")
                       .select(F.col("a2").alias("a"), F.col("b2").alias("b")).distinct(), "links")
    if labels is None:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("component_id"))
    return labels
