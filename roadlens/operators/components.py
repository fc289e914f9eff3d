"""Connected components of a graph given by its edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.workspace import shared_root


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of the edges (src, dst): the smallest node it can reach.

    Each round a node takes the smallest label among itself and its
    neighbours, and then the label of the node its own label names, so long
    chains shrink by half.  Labels only fall and always name a node of the
    same component; when a round changes none, they are final.  A hub's
    neighbours are reduced before the shuffle, and joins are between stored
    tables, which Spark splits where a key is hot.  Runs jobs when called.
    """
    shared_root(edges.sparkSession)
    pairs = edges.select("src", "dst").filter(F.col("src") != F.col("dst"))
    links = pairs.union(pairs.select("dst", "src")).distinct().checkpoint()
    labels = links.groupBy(F.col("src").alias("node")).agg(F.min("dst").alias("label"))
    labels = labels.select("node", F.least("node", "label").alias("label")).checkpoint()
    while True:
        ends = labels.select(F.col("node").alias("dst"), F.col("label").alias("far"))
        near = links.join(ends, "dst").groupBy(F.col("src").alias("node")).agg(F.min("far").alias("near"))
        hopped = labels.join(near, "node").select(
            "node", F.col("label").alias("old"), F.least("label", "near").alias("label")
        )
        named = labels.select(F.col("node").alias("label"), F.col("label").alias("jump"))
        updated = hopped.join(named, "label").select("node", "old", F.least("label", "jump").alias("label"))
        updated = updated.checkpoint()
        labels = updated.select("node", "label")
        if updated.filter(F.col("label") < F.col("old")).isEmpty():
            return labels.withColumnRenamed("label", "component")
