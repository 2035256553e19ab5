"""Connected components of a graph given as links, for graphs of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podiumcart.session import checkpoint_root


def components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each linked node, as ``node`` and ``component``.

    ``links`` has the columns ``a`` and ``b``. In each step every node moves to the neighbour of least
    hash, and on to that one's, and links between moved nodes remain. Hashes are in random order
    along any path, so each step shrinks a graph of any shape by a constant factor. Every step is
    saved on shared storage, so lost executors repeat little work.
    """
    checkpoint_root(links.sparkSession)
    links = links.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct().checkpoint()
    labels = None
    while not links.isEmpty():
        pairs = [links.select(F.col(x).alias("node"), F.col(y).alias("to")) for x, y in ("aa", "ab", "ba", "bb")]
        nodes = pairs[0].unionByName(pairs[1]).unionByName(pairs[2]).unionByName(pairs[3])
        moves = nodes.groupBy("node").agg(F.min(F.struct(F.xxhash64("to"), "to")).getField("to").alias("to"))
        further = moves.select(F.col("node").alias("to"), F.col("to").alias("next"))
        moves = moves.join(further, "to").select("node", F.col("next").alias("to")).checkpoint()
        if labels is None:
            labels = moves.select("node", F.col("to").alias("component"))
        else:
            moved = moves.select(F.col("node").alias("component"), "to")
            labels = (labels.join(moved, "component", "left")
                      .select("node", F.coalesce("to", "component").alias("component"))).checkpoint()
        new_a = moves.select(F.col("node").alias("a"), F.col("to").alias("new_a"))
        new_b = moves.select(F.col("node").alias("b"), F.col("to").alias("new_b"))
        links = (links.join(new_a, "a").join(new_b, "b").where("new_a != new_b")
                 .select(F.least("new_a", "new_b").alias("a"), F.greatest("new_a", "new_b").alias("b"))
                 .distinct().checkpoint())
    if labels is None:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    smallest = labels.groupBy("component").agg(F.min("node").alias("smallest"))
    return labels.join(smallest, "component").select("node", F.col("smallest").alias("component"))
