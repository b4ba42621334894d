"""Connected components of a graph whose links lie in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node`` and ``root``, its component's smallest node, for every linked node that is not itself the root.

    Alternates two steps until nothing changes: hand each node's larger
    neighbours to its smallest one, then do the same among the smaller
    neighbours. The number of rounds grows with the logarithm of the graph's
    size, and the links never leave the executors. Each round is checkpointed,
    so a lost executor costs one round at most. Links with a null end and links
    of a node to itself are ignored.
    """
    pairs = (links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root"))
             .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b))).distinct().checkpoint())
    before = None
    while (now := pairs.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root"))).first()) != before:
        before = now
        ends = pairs.union(pairs.select("root", "node"))
        least = ends.groupBy("node").agg(F.min("root").alias("least"))
        larger = (ends.join(least, "node").where("root > node")
                  .select(F.col("root").alias("node"), F.least("node", "least").alias("root")))
        least = larger.groupBy("node").agg(F.min("root").alias("least"))
        moved = larger.join(least, "node").where("root != least").select(F.col("root").alias("node"), "least")
        pairs = moved.union(least).toDF("node", "root").distinct().checkpoint()
    return pairs
