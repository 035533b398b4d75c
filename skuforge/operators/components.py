"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skuforge.session import checkpoint_root


def _towards_least(links: DataFrame) -> DataFrame:
    """Tie every node to the smallest node it or its neighbours are linked with.

    ``links`` has each link once, ``a`` above ``b``. The smallest neighbour is found by an
    aggregation and joined back, so a node with very many links is never held in one task.
    """
    both = links.union(links.select("b", "a"))
    least = both.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
    moved = both.join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    kept = least.select("a", F.col("low").alias("b"))
    return moved.union(kept).where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """For each node of ``links`` (columns ``a``, ``b``) its ``component``, the smallest node in it.

    Every round ties nodes to a smaller one two links away, so chains shrink by half and the
    rounds grow with the logarithm of the longest chain. Rounds go on until nothing changes; each
    is kept in the shared checkpoint folder. Nodes without a link to another node have no row.
    """
    checkpoint_root(links.sparkSession)
    state = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    before = None
    while True:
        state = state.checkpoint()
        now = state.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.hash("a", "b").cast("long"))).first()
        if now == before:
            break
        before, state = now, _towards_least(state)
    roots = state.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return state.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
