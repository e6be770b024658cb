"""Connected components of a link table, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlake.session import checkpoint_root


def stored(df: DataFrame) -> DataFrame:
    """The rows of ``df``, computed once and kept in the shared checkpoint folder."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def _star(links: DataFrame) -> DataFrame:
    """Link each node's neighbours, and the node, to the smallest of them.

    ``links`` has the columns node and other.  Aggregating before the join keeps
    a node with very many neighbours from landing in one task.
    """
    least = links.groupBy("node").agg(F.min("other").alias("least"))
    return (
        links.join(least, "node")
        .select("node", "other", F.least("node", "least").alias("root"))
    )


def components(links: DataFrame) -> DataFrame:
    """node, root for every node of the links (a, b); root is the component's smallest node.

    Each round links larger neighbours to the smallest node around them, then
    smaller ones, until nothing changes; rounds grow with the logarithm of the
    component size.
    """
    now = stored(links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other")).distinct())
    before = None
    while before != (state := now.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "other"))).first()):
        before = state
        both = now.unionByName(now.select(F.col("other").alias("node"), F.col("node").alias("other")))
        large = _star(both).where("other > node").select(F.col("other").alias("node"), F.col("root").alias("other"))
        small = _star(large.distinct())
        pairs = small.select(F.explode(F.array(
            F.struct("node", F.col("root").alias("other")),
            F.struct(F.col("other").alias("node"), F.col("root").alias("other")),
        )).alias("p")).select("p.*")
        now = stored(pairs.where("node > other").distinct())
    roots = now.select("node", F.col("other").alias("root"))
    return roots.unionByName(roots.select(F.col("root").alias("node"), "root")).distinct()
