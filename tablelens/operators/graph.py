"""Connected components of a graph held in two columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelens.session import shared_dir


def _linked(edges: DataFrame, both_ways: bool) -> DataFrame:
    """One star step over edges (a, b) with a < b.

    ``both_ways``: every node points its larger neighbours to the smallest node
    it knows; otherwise every node points itself and its smaller neighbours there.
    """
    if both_ways:
        seen = edges.union(edges.select("b", "a")).toDF("node", "other")
        least = seen.groupBy("node").agg(F.min("other").alias("m")).select("node", F.least("node", "m").alias("m"))
        moved = edges.toDF("node", "other").join(least, "node").select(F.col("m").alias("a"), F.col("other").alias("b"))
    else:
        least = edges.groupBy(F.col("b").alias("node")).agg(F.min("a").alias("m"))
        near = edges.select(F.col("b").alias("node"), F.col("a").alias("other")).join(least, "node")
        moved = near.select("m", "other").union(least.select("m", "node")).toDF("a", "b")
    return moved.where(F.col("a") < F.col("b")).distinct()


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``(v, label)`` with label the smallest node id of v's component.

    ``nodes`` has a column ``v``, ``edges`` has ``a`` and ``b``; rows with a null
    end count for nothing. Alternates large-star and small-star steps (Kiveris
    et al. 2014), which keep connectivity and end when every component is a star
    around its smallest node, after a number of rounds that grows with the
    logarithm of the longest path. There is no limit on rounds. Each round is
    checkpointed, so a lost executor costs one round at most.
    """
    shared_dir(nodes.sparkSession)
    cur = edges.where("a is not null and b is not null and a != b")
    cur = cur.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct().checkpoint()
    mark = None
    while True:
        # a star's edges hash to the same total as before; anything else has changed
        now = cur.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == mark or now[0] == 0:
            break
        mark = now
        cur = _linked(_linked(cur, True), False).checkpoint()
    label = cur.select(F.col("b").alias("v"), F.col("a").alias("label"))
    return nodes.select("v").join(label, "v", "left").select("v", F.coalesce("label", "v").alias("label"))
