"""Connected components of a distributed graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.tables import stored


def components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of the edges ``a, b``; the component is its smallest
    node. Edges from a node to itself count, and repeated ones do no harm.

    Every round first ties all larger neighbours of a node to its smallest one, then all
    smaller ones, until each component is a star around its smallest node. Nodes are grouped
    only to find a minimum, so one with very many edges is no burden to a task."""
    pairs = lambda df: df.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    nodes = stored(pairs(edges), "edges")
    now, before = nodes.filter("a != b"), None
    while True:
        both = now.unionAll(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = pairs(both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")))
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).unionAll(least.select("a", F.col("m").alias("b")))
        now = stored(pairs(small).filter("a != b"), "edges")
        state = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    alone = nodes.select(F.explode(F.array("a", "b")).alias("node")).distinct().join(now, F.col("node") == F.col("a"), "left")
    return alone.select("node", F.coalesce("b", "node").alias("component"))
