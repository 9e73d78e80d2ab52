"""Connected components of a large graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbtide.llm.tables import written


def _stars(edges: DataFrame) -> DataFrame:
    """One step: every node hands its larger neighbours to its smallest one,
    then its smaller neighbours and itself to the smallest of these."""
    both = edges.union(edges.select("low", "high")).toDF("node", "near")
    least = both.groupBy("node").agg(F.min(F.least("node", "near")).alias("least"))
    large = (both.where("near > node").join(least, "node")
             .select(F.col("near").alias("node"), F.col("least").alias("near")).distinct())
    least = large.groupBy("node").agg(F.min("near").alias("least"))
    small = large.join(least, "node")
    return (small.select(F.col("near").alias("high"), F.col("least").alias("low"))
            .union(least.select("node", "least"))
            .where("high > low").distinct())


def components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``edges`` (two integer columns).

    The component is its smallest node.  Edges turn into stars around the
    smallest nodes in a number of steps that grows with the logarithm of the
    longest path, not with the path.  Only two figures reach the driver in
    each step.
    """
    a, b = edges.columns
    nodes = written(edges.toDF("a", "b"))
    edges = written(nodes.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
                    .where("high > low").distinct())
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before, edges = state, written(_stars(edges))
    alone = nodes.select("a").union(nodes.select("b")).toDF("node").distinct()
    return alone.join(edges.toDF("node", "least"), "node", "left").select(
        "node", F.coalesce("least", "node").alias("component"))
