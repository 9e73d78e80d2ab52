"""Connected components of many graphs at once, such as one for each week."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ebbtide.session import work_dir


def components(edges: DataFrame, keys: list[str]) -> DataFrame:
    """``keys, node, component`` for every node of ``edges`` (``keys, src, dst``).

    The component is its smallest node.  Every node points to its smallest
    neighbour, if that is smaller; pointers are doubled until all reach a node
    that points nowhere, and the graph shrinks to these.  As no two of them are
    neighbours, at least half of the nodes go each time, and long paths need few
    steps.  Each step is checkpointed, so that plans stay short.
    """
    work_dir(edges.sparkSession)  # names the checkpoint folder
    both = edges.select(*keys, F.col("src").alias("node"), F.col("dst").alias("near"))
    both = both.unionAll(edges.select(*keys, "dst", "src")).distinct().checkpoint()
    found = None
    while found is None or not both.isEmpty():
        roots = both.groupBy(*keys, "node").agg(F.min(F.least("node", "near")).alias("root")).checkpoint()
        while True:
            ahead = roots.select(*keys, F.col("node").alias("root"), F.col("root").alias("next"))
            roots = roots.join(ahead, [*keys, "root"]).select(
                *keys, "node", F.col("next").alias("root"), (F.col("next") < F.col("root")).alias("moved")).checkpoint()
            if roots.where("moved").isEmpty():
                break
            roots = roots.drop("moved")
        roots = roots.drop("moved")
        ends = [roots.select(*keys, F.col("node").alias(end), F.col("root").alias(f"{end}_root"))
                for end in ("node", "near")]
        both = (both.join(ends[0], [*keys, "node"]).join(ends[1], [*keys, "near"]).where("node_root <> near_root")
                .select(*keys, F.col("node_root").alias("node"), F.col("near_root").alias("near")).distinct().checkpoint())
        if found is None:
            found = roots.withColumnRenamed("root", "component")
        else:
            later = roots.withColumnsRenamed({"node": "component", "root": "root"})
            found = (found.join(later, [*keys, "component"], "left")
                     .select(*keys, "node", F.coalesce("root", "component").alias("component")).checkpoint())
    return found


def chambers(nodes: DataFrame, edges: DataFrame, keys: list[str]) -> DataFrame:
    """Component and its size for all ``nodes`` (``keys, community``), those
    without edges included."""
    found = components(edges, keys).withColumnRenamed("node", "community")
    named = (nodes.select(*keys, "community").join(found, [*keys, "community"], "left")
             .select(*keys, "community", F.coalesce("component", "community").alias("chamber")))
    sizes = named.groupBy(*keys, "chamber").agg(F.count("*").alias("chamber_size"))
    return named.join(sizes, [*keys, "chamber"]).select(*keys, "community", "chamber", "chamber_size")


def chamber_flows(named: DataFrame) -> DataFrame:
    """How the chambers of each week but the first came from those of the week
    before: one row per pair that shares communities.

    ``named`` comes from ``chambers`` by week and has every community in every
    week.  A chamber ``splits`` if some of its members went elsewhere, and
    ``merges`` if some came from elsewhere; equal names mean nothing.
    """
    weeks = Window.partitionBy("community").orderBy("year_week")
    pairs = named.select(
        "year_week", F.lag("chamber").over(weeks).alias("from_chamber"), F.col("chamber").alias("to_chamber"),
        F.lag("chamber_size").over(weeks).alias("from_size"), F.col("chamber_size").alias("to_size"))
    return (pairs.where("from_chamber IS NOT NULL")
            .groupBy("year_week", "from_chamber", "to_chamber")
            .agg(F.count("*").alias("members"), F.max("from_size").alias("from_size"), F.max("to_size").alias("to_size"))
            .withColumns({"splits": F.col("members") < F.col("from_size"),
                          "merges": F.col("members") < F.col("to_size")}))
