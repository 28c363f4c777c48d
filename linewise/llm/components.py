"""Connected components of a graph of any size, by joins and minimums only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linewise.llm.storage import saved


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every node's larger neighbours to the smallest one around it."""
    both = edges.unionByName(edges.select(F.col("low").alias("high"), F.col("high").alias("low")))
    least = both.groupBy("high").agg(F.least(F.min("low"), F.col("high")).alias("least"))
    return (both.join(least, "high").where("low > high")
            .select(F.col("low").alias("high"), F.col("least").alias("low")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the smallest of these."""
    least = edges.groupBy("high").agg(F.min("low").alias("least"))
    moved = edges.join(least, "high").where("low > least").select(
        F.col("low").alias("high"), F.col("least").alias("low"))
    return moved.unionByName(least.withColumnRenamed("least", "low")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node reachable from each linked node: ``node, component``.

    ``edges`` has two bigint columns, the ends of each link; loops and
    repeated links are fine.  Nodes without a link are not returned.  Each
    round writes its edges to the shared folder, so plans stay short and a
    lost executor costs one round.  A node with very many links only ever
    takes part in partial minimums and in joins that Spark can split.
    """
    a, b = (F.col(c) for c in edges.columns)
    edges = edges.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).where("high > low")
    edges, seen = saved(edges.distinct(), "links"), None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            return edges.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(
                edges.select(F.col("low").alias("node"), F.col("low").alias("component"))).distinct()
        edges, seen = saved(_small_star(_large_star(edges)), "links"), state
