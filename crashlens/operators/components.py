"""Connected components of a graph kept in DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.sources.sinks import written


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """The smallest node that each node of ``edges`` can reach: ``node`` and ``component``.

    Alternates two steps until the edges stand still: every node links its
    larger neighbours, then its smaller ones, to the smallest of them.  Paths
    shorten by half or more each time, so few rounds are needed.  All edges stay
    in tables in the shared folder.
    """
    links = edges.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("to")).where("node <> to").distinct()
    links, before = written(links, "links"), None
    while (now := _digest(links)) != before:
        before = now
        both = links.unionByName(links.select(F.col("to").alias("node"), F.col("node").alias("to")))
        smallest = both.groupBy("node").agg(F.least(F.min("to"), F.col("node")).alias("least"))
        larger = both.where("to > node").join(smallest, "node").select(F.col("to").alias("node"), F.col("least").alias("to"))
        larger = written(larger.where("node <> to").distinct(), "links")
        smallest = larger.groupBy("node").agg(F.min("to").alias("least"))
        smaller = larger.join(smallest, "node").where("to <> least").select(F.col("to").alias("node"), F.col("least").alias("to"))
        links = written(smaller.unionByName(smallest.select("node", F.col("least").alias("to"))).distinct(), "links")
    stars = links.select("node", F.col("to").alias("component"))
    return stars.unionByName(stars.select(F.col("component").alias("node"), "component").distinct())


def _digest(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("node", "to").cast("decimal(38)"))).first())
