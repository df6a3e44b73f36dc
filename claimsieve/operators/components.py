"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimsieve.sinks.tables import stored

#: A node with more than this share of all links, and more than so many, is a hub.
HUB_SHARE, HUB_LINKS = 1 / 1024, 1_000


def _least_neighbours(links: DataFrame, count: int) -> DataFrame:
    """``links`` (``a, b``) with the smallest node among ``a`` and all it is linked to, as ``least``.

    The links of a hub would all meet in one task. Hubs are few, at most twice
    the inverse of ``HUB_SHARE``, so they are sent to their links instead.
    """
    least = links.groupBy("a").agg(F.min("b").alias("b"), F.count("*").alias("links"))
    least = least.select("a", F.least("a", "b").alias("least"), "links")
    is_hub = F.col("links") > max(HUB_LINKS, count * HUB_SHARE)
    hubs = F.broadcast(least.where(is_hub).drop("links"))
    others = links.join(hubs, "a", "left_anti").join(least.where(~is_hub).drop("links"), "a")
    return links.join(hubs, "a").unionByName(others)


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``edges`` (``a, b``); a component is named by its smallest node.

    Each round links all neighbours of a node to the smallest of them, first
    upwards, then downwards, until only stars are left: the number of rounds
    grows with the logarithm of the longest path. A node's neighbours are
    never gathered; only their minimum is. Nodes can be of any type that has an order.
    """
    downwards = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    links = stored(downwards.distinct(), "links")
    state = None
    while True:
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        up = _least_neighbours(both, now[0]).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        lower = _least_neighbours(stored(up.distinct(), "links"), now[0])
        stars = lower.select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
        links = stored(stars.where("a <> b").distinct(), "links")
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
