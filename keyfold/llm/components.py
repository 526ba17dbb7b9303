"""Connected components of a link table, in Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyfold.llm.common import stored

MAX_ROUNDS = 60


def connected_components(links: DataFrame, a: str = "a", b: str = "b", size: int | None = None) -> DataFrame:
    """(node, component) for every node that has a link; component: its smallest node.

    Alternates two steps until nothing changes: every node hands its larger
    neighbours its smallest neighbour, then every node points itself and its
    smaller neighbours at the smallest of them. The links thereby turn into
    stars around each component's smallest node, in a number of rounds that
    grows with the logarithm of the longest chain. Minima are pre-aggregated,
    and a hub meets its links in a join, which adaptive execution can split.
    Links with a null end are ignored; no links give an empty table. ``size``: about
    how many links there are, if known, so that few are stored in few files.
    """
    edges = (links.where(F.col(a) != F.col(b))
             .select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct())
    edges = stored(edges, "links", size)
    mark = _mark(edges)
    for _ in range(MAX_ROUNDS):
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        low = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
        large = both.where("v > u").join(low, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        low = large.groupBy("u").agg(F.min("v").alias("m"))
        small = (large.join(low, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .unionByName(low.select("u", F.col("m").alias("v"))).distinct())
        edges = stored(small, "links", mark[0])
        before, mark = mark, _mark(edges)
        if mark == before:
            break
    else:
        raise RuntimeError(f"links did not settle in {MAX_ROUNDS} rounds")
    return (edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
            .unionByName(edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()))


def _mark(edges: DataFrame) -> tuple:
    """A checksum of the link table that doesn't depend on its order."""
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v")),
                           F.sum(F.xxhash64("v", "u").cast("decimal(20,0)"))).first())
