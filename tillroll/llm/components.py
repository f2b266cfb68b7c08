"""Connected components of a graph given as links, by star contraction.

Each round hangs every node's larger neighbours on its smallest neighbour, then
its smaller neighbours likewise, until only stars remain. The number of rounds
grows with the logarithm of the longest chain, and no node's links are gathered
in one place: a round is two aggregations and two joins on narrow rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.sources.checkpoints import staged


def _pairs(edges: DataFrame, u: str, v: str) -> DataFrame:
    return edges.select(F.col(u).alias("u"), F.col(v).alias("v")).filter("u <> v")


def _smallest(edges: DataFrame) -> DataFrame:
    """``u, m``: the smallest of each node and its neighbours."""
    return edges.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))


def _digest(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("u"), F.bit_xor(F.xxhash64("u", "v"))).first())


def components(links: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``links`` (columns ``a, b``) but the roots: its component's smallest node."""
    edges = staged(_pairs(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")), "a", "b"), "links")
    digest = _digest(edges)
    while True:
        both = edges.unionByName(_pairs(edges, "v", "u"))
        large = _pairs(both.join(_smallest(both), "u").filter("v > u"), "v", "m").distinct()
        least = _smallest(large)
        small = _pairs(large.join(least, "u"), "v", "m").unionByName(_pairs(least, "u", "m"))
        edges = staged(small.distinct(), "links")
        before, digest = digest, _digest(edges)
        if digest == before:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
