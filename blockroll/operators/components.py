"""Connected components of a graph given as pairs of comparable values."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blockroll.sources.sinks import stored


def _sign(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first())


def components(links: DataFrame) -> DataFrame:
    """For links (a, b): every value that has a link, as ``node``, and the smallest
    value that it reaches, as ``root``; a root itself is absent.

    Alternates two steps until nothing changes: each node's larger neighbours are tied to
    its smallest neighbour, then each node's smaller neighbours are. This takes a number of
    steps near the logarithm of the longest chain, and the edges never outgrow the links.
    Edges stay distributed, also in joins, where neither side is broadcast; each step's are
    stored, which keeps the lineage short.
    """
    edges = stored(links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                   .distinct())
    sign = _sign(edges)
    while sign[0]:
        both = edges.union(edges.select("v", "u"))
        lowest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.join(lowest.hint("merge"), "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        lowest = large.groupBy("u").agg(F.min("v").alias("m"))
        small = (large.join(lowest.hint("merge"), "u")
                 .select(F.when(F.col("v") == F.col("m"), F.col("u")).otherwise(F.col("v")).alias("u"),
                         F.col("m").alias("v")).distinct())
        edges = stored(small)
        before, sign = sign, _sign(edges)
        if sign == before:
            break
    return edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
