"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..workspace import Copies


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Smallest ``node`` reachable from each node that has an edge, as ``node`` and ``component``.

    Edges count both ways; repeated ones, loops and edges with a null end do no harm. Nodes may
    be of any type that sorts. Large-star and small-star steps take turns: the first links a
    node's larger neighbours to the smallest one around it, the second does so for the smaller
    ones. The graph ends as stars around the smallest nodes after a number of rounds that grows
    with the logarithm of its size. A node's neighbours never meet in one task: only their
    minimum is gathered, and the join that hands it back can be split where a node is hot.
    """
    links = edges.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where(
        F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b)))
    copies = Copies(edges.sparkSession, "links")
    links, state = copies.keep(links.distinct()), None
    while True:
        found = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.xxhash64("a", "b") % 1_000_003)).first()
        if found == state:
            ends = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(ends)
        state = found
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.first("a"), F.min("b")).alias("least"))
        links = copies.keep(both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct())
        least = links.groupBy("a").agg(F.min("b").alias("least"))
        moved = links.join(least, "a").where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        links = copies.keep(moved.unionByName(least.select("a", F.col("least").alias("b"))).distinct())
