"""Groups of addresses that links join, found by contracting the graph of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..workspace import cut_lineage


def alias_groups(links: DataFrame) -> DataFrame:
    """``address`` and ``group`` of every address that ``links`` (``a``, ``b``) join to another one.

    Addresses have the same group if links lead from one to the other, in either direction and over any number of
    others. Repeated links, links to itself and links with a null end do no harm.

    In each round every address hands over to the one that comes first among itself and its neighbours, in an order
    drawn anew for the round. That leaves at most about three quarters of the addresses on average, so all rounds
    together cost little more than the first. An address with many links never has them gathered in one task.
    """
    links = links.where("a != b").select("a", "b")
    links = cut_lineage(links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(), "alias-links")
    rounds: list[DataFrame] = []
    while not links.isEmpty():

        def placed(end: str):
            return F.struct(F.xxhash64(F.lit(len(rounds)), end).alias("place"), F.col(end).alias("address"))

        first = F.least(placed("a"), F.col("first"))["address"]
        heirs = cut_lineage(links.groupBy("a").agg(F.min(placed("b")).alias("first")).select("a", first.alias("heir")), "alias-heirs")
        rounds.append(heirs.withColumnRenamed("a", "address"))
        left = links.join(heirs, "a").select(F.col("heir").alias("a"), "b")
        both = left.join(heirs.select(F.col("a").alias("b"), "heir"), "b").select("a", F.col("heir").alias("b"))
        links = cut_lineage(both.where("a != b").distinct(), "alias-links")
    if not rounds:
        return links.select(F.col("a").alias("address"), F.col("b").alias("group"))
    groups = rounds.pop().withColumnRenamed("heir", "group")
    while rounds:
        later = groups.withColumnRenamed("address", "heir")
        groups = rounds.pop().join(later, "heir", "left").select("address", F.coalesce("group", "heir").alias("group"))
    return cut_lineage(groups, "alias-groups")
