"""Merkle manifests: one digest that vouches for a whole table, and a proof for each of its rows.

Each row is a leaf. Leaves of a group, in order of their keys, are hashed in pairs until one
digest is left, and the digests of all groups are hashed in the same way to the root.

A level of a tree is kept as strings of hexadecimal digests, one for each aligned block of
leaves. Parents are hashes of substrings of fixed width, and what stands beside a substring is
what a proof needs. The tops of all blocks are the leaves of the next, much smaller round.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..workspace import cut_lineage

#: Characters of a digest.
WIDTH = 64
#: A block has two to this power leaves.
BLOCK_BITS = 10


def record_digest(*columns: str | Column) -> Column:
    """SHA-256 of a row's columns: each as its length in bytes, a colon and its text, or ``-`` for null."""
    texts = [(F.col(x) if isinstance(x, str) else x).cast("string") for x in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(x), F.lit(":"), x), F.lit("-")) for x in texts]), 256)


def parents(level: Column) -> Column:
    """The level above: the hash of every two digests, and of a last one alone."""
    pairs = F.sequence(F.lit(0), F.ceil(F.length(level) / (2 * WIDTH)).cast("int") - 1)
    return F.array_join(F.transform(pairs, lambda at: F.sha2(F.substring(level, at * (2 * WIDTH) + 1, F.lit(2 * WIDTH)), 256)), "").cast("binary")


def levels_of(nodes: Column, height: Column) -> Column:
    """The string of ``nodes`` and of each of the ``height`` levels above them."""
    lowest = F.array(F.array_join(nodes, "").cast("binary"))
    return F.aggregate(F.array_repeat(F.lit(0), height), lowest, lambda levels, _: F.concat(levels, F.array(parents(F.element_at(levels, -1)))))


def flanks(levels: Column, leaf: Column) -> Column:
    """What stands ``before`` and ``after`` the leaf's node within its pair, on each level below the top."""

    def beside(level: Column, height: Column) -> Column:
        at = F.call_function("shiftright", leaf, height)
        odd = at % 2
        return F.struct(
            F.substring(level, (at - odd) * WIDTH + 1, odd * WIDTH).cast("string").alias("before"),
            F.substring(level, (at + 1) * WIDTH + 1, (1 - odd) * WIDTH).cast("string").alias("after"),
        )

    return F.transform(F.slice(levels, 1, F.size(levels) - 1), beside)


def numbered(rows: DataFrame, order: list[str]) -> tuple[DataFrame, int]:
    """Add ``position``, each row's place in its ``tree`` from 0, and ``total``, the tree's rows; also return the largest total.

    Rows are sorted over the whole cluster, so a tree that holds most rows is spread like any other.
    """
    rows = cut_lineage(rows.withColumn("_row", F.monotonically_increasing_id()), "leaves")
    order = ["tree", *order, "_row"]
    rows = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    rows = cut_lineage(rows.withColumn("_row", F.monotonically_increasing_id()), "sorted-leaves")
    part = F.shiftright("_row", 33)
    whole = Window.partitionBy("_tree")
    before = F.sum("_rows").over(whole.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    parts = rows.groupBy(F.col("tree").alias("_tree"), part.alias("_part")).agg(F.min("_row").alias("_first"), F.count("*").alias("_rows"))
    parts = cut_lineage(
        parts.select("_tree", "_part", (F.coalesce(before, F.lit(0)) - F.col("_first")).alias("_shift"), F.sum("_rows").over(whole).alias("total")), "leaf-counts"
    )
    placed = rows.join(parts, F.col("tree").eqNullSafe(F.col("_tree")) & (part == F.col("_part")))
    placed = placed.withColumn("position", F.col("_row") + F.col("_shift")).drop("_row", "_tree", "_part", "_shift")
    return placed, parts.agg(F.max("total")).first()[0] or 0


def climb(nodes: DataFrame, most: int, bits: int, forest: bool) -> DataFrame:
    """``row``, ``node``, ``subroot``, ``root`` and ``path`` of all nodes ``(tree, position, total, node, row)``.

    ``most`` is the largest total. With ``forest``, the roots of the trees are leaves of one more tree, in the
    trees' order; ``subroot`` is the tree's own root.
    """
    size = 1 << bits
    members = F.sort_array(F.collect_list(F.struct("position", "node", "row")))
    blocks = nodes.groupBy("tree", F.shiftright("position", bits).alias("block"), "total").agg(members.alias("members"))
    height = F.when(F.col("total") > size, bits).when(F.col("total") > 1, F.length(F.bin(F.col("total") - 1))).otherwise(0)
    blocks = cut_lineage(blocks.withColumn("levels", levels_of(F.col("members.node"), height)), "blocks")
    tops = blocks.select(
        "tree", F.col("block").alias("position"), F.ceil(F.col("total") / size).alias("total"), F.element_at("levels", -1).cast("string").alias("node"), F.struct("tree", "block").alias("row")
    )
    if most > size:
        above = climb(tops, -(-most // size), bits, forest)
    elif forest:
        roots, trees = numbered(tops.select(F.lit(0).alias("tree"), "node", "row"), ["row"])
        above = climb(roots, trees, bits, False).withColumn("subroot", F.col("node"))
    else:
        nothing = F.array().cast("array<struct<before:string,after:string>>")
        above = tops.select("row", "node", F.col("node").alias("subroot"), F.col("node").alias("root"), nothing.alias("path"))
    above = above.select(F.col("row.tree").alias("_tree"), F.col("row.block").alias("_block"), "subroot", "root", "path")
    joined = blocks.join(above, F.col("tree").eqNullSafe(F.col("_tree")) & (F.col("block") == F.col("_block")))
    proofs = F.transform(
        "members",
        lambda member, at: F.struct(
            member["row"].alias("row"), member["node"].alias("node"), F.col("subroot"), F.col("root"), F.concat(flanks(F.col("levels"), at), F.col("path")).alias("path")
        ),
    )
    return joined.select(F.inline(proofs))


def build_manifest(rows: DataFrame, leaf: Column, group: str, key: str, keep: tuple[str, ...] = (), bits: int = BLOCK_BITS) -> DataFrame:
    """``key``, the columns ``keep``, ``leaf``, ``subroot``, ``root`` and ``path`` of each row.

    Leaves of a group ascend by key, rows with equal keys by leaf, and groups by their value; null comes first in both.
    ``path`` lists the digests beside the row's node from the bottom up, for ``fold_path`` and ``proof_digest``. A table
    without rows has no manifest rows. Names in ``keep`` that are used twice are the caller's to rename.
    """
    leaves = rows.select(F.col(group).alias("tree"), leaf.alias("node"), F.struct(F.col(key).alias("key"), *keep).alias("row"))
    nodes, most = numbered(leaves, ["row.key", "node"])
    proved = climb(nodes, most, bits, True)
    return proved.select(F.col("row.key").alias(key), *[F.col(f"row.{name}") for name in keep], F.col("node").alias("leaf"), "subroot", "root", "path")


def fold_path(leaf: Column, path: str | Column = "path") -> Column:
    """The root that a leaf leads to with the digests of its path; the manifest's own only if the row is unchanged."""
    return F.aggregate(path, leaf, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def proof_digest(path: str | Column = "path") -> Column:
    """SHA-256 of the digests of a path, from the bottom up and from left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda step: F.concat(step["before"], step["after"])), ""), 256)
