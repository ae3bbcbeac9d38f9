"""Merkle manifests against a plain recursion over lists, on made-up rows."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from bazaar.llm.manifest import build_manifest, fold_path, proof_digest, record_digest

SCHEMA = "key long, part string, text string, leaf int, path string"


def digest(text):
    return sha256(text.encode()).hexdigest()


def field(value):
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def tree(nodes):
    """Root, and for each leaf the digests beside it, level by level."""
    where, beside = list(range(len(nodes))), [[] for _ in nodes]
    while len(nodes) > 1:
        for leaf, at in enumerate(where):
            beside[leaf] += nodes[at ^ 1 : (at ^ 1) + 1]
            where[leaf] = at // 2
        nodes = [digest("".join(nodes[at : at + 2])) for at in range(0, len(nodes), 2)]
    return nodes[0], beside


def expected(rows):
    groups = {}
    for key, part, text in rows:
        groups.setdefault(part, []).append((key is not None, key or 0, digest(field(key) + field(part) + field(text))))
    order = sorted(groups, key=lambda part: (part is not None, (part or "").encode()))
    trees = {part: tree([leaf for *_, leaf in sorted(groups[part])]) for part in order}
    root, above = tree([trees[part][0] for part in order])
    found = []
    for at, part in enumerate(order):
        subroot, steps = trees[part]
        for (real, key, leaf), beside in zip(sorted(groups[part]), steps):
            found.append((key if real else None, leaf, subroot, root, digest("".join(beside + above[at]))))
    return sorted(found, key=repr)


#: Made-up rows: groups of 1, 2, 3, 9 and 21 rows, missing keys, texts and groups, a repeated row.
ROWS = (
    [(1, None, "a"), (2, "z", ""), (3, "z", None), (5, "é", "x"), (4, "é", "ß∂"), (6, "é", "y")]
    + [(100 - n, "nine", f"text {n}") for n in range(9)]
    + [(200 + n * 7 % 20, "most", "word " * n) for n in range(20)] + [(200, "most", ""), (None, "z", "no key"), (3, "z", None)]
)


@pytest.mark.parametrize("bits", [2, 10])
def test_matches_plain_recursion(spark, bits):
    frame = spark.createDataFrame([(*row, 7, "old") for row in ROWS], SCHEMA).repartition(5)
    found = build_manifest(frame, record_digest("key", "part", "text"), "part", "key", bits=bits)
    got = found.select("key", "leaf", "subroot", "root", proof_digest().alias("proof"), fold_path(F.col("leaf")).alias("folded")).collect()
    assert sorted((tuple(row[:5]) for row in got), key=repr) == expected(ROWS)
    assert all(row.folded == row.root for row in got)


def test_a_changed_row_does_not_fold_to_the_root(spark):
    frame = spark.createDataFrame([(*row, 7, "old") for row in ROWS], SCHEMA).withColumn("other", record_digest("key", "part", F.lit("changed")))
    found = build_manifest(frame, record_digest("key", "part", "text"), "part", "key", keep=("other",), bits=3)
    assert found.where(fold_path(F.col("other")) == F.col("root")).count() == 0


def test_few_rows(spark):
    frame = spark.createDataFrame([(1, "a", "b", 7, "old")], SCHEMA)
    only = build_manifest(frame, record_digest("text"), "part", "key").first()
    assert only.leaf == only.subroot == only.root == digest("1:b") and only.path == []
    assert build_manifest(frame.where("false"), record_digest("text"), "part", "key").count() == 0
