"""Near-duplicate texts by SimHash fingerprints and a hierarchical index in Gray order.

Fingerprints that differ in few bits agree in whole 16-bit quarters, so pairs of
quarters bring possible partners into the same task. There the fingerprints are
sorted by Gray rank, which puts those that share leading bits side by side. Runs of
neighbours form nodes that keep the bits all their members share, and runs of nodes
form higher nodes. Two nodes whose shared bits already differ in too many places are
dropped with everything below them.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from ..operators.components import connected_components
from ..workspace import cut_lineage
from .batches import add_columns

SEED = 42
QUARTERS = 4
FANOUT = 4
#: Shingles unpacked to bits at a time.
CHUNK = 1 << 17
#: Node pairs expanded at a time.
PAIRS = 1 << 14
#: A fingerprint is common if one in so many rows has it, so there are fewer of them than this.
COMMON = 1000


def simhash(text: bytes, shingle_words: int) -> int:
    """Majority of each bit over the XXH64 hashes of a text's word shingles, as an unsigned number."""
    from xxhash import xxh64_intdigest

    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(len(word) + 1 for word in words))
    span = min(shingle_words, len(words)) - 1
    hashes = np.fromiter(
        (xxh64_intdigest(joined[start : end - 1], SEED) for start, end in zip([0, *ends], ends[span:])), np.uint64, len(words) - span
    )
    ones = np.zeros(64, np.int64)
    for start in range(0, len(hashes), CHUNK):
        octets = hashes[start : start + CHUNK].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(octets, axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def add_fingerprints(docs: DataFrame, text: str = "text", shingle_words: int = 3) -> DataFrame:
    """Add ``fingerprint``, the SimHash of the lower-cased (A-Z) text as a signed 64-bit number.

    Repeated shingles count each time. A text with fewer words is one shingle; one without
    words, or a null, has fingerprint 0.
    """

    def hashed(texts: pa.Array) -> list[pa.Array]:
        values = np.fromiter((simhash(x.as_buffer().to_pybytes() if x.is_valid else b"", shingle_words) for x in texts), np.uint64, len(texts))
        return [pa.array(values.view(np.int64))]

    return add_columns(docs, text, StructType([StructField("fingerprint", LongType())]), hashed)


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Position of each code in the reflected Gray sequence."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def close_pairs(codes: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """All pairs i < j of distinct ``codes``, given in Gray order, that differ in at most ``most`` bits."""
    levels = [(codes, np.full(len(codes), ~np.uint64(0)))]
    while len(levels[-1][0]) > FANOUT:
        bits, shared = levels[-1]
        starts = np.arange(0, len(bits), FANOUT)
        first = np.repeat(bits[starts], FANOUT)[: len(bits)]
        levels.append((bits[starts], np.bitwise_and.reduceat(shared & ~(bits ^ first), starts)))
    i, j = np.triu_indices(len(levels[-1][0]))
    waiting, found = [(len(levels) - 1, i, j)], []
    while waiting:
        level, i, j = waiting.pop()
        bits, shared = levels[level]
        near = np.bitwise_count((bits[i] ^ bits[j]) & shared[i] & shared[j]) <= most
        i, j = i[near], j[near]
        if level == 0:
            found.append((i[i < j], j[i < j]))
            continue
        if len(i) > PAIRS:
            waiting += [(level, i[start : start + PAIRS], j[start : start + PAIRS]) for start in range(0, len(i), PAIRS)]
            continue
        left = np.repeat(i * FANOUT, FANOUT * FANOUT).reshape(-1, FANOUT, FANOUT) + np.arange(FANOUT)[:, None]
        right = np.repeat(j * FANOUT, FANOUT * FANOUT).reshape(-1, FANOUT, FANOUT) + np.arange(FANOUT)
        real = (left <= right) & (right < len(levels[level - 1][0]))
        waiting.append((level - 1, left[real], right[real]))
    return tuple(np.concatenate(side) for side in zip(*found)) if found else (i, j)


def roots_of(count: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Smallest index that each of ``count`` items is linked to, directly or through others."""
    root = np.arange(count)
    while len(i):
        a, b = root[i], root[j]
        apart = a != b
        i, j = i[apart], j[apart]
        np.minimum.at(root, np.maximum(a, b)[apart], np.minimum(a, b)[apart])
        while (root != root[root]).any():
            root = root[root]
    return root


def linked_fingerprints(prints: DataFrame, most_bits: int = 2) -> DataFrame:
    """Edges ``a``, ``b`` that connect all fingerprints at most ``most_bits`` (0 to 3) apart, without listing every pair.

    ``prints`` holds distinct fingerprints. Two that differ in d bits agree in at least
    4 - d quarters, so they meet under a key made of that many.
    """
    if not 0 <= most_bits < QUARTERS:
        raise ValueError("most_bits must be between 0 and 3")
    kept = QUARTERS - most_bits
    masks = [sum(0xFFFF << 16 * quarter for quarter in chosen) for chosen in combinations(range(QUARTERS), kept)]
    keys = [F.struct(F.lit(n).alias("kind"), F.col("fingerprint").bitwiseAND(F.lit(mask - (mask >> 63 << 64))).alias("part")) for n, mask in enumerate(masks)]
    dealt = prints.select("fingerprint", F.explode(F.array(*keys)).alias("key")).select("fingerprint", "key.*")
    dealt = dealt.repartition("kind", "part")

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        dealt_here = list(batches)
        if not dealt_here:
            return
        codes, kinds, parts = (column.to_numpy() for column in pa.Table.from_batches(dealt_here).columns)
        for kind in np.unique(kinds):
            same, part = codes[kinds == kind], parts[kinds == kind]
            _, group, size = np.unique(part, return_inverse=True, return_counts=True)
            some = np.unique(same[size[group] > 1]).view(np.uint64)
            some = some[np.argsort(gray_rank(some))]
            root = roots_of(len(some), *close_pairs(some, most_bits))
            moved = np.flatnonzero(root != np.arange(len(some)))
            yield pa.RecordBatch.from_arrays([pa.array(some[moved].view(np.int64)), pa.array(some[root[moved]].view(np.int64))], names=["a", "b"])

    return dealt.mapInArrow(link, "a long, b long")


def near_duplicate_groups(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle_words: int = 3, most_bits: int = 2) -> DataFrame:
    """One row per input row: ``key``, ``fingerprint`` and ``component_id``, the smallest key it is linked to.

    Texts link if their fingerprints differ in at most ``most_bits`` bits, and groups hold
    everything reachable over links. Copies share a fingerprint and are linked through it
    once, however many there are. A row with a null key takes part and gets its group's smallest key.
    """
    printed = cut_lineage(add_fingerprints(docs.select(key, text), text, shingle_words).select(key, "fingerprint"), "fingerprints")
    prints = printed.groupBy("fingerprint").agg(F.min(key).alias("first"), F.count("*").alias("copies"))
    links = connected_components(linked_fingerprints(prints.select("fingerprint"), most_bits)).withColumnRenamed("node", "fingerprint")
    members = links.join(prints, "fingerprint")
    joined = members.join(members.groupBy("component").agg(F.min("first").alias("smallest")), "component").select("fingerprint", "smallest")
    groups = cut_lineage(prints.join(joined, "fingerprint", "left").select("fingerprint", F.coalesce("smallest", "first").alias("component_id"), "copies"), "fingerprint-groups")
    # Fingerprints that stand for many rows are few, so every task gets them and their rows stay where they are.
    often = F.col("copies") * COMMON > printed.count()
    common = F.broadcast(groups.where(often).select("fingerprint", F.struct("component_id").alias("common")))
    placed = printed.join(common, "fingerprint", "left")
    rest = placed.where("common is null").join(groups.where(~often), "fingerprint")
    return placed.where("common is not null").select(key, "fingerprint", "common.component_id").unionByName(rest.select(key, "fingerprint", "component_id"))
