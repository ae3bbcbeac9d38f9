"""Approximate search for the largest inner products over balanced posting lists.

A bounded sample is cut into small clusters of even size, and every vector goes to the
lists of its nearest clusters: one inside a cluster to few, one on a boundary to several.
A graph that links each centroid to its neighbours finds the lists near a query. Those
whose centroid is further away than a set ratio of the nearest one are left out.

Inner products become distances by one more coordinate, which gives all stored vectors
the same length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..workspace import cut_lineage

#: Rows that the index is fitted on. All rows are indexed.
SAMPLE_ROWS = 8192
#: Fewest sample rows behind a centroid; there are at most half as many lists as the root of the number of rows.
LIST_ROWS = 8
COPIES = 4
NEIGHBOURS = 24
#: Part of the sample's true neighbours that the lists within the ratio have to hold.
AIM = 0.96
#: Rows of a posting list, and queries of it, that one task compares; longer lists and larger sets of queries are split.
BLOCK_ROWS = 20_000


@dataclass(frozen=True)
class VectorIndex:
    """Centroids with their graph and starting points, the ratios for storing and for searching, and the sample."""

    length: float
    centroids: np.ndarray
    graph: np.ndarray
    entries: np.ndarray
    ratio: float
    keys: np.ndarray
    sample: np.ndarray


def lengthened(vectors: np.ndarray, length: float) -> np.ndarray:
    """Vectors with the coordinate that brings them to the common length."""
    rest = np.sqrt(np.maximum(length**2 - (vectors**2).sum(1), 0))
    return np.column_stack([vectors, rest])


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum((a**2).sum(1)[:, None] + (b**2).sum(1) - 2 * a @ b.T, 0))


def balanced_centroids(points: np.ndarray, most: int) -> np.ndarray:
    """Centres of clusters of at most ``most`` points, made by halving the points along their widest spread."""
    waiting, centres = [np.arange(len(points))], []
    while waiting:
        members = waiting.pop()
        own = points[members]
        centre = own.mean(0)
        if len(members) <= most:
            centres.append(centre)
            continue
        direction = own[((own - centre) ** 2).sum(1).argmax()] - centre
        for _ in range(5):
            direction = (own - centre).T @ ((own - centre) @ direction)
            direction /= max(np.linalg.norm(direction), 1e-300)
        order = np.argsort((own - centre) @ direction, kind="stable")
        waiting += np.array_split(members[order], 2)
    return np.array(centres)


def near_lists(index: VectorIndex, points: np.ndarray, ratio: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, centroid and distance for the centroids within ``ratio`` of each point's nearest, walking the graph."""
    seen = np.full((len(points), len(index.centroids)), np.inf)
    seen[:, index.entries] = distances(points, index.centroids[index.entries])
    opened = np.zeros(seen.shape, bool)
    squares = (index.centroids**2).sum(1)
    while True:
        within = seen <= ratio * seen.min(1, keepdims=True) + 1e-12
        row, centroid = np.nonzero(within & ~opened)
        if not len(row):
            row, centroid = np.nonzero(within)
            return row, centroid, seen[row, centroid]
        opened[row, centroid] = True
        new = np.zeros(seen.shape, bool)
        new[np.repeat(row, index.graph.shape[1]), index.graph[centroid].ravel()] = True
        row, centroid = np.nonzero(new & np.isinf(seen))
        square = (points[row] ** 2).sum(1) + squares[centroid] - 2 * np.einsum("ij,ij->i", points[row], index.centroids[centroid])
        seen[row, centroid] = np.sqrt(np.maximum(square, 0))


def vector_lists(points: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.arange(len(points) + 1) * points.shape[1], pa.int32()), pa.array(points.ravel()))


def best_rows(scores: np.ndarray, keys: np.ndarray, most: int) -> np.ndarray:
    """Positions of the ``most`` highest scores, the highest first and equal ones by key."""
    return np.lexsort((keys, -scores))[:most]


def usable(vectors: DataFrame, key: str, vector: str) -> DataFrame:
    """``key`` and ``vector`` as doubles, without vectors that are null, empty, zero or hold null or non-finite numbers."""
    whole = F.col(vector).cast("array<double>")
    bad = F.exists(whole, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vectors.select(F.col(key).alias("key"), whole.alias("vector")).where(~F.coalesce(bad, F.lit(True)) & F.exists(whole, lambda x: x != 0))


def fit_index(rows: DataFrame, neighbours: int) -> VectorIndex | None:
    """Fit centroids, graph and search ratio on ``SAMPLE_ROWS`` rows picked by their key's hash; None without rows."""
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    longest, count = rows.agg(F.max(square), F.count("*")).first()
    if longest is None:
        return None
    picked = rows.orderBy(F.xxhash64("key"), "key").limit(SAMPLE_ROWS).toPandas()
    keys, sample, length = picked["key"].to_numpy(), np.stack(picked["vector"]), float(np.sqrt(longest))
    points = lengthened(sample, length)
    centroids = balanced_centroids(points, max(LIST_ROWS, int(2 * len(points) / count**0.5)))
    graph = np.argsort(distances(centroids, centroids), axis=1, kind="stable")[:, 1 : NEIGHBOURS + 1]
    entries = np.unique(np.linspace(0, len(centroids) - 1, 32).astype(int))
    asked = np.column_stack([sample[:256], np.zeros(len(sample[:256]))])
    products = asked[:, :-1] @ sample.T
    np.fill_diagonal(products, -np.inf)
    wanted = np.argsort(-products, axis=1)[:, :neighbours]
    lists = np.argsort(distances(points, centroids), axis=1)[:, :COPIES]
    away = distances(asked, centroids)
    needed = np.take_along_axis(away[:, None, :], lists[wanted], 2).min(2) / np.maximum(away.min(1), 1e-12)[:, None]
    return VectorIndex(length, centroids, graph, entries, float(np.quantile(needed, AIM)), keys, sample)


def search_vectors(vectors: DataFrame, is_query, key: str = "vec_id", vector: str = "embedding", neighbours: int = 20) -> DataFrame:
    """For each row that meets ``is_query`` its nearest other rows: ``query_id``, ``rank``, ``key`` and ``score``.

    Nearest is the largest inner product of the vectors as doubles; equal ones go by the smaller key. Unusable
    vectors (see ``usable``) take no part, and repeated keys count once. All vectors have the same length.
    """
    rows = cut_lineage(usable(vectors, key, vector), "vectors")
    index = fit_index(rows, neighbours)
    empty = f"query_id long, rank int, `{key}` long, score double"
    if index is None:
        return vectors.sparkSession.createDataFrame([], empty)
    shared = vectors.sparkSession.sparkContext.broadcast(index)

    def batches_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part = batch.slice(at, 512)
                yield part["key"].to_numpy(), part["vector"].flatten().to_numpy().reshape(part.num_rows, -1)

    def store(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, points in batches_of(batches):
            row, centroid, distance = near_lists(shared.value, lengthened(points, shared.value.length), 1.3)
            order = np.lexsort((distance, row))
            row, centroid = row[order], centroid[order]
            copy = np.arange(len(row)) - np.searchsorted(row, row)
            row, centroid = row[copy < COPIES], centroid[copy < COPIES]
            yield pa.RecordBatch.from_arrays([pa.array(centroid.astype(np.int32)), pa.array(keys[row]), vector_lists(points[row])], names=["list", "key", "vector"])

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for keys, points in batches_of(batches):
            products = points @ known.sample.T
            products[keys[:, None] == known.keys] = -np.inf
            least = np.sort(products, axis=1)[:, -neighbours] if products.shape[1] >= neighbours else np.full(len(keys), -np.inf)
            row, centroid, _ = near_lists(known, np.column_stack([points, np.zeros(len(points))]), known.ratio)
            yield pa.RecordBatch.from_arrays(
                [pa.array(centroid.astype(np.int32)), pa.array(keys[row]), vector_lists(points[row]), pa.array(least[row])], names=["list", "key", "vector", "least"]
            )

    def compare_sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The sample's best rows for each query, so that every query has enough."""
        known = shared.value
        for keys, points in batches_of(batches):
            for query, own, products in zip(keys, points, points @ known.sample.T):
                products[known.keys == query] = -np.inf
                limit = np.partition(products, -neighbours)[-neighbours] if len(products) > neighbours else -np.inf
                some = np.flatnonzero((products >= limit - 1e-9 * (1 + abs(limit)) if limit > -np.inf else True) & (products > -np.inf))
                exact = (known.sample[some] * own).sum(1)
                best = best_rows(exact, known.keys[some], neighbours)
                yield pa.RecordBatch.from_arrays([pa.array([query] * len(best), pa.int64()), pa.array(known.keys[some][best]), pa.array(exact[best])], names=["query_id", "key", "score"])

    def compare(queries: pd.DataFrame, stored: pd.DataFrame) -> pd.DataFrame:
        """The best stored rows of one block for each query; the sample has shown how good they have to be."""
        found = []
        if len(queries) and len(stored):
            keys, points = stored["key"].to_numpy(), np.stack(stored["vector"])
            for at in range(0, len(queries), 128):
                asked = queries.iloc[at : at + 128]
                products = np.stack(asked["vector"]) @ points.T
                for query, own, least, near in zip(asked["key"], asked["vector"], asked["least"], products):
                    near[keys == query] = -np.inf
                    limit = least if len(near) <= neighbours else max(least, np.partition(near, -neighbours)[-neighbours])
                    some = np.flatnonzero((near >= limit - 1e-9 * (1 + abs(limit))) & (near > -np.inf)) if limit > -np.inf else np.flatnonzero(near > -np.inf)
                    exact = (points[some] * own).sum(1)
                    best = best_rows(exact, keys[some], neighbours)
                    found.append(pd.DataFrame({"query_id": query, "key": keys[some][best], "score": exact[best]}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "key": [], "score": []})

    stored = cut_lineage(rows.mapInArrow(store, "list int, key long, vector array<double>"), "postings")
    asked = usable(vectors.where(is_query), key, vector)
    probes = cut_lineage(asked.mapInArrow(probe, "list int, key long, vector array<double>, least double"), "probes")

    def parts(side: DataFrame, name: str) -> DataFrame:
        return side.groupBy("list").agg(F.ceil(F.count("*") / BLOCK_ROWS).alias(name))

    # One row per centroid, so every task gets it.
    sizes = F.broadcast(parts(stored, "block").join(parts(probes, "part"), "list"))

    def dealt(side: DataFrame, own: str, other: str) -> DataFrame:
        """Each row in one of its side's parts, once for every part of the other side."""
        every = F.explode(F.sequence(F.lit(0).cast("long"), F.col(other) - 1))
        placed = side.join(sizes, "list").withColumn(own, F.pmod(F.xxhash64("key"), own))
        return placed.select(*side.columns, own, every.alias(other)).groupBy("list", "block", "part")

    found = dealt(probes, "part", "block").cogroup(dealt(stored, "block", "part")).applyInPandas(compare, "query_id long, key long, score double")
    found = found.unionByName(asked.mapInArrow(compare_sample, "query_id long, key long, score double"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "key")
    ranked = found.groupBy("query_id", "key").agg(F.max("score").alias("score")).withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= neighbours).select("query_id", "rank", F.col("key").alias(key), "score")
