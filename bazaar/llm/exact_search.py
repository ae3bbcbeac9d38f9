"""Exact search for the largest inner products of whole-number vectors, term by term.

Vectors are kept sparse. A task turns the rows that it compares into postings, one list per
position of the vector. For each query it takes the lists of the query's own positions and adds
their weights, times the query's, into one array of scores for all rows. The highest scores are
partitioned off and merged with the best so far.

Queries are dealt into blocks of bounded size and the other rows into slices. Each pair of a
block and a slice is one task, which reads its slice as a stream.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..workspace import cut_lineage
from .batches import cut

#: Queries that a task holds, on average.
BLOCK_QUERIES = 4096
#: Rows that a task compares with its queries, where there are enough for so many slices.
SLICE_ROWS = 1_000_000
LEAST_SLICES = 8
#: Weights that are turned into postings at a time.
POSTINGS = 1 << 20
NONE = np.iinfo(np.int64).min


class Postings:
    """Rows by the positions at which they have a weight; rows are sorted by key."""

    def __init__(self, batch: pa.RecordBatch):
        order = pc.sort_indices(batch["key"])
        self.keys, lists = batch["key"].take(order).to_numpy(), batch["weights"].take(order)
        terms = lists.flatten()
        position, weight = terms.field("position").to_numpy(), terms.field("weight").to_numpy()
        row = np.repeat(np.arange(len(self.keys)), pc.list_value_length(lists).to_numpy())
        by_position = np.argsort(position, kind="stable")
        found, starts = np.unique(position[by_position], return_index=True)
        ends = np.append(starts[1:], len(position))
        row, weight = row[by_position], weight[by_position]
        self.lists = {term: (row[start:end], weight[start:end]) for term, start, end in zip(found.tolist(), starts.tolist(), ends.tolist())}

    def scores(self, terms: list[tuple[int, int]]) -> np.ndarray:
        """Inner product of a query's ``terms`` with each row."""
        total = np.zeros(len(self.keys), np.int64)
        for position, weight in terms:
            if position in self.lists:
                rows, weights = self.lists[position]
                total[rows] += weights * weight
        return total


def best_of(scores: np.ndarray, keys: np.ndarray, most: int) -> np.ndarray:
    """Places of the ``most`` highest scores in each line, the highest first and equal ones by key."""
    return np.lexsort((keys, ~scores), axis=1)[:, :most]


class Queries:
    """A block of queries with the best rows found so far."""

    def __init__(self, batches: list[pa.RecordBatch], most: int):
        self.keys = np.concatenate([batch["key"].to_numpy() for batch in batches])
        self.terms = [[(term["position"], term["weight"]) for term in terms] for batch in batches for terms in batch["weights"].to_pylist()]
        self.most = most
        self.found, self.scores = np.zeros((len(self.keys), most), np.int64), np.full((len(self.keys), most), NONE)

    def compare(self, rows: Postings) -> None:
        """Merge the best of the rows into the best so far."""
        size = min(self.most, len(rows.keys))
        at = np.minimum(np.searchsorted(rows.keys, self.keys), len(rows.keys) - 1)
        own = np.where(rows.keys[at] == self.keys, at, -1)
        found, scores = np.zeros((len(self.keys), size), np.int64), np.full((len(self.keys), size), NONE)
        for query, terms in enumerate(self.terms):
            products = rows.scores(terms)
            if own[query] >= 0:
                products[own[query]] = NONE
            least = max(np.partition(products, len(products) - size)[len(products) - size], self.scores[query, -1])
            some = np.flatnonzero(products >= least)
            some = some[np.argsort(~products[some], kind="stable")[:size]]  # rows are in order of their keys
            found[query, : len(some)], scores[query, : len(some)] = rows.keys[some], products[some]
        found, scores = np.hstack([self.found, found]), np.hstack([self.scores, scores])
        best = best_of(scores, found, self.most)
        self.found, self.scores = np.take_along_axis(found, best, 1), np.take_along_axis(scores, best, 1)

    def result(self) -> pa.RecordBatch:
        real = self.scores != NONE
        return pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(self.keys, real.sum(1))), pa.array(self.found[real]), pa.array(self.scores[real])], names=["query_id", "key", "score"]
        )


def search_exactly(rows: DataFrame, is_query: Column, key: str = "vec_id", vector: str = "embedding", neighbours: int = 20) -> DataFrame:
    """The ``neighbours`` other rows with the largest inner product for each row that meets ``is_query``.

    Returns ``query_id``, ``rank`` from 1, ``key`` and ``score``. Equal scores go by the smaller key; a query has fewer rows
    only if there are no more. ``vector`` holds whole numbers whose products add up within 64 bits; a shorter vector counts
    as filled up with 0. Rows without a key or vector, or with a null in it, take no part. Of rows with the same key, that
    with the smallest vector counts. Other columns are not returned.
    """
    whole = F.col(vector).cast("array<long>")
    terms = F.filter(F.transform("vector", lambda weight, at: F.struct(at.alias("position"), weight.alias("weight"))), lambda term: term["weight"] != 0)
    usable = rows.select(F.col(key).cast("long").alias("key"), whole.alias("vector"), F.coalesce(is_query, F.lit(False)).alias("asked"))
    usable = usable.where(F.col("key").isNotNull() & ~F.coalesce(F.exists("vector", F.isnull), F.lit(True)))
    single = usable.groupBy("key").agg(F.min("vector").alias("vector"), F.max("asked").alias("asked"))
    sparse = cut_lineage(single.select("key", "asked", terms.alias("weights")), "sparse-vectors")
    count, asked = sparse.agg(F.count("*"), F.count_if("asked")).first()
    blocks, slices = max(1, -(-asked // BLOCK_QUERIES)), max(LEAST_SLICES, -(-count // SLICE_ROWS))

    def dealt(number: int) -> Column:
        return F.pmod(F.xxhash64("key"), F.lit(number)).cast("int")

    def each(number: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(number - 1)))

    queries = sparse.where("asked").select("key", "weights", F.lit(0).alias("kind"), dealt(blocks).alias("block"), each(slices).alias("slice"))
    others = sparse.select("key", "weights", F.lit(1).alias("kind"), each(blocks).alias("block"), dealt(slices).alias("slice"))
    pairs = queries.unionByName(others).repartitionById(blocks * slices, F.col("block") * slices + F.col("slice")).sortWithinPartitions("kind")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, block = [], None
        for batch in batches:
            first = int(pc.sum(pc.equal(batch["kind"], 0)).as_py() or 0)
            if first:
                waiting.append(batch.slice(0, first))
            rest = batch.slice(first)
            if not waiting or not rest.num_rows:
                continue
            block = block or Queries(waiting, neighbours)
            for part in cut(rest, pc.list_value_length(rest["weights"]), POSTINGS):
                block.compare(Postings(part))
        if block:
            yield block.result()

    found = pairs.mapInArrow(compare, "query_id long, key long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "key")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= neighbours)
    return ranked.select("query_id", "rank", F.col("key").alias(key), "score")
