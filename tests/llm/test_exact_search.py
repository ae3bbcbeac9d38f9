"""Exact search against a full comparison, on made-up vectors."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from bazaar.llm import exact_search
from bazaar.llm.exact_search import search_exactly

SCHEMA = "vec_id long, embedding array<long>, score string"


def compared(vectors, asked, most):
    found = []
    for query in asked:
        near = sorted((-int(np.dot(vectors[query], vector)), key) for key, vector in vectors.items() if key != query)
        found += [(query, rank, key, -score) for rank, (score, key) in enumerate(near[:most], 1)]
    return sorted(found)


@pytest.mark.parametrize("block,slice_rows,postings", [(4096, 1_000_000, 1 << 20), (20, 100, 40)])
def test_matches_a_full_comparison(spark, monkeypatch, block, slice_rows, postings):
    for name, value in (("BLOCK_QUERIES", block), ("SLICE_ROWS", slice_rows), ("POSTINGS", postings)):
        monkeypatch.setattr(exact_search, name, value)
    pick = np.random.default_rng(5)
    vectors = {int(key): pick.integers(-3, 4, 12) * pick.integers(0, 2, 12) for key in pick.permutation(400)}
    vectors |= {1000: np.zeros(12, int), 1001: np.zeros(12, int)}
    frame = spark.createDataFrame([(key, vector.tolist(), "old") for key, vector in vectors.items()], SCHEMA)
    found = search_exactly(frame, (F.col("vec_id") % 10 == 0), neighbours=15).collect()
    assert sorted(map(tuple, found)) == compared(vectors, [key for key in vectors if key % 10 == 0], 15)


def test_odd_rows(spark):
    rows = [(1, [2, 1]), (2, [1]), (2, [1]), (3, [0, 5]), (4, None), (5, [None, 1]), (None, [9, 9]), (6, []), (7, [3, -(2**40)])]
    frame = spark.createDataFrame([(*row, "old") for row in rows], SCHEMA)
    found = search_exactly(frame, F.col("vec_id").isin(1, 4, 6)).orderBy("query_id", "rank").collect()
    assert [tuple(row) for row in found] == [(1, 1, 3, 5), (1, 2, 2, 2), (1, 3, 6, 0), (1, 4, 7, 6 - 2**40), *[(6, at, key, 0) for at, key in enumerate((1, 2, 3, 7), 1)]]
    assert search_exactly(frame, F.lit(False)).count() == 0 and search_exactly(frame.where("false"), F.lit(True)).count() == 0
    assert search_exactly(frame.where("vec_id = 1"), F.lit(True)).count() == 0
