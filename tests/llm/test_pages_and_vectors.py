"""URL verdicts on made-up pages, and vector search against brute force."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from bazaar.llm import vectors as vectors_module
from bazaar.llm.urls import judge_pages
from bazaar.llm.vectors import search_vectors


def test_verdicts_reach_aliases(spark):
    rules = spark.createDataFrame(
        [("net", "/es/", "block"), ("net", "/fr/", "block"), ("com", "/", "allow"), ("bad.com", "/x", "block")], "host string, path string, verdict string"
    )
    pages = [
        (1, "http://A.org/x", '<link rel="canonical" href="http://b.net/es/1">', None, "block"),
        (2, "http://b.net/es/1?q", None, "net/es/", "block"),
        (3, None, None, None, "allow"),
        (4, "no address", "", None, "allow"),
        (5, "http://c.org/y/z", "<META content='0;URL=//b.net/fr/2' http-equiv=refresh>", None, "block"),
        (6, "http://www.c.org/y/z/", "", None, "block"),
        (7, "http://d.org/1", '<link href="http://b.net/fr/3" rel=canonical><meta http-equiv="refresh" content="5; url=http://ok.com/">', None, "allow"),
        (8, "http://sub.bad.com/xyz#top", "", "bad.com/x", "block"),
        (9, "http://bad.com/y", "", "com/", "allow"),
        (9, "http://bad.com/y", "", "com/", "allow"),
        (10, "http://ok.com", "", None, "allow"),
    ]
    frame = spark.createDataFrame([(*p[:3], "old") for p in pages], "page_id long, url string, html string, verdict string")
    found = judge_pages(frame, rules).orderBy("page_id").collect()
    assert [(r.page_id, r.rule, r.verdict) for r in found] == [(p[0], p[3], p[4]) for p in pages]
    assert (found[0].host, found[0].path) == ("a.org", "/x") and (found[2].host, found[2].path) == ("", "")
    assert judge_pages(frame.where("false"), rules).count() == 0


@pytest.mark.parametrize("seed", [1, 2])
def test_verdicts_follow_redirects_like_union_find(spark, seed):
    """Made-up redirects: chains, stars, loops, and one page that many lead to."""
    draw = np.random.default_rng(seed)
    sites = [f"{kind}{n}.org" for n in range(400) for kind in [("bad", "good", "site", "site", "site", "site")[draw.integers(6)]]]
    pairs = [(int(a), int(b)) for a, b in draw.integers(0, 400, (220, 2))] + [(n, n + 1) for n in range(40)] + [(n, 399) for n in range(360, 399)]
    root = list(range(400))

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in pairs:
        root[find(a)] = find(b)
    groups = {}
    for n, site in enumerate(sites):
        groups.setdefault(find(n), set()).add(site.rstrip(".org").rstrip("0123456789"))
    wanted = {}
    for n, site in enumerate(sites):
        kinds = groups[find(n)]
        inherited = "block" if "bad" in kinds and "good" not in kinds else "allow"
        wanted[n] = "block" if site.startswith("bad") else "allow" if site.startswith("good") else inherited
    assert sum(verdict == "block" and sites[n].startswith("site") for n, verdict in wanted.items()) > 5
    rules = spark.createDataFrame([(s, "/", "block" if s.startswith("bad") else "allow") for s in sites if not s.startswith("site")], "host string, path string, verdict string")
    pages = spark.createDataFrame([(n, f"http://{s}/p", None) for n, s in enumerate(sites)], "page_id long, url string, html string")
    sent = [(f"http://{sites[a]}/p", f"https://{sites[b]}/p?from=old") for a, b in pairs] + [(None, "http://bad.org/"), ("http://site.org/p", None), (None, None)]
    redirects = spark.createDataFrame(sent + sent[:9], "source string, target string")
    assert {r.page_id: r.verdict for r in judge_pages(pages, rules, redirects).collect()} == wanted


@pytest.mark.parametrize(("sample_rows", "block_rows"), [(8192, 20_000), (256, 20_000), (256, 7)])
def test_search_finds_the_largest_products(spark, data_root, monkeypatch, sample_rows, block_rows):
    monkeypatch.setattr(vectors_module, "SAMPLE_ROWS", sample_rows)
    monkeypatch.setattr(vectors_module, "BLOCK_ROWS", block_rows)
    rows = spark.read.parquet(f"{data_root}/sf0.1/embeddings.parquet").select("vec_id", (F.transform("embedding", lambda x: x * (1 + F.col("vec_id") % 3))).alias("embedding"))
    local = rows.toPandas().sort_values("vec_id")
    keys, vectors = local["vec_id"].to_numpy(), np.stack(local["embedding"]).astype(float)
    found = search_vectors(rows, F.col("vec_id") % 20 == 0).toPandas().groupby("query_id")
    hits = 0
    for query, near in found:
        products = vectors @ vectors[keys == query][0]
        products[keys == query] = -np.inf
        assert near["score"].to_numpy() == pytest.approx(np.sort(products[np.searchsorted(keys, near["vec_id"])])[::-1])
        assert near.sort_values("rank")["rank"].tolist() == list(range(1, 21))
        hits += len(set(near["vec_id"]) & set(keys[np.argsort(-products)[:20]]))
    assert hits / (20 * len(found)) >= 0.9


def test_unusable_vectors_take_no_part(spark):
    rows = [(1, [1.0, 0.0]), (2, [1.0, 0.0]), (2, [1.0, 0.0]), (3, [0.5, 0.5]), (4, None), (5, [0.0, 0.0]), (6, [float("nan"), 1.0]), (7, [None, 1.0]), (8, [1.0, 0.0]), (9, [])]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = search_vectors(frame, F.col("vec_id").isin(1, 4, 5)).orderBy("rank").collect()
    assert [(r.query_id, r.rank, r.vec_id, r.score) for r in found] == [(1, 1, 2, 1.0), (1, 2, 8, 1.0), (1, 3, 3, 0.5)]
    assert search_vectors(frame.where("vec_id = 4"), F.lit(True)).count() == 0
