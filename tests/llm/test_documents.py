"""Quality, language, mixing, near-duplicates and scoring on small tables and against brute force."""

import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from bazaar.llm import language_model
from bazaar.llm.language import identify_languages, learn_languages
from bazaar.llm.language_model import learn_language_model, score_texts
from bazaar.llm.mixing import sample_to_targets
from bazaar.llm.near_duplicates import close_pairs, gray_rank, near_duplicate_groups
from bazaar.llm.quality import apply_quality_rules, binomial_at_most

WORD = re.compile(r"[^\x20\x09-\x0D]+")
WORD_BYTES = re.compile(rb"[^\x20\x09-\x0D]+")


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def measures(text):
    words = WORD.findall(text or "")
    windows = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
    repeated = {i + n for i in range(len(words) - 4) if windows[tuple(words[i : i + 5])] > 1 for n in range(5)}
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated)


def test_measures_equal_a_plain_count(spark, texts, documents):
    labels = spark.createDataFrame([(4, 1), (4, 0), (5, None)], "doc_id long, quality int")
    for docs in (texts, documents):
        found = apply_quality_rules(docs, labels).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words").collect()
        assert Counter(map(tuple, found)) == Counter((r.doc_id, *measures(r.text)) for r in docs.collect())
    assert apply_quality_rules(texts.where("false"), labels.where("false")).count() == 0


def test_binomial_bound_is_exact(spark):
    cases = [(0, 10), (3, 400), (5, 1000), (15, 2000), (30, 1000)]
    rows = spark.createDataFrame(cases, "k long, n long").select("k", "n", binomial_at_most(F.col("k"), F.col("n"), 0.01).alias("p")).collect()
    for k, n, p in rows:
        wanted = sum(math.comb(n, i) * 0.01**i * 0.99 ** (n - i) for i in range(k + 1)) if k < n * 0.01 else 1
        assert p == pytest.approx(wanted, rel=1e-8)


def test_a_rule_needs_enough_good_texts(spark):
    good, bad = "plain words without any marks at all in this line", "#### " * 4 + "many marks and some words here too you see ####"
    docs = spark.createDataFrame([(i, bad if i % 4 == 0 else good, "aa" if i < 8000 else "bb") for i in range(8040)], "doc_id long, text string, lang string")
    labels = docs.select("doc_id", (F.col("doc_id") % 4 != 0).cast("int").alias("quality"))
    kept = {(r.lang, r.bad): r.kept for r in apply_quality_rules(docs, labels).join(docs, "doc_id").groupBy("lang", (F.col("doc_id") % 4 == 0).alias("bad")).agg(F.avg(F.col("kept").cast("int")).alias("kept")).collect()}
    assert kept == {("aa", False): 1, ("aa", True): 0, ("bb", False): 1, ("bb", True): 1}


def test_languages_of_unseen_texts(spark, texts, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    model = learn_languages(docs.where("doc_id % 3 != 1"))
    found = identify_languages(docs.where("doc_id % 3 = 1"), model)
    assert found.where("lang = lang_pred").count() / found.count() > 0.97
    odd = {r.doc_id: r for r in identify_languages(texts, model).collect()}
    assert [odd[key].lang_pred for key in (1, 2, 3)] == ["und"] * 3 and odd[4].lang_pred == "en"
    assert identify_languages(texts, learn_languages(docs.where("false"))).where("lang_pred != 'und' or score != 0").count() == 0
    halves = [" ".join(r.text for r in docs.where(f"lang = '{name}' and n_chars > 1000").limit(1).collect())[:1000] for name in ("en", "de")]
    mixed = identify_languages(spark.createDataFrame([(1, " ".join(halves))], "doc_id long, text string"), model).first()
    assert set(mixed.languages) == {"en", "de"} and mixed.shares[0] == pytest.approx(0.5, abs=0.15)


def test_drawn_tokens_follow_the_targets(spark):
    rows = [(i, "ab"[i % 10 == 0], "xy"[i % 3 == 0], 10) for i in range(30_000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, n_tokens int")
    targets = {"source": {"a": 0.7, "b": 0.3}, "lang": {"x": 0.5, "y": 0.5}}
    found = sample_to_targets(docs, ["source", "lang"], targets=targets, keep=0.2).where("drawn")
    total = found.count()
    assert total == pytest.approx(6000, rel=0.05)
    assert found.where("source = 'b'").count() / total == pytest.approx(0.3, abs=0.02)
    assert found.where("lang = 'y'").count() / total == pytest.approx(0.5, abs=0.02)


def test_targets_beyond_what_there_is_are_capped(spark):
    # Made-up cells: "rare" owns too little for its target, and so do both listed values of "only".
    pick = np.random.default_rng(2)
    cells = [(source, lang, int(pick.integers(200, 2000)) // (20 if source == "rare" else 1)) for source in ("a", "b", "c", "rare") for lang in ("x", "y", "z")]
    docs = spark.createDataFrame([(at, *cell, "old") for at, cell in enumerate(cells)], "doc_id long, source string, lang string, n_tokens int, _probability string")
    tokens = np.array([cell[2] for cell in cells], float).reshape(4, 3)
    wanted = {"source": {"a": 0.2, "b": 0.3, "c": 0.1, "rare": 0.4}, "lang": {"x": 0.5, "y": 0.3, "z": 0.2}}
    found = sample_to_targets(docs, ["source", "lang"], targets=wanted, keep=0.4, tolerance=1e-5).orderBy("doc_id").collect()
    drawn = np.array([row.probability * row.n_tokens for row in found]).reshape(4, 3)
    total, rare = 0.4 * tokens.sum(), tokens[3].sum()
    targets = [np.append(np.array([2, 3, 1]) / 6 * (total - rare), rare), np.array([0.5, 0.3, 0.2]) * total]
    weights = tokens.copy()
    for _ in range(500):
        for axis, target in enumerate(targets):
            weights = np.minimum(tokens, weights * np.expand_dims(target / weights.sum(1 - axis), 1 - axis))
    assert drawn.sum(1) == pytest.approx(targets[0], rel=1e-3) and drawn.sum(0) == pytest.approx(targets[1], rel=1e-3)
    assert drawn == pytest.approx(weights, rel=0.01)
    only = sample_to_targets(docs, ["source"], targets={"source": {"rare": 1.0}}, keep=0.4).collect()
    assert {row.source: row.probability for row in only} == {"a": 0, "b": 0, "c": 0, "rare": 1} and only[0]["_probability"] == "old"


def test_mixing_takes_odd_rows(spark, texts):
    rows = texts.withColumn("drawn", F.lit("old")).withColumn("n_tokens", F.when(F.col("doc_id") > 4, F.col("n_tokens")))
    found = sample_to_targets(rows, ["lang", "text"])
    assert found.count() == texts.count() and found.where("probability is null or drawn is null and doc_id is not null").count() == 0
    assert sample_to_targets(rows.where("false"), ["lang"]).count() == 0


def test_index_finds_all_close_fingerprints():
    draw = np.random.default_rng(1)
    base = draw.integers(0, 2**63, 200, dtype=np.uint64)
    flips = [np.uint64(1) << draw.integers(0, 64, 200).astype(np.uint64) for _ in range(6)]
    codes = np.unique(np.concatenate([base, *[base ^ x ^ y for x, y in zip(flips, flips[1:])], np.arange(70, dtype=np.uint64)]))
    codes = codes[np.argsort(gray_rank(codes))]
    for most in (0, 1, 2, 3):
        wanted = np.nonzero(np.triu(np.bitwise_count(codes[:, None] ^ codes) <= most, 1))
        assert set(zip(*map(np.ndarray.tolist, close_pairs(codes, most)))) == set(zip(*map(np.ndarray.tolist, wanted)))


def test_groups_equal_brute_force(texts, documents):
    from xxhash import xxh64_intdigest

    def fingerprint(text):
        words = WORD.findall(lower(text))
        hashes = [xxh64_intdigest(" ".join(words[i : i + 3]), 42) for i in range(max(1, len(words) - 2))] if words else []
        return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))

    docs = texts.select("doc_id", "text").where("doc_id is not null").unionByName(documents.select((F.col("doc_id") + 100).alias("doc_id"), "text"))
    rows = docs.collect()
    prints = [fingerprint(r.text) for r in rows]
    group = {r.doc_id: r.doc_id for r in rows}
    for _ in rows:
        before = dict(group)
        for r, x in zip(rows, prints):
            group[r.doc_id] = min(group[s.doc_id] for s, y in zip(rows, prints) if (x ^ y).bit_count() <= 2)
        if group == before:
            break
    found = near_duplicate_groups(docs).collect()
    assert Counter((r.doc_id, r.fingerprint % 2**64, r.component_id) for r in found) == Counter((r.doc_id, x, group[r.doc_id]) for r, x in zip(rows, prints))
    assert near_duplicate_groups(docs.where("false")).count() == 0


def test_scores_of_texts(texts, documents):
    model = learn_language_model(documents)
    counts = Counter(word for r in documents.collect() for word in [*WORD.findall(lower(r.text)), "\n"])
    total = sum(counts.values())
    for row, source in zip(*(sorted(x.collect(), key=lambda r: (r.doc_id is not None, r.doc_id)) for x in (score_texts(texts.drop("text").join(texts.select("doc_id", "text").distinct(), "doc_id"), model), texts.where("doc_id is not null")))):
        words = [*WORD.findall(lower(source.text)), "\n"]
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(words), sum(counts[w] > 0 for w in words), total)
        assert row.base_score == pytest.approx(sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in words))
        assert row.score < 0
    chances = 10.0 ** model.known.automaton.chances[:, :-1].astype(float)
    unseen = 256 - (chances.shape[1] - 1)
    assert np.allclose(chances[:, :-1].sum(1) + unseen * chances[:, -1], 1, atol=1e-5)
    assert score_texts(texts, learn_language_model(texts.where("false"))).count() == texts.count()


def test_rare_contexts_count_like_frequent_ones(documents, monkeypatch):
    docs = documents.select("doc_id", "text", (F.col("doc_id") % 3 == 0).alias("held_out"))
    scores = []
    for cells in (10**9, 10**5, 0):
        monkeypatch.setattr(language_model, "MOST_CELLS", cells)
        scores.append({r.doc_id: r.score for r in score_texts(docs, learn_language_model(docs.where("not held_out"))).collect()})
    assert scores[1] == pytest.approx(scores[0], rel=1e-5) and scores[2] == pytest.approx(scores[0], rel=1e-5)


def test_scores_equal_a_plain_backoff_model(spark, monkeypatch):
    # Made-up texts: the model learns from the first ones, with few or no contexts in the automaton.
    known, asked = ["The cat sat.", "the  cat ran", "a mat", "", None, "Ünter"], ["the cat sat", "A dog\n ran ", "", None, "zzz the cat"]
    order, end = language_model.ORDER, b"\xff"

    def spelled(text):
        return end * (order - 1) + b" ".join(WORD_BYTES.findall((text or "").encode().lower())) + end

    counts = Counter(spelled(text)[at - length : at + 1] for text in known for at in range(order - 1, len(spelled(text))) for length in range(order))

    def chance(context, symbol):
        shorter = chance(context[1:], symbol) if context else 1 / 256
        after = [n for gram, n in counts.items() if len(gram) == len(context) + 1 and gram.startswith(context)]
        seen = counts[context + symbol]
        return (max(seen - language_model.DISCOUNT, 0) + language_model.DISCOUNT * len(after) * shorter) / sum(after) if after else shorter

    wanted = {at: sum(math.log10(chance(text[i - order + 1 : i], text[i : i + 1])) for i in range(order - 1, len(text))) for at, text in enumerate(map(spelled, asked))}
    for cells in (10**6, 0):
        monkeypatch.setattr(language_model, "MOST_CELLS", cells)
        model = learn_language_model(spark.createDataFrame([(x,) for x in known], "text string"))
        found = score_texts(spark.createDataFrame(list(enumerate(asked)), "doc_id long, text string"), model)
        assert {r.doc_id: r.score for r in found.collect()} == pytest.approx(wanted, rel=1e-4)
