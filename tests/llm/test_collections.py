"""Operators that compare documents, vectors and URLs with each other.

All texts here are made up for the tests.
"""
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from conftest import data_dir
from roostlake.llm import catalog, jaccard
from roostlake.llm.components import components
from roostlake.llm.neighbours import nearest
from roostlake.llm.urls import judge_urls


def plain_groups(texts):
    """Size of each text's shingle set, and the smallest index that links lead to."""
    sets = []
    for text in texts:
        words = (text or "").encode().lower().split()
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    root = list(range(len(texts)))

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for i, one in enumerate(sets):
        for j in range(i):
            if one and 100 * len(one & sets[j]) >= 80 * len(one | sets[j]):
                low, high = sorted((find(i), find(j)))
                root[high] = low
    return [(len(s), find(i)) for i, s in enumerate(sets)]


def varied_texts():
    rng = random.Random(4)
    word = lambda: "".join(rng.choices("abcdefgh", k=4))
    passage = [word() for _ in range(30)]
    base = [word() for _ in range(60)]
    texts = [None, "", " \n ", "one", "ONE", "É one", "é one", "one two three four five", "One two three four five"]
    for _ in range(60):  # near copies of one text, of which not all pairs are similar
        copy = base.copy()
        copy[rng.randrange(60)] = word()
        texts.append(" ".join(copy))
    chain = [word() for _ in range(100)]
    for step in range(12):  # each similar to the next only
        texts.append(" ".join(chain[step * 8:] + [f"w{i}" for i in range(step * 8)]))
    texts += [" ".join(passage + [word() for _ in range(n)]) for n in range(0, 40, 2)]
    texts += [" ".join(word() for _ in range(50)) for _ in range(20)] + [texts[12]] * 5
    return texts


@pytest.mark.parametrize("block", [1024, 16])
def test_near_copies_are_those_of_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(jaccard, "BLOCK", block)
    texts = varied_texts()
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, set_key int").repartition(3)
    rows = jaccard.similar_texts(docs).orderBy("doc_id").collect()
    assert [(r["n_shingles"], r["component_id"]) for r in rows] == plain_groups(texts)


def test_near_copies_of_nothing(spark):
    assert jaccard.similar_texts(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_components_of_chains_stars_and_pairs(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(200, 201), (201, 200), (5, 5), (300, None)]
    found = {r["node"]: r["component"] for r in components(spark.createDataFrame(edges, "x long, y long")).collect()}
    assert found == {**dict.fromkeys(range(41), 0), **dict.fromkeys(range(100, 140), 100), 200: 200, 201: 200}


def test_nearest_vectors_reach_the_recall(spark):
    vectors = catalog.table(spark, data_dir("sf0.1"), "embeddings").select("vec_id", "embedding").collect()
    ids, table = np.array([v["vec_id"] for v in vectors]), np.array([v["embedding"] for v in vectors], float)
    found = {}
    for r in catalog.nearest_vectors(spark, data_dir("sf0.1")).collect():
        found.setdefault(r["query_id"], {})[r["rank"]] = (r["vec_id"], r["score"])
    hits = 0
    for at in np.flatnonzero(ids % 20 == 0):
        scores = table @ table[at]
        scores[at] = -2
        best = set(ids[np.lexsort((ids, -scores))[:20]])
        own = found[ids[at]]
        assert sorted(own) == list(range(1, 21))
        assert all(abs(scores[ids == v][0] - s) < 1e-9 for v, s in own.values())
        hits += len(best & {v for v, _ in own.values()})
    assert hits >= 0.9 * 20 * len(found)


@pytest.mark.parametrize("count", [2, 12, 24, 60])
def test_small_tables_give_all_candidates(spark, count):
    table = np.random.default_rng(count).normal(size=(count, 5))
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(table)], "vec_id long, embedding array<double>")
    found = {}
    for r in nearest(vectors, vectors).orderBy("rank").collect():
        found.setdefault(r["query_id"], []).append(r["vec_id"])
    assert {q: len(near) for q, near in found.items()} == dict.fromkeys(range(count), min(20, count - 1))
    if count <= 21:
        assert all(near == sorted(set(range(count)) - {q}, key=lambda v: -table[v] @ table[q]) for q, near in found.items())


def test_nearest_passes_over_unusable_vectors_and_breaks_ties_by_id(spark):
    same = [1.0, 0.0, 0.0]
    rows = [(i, same) for i in range(30, 0, -1)] + [(40, None), (41, [0.0] * 3), (42, [1.0, None, 0.0]), (43, [float("nan"), 1.0, 0.0]), (44, [1.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>").withColumn("id", F.lit("x"))
    found = nearest(vectors, vectors.where("vec_id in (3, 40, 41)"), k=5).orderBy("rank").collect()
    assert [(r["query_id"], r["vec_id"], r["score"]) for r in found] == [(3, v, 1.0) for v in (1, 2, 4, 5, 6)]
    assert nearest(vectors.limit(0), vectors.limit(0)).count() == 0


def test_longest_rule_judges_a_url(spark):
    urls = ["http://a.Example.net/en/1", "https://example.net/de/1?x=/en/", "http://xexample.net/en/", "http://m.example.com/de/", "http://example.com/dex",
            "http://site.org/fr/2#top", "net/", None, "", "http://", "http://net", "x://y://net/", "http://example.org/x"]
    pages = spark.createDataFrame([(i, u, "z") for i, u in enumerate(urls)] + [(0, urls[0], "z")], "page_id long, url string, rule string")
    rules = spark.createDataFrame(catalog.URL_RULES + [("", "/", "block"), (None, None, "block")], "host string, path string, verdict string")
    got = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in judge_urls(pages, rules).collect()}
    assert judge_urls(pages, rules).count() == len(urls) + 1
    assert got == {
        0: ("a.example.net", "/en/1", "example.net/en/", "allow"), 1: ("example.net", "/de/1", "net/", "block"), 2: ("xexample.net", "/en/", "net/", "block"),
        3: ("m.example.com", "/de/", "example.com/de/", "block"), 4: ("example.com", "/dex", None, "allow"), 5: ("site.org", "/fr/2", "org/fr/", "allow"),
        6: ("", "", None, "allow"), 7: ("", "", None, "allow"), 8: ("", "", None, "allow"), 9: ("", "", None, "allow"), 10: ("net", "", None, "allow"),
        11: ("y:", "//net/", None, "allow"), 12: ("example.org", "/x", None, "allow")}
    assert judge_urls(pages, rules.limit(0)).where("verdict = 'allow'").count() == len(urls) + 1


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_pipeline_keeps_clean_documents_once(spark, folder):
    docs = catalog.table(spark, data_dir(folder), "documents").withColumns({
        c: F.lit("kept") for c in ("toxicity", "_id", "_text", "_live", "times", "Leaks", "text_key")})
    for name, step in corpus_pipeline.STAGES:
        before, docs = docs, corpus_pipeline.stage(step(spark, docs, data_dir(folder)), f"test-{name}")
        if name != "pieces":
            assert docs.columns == before.columns
        assert 0.75 * before.count() <= docs.count() <= before.count()


def test_one_copy_stays(spark):
    text = "a b c d e f g h"
    rows = [(3, text), (2, text), (2, text), (7, "other words"), (2, "third text of its own"), (None, ""), (8, ""), (9, None), (None, text)]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, text_key string")
    kept = corpus_pipeline.keep_one_copy(spark, docs, "").collect()
    assert sorted(((r["doc_id"], r["text"]) for r in kept), key=repr) == sorted(
        [(2, text), (7, "other words"), (2, "third text of its own"), (None, ""), (8, ""), (9, None)], key=repr)


def test_live_credentials_are_redacted(spark):
    docs = spark.createDataFrame([(1, "x password=abcdef12 y", "s", 21), (2, None, "s", 0), (3, "clean", "s", 5)], "doc_id long, text string, source string, n_chars int")
    rows = corpus_pipeline.redact_credentials(spark, docs, "").orderBy("doc_id").collect()
    assert [tuple(r) for r in rows] == [(1, "x [ASSIGN] y", "s", 12), (2, None, "s", 0), (3, "clean", "s", 5)]
