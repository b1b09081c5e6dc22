"""Licence scans, importance resampling and clustering against plain versions of the same rules.

All texts and vectors here are made up for the tests.
"""
import math
import random
import re
from collections import Counter
from hashlib import sha256
from itertools import pairwise
from zlib import crc32

import numpy as np
import pytest

from conftest import data_dir
from roostlake.llm import catalog, resampling
from roostlake.llm.clustering import cluster_vectors
from roostlake.llm.licences import MORE_NAMES, NAMES, NOTICES, LicenceAutomaton, with_licences
from roostlake.llm.resampling import nth_key, resample
from roostlake.llm.words import word_blocks

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def plain_words(text):
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(WORD, lower)


@pytest.mark.parametrize("size", [1, 7, 1 << 20])
def test_words_do_not_depend_on_the_block_size(size):
    for text in [None, "", " ", "İstanbul É one-two_three\x1c4", "ab" * 50, "a " * 40]:
        found = [word.decode() for block in word_blocks((text or "").encode(), size) for word in block]
        assert found == plain_words(text)


# ---------------------------------------------------------------- licences


def test_matching_statistics_are_the_longest_runs_of_any_licence_text():
    automaton = LicenceAutomaton(NAMES | MORE_NAMES, NOTICES)
    texts = [plain_words(t) for t in [*NAMES, *MORE_NAMES, *NOTICES.values()]]
    runs = {tuple(t[i:j]) for t in texts for i in range(len(t)) for j in range(i + 1, len(t) + 1)}
    rng = random.Random(5)
    for _ in range(60):
        words = []
        while len(words) < 60:
            source = rng.choice(texts)
            at = rng.randrange(len(source))
            words += source[at:at + rng.randrange(1, 9)] + ["other"] * (rng.random() < 0.2)
        found = {end: size for end, size, _ in automaton.statistics(" ".join(words).encode())}
        for end in range(1, len(words) + 1):
            assert found.get(end, 0) == max((n for n in range(1, end + 1) if tuple(words[end - n:end]) in runs), default=0)


def test_licence_names_are_found_where_their_words_stand(spark):
    rng = random.Random(3)
    words = sorted({w for name in [*NAMES, *MORE_NAMES] for w in name.split()}) + ["other"]
    texts = [None, "", "GNU\nGeneral-Public (License)", "mit license " * 3000] + [" ".join(rng.choices(words, k=80)) for _ in range(150)]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, licences int")
    for row in with_licences(docs).collect():
        own = plain_words(texts[row["doc_id"]])
        expected = sorted((at, label) for name, label in (NAMES | MORE_NAMES).items() for at in range(len(own))
                          if own[at:at + len(name.split())] == name.split())
        assert row["licences"]["words"] == len(own)
        assert sorted((n["start"], n["label"]) for n in row["licences"]["names"]) == expected


def test_edited_notices_are_covered_as_one_span(spark):
    edited = NOTICES["mit"].replace("modify", "change").replace("free of charge", "gratis")
    texts = ["some words before " + edited + " and after", NOTICES["lgpl"] + NOTICES["lgpl"], "you may not use this at all", NOTICES["gpl"][:200]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    mit, twice, nothing, part = [r["licences"]["notices"] for r in with_licences(docs, names={}).orderBy("doc_id").collect()]
    assert [(n["label"], n["start"], n["end"]) for n in mit] == [("mit", 3, 3 + len(plain_words(edited)))] and mit[0]["share"] > 0.9
    size = len(plain_words(NOTICES["lgpl"]))
    assert [(n["label"], n["start"], n["end"], n["share"]) for n in twice] == [("lgpl", 0, size, 1.0), ("lgpl", size, 2 * size, 1.0)]
    assert all(n["share"] < 0.2 for n in nothing) and 0.2 < part[0]["share"] < 0.8


def test_licence_report(spark):
    rows = catalog.licence_labels(spark, data_dir("odd")).collect()
    texts = {r["doc_id"]: r["text"] for r in catalog.table(spark, data_dir("odd"), "documents").collect()}
    assert len(rows) == catalog.table(spark, data_dir("odd"), "documents").count()
    for row in rows:
        own = plain_words(texts[row["doc_id"]])
        hits = [(at, label) for name, label in NAMES.items() for at in range(len(own)) if own[at:at + len(name.split())] == name.split()]
        assert (row["n_words"], row["n_base"]) == (len(own), len(hits))
        assert (row["first_word"], row["last_word"]) == ((min(hits)[0], max(hits)[0]) if hits else (None, None))
        assert row["base_labels"] == ",".join(sorted({label for _, label in hits})) and 0 <= row["score"] <= 1


# ---------------------------------------------------------------- resampling


def plain_sample(docs, target, longest, least_words, percent, buckets=10_000):
    def features(text):
        words = plain_words(text)
        return [crc32(" ".join(words[i:i + n]).encode()) % buckets for n in range(1, longest + 1) for i in range(len(words) - n + 1)]

    own, other = Counter(), Counter()
    for _, text in docs:
        own.update(features(text))
    for text in target:
        other.update(features(text))
    own_all, other_all = own.total() + buckets, other.total() + buckets
    gain = lambda b: math.floor(1000 * math.log((other[b] + 1) * own_all / ((own[b] + 1) * other_all)))
    rows = []
    for key, text in docs:
        weight = sum(map(gain, features(text)))
        score = None
        if key is not None:
            chance = (int(sha256(f"2024:{key}".encode()).hexdigest()[:8], 16) + 0.5) / 4294967296
            score = weight + math.floor(-1000 * math.log(-math.log(chance)))
        rows.append([key, len(features(text)), weight, score, None])
    able = [i for i, (key, text) in enumerate(docs) if key is not None and len(plain_words(text)) >= least_words]
    for rank, i in enumerate(sorted(able, key=lambda i: (-rows[i][3], rows[i][0]))[:len(able) * percent // 100], 1):
        rows[i][4] = rank
    return sorted(map(tuple, rows), key=repr)


@pytest.mark.parametrize("longest", [1, 2])
def test_resampling_draws_what_a_plain_version_draws(spark, monkeypatch, longest):
    monkeypatch.setattr(resampling, "FEW_KEYS", 3)
    rng = random.Random(8)
    words = [f"w{i}" for i in range(40)] + ["é", "İ"]
    docs = [(i, " ".join(rng.choices(words[:rng.randrange(2, 42)], k=rng.randrange(60)))) for i in range(300)]
    docs += [(None, docs[5][1]), (300, None), (301, ""), *[docs[7]] * 20]
    target = [" ".join(words[:9]), "w1 w2", None]
    frame = spark.createDataFrame([(*d, 0) for d in docs], "doc_id long, text string, rank int").repartition(5)
    found = resample(frame, spark.createDataFrame([(t,) for t in target], "text string"), longest_run=longest, percent=30)
    assert sorted((tuple(r) for r in found.collect()), key=repr) == plain_sample(docs, target, longest, 20, 30)


def test_resampling_of_nothing(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert resample(empty, empty).count() == 0
    few = resample(spark.createDataFrame([(1, "a b c")], "doc_id long, text string"), empty).collect()
    assert [(r["n_features"], r["rank"]) for r in few] == [(3, None)]


def test_nth_key_is_that_of_the_sorted_keys(spark, monkeypatch):
    monkeypatch.setattr(resampling, "FEW_KEYS", 1)
    monkeypatch.setattr(resampling, "BLOCK_KEYS", 50)
    rng = random.Random(2)
    keys = [(rng.randrange(-5, 5), rng.randrange(30)) for _ in range(700)]
    frame = spark.createDataFrame(keys, "order long, doc_id long").repartition(4)
    for n in [1, 2, 350, 699, 700]:
        assert nth_key(frame, n) == sorted(keys)[n - 1]


def test_drawn_share_of_the_stored_documents(spark):
    rows = catalog.target_like_documents(spark, data_dir("sf0.01")).collect()
    drawn = sorted((r["rank"], -r["score"], r["doc_id"]) for r in rows if r["rank"])
    assert [r for r, *_ in drawn] == list(range(1, len(drawn) + 1)) and all(a[1:] < b[1:] for a, b in pairwise(drawn))


# ---------------------------------------------------------------- clusters


def plain_clusters(rows, clusters, rounds, size):
    able = [(key, np.array([math.floor(1024 * x) for x in vector])) for key, vector in rows
            if key is not None and vector is not None and len(vector) == size and all(x is not None and math.isfinite(x) for x in vector)]
    first = sorted(able, key=lambda r: (sha256(f"3:{r[0]}".encode()).hexdigest(), r[1].tolist()))[:clusters]
    centroids = [x for _, x in first]
    nearest = lambda x: min((int(((x - c) ** 2).sum()), i) for i, c in enumerate(centroids))
    for _ in range(rounds):
        near = [nearest(x)[1] for _, x in able]
        for i in set(near):
            members = [x for (_, x), c in zip(able, near) if c == i]
            centroids[i] = sum(members) // len(members)
    last = [(key, *nearest(x)[::-1]) for key, x in able]
    inertia = Counter()
    for _, cluster, distance in last:
        inertia[cluster] += distance
    digest = [sha256(",".join(map(str, c.tolist())).encode()).hexdigest() for c in centroids]
    return sorted((key, c, d, inertia[c], inertia.total(), digest[c]) for key, c, d in last)


@pytest.mark.parametrize("clusters, spread", [(8, 1.0), (8, 0.01), (40, 0.3), (1, 1.0)])
def test_clusters_are_those_of_plain_rounds(spark, clusters, spread):
    rng = np.random.default_rng(6)
    centres = rng.normal(size=(12, 6))
    rows = [(i, (centres[i % 12] + spread * rng.normal(size=6)).tolist()) for i in range(400)]
    rows += [(1000 + i, [0.5] * 6) for i in range(60)] + [rows[3]] * 5
    rows += [(2000, None), (2001, [1.0] * 5), (2002, [float("nan")] * 6), (2003, [None] * 6), (2004, [float("inf")] + [0.0] * 5), (None, [0.0] * 6)]
    vectors = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<double>, near string").repartition(5)
    found = cluster_vectors(vectors, clusters=clusters, rounds=6, size=6)
    assert sorted(tuple(r) for r in found.collect()) == plain_clusters(rows, clusters, 6, 6)


def test_clusters_of_few_vectors(spark):
    rows = [(1, [0.0, 1.0]), (2, [1.0, 0.0]), (3, [1e9, 0.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    assert {r["vec_id"]: r["distance"] for r in cluster_vectors(vectors, size=2).collect()} == {1: 0, 2: 0}
    assert cluster_vectors(vectors, size=64).count() == 0


def test_clusters_of_the_stored_vectors(spark):
    rows = [(r["vec_id"], r["embedding"]) for r in catalog.table(spark, data_dir("sf0.01"), "embeddings").collect()]
    assert sorted(tuple(r) for r in catalog.vector_clusters(spark, data_dir("sf0.01")).collect()) == plain_clusters(rows, 8, 10, 64)
