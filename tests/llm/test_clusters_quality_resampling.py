"""Centroid clusters, quality scores and resampling against plain versions, with odd rows.

All texts and vectors here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

import numpy as np
import pytest

from martlens.llm import centroid_clusters, quality, queries, target_resampling

DOCS = "doc_id long, text string, rank string, n_words int, weight string, good string, passage int"


def docs_frame(spark, texts):
    return spark.createDataFrame([(i, t, "x", 1, "x", "x", 1) for i, t in enumerate(texts)], DOCS)


def plain_clusters(rows, clusters, rounds, seed):
    rows = sorted(rows, key=lambda r: (hashlib.sha256(f"{seed}:{r[0]}".encode()).hexdigest(), r[1]))
    x = np.array([[math.floor(1024 * c) for c in v] for _, v in rows])
    centroids = x[:clusters].copy()
    for turn in range(rounds + 1):
        distance = ((x[:, None] - centroids) ** 2).sum(2)
        own = distance.argmin(1)
        for j in set(own) if turn < rounds else ():
            centroids[j] = x[own == j].sum(0) // (own == j).sum()
    return sorted(zip([i for i, _ in rows], own.tolist(), distance.min(1).tolist())), centroids.tolist()


@pytest.mark.parametrize("clusters,rounds", [(6, 10), (6, 0), (500, 3)])
def test_clusters_equal_plain_k_means(spark, clusters, rounds):
    rnd = np.random.default_rng(4)
    centres = rnd.normal(size=(7, 5))
    rows = [(i, (centres[i % 7] + rnd.normal(size=5) * 0.4).tolist()) for i in range(300)]
    rows += [(7, rows[8][1]), (7, rows[8][1]), (900, [0.0] * 5), (901, [0.0] * 5)]  # repeated ids and rows
    odd = [(400, None), (401, []), (402, [1.0] * 4), (403, [1.0, None, 1.0, 1.0, 1.0]), (404, [float("nan")] * 5), (405, [float("inf")] * 5), (None, [1.0] * 5)]
    vectors = spark.createDataFrame([(*r, "x") for r in rows + odd], "vec_id long, embedding array<double>, cluster string").repartition(5)
    found = centroid_clusters.clustered(vectors, clusters, rounds, width=5)
    expected, centroids = plain_clusters(rows, clusters, rounds, 3)
    assert sorted(map(tuple, found.vectors.collect())) == expected
    assert found.centroids == centroids
    assert found.inertia == [sum(d for _, own, d in expected if own == j) for j in range(len(centroids))]


def test_no_vectors_give_no_clusters(spark):
    found = centroid_clusters.clustered(spark.createDataFrame([(1, None)], "vec_id long, embedding array<double>"))
    assert found.vectors.count() == 0 and found.centroids == []


def test_loosened_bounds_hold_and_stay_below_the_full_drift():
    rnd = np.random.default_rng(6)
    old, tighter = rnd.normal(size=(9, 4)) * 10, 0
    new, reach = old + rnd.normal(size=(9, 4)), rnd.uniform(0.1, 3, 9)
    loose, drift = centroid_clusters.loosening(old, new, reach), np.linalg.norm(new - old, axis=1)
    for i in range(9):
        away = rnd.normal(size=(5000, 4))
        x = old[i] + away / np.linalg.norm(away, axis=1)[:, None] * reach[i] * rnd.uniform(0, 1, (5000, 1)) ** 0.25
        others = [j for j in range(9) if j != i]
        nearer = [np.linalg.norm(x - old[j], axis=1) - np.linalg.norm(x - new[j], axis=1) for j in others]
        assert np.max(nearer) <= loose[i] <= drift[others].max() * (1 + 1e-8)
        tighter += loose[i] < 0.95 * drift[others].max()
    assert tighter > 3


def test_quality_is_learned_and_odd_texts_get_a_score(spark):
    rnd = random.Random(9)
    words = ["".join(rnd.choices("abcdefghij", k=rnd.randint(2, 7))) for _ in range(300)]

    def text(good):
        chosen = rnd.choices(words, k=rnd.randint(30, 300))
        return " ".join(chosen) if good else " ".join(f"{w}%%%" if rnd.random() < 0.6 else f"| {w} |" for w in chosen)

    goods = [rnd.random() < 0.7 for _ in range(600)]
    docs = docs_frame(spark, [text(g) for g in goods])
    labels = spark.createDataFrame([(i, int(g)) for i, g in enumerate(goods[:400])] + [(3, None), (None, 1)], "doc_id long, quality int")
    model = quality.train(docs, labels)
    scored = {r[0]: r[1] for r in docs.select("doc_id", model.scores("text")).collect()}
    assert sum((scored[i] >= 0.5) == goods[i] for i in range(400, 600)) >= 195

    odd = docs_frame(spark, [None, "", " \n", "x", "the same line " * 100_000]).select(model.scores("text").alias("s")).collect()
    assert all(0 <= r.s <= 1 for r in odd) and odd[0] == odd[1]
    assert docs.limit(0).select(model.scores("text")).count() == 0


def test_quality_without_labels_or_with_one_kind(spark):
    docs = docs_frame(spark, ["one text", "another", None])
    none = quality.train(docs, spark.createDataFrame([], "doc_id long, quality int"))
    assert [r[0] for r in docs.select(none.scores("text")).collect()] == [0.5] * 3
    agreed = quality.train(docs, spark.createDataFrame([(i, 1) for i in range(3)], "doc_id long, quality int"))
    assert all(r[0] >= 0.5 for r in docs.select(agreed.scores("text")).collect())


def plain_resampling(docs, target, percent, longest, buckets, least_words, seed):
    def features(text):
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
        runs = [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
        return len(words), [crc32(r.encode()) % buckets for r in runs]

    found = [(i, *features(t)) for i, t in docs]
    s, t = Counter(b for _, _, fs in found for b in fs), Counter(b for text in target for b in features(text)[1])
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + buckets) / ((s[b] + 1) * (t.total() + buckets))))
    rows = []
    for i, n, fs in found:
        h = int(hashlib.sha256(f"{seed}:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        weight = sum(map(gain, fs))
        rows.append([i, len(fs), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None, n])
    able = sorted((r for r in rows if r[5] >= least_words), key=lambda r: (-r[3], r[0] is not None, r[0]))
    for place, row in enumerate(able[: percent * len(able) // 100], 1):
        row[4] = place
    return sorted((tuple(r[:5]) for r in rows), key=repr)


@pytest.mark.parametrize("longest,percent", [(1, 10), (3, 40)])
def test_resampling_equals_a_plain_version(spark, longest, percent):
    rnd = random.Random(2)
    words = "Alpha beta Gamma-delta, été ÉTÉ naïve x1 2 日本 _ the THE of and".split()
    texts = [" ".join(rnd.choices(words, k=rnd.randint(0, 40))) for _ in range(200)] + [None, "", "\t\n", "Long text " * 30_000, "twice " * 9, "twice " * 9]
    docs = docs_frame(spark, texts).union(spark.createDataFrame([(None, "no id " * 8, *["x", 1, "x", "x", 1])], DOCS)).repartition(6)
    target = ["The alpha of été", None, "日本 the of"]
    found = target_resampling.resampled(docs, spark.createDataFrame([(t,) for t in target], "text string"), percent, longest, 97, 5)
    expected = plain_resampling([*enumerate(texts), (None, "no id " * 8)], target, percent, longest, 97, 5, 2024)
    assert sorted(map(tuple, found.collect()), key=repr) == expected


def test_resampling_an_empty_table(spark):
    assert target_resampling.resampled(docs_frame(spark, ["x"]).limit(0), docs_frame(spark, ["x"])).count() == 0


def test_reports_cover_every_row(spark, sf0001):
    held = queries.quality_scores(spark, sf0001).collect()
    assert len(held) == queries.read(spark, sf0001, "documents").count()
    assert all(r.held_out == (crc32(str(r.doc_id).encode()) % 5 == 0) and r.predicted == (r.score >= 0.3) for r in held)
    vectors = queries.embedding_clusters(spark, sf0001).collect()
    assert len(vectors) == queries.read(spark, sf0001, "embeddings").count()
    assert sum(r.distance for r in vectors) == vectors[0].inertia
    drawn = [r["rank"] for r in queries.benchmark_like_documents(spark, sf0001).collect() if r["rank"]]
    assert sorted(drawn) == list(range(1, len(drawn) + 1))
