"""Vector operators and importance resampling, against plain versions on made-up rows."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from meterlake.llm import centroids, products, queries, resampling

VECTORS = "vec_id long, embedding array<double>, cluster string, distance string, id string"


def vectors(spark, rows):
    return spark.createDataFrame([(i, v, "c", "d", "i") for i, v in rows], VECTORS)


def whole(v):
    return [math.floor(256 * x) for x in v]


def usable(v, dims=None):
    return v is not None and None not in v and all(map(math.isfinite, v)) and (dims is None or len(v) == dims)


def odd_vectors(dims):
    return [(900, None), (901, []), (902, [0.5] * (dims - 1)), (903, [None] + [0.1] * (dims - 1)), (904, [float("nan")] * dims), (905, [float("-inf")] + [0.0] * (dims - 1))]


def plain_clusters(rows, dims, clusters, rounds, seed):
    kept = [(i, whole(v)) for i, v in rows if usable(v, dims)]
    first = sorted(kept, key=lambda r: (hashlib.sha256(f"{seed}:{r[0]}".encode()).hexdigest(), r[1]))
    centers = [v for _, v in first[:clusters]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), k) for k, c in enumerate(centers))

    for _ in range(rounds):
        groups = {}
        for _, v in kept:
            groups.setdefault(nearest(v)[1], []).append(v)
        for k, members in groups.items():
            centers[k] = [sum(xs) // len(xs) for xs in zip(*members)]
    return sorted((i, nearest(v)[1], nearest(v)[0]) for i, v in kept), centers


@pytest.mark.parametrize("dims,clusters,spread", [(5, 4, 0.05), (8, 7, 0.4), (3, 50, 0.2)])
def test_clusters_equal_those_of_comparing_every_centroid(spark, dims, clusters, spread):
    rng = random.Random(dims)
    base = [[rng.uniform(-1, 1) for _ in range(dims)] for _ in range(4)]
    rows = [(k, [x + rng.gauss(0, spread) for x in base[k % 4]]) for k in range(120)]
    rows += [(k, base[0]) for k in range(200, 230)] + [(7, base[1]), (7, base[1])] + odd_vectors(dims)
    found = centroids.cluster_vectors(vectors(spark, rows).repartition(5), dims=dims, clusters=clusters, rounds=3, seed=2)
    assigned, centers = plain_clusters(rows, dims, clusters, 3, 2)
    assert sorted(map(tuple, found.assigned.collect())) == assigned
    assert found.centroids.tolist() == centers


def test_clusters_of_no_vectors(spark):
    found = centroids.cluster_vectors(vectors(spark, odd_vectors(4)), dims=4)
    assert found.assigned.count() == 0 and len(found.centroids) == 0


def test_far_centroids_are_told_apart_without_full_vectors():
    rng = np.random.default_rng(1)
    centers = np.array([[-200] * 6, [0] * 6, [200] * 6])
    values = centers[np.arange(300) % 3] + rng.integers(-9, 10, (300, 6))
    cells = centroids.equal_cells(values[:100], values.min(), values.max())
    nearest, looked_at = centroids.Nearest(cells, centers).of(cells.encode(values), values)
    assert nearest.tolist() == [k % 3 for k in range(300)] and looked_at == 0


def plain_products(rows, count):
    kept = [(i, whole(v)) for i, v in rows if usable(v)]
    out = []
    for i, q in {i: v for i, v in kept if i % 50 == 0}.items():
        scores = sorted((-sum(a * b for a, b in zip(q, v)), j) for j, v in kept if j != i and len(v) == len(q))
        out += [(i, rank, j, -s) for rank, (s, j) in enumerate(scores[:count], 1)]
    return sorted(out)


@pytest.mark.parametrize("spread,at_once", [(0.02, 50_000), (0.6, 3)])
def test_largest_products_equal_those_of_all_pairs(spark, spread, at_once):
    rng = random.Random(3)
    base = [[rng.gauss(0, 1) for _ in range(6)] for _ in range(5)]
    rows = [(k * 5, [x * (1 + k % 7) + rng.gauss(0, spread) for x in base[k % 5]]) for k in range(300)]
    rows += [(k, base[2]) for k in range(2001, 2060)] + [(2100, base[2]), (2150, [0.0] * 6), (2200, [1.0, 2.0]), (2201, [1.0, 1.0]), (950, [])] + odd_vectors(6)
    found = products.top_products(vectors(spark, rows).repartition(4), F.col("id") % 50 == 0, count=5, queries_at_once=at_once)
    assert sorted((r.query_id, r["rank"], r.id, r.score) for r in found.collect()) == plain_products(rows, 5)


def test_narrow_buckets_are_searched_by_coordinates():
    rng = np.random.default_rng(5)
    base = rng.normal(0, 200, (6, 12))
    values = (base[np.arange(3000) % 6] + rng.normal(0, 8, (3000, 12))).astype(np.int64)
    ids = np.arange(3000)
    best = products.Best(ids[:20], values[:20], 5)
    for start in range(0, 3000, 250):
        best.add(ids[start : start + 250], values[start : start + 250])
    cosine = best.score[:, -1] / (best.length * np.sqrt((values**2).sum(1)).max())
    assert (cosine >= products.NARROW).any()
    for q in range(20):
        scores = sorted((-int(values[q] @ v), i) for i, v in enumerate(values) if i != q)[:5]
        assert [(-s, i) for s, i in scores] == list(zip(best.score[q].tolist(), best.found[q].tolist()))


def test_products_of_no_vectors(spark):
    assert products.top_products(vectors(spark, [(900, None)]), F.col("id") % 50 == 0).count() == 0


WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def features(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return words, [zlib.crc32(x.encode()) % 50 for x in words + [" ".join(p) for p in zip(words, words[1:])]]


def plain_resample(docs, target, percent, least_words):
    corpus, wanted = ([b for t in texts for b in features(t)[1]] for texts in ([t for _, t in docs], target))
    gain = [
        math.floor(1000 * math.log((wanted.count(b) + 1) * (len(corpus) + 50) / ((corpus.count(b) + 1) * (len(wanted) + 50)))) for b in range(50)
    ]
    rows = []
    for i, text in docs:
        words, found = features(text)
        weight = sum(gain[b] for b in found) // len(found) if found else 0
        h = int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
        rows.append((i, len(words), len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))))
    order = sorted((r for r in rows if r[1] >= least_words), key=lambda r: (-r[4], r[0]))
    rank = {r[0]: n for n, r in enumerate(order[: percent * len(order) // 100], 1)}
    return sorted((*r, rank.get(r[0], 0)) for r in rows)


def texts_of(spark, docs):
    return spark.createDataFrame([(i, t, 1, "x") for i, t in docs], "doc_id long, text string, score int, id string")


def test_resampling_equals_sorting_everything(spark):
    rng = random.Random(4)
    docs = [(i, " ".join(rng.choice(["Solar", "roof", "été", "meter", "grid,", "x9"]) for _ in range(rng.randrange(12)))) for i in range(400)]
    docs += [(500, None), (501, ""), (502, " .,; "), (503, "solar " * 5000)]
    target = ["solar roof solar roof", None, "", "roof meter"]
    wanted = spark.createDataFrame([(t,) for t in target], "text string")
    for percent in (0, 30, 100):
        found = resampling.resample(texts_of(spark, docs).repartition(4), wanted, percent=percent, least_words=3, buckets=50)
        rows = sorted((r.doc_id, r.n_words, r.n_features, r.weight, r.score, r["rank"] or 0) for r in found.collect())
        assert rows == plain_resample(docs, target, percent, 3)


def test_resampling_of_repeated_and_missing_rows(spark):
    wanted = spark.createDataFrame([], "text string")
    assert resampling.resample(texts_of(spark, []), wanted).count() == 0
    docs = [(1, "a b c")] * 10 + [(None, "a b c")]
    found = resampling.resample(texts_of(spark, docs), wanted, percent=50, least_words=1).collect()
    assert sorted(r["rank"] or 0 for r in found) == [0] * 6 + [1, 2, 3, 4, 5]


def test_kth_key_among_ties(spark):
    rows = [(score, i) for i in range(60) for score in (i % 4,)] + [(3, 3)] * 20
    table = spark.createDataFrame(rows, "score long, id long")
    order = sorted(rows, key=lambda r: (-r[0], r[1]))
    for k in (1, 5, 21, 50, 80):
        assert resampling.kth_key(table, k) == order[k - 1]
    assert resampling.kth_key(table, 0) is None and resampling.kth_key(table, 81) is None


def test_registered_queries_return_their_columns(spark, tmp_path):
    rng = random.Random(6)
    rows = [(k, [rng.gauss(0, 0.1) for _ in range(64)]) for k in range(120)]
    vectors(spark, rows).write.parquet(f"{tmp_path}/embeddings.parquet")
    texts_of(spark, [(i, f"word{i} " * 25) for i in range(8)]).write.parquet(f"{tmp_path}/documents.parquet")
    texts_of(spark, [(1, "word3")]).write.parquet(f"{tmp_path}/benchmark.parquet")
    assigned, centers = plain_clusters(rows, 64, 40, 5, 2)
    found = {r.vec_id: r for r in queries.vector_clusters(spark, str(tmp_path)).collect()}
    assert [(i, found[i].cluster, found[i].distance) for i in sorted(found)] == assigned
    for r in found.values():
        assert r.centroid_sha256 == hashlib.sha256(",".join(map(str, centers[r.cluster])).encode()).hexdigest()
        assert r.cluster_inertia == sum(d for _, c, d in assigned if c == r.cluster) and r.inertia == sum(d for *_, d in assigned)
    best = queries.nearest_products(spark, str(tmp_path)).select("query_id", "rank", "vec_id", "score").collect()
    assert sorted(map(tuple, best)) == plain_products(rows, 5)
    drawn = queries.resampled_documents(spark, str(tmp_path))
    assert drawn.columns == ["doc_id", "n_features", "weight", "score", "rank"] and drawn.where("rank is not null").count() == 2
