"""Vector searches against all products."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from sparklens.llm import pivot_index
from sparklens.llm.neighbours import approximate_neighbours

INF, NAN = float("inf"), float("nan")


def best(vectors, queries, k):
    out = []
    for q in queries:
        scores = sorted((-sum(x * y for x, y in zip(vectors[q], v)), i) for i, v in vectors.items() if i != q)
        out += [(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:k], 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def odd_vectors():
    rng = np.random.default_rng(4)
    good = {i: [int(x) for x in rng.integers(-9, 9, 6)] for i in range(300)}
    good |= {i: good[7] for i in range(300, 420)}  # many equal vectors
    good[500] = [3, 4]  # shorter than the others
    return good, [(600, None), (620, [1.0, None, 2.0]), (640, [NAN, 1.0]), (660, [INF]), (None, [1.0])]


def test_pivot_index_is_exact(spark, odd_vectors, monkeypatch):
    monkeypatch.setattr(pivot_index, "SLICE", 100)
    monkeypatch.setattr(pivot_index, "BLOCK", 10)
    monkeypatch.setattr(pivot_index, "RING", 8)
    good, bad = odd_vectors
    rows = [(i, [float(x) for x in v]) for i, v in good.items()]
    table = spark.createDataFrame(rows + rows[:20] + bad, "vec_id long, vector array<double>")
    found = pivot_index.top_products(table, F.col("vec_id") % 20 == 0, k=7, pivots=5).collect()
    assert sorted(tuple(r) for r in found) == best(good, [i for i in good if i % 20 == 0], 7)
    assert pivot_index.top_products(table.where("vec_id > 9999"), F.lit(True), k=3).count() == 0
    assert pivot_index.top_products(table.where("vec_id = 5"), F.lit(True), k=3).count() == 0


def test_graph_search_finds_neighbours_and_copies(spark, odd_vectors):
    good, bad = odd_vectors
    rows = [(i, [float(x) for x in v]) for i, v in good.items()]
    table = spark.createDataFrame(rows + rows[:20] + bad + [(680, [0.0, 0.0])], "vec_id long, vector array<double>")
    found = approximate_neighbours(table, F.col("vec_id") % 20 == 0, k=7, size=16, trees=4, leaf=60, beam=8).collect()
    want = best(good, [i for i in good if i % 20 == 0], 7)
    assert len(found) == len(want) and len({(r["query_id"], r["vec_id"]) for r in found} & {(q, i) for q, _, i, _ in want}) >= 0.9 * len(want)
    for r in found:
        assert r["score"] == sum(x * y for x, y in zip(good[r["query_id"]], good[r["vec_id"]]))
    assert approximate_neighbours(table.where("vec_id > 9999"), F.lit(True)).count() == 0
    assert approximate_neighbours(table.where("vec_id = 5"), F.lit(True)).count() == 0


def test_recall_on_random_directions(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(3000, 32))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, vector array<double>")
    found = approximate_neighbours(table, F.col("vec_id") % 20 == 0, k=10, leaf=500).groupBy("query_id").agg(F.collect_set("vec_id").alias("ids")).collect()
    hits = 0
    for r in found:
        scores = x @ x[r["query_id"]]
        scores[r["query_id"]] = -9
        hits += len(set(np.argsort(-scores)[:10].tolist()) & set(r["ids"]))
    assert len(found) == 150 and hits >= 0.9 * 1500


def test_poor_first_lists_are_improved_until_they_settle(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(6000, 12))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, vector array<double>")
    found = approximate_neighbours(table, F.col("vec_id") % 40 == 0, k=10, size=10, trees=3, leaf=20, beam=4).groupBy("query_id").agg(F.collect_set("vec_id").alias("ids")).collect()
    hits = sum(len(set(np.argsort(-(x @ x[r["query_id"]]))[1:11].tolist()) & set(r["ids"])) for r in found)
    assert len(found) == 150 and hits >= 0.9 * 1500


def test_one_very_long_vector_hides_no_others(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(3000, 32))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    x[1234] *= 10_000
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, vector array<double>")
    found = approximate_neighbours(table, F.col("vec_id") % 20 == 0, k=10, leaf=500).groupBy("query_id").agg(F.collect_set("vec_id").alias("ids")).collect()
    hits = 0
    for r in found:
        scores = x @ x[r["query_id"]]
        scores[r["query_id"]] = -np.inf
        hits += len(set(np.argsort(-scores)[:10].tolist()) & set(r["ids"]))
        assert (1234 in r["ids"]) == (scores[1234] > 1)
    assert len(found) == 150 and hits >= 0.97 * 1500
