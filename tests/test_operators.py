"""Operators checked against brute-force versions on small rows built here (with nulls, ties and repeats)."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from sparklens.functions.text import strip_text, title_case
from sparklens.functions.time import DATE_FORMATS, TIMESTAMP_FORMATS, elapsed_days, parse_date, parse_timestamp
from sparklens.operators import ml
from sparklens.operators.order import exact_median, rank_within, roc_auc, running_totals, top_share
from sparklens.operators.relational import histogram, primary_owner
from sparklens.operators.stats import newey_west_slope, ols, ols_simple, proportion_ztest, wilson_interval


def brute_auc(labels, scores):
    pos = [s for l, s in zip(labels, scores) if l == 1]
    neg = [s for l, s in zip(labels, scores) if l == 0]
    if not pos or not neg:
        return None
    return sum((p > n) + 0.5 * (p == n) for p in pos for n in neg) / (len(pos) * len(neg))


def test_roc_auc_matches_all_pairs(spark):
    rng = random.Random(7)
    rows = [(g, rng.randint(0, 1), float(rng.randint(0, 9))) for g in ("a", "b") for _ in range(300)]
    rows += [("a", None, 1.0), ("a", 1, None), ("c", 1, 3.0)]  # odd rows: missing label/score, one-class group
    df = spark.createDataFrame(rows, "g string, label int, score double")
    got = {r["g"]: r["auc"] for r in roc_auc(df, "label", "score", by=["g"], out="auc").collect()}
    for g in ("a", "b", "c"):
        sub = [(l, s) for gg, l, s in rows if gg == g and l is not None and s is not None]
        want = brute_auc([l for l, _ in sub], [s for _, s in sub])
        assert (got[g] is None and want is None) or math.isclose(got[g], want, rel_tol=1e-12)
    neg = df.withColumn("score", -F.col("score"))
    flipped = {r["g"]: r["auc"] for r in roc_auc(neg, "label", "score", by=["g"], out="auc").collect()}
    assert math.isclose(flipped["a"], 1 - got["a"], rel_tol=1e-12)


def test_exact_median_even_odd_and_nulls(spark):
    rows = [("x", v) for v in [5.0, 1.0, 3.0, 3.0, None]] + [("y", v) for v in [10.0, 2.0, 8.0, 4.0]] + [("z", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r["g"]: r["median"] for r in exact_median(df, "v", ["g"]).collect()}
    assert got == {"x": 3.0, "y": 6.0}
    assert exact_median(df, "v").first()["median"] == float(np.median([5, 1, 3, 3, 10, 2, 8, 4]))


def test_running_totals_match_cumulative_sums(spark):
    rng = random.Random(3)
    rows = [(rng.choice("pq"), rng.randint(0, 50), i, rng.randint(-5, 5)) for i in range(2000)]
    df = spark.createDataFrame(rows, "g string, k long, id long, v long")
    out = running_totals(df, "k", {"run": "v"}, by=["g"], tiebreak=["id"], buckets=16).collect()
    got = {r["id"]: r["run"] for r in out}
    for g in "pq":
        acc = 0
        for _, k, i, v in sorted((r for r in rows if r[0] == g), key=lambda r: (r[1], r[2])):
            acc += v
            assert got[i] == acc
    ranks = rank_within(df, "k", tiebreak=["id"], out="rank").collect()
    assert sorted(r["rank"] for r in ranks) == list(range(1, 2001))


def test_top_share_and_histogram(spark):
    vals = [0, 5, 5, 9, 1, 1, 20, 3, 3, 3]
    df = spark.createDataFrame([(v,) for v in vals], "v long")
    r = top_share(df, "v", 0.2).first()
    assert (r["n"], r["k"], r["total"]) == (10, 2, 50)
    assert math.isclose(r["top_share_pct"], 100 * 29 / 50)
    h = histogram(df, "v", 4, count_out="c").orderBy("bin").collect()
    assert [x["c"] for x in h] == [6, 3, 0, 1] and h[0]["lower"] == 0.0 and h[-1]["upper"] == 20.0
    const = histogram(spark.createDataFrame([(7,), (7,)], "v long"), "v", 3, count_out="c").collect()
    assert sum(x["c"] for x in const) == 2 and min(x["lower"] for x in const) == 6.5


def test_primary_owner_tie_goes_to_smallest(spark):
    rows = [("d1", "r2"), ("d1", "r1"), ("d1", "r2"), ("d1", "r1"), ("d2", "r9"), ("d2", "r3"), ("d2", "r9")]
    got = {r["e"]: (r["o"], r["n"]) for r in primary_owner(spark.createDataFrame(rows, "e string, o string"), "e", "o").collect()}
    assert got == {"d1": ("r1", 2), "d2": ("r9", 2)}


def test_text_and_time_parsing(spark):
    rows = [(" iOS", "2024-02-30"), ("in-person", "24-Nov-2024"), ("PC\t", "06/27/2024"), (None, "6/27/2024"), ("", "TBD")]
    df = spark.createDataFrame(rows, "t string, d string")
    out = df.select(title_case("t").alias("t"), strip_text("t").alias("s"), parse_date("d", DATE_FORMATS).alias("d")).collect()
    assert [r["t"] for r in out] == ["Ios", "In-Person", "Pc", None, ""]
    assert [r["s"] for r in out] == ["iOS", "in-person", "PC", None, ""]
    assert [str(r["d"]) for r in out] == ["None", "2024-11-24", "2024-06-27", "None", "None"]
    ts = spark.createDataFrame([("01/06/2026 12:43 AM",), ("2026-01-05 07:15:00",), ("2026-01-05 07:15",)], "s string")
    got = [r[0] for r in ts.select(parse_timestamp("s", TIMESTAMP_FORMATS)).collect()]
    assert [str(g) for g in got] == ["2026-01-06 00:43:00", "2026-01-05 07:15:00", "None"]
    el = spark.createDataFrame([("2026-01-01 23:00:00", "2026-01-05 01:00:00")], "a string, b string").select(
        elapsed_days(F.to_timestamp_ntz("a"), F.to_timestamp_ntz("b"))
    )
    assert el.first()[0] == 3


KNOWN = [  # (n, wins, p-value, Wilson low %, high %)
    (10408, 6378, 2.174727025e-123, 60.34, 62.21),
    (3438, 1803, 0.004122456147, 50.77, 54.11),
    (6657, 3249, 0.051257960987, 47.61, 50.01),
    (7582, 3172, 4.407370644e-47, 40.73, 42.95),
]


def test_proportion_test_known_answers(spark):
    df = spark.createDataFrame([(n, w) for n, w, *_ in KNOWN], "n long, w long")
    zt, wil = proportion_ztest("w", "n"), wilson_interval("w", "n")
    out = df.select("n", zt["p_value"].alias("p"), wil["ci_low"].alias("lo"), wil["ci_high"].alias("hi")).collect()
    got = {r["n"]: r for r in out}
    for n, _, p, lo, hi in KNOWN:
        assert math.isclose(got[n]["p"], p, rel_tol=1e-8)
        assert round(got[n]["lo"] * 100, 2) == lo and round(got[n]["hi"] * 100, 2) == hi


def test_ols_matches_numpy(spark):
    rng = np.random.default_rng(1)
    x1, x2 = rng.normal(10, 3, 200), rng.normal(50, 10, 200)
    y = 3 + 0.5 * x1 + 0.2 * x2 + rng.normal(0, 1, 200)
    df = spark.createDataFrame([(float(a), float(b), float(c)) for a, b, c in zip(x1, x2, y)], "x1 double, x2 double, y double")
    _, tidy = ols(df, "y", ["x1", "x2"])
    got = {r["term"]: r for r in tidy.collect()}
    X = np.column_stack([np.ones(200), x1, x2])
    beta, *_ = np.linalg.lstsq(X, y, rcond=None)
    resid = y - X @ beta
    cov = resid @ resid / (200 - 3) * np.linalg.inv(X.T @ X)
    for i, t in enumerate(["const", "x1", "x2"]):
        assert math.isclose(got[t]["coefficient"], beta[i], rel_tol=1e-9)
        assert math.isclose(got[t]["std_error"], math.sqrt(cov[i, i]), rel_tol=1e-7)
    s = ols_simple(df, "y", "x1").first()
    b = np.polyfit(x1, y, 1)
    assert math.isclose(s["slope"], b[0], rel_tol=1e-9) and math.isclose(s["intercept"], b[1], rel_tol=1e-9)


def test_newey_west_matches_sandwich(spark):
    rng = np.random.default_rng(5)
    n, lags = 300, 12
    x = np.cumsum(rng.normal(0, 1, n))
    y = 0.3 * x + np.convolve(rng.normal(0, 1, n + 5), np.ones(6) / 6, "valid")[:n]
    df = spark.createDataFrame([("A", i, float(a), float(b)) for i, (a, b) in enumerate(zip(x, y))], "g string, t long, x double, y double")
    got = newey_west_slope(df, "y", "x", "t", ["g"], lags=lags).first()
    X = np.column_stack([np.ones(n), x])
    beta = np.linalg.lstsq(X, y, rcond=None)[0]
    u = (y - X @ beta)[:, None] * X
    S = u.T @ u
    for l in range(1, lags + 1):
        w = 1 - l / (lags + 1)
        g = u[l:].T @ u[:-l]
        S += w * (g + g.T)
    inv = np.linalg.inv(X.T @ X)
    se = math.sqrt((inv @ S @ inv)[1, 1])
    assert math.isclose(got["slope"], beta[1], rel_tol=1e-9)
    assert math.isclose(got["std_error"], se, rel_tol=1e-8)


def _planted(spark, with_singleton=False):
    rng = np.random.default_rng(11)
    pts = [c + rng.normal(0, 0.3, 3) for c in ([0, 0, 0], [5, 5, 0], [0, 5, 5]) for _ in range(40)]
    if with_singleton:
        pts.append(np.array([30.0, 30.0, 30.0]))
    rows = [(f"p{i:03d}", *map(float, p)) for i, p in enumerate(pts)]
    return spark.createDataFrame(rows, "id string, a double, b double, c double"), np.array(pts)


def test_kmeans_is_a_converged_partition(spark):
    df, pts = _planted(spark)
    labels, info = ml.kmeans_segments(df, "id", ["a", "b", "c"], k=3, starts=4, seed=1)
    lab = {r["id"]: r["segment"] for r in labels.collect()}
    seg = np.array([lab[f"p{i:03d}"] for i in range(len(pts))])
    assert sorted(set(seg)) == [0, 1, 2]
    means = np.array([pts[seg == g].mean(axis=0) for g in range(3)])
    d2 = ((pts[:, None, :] - means[None]) ** 2).sum(axis=2)
    assert np.all(d2[np.arange(len(pts)), seg] <= d2.min(axis=1) + 1e-9)
    assert math.isclose(info["wcss"], float(d2[np.arange(len(pts)), seg].sum()), rel_tol=1e-9)


def brute_silhouette(pts, seg):
    d = np.sqrt(((pts[:, None, :] - pts[None]) ** 2).sum(axis=2))
    out = []
    for i in range(len(pts)):
        own = seg == seg[i]
        if own.sum() == 1:
            out.append(0.0)
            continue
        a = d[i, own].sum() / (own.sum() - 1)
        b = min(d[i, seg == g].mean() for g in set(seg) if g != seg[i])
        out.append((b - a) / max(a, b))
    return float(np.mean(out))


@pytest.mark.parametrize("block_rows", [2000, 17])
def test_silhouette_matches_brute_force(spark, block_rows):
    df, pts = _planted(spark, with_singleton=True)
    seg = np.array([0] * 40 + [1] * 40 + [2] * 40 + [3])
    seg[5] = 1  # a misplaced point, so some scores are negative
    labels = spark.createDataFrame(
        [(f"p{i:03d}", *map(float, p), int(s)) for i, (p, s) in enumerate(zip(pts, seg))],
        "id string, a double, b double, c double, segment int",
    )
    got = ml.silhouette(labels, "id", ["a", "b", "c"], "segment", block_rows=block_rows)
    assert math.isclose(got, brute_silhouette(pts, seg), rel_tol=1e-9)


def test_stratified_split_holds_out_thirty_percent_per_class(spark):
    rows = [(i, 1 if i % 7 == 0 else 0) for i in range(1000)]
    df = spark.createDataFrame(rows, "id long, y int")
    out = ml.stratified_split(df, "y", "id", test=0.3, seed=42).groupBy("y").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("is_test").cast("int")).alias("t")
    ).collect()
    for r in out:
        assert abs(r["t"] - 0.3 * r["n"]) <= 1
    again = ml.stratified_split(df, "y", "id", test=0.3, seed=42).where("is_test").select("id").collect()
    once = ml.stratified_split(df, "y", "id", test=0.3, seed=42).where("is_test").select("id").collect()
    assert sorted(again) == sorted(once)
