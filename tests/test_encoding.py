"""Sparse level indicators and the logistic model over them."""

from __future__ import annotations

import numpy as np
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from sparklens.operators import ml
from sparklens.operators.order import exact_median


def test_indicators_leave_out_the_first_level_and_nulls(spark):
    rows = [("b", "x", 1.5), ("a", "x", 2.0), ("c", None, 0.0), (None, "x", -1.0), ("b", "x", 1.5)]
    encoded, cols, names = ml.one_hot(spark.createDataFrame(rows, "p string, q string, n double"), ["p", "q"], ["n"])
    assert cols[0] == "n" and {(r.position, r.feature) for r in names.collect()} == {(0, "n"), (1, "p_b"), (2, "p_c")}
    found = encoded.select("p", vector_to_array(cols[1]).alias("v")).collect()
    assert sorted((r.p or "", r.v) for r in found) == [("", [0.0, 0.0]), ("a", [0.0, 0.0]), ("b", [1.0, 0.0]), ("b", [1.0, 0.0]), ("c", [0.0, 1.0])]


def test_model_meets_the_conditions_of_its_optimum(spark):
    rng = np.random.default_rng(4)
    n, level = 600, rng.integers(0, 4, 600)
    x = rng.normal(size=n)
    y = (rng.random(n) < 1 / (1 + np.exp(-(x + level - 3)))).astype(int)
    df = spark.createDataFrame([(int(a), float(b), f"l{c}") for a, b, c in zip(y, x, level)], "y int, x double, channel string")
    encoded, cols, names = ml.one_hot(df, ["channel"], ["x"])
    model, _ = ml.fit_logistic(encoded, "y", cols)
    design = np.column_stack([x, *[(level == i).astype(float) for i in (1, 2, 3)]])
    beta = model.coefficients.toArray()
    p = 1 / (1 + np.exp(-(design @ beta + model.intercept)))
    weight = np.where(y == 1, n / 2 / y.sum(), n / 2 / (n - y.sum()))
    assert np.allclose(design.T @ (weight * (p - y)) + beta, 0, atol=1e-2)  # the penalised gradient
    assert abs((weight * (p - y)).sum()) < 1e-2
    odds = {r.feature: r.odds_ratio for r in ml.odds_ratios(model, names).collect()}
    assert np.allclose([odds[f] for f in ("x", "channel_l1", "channel_l2", "channel_l3")], np.exp(beta))


def test_ten_thousand_levels_need_no_column_each(spark):
    df = spark.range(20_000).select((F.col("id") % 7 == 0).cast("int").alias("y"), F.concat(F.lit("c"), F.col("id") % 10_000).alias("channel"))
    encoded, cols, names = ml.one_hot(df, ["channel"])
    assert len(encoded.columns) == 3 and names.count() == 9_999
    model, _ = ml.fit_logistic(encoded, "y", cols, max_iter=3)
    assert model.coefficients.size == 9_999
    assert ml.score_logistic(model, encoded, cols).select("probability").distinct().count() > 1


def test_medians_with_ties_nulls_and_single_values(spark):
    rng = np.random.default_rng(8)
    groups = {None: rng.integers(0, 3, 501), "a": rng.normal(size=400), "b": np.array([4.0]), "c": np.array([1.0, 2.0])}
    rows = [(g, float(v)) for g, values in groups.items() for v in values] + [("a", None), ("none", None)]
    df = spark.createDataFrame(rows, "g string, v double").repartition(5)
    assert {r.g: r.median for r in exact_median(df, "v", ["g"]).collect()} == {g: float(np.median(v)) for g, v in groups.items()}
    # With a coarse range, many values lie inside and outside it.
    coarse = exact_median(df, "v", ["g"], accuracy=50).collect()
    assert {r.g: r.median for r in coarse} == {g: float(np.median(v)) for g, v in groups.items()}
    assert exact_median(df, "v").first()[0] == np.median(np.concatenate([*groups.values()]))
    assert exact_median(df.where("false"), "v").count() == 0
