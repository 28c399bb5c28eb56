"""Statistics as Spark jobs.

Fits reduce to moments computed with Spark's numerically stable ``regr_*``
and ``covar_*`` aggregates (merged per task, then combined), so only one
row per group, or one small moment matrix, is ever finished outside the
aggregation.  Divisions use ``try_divide`` so a constant column gives null
instead of failing under ANSI mode.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dist import normal_p_value, t_p_value, t_two_sided
from .common import as_list, col, join_null_safe

WILSON_Z95 = 1.959963984540054  # two-sided 95% normal quantile


def correlation(df: DataFrame, x, y, by: Sequence[str] = ()) -> DataFrame:
    """Pearson r over complete pairs per group: columns ``n`` and ``r``.

    r is null when either column is constant or there are fewer than 2 pairs.
    """
    by = as_list(by)
    xc, yc = col(x).cast("double"), col(y).cast("double")
    agg = df.groupBy(*by).agg(
        F.regr_count(yc, xc).alias("n"),
        F.regr_sxx(yc, xc).alias("__sxx"),
        F.regr_syy(yc, xc).alias("__syy"),
        F.regr_sxy(yc, xc).alias("__sxy"),
    )
    r = F.when(
        (F.col("n") >= 2) & (F.col("__sxx") > 0) & (F.col("__syy") > 0),
        F.try_divide(F.col("__sxy"), F.sqrt(F.col("__sxx") * F.col("__syy"))),
    )
    return agg.select(*by, F.col("n").cast("long").alias("n"), r.alias("r"))


def correlation_matrix(df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """Pearson r for every ordered pair of ``columns`` after dropping rows with any null.

    Long form: ``x``, ``y``, ``n``, ``r``; the diagonal is 1 unless a column is constant.
    A group without a complete row has n = 0 and null r.
    """
    by = as_list(by)
    cols = list(columns)
    complete = F.lit(True)
    for c in cols:
        complete = complete & F.col(c).isNotNull()
    d = df.withColumns({c: F.when(complete, F.col(c)) for c in cols})
    aggs = [F.count(cols[0]).alias("n")]
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            if j < i:
                continue
            aggs.append(F.regr_sxy(F.col(b).cast("double"), F.col(a).cast("double")).alias(f"__s{i}_{j}"))
    agg = d.groupBy(*by).agg(*aggs)
    pairs = []
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            lo, hi = min(i, j), max(i, j)
            sxy, sxx, syy = F.col(f"__s{lo}_{hi}"), F.col(f"__s{i}_{i}"), F.col(f"__s{j}_{j}")
            ok = (F.col("n") >= 2) & (sxx > 0) & (syy > 0)
            r = F.lit(1.0) if i == j else F.try_divide(sxy, F.sqrt(sxx * syy))
            pairs.append(F.struct(F.lit(a).alias("x"), F.lit(b).alias("y"), F.when(ok, r).alias("r")))
    out = agg.select(*by, F.col("n").cast("long").alias("n"), F.inline(F.array(*pairs)))
    return out.select(*by, "x", "y", "n", "r")


def ols_simple(df: DataFrame, y, x, by: Sequence[str] = ()) -> DataFrame:
    """Least squares of ``y`` on ``x`` with an intercept, per group.

    Columns: n, slope, intercept, r2, std_error (classical, n - 2 degrees of
    freedom), t_value and p_value (two-sided Student t).  Slope and its
    statistics are null when x is constant or n < 3.  Also keeps the moments
    ``sxx``, ``mean_x``, ``mean_y`` for robust errors built on top.
    """
    by = as_list(by)
    xc, yc = col(x).cast("double"), col(y).cast("double")
    agg = df.groupBy(*by).agg(
        F.regr_count(yc, xc).alias("n"),
        F.regr_avgx(yc, xc).alias("mean_x"),
        F.regr_avgy(yc, xc).alias("mean_y"),
        F.regr_sxx(yc, xc).alias("sxx"),
        F.regr_syy(yc, xc).alias("syy"),
        F.regr_sxy(yc, xc).alias("sxy"),
    )
    ok = (F.col("n") >= 3) & (F.col("sxx") > 0)
    slope = F.when(ok, F.try_divide(F.col("sxy"), F.col("sxx")))
    rss = F.greatest(F.col("syy") - F.col("sxy") * F.col("sxy") / F.col("sxx"), F.lit(0.0))
    se = F.when(ok, F.sqrt(rss / (F.col("n") - 2) / F.col("sxx")))
    r = F.when(
        (F.col("n") >= 2) & (F.col("sxx") > 0) & (F.col("syy") > 0),
        F.try_divide(F.col("sxy"), F.sqrt(F.col("sxx") * F.col("syy"))),
    )
    out = agg.select(
        *by,
        F.col("n").cast("long").alias("n"),
        slope.alias("slope"),
        (F.col("mean_y") - slope * F.col("mean_x")).alias("intercept"),
        (r * r).alias("r2"),
        se.alias("std_error"),
        "sxx",
        "mean_x",
        "mean_y",
    )
    t = F.when(F.col("std_error") > 0, F.col("slope") / F.col("std_error")).when(
        (F.col("std_error") == 0) & (F.col("slope") != 0), F.lit(float("inf"))
    )
    out = out.withColumn("t_value", t)
    return out.withColumn("p_value", t_p_value(F.col("t_value"), F.col("n") - 2))


def ols(df: DataFrame, y: str, xs: Sequence[str]) -> tuple[dict, DataFrame]:
    """Least squares of ``y`` on ``xs`` with an intercept, no penalty.

    Rows with a null in ``y`` or any ``x`` are left out.  One distributed
    aggregation yields the means and centred cross-products; the small
    (p x p) system is solved on the driver.  Returns a summary dictionary and
    a tidy DataFrame with one row per term (``const`` first): coefficient,
    std_error (classical, n - p - 1 degrees of freedom), t_value, p_value.
    All statistics are null when the design is singular.
    """
    xs = list(xs)
    names = xs + [y]
    d = df.select(*[F.col(c).cast("double").alias(c) for c in names]).dropna()
    aggs = [F.count(F.lit(1)).alias("n")] + [F.avg(c).alias(f"m_{c}") for c in names]
    for i, a in enumerate(names):
        for b in names[i:]:
            aggs.append((F.covar_pop(a, b) * F.count(F.lit(1))).alias(f"s_{a}__{b}"))
    row = d.agg(*aggs).first().asDict()
    n = int(row["n"] or 0)
    p = len(xs)

    def s(a, b):
        key = f"s_{a}__{b}" if f"s_{a}__{b}" in row else f"s_{b}__{a}"
        v = row.get(key)
        return float(v) if v is not None else float("nan")

    terms = ["const"] + xs
    coef = se = tval = pval = [None] * (p + 1)
    summary = {"n": n, "singular": True}
    if n > p + 1:
        sxx = np.array([[s(a, b) for b in xs] for a in xs])
        sxy = np.array([s(a, y) for a in xs])
        syy = s(y, y)
        means = np.array([row[f"m_{a}"] for a in xs], dtype=float)
        try:
            scale = np.sqrt(np.diag(sxx))
            cond = np.linalg.cond(sxx / np.outer(scale, scale)) if scale.all() else np.inf  # units don't matter
            if not np.isfinite(cond) or cond > 1e12:
                raise np.linalg.LinAlgError("singular design")
            inv = np.linalg.inv(sxx)
            b = inv @ sxy
            b0 = float(row[f"m_{y}"]) - float(means @ b)
            rss = max(syy - float(b @ sxy), 0.0)
            dof = n - p - 1
            sigma2 = rss / dof
            var_b = sigma2 * np.diag(inv)
            var_b0 = sigma2 * (1.0 / n + float(means @ inv @ means))
            coef = [b0] + [float(v) for v in b]
            se = [math.sqrt(var_b0)] + [math.sqrt(v) for v in var_b]
            tval = [c / e if e > 0 else (math.inf if c != 0 else None) for c, e in zip(coef, se)]
            pval = [
                None if t is None else float(t_two_sided(np.array([t]), np.array([float(dof)]))[0]) for t in tval
            ]
            summary = {"n": n, "singular": False, "rss": rss, "dof": dof}
        except np.linalg.LinAlgError:
            pass
    spark = df.sparkSession
    rows = [(t, c, e, tv, pv, n) for t, c, e, tv, pv in zip(terms, coef, se, tval, pval)]
    tidy = spark.createDataFrame(
        rows, "term string, coefficient double, std_error double, t_value double, p_value double, n bigint"
    )
    return summary, tidy


def newey_west_slope(
    df: DataFrame, y: str, x: str, order: str, by: Sequence[str] = (), lags: int = 120
) -> DataFrame:
    """OLS slope of ``y`` on ``x`` per group with a Newey-West (Bartlett, ``lags``) standard error.

    Weights are ``1 - l / (lags + 1)``, with no small-sample correction, and
    the p-value is two-sided normal.  With ``g_t = (x_t - mean x) * e_t`` and
    ``lags`` zero rows appended, the long-run variance equals the sum of
    squared sliding sums of ``g`` over ``lags + 1`` rows, divided by
    ``lags + 1``: one windowed sum per group replaces the lag loop.  Also keeps
    r2 and the classical error and p-value of the same fit, as ols_std_error and ols_p_value.
    """
    by = as_list(by)
    classical = [F.col(c).alias(f"ols_{c}") for c in ("std_error", "p_value")]
    fit = ols_simple(df, y, x, by).select(*by, "n", "slope", "intercept", "r2", "sxx", "mean_x", *classical)
    d = df.select(*by, order, F.col(x).cast("double").alias("__x"), F.col(y).cast("double").alias("__y")).dropna(
        subset=["__x", "__y"]
    )
    d = join_null_safe(d, fit, by)
    pos_w = Window.partitionBy(*by).orderBy(order)
    d = d.select(
        *by,
        F.row_number().over(pos_w).cast("long").alias("__pos"),
        ((F.col("__x") - F.col("mean_x")) * (F.col("__y") - F.col("intercept") - F.col("slope") * F.col("__x"))).alias(
            "__g"
        ),
    )
    pad = fit.select(
        *by, F.explode(F.sequence(F.col("n") + 1, F.col("n") + lags)).alias("__pos"), F.lit(0.0).alias("__g")
    ).where(F.col("n") >= 1)
    g = d.unionByName(pad)
    slide = Window.partitionBy(*by).orderBy("__pos").rowsBetween(-lags, 0)
    m = g.select(*by, F.sum("__g").over(slide).alias("__m"))
    lr = m.groupBy(*by).agg((F.sum(F.col("__m") * F.col("__m")) / F.lit(float(lags + 1))).alias("__s"))
    out = join_null_safe(fit, lr, by, "left")
    se = F.when((F.col("n") >= 3) & (F.col("sxx") > 0), F.sqrt(F.col("__s")) / F.col("sxx"))
    out = out.select(*by, "n", "slope", "intercept", "r2", "ols_std_error", "ols_p_value", se.alias("std_error"))
    z = F.when(F.col("std_error") > 0, F.col("slope") / F.col("std_error"))
    return out.withColumn("z_value", z).withColumn("p_value", normal_p_value(F.col("z_value")))


def proportion_ztest(successes, n, p0: float = 0.5) -> dict[str, Column]:
    """Two-sided z-test of a proportion with the sample variance ``p(1-p)/n``.

    Returns ``z`` and ``p_value`` Columns; both are null when p is 0 or 1.
    """
    p = col(successes).cast("double") / col(n)
    z = F.when((p > 0) & (p < 1), (p - F.lit(p0)) / F.sqrt(p * (1 - p) / col(n)))
    return {"z": z, "p_value": normal_p_value(z)}


def wilson_interval(successes, n, z: float = WILSON_Z95) -> dict[str, Column]:
    """Wilson score interval ``(p + z²/2n ∓ z·sqrt(p(1-p)/n + z²/4n²)) / (1 + z²/n)``."""
    nn = col(n).cast("double")
    p = col(successes).cast("double") / nn
    z2 = z * z
    centre = p + F.lit(z2) / (2 * nn)
    half = F.lit(z) * F.sqrt(p * (1 - p) / nn + F.lit(z2) / (4 * nn * nn))
    denom = 1 + F.lit(z2) / nn
    return {"ci_low": (centre - half) / denom, "ci_high": (centre + half) / denom}


def accuracy(df: DataFrame, label: str, prediction: str) -> DataFrame:
    """Share of rows where the prediction equals the label, and the share of positive labels."""
    return df.agg(
        F.avg((F.col(label) == F.col(prediction)).cast("double")).alias("accuracy"),
        F.avg((F.col(label) == 1).cast("double")).alias("base_rate"),
        F.count(F.lit(1)).alias("size"),
    )


def confusion_matrix(df: DataFrame, label: str, prediction: str) -> DataFrame:
    """2 x 2 counts ``tn``, ``fp``, ``fn``, ``tp`` in one row; empty cells are 0."""
    lab, pred = F.col(label), F.col(prediction)
    return df.agg(
        F.count_if((lab == 0) & (pred == 0)).alias("tn"),
        F.count_if((lab == 0) & (pred == 1)).alias("fp"),
        F.count_if((lab == 1) & (pred == 0)).alias("fn"),
        F.count_if((lab == 1) & (pred == 1)).alias("tp"),
    )
