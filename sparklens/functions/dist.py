"""Tail probabilities of the normal and Student t distributions.

Spark SQL has no ``erfc`` or incomplete beta function, so these are computed
with NumPy in Arrow-batched pandas UDFs.  They are meant for aggregated
results (one row per group or per model term), never for raw rows.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType



def _vec_erfc(x: np.ndarray) -> np.ndarray:
    return np.array([math.erfc(v) for v in np.ravel(x)], dtype=float).reshape(np.shape(x))


def _vec_lgamma(x: np.ndarray) -> np.ndarray:
    return np.array([math.lgamma(v) for v in np.ravel(x)], dtype=float).reshape(np.shape(x))


def normal_two_sided(z: np.ndarray) -> np.ndarray:
    """P(|Z| >= |z|) for a standard normal Z, computed as erfc(|z| / sqrt 2)."""
    z = np.asarray(z, dtype=float)
    out = np.full(z.shape, np.nan)
    ok = np.isfinite(z)
    out[ok] = _vec_erfc(np.abs(z[ok]) / math.sqrt(2.0))
    out[np.isinf(z)] = 0.0
    return out


def _beta_cf(a, b, x, max_iter=500, eps=1e-15):
    """Continued fraction of the incomplete beta function (modified Lentz)."""
    tiny = 1e-300
    qab, qap, qam = a + b, a + 1.0, a - 1.0
    c = np.ones_like(x)
    d = 1.0 - qab * x / qap
    d = np.where(np.abs(d) < tiny, tiny, d)
    d = 1.0 / d
    h = d.copy()
    for m in range(1, max_iter + 1):
        m2 = 2.0 * m
        aa = m * (b - m) * x / ((qam + m2) * (a + m2))
        d = 1.0 + aa * d
        d = np.where(np.abs(d) < tiny, tiny, d)
        c = 1.0 + aa / c
        c = np.where(np.abs(c) < tiny, tiny, c)
        d = 1.0 / d
        h = h * d * c
        aa = -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))
        d = 1.0 + aa * d
        d = np.where(np.abs(d) < tiny, tiny, d)
        c = 1.0 + aa / c
        c = np.where(np.abs(c) < tiny, tiny, c)
        d = 1.0 / d
        delta = d * c
        h = h * delta
        if np.all(np.abs(delta - 1.0) < eps):
            break
    return h


def betainc_regularized(a, b, x) -> np.ndarray:
    """Regularized incomplete beta I_x(a, b) for arrays of equal shape."""
    a, b, x = (np.asarray(v, dtype=float) for v in np.broadcast_arrays(a, b, x))
    out = np.full(x.shape, np.nan)
    ok = np.isfinite(a) & np.isfinite(b) & np.isfinite(x) & (a > 0) & (b > 0) & (x >= 0) & (x <= 1)
    out[ok & (x == 0)] = 0.0
    out[ok & (x == 1)] = 1.0
    mid = ok & (x > 0) & (x < 1)
    if not mid.any():
        return out
    am, bm, xm = a[mid], b[mid], x[mid]
    log_front = (
        _vec_lgamma(am + bm) - _vec_lgamma(am) - _vec_lgamma(bm) + am * np.log(xm) + bm * np.log1p(-xm)
    )
    direct = xm < (am + 1.0) / (am + bm + 2.0)
    res = np.empty(xm.shape)
    if direct.any():
        res[direct] = np.exp(log_front[direct]) * _beta_cf(am[direct], bm[direct], xm[direct]) / am[direct]
    flip = ~direct
    if flip.any():
        res[flip] = 1.0 - np.exp(log_front[flip]) * _beta_cf(bm[flip], am[flip], 1.0 - xm[flip]) / bm[flip]
    out[mid] = res
    return out


def t_two_sided(t, df) -> np.ndarray:
    """P(|T| >= |t|) for Student's t with ``df`` degrees of freedom."""
    t = np.asarray(t, dtype=float)
    df = np.asarray(df, dtype=float)
    x = df / (df + t * t)
    out = betainc_regularized(df / 2.0, np.full(t.shape, 0.5), x)
    out = np.where(np.isinf(t) & (df > 0), 0.0, out)
    return out


@F.pandas_udf(DoubleType())
def _normal_two_sided_udf(z: pd.Series) -> pd.Series:
    p = normal_two_sided(z.to_numpy(dtype=float, na_value=np.nan))
    return pd.Series(p).where(~np.isnan(p), None)


@F.pandas_udf(DoubleType())
def _t_two_sided_udf(t: pd.Series, df: pd.Series) -> pd.Series:
    p = t_two_sided(t.to_numpy(dtype=float, na_value=np.nan), df.to_numpy(dtype=float, na_value=np.nan))
    return pd.Series(p).where(~np.isnan(p), None)


def normal_p_value(z) -> Column:
    """Two-sided normal p-value of a z statistic Column; null stays null."""
    zc = F.col(z) if isinstance(z, str) else z
    return _normal_two_sided_udf(zc.cast("double"))


def t_p_value(t, df) -> Column:
    """Two-sided Student t p-value of a t statistic Column with ``df`` degrees of freedom."""
    tc = F.col(t) if isinstance(t, str) else t
    dc = F.col(df) if isinstance(df, str) else df
    return _t_two_sided_udf(tc.cast("double"), dc.cast("double"))


@F.pandas_udf(DoubleType())
def _log_gamma_udf(x: pd.Series) -> pd.Series:
    return pd.Series(_vec_lgamma(x.to_numpy(dtype=float)))


def log_gamma(x) -> Column:
    """Logarithm of the gamma function: ``log_gamma(n + 1)`` is that of n factorial."""
    return _log_gamma_udf(F.col(x) if isinstance(x, str) else x)
