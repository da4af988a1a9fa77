"""Student's t distribution for regression inference.

Spark SQL has no t distribution.  These helpers evaluate its upper
tail through the incomplete beta function, so that the p-values of strong fits
keep their precision, and find quantiles by bisection.  They run as Arrow-batched pandas UDFs on
the fit table, which has one row per symbol, so they never touch per-bar data.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T


def incomplete_beta(x: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Regularised incomplete beta function for ``x`` up to ``(a + 1) / (a + b + 2)``.

    Evaluates the continued fraction by Lentz's method, which keeps its relative
    precision however small the result is.
    """
    tiny = 1e-300
    log_gamma = np.vectorize(math.lgamma, otypes=[float])
    with np.errstate(divide="ignore"):
        front = np.exp(log_gamma(a + b) - log_gamma(a) - log_gamma(b) + a * np.log(x) + b * np.log1p(-x)) / a
    guard = lambda v: np.where(np.abs(v) < tiny, tiny, v)
    c = np.ones_like(x)
    d = 1.0 / guard(1.0 - (a + b) * x / (a + 1.0))
    h = d.copy()
    for m in range(1, 5000):
        even = m * (b - m) * x / ((a + 2 * m - 1) * (a + 2 * m))
        odd = -(a + m) * (a + b + m) * x / ((a + 2 * m) * (a + 2 * m + 1))
        for term in (even, odd):
            d = 1.0 / guard(1.0 + term * d)
            c = guard(1.0 + term / c)
            h = h * d * c
        if np.all(np.abs(d * c - 1.0) < 1e-15):
            break
    return front * h


def t_two_sided_p(t: np.ndarray, dof: np.ndarray) -> np.ndarray:
    """Two-sided tail probability P(|T| >= |t|) for ``dof`` >= 1, from the tail itself."""
    t, dof = np.broadcast_arrays(np.abs(np.asarray(t, dtype=float)), np.asarray(dof, dtype=float))
    out = np.full(t.shape, np.nan)
    ok = np.isfinite(t) & np.isfinite(dof) & (dof >= 1)
    tt, nu = t[ok], dof[ok]
    a, b = nu / 2.0, np.full_like(nu, 0.5)
    total = nu + tt * tt
    tail = nu / total < (a + 1.0) / (a + b + 2.0)
    res = np.empty_like(tt)
    res[tail] = incomplete_beta((nu / total)[tail], a[tail], b[tail])
    res[~tail] = 1.0 - incomplete_beta((tt * tt / total)[~tail], b[~tail], a[~tail])
    out[ok] = res
    return out


def t_quantile(prob: np.ndarray, dof: np.ndarray) -> np.ndarray:
    """Upper quantile q with P(T <= q) = prob, for prob in (0.5, 1), by bisection."""
    prob = np.asarray(prob, dtype=float)
    dof = np.asarray(dof, dtype=float)
    target = 2.0 * (1.0 - prob)  # required P(|T| >= q)
    out = np.full(prob.shape, np.nan)
    ok = np.isfinite(prob) & (prob > 0.5) & (prob < 1.0) & (dof >= 1)
    if not ok.any():
        return out
    tgt, nu = target[ok], dof[ok]
    lo = np.zeros_like(tgt)
    hi = np.ones_like(tgt)
    for _ in range(200):
        short = t_two_sided_p(hi, nu) > tgt
        if not short.any():
            break
        hi = np.where(short, hi * 2.0, hi)
    for _ in range(100):
        mid = 0.5 * (lo + hi)
        below = t_two_sided_p(mid, nu) > tgt
        lo = np.where(below, mid, lo)
        hi = np.where(below, hi, mid)
    out[ok] = 0.5 * (lo + hi)
    return out


@F.pandas_udf(T.DoubleType())
def student_t_two_sided_p(t: pd.Series, dof: pd.Series) -> pd.Series:
    """Two-sided p-value of a t statistic with ``dof`` degrees of freedom."""
    return pd.Series(t_two_sided_p(t.to_numpy(dtype=float, na_value=np.nan),
                                   dof.to_numpy(dtype=float, na_value=np.nan)))


@F.pandas_udf(T.DoubleType())
def student_t_quantile(prob: pd.Series, dof: pd.Series) -> pd.Series:
    """Quantile of Student's t at probability ``prob`` (> 0.5)."""
    return pd.Series(t_quantile(prob.to_numpy(dtype=float, na_value=np.nan),
                                dof.to_numpy(dtype=float, na_value=np.nan)))
