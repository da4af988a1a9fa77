"""Least-squares fit, inference and diagnostics against hand-checked values."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tickwise.functions.stats import t_quantile, t_two_sided_p
from tickwise.operators import regression as R

X = [-0.02, -0.01, 0, 0.01, 0.02, 0.03, -0.03, 0.005, 0.015, -0.005]
Y = [98, 99.5, 100, 100.5, 103, 102.5, 97.5, 101, 101, 99]


@pytest.fixture()
def pairs(spark):
    rows = [("T1", i, float(x), float(y)) for i, (x, y) in enumerate(zip(X, Y))]
    # A second group, listed in reverse, shows groups do not mix and order does not matter.
    rows += [("T2", i, float(x), 2.0 + 3.0 * x) for i, x in reversed(list(enumerate([1, 2, 4, 7])))]
    return spark.createDataFrame(rows, "ticker string, pos int, x double, y double").repartition(3)


def one(df, ticker="T1", **filt):
    for k, v in filt.items():
        df = df.filter(F.col(k) == v)
    return df.filter(F.col("ticker") == ticker).first().asDict()


def test_fit_matches_numpy(pairs):
    fit = one(R.ols_fit(pairs))
    slope, intercept = np.polyfit(X, Y, 1)
    assert fit["n"] == 10
    assert fit["slope"] == pytest.approx(slope, rel=1e-12)
    assert fit["intercept"] == pytest.approx(intercept, rel=1e-12)
    assert fit["slope"] == pytest.approx(92.383292, abs=1e-6)
    assert fit["intercept"] == pytest.approx(100.061425, abs=1e-6)


def test_summary_values(pairs):
    s = one(R.ols_summary(pairs))
    assert s["df_resid"] == 8
    assert s["r2"] == pytest.approx(0.910912, abs=1e-6)
    assert s["adj_r2"] == pytest.approx(0.899776, abs=1e-6)
    assert s["f"] == pytest.approx(81.799036, abs=1e-5)
    assert s["sse"] == pytest.approx(2.547912, abs=1e-6)
    assert s["loglik"] == pytest.approx(-7.352830, abs=1e-6)
    assert s["aic"] == pytest.approx(18.705660, abs=1e-6)
    assert s["bic"] == pytest.approx(19.310830, abs=1e-6)
    assert s["f_pvalue"] == pytest.approx(1.787418e-05, rel=1e-5)


def test_coefficients(pairs):
    c = R.ols_coefficients(pairs)
    x = one(c, term="x")
    const = one(c, term="const")
    assert x["estimate"] == pytest.approx(92.383292, abs=1e-6)
    assert x["std_err"] == pytest.approx(10.214552, abs=1e-6)
    assert x["t"] == pytest.approx(9.044282, abs=1e-6)
    assert x["p_value"] == pytest.approx(1.787418e-05, rel=1e-5)
    assert const["std_err"] == pytest.approx(0.179119, abs=1e-6)
    q = t_quantile(np.array([0.975]), np.array([8]))[0]
    assert x["ci_low"] == pytest.approx(x["estimate"] - q * x["std_err"], rel=1e-12)
    assert q == pytest.approx(2.306004, abs=1e-6)


def test_diagnostics(pairs):
    fitted = R.ols_fitted(pairs, R.ols_fit(pairs))
    d = one(R.ols_diagnostics(fitted, R.ols_moments(pairs)))
    assert d["durbin_watson"] == pytest.approx(2.529690, abs=1e-6)
    assert d["skew"] == pytest.approx(0.775508, abs=1e-6)
    assert d["kurtosis"] == pytest.approx(2.658892, abs=1e-6)
    assert d["jarque_bera"] == pytest.approx(1.050835, abs=1e-6)
    assert d["jb_pvalue"] == pytest.approx(0.591308, abs=1e-6)
    assert d["omnibus"] == pytest.approx(2.067104, abs=1e-6)
    assert d["omnibus_pvalue"] == pytest.approx(0.355741, abs=1e-6)
    assert d["cond_no"] == pytest.approx(57.236510, abs=1e-5)


def test_residual_laws(pairs):
    fitted = R.ols_fitted(pairs, R.ols_fit(pairs)).filter(F.col("ticker") == "T1").toPandas()
    assert abs(fitted["residual"].sum()) < 1e-9
    assert abs(np.dot(fitted["residual"], fitted["x"])) < 1e-9


def test_perfect_fit_has_null_inference(pairs):
    s = one(R.ols_summary(pairs), "T2")
    assert s["r2"] == pytest.approx(1.0)
    assert s["f"] is None and s["loglik"] is None
    c = one(R.ols_coefficients(pairs), "T2", term="x")
    assert c["estimate"] == pytest.approx(3.0) and c["t"] is None


def test_constant_x_and_two_points(spark):
    rows = [("C", i, 0.0, float(i)) for i in range(5)] + [("N2", 0, 1.0, 1.0), ("N2", 1, 2.0, 3.0)]
    p = spark.createDataFrame(rows, "ticker string, pos int, x double, y double")
    fit = {r["ticker"]: r for r in R.ols_fit(p).collect()}
    assert fit["C"]["slope"] is None and fit["C"]["intercept"] is None
    assert fit["N2"]["slope"] == pytest.approx(2.0)
    summ = {r["ticker"]: r for r in R.ols_summary(p).collect()}
    assert summ["N2"]["adj_r2"] is None and summ["N2"]["f"] is None
    coefs = R.ols_coefficients(p).collect()
    assert coefs == []


def test_t_distribution_closed_forms():
    # dof 1 is Cauchy; dof 2 has P(|T| < t) = t / sqrt(t^2 + 2).
    t = np.array([0.5, 1.0, 3.0])
    assert np.allclose(t_two_sided_p(t, np.ones(3)), 1 - 2 / math.pi * np.arctan(t), atol=1e-14)
    assert np.allclose(t_two_sided_p(t, np.full(3, 2.0)), 1 - t / np.sqrt(t * t + 2), atol=1e-14)
    assert t_quantile(np.array([0.975]), np.array([1]))[0] == pytest.approx(12.706205, abs=1e-6)


def test_few_pairs_and_flat_features_give_nulls(spark):
    rows = [(f"n{n}", i, float(i), float((i * 7) % 5)) for n in (2, 3, 7, 8) for i in range(n)]
    rows += [("flat", i, 2.0, float(i)) for i in range(5)]
    pairs = spark.createDataFrame(rows, "ticker string, pos int, x double, y double")
    fitted = R.ols_fitted(pairs, R.ols_fit(pairs))
    found = {r["ticker"]: r for r in R.ols_diagnostics(fitted, R.ols_moments(pairs)).collect()}
    assert {k: r["omnibus"] is None for k, r in found.items()} == {"n2": True, "n3": True, "n7": True, "n8": False}
    flat = R.ols_summary(pairs).filter("ticker = 'flat'").first()
    assert (flat["sse"], flat["r2"], flat["adj_r2"], flat["f"]) == (None, None, None, None)


def test_tail_probabilities_keep_their_precision():
    # One degree of freedom: 2/pi * atan(1/t).  Two: 1 - t / sqrt(2 + t^2), written without cancellation.
    t = np.array([0.5, 1e3, 1e6])
    one, root = 2 / np.pi * np.arctan(1 / t), np.sqrt(2 + t * t)
    np.testing.assert_allclose(t_two_sided_p(t, np.ones(3)), one, rtol=1e-9)
    np.testing.assert_allclose(t_two_sided_p(t, np.full(3, 2.0)), 2 / (root * (root + t)), rtol=1e-9)
