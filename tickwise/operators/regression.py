"""Per-group simple least-squares regression with full inference.

Fits ``y = intercept + slope * x`` for every group in one aggregation using
Spark's ``regr_*`` moment aggregates (partial aggregation, no driver loop),
then derives goodness of fit, coefficient inference and residual
diagnostics with column arithmetic on the one-row-per-group result.

With ``Sxx``, ``Syy`` and ``Sxy`` the centred sums of squares and products:
``slope = Sxy/Sxx``, ``intercept = mean(y) - slope*mean(x)`` and
``sse = max(Syy - slope*Sxy, 0)``.  Any quantity whose formula divides by
zero, takes the log of zero, or needs more than ``n`` observations is NULL.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwise.functions.stats import student_t_quantile, student_t_two_sided_p

LN_2PI = math.log(2.0 * math.pi)


def _safe_div(a: Column, b: Column) -> Column:
    return F.when(b != 0, a / b)


def ols_moments(pairs: DataFrame, keys=("ticker",), x: str = "x", y: str = "y") -> DataFrame:
    """One row per group: n, sums of squares, means and the line."""
    keys = list(keys)
    m = pairs.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.regr_sxx(F.col(y), F.col(x)).alias("sxx"),
        F.regr_syy(F.col(y), F.col(x)).alias("syy"),
        F.regr_sxy(F.col(y), F.col(x)).alias("sxy"),
        F.avg(x).alias("mean_x"),
        F.avg(y).alias("mean_y"),
        F.sum(F.col(x) * F.col(x)).alias("sum_x2"),
    )
    slope = F.when(F.col("sxx") > 0, F.col("sxy") / F.col("sxx"))
    m = m.withColumn("slope", slope) \
         .withColumn("intercept", F.col("mean_y") - F.col("slope") * F.col("mean_x")) \
         .withColumn("sse", F.when(
             F.col("slope").isNotNull(), F.greatest(F.col("syy") - F.col("slope") * F.col("sxy"), F.lit(0.0)))) \
         .withColumn("r2", F.when(F.col("syy") > 0, 1.0 - F.col("sse") / F.col("syy")))
    return m


def ols_fit(pairs: DataFrame, keys=("ticker",)) -> DataFrame:
    """Per group: ``n``, ``slope``, ``intercept``, ``r2``.

    slope, intercept and r2 are NULL when all x are equal; r2 also when all y
    are equal.
    """
    return ols_moments(pairs, keys).select(*keys, F.col("n").cast("long").alias("n"),
                                           "slope", "intercept", "r2")


def ols_summary(pairs: DataFrame, keys=("ticker",)) -> DataFrame:
    """Goodness of fit: R², adjusted R², F test, log-likelihood, AIC and BIC."""
    m = ols_moments(pairs, keys)
    n = F.col("n").cast("double")
    nu = F.col("n") - 2
    big = nu > 0
    adj = F.when(big, 1.0 - (1.0 - F.col("r2")) * (n - 1.0) / nu)
    s2 = F.when(big, _safe_div(F.col("sse"), nu.cast("double")))
    f = F.when(big, _safe_div(F.col("syy") - F.col("sse"), s2))
    loglik = F.when((F.col("sse") > 0) & (n > 0), -n / 2.0 * (F.lit(LN_2PI) + F.log(F.col("sse") / n) + 1.0))
    out = m.select(*keys, F.col("n").cast("long").alias("n"), nu.cast("long").alias("df_resid"),
                   "sse", "r2", adj.alias("adj_r2"), f.alias("f"), loglik.alias("loglik"))
    # F(1, nu) upper tail equals the two-sided t tail at sqrt(F).
    fp = F.when(big & F.col("f").isNotNull() & (F.col("f") >= 0),
                student_t_two_sided_p(F.sqrt(F.col("f")), F.col("df_resid").cast("double")))
    return out.select(*keys, "n", "df_resid", "sse", "r2", "adj_r2", "f", fp.alias("f_pvalue"), "loglik",
                      (4.0 - 2.0 * F.col("loglik")).alias("aic"),
                      (2.0 * F.log(F.col("n").cast("double")) - 2.0 * F.col("loglik")).alias("bic"))


def ols_coefficients(pairs: DataFrame, keys=("ticker",), alpha: float = 0.05) -> DataFrame:
    """Two rows per group (``const``, ``x``): estimate, std error, t, p-value, CI.

    Only groups with ``Sxx > 0`` and ``n >= 3`` have inference.
    """
    keys = list(keys)
    m = ols_moments(pairs, keys).filter((F.col("sxx") > 0) & (F.col("n") >= 3))
    n = F.col("n").cast("double")
    s2 = F.col("sse") / (n - 2.0)
    se_const = F.sqrt(s2 * (1.0 / n + F.col("mean_x") * F.col("mean_x") / F.col("sxx")))
    se_slope = F.sqrt(s2 / F.col("sxx"))
    terms = F.array(
        F.struct(F.lit("const").alias("term"), F.col("intercept").alias("estimate"), se_const.alias("std_err")),
        F.struct(F.lit("x").alias("term"), F.col("slope").alias("estimate"), se_slope.alias("std_err")),
    )
    rows = m.select(*keys, (F.col("n") - 2).cast("double").alias("_dof"), F.inline(terms))
    t = _safe_div(F.col("estimate"), F.col("std_err"))
    rows = rows.withColumn("t", t) \
               .withColumn("p_value", F.when(F.col("t").isNotNull(), student_t_two_sided_p(F.col("t"), F.col("_dof")))) \
               .withColumn("_q", student_t_quantile(F.lit(1.0 - alpha / 2.0), F.col("_dof")))
    return rows.select(*keys, "term", "estimate", "std_err", "t", "p_value",
                       (F.col("estimate") - F.col("_q") * F.col("std_err")).alias("ci_low"),
                       (F.col("estimate") + F.col("_q") * F.col("std_err")).alias("ci_high"))


def design_matrix(rows: DataFrame, x="x", y: str = "y", keys=("ticker", "pos")) -> DataFrame:
    """Regression input: keys, feature or features and target ``y`` as double, and a constant column."""
    features = [x] if isinstance(x, str) else list(x)
    return rows.select(*keys, *[F.col(c).cast("double").alias(c) for c in features], F.col(y).cast("double").alias("y"),
                       F.lit(1.0).alias("const"))


def ridge_fit(design: DataFrame, features, penalty: float = 1.0) -> dict[str, float]:
    """Coefficients of one linear model over all rows of a design matrix, ``const`` included.

    Spark sums up the products of columns in one pass; only these few numbers reach
    the driver.  ``penalty`` counts as so many rows on which each feature, at its
    usual size, had no effect.  Without rows, every coefficient is 0.
    """
    names = [*features, "const"]
    columns = [*names, "y"]
    sums = design.agg(F.count(F.lit(1)).alias("n"), *[
        F.sum(F.col(a) * F.col(b)).alias(f"{i},{j}") for i, a in enumerate(columns) for j, b in enumerate(columns) if i <= j]).first()
    if not sums["n"]:
        return dict.fromkeys(names, 0.0)
    products = np.array([[sums[f"{min(i, j)},{max(i, j)}"] for j in range(len(columns))] for i in range(len(columns))])
    left = products[:-1, :-1] * (1 + np.eye(len(names)) * penalty / sums["n"])
    return dict(zip(names, np.linalg.lstsq(left, products[:-1, -1], rcond=1e-10)[0].tolist()))


def ols_fitted(pairs: DataFrame, fit: DataFrame, keys=("ticker",)) -> DataFrame:
    """In-sample fitted values and residuals for groups with a non-NULL slope."""
    keys = list(keys)
    line = fit.filter(F.col("slope").isNotNull()).select(*keys, "slope", "intercept")
    fitted = F.col("intercept") + F.col("slope") * F.col("x")
    return (pairs.join(line, keys)
            .select(*keys, "pos", "x", "y", fitted.alias("fitted"), (F.col("y") - fitted).alias("residual")))


def _omnibus(n: Column, g: Column, k: Column) -> Column:
    """D'Agostino-Pearson K² from population skewness ``g`` and kurtosis ``k`` (normal = 3)."""
    n = F.when(n >= 8, n)  # below, the formulas divide by zero
    # Skewness test (D'Agostino 1970).
    y = g * F.sqrt((n + 1) * (n + 3) / (6.0 * (n - 2)))
    beta2 = 3.0 * (n * n + 27 * n - 70) * (n + 1) * (n + 3) / ((n - 2) * (n + 5) * (n + 7) * (n + 9))
    w2 = F.sqrt(2.0 * (beta2 - 1.0)) - 1.0
    z1 = F.asinh(y * F.sqrt((w2 - 1.0) / 2.0)) / F.sqrt(F.log(w2) / 2.0)
    # Kurtosis test (Anscombe and Glynn 1983).
    e = 3.0 * (n - 1) / (n + 1)
    var_b2 = 24.0 * n * (n - 2) * (n - 3) / ((n + 1) * (n + 1) * (n + 3) * (n + 5))
    u = (k - e) / F.sqrt(var_b2)
    sqrt_beta1 = 6.0 * (n * n - 5 * n + 2) / ((n + 7) * (n + 9)) * F.sqrt(6.0 * (n + 3) * (n + 5) / (n * (n - 2) * (n - 3)))
    a = 6.0 + 8.0 / sqrt_beta1 * (2.0 / sqrt_beta1 + F.sqrt(1.0 + 4.0 / (sqrt_beta1 * sqrt_beta1)))
    denom = 1.0 + u * F.sqrt(2.0 / (a - 4.0))
    z2 = (1.0 - 2.0 / (9.0 * a) - F.cbrt(_safe_div(1.0 - 2.0 / a, denom))) / F.sqrt(2.0 / (9.0 * a))
    return F.when((n >= 8) & (denom != 0), z1 * z1 + z2 * z2)


def ols_diagnostics(fitted: DataFrame, pairs_moments: DataFrame, keys=("ticker",)) -> DataFrame:
    """Durbin-Watson, skewness, kurtosis, Jarque-Bera, omnibus and condition number.

    ``fitted`` holds residuals in ``pos`` order; ``pairs_moments`` is
    :func:`ols_moments` of the same pairs (for the condition number).
    """
    keys = list(keys)
    w = Window.partitionBy(*keys).orderBy("pos")
    e = F.col("residual")
    d = fitted.withColumn("_d", e - F.lag(e).over(w))
    agg = d.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.col("_d") * F.col("_d")).alias("_dw_num"),
        F.sum(e * e).alias("_ee"),
        F.skewness(e).alias("skew"),
        (F.kurtosis(e) + 3.0).alias("kurtosis"),
    )
    n = F.col("n").cast("double")
    jb = n / 6.0 * (F.col("skew") * F.col("skew") + (F.col("kurtosis") - 3.0) * (F.col("kurtosis") - 3.0) / 4.0)
    omni = _omnibus(n, F.col("skew"), F.col("kurtosis"))
    mom = pairs_moments.select(*keys, (F.col("n") + F.col("sum_x2")).alias("_tr"),
                               (F.col("n") * F.col("sxx")).alias("_det"))
    lam_max = (F.col("_tr") + F.sqrt(F.greatest(F.col("_tr") * F.col("_tr") - 4.0 * F.col("_det"), F.lit(0.0)))) / 2.0
    cond = F.when(F.col("_det") > 0, F.sqrt(lam_max * lam_max / F.col("_det")))
    out = agg.join(mom, keys, "left")
    return out.select(*keys, F.col("n").cast("long").alias("n"),
                      _safe_div(F.col("_dw_num"), F.col("_ee")).alias("durbin_watson"),
                      "skew", "kurtosis", jb.alias("jarque_bera"), F.exp(-jb / 2.0).alias("jb_pvalue"),
                      omni.alias("omnibus"), F.exp(-omni / 2.0).alias("omnibus_pvalue"),
                      cond.alias("cond_no"))
