"""Common factors against a full decomposition.  All returns are made up."""

import math

import numpy as np
import pytest

from tickwise.operators.factors import common_factors


def table(spark, matrix, present):
    rows = [(f"T{i:03}", b, float(v)) for i, own in enumerate(matrix) for b, v in enumerate(own) if present[i, b]]
    odd = [("flat", b, 0.1) for b in range(9)] + [("none", 1, None), ("nan", 1, math.nan), (None, 1, 1.0), ("T000", 500, math.inf)]
    return spark.createDataFrame(rows + odd, "ticker string, bucket bigint, value double")


@pytest.mark.parametrize("series", [2, 30, 240])  # few series are decomposed whole, many by passes
def test_factors_equal_a_full_decomposition(spark, series):
    rng = np.random.default_rng(series)
    matrix = rng.normal(size=(series, 300)) + np.outer(rng.normal(size=series), rng.normal(size=300)) * 0.4
    present = rng.random(matrix.shape) > 0.2
    z = np.where(present, matrix, np.nan)
    z = np.nan_to_num((z - np.nanmean(z, 1, keepdims=True)) / np.nanstd(z, 1, keepdims=True))
    exact = np.linalg.svd(z, compute_uv=False) ** 2
    found = common_factors(table(spark, matrix, present), 3).toPandas()
    count = min(3, series)
    assert len(found) == series * count and set(found["ticker"]) == {f"T{i:03}" for i in range(series)}
    loadings = found.pivot(index="ticker", columns="factor", values="loading").to_numpy()
    assert np.allclose(loadings.T @ loadings, np.eye(count), atol=1e-9)
    shares = found.groupby("factor")["share"].first().to_numpy()
    assert np.allclose(shares, exact[:count] / exact.sum(), rtol=0.003)
    assert np.allclose(shares, ((z.T @ loadings) ** 2).sum(0) / (z ** 2).sum(), rtol=1e-9)


def test_no_series_that_varies(spark):
    assert common_factors(spark.createDataFrame([("flat", 1, 2.0), ("flat", 2, 2.0)], "ticker string, bucket int, value double")).count() == 0
