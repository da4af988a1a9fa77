"""Correlation of every pair of series, by matrix products over blocks of series."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Series in one block; a task compares two blocks.
BLOCK_SERIES = 256
#: A variance below this share of the sum of squares may be rounding; such pairs are looked at again.
DOUBTFUL = 1e-9

PEERS = "ticker string, peer string, buckets bigint, corr double"


def pair_correlations(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Shared entries and Pearson correlation of each row of ``x`` with each row of ``y``.

    NaN marks a missing entry, and only entries that both rows have count.  The
    correlation is NaN where one of them is constant there.
    """
    # Masked products give each pair's sums over its own shared entries.
    has_x, has_y = (~np.isnan(m) for m in (x, y))
    a, b = (np.where(has, m - np.nanmean(np.where(has.any(1, keepdims=True), m, 0), axis=1, keepdims=True), 0.0)
            for has, m in ((has_x, x), (has_y, y)))
    mx, my = has_x.astype(float), has_y.astype(float)
    n, sum_x, sum_y = mx @ my.T, a @ my.T, mx @ b.T
    squares_x, squares_y = n * ((a * a) @ my.T), n * (mx @ (b * b).T)
    var_x, var_y = squares_x - sum_x ** 2, squares_y - sum_y ** 2
    with np.errstate(all="ignore"):
        corr = (n * (a @ b.T) - sum_x * sum_y) / np.sqrt(var_x) / np.sqrt(var_y)
    for i, j in np.argwhere((var_x <= DOUBTFUL * squares_x) | (var_y <= DOUBTFUL * squares_y)):
        both = has_x[i] & has_y[j]
        own, other = x[i, both], y[j, both]
        if len(own) == 0 or (own == own[0]).all() or (other == other[0]).all():
            corr[i, j] = np.nan
        else:
            own, other = own - own.mean(), other - other.mean()
            scale = np.sqrt((own @ own) * (other @ other))
            corr[i, j] = own @ other / scale if scale > 0 else np.nan
    return n.astype(np.int64), np.clip(corr, -1.0, 1.0)


def best_peers(k: int, least_shared: int):
    """For two blocks of series, the ``k`` peers of each series in the other block that move most closely with it."""
    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        sides = []
        buckets, at = np.unique(rows["bucket"].to_numpy(), return_inverse=True)
        for block in (rows["low"].iloc[0], rows["high"].iloc[0]):
            own = (rows["block"] == block).to_numpy()
            names, series = np.unique(rows["ticker"].to_numpy(dtype=object)[own], return_inverse=True)
            values = np.full((len(names), len(buckets)), np.nan)
            values[series, at[own]] = rows["value"].to_numpy()[own]
            sides.append((names, values))
        (left, x), (right, y) = sides
        shared, corr = pair_correlations(x, y)
        corr[(shared < least_shared) | (left[:, None] == right[None, :])] = np.nan
        found = []
        same = rows["low"].iloc[0] == rows["high"].iloc[0]
        for names, peers, n, c in [(left, right, shared, corr)] + [(right, left, shared.T, corr.T)] * (not same):
            # Names are in order, and a stable sort keeps it among equals.
            for i, best in enumerate(np.argsort(-c, axis=1, kind="stable")[:, :k]):
                found += [(names[i], peers[j], int(n[i, j]), float(c[i, j])) for j in best if not np.isnan(c[i, j])]
        return pd.DataFrame(found, columns=["ticker", "peer", "buckets", "corr"])
    return compare


def closest_series(series: DataFrame, k: int = 10, least_shared: int = 30, block_series: int = BLOCK_SERIES) -> DataFrame:
    """For each ticker, the ``k`` others whose values correlate most with its own.

    ``series`` has ``ticker``, ``bucket`` (an integer) and ``value``, one row per ticker
    and bucket; NULL values count as missing.  A pair needs ``least_shared`` shared
    buckets, and a correlation: none of the two may be constant there.  Equal
    correlations are ranked by the peer's name.

    Tickers are dealt into blocks, and every two blocks meet in one task, which
    multiplies their matrices and returns only the best peers.  No bucket is
    ever joined with itself.
    """
    values = series.filter(F.col("value").isNotNull() & ~F.isnan("value") & F.col("ticker").isNotNull())
    blocks = max(1, -(-values.select("ticker").distinct().count() // block_series))
    block = F.pmod(F.xxhash64("ticker"), F.lit(blocks)).cast("int").alias("block")
    other = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("other")
    pairs = values.select("ticker", "bucket", "value", block).select("*", other).select(
        "ticker", "bucket", "value", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    found = pairs.groupBy("low", "high").applyInPandas(best_peers(k, least_shared), PEERS)
    rank = F.row_number().over(Window.partitionBy("ticker").orderBy(F.desc("corr"), "peer"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("ticker", "rank", "peer", "buckets", "corr")
