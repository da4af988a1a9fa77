"""Common movements behind many series: principal components of a table with gaps.

The table is held as one row per bucket, with the series that have a value there.
A product of its square with a few columns is one pass over these rows, in which
every task adds up its own part.  Spanning the best directions takes a handful of
passes (a block Krylov space), and the exact answer within that space follows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwise.sources.storage import cut_lineage

#: Columns that are multiplied at a time beyond the factors asked for.
SPARE = 8
#: Passes over the table, each of which adds as many directions.
PASSES = 8
#: Each series has a row of numbers on the driver and in every task; more series than this are refused.
MOST_SERIES = 200_000
FACTORS = "ticker string, factor int, loading double, share double"


def standardised(series: DataFrame) -> DataFrame:
    """``ticker``, ``bucket``, ``value`` with mean 0 and population deviation 1; constant series are left out."""
    finite = series.filter(F.col("ticker").isNotNull() & (F.abs("value") < float("inf"))).select("ticker", "bucket", "value")
    shape = finite.groupBy("ticker").agg(F.avg("value").alias("mean"), F.stddev_pop("value").alias("size"),
                                         F.min("value").alias("low"), F.max("value").alias("high"))
    varied = shape.filter((F.col("low") < F.col("high")) & (F.col("size") > 0)).select("ticker", "mean", "size")
    return finite.join(varied, "ticker").select("ticker", "bucket", ((F.col("value") - F.col("mean")) / F.col("size")).alias("value"))


def square_times(buckets: DataFrame, columns: np.ndarray) -> np.ndarray:
    """``Z' Z columns``, where ``Z`` has the rows of ``buckets``: arrays ``places`` and ``values``."""
    width = columns.shape[1]
    shared = buckets.sparkSession.sparkContext.broadcast(columns)

    def multiply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total, met = np.zeros(shared.value.shape), np.zeros(len(shared.value), bool)
        for batch in batches:
            for places, values in zip(batch["places"], batch["values"]):
                total[places] += np.outer(values, values @ shared.value[places])
                met[places] = True
        found = np.flatnonzero(met)
        yield pd.DataFrame(total[found], columns=[f"c{i}" for i in range(width)]).assign(place=found)

    parts = buckets.mapInPandas(multiply, ", ".join([f"c{i} double" for i in range(width)] + ["place bigint"]))
    sums = parts.groupBy("place").agg(*[F.sum(f"c{i}").alias(f"c{i}") for i in range(width)]).toPandas()
    product = np.zeros(columns.shape)
    product[sums["place"].to_numpy(int)] = sums[[f"c{i}" for i in range(width)]].to_numpy()
    return product


def common_factors(series: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` strongest orthogonal factors of ``series`` (``ticker``, ``bucket``, ``value``).

    Values are standardised per ticker, and a missing one counts as 0.  Returns each ticker's
    ``loading`` on each factor, and the factor's ``share`` of all squared values.  There are
    no more factors than tickers, and no rows without a series that varies.
    """
    spark = series.sparkSession
    values = cut_lineage(standardised(series))
    names = values.select("ticker").distinct()
    count = names.count()
    if count > MOST_SERIES:
        raise ValueError(f"{count} series; factors are found for at most {MOST_SERIES}")
    if count == 0:
        return spark.createDataFrame([], FACTORS)
    places = cut_lineage(names.select("ticker", (F.row_number().over(Window.orderBy("ticker")) - 1).alias("place")))
    buckets = cut_lineage(values.join(places, "ticker").groupBy("bucket").agg(
        F.collect_list("place").alias("places"), F.collect_list("value").alias("values")).drop("bucket"))

    block = k + SPARE
    if count <= block * PASSES:
        basis = np.eye(count)
    else:
        directions = [np.linalg.qr(np.random.default_rng(0).normal(size=(count, block)))[0]]
        while len(directions) < PASSES:
            directions.append(np.linalg.qr(square_times(buckets, directions[-1]))[0])
        basis = np.linalg.qr(np.hstack(directions))[0]
    strengths, within = np.linalg.eigh(basis.T @ square_times(buckets, basis))
    best = np.argsort(-strengths)[:min(k, count)]
    loadings = basis @ within[:, best]
    whole = values.agg(F.sum(F.col("value") * F.col("value"))).first()[0]
    table = pd.DataFrame({"place": np.repeat(np.arange(count), len(best)), "factor": np.tile(np.arange(1, len(best) + 1), count),
                          "loading": loadings.ravel(), "share": np.tile(strengths[best] / whole, count)})
    return spark.createDataFrame(table, "place int, factor int, loading double, share double") \
        .join(places, "place").select("ticker", "factor", "loading", "share")
