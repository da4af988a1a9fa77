"""Next-day regression: does one day's 15-minute mean return explain the next day's mean close?

Per ticker, returns are taken over the whole bar series; the feature day's
15-minute mean returns and the target day's 15-minute mean closes are each
gridded from first to last observed bucket (empty buckets zero-filled),
paired by bucket position, and fitted by least squares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickwise.functions.timecols import calendar_day
from tickwise.operators import bars as B
from tickwise.operators import regression as R
from tickwise.plans.bar_jobs import bar_returns, day_pairs, merged_bars
from tickwise.sources.storage import cut_lineage

PAIR_KEYS = ("ticker",)


def next_day_pairs(spark: SparkSession, data_dir: str, feature_day: int = 19, target_day: int = 20) -> DataFrame:
    return day_pairs(bar_returns(spark, data_dir), feature_day, target_day, "truncate")


def next_day_close_regression(spark: SparkSession, data_dir: str, feature_day: int = 19,
                              target_day: int = 20) -> DataFrame:
    """Per ticker: n pairs, slope, intercept and R² of the next-day regression."""
    return R.ols_fit(next_day_pairs(spark, data_dir, feature_day, target_day))


def ols_fitted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """In-sample fitted values and residuals for every ticker with a slope."""
    pairs = cut_lineage(next_day_pairs(spark, data_dir))
    return R.ols_fitted(pairs, R.ols_fit(pairs))


def ols_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """R², adjusted R², F test, log-likelihood, AIC and BIC per ticker."""
    return R.ols_summary(next_day_pairs(spark, data_dir))


def ols_coefficients(spark: SparkSession, data_dir: str, alpha: float = 0.05) -> DataFrame:
    """Estimate, standard error, t, p-value and confidence interval per ticker and term."""
    return R.ols_coefficients(next_day_pairs(spark, data_dir), alpha=alpha)


def ols_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Residual diagnostics per ticker: Durbin-Watson, normality tests, condition number."""
    pairs = cut_lineage(next_day_pairs(spark, data_dir))
    fitted = R.ols_fitted(pairs, R.ols_fit(pairs))
    return R.ols_diagnostics(fitted, R.ols_moments(pairs))


def regression_report(pairs: DataFrame, alpha: float = 0.05) -> DataFrame:
    """Fit, goodness, coefficient inference and residual diagnostics, one row per ticker."""
    keys = list(PAIR_KEYS)
    summary = R.ols_summary(pairs)
    fit = R.ols_fit(pairs).select(*keys, "slope", "intercept")
    coefs = R.ols_coefficients(pairs, alpha=alpha)
    wide = coefs.groupBy(*keys).agg(*[
        F.first(F.when(F.col("term") == term, F.col(c)), ignorenulls=True).alias(f"{prefix}_{c}")
        for term, prefix in (("const", "intercept"), ("x", "slope"))
        for c in ("std_err", "t", "p_value", "ci_low", "ci_high")])
    fitted = R.ols_fitted(pairs, R.ols_fit(pairs))
    diag = R.ols_diagnostics(fitted, R.ols_moments(pairs)).drop("n")
    return (summary.join(fit, keys, "left").join(wide, keys, "left").join(diag, keys, "left")
            .select(*keys, "n", "df_resid", "slope", "intercept", "r2", "adj_r2", "sse", "f", "f_pvalue",
                    "loglik", "aic", "bic",
                    *[f"{p}_{c}" for p in ("intercept", "slope") for c in ("std_err", "t", "p_value", "ci_low", "ci_high")],
                    "durbin_watson", "skew", "kurtosis", "jarque_bera", "jb_pvalue", "omnibus",
                    "omnibus_pvalue", "cond_no"))


def next_day_regression_report(spark: SparkSession, data_dir: str, alpha: float = 0.05) -> DataFrame:
    """The full statistical report of the next-day regression, one row per ticker."""
    return regression_report(cut_lineage(next_day_pairs(spark, data_dir)), alpha)


def daily_grids(returns: DataFrame, minutes: int = 15) -> DataFrame:
    """Per ticker and calendar day: zero-filled grid of mean close and mean return."""
    means = B.resample_mean(returns, minutes, ("close", "ret"))
    means = means.withColumn("day", calendar_day(means, "bucket"))
    return B.densify(means, minutes, keys=("ticker", "day"), value_cols=("close", "ret"))


def consecutive_dates(bars: DataFrame) -> DataFrame:
    """Consecutive pairs (feature_day, target_day) of the distinct dates in the bar table.

    The distinct-date table is bounded by the calendar, so ordering it in one
    window is cheap whatever the data volume.
    """
    dates = bars.select(calendar_day(bars, "ts").alias("target_day")).distinct()
    w = Window.orderBy("target_day")
    return dates.withColumn("feature_day", F.lag("target_day").over(w)).filter(F.col("feature_day").isNotNull())


def all_day_pairs(bars: DataFrame, returns: DataFrame, minutes: int = 15) -> DataFrame:
    """Feature-day mean returns paired by position with next-date mean closes, per ticker."""
    return all_day_pairs_from_grids(bars, daily_grids(returns, minutes))


def all_day_pairs_from_grids(bars: DataFrame, grids: DataFrame) -> DataFrame:
    """Pair each date's grid with the next date's, from precomputed daily grids.

    Each date's grid row plays two roles -- feature of the pair starting on its
    date and target of the pair ending on it -- so one aggregation over
    (ticker, target_day, pos) pairs every consecutive date pair without a join
    between grids.
    """
    dates = consecutive_dates(bars)
    roles = dates.select(F.col("feature_day").alias("day"), F.col("target_day").alias("_next"),
                         F.lit(None).cast("date").alias("_prev")).unionByName(
        dates.select(F.col("target_day").alias("day"), F.lit(None).cast("date").alias("_next"),
                     F.col("feature_day").alias("_prev")))
    roles = roles.groupBy("day").agg(F.max("_next").alias("_next"), F.max("_prev").alias("_prev"))
    g = grids.join(F.broadcast(roles), "day")
    as_roles = F.array(
        F.struct(F.col("day").alias("feature_day"), F.col("_next").alias("target_day"),
                 F.lit("f").alias("side"), F.col("ret").alias("ret"), F.col("close").alias("close")),
        F.struct(F.col("_prev").alias("feature_day"), F.col("day").alias("target_day"),
                 F.lit("t").alias("side"), F.col("ret").alias("ret"), F.col("close").alias("close")))
    exploded = g.select("ticker", "pos", F.inline(as_roles)) \
        .filter(F.col("feature_day").isNotNull() & F.col("target_day").isNotNull())
    return B.pair_sides(exploded, x="ret", y="close", keys=("ticker", "feature_day", "target_day"))


def next_day_regression_all_day_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The next-day regression for every ticker and every pair of consecutive trading dates."""
    bars = merged_bars(spark, data_dir)
    pairs = all_day_pairs(bars, B.simple_returns(bars))
    return R.ols_fit(pairs, keys=("ticker", "feature_day", "target_day")) \
        .select("ticker", "feature_day", "target_day", "n", "slope", "intercept", "r2")


def forecasts(bars: DataFrame, grids: DataFrame) -> DataFrame:
    """Predicted closes for the date after each fitted pair of dates, from the daily grids of ``bars``."""
    pairs = all_day_pairs_from_grids(bars, grids)
    fits = R.ols_fit(pairs, keys=("ticker", "feature_day", "target_day")).filter(F.col("slope").isNotNull())
    g = grids.select("ticker", F.col("day").alias("target_day"), "pos", "bucket", "ret")
    return (g.join(fits.select("ticker", "target_day", "slope", "intercept"), ["ticker", "target_day"])
            .select("ticker", F.col("target_day").alias("fitted_on"), "pos", "bucket", "ret",
                    (F.col("intercept") + F.col("slope") * F.col("ret")).alias("predicted_close")))


def forecast_next_day_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted 15-minute mean closes for the date after each fitted pair.

    The line fitted on (d1, d2) is applied to day d2's return grid; the
    prediction is for the trading date after d2, bucket by position.
    """
    bars = merged_bars(spark, data_dir)
    return forecasts(bars, cut_lineage(daily_grids(B.simple_returns(bars))))


def backtest_next_day_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast error of the next-day regression on the closes that followed, per ticker, beside a baseline.

    The baseline predicts the last close of the day on which the forecast was made.
    Buckets without a close are not scored.
    """
    bars = cut_lineage(merged_bars(spark, data_dir))
    # A ticker's first bar has no return, but its close counts.
    means = B.resample_mean(B.simple_returns(bars, drop_first=False), 15, ("close",))
    seen = B.densify(means.withColumn("day", calendar_day(means, "bucket")), 15, keys=("ticker", "day"),
                     value_cols=("close",), fill=None)
    actual = seen.filter(F.col("close").isNotNull()).select("ticker", "day", "pos", F.col("close").alias("actual"))
    dates = consecutive_dates(bars).select(F.col("feature_day").alias("fitted_on"), F.col("target_day").alias("day"))
    last = bars.filter(F.col("close").isNotNull() & ~F.isnan("close")) \
        .groupBy("ticker", calendar_day(bars, "ts").alias("fitted_on")).agg(F.max_by("close", "ts").alias("last_close"))
    scored = forecasts(bars, cut_lineage(daily_grids(B.simple_returns(bars)))) \
        .join(dates, "fitted_on").join(actual, ["ticker", "day", "pos"]).join(last, ["ticker", "fitted_on"], "left")

    def error(prediction: str) -> F.Column:
        return F.sqrt(F.avg(F.pow(F.col(prediction) - F.col("actual"), 2)))

    return scored.groupBy("ticker").agg(
        F.count_distinct("day").alias("days"), F.count(F.lit(1)).alias("forecasts"),
        error("predicted_close").alias("rmse"), error("last_close").alias("baseline_rmse"))
