"""Reference SQL (DuckDB dialect) for the bar and regression jobs, used to test them.

Written from the jobs' rules with plain whole-symbol windows, independently
of the Spark plans (which split windows by day).  NaN is excluded explicitly
where the rules skip it, because DuckDB orders NaN above every number.
"""

from tickwise.plans.feed_sql import TRADE_MINUTE_BARS_SQL

MERGED_BARS_SQL = """
SELECT ticker, date AS ts, open, high, low, close, volume, fetched_at FROM (
  SELECT *, row_number() OVER (PARTITION BY ticker, date ORDER BY fetched_at DESC) AS rn FROM vendor_bars)
WHERE rn = 1
"""

LOAD_BAR_HISTORY_SQL = """
SELECT ticker, date AS ts, open, high, low, close, volume, fetched_at FROM vendor_bars
"""

PROFILE_BAR_COLUMNS_SQL = """
SELECT 1 AS position, 'ticker' AS "column", 'string' AS type, count(*) AS rows, count(ticker) AS non_null FROM vendor_bars
UNION ALL SELECT 2, 'date', 'timestamp_ntz', count(*), count(date) FROM vendor_bars
UNION ALL SELECT 3, 'open', 'double', count(*), count(open) FROM vendor_bars
UNION ALL SELECT 4, 'high', 'double', count(*), count(high) FROM vendor_bars
UNION ALL SELECT 5, 'low', 'double', count(*), count(low) FROM vendor_bars
UNION ALL SELECT 6, 'close', 'double', count(*), count(close) FROM vendor_bars
UNION ALL SELECT 7, 'volume', 'double', count(*), count(volume) FROM vendor_bars
UNION ALL SELECT 8, 'fetched_at', 'timestamp', count(*), count(fetched_at) FROM vendor_bars
"""

def all_returns_sql(bars_sql: str) -> str:
    """Ascending returns with 0-based position over any bar table; every bar, first included."""
    return f"""
WITH m AS ({bars_sql}),
r AS (SELECT *, row_number() OVER w - 1 AS pos, lag(close) OVER w AS prev_close
      FROM m WINDOW w AS (PARTITION BY ticker ORDER BY ts))
SELECT *, CASE WHEN close IS NULL OR isnan(close) OR prev_close IS NULL OR isnan(prev_close)
                    OR prev_close = 0 THEN NULL ELSE (close - prev_close) / prev_close END AS ret
FROM r
"""


ALL_RETURNS_SQL = all_returns_sql(MERGED_BARS_SQL)

BAR_RETURNS_SQL = f"SELECT * FROM ({ALL_RETURNS_SQL}) WHERE pos > 0"

BAR_SIMPLE_RETURNS_SQL = f"SELECT ticker, ts, pos, close, prev_close, ret FROM ({BAR_RETURNS_SQL})"

BAR_HISTORY_PREVIEW_SQL = f"""
SELECT ticker, pos, ts, open, high, low, close, volume FROM ({ALL_RETURNS_SQL}) WHERE pos < 21600
"""

DAY_OF_MONTH_BARS_SQL = f"""
SELECT ticker, ts, open, high, low, close, volume FROM ({MERGED_BARS_SQL}) WHERE day(ts) = 20
"""


def _mean(c: str) -> str:
    return f"avg(CASE WHEN isnan({c}) THEN NULL ELSE {c} END) AS {c}"


_MEANS = ", ".join(_mean(c) for c in ("open", "high", "low", "close", "volume", "ret"))

RESAMPLE_15MIN_MEANS_SQL = f"""
SELECT ticker, time_bucket(INTERVAL 15 MINUTE, ts) AS bucket, count(*) AS bars, {_MEANS}
FROM ({BAR_RETURNS_SQL}) GROUP BY ticker, bucket
"""

HOURLY_MEAN_BARS_SQL = f"""
SELECT ticker, hour(ts) AS hour, count(*) AS bars, {_MEANS}
FROM ({BAR_RETURNS_SQL}) WHERE day(ts) = 20 GROUP BY ticker, hour
"""


def day_grid_sql(day: int, returns_sql: str = BAR_RETURNS_SQL) -> str:
    """Zero-filled 15-minute grid of mean close and return for one day of month."""
    return f"""
WITH means AS (
  SELECT ticker, time_bucket(INTERVAL 15 MINUTE, ts) AS bucket, {_mean('close')}, {_mean('ret')}
  FROM ({returns_sql}) WHERE day(ts) = {int(day)} GROUP BY ALL),
span AS (SELECT ticker, min(bucket) AS lo, max(bucket) AS hi FROM means GROUP BY ticker),
grid AS (SELECT ticker, unnest(generate_series(lo, hi, INTERVAL 15 MINUTE)) AS bucket FROM span)
SELECT g.ticker, g.bucket, CAST(row_number() OVER (PARTITION BY g.ticker ORDER BY g.bucket) - 1 AS INTEGER) AS pos,
       m.ticker IS NOT NULL AS observed, coalesce(m.close, 0) AS close, coalesce(m.ret, 0) AS ret
FROM grid g LEFT JOIN means m ON g.ticker = m.ticker AND g.bucket = m.bucket
"""


DENSIFY_BUCKETS_SQL = day_grid_sql(20)

def pairs_sql(returns_sql: str = BAR_RETURNS_SQL) -> str:
    """Day-19 mean returns paired by position with day-20 mean closes."""
    return f"""
SELECT f.ticker, f.pos, f.ret AS x, t.close AS y
FROM ({day_grid_sql(19, returns_sql)}) f JOIN ({day_grid_sql(20, returns_sql)}) t
  ON f.ticker = t.ticker AND f.pos = t.pos
"""


def fit_sql(pairs: str) -> str:
    """Least-squares line per ticker from regr_* moments."""
    return f"""
WITH m AS (
  SELECT ticker, count(*) AS n, regr_sxx(y, x) AS sxx, regr_syy(y, x) AS syy, regr_sxy(y, x) AS sxy,
         avg(x) AS mx, avg(y) AS my
  FROM ({pairs}) GROUP BY ticker),
f AS (SELECT *, CASE WHEN sxx > 0 THEN sxy / sxx END AS slope FROM m)
SELECT ticker, n, slope, my - slope * mx AS intercept,
       CASE WHEN syy > 0 AND sxx > 0 THEN 1 - greatest(syy - slope * sxy, 0) / syy END AS r2
FROM f
"""


PAIR_DAYS_BY_POSITION_SQL = pairs_sql()

NEXT_DAY_CLOSE_REGRESSION_SQL = fit_sql(PAIR_DAYS_BY_POSITION_SQL)

OLS_FITTED_VALUES_SQL = f"""
SELECT p.ticker, p.pos, p.x, p.y, r.intercept + r.slope * p.x AS fitted, p.y - (r.intercept + r.slope * p.x) AS residual
FROM ({PAIR_DAYS_BY_POSITION_SQL}) p JOIN ({NEXT_DAY_CLOSE_REGRESSION_SQL}) r USING (ticker)
WHERE r.slope IS NOT NULL
"""

BAR_DAILY_SUMMARY_SQL = f"""
SELECT ticker, CAST(ts AS DATE) AS day, list(open ORDER BY ts)[1] AS open,
       max(CASE WHEN isnan(high) THEN NULL ELSE high END) AS high,
       min(CASE WHEN isnan(low) THEN NULL ELSE low END) AS low,
       list(close ORDER BY ts DESC)[1] AS close,
       sum(CASE WHEN isnan(volume) THEN NULL ELSE volume END) AS volume,
       count(*) AS bars, min(ts) AS first_ts, max(ts) AS last_ts
FROM ({MERGED_BARS_SQL}) GROUP BY ticker, day
"""

EMPTY_BUCKET_REPORT_SQL = f"""
WITH b AS (SELECT ticker, CAST(ts AS DATE) AS day, time_bucket(INTERVAL 15 MINUTE, ts) AS bucket
           FROM ({MERGED_BARS_SQL})),
g AS (SELECT ticker, day, min(bucket) AS lo, max(bucket) AS hi, count(DISTINCT bucket) AS observed
      FROM b GROUP BY ticker, day)
SELECT ticker, day, CAST((epoch(hi) - epoch(lo)) / 900 + 1 AS BIGINT) AS buckets, observed,
       CAST((epoch(hi) - epoch(lo)) / 900 + 1 AS BIGINT) - observed AS empty
FROM g
"""

# Per ticker and date: zero-filled 15-minute grid of mean close and return.
DAILY_GRIDS_SQL = f"""
WITH means AS (
  SELECT ticker, CAST(ts AS DATE) AS day, time_bucket(INTERVAL 15 MINUTE, ts) AS bucket, {_mean('close')}, {_mean('ret')}
  FROM ({BAR_RETURNS_SQL}) GROUP BY ALL),
span AS (SELECT ticker, day, min(bucket) AS lo, max(bucket) AS hi FROM means GROUP BY ticker, day),
grid AS (SELECT ticker, day, unnest(generate_series(lo, hi, INTERVAL 15 MINUTE)) AS bucket FROM span)
SELECT g.ticker, g.day, g.bucket, row_number() OVER (PARTITION BY g.ticker, g.day ORDER BY g.bucket) - 1 AS pos,
       coalesce(m.close, 0) AS close, coalesce(m.ret, 0) AS ret
FROM grid g LEFT JOIN means m ON g.ticker = m.ticker AND g.bucket = m.bucket
"""

# Every ticker and consecutive pair of table dates: grids per date, paired by position.
ALL_DAY_PAIRS_SQL = f"""
WITH grids AS ({DAILY_GRIDS_SQL}),
dates AS (SELECT d AS target_day, lag(d) OVER (ORDER BY d) AS feature_day
          FROM (SELECT DISTINCT CAST(date AS DATE) AS d FROM vendor_bars))
SELECT f.ticker, d.feature_day, d.target_day, f.pos, f.ret AS x, t.close AS y
FROM dates d JOIN grids f ON f.day = d.feature_day
JOIN grids t ON t.ticker = f.ticker AND t.day = d.target_day AND t.pos = f.pos
"""

NEXT_DAY_REGRESSION_ALL_DAY_PAIRS_SQL = f"""
WITH m AS (
  SELECT ticker, feature_day, target_day, count(*) AS n, regr_sxx(y, x) AS sxx, regr_syy(y, x) AS syy,
         regr_sxy(y, x) AS sxy, avg(x) AS mx, avg(y) AS my
  FROM ({ALL_DAY_PAIRS_SQL}) GROUP BY ALL),
f AS (SELECT *, CASE WHEN sxx > 0 THEN sxy / sxx END AS slope FROM m)
SELECT ticker, feature_day, target_day, n, slope, my - slope * mx AS intercept,
       CASE WHEN syy > 0 AND sxx > 0 THEN 1 - greatest(syy - slope * sxy, 0) / syy END AS r2
FROM f
"""

FORECAST_NEXT_DAY_CLOSES_SQL = f"""
SELECT g.ticker, g.day AS fitted_on, g.pos, g.bucket, g.ret, f.intercept + f.slope * g.ret AS predicted_close
FROM ({DAILY_GRIDS_SQL}) g JOIN ({NEXT_DAY_REGRESSION_ALL_DAY_PAIRS_SQL}) f
  ON f.ticker = g.ticker AND f.target_day = g.day
WHERE f.slope IS NOT NULL
"""

# The same regression over one-minute bars built from the decoded trades (UTC).
_TRADE_BARS_UTC_SQL = f"SELECT ticker, timezone('UTC', ts) AS ts, close FROM ({TRADE_MINUTE_BARS_SQL})"

NEXT_DAY_REGRESSION_FROM_TRADES_SQL = fit_sql(pairs_sql(
    f"SELECT * FROM ({all_returns_sql(_TRADE_BARS_UTC_SQL)}) WHERE pos > 0"))

# Vendor closes (New York wall-clock read as instants) against trade-bar closes, per ticker and minute.
BAR_TRADE_RECONCILIATION_SQL = f"""
WITH v AS (SELECT ticker, timezone('America/New_York', ts) AS minute, close AS vendor_close FROM ({MERGED_BARS_SQL})),
t AS (SELECT ticker, ts AS minute, close AS trade_close FROM ({TRADE_MINUTE_BARS_SQL}))
SELECT ticker, minute, vendor_close, trade_close, trade_close - vendor_close AS diff,
       CASE WHEN vendor_close <> 0 AND NOT isnan(vendor_close)
            THEN (trade_close - vendor_close) / vendor_close END AS rel_diff,
       coalesce(abs(CASE WHEN vendor_close <> 0 AND NOT isnan(vendor_close)
                         THEN (trade_close - vendor_close) / vendor_close END) > 0.01, false) AS mismatch
FROM v JOIN t USING (ticker, minute)
"""

# Bars whose earliest and latest fetch differ; NaN equals NaN as in Spark's null-safe equality.
BAR_FETCH_REVISIONS_SQL = """
WITH g AS (
  SELECT ticker, date AS ts, count(DISTINCT fetched_at) AS fetches, min(fetched_at) AS first_fetched_at,
         max(fetched_at) AS last_fetched_at,
         list(open ORDER BY fetched_at)[1] AS first_open, list(high ORDER BY fetched_at)[1] AS first_high,
         list(low ORDER BY fetched_at)[1] AS first_low, list(close ORDER BY fetched_at)[1] AS first_close,
         list(volume ORDER BY fetched_at)[1] AS first_volume,
         list(open ORDER BY fetched_at DESC)[1] AS last_open, list(high ORDER BY fetched_at DESC)[1] AS last_high,
         list(low ORDER BY fetched_at DESC)[1] AS last_low, list(close ORDER BY fetched_at DESC)[1] AS last_close,
         list(volume ORDER BY fetched_at DESC)[1] AS last_volume
  FROM vendor_bars GROUP BY ticker, date),
c AS (
  SELECT *, list_filter([
      CASE WHEN first_open IS DISTINCT FROM last_open THEN 'open' END,
      CASE WHEN first_high IS DISTINCT FROM last_high THEN 'high' END,
      CASE WHEN first_low IS DISTINCT FROM last_low THEN 'low' END,
      CASE WHEN first_close IS DISTINCT FROM last_close THEN 'close' END,
      CASE WHEN first_volume IS DISTINCT FROM last_volume THEN 'volume' END], lambda x: x IS NOT NULL) AS changed
  FROM g WHERE fetches > 1)
SELECT * FROM c WHERE len(changed) > 0
"""

# Every pair of tickers over the 15-minute buckets in which both have a return.
MOST_CORRELATED_SYMBOLS_SQL = f"""
WITH r AS (SELECT ticker, bucket, ret FROM ({RESAMPLE_15MIN_MEANS_SQL}) WHERE ret IS NOT NULL),
pairs AS (
  SELECT a.ticker, b.ticker AS peer, count(*) AS buckets, corr(a.ret, b.ret) AS corr
  FROM r a JOIN r b ON a.bucket = b.bucket AND a.ticker <> b.ticker
  GROUP BY ALL HAVING count(*) >= 30 AND min(a.ret) < max(a.ret) AND min(b.ret) < max(b.ret)),
ranked AS (SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY corr DESC, peer) AS rank FROM pairs)
SELECT ticker, rank, peer, buckets, corr FROM ranked WHERE rank <= 10
"""

# Forecasts against the mean closes of the next trading date, by bucket position.
BACKTEST_NEXT_DAY_FORECAST_SQL = f"""
WITH bars AS (SELECT *, CAST(ts AS DATE) AS day FROM ({MERGED_BARS_SQL})),
dates AS (SELECT day AS fitted_on, lead(day) OVER (ORDER BY day) AS day FROM (SELECT DISTINCT day FROM bars)),
means AS (SELECT ticker, day, time_bucket(INTERVAL 15 MINUTE, ts) AS bucket, avg(close) FILTER (NOT isnan(close)) AS actual
          FROM bars GROUP BY ALL),
placed AS (SELECT *, date_diff('minute', min(bucket) OVER (PARTITION BY ticker, day), bucket) // 15 AS pos FROM means),
last AS (SELECT ticker, day AS fitted_on, arg_max(close, ts) AS last_close FROM bars
         WHERE close IS NOT NULL AND NOT isnan(close) GROUP BY ALL)
SELECT f.ticker, count(DISTINCT p.day) AS days, count(*) AS forecasts, sqrt(avg((predicted_close - actual) ^ 2)) AS rmse,
       sqrt(avg((last_close - actual) ^ 2)) AS baseline_rmse
FROM ({FORECAST_NEXT_DAY_CLOSES_SQL}) f JOIN dates d USING (fitted_on)
JOIN placed p ON p.ticker = f.ticker AND p.day = d.day AND p.pos = f.pos AND p.actual IS NOT NULL
LEFT JOIN last l ON l.ticker = f.ticker AND l.fitted_on = f.fitted_on
GROUP BY f.ticker
"""
