"""Reference SQL (DuckDB dialect) for the feed jobs, used to test them.

Each constant states what one job returns, written directly from the
rules in the job's docstring and independently of the Spark plan.  Tables
are read as views named after the landed tables.  Every date, minute and
hour is taken in UTC explicitly (``timezone('UTC', ...)``), so the SQL does
not depend on the DuckDB session's time zone.
"""

# Distinct trade-topic records.
TRADE_RECORDS_SQL = """
SELECT DISTINCT ON (partition, "offset") partition, "offset", "timestamp", value
FROM feed_frames WHERE topic = 'trades.live'
"""

# The five trade fields as text; NULL when the payload object or the key is missing.
TRADE_FIELD_TEXT_SQL = f"""
WITH txt AS (SELECT partition, "offset", "timestamp", value, try(decode(value)) AS v FROM ({TRADE_RECORDS_SQL})),
obj AS (
  SELECT *, CASE WHEN v IS NOT NULL AND json_valid(v) AND json_type(v) = 'OBJECT'
                  AND json_type(v, '$.data') = 'OBJECT' THEN json_extract(v, '$.data') END AS d
  FROM txt)
SELECT partition, "offset", "timestamp", v,
       json_extract_string(d, '$.T') AS ticker, json_extract_string(d, '$.p') AS price,
       json_extract_string(d, '$.x') AS exchange_id, json_extract_string(d, '$.s') AS trade_size,
       json_extract_string(d, '$.t') AS date_time, json_extract_string(d, '$.i') AS trade_id
FROM obj
"""

def _literal(key: str, col: str) -> str:
    """A bare number's text exactly as written, when it equals the parsed value."""
    lit = f"""regexp_extract(v, '"{key}"\\s*:\\s*(-?[0-9][0-9.eE+-]*)', 1)"""
    return (f"CASE WHEN {lit} <> '' AND TRY_CAST({lit} AS DOUBLE) = TRY_CAST({col} AS DOUBLE) "
            f"THEN {lit} ELSE {col} END AS {col}")


EXTRACT_TRADE_FIELDS_SQL = f"""
SELECT partition, "offset", {_literal('T', 'ticker')}, {_literal('p', 'price')}, {_literal('x', 'exchange_id')},
       {_literal('s', 'trade_size')}, {_literal('t', 'date_time')}
FROM ({TRADE_FIELD_TEXT_SQL})
"""

FRAME_TRADE_TIMES_SQL = f"""
SELECT partition, "offset", TRY_CAST(date_time AS BIGINT) AS trade_ns,
       timezone('UTC', make_timestamp(TRY_CAST(date_time AS BIGINT) // 1000)) AS date_time
FROM ({TRADE_FIELD_TEXT_SQL})
"""

# Typed trades with arrival time and trade id, one per distinct complete record.
DECODED_TRADES_SQL = f"""
SELECT partition, "offset", "timestamp", ticker,
       CASE WHEN isfinite(TRY_CAST(price AS DOUBLE)) THEN TRY_CAST(price AS DOUBLE) END AS price,
       TRY_CAST(trunc(TRY_CAST(exchange_id AS DOUBLE)) AS INTEGER) AS exchange_id,
       TRY_CAST(trunc(TRY_CAST(trade_size AS DOUBLE)) AS INTEGER) AS trade_size,
       timezone('UTC', make_timestamp(TRY_CAST(date_time AS BIGINT) // 1000)) AS date_time,
       trade_id
FROM ({TRADE_FIELD_TEXT_SQL})
WHERE ticker IS NOT NULL AND price IS NOT NULL AND exchange_id IS NOT NULL
  AND trade_size IS NOT NULL AND date_time IS NOT NULL
"""

DECODE_TRADES_SQL = f"""
SELECT partition, "offset", ticker, price, exchange_id, trade_size, date_time FROM ({DECODED_TRADES_SQL})
"""

RUN_DATE_TRADES_SQL = f"""
SELECT * FROM ({DECODE_TRADES_SQL}) WHERE CAST(timezone('UTC', date_time) AS DATE) = DATE '2026-03-19'
"""

INDEX_DOCUMENTS_SQL = f"""
SELECT partition, "offset", ticker, CASE WHEN length(ticker) <= 256 THEN ticker END AS ticker_keyword,
       CAST(price AS FLOAT) AS price, CAST(exchange_id AS BIGINT) AS exchange_id,
       CAST(trade_size AS BIGINT) AS trade_size, timezone('UTC', date_trunc('millisecond', timezone('UTC', date_time))) AS date_time
FROM ({RUN_DATE_TRADES_SQL})
"""

REPLAY_TOPIC_TEXT_SQL = """
SELECT DISTINCT ON (partition, "offset") partition, "offset", "timestamp", try(decode(value)) AS value_text
FROM feed_frames WHERE topic = 'feed.check'
"""

DROP_CONTROL_FRAMES_SQL = f"""
SELECT partition, "offset", value FROM ({TRADE_RECORDS_SQL})
WHERE value IS NULL OR strpos(split_part(try(decode(value)), chr(10), 1), 'authorized') = 0
"""

# Top-level stream of each distinct trade record (NULL when absent or not JSON).
RECORD_STREAMS_SQL = f"""
SELECT partition, "offset", "timestamp", value, v,
       CASE WHEN v IS NOT NULL AND json_valid(v) AND json_type(v) = 'OBJECT'
            THEN json_extract_string(v, '$.stream') END AS stream
FROM (SELECT *, try(decode(value)) AS v FROM ({TRADE_RECORDS_SQL}))
"""

SELECT_WATCHLIST_FRAMES_SQL = f"""
SELECT partition, "offset", stream, value FROM ({RECORD_STREAMS_SQL})
WHERE stream IN (SELECT stream FROM watchlist WHERE active)
"""

CAPTURE_WINDOW_FRAMES_SQL = f"""
SELECT r.run_id, f.partition, f."offset", f."timestamp", f.value
FROM ({TRADE_RECORDS_SQL}) f JOIN capture_runs r
  ON f."timestamp" >= r.started_at AND f."timestamp" < r.started_at + to_seconds(r.window_seconds)
"""

RELAY_FEED_TO_TOPIC_SQL = f"""
SELECT r.run_id, f.value, f."timestamp" AS arrival
FROM ({RECORD_STREAMS_SQL}) f JOIN capture_runs r
  ON f."timestamp" >= r.started_at AND f."timestamp" < r.started_at + to_seconds(r.window_seconds)
WHERE strpos(split_part(f.v, chr(10), 1), 'authorized') = 0
  AND list_contains(r.streams, f.stream)
"""

CAPTURE_RUN_SUMMARY_SQL = f"""
WITH recs AS (
  SELECT s.partition, s."offset", s."timestamp", s.stream,
         coalesce(strpos(split_part(s.v, chr(10), 1), 'authorized') > 0, false) AS control,
         t.ticker IS NOT NULL AND t.price IS NOT NULL AND t.exchange_id IS NOT NULL
           AND t.trade_size IS NOT NULL AND t.date_time IS NOT NULL AS complete
  FROM ({RECORD_STREAMS_SQL}) s JOIN ({TRADE_FIELD_TEXT_SQL}) t USING (partition, "offset")),
runs AS (SELECT run_id, started_at, streams, started_at + to_seconds(window_seconds) AS deadline FROM capture_runs),
inside AS (
  SELECT r.run_id, f.*, coalesce(list_contains(r.streams, f.stream), false) AS subscribed
  FROM recs f JOIN runs r ON f."timestamp" >= r.started_at AND f."timestamp" < r.deadline),
late AS (
  SELECT r.run_id, count(*) AS late FROM recs f JOIN runs r
    ON f."timestamp" >= r.deadline AND f."timestamp" < r.deadline + INTERVAL 10 SECOND
  WHERE NOT EXISTS (SELECT 1 FROM inside i WHERE i.partition = f.partition AND i."offset" = f."offset")
  GROUP BY r.run_id),
agg AS (
  SELECT run_id, count(*) AS in_window, count(*) FILTER (WHERE control) AS control,
         count(*) FILTER (WHERE NOT control AND NOT subscribed) AS unsubscribed,
         count(*) FILTER (WHERE NOT control AND subscribed) AS kept,
         count(*) FILTER (WHERE NOT control AND subscribed AND complete) AS trades
  FROM inside GROUP BY run_id)
SELECT r.run_id, r.started_at, coalesce(a.in_window, 0) AS in_window, coalesce(l.late, 0) AS late,
       coalesce(a.control, 0) AS control, coalesce(a.unsubscribed, 0) AS unsubscribed,
       coalesce(a.kept, 0) AS kept, coalesce(a.trades, 0) AS trades
FROM capture_runs r LEFT JOIN agg a USING (run_id) LEFT JOIN late l USING (run_id)
"""

INFER_CAPTURE_SESSIONS_SQL = f"""
WITH recs AS (
  SELECT partition, "offset", "timestamp",
         ticker IS NOT NULL AND price IS NOT NULL AND exchange_id IS NOT NULL
           AND trade_size IS NOT NULL AND date_time IS NOT NULL AS complete
  FROM ({TRADE_FIELD_TEXT_SQL})),
ordered AS (
  SELECT *, lag("timestamp") OVER (ORDER BY "timestamp", partition, "offset") AS prev FROM recs),
marked AS (
  SELECT *, sum(CASE WHEN prev IS NULL OR "timestamp" - prev > INTERVAL 10 SECOND THEN 1 ELSE 0 END)
              OVER (ORDER BY "timestamp", partition, "offset") AS session FROM ordered)
SELECT min("timestamp") AS session_start, max("timestamp") AS session_end, count(*) AS records,
       count(DISTINCT partition) AS partitions, count(*) FILTER (WHERE complete) AS trade_frames
FROM marked GROUP BY session
"""

PARTITION_MINUTE_THROUGHPUT_SQL = """
WITH r AS (SELECT DISTINCT ON (topic, partition, "offset") * FROM feed_frames)
SELECT topic, partition, timezone('UTC', date_trunc('minute', timezone('UTC', "timestamp"))) AS minute, count(*) AS records,
       sum(coalesce(octet_length(value), 0)) AS bytes, min("offset") AS min_offset, max("offset") AS max_offset
FROM r GROUP BY ALL
"""

OFFSET_GAP_REPORT_SQL = """
WITH o AS (SELECT DISTINCT topic, partition, "offset" FROM feed_frames),
l AS (SELECT *, lag("offset") OVER (PARTITION BY topic, partition ORDER BY "offset") AS prev FROM o)
SELECT topic, partition, prev + 1 AS gap_start, "offset" - 1 AS gap_end, "offset" - prev - 1 AS missing
FROM l WHERE "offset" - prev > 1
"""

QUARANTINE_BAD_FRAMES_SQL = f"""
WITH s AS (
  SELECT partition, "offset", value, v,
         CASE WHEN v IS NOT NULL AND json_valid(v) THEN json_type(v) = 'OBJECT' ELSE false END AS is_obj
  FROM (SELECT *, try(decode(value)) AS v FROM ({TRADE_RECORDS_SQL}))),
o AS (SELECT *, CASE WHEN is_obj THEN json_extract_string(v, '$.stream') END AS stream FROM s),
t AS (SELECT o.partition, o."offset", o.value, o.v, o.is_obj, o.stream, f.ticker, f.price, f.exchange_id,
             f.trade_size, f.date_time
      FROM o JOIN ({TRADE_FIELD_TEXT_SQL}) f USING (partition, "offset"))
SELECT partition, "offset", v AS value_text, reason FROM (
  SELECT partition, "offset", v, CASE
    WHEN value IS NULL THEN 'null_value'
    WHEN NOT is_obj THEN 'not_json'
    WHEN stream IN ('authorization', 'listening') THEN 'control'
    WHEN ticker IS NULL OR price IS NULL OR exchange_id IS NULL OR trade_size IS NULL OR date_time IS NULL
      THEN 'missing_field'
    WHEN NOT coalesce(isfinite(TRY_CAST(price AS DOUBLE)), false)
      OR TRY_CAST(trunc(TRY_CAST(exchange_id AS DOUBLE)) AS INTEGER) IS NULL
      OR TRY_CAST(trunc(TRY_CAST(trade_size AS DOUBLE)) AS INTEGER) IS NULL THEN 'bad_number'
    WHEN TRY_CAST(date_time AS BIGINT) IS NULL THEN 'bad_time'
  END AS reason FROM t) WHERE reason IS NOT NULL
"""

DEDUPE_TRADES_SQL = f"""
SELECT ticker, exchange_id, trade_id, date_time,
       arg_min(price, partition * 1e12 + "offset") AS price,
       arg_min(trade_size, partition * 1e12 + "offset") AS trade_size, count(*) AS copies
FROM (SELECT * FROM ({DECODED_TRADES_SQL}) WHERE date_time IS NOT NULL)
GROUP BY ticker, exchange_id, trade_id, date_time
"""

LATE_TRADE_REPORT_SQL = f"""
SELECT partition, "offset", ticker, date_time, "timestamp" AS arrival,
       (epoch_us("timestamp") - epoch_us(date_time)) / 1000.0 AS delay_ms,
       CAST(timezone('UTC', "timestamp") AS DATE) <> CAST(timezone('UTC', date_time) AS DATE) AS other_date
FROM ({DECODED_TRADES_SQL})
WHERE date_time IS NOT NULL
  AND ((epoch_us("timestamp") - epoch_us(date_time)) / 1000.0 >= 60000
       OR CAST(timezone('UTC', "timestamp") AS DATE) <> CAST(timezone('UTC', date_time) AS DATE))
"""

UNKNOWN_TICKER_FRAMES_SQL = f"""
SELECT ticker, count(*) AS trades, min("timestamp") AS first_seen, max("timestamp") AS last_seen,
       length(ticker) AS ticker_length
FROM ({DECODED_TRADES_SQL}) WHERE ticker NOT IN (SELECT ticker FROM watchlist)
GROUP BY ticker
"""

EXCHANGE_DAILY_ACTIVITY_SQL = f"""
WITH t AS (SELECT *, CAST(timezone('UTC', date_time) AS DATE) AS day FROM ({DECODED_TRADES_SQL}) WHERE date_time IS NOT NULL)
SELECT exchange_id, day, count(*) AS trades, sum(trade_size) AS volume, count(DISTINCT ticker) AS tickers,
       count(*) / sum(count(*)) OVER (PARTITION BY day) AS share
FROM t GROUP BY exchange_id, day
"""

TOP_TICKERS_BY_TRADES_SQL = f"""
WITH t AS (SELECT *, CAST(timezone('UTC', date_time) AS DATE) AS day FROM ({DECODED_TRADES_SQL}) WHERE date_time IS NOT NULL),
g AS (SELECT day, ticker, count(*) AS trades, coalesce(sum(trade_size), 0) AS volume FROM t GROUP BY day, ticker),
r AS (SELECT *, row_number() OVER (PARTITION BY day ORDER BY trades DESC, volume DESC,
                                   encode(ticker) ASC) AS rank FROM g)
SELECT day, rank, ticker, trades, volume FROM r WHERE rank <= 10
"""

# One-minute and daily trade bars; first/last by (date_time, partition, offset).
TRADE_MINUTE_BARS_SQL = f"""
WITH t AS (SELECT * FROM ({DECODED_TRADES_SQL}) WHERE date_time IS NOT NULL AND price IS NOT NULL),
o AS (SELECT *, timezone('UTC', date_trunc('minute', timezone('UTC', date_time))) AS ts,
             row_number() OVER (PARTITION BY ticker, timezone('UTC', date_trunc('minute', timezone('UTC', date_time)))
                                ORDER BY date_time, partition, "offset") AS rn_first,
             row_number() OVER (PARTITION BY ticker, timezone('UTC', date_trunc('minute', timezone('UTC', date_time)))
                                ORDER BY date_time DESC, partition DESC, "offset" DESC) AS rn_last FROM t)
SELECT ticker, ts, max(price) FILTER (WHERE rn_first = 1) AS open, max(price) AS high, min(price) AS low,
       max(price) FILTER (WHERE rn_last = 1) AS close, sum(trade_size) AS volume, count(*) AS trades
FROM o GROUP BY ticker, ts
"""

TRADE_DAILY_BARS_SQL = f"""
WITH t AS (SELECT *, CAST(timezone('UTC', date_time) AS DATE) AS day FROM ({DECODED_TRADES_SQL})
           WHERE date_time IS NOT NULL AND price IS NOT NULL),
o AS (SELECT *, row_number() OVER (PARTITION BY ticker, day ORDER BY date_time, partition, "offset") AS rn_first,
             row_number() OVER (PARTITION BY ticker, day ORDER BY date_time DESC, partition DESC, "offset" DESC)
               AS rn_last FROM t)
SELECT ticker, day, max(price) FILTER (WHERE rn_first = 1) AS open, max(price) AS high, min(price) AS low,
       max(price) FILTER (WHERE rn_last = 1) AS close, sum(trade_size) AS volume, count(*) AS trades,
       min(date_time) AS first_trade, max(date_time) AS last_trade
FROM o GROUP BY ticker, day
"""

WATCHLIST_ACTIVITY_SQL = f"""
WITH t AS (SELECT ticker, count(*) AS trades, count(DISTINCT CAST(timezone('UTC', date_time) AS DATE)) AS trade_days,
                  max(date_time) AS last_trade FROM ({DECODED_TRADES_SQL}) GROUP BY ticker),
b AS (SELECT ticker, count(*) AS bars, count(DISTINCT CAST(date AS DATE)) AS bar_days
      FROM (SELECT DISTINCT ticker, date FROM vendor_bars) GROUP BY ticker)
SELECT w.ticker, w.active, coalesce(t.trades, 0) AS trades, coalesce(t.trade_days, 0) AS trade_days,
       t.last_trade, coalesce(b.bars, 0) AS bars, coalesce(b.bar_days, 0) AS bar_days
FROM watchlist w LEFT JOIN t USING (ticker) LEFT JOIN b USING (ticker)
"""

PROFILE_TRADE_COLUMNS_SQL = f"""
WITH d AS ({DECODE_TRADES_SQL})
SELECT 'partition' AS "column", 'int' AS type, count(*) AS rows, count(partition) AS non_null, count(DISTINCT partition) AS distinct_values FROM d
UNION ALL SELECT 'offset', 'bigint', count(*), count("offset"), count(DISTINCT "offset") FROM d
UNION ALL SELECT 'ticker', 'string', count(*), count(ticker), count(DISTINCT ticker) FROM d
UNION ALL SELECT 'price', 'double', count(*), count(price), count(DISTINCT price) FROM d
UNION ALL SELECT 'exchange_id', 'int', count(*), count(exchange_id), count(DISTINCT exchange_id) FROM d
UNION ALL SELECT 'trade_size', 'int', count(*), count(trade_size), count(DISTINCT trade_size) FROM d
UNION ALL SELECT 'date_time', 'timestamp', count(*), count(date_time), count(DISTINCT date_time) FROM d
"""

DUPLICATE_FRAME_REPORT_SQL = """
SELECT topic, decode(value) AS value_text, count(*) AS rows, count(DISTINCT (partition, "offset")) AS offsets,
       count(DISTINCT partition) AS partitions, min("offset") AS first_offset, max("offset") AS last_offset
FROM feed_frames WHERE value IS NOT NULL GROUP BY topic, value HAVING count(*) > 1
"""

LOST_ACKED_RECORDS_SQL = """
SELECT msg_id, topic, partition, "offset", sent_at, acked_at FROM send_receipts s
WHERE partition IS NOT NULL AND "offset" IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM feed_frames f WHERE f.topic = s.topic AND f.partition = s.partition
                  AND f."offset" = s."offset")
"""

TOPIC_ROUND_TRIP_AUDIT_SQL = """
WITH sent AS (SELECT topic, partition, "offset" FROM send_receipts WHERE partition IS NOT NULL AND "offset" IS NOT NULL),
got AS (SELECT topic, partition, "offset", count(*) AS copies FROM feed_frames GROUP BY ALL),
keys AS (SELECT DISTINCT topic, partition FROM sent UNION SELECT DISTINCT topic, partition FROM got),
a AS (SELECT topic, partition, count(*) AS acked, max("offset") AS last_acked_offset,
             count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM got g WHERE g.topic = s.topic
                 AND g.partition = s.partition AND g."offset" = s."offset")) AS missing
      FROM sent s GROUP BY ALL),
b AS (SELECT topic, partition, count(*) AS received, max("offset") AS max_received_offset,
             count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM sent s WHERE g.topic = s.topic
                 AND g.partition = s.partition AND g."offset" = s."offset")) AS unacked,
             count(*) FILTER (WHERE copies > 1) AS duplicated
      FROM got g GROUP BY ALL)
SELECT k.topic, k.partition, coalesce(acked, 0) AS acked, last_acked_offset, coalesce(received, 0) AS received,
       max_received_offset, coalesce(missing, 0) AS missing, coalesce(unacked, 0) AS unacked,
       coalesce(duplicated, 0) AS duplicated,
       coalesce(last_acked_offset = max_received_offset AND coalesce(missing, 0) = 0, false) AS ok
FROM keys k LEFT JOIN a USING (topic, partition) LEFT JOIN b USING (topic, partition)
"""

SEND_OUTCOME_SUMMARY_SQL = """
SELECT topic, timezone('UTC', date_trunc('hour', timezone('UTC', sent_at))) AS hour, error, count(*) AS sends,
       max((epoch_us(acked_at) - epoch_us(sent_at)) / 1000.0) AS max_ack_ms,
       avg((epoch_us(acked_at) - epoch_us(sent_at)) / 1000.0) AS mean_ack_ms
FROM send_receipts GROUP BY ALL
"""

APPROX_DISTINCT_TICKERS_PER_DAY_SQL = f"""
SELECT CAST(timezone('UTC', date_time) AS DATE) AS day, count(*) AS trades, count(DISTINCT ticker) AS tickers
FROM ({DECODED_TRADES_SQL}) WHERE date_time IS NOT NULL GROUP BY ALL
"""

# Batch rebuild of one date's index documents.
BACKFILL_INDEX_FOR_DATE_SQL = f"""
SELECT ticker, price, exchange_id, trade_size, date_time FROM ({RUN_DATE_TRADES_SQL})
"""

# Documents the stream delivers for a run date equal to the session's current date.
INGEST_TRADES_TO_INDEX_SQL = BACKFILL_INDEX_FOR_DATE_SQL

# Every trade with a time, at its UTC date.
INGEST_TRADES_CONTINUOUSLY_SQL = f"""
SELECT CAST(timezone('UTC', date_time) AS DATE) AS day, partition, "offset", ticker, price, exchange_id, trade_size, date_time
FROM ({DECODED_TRADES_SQL}) WHERE date_time IS NOT NULL
"""

# A record stays unless the copy before it, by arrival, came at most 10 minutes earlier.
STREAM_TRADE_DEDUPE_SQL = f"""
WITH t AS (SELECT *, epoch_us("timestamp") - lag(epoch_us("timestamp")) OVER (
             PARTITION BY ticker, exchange_id, trade_id, date_time ORDER BY "timestamp", partition, "offset") AS since
           FROM ({DECODED_TRADES_SQL}) WHERE date_time IS NOT NULL)
SELECT partition, "offset", ticker, exchange_id, trade_id, date_time, price, trade_size FROM t
WHERE since IS NULL OR since > 600000000
"""

# The latest trade of each New York date against the last usable vendor close of an earlier date.
STREAM_DAY_MOVERS_SQL = f"""
WITH t AS (SELECT *, CAST(timezone('America/New_York', date_time) AS DATE) AS day FROM ({DECODED_TRADES_SQL})
           WHERE date_time IS NOT NULL AND price IS NOT NULL),
latest AS (SELECT * FROM t QUALIFY row_number() OVER (
             PARTITION BY ticker, day ORDER BY date_time DESC, partition DESC, "offset" DESC) = 1),
bars AS (SELECT * FROM vendor_bars QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY fetched_at DESC) = 1),
board AS (
  SELECT ticker, day, price AS last_price, date_time AS last_trade,
         (SELECT arg_max(b.close, b.date) FROM bars b
          WHERE b.ticker = latest.ticker AND CAST(b.date AS DATE) < latest.day AND NOT isnan(b.close)) AS prev_close
  FROM latest)
SELECT *, CASE WHEN prev_close <> 0 THEN last_price / prev_close - 1 END AS change FROM board
"""

# Minute bars over the trades that arrived at most 10 minutes after their trade time.
STREAM_MINUTE_BARS_SQL = TRADE_MINUTE_BARS_SQL.replace(
    "WHERE date_time IS NOT NULL AND price IS NOT NULL",
    "WHERE date_time IS NOT NULL AND price IS NOT NULL"
    " AND epoch_us(\"timestamp\") - epoch_us(date_time) <= 600000000")

STREAM_LATEST_TRADE_PER_TICKER_SQL = f"""
WITH t AS (SELECT * FROM ({DECODED_TRADES_SQL}) WHERE date_time IS NOT NULL AND price IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY date_time DESC, partition DESC, "offset" DESC) AS rn,
             count(*) OVER (PARTITION BY ticker) AS trades FROM t)
SELECT ticker, price, trade_size, exchange_id, date_time, trades FROM r WHERE rn = 1
"""

STREAM_RUN_DATE_TICKER_COUNTS_SQL = f"""
SELECT ticker, count(*) AS trades, sum(trade_size) AS volume, sum(price * trade_size) AS notional,
       min(date_time) AS first_trade, max(date_time) AS last_trade
FROM ({RUN_DATE_TRADES_SQL}) GROUP BY ticker
"""

TRADE_VWAP_MINUTE_BARS_SQL = f"""
SELECT ticker, timezone('UTC', date_trunc('minute', timezone('UTC', date_time))) AS ts, count(*) AS trades, sum(trade_size) AS volume,
       sum(price * trade_size) AS notional,
       CASE WHEN sum(trade_size) <> 0 THEN sum(price * trade_size) / sum(trade_size) END AS vwap
FROM ({DECODED_TRADES_SQL})
WHERE date_time IS NOT NULL AND price IS NOT NULL AND trade_size IS NOT NULL
GROUP BY ALL
"""

# Vendor bars, and bars of live trades in New York minutes that hold no vendor bar.
COMPLETE_BAR_HISTORY_SQL = f"""
WITH vendor AS (SELECT ticker, date AS ts, open, high, low, close, volume FROM vendor_bars
                QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY fetched_at DESC) = 1),
t AS (SELECT *, date_trunc('minute', timezone('America/New_York', date_time)) AS ts FROM ({DECODED_TRADES_SQL})
      WHERE date_time IS NOT NULL AND price IS NOT NULL),
built AS (SELECT ticker, ts, arg_min(price, (date_time, partition, "offset")) AS open, max(price) AS high, min(price) AS low,
                 arg_max(price, (date_time, partition, "offset")) AS close, CAST(sum(trade_size) AS DOUBLE) AS volume
          FROM t GROUP BY ticker, ts)
SELECT *, 'vendor' AS source FROM vendor
UNION ALL
SELECT *, 'trades' AS source FROM built b
WHERE NOT EXISTS (SELECT 1 FROM vendor v WHERE v.ticker = b.ticker AND date_trunc('minute', v.ts) = b.ts)
"""

# Channels that a run asked for, that the feed confirmed, or that delivered trades.
AUDIT_RUN_SUBSCRIPTIONS_SQL = f"""
WITH inside AS (
  SELECT run_id, r.* FROM ({TRADE_RECORDS_SQL}) r JOIN capture_runs c
    ON r."timestamp" >= started_at AND r."timestamp" < started_at + to_seconds(window_seconds)),
frames AS (SELECT *, try(decode(value)) AS v FROM inside),
json AS (SELECT * FROM frames WHERE v IS NOT NULL AND json_valid(v) AND json_type(v) = 'OBJECT'),
trades AS (SELECT run_id, json_extract_string(v, '$.stream') AS stream, "timestamp" FROM json
           JOIN ({DECODED_TRADES_SQL}) d USING (partition, "offset", "timestamp")),
all_channels AS (
  SELECT run_id, stream, false AS requested, false AS confirmed, "timestamp" FROM trades
  UNION ALL
  SELECT run_id, unnest(CAST(json_extract(v, '$.data.streams') AS VARCHAR[])), false, true, NULL FROM json
  WHERE json_extract_string(v, '$.stream') = 'listening'
  UNION ALL
  SELECT run_id, unnest(streams), true, false, NULL FROM capture_runs)
SELECT run_id, stream, bool_or(requested) AS requested, bool_or(confirmed) AS confirmed, count("timestamp") AS trades,
       min("timestamp") AS first_arrival, max("timestamp") AS last_arrival
FROM all_channels WHERE stream IS NOT NULL GROUP BY run_id, stream
"""

# All trades in one order, with the wait since the trade before on the same UTC date.
TRADE_TAPE_SQL = f"""
SELECT row_number() OVER (ORDER BY date_time, ticker, exchange_id NULLS FIRST, trade_id NULLS FIRST) - 1 AS seq,
       ticker, exchange_id, trade_id, date_time, price, trade_size,
       coalesce(epoch_us(date_time) - epoch_us(lag(date_time) OVER (
         PARTITION BY CAST(timezone('UTC', date_time) AS DATE)
         ORDER BY date_time, ticker, exchange_id NULLS FIRST, trade_id NULLS FIRST)), 0) AS wait_us
FROM ({DEDUPE_TRADES_SQL})
"""

# Each trade against the median of up to 20 trades around it.
SEPARATE_MISPRINTS_SQL = f"""
WITH near AS (
  SELECT *, list(price) OVER (
    PARTITION BY ticker, CAST(timezone('UTC', date_time) AS DATE)
    ORDER BY date_time, exchange_id NULLS FIRST, trade_id NULLS FIRST
    ROWS BETWEEN 10 PRECEDING AND 10 FOLLOWING EXCLUDE CURRENT ROW) AS around
  FROM ({DEDUPE_TRADES_SQL}) WHERE isfinite(price) AND price > 0),
middle AS (SELECT *, list_aggregate(around, 'median') AS typical FROM near)
SELECT ticker, exchange_id, trade_id, date_time, price, typical,
       coalesce(round(abs(price - typical), 6)
                > round(10 * list_aggregate(list_transform(around, lambda x: abs(x - typical)), 'median') + 0.02, 6), false) AS misprint
FROM middle
"""

# Minutes with a price 0.3 % off the lowest or highest of the five minutes before it.
STREAM_PRICE_ALERTS_SQL = f"""
WITH t AS (SELECT *, epoch_us(date_time) AS us FROM ({DECODED_TRADES_SQL})
           WHERE date_time IS NOT NULL AND isfinite(price) AND price > 0
             AND epoch_us("timestamp") - epoch_us(date_time) <= 600000000),
moves AS (SELECT *, price / min(price) OVER w - 1 AS up, price / max(price) OVER w - 1 AS down FROM t
          WINDOW w AS (PARTITION BY ticker ORDER BY us RANGE BETWEEN 300000000 PRECEDING AND 1 PRECEDING))
SELECT ticker, timezone('UTC', date_trunc('minute', timezone('UTC', date_time))) AS minute, max(up) AS rise, min(down) AS fall
FROM moves GROUP BY ALL HAVING round(max(up), 9) >= 0.003 OR round(min(down), 9) <= -0.003
"""

# Every path inside the frames that are JSON objects.
DISCOVER_FEED_SCHEMA_SQL = f"""
WITH RECURSIVE frames AS (SELECT partition, "offset", "timestamp", try(decode(value)) AS v FROM ({TRADE_RECORDS_SQL})),
inside AS (
  SELECT partition, "offset", "timestamp", '' AS path, CAST(v AS JSON) AS item, 'OBJECT' AS kind
  FROM frames WHERE v IS NOT NULL AND json_valid(v) AND json_type(v) = 'OBJECT'
  UNION ALL
  SELECT partition, "offset", "timestamp",
         CASE WHEN kind = 'ARRAY' THEN i.path || '[]' WHEN i.path = '' THEN e.key ELSE i.path || '.' || e.key END, e.value, e.type
  FROM inside i, json_each(item) e WHERE kind IN ('OBJECT', 'ARRAY'))
SELECT path, CASE WHEN kind IN ('UBIGINT', 'BIGINT', 'HUGEINT') THEN 'integer' WHEN kind = 'DOUBLE' THEN 'number'
                  WHEN kind = 'VARCHAR' THEN 'string' ELSE lower(kind) END AS type,
       count(DISTINCT (partition, "offset")) AS frames, min("timestamp") AS first_seen, max("timestamp") AS last_seen
FROM inside WHERE path <> '' GROUP BY ALL
"""
