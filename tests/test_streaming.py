"""Streaming jobs: results equal the batch jobs, and restarts add nothing."""

import datetime as dt
import math
import os
import random
import tempfile

from pyspark.sql import functions as F

from tickwise.plans import bar_jobs, feed_jobs
from tickwise.sources.bar_store import latest_bars, upsert_fetch
from tickwise.streaming import aggregates, alerts, dedupe, index
from tickwise.streaming.index_repair import repair_index

RUN_DATE = dt.date(2026, 3, 19)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: tuple((x is None, str(x)) for x in t))


def test_ingest_restart_adds_no_duplicates(spark, odd):
    root = tempfile.mkdtemp(prefix="ingest-")
    kw = dict(run_date=RUN_DATE, index_dir=f"{root}/docs", checkpoint=f"{root}/ck")
    first = rows(index.ingest_trades_to_index(spark, odd, **kw))
    again = rows(index.ingest_trades_to_index(spark, odd, **kw))
    batch = rows(feed_jobs.run_date_trades(spark, odd, RUN_DATE).select(*index.DOCUMENT_COLUMNS))
    assert first == again == batch
    assert len(first) > 0


def test_backfill_replaces_only_its_date(spark, odd):
    root = tempfile.mkdtemp(prefix="backfill-")
    a = rows(index.backfill_index_for_date(spark, odd, RUN_DATE, index_root=root))
    other = rows(index.backfill_index_for_date(spark, odd, dt.date(2026, 3, 20), index_root=root))
    b = rows(index.backfill_index_for_date(spark, odd, RUN_DATE, index_root=root))
    assert a == b and len(a) > 0
    everything = spark.read.parquet(root)
    assert everything.count() == len(a) + len(other)
    assert sorted(d for d in os.listdir(root) if not d.startswith(("_", "."))) == [
        "trade_date=2026-03-19", "trade_date=2026-03-20"]


def test_minute_bars_stream_equals_batch_and_restart(spark, odd):
    root = tempfile.mkdtemp(prefix="bars-")
    first = rows(aggregates.stream_minute_bars(spark, odd, root=root))
    again = rows(aggregates.stream_minute_bars(spark, odd, root=root))
    assert first == again
    late = spark.read.parquet(f"{root}/too_late")
    on_time = rows(feed_jobs.trade_minute_bars(spark, odd))
    assert late.count() > 0 or first == on_time


def test_latest_and_counts_restart(spark, odd):
    root = tempfile.mkdtemp(prefix="latest-")
    a = rows(aggregates.stream_latest_trade_per_ticker(spark, odd, root=root))
    b = rows(aggregates.stream_latest_trade_per_ticker(spark, odd, root=root))
    assert a == b and len(a) > 0
    root2 = tempfile.mkdtemp(prefix="counts-")
    c = rows(aggregates.stream_run_date_ticker_counts(spark, odd, RUN_DATE, root=root2))
    d = rows(aggregates.stream_run_date_ticker_counts(spark, odd, RUN_DATE, root=root2))
    assert c == d and len(c) > 0


def test_identity_dedupe_equals_batch_when_copies_are_close(spark, odd):
    root = tempfile.mkdtemp(prefix="dedupe-")
    emitted = dedupe.stream_trade_dedupe(spark, odd, horizon_minutes=10 ** 6, root=root)
    batch = feed_jobs.dedupe_trades(spark, odd)
    keys = ["ticker", "exchange_id", "trade_id", "date_time"]
    assert emitted.count() == batch.count()
    assert emitted.join(batch, keys, "left_anti").count() == 0


def test_bar_store_upsert_is_idempotent(spark, odd):
    root = tempfile.mkdtemp(prefix="store-")
    bars = bar_jobs.vendor_bars(spark, odd)
    fetches = [r["fetched_at"] for r in bars.select("fetched_at").distinct().orderBy("fetched_at").collect()]
    for f in fetches:
        upsert_fetch(spark, root, bars.filter(F.col("fetched_at") == f))
    last = bars.filter(F.col("fetched_at") == fetches[-1])
    upsert_fetch(spark, root, last)
    stored = rows(latest_bars(spark, root).select("ticker", "ts", "close", "fetched_at"))
    merged = rows(bar_jobs.merge_bar_fetches(spark, odd).select("ticker", "ts", "close", "fetched_at"))
    assert [tuple(map(str, r)) for r in stored] == [tuple(map(str, r)) for r in merged]


def test_too_late_side_output_is_exact(spark, odd):
    root = tempfile.mkdtemp(prefix="late-")
    aggregates.stream_minute_bars(spark, odd, lateness_minutes=10, root=root)
    side = spark.read.parquet(f"{root}/too_late").select("partition", "offset")
    t = feed_jobs.decoded_trades(spark, odd, arrival=True) \
        .filter(F.col("date_time").isNotNull() & F.col("price").isNotNull())
    late = t.filter(F.unix_micros("timestamp") - F.unix_micros("date_time") > 10 * 60 * 1_000_000) \
        .select("partition", "offset")
    assert side.count() == late.count()
    assert side.exceptAll(late).count() == 0


def test_streams_over_an_empty_source_return_empty_tables(spark):
    empty = tempfile.mkdtemp(prefix="no-frames-")
    source = {"format": "parquet", "path": empty, "glob": "feed_frames.parquet", "topic": "trades.live"}
    bars = aggregates.stream_minute_bars(spark, empty, root=tempfile.mkdtemp(), source=source)
    assert bars.count() == 0 and bars.columns == ["ticker", "ts", "open", "high", "low", "close", "volume", "trades"]
    docs = index.ingest_trades_to_index(spark, empty, run_date=RUN_DATE, source=source,
                                        index_dir=tempfile.mkdtemp() + "/docs", checkpoint=tempfile.mkdtemp())
    assert docs.count() == 0
    emitted = dedupe.stream_trade_dedupe(spark, empty, root=tempfile.mkdtemp(), source=source)
    assert emitted.count() == 0


def test_bar_store_skips_a_failed_snapshot(spark, odd):
    root = tempfile.mkdtemp(prefix="store-")
    bars = bar_jobs.vendor_bars(spark, odd)
    first = upsert_fetch(spark, root, bars).count()
    # A snapshot folder without a commit marker stands for a write that died halfway.
    os.makedirs(f"{root}/snapshot=1")
    again = upsert_fetch(spark, root, bars)
    assert again.count() == first
    assert sorted(os.listdir(root)) == ["snapshot=0", "snapshot=1", "snapshot=2"]
    assert latest_bars(spark, root).count() == first


def test_stream_reads_a_table_stored_as_a_folder(spark, odd):
    folder = tempfile.mkdtemp(prefix="landed-")
    spark.read.parquet(f"{odd}/feed_frames.parquet").repartition(3).write.parquet(f"{folder}/feed_frames.parquet")
    got = {r["ticker"]: r for r in
           aggregates.stream_run_date_ticker_counts(spark, folder, RUN_DATE, root=tempfile.mkdtemp()).collect()}
    want = {r["ticker"]: r for r in
            aggregates.stream_run_date_ticker_counts(spark, odd, RUN_DATE, root=tempfile.mkdtemp()).collect()}
    assert got.keys() == want.keys() and len(got) > 0
    for t, w in want.items():
        g = got[t]
        assert (g["trades"], g["volume"], g["first_trade"], g["last_trade"]) == \
            (w["trades"], w["volume"], w["first_trade"], w["last_trade"])
        # Sums of doubles may differ in the last bits when the input is split differently.
        assert (g["notional"] is None and w["notional"] is None) or math.isclose(g["notional"], w["notional"],
                                                                                 rel_tol=1e-12)


def test_records_that_arrive_hours_late_are_kept(spark):
    # Trades made up for the test: partition 1 lands after partition 0, with arrivals two hours older.
    frame = ('{{"stream":"T.QRSX","data":{{"T":"QRSX","i":"{0}","x":2,"p":4{0}.5,"s":{1},"t":{2}}}}}').format
    noon = dt.datetime(2026, 3, 19, 12, tzinfo=dt.timezone.utc)

    def landed(partition, offsets, arrival):
        return spark.createDataFrame(
            [("trades.live", partition, o, arrival + dt.timedelta(seconds=o), 0, None,
              frame(o, partition + 1, int(arrival.timestamp()) * 10**9 + o * 1000).encode()) for o in offsets],
            "topic string, partition int, offset bigint, timestamp timestamp, timestampType int, key binary, value binary"
        ).coalesce(1)

    data = tempfile.mkdtemp(prefix="late-")
    roots = [tempfile.mkdtemp() for _ in range(5)]

    def results():
        return [rows(index.ingest_trades_to_index(spark, data, run_date=RUN_DATE, index_dir=f"{roots[0]}/docs",
                                                  checkpoint=f"{roots[0]}/ck")),
                rows(aggregates.stream_minute_bars(spark, data, root=roots[1])),
                rows(aggregates.stream_latest_trade_per_ticker(spark, data, root=roots[2])),
                rows(aggregates.stream_run_date_ticker_counts(spark, data, RUN_DATE, root=roots[3])),
                rows(dedupe.stream_trade_dedupe(spark, data, root=roots[4]))]

    table = f"{data}/feed_frames.parquet"
    landed(0, range(5), noon).write.parquet(table)
    assert [len(r) for r in results()] == [5, 1, 1, 1, 5]
    late = landed(1, range(3), noon - dt.timedelta(hours=2)).union(landed(0, [4], noon))  # and a copy
    late.coalesce(1).write.mode("append").parquet(table)
    docs, bars, latest, counts, emitted = results()
    assert docs == rows(feed_jobs.run_date_trades(spark, data, RUN_DATE).select(*index.DOCUMENT_COLUMNS))
    assert bars == rows(feed_jobs.trade_minute_bars(spark, data))
    assert (len(docs), len(emitted), latest[0][-1], counts[0][1]) == (8, 8, 8, 8)


def made_up_records(spark, rows):
    """Trade records made up for the test, from (partition, offset, arrival in seconds, trade second, price)."""
    frame = '{{"stream":"T.QRSX","data":{{"T":"QRSX","i":"{0}","x":2,"p":{1},"s":1,"t":{2}}}}}'.format
    start = dt.datetime(2026, 3, 19, 23, 50, tzinfo=dt.timezone.utc)
    return spark.createDataFrame(
        [("trades.live", p, o, start + dt.timedelta(seconds=at), 0, None,
          frame(of, price, (int(start.timestamp()) + of) * 10**9).encode()) for p, o, at, of, price in rows],
        "topic string, partition int, offset bigint, timestamp timestamp, timestampType int, key binary, value binary")


def test_results_do_not_depend_on_the_split_into_batches(spark):
    rng = random.Random(3)
    records = [(i % 2, i // 2, rng.randrange(6000), rng.choice([0, 30, 900]), rng.randrange(1, 9)) for i in range(120)]
    jobs = [lambda data, root: dedupe.stream_trade_dedupe(spark, data, root=root),
            lambda data, root: index.ingest_trades_continuously(spark, data, root=root)]
    results = []
    for cuts in ([], [7, 60], [30, 31, 90]):
        rng.shuffle(records)
        data, roots = tempfile.mkdtemp(prefix="split-"), [tempfile.mkdtemp() for _ in jobs]
        for a, b in zip([0, *cuts], [*cuts, len(records)]):
            # Some records land again in a later batch.
            made_up_records(spark, records[a:b] + records[max(a - 5, 0):a] + records[:2]).coalesce(1) \
                .write.mode("append").parquet(f"{data}/feed_frames.parquet")
            found = [rows(job(data, root)) for job, root in zip(jobs, roots)]
        results.append(found)
    assert results[0] == results[1] == results[2]
    want = []
    for r in records:
        earlier = [e for e in records if e[3] == r[3] and (e[2], e[0], e[1]) < (r[2], r[0], r[1])]
        if not any(r[2] - e[2] <= 600 for e in earlier):
            want.append((r[0], r[1]))
    assert sorted(r[:2] for r in results[0][0]) == sorted(want)
    assert len(results[0][1]) == 120 and {str(r[0]) for r in results[0][1]} == {"2026-03-19", "2026-03-20"}


def test_state_stays_small_without_gaps(spark):
    data, root = tempfile.mkdtemp(prefix="gapless-"), tempfile.mkdtemp()
    offsets = [list(range(0, 500)), list(range(700, 900)), list(range(490, 700))]
    for part in offsets:
        made_up_records(spark, [(p, o, o, o, 1) for p in (0, 1) for o in part]).write.mode("append").parquet(f"{data}/feed_frames.parquet")
        docs = index.ingest_trades_continuously(spark, data, root=root)
    assert docs.count() == docs.select("partition", "offset").distinct().count() == 1800
    states = [rows(spark.read.parquet(f"{root}/checkpoint/seen/batch={i}").select("partition", "first", "last")) for i in range(3)]
    assert states == [[(0, 0, 499), (1, 0, 499)], [(0, 0, 499), (0, 700, 899), (1, 0, 499), (1, 700, 899)],
                      [(0, 0, 899), (1, 0, 899)]]


def test_an_endless_ingest_takes_in_records_until_stopped(spark):
    data, root = tempfile.mkdtemp(prefix="endless-"), tempfile.mkdtemp()
    table = f"{data}/feed_frames.parquet"
    made_up_records(spark, [(0, o, o, o, 1) for o in range(5)]).write.parquet(table)
    source = {"format": "parquet", "path": table, "topic": "trades.live"}
    query = index.start_dated_ingest(spark, source, root)
    query.processAllAvailable()
    made_up_records(spark, [(0, o, o, o + 600, 1) for o in range(5, 9)]).write.mode("append").parquet(table)
    query.processAllAvailable()
    query.stop()
    made_up_records(spark, [(0, o, o, o, 1) for o in range(7, 12)]).write.mode("append").parquet(table)
    docs = index.ingest_trades_continuously(spark, data, root=root, source=source)
    assert sorted(r["offset"] for r in docs.collect()) == list(range(12))
    assert {str(r["day"]) for r in docs.collect()} == {"2026-03-19", "2026-03-20"}


def test_alerts_do_not_depend_on_the_split_into_batches(spark):
    rng = random.Random(8)
    # Trades around two midnights' hours, some of them over ten minutes late.
    records = [(i % 2, i // 2, of + rng.choice([0, 5, 400, 700]), of, rng.choice([1000, 1001, 1002, 1004, 996]))
               for i, of in enumerate(rng.randrange(0, 4000, 20) for _ in range(150))]
    timely = [r for r in records if r[2] - r[3] <= 600]
    want = {}
    for r in timely:
        before = [e[4] for e in timely if r[3] - 300 <= e[3] < r[3]]
        if before:
            rise, fall = want.get(r[3] // 60, (-1, 1))
            want[r[3] // 60] = max(rise, r[4] / min(before) - 1), min(fall, r[4] / max(before) - 1)
    want = {m: v for m, v in want.items() if round(v[0], 9) >= 0.003 or round(v[1], 9) <= -0.003}
    start = dt.datetime(2026, 3, 19, 23, 50)
    for cuts in ([], [40, 41, 110]):
        rng.shuffle(records)
        data, root = tempfile.mkdtemp(prefix="alerts-"), tempfile.mkdtemp()
        for a, b in zip([0, *cuts], [*cuts, len(records)]):
            made_up_records(spark, records[a:b] + records[max(a - 5, 0):a]).coalesce(1).write.mode("append").parquet(f"{data}/feed_frames.parquet")
            found = alerts.stream_price_alerts(spark, data, root=root)
        got = {int((r["minute"] - start).total_seconds()) // 60: (r["rise"], r["fall"]) for r in found.collect()}
        assert got == want and len(want) > 10
        log = spark.read.parquet(f"{root}/alerts")
        assert log.count() == log.select("minute", "rise", "fall").distinct().count()
        assert rows(alerts.stream_price_alerts(spark, data, root=root)) == rows(found)
        assert spark.read.parquet(f"{root}/alerts").count() == log.count()


def test_repaired_index_holds_the_right_documents(spark):
    day = dt.datetime(2026, 3, 19, 12)
    # Documents made up for the test, as (ticker, price, exchange, size, time).
    one, two, three = ("A", 1.0, 1, None, day), ("A", None, 1, 2, day), ("a", 1.0, 1, 2, day + dt.timedelta(days=1))
    gone, dateless = ("B", 1.0, 1, 1, day + dt.timedelta(days=2)), ("C", 1.0, 1, 1, None)
    schema = "ticker string, price double, exchange_id int, trade_size int, date_time timestamp"
    root = tempfile.mkdtemp(prefix="index-") + "/index"
    right = spark.createDataFrame([one, one, two, three, dateless], schema)
    spark.createDataFrame([one, one, one, three, gone, dateless], schema).withColumn("trade_date", F.to_date("date_time")) \
        .write.partitionBy("trade_date").parquet(root)
    untouched = {f for f in os.listdir(f"{root}/trade_date=2026-03-20")}
    changes = rows(repair_index(right, root))
    assert changes == rows(spark.createDataFrame([(*one, 3, 2), (*two, 0, 1), (*gone, 1, 0), (*dateless, 1, 0)],
                                                 schema + ", found bigint, expected bigint"))
    assert rows(spark.read.parquet(root).drop("trade_date")) == rows(spark.createDataFrame([one, one, two, three], schema))
    assert {f for f in os.listdir(f"{root}/trade_date=2026-03-20")} == untouched
    assert repair_index(right, root).count() == 0
    assert repair_index(right, root + "-new").count() == 3
