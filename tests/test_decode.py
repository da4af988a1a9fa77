"""Frame decoding rules on hand-written frames.

The frames below are made up for the tests; they mimic the feed's shape.
"""

import datetime as dt

import pytest

from tickwise.operators import frames as FR
from tickwise.operators import trades as TR

GOOD = '{"stream":"T.QRSX","data":{"ev":"T","T":"QRSX","i":"77120","x":2,"p":41.75,"s":1,"t":1773153005250000000,"c":[12],"z":1}}'


def frames(spark, texts):
    rows = [(i, None if t is None else t.encode("utf-8")) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "offset long, value binary").selectExpr("0 as partition", "offset", "value")


def decode(spark, texts):
    return {r["offset"]: r for r in TR.decode_trades(frames(spark, texts)).collect()}


def test_good_frame_and_exact_time(spark):
    out = decode(spark, [GOOD])
    r = out[0]
    assert (r["ticker"], r["price"], r["exchange_id"], r["trade_size"]) == ("QRSX", 41.75, 2, 1)
    assert r["date_time"] == dt.datetime(2026, 3, 10, 14, 30, 5, 250000)
    t = decode(spark, [GOOD.replace("1773153005250000000", "1772461819734147514")])[0]
    assert t["date_time"] == dt.datetime(2026, 3, 2, 14, 30, 19, 734147)


def test_incomplete_and_broken_frames_dropped(spark):
    texts = [None, "not json", GOOD[:40], "{}", '{"data":"T"}', "null",
             GOOD.replace('"p":41.75,', ""), GOOD.replace('"T":"QRSX"', '"T":null'),
             GOOD.replace('"t":1773153005250000000', '"t":null'),
             '{"stream":"authorization","data":{"action":"authenticate","status":"authorized"}}']
    assert decode(spark, texts) == {}


def test_bad_values_become_null_and_row_stays(spark):
    texts = [GOOD.replace("41.75", '"abc"'), GOOD.replace('"x":2', '"x":1.5'),
             GOOD.replace('"x":2', '"x":"2"'), GOOD.replace('"s":1,', '"s":3000000000,'),
             GOOD.replace('"s":1,', '"s":"1e3",'), GOOD.replace("1773153005250000000", '"abc"'),
             GOOD.replace('"T":"QRSX"', '"T":""'), GOOD.replace("41.75", '"NaN"'),
             GOOD.replace("1773153005250000000", "1773153005250000000.0")]
    out = decode(spark, texts)
    assert out[0]["price"] is None
    assert out[1]["exchange_id"] == 1 and out[2]["exchange_id"] == 2
    assert out[3]["trade_size"] is None and out[4]["trade_size"] == 1000
    assert out[5]["date_time"] is None
    assert out[6]["ticker"] == ""
    assert out[7]["price"] is None
    assert out[8]["date_time"] is None and out[8]["price"] == 41.75


def test_keys_are_case_sensitive(spark):
    # "T" is the ticker and "t" the time: both must be read, never confused.
    text = '{"data":{"t":1,"T":"lower","p":1,"x":1,"s":1},"stream":"T.lower"}'
    r = decode(spark, [text])[0]
    assert r["ticker"] == "lower" and r["date_time"] == dt.datetime(1970, 1, 1)


def test_control_frames_first_line_only(spark):
    texts = ['{"stream":"authorization","data":{"status":"authorized"}}',
             '{"stream":"authorization","data":{"status":"unauthorized"}}',
             '{"stream":"authorization","data":{"status":"AUTHORIZED"}}',
             '{\n"stream":"authorization",\n"data":{"status":"authorized"}}',
             'authorized first line\nsecond', None, GOOD]
    kept = sorted(r["offset"] for r in FR.drop_control_frames(frames(spark, texts)).collect())
    assert kept == [2, 3, 5, 6]


def test_quarantine_reasons_partition_records(spark):
    texts = [None, "nope", '{"stream":"listening","data":{"streams":["T.A"]}}',
             GOOD.replace('"s":1,', ""), GOOD.replace("41.75", '"n/a"'),
             GOOD.replace("1773153005250000000", '"2026-03-19T15:00:00Z"'), GOOD]
    reasons = {r["offset"]: r["reason"] for r in TR.quarantine_reasons(frames(spark, texts)).collect()}
    assert reasons == {0: "null_value", 1: "not_json", 2: "control", 3: "missing_field", 4: "bad_number",
                       5: "bad_time"}


def test_index_documents_shape(spark):
    long_ticker = "X" * 257
    texts = [GOOD, GOOD.replace('"T":"QRSX"', f'"T":"{long_ticker}"')]
    docs = {r["offset"]: r for r in TR.to_index_documents(TR.decode_trades(frames(spark, texts))).collect()}
    assert docs[0]["ticker_keyword"] == "QRSX" and docs[1]["ticker_keyword"] is None
    assert docs[0]["price"] == pytest.approx(41.75000732421875)
    assert docs[0]["date_time"] == dt.datetime(2026, 3, 10, 14, 30, 5, 250000)


def test_schema_check_rejects_wrong_types(spark):
    good = TR.decode_trades(frames(spark, [GOOD]))
    assert TR.check_trade_schema(good) is good
    with pytest.raises(TypeError, match="price"):
        TR.check_trade_schema(good.withColumn("price", good["price"].cast("string")))


def test_every_truncation_gives_no_stream_and_no_trade(spark):
    from pyspark.sql import functions as F

    from tickwise.functions.frames import frame_text, with_parsed_frame
    prefixes = [GOOD[:i] for i in range(1, len(GOOD))]
    df = frames(spark, prefixes)
    assert TR.decode_trades(df).count() == 0
    assert df.select(FR.frame_stream(F.col("value")).alias("s")).filter(F.col("s").isNotNull()).count() == 0
    parsed = with_parsed_frame(df, frame_text(F.col("value")))
    assert parsed.filter(F.col("_frame").getField("stream").isNotNull()).count() == 0
    reasons = {r["reason"] for r in TR.quarantine_reasons(df).collect()}
    assert reasons == {"not_json"}


def test_only_whole_standard_json_decodes(spark):
    # Deliberately corrupted frames, made up for the test.
    texts = [GOOD + " junk", GOOD + GOOD, GOOD + "," + GOOD, GOOD + "]", GOOD + "],[" + GOOD,
             GOOD.replace('"', "'"), GOOD.replace("41.75", "NaN"), "  " + GOOD + "\n", GOOD + ',{"a":1}] junk',
             GOOD + f",{len(GOOD)}] junk", "[" + GOOD + "]", GOOD[:-1] + ',"loop":1,"loop":2}',
             GOOD[:-1] + ',"loop":1,"loop":2}]']
    assert set(decode(spark, texts)) == {7, 11}
    reasons = {r["offset"]: r["reason"] for r in TR.quarantine_reasons(frames(spark, texts)).collect()}
    assert reasons == dict.fromkeys(set(range(13)) - {7, 11}, "not_json")


def test_a_quoted_payload_is_no_payload(spark):
    # Made up for the test: the payload object as a string, with and without a repeated key in the frame.
    quoted = '{"stream":"T.QRSX","data":"{\\"T\\":\\"QRSX\\",\\"p\\":1,\\"x\\":1,\\"s\\":1,\\"t\\":1}"}'
    texts = [quoted, quoted[:-1] + ',"loop":1,"loop":2}']
    assert decode(spark, texts) == {}
    assert {r["reason"] for r in TR.quarantine_reasons(frames(spark, texts)).collect()} == {"missing_field"}


def test_java_number_suffixes_are_not_numbers(spark):
    out = decode(spark, [GOOD.replace("41.75", '"12d"'), GOOD.replace('"x":2', '"x":"7f"')])
    assert out[0]["price"] is None and out[1]["exchange_id"] is None


def test_number_literal_comes_from_the_payload(spark):
    text = '{"s":1000,' + GOOD[1:].replace('"s":1,', '"s":1e3,')
    row = TR.extract_trade_fields(frames(spark, [text]), literal_numbers=True).first()
    assert row["trade_size"] == "1e3"
    nested = GOOD.replace('"ev":"T"', '"ev":{"a":{}}').replace('"QRSX"', '"Q}{X"').replace("41.75", "4.1750e1")
    row = TR.extract_trade_fields(frames(spark, [nested]), literal_numbers=True).first()
    assert (row["ticker"], row["price"], row["date_time"]) == ("Q}{X", "4.1750e1", "1773153005250000000")
