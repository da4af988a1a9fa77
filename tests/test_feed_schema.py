"""Field paths of records.  All records are made up, some of them deliberately corrupt."""

import datetime as dt

import pytest

from tickwise.operators.feed_schema import field_paths, fields_of


@pytest.mark.parametrize("text", [None, b"", b"[1]", b'{"a":1', b'{"a":1} x', b'{"a":NaN}', b"{'a':1}", b'{"a":"\xff"}', b'{"a":' * 200000])
def test_not_one_json_object(text):
    assert fields_of(text) is None


def test_fields():
    assert fields_of(b'{}') == set()
    assert fields_of(b' {"a":[1,[2.0,{"b":null}],1e3],"A":{"":true,"x.y":"s"},"n":-0} ') == {
        ("a", "array"), ("a[]", "integer"), ("a[]", "array"), ("a[][]", "number"), ("a[][]", "object"), ("a[][].b", "null"),
        ("a[]", "number"), ("A", "object"), ("A.", "boolean"), ("A.x.y", "string"), ("n", "integer")}


def test_landed_copies_count_once(spark):
    start = dt.datetime(2026, 3, 19, 12)
    records = [(0, 0, b'{"a":1,"b":[]}'), (0, 1, b'{"b":[],  "a":2}'), (1, 0, b'{"a":"x"}'), (1, 1, b"no json"), (1, 2, None)]
    rows = [(p, o, start + dt.timedelta(seconds=o + p * 10), v) for p, o, v in records + records[:2]]
    df = spark.createDataFrame(rows, "partition int, offset bigint, timestamp timestamp, value binary").repartition(3)
    got = {(r["path"], r["type"]): (r["frames"], r["first_seen"].second, r["last_seen"].second) for r in field_paths(df).collect()}
    assert got == {("a", "integer"): (2, 0, 1), ("b", "array"): (2, 0, 1), ("a", "string"): (1, 10, 10)}
    assert field_paths(df.limit(0)).count() == 0
