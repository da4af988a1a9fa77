"""Find out what fields a feed really sends, from its records alone.

A feed has few *shapes*: sets of field paths and types that a record shows.  Each
record is reduced to a digest of its shape, so that removing landed copies and counting
move a few bytes a record, and the paths are only joined to the counts of shapes.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.operators.frames import distinct_records
from tickwise.sources.storage import cut_lineage

SHAPES = "partition int, offset bigint, timestamp timestamp, shape binary, fields array<struct<path:string,type:string>>"
#: A number without fraction and exponent; its value doesn't matter.
INTEGER, NUMBER = 0, 0.0
TYPES = {dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null", int: "integer", float: "number"}


def refuse(constant: str):
    raise ValueError(f"{constant} is not JSON")


def fields_of(value: bytes | None) -> frozenset[tuple[str, str]] | None:
    """Paths and types of everything inside a record; None if it isn't one valid JSON object.

    Of a repeated key the last value counts.  Objects nested deeper than the JSON
    parser goes, thousands of levels, are taken as invalid.
    """
    try:
        frame = json.loads((value or b"").decode(), parse_int=lambda _: INTEGER, parse_float=lambda _: NUMBER,
                           parse_constant=refuse)
    except (ValueError, RecursionError):
        return None
    if not isinstance(frame, dict):
        return None
    found, left = set(), [("", frame)]
    while left:
        path, holder = left.pop()
        inside = [(f"{path}.{key}" if path else key, item) for key, item in holder.items()] if isinstance(holder, dict) \
            else [(f"{path}[]", item) for item in holder]
        for own, item in inside:
            found.add((own, TYPES[type(item)]))
            if isinstance(item, (dict, list)):
                left.append((own, item))
    return frozenset(found)


def record_shapes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row with the shape of each record; the first of a shape in a batch is followed by one with its fields."""
    for batch in batches:
        rows, digests = [], {}
        for partition, offset, timestamp, value in zip(*(column.to_pylist() for column in batch.columns)):
            if (fields := fields_of(value)) is None:
                continue
            if fields not in digests:
                listed = sorted(fields)
                digests[fields] = hashlib.sha256(json.dumps(listed).encode()).digest()
                rows.append((None, None, None, digests[fields], [{"path": p, "type": t} for p, t in listed]))
            rows.append((partition, offset, timestamp, digests[fields], None))
        kinds = [pa.int32(), pa.int64(), pa.timestamp("us", "UTC"), pa.binary(),
                 pa.list_(pa.struct([("path", pa.string()), ("type", pa.string())]))]
        columns = list(zip(*rows)) or [()] * len(kinds)
        yield pa.record_batch([pa.array(c, kind) for c, kind in zip(columns, kinds)],
                              names=["partition", "offset", "timestamp", "shape", "fields"])


def field_paths(records: DataFrame) -> DataFrame:
    """Every field path of one topic's JSON records, with its types, how often and since when.

    Members of objects are joined by dots, and ``[]`` stands for an array's elements.  Records that
    aren't one JSON object are left out, and landed copies count once.
    """
    shapes = cut_lineage(records.select("partition", "offset", "timestamp", "value").mapInArrow(record_shapes, SHAPES))
    counts = distinct_records(shapes.filter(F.col("fields").isNull()).drop("fields"), ["partition", "offset"]) \
        .groupBy("shape").agg(F.count(F.lit(1)).alias("frames"), F.min("timestamp").alias("first_seen"),
                              F.max("timestamp").alias("last_seen"))
    fields = shapes.filter(F.col("fields").isNotNull()).select("shape", "fields").distinct()
    return counts.join(fields, "shape").select("frames", "first_seen", "last_seen", F.inline("fields")) \
        .groupBy("path", "type").agg(F.sum("frames").alias("frames"), F.min("first_seen").alias("first_seen"),
                                     F.max("last_seen").alias("last_seen"))
