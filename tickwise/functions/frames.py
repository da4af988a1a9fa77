"""Parsing of feed frames: JSON text messages carried in topic record values.

A trade frame looks like::

    {"stream": "T.ABC", "data": {"ev": "T", "T": "ABC", "i": "1021358", "x": 5,
     "p": 19.62, "s": 57, "t": 1772461819734147514, "c": [29], "z": 3}}

``data.T`` is the ticker, ``p`` the price, ``x`` the exchange id, ``s`` the
size, ``t`` the trade time in epoch nanoseconds and ``i`` the trade id.

A frame is parsed once per record, as a variant.  Keys stay case-sensitive (``T``
and ``t`` are different fields), a quoted value gives its text, a number or
nested value its JSON text, and JSON ``null`` gives NULL.  Text that is not
one whole JSON object gives a NULL frame -- and so no stream and no payload --
whichever fields a query reads.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A JSON object read as text values.
OBJECT_SCHEMA = "map<string,string>"
# Standard JSON only: no single quotes, no bare NaN or Infinity.
STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Payload keys of the five trade fields, in output order, with output names.
TRADE_FIELD_KEYS = (
    ("ticker", "T"),
    ("price", "p"),
    ("exchange_id", "x"),
    ("trade_size", "s"),
    ("date_time", "t"),
)
TRADE_ID_KEY = "i"

# Substring that marks a subscription control reply on a frame's first line.
CONTROL_MARKER = "authorized"
# Top-level ``stream`` values of control replies.
CONTROL_STREAMS = ("authorization", "listening")


def frame_text(value: Column) -> Column:
    """Record bytes as UTF-8 text; a cast never fails on invalid bytes."""
    return value.cast("string")


def _variant(text: Column) -> Column:
    """The text as the first of two items of a list; the second is the text's length.

    The JSON reader stops after a first complete value.  Text with anything behind
    its object closes the list early, and the length is not found in its place.
    """
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), F.octet_length(text).cast("string"), F.lit("]")))


def _frame_by_maps(text: Column) -> Column:
    """The frame without a variant, which can't hold repeated keys and drops the fraction of ``5.0``."""
    end = F.octet_length(text).cast("string")
    listed = F.from_json(F.concat(F.lit("["), text, F.lit(',{"end":"'), end, F.lit('"}]')), f"array<{OBJECT_SCHEMA}>", STRICT)
    payload = F.when(text.rlike(r'"data"\s*:\s*\{'), F.from_json(listed[0]["data"], OBJECT_SCHEMA, STRICT))
    return F.when((F.size(listed) == 2) & (listed[1]["end"] == end),
                  F.struct(listed[0]["stream"].alias("stream"), payload.alias("data")))


def _frame(text: Column, variant: Column) -> Column:
    # A trade time with a fraction is no time, so that fraction has to stay.
    exact = ~text.rlike(r'"t"\s*:\s*-?[0-9]+[.eE]')
    whole = text.rlike(r"^\s*\{") & F.coalesce(F.try_variant_get(variant, "$[1]", "bigint") == F.octet_length(text), F.lit(False))
    found = F.struct(F.try_variant_get(variant, "$[0].stream", "string").alias("stream"),
                     F.try_variant_get(variant, "$[0].data", OBJECT_SCHEMA).alias("data"))
    return F.when(whole & exact, found).when(variant.isNull() | ~exact, _frame_by_maps(text))


def parse_frame(text: Column) -> Column:
    """Frame text as ``struct<stream, data map>``; NULL if not one JSON object, ``data`` NULL if not an object."""
    return _frame(text, _variant(text))


def with_parsed_frame(df, text: Column, name: str = "_frame"):
    """Add the parsed frame (see :func:`parse_frame`) as column ``name``.

    Each parse step runs exactly once per record: it is produced by a
    generator over a one-element array.  Catalyst may copy an ordinary column
    expression into every filter and projection that uses it, which would
    parse the same text once per field; a filter cannot be pushed below a
    generator's output, so here it cannot.
    """
    parsed = df.select("*", F.explode(F.array(_variant(text))).alias("_variant"))
    return parsed.select("*", F.explode(F.array(_frame(text, F.col("_variant")))).alias(name)).drop("_variant")


def payload_field(frame: Column, key: str) -> Column:
    """Text of one payload key; NULL when absent, JSON null, or no payload object."""
    return frame.getField("data").getItem(key)


def literal_number_text(text: Column, key: str, parsed: Column) -> Column:
    """The field's number exactly as written in the frame, where the parser reprinted it.

    Parsing reprints an unquoted number (``1e3`` becomes ``1000.0``).  The literal
    is the payload's first bare number behind ``"<key>":`` that equals the parsed
    value.  Quoted values and everything else keep the parsed text.
    """
    payload = F.get(F.split(text, r'"data"\s*:', 2), F.lit(1))
    literals = F.regexp_extract_all(payload, F.lit(r'"' + key + r'"\s*:\s*(-?[0-9][0-9.eE+-]*)'), F.lit(1))
    same = F.filter(literals, lambda found: found.try_cast("double") == parsed.try_cast("double"))
    return F.coalesce(F.get(same, F.lit(0)), parsed)


def is_control_frame(text: Column) -> Column:
    """True when the first line of the text contains the control marker.

    Case-sensitive, so ``unauthorized`` matches and ``AUTHORIZED`` does not; a
    multi-line frame matches only when the marker is on its first line.  NULL
    text gives NULL.
    """
    return F.substring_index(text, "\n", 1).contains(CONTROL_MARKER)
