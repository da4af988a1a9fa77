"""Lenient conversion of field text to typed values.

Feeds deliver numbers as JSON numbers or as quoted text, and sometimes send
junk.  Conversions never fail a job: text that does not convert gives NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickwise.functions.timecols import floor_div


NUMBER = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def number_text(text: Column) -> Column:
    """The text if it is a decimal number; a plain cast would also take ``12d`` and ``7f``."""
    return F.when(text.rlike(NUMBER), text)


def to_double(text: Column) -> Column:
    """Number text as a double; NULL when not a finite number (``NaN`` text included)."""
    d = number_text(text).try_cast("double")
    return F.when(~F.isnan(d) & (F.abs(d) != F.lit(float("inf"))), d)


def to_int_truncated(text: Column) -> Column:
    """Number text truncated toward zero to ``int``; NULL when not numeric or out of range.

    Going through ``double`` accepts ``1.5`` (-> 1) and ``1e3`` (-> 1000).
    """
    return number_text(text).try_cast("double").try_cast("int")


def nanos_text_to_long(text: Column) -> Column:
    """Integer text as a 64-bit integer; NULL when not an integer literal or on overflow."""
    return text.try_cast("long")


def nanos_to_timestamp(nanos: Column) -> Column:
    """Epoch nanoseconds -> microsecond timestamp by exact integer division.

    Dividing as a double would lose the last digits of a 19-digit value.
    """
    return F.timestamp_micros(floor_div(nanos, 1000))
