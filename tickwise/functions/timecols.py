"""Time helpers that do not depend on the session time zone.

Trade times are instants (``timestamp``); vendor bar times are wall-clock
values without a zone (``timestamp_ntz``).  Instants are bucketed on UTC by
integer arithmetic on epoch microseconds, so the result is the same whatever
``spark.sql.session.timeZone`` the caller's session uses.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

#: Vendor bars carry the wall-clock time of this zone.
VENDOR_ZONE = "America/New_York"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def floor_div(a: Column, b: int) -> Column:
    """Exact 64-bit integer division rounding toward negative infinity.

    Runs in decimal arithmetic: a double quotient would drop the low digits
    of 19-digit values such as epoch nanoseconds.
    """
    return F.floor(a.cast("decimal(20,0)") / F.lit(b).cast("decimal(20,0)")).cast("long")


def utc_floor(ts, unit_micros: int) -> Column:
    """Start of the UTC bucket of width ``unit_micros`` holding instant ``ts``."""
    micros = F.unix_micros(_col(ts))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(unit_micros)))


def utc_date(ts) -> Column:
    """UTC calendar date of an instant."""
    micros = F.unix_micros(_col(ts))
    # Epoch microseconds stay below 2**53, so this double quotient is exact.
    days = (micros - F.pmod(micros, F.lit(MICROS_PER_DAY))) / F.lit(MICROS_PER_DAY)
    return F.date_from_unix_date(days.cast("int"))


def utc_hour_of_day(ts) -> Column:
    micros = F.unix_micros(_col(ts))
    return F.floor(F.pmod(micros, F.lit(MICROS_PER_DAY)) / F.lit(MICROS_PER_HOUR)).cast("int")


def millis_between(later, earlier) -> Column:
    """``later - earlier`` in milliseconds, as a double (exact to the microsecond)."""
    return (F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))).cast("double") / 1000.0


def is_wall_clock(df: DataFrame, col: str) -> bool:
    return isinstance(df.schema[col].dataType, T.TimestampNTZType)


def calendar_day(df: DataFrame, col: str) -> Column:
    """Calendar date of ``col``: wall-clock date for ``timestamp_ntz``, UTC date otherwise."""
    return F.to_date(F.col(col)) if is_wall_clock(df, col) else utc_date(col)


def hour_of_day(df: DataFrame, col: str) -> Column:
    return F.hour(F.col(col)) if is_wall_clock(df, col) else utc_hour_of_day(col)


def bucket_start(df: DataFrame, col: str, minutes: int) -> Column:
    """Start of the ``minutes``-wide bucket holding ``col``, aligned to midnight.

    Wall-clock values are cut on their own midnight; instants on UTC midnight.
    ``minutes`` must divide a day.
    """
    if (24 * 60) % minutes:
        raise ValueError(f"bucket width {minutes} min does not divide a day")
    c = F.col(col)
    if not is_wall_clock(df, col):
        return utc_floor(c, minutes * MICROS_PER_MINUTE)
    seconds = F.hour(c) * 3600 + F.minute(c) * 60
    width = minutes * 60
    start = (seconds - F.pmod(seconds, F.lit(width))).cast("int")
    # to_date of a wall-clock value and the cast back are both zone-free, unlike
    # date_trunc, which would go through the session time zone.
    midnight = F.to_date(c).cast("timestamp_ntz")
    return midnight + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), start)


def interval_minutes(minutes: int) -> Column:
    return F.expr(f"INTERVAL {int(minutes)} MINUTES")


def wall_clock_to_instant(ts, zone: str) -> Column:
    """Instant of a wall-clock ``timestamp_ntz`` read in time zone ``zone`` (DST-aware).

    ``convert_timezone`` moves the wall-clock value to UTC; the UTC wall-clock
    value is then turned into epoch microseconds by a zone-free difference, so
    the session time zone plays no part.
    """
    utc_wall = F.convert_timezone(F.lit(zone), F.lit("UTC"), _col(ts))
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_micros(F.timestamp_diff("MICROSECOND", epoch, utc_wall))


def wall_clock_minute(ts, zone: str) -> Column:
    """Wall-clock minute (``timestamp_ntz``) of an instant in time zone ``zone``, whatever the session's zone.

    When clocks go back, two hours of instants share one hour of minutes.
    """
    local = F.unix_micros(F.from_utc_timestamp(_col(ts), zone))
    minutes = (local - F.pmod(local, F.lit(MICROS_PER_MINUTE))) / F.lit(MICROS_PER_MINUTE)
    return F.timestamp_add("MINUTE", minutes.cast("int"), F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))
