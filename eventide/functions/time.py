"""Epoch-millisecond arithmetic: windows, UTC days and fixed-offset formatting.

Everything stays on ``long`` epoch milliseconds, so results never depend on the session time
zone and nothing goes through floating point.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_DAY = 86_400_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def floor_div(ms, size: int) -> Column:
    """Floor division of a long by a positive constant (correct for negative values)."""
    m = _col(ms)
    return ((m - F.pmod(m, F.lit(size))) / F.lit(size)).cast("long")


def window_start(ms, size: int, offset: int = 0) -> Column:
    """Start of the ``[start, start + size)`` window holding ``ms``; windows are aligned to
    ``offset`` and the remainder is taken with a floor, so negative times work too."""
    m = _col(ms)
    return m - F.pmod(m - F.lit(offset), F.lit(size))


def window_end(ms, size: int, offset: int = 0) -> Column:
    return window_start(ms, size, offset) + F.lit(size)


def utc_day(ms) -> Column:
    """UTC calendar day of an epoch-millisecond instant, as a DATE."""
    return F.date_from_unix_date(floor_div(ms, MS_PER_DAY).cast("int"))


def format_epoch_ms(ms, offset_ms: int = 8 * 3_600_000, with_millis: bool = True) -> Column:
    """``yyyy-MM-dd HH:mm:ss[.SSS]`` of an instant at a fixed UTC offset (default UTC+08:00).

    Built from the calendar day (a DATE, rendered without any time zone) and the time of day,
    so the text is the same under every session time zone.
    """
    local = _col(ms) + F.lit(offset_ms)
    day = utc_day(local).cast("string")
    in_day = F.pmod(local, F.lit(MS_PER_DAY))
    hh = F.lpad(floor_div(in_day, 3_600_000).cast("string"), 2, "0")
    mm = F.lpad(F.pmod(floor_div(in_day, 60_000), F.lit(60)).cast("string"), 2, "0")
    ss = F.lpad(F.pmod(floor_div(in_day, 1000), F.lit(60)).cast("string"), 2, "0")
    parts = [day, F.lit(" "), hh, F.lit(":"), mm, F.lit(":"), ss]
    if with_millis:
        parts += [F.lit("."), F.lpad(F.pmod(in_day, F.lit(1000)).cast("string"), 3, "0")]
    return F.when(_col(ms).isNotNull(), F.concat(*parts))


def ntz_epoch_ms(ts) -> Column:
    """Epoch milliseconds of a TIMESTAMP_NTZ read as UTC wall time, truncated to the
    millisecond. Built from the calendar day and the time of day, so it does not depend on
    the session time zone (a cast to TIMESTAMP would)."""
    t = _col(ts)
    day_ms = F.unix_date(F.to_date(t)).cast("long") * F.lit(MS_PER_DAY)
    seconds = F.date_part(F.lit("SECOND"), t)
    return (
        day_ms
        + F.hour(t).cast("long") * F.lit(3_600_000)
        + F.minute(t).cast("long") * F.lit(60_000)
        + F.floor(seconds * F.lit(1000)).cast("long")
    )
