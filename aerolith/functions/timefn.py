"""Time functions: UTC days, fixed-width buckets and strict RFC 3339 parsing.

Everything works on microseconds since the epoch (``unix_micros``), so the
results do not depend on the session time zone.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND

# Fixed-width buckets are counted from Monday 2000-01-03 00:00:00 UTC, the
# origin used by the time-series store the dashboard queries were written for.
BUCKET_ORIGIN = dt.datetime(2000, 1, 3, tzinfo=dt.timezone.utc)
BUCKET_ORIGIN_MICROS = 946_857_600 * MICROS_PER_SECOND

_UNIT_SECONDS = {"s": 1, "m": 60, "h": 3600, "d": 86_400, "w": 604_800}
_WIDTH_TEXT = re.compile(r"^\s*(\d+)\s*([smhdw])\s*$")


def parse_width(width) -> int:
    """A positive bucket width in microseconds.

    Accepts a ``timedelta``, a whole number of seconds, or text such as
    ``"7m"`` (units s, m, h, d, w).  Widths <= 0, fractions of a second and
    unreadable text raise ``ValueError`` before any data is read.
    """
    if isinstance(width, dt.timedelta):
        micros = (width.days * 86_400 + width.seconds) * MICROS_PER_SECOND + width.microseconds
        if micros % MICROS_PER_SECOND:
            raise ValueError(f"bucket width must be whole seconds: {width!r}")
    elif isinstance(width, bool):
        raise ValueError(f"bad bucket width: {width!r}")
    elif isinstance(width, int):
        micros = width * MICROS_PER_SECOND
    elif isinstance(width, str):
        m = _WIDTH_TEXT.match(width)
        if not m:
            raise ValueError(f"bad bucket width: {width!r}")
        micros = int(m.group(1)) * _UNIT_SECONDS[m.group(2)] * MICROS_PER_SECOND
    else:
        raise ValueError(f"bad bucket width: {width!r}")
    if micros <= 0:
        raise ValueError(f"bucket width must be positive: {width!r}")
    return micros


def parse_instant(value) -> dt.datetime:
    """A timezone-aware UTC datetime from a datetime or RFC 3339 text."""
    if isinstance(value, dt.datetime):
        if value.tzinfo is None:
            return value.replace(tzinfo=dt.timezone.utc)
        return value.astimezone(dt.timezone.utc)
    text = str(value).strip().replace("Z", "+00:00").replace("z", "+00:00")
    parsed = dt.datetime.fromisoformat(text)
    if parsed.tzinfo is None:
        parsed = parsed.replace(tzinfo=dt.timezone.utc)
    return parsed.astimezone(dt.timezone.utc)


def instant_micros(value) -> int:
    """Microseconds since the epoch of a parameter instant."""
    d = parse_instant(value)
    delta = d - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    return (delta.days * 86_400 + delta.seconds) * MICROS_PER_SECOND + delta.microseconds


def ts_lit(value) -> Column:
    """A timestamp literal for a parameter instant."""
    return F.timestamp_micros(F.lit(instant_micros(value)))


def duration_micros(value) -> int:
    """Microseconds of a duration given as timedelta, seconds or text like '5m'."""
    if isinstance(value, dt.timedelta):
        return (value.days * 86_400 + value.seconds) * MICROS_PER_SECOND + value.microseconds
    if isinstance(value, (int, float)) and not isinstance(value, bool):
        return int(round(value * MICROS_PER_SECOND))
    return parse_width(value)


def in_range(col: Column, start, end) -> Column:
    """Closed range ``start <= col <= end``; a reversed range matches nothing."""
    return col.between(ts_lit(start), ts_lit(end))


def utc_day(col: Column) -> Column:
    """UTC calendar date of a timestamp, independent of the session zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_micros(col) / F.lit(MICROS_PER_DAY)).cast("int")
    )


def utc_hour_start(col: Column) -> Column:
    """Start of the UTC hour holding a timestamp."""
    u = F.unix_micros(col)
    return F.timestamp_micros(u - F.pmod(u, F.lit(3600 * MICROS_PER_SECOND)))


def bucket_start(col: Column, width_micros: int, origin_micros: int = BUCKET_ORIGIN_MICROS) -> Column:
    """Start of the fixed-width bucket holding ``col``, counted from ``origin``.

    ``pmod`` floors toward minus infinity, so instants before the origin land
    in earlier buckets and ``bucket <= time < bucket + width`` always holds.
    """
    u = F.unix_micros(col)
    return F.timestamp_micros(u - F.pmod(u - F.lit(origin_micros), F.lit(width_micros)))


def seconds_between(later: Column, earlier: Column) -> Column:
    """Seconds from ``earlier`` to ``later`` with a microsecond fraction."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(float(MICROS_PER_SECOND))


# RFC 3339 date-time with a zone: date, upper-case T, time, optional fraction of
# any length, then Z or a +hh:mm / -hh:mm offset.  The whole text must match:
# \z is the end of input, where ``$`` would also accept a final line break.
RFC3339_PATTERN = (
    r"^(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})(\.(\d+))?(Z|([+-])(\d{2}):(\d{2}))\z"
)


def rfc3339_to_utc(text: Column) -> Column:
    """The UTC instant of RFC 3339 text, or null when the text is not valid.

    The calendar date must exist, hours 0-23, minutes and seconds 0-59, the
    offset within 18:00.  Fraction digits past microseconds are truncated.
    """
    # One regular-expression match validates the shape; every part then sits
    # at a known position (date and time are fixed width, the zone is "Z" or
    # "+hh:mm" at the end, the fraction lies between), so the parts are
    # substrings instead of one match per captured group.
    ok = F.coalesce(text.rlike(RFC3339_PATTERN), F.lit(False))
    n = F.length(text)

    def num(pos, length=2) -> Column:
        return F.when(ok, F.substring(text, pos, length)).try_cast("int")

    year, month, day = num(1, 4), num(6), num(9)
    hour, minute, second = num(12), num(15), num(18)
    zulu = F.endswith(text, F.lit("Z"))
    zone_len = F.when(zulu, F.lit(1)).otherwise(F.lit(6))
    # Fraction digits run from position 21 (after the dot) to the zone.
    frac_text = F.when(ok & (n > F.lit(19) + zone_len), F.substring(text, F.lit(21), n - zone_len - F.lit(20)))
    frac = F.coalesce(F.rpad(F.substring(frac_text, 1, 6), 6, "0").try_cast("long"), F.lit(0).cast("long"))
    off_sign = F.when(F.substring(text, n - F.lit(5), F.lit(1)) == "-", F.lit(-1)).otherwise(F.lit(1))
    off_h = F.when(ok & ~zulu, F.substring(text, n - F.lit(4), F.lit(2))).try_cast("int")
    off_m = F.when(ok & ~zulu, F.substring(text, n - F.lit(1), F.lit(2))).try_cast("int")
    off_minutes = F.when(zulu, F.lit(0)).otherwise(off_sign * (off_h * 60 + off_m))
    valid = (
        ok
        & (hour <= 23) & (minute <= 59) & (second <= 59)
        & (zulu | ((off_m <= 59) & (off_h * 60 + off_m <= 18 * 60)))
    )
    base = F.try_make_timestamp(year, month, day, hour, minute, second, F.lit("UTC"))
    micros = F.unix_micros(base) + frac - off_minutes.try_cast("long") * F.lit(60 * MICROS_PER_SECOND)
    return F.when(valid & base.isNotNull(), F.timestamp_micros(micros))
