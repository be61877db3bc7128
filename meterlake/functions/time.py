"""Time expressions: second truncation, local days and packed device times.

All times are zone-free (TIMESTAMP_NTZ).  UTC columns are converted to local
wall-clock time only with explicit zone names, so results never depend on the
session time zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from meterlake.schemas import FIXED_OFFSET_HOURS, LOCAL_ZONE

DAY_MODES = ("fixed", "zone")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ntz_lit(t: dt.datetime) -> Column:
    """A zone-free timestamp literal, independent of session and process time zones."""
    return F.lit(t.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def truncate_to_second(ts: Column | str) -> Column:
    """Drop the fraction of a second from a zone-free timestamp."""
    ts = _col(ts)
    return F.make_timestamp_ntz(
        F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.minute(ts), F.second(ts)
    )


def to_local_time(ts_utc: Column | str, zone: str = LOCAL_ZONE) -> Column:
    """Wall-clock time in ``zone`` of a UTC timestamp, with daylight saving."""
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), _col(ts_utc))


def local_date(ts_utc: Column | str, day_mode: str = "fixed", zone: str = LOCAL_ZONE) -> Column:
    """The local day a UTC timestamp belongs to.

    ``fixed``: day D runs from D-1 23:00:00 to D 22:59:59 UTC (a constant
    +01:00 offset, so in summer it runs 01:00 to 00:59:59 on the local clock).
    ``zone``: the calendar date on the zone's clock, midnight to midnight.
    """
    ts_utc = _col(ts_utc)
    if day_mode == "fixed":
        return F.to_date(ts_utc + F.make_dt_interval(F.lit(0), F.lit(FIXED_OFFSET_HOURS)))
    if day_mode == "zone":
        return F.to_date(to_local_time(ts_utc, zone))
    raise ValueError(f"day_mode must be one of {DAY_MODES}, got {day_mode!r}")


def day_bounds(day: dt.date, day_mode: str = "fixed", zone: str = LOCAL_ZONE) -> tuple[Column, Column]:
    """Inclusive lower and exclusive upper UTC bounds of local day ``day``.

    Fixed days end at D 22:59:59 inclusive, which for whole-second timestamps is
    the same as D 23:00:00 exclusive.
    """
    start = dt.datetime.combine(day, dt.time())
    end = start + dt.timedelta(days=1)
    if day_mode == "fixed":
        off = dt.timedelta(hours=FIXED_OFFSET_HOURS)
        return ntz_lit(start - off), ntz_lit(end - off)
    if day_mode == "zone":
        def to_utc(t: dt.datetime) -> Column:
            return F.convert_timezone(F.lit(zone), F.lit("UTC"), ntz_lit(t))

        return to_utc(start), to_utc(end)
    raise ValueError(f"day_mode must be one of {DAY_MODES}, got {day_mode!r}")


def utc_date_span(day: dt.date, day_mode: str = "fixed") -> tuple[dt.date, dt.date]:
    """UTC dates a local day can touch, for pruning ``reading_date`` partitions."""
    return day - dt.timedelta(days=1), day + dt.timedelta(days=1 if day_mode == "zone" else 0)


def decode_packed_time(packed: Column | str) -> Column:
    """Decode a packed ``YYMMDDHHmmss`` device time to a wall-clock timestamp.

    Digit pairs give year 2000+YY, month, day, hour, minute and second.  The
    value stays on the meter's own clock (no zone shift).  Anything that is not
    a real date and time (0, month 13, day 32, a negative or over-long number)
    gives NULL.
    """
    p = _col(packed).cast("long")

    def pair(div: int) -> Column:
        return F.floor(p / F.lit(div)) % 100

    # make_timestamp would roll second 60 over into the next minute.
    ok = (p >= 0) & (p <= 991231235959) & (p % 100 < 60)
    return F.when(
        ok,
        F.try_make_timestamp_ntz(
            (F.lit(2000) + pair(10**10)).cast("int"),
            pair(10**8).cast("int"),
            pair(10**6).cast("int"),
            pair(10**4).cast("int"),
            pair(10**2).cast("int"),
            (p % 100).cast("int"),
        ),
    )
