"""Tumbling windows aligned to the local hour of a time zone.

A window of N minutes starts at the local hour plus ``floor(minute / N) * N``.
For an instant ``t`` with zone offset ``o(t)`` that start is the instant

    t - pmod(t + o(t), N minutes)

computed here in microseconds with built-in expressions.  The offset is looked
up per record, so instants on both sides of a daylight-saving change get their
own offset, and two windows that share a repeated local label stay apart
because grouping is always on instants.

Spark's ``window()`` aligns to the UTC epoch and would need a per-zone
``startTime``; plain arithmetic gives the same windows, keeps the key a
``long`` for hash aggregation, and lets several widths share one scan.
"""

from __future__ import annotations

import datetime as _dt
from functools import lru_cache
from zoneinfo import ZoneInfo

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

MICROS_PER_MINUTE = 60_000_000
LOCAL_FORMAT = "yyyy-MM-dd HH:mm:ss"

# Span over which a zone's offsets must agree modulo the width.
CHECK_FROM = _dt.datetime(2000, 1, 1, tzinfo=_dt.timezone.utc)
CHECK_UNTIL = _dt.datetime(2100, 1, 1, tzinfo=_dt.timezone.utc)


class WidthError(ValueError):
    """A window width that cannot be aligned to the local hour of a zone."""


@lru_cache(maxsize=256)
def _zone_offsets_minutes(zone: str) -> tuple[int, ...]:
    tz = ZoneInfo(zone)
    seen: set[int] = set()
    t = CHECK_FROM
    step = _dt.timedelta(hours=12)
    while t < CHECK_UNTIL:
        off = t.astimezone(tz).utcoffset()
        seen.add(int(off.total_seconds() // 60) if off is not None else 0)
        t += step
    return tuple(sorted(seen))


def validate_width(minutes: int, zone: str) -> None:
    """Refuse a width that does not divide an hour, or whose windows would not
    stay on the local hour of ``zone`` (its offsets differ modulo the width,
    as Lord Howe's half-hour daylight saving does at 60 minutes)."""
    if not isinstance(minutes, int) or isinstance(minutes, bool) or minutes <= 0 or 60 % minutes != 0:
        raise WidthError(f"window width {minutes!r} minutes does not divide an hour")
    try:
        offsets = _zone_offsets_minutes(zone)
    except Exception as exc:
        raise WidthError(f"unknown time zone {zone!r}") from exc
    if len({o % minutes for o in offsets}) > 1:
        raise WidthError(
            f"{minutes}-minute windows cannot follow the local hour of {zone}: offsets {offsets} minutes"
        )


def validate_widths(widths, zone: str) -> tuple[int, ...]:
    ws = tuple(widths)
    if not ws:
        raise WidthError("no window widths given")
    for w in ws:
        validate_width(w, zone)
    return ws


def zone_offset_micros(ts: Column, zone: str) -> Column:
    """Offset of ``zone`` from UTC at instant ``ts``, in microseconds."""
    return F.unix_micros(F.from_utc_timestamp(ts, zone)) - F.unix_micros(ts)


def window_start_micros(ts: Column, minutes: int, zone: str) -> Column:
    """Start (epoch microseconds) of the ``minutes`` window holding ``ts``."""
    us = F.unix_micros(ts)
    return us - F.pmod(us + zone_offset_micros(ts, zone), F.lit(minutes * MICROS_PER_MINUTE))


def micros_to_ts(us: Column) -> Column:
    return F.timestamp_micros(us)


def local_text(ts: Column, zone: str, spark: SparkSession | None = None) -> Column:
    """Wall-clock text 'yyyy-MM-dd HH:mm:ss' of instant ``ts`` in ``zone``.

    ``date_format`` renders in the session time zone, so the instant is first
    moved to the one whose session-zone wall clock equals the zone's."""
    spark = spark or SparkSession.getActiveSession()
    session_zone = spark.conf.get("spark.sql.session.timeZone") if spark is not None else "UTC"
    shifted = F.from_utc_timestamp(ts, zone)
    if session_zone not in ("UTC", "Etc/UTC", "GMT", "Z", "+00:00"):
        shifted = F.to_utc_timestamp(shifted, session_zone)
    return F.date_format(shifted, LOCAL_FORMAT)


def local_date_text(ts: Column, zone: str, spark: SparkSession | None = None) -> Column:
    """Local calendar date 'yyyy-MM-dd' of ``ts`` in ``zone``."""
    return F.substring(local_text(ts, zone, spark), 1, 10)
