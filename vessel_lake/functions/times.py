"""Strict parsing of the day-first report time and ETA texts, and calendar keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..schemas import ETA_PATTERN, ETA_SHAPE, REPORT_TIME_PATTERN, REPORT_TIME_SHAPE


def parse_strict(text: Column, pattern: str, shape: str) -> Column:
    """Instant named by ``text`` when it has exactly ``shape`` and names a real time, else NULL.

    ``try_to_timestamp`` never raises under ANSI mode; the shape guard rejects texts the
    formatter would still accept, such as other digit counts. Times are read in the
    session zone, which the jobs set to UTC.
    """
    return F.when(text.rlike(shape), F.try_to_timestamp(text, F.lit(pattern)))


def parse_report_time(text: Column) -> Column:
    """Report time text ``dd/MM/yyyy HH:mm:ss`` to a timestamp, NULL when malformed."""
    return parse_strict(text, REPORT_TIME_PATTERN, REPORT_TIME_SHAPE)


def parse_eta(text: Column) -> Column:
    """ETA text ``dd/MM/yyyy HH:mm`` to a timestamp; text with seconds or junk is NULL."""
    return parse_strict(text, ETA_PATTERN, ETA_SHAPE)


def time_key(ts: Column) -> Column:
    """Fourteen-digit key ``yyyyMMddHHmmss``: one key per second."""
    return F.date_format(ts, "yyyyMMddHHmmss")


def calendar_parts(ts: Column) -> dict[str, Column]:
    """Year, month, day of month, hour, minute and second of an instant."""
    return {
        "year": F.year(ts),
        "month": F.month(ts),
        "day": F.dayofmonth(ts),
        "hour": F.hour(ts),
        "minute": F.minute(ts),
        "second": F.second(ts),
    }


def date_time_labels(ts: Column) -> dict[str, Column]:
    """``date`` as ``yyyy-MM-dd`` and ``time`` as ``HH:mm:ss`` text."""
    return {"date": F.date_format(ts, "yyyy-MM-dd"), "time": F.date_format(ts, "HH:mm:ss")}


def hour_of(ts: Column) -> Column:
    """The instant truncated to its hour."""
    return F.date_trunc("hour", ts)


def minute_of(ts: Column) -> Column:
    """The instant truncated to its minute."""
    return F.date_trunc("minute", ts)


def seconds_between(later: Column, earlier: Column) -> Column:
    """Fractional seconds from ``earlier`` to ``later`` (microsecond precision)."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)
