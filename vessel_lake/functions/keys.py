"""Surrogate keys for the gold model."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def hash_key(value: Column) -> Column:
    """SHA-256 of the value's text as 64 lower-case hex digits; NULL gives NULL."""
    return F.sha2(value.cast("string"), 256)


def composite_key(*parts: Column, sep: str = "-") -> Column:
    """SHA-256 of the parts' text joined by ``sep``; NULL parts are skipped, never NULL."""
    return F.sha2(F.concat_ws(sep, *[p.cast("string") for p in parts]), 256)


def vessel_id(mmsi: Column, imo: Column, name: Column) -> Column:
    """The vessel key: a hash of mmsi, imo and name joined by '-'."""
    return composite_key(mmsi, imo, name)
