"""Column-level building blocks: built-in Spark expressions only, so they stay in codegen."""

from .categories import categorize
from .keys import composite_key, hash_key, vessel_id
from .labels import destination_key, normalize_label
from .times import (
    calendar_parts,
    date_time_labels,
    hour_of,
    minute_of,
    parse_eta,
    parse_report_time,
    parse_strict,
    seconds_between,
    time_key,
)

__all__ = [
    "calendar_parts",
    "categorize",
    "composite_key",
    "date_time_labels",
    "destination_key",
    "hash_key",
    "hour_of",
    "minute_of",
    "normalize_label",
    "parse_eta",
    "parse_report_time",
    "parse_strict",
    "seconds_between",
    "time_key",
    "vessel_id",
]
