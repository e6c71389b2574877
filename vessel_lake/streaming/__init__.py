"""Streaming ingest and continuously maintained tables."""

from .ingest import (
    FEED_SCHEMA,
    feed_file_stream,
    read_ended_trips,
    read_hourly_category_counts,
    read_latest_positions,
    read_quarantine,
    report_stream,
    start_bronze_ingest,
    start_hourly_category_counts,
    start_latest_position,
    start_silver_with_late_cutoff,
    start_trip_sessions,
)

__all__ = [
    "FEED_SCHEMA",
    "feed_file_stream",
    "read_ended_trips",
    "read_hourly_category_counts",
    "read_latest_positions",
    "read_quarantine",
    "report_stream",
    "start_bronze_ingest",
    "start_hourly_category_counts",
    "start_latest_position",
    "start_silver_with_late_cutoff",
    "start_trip_sessions",
]
