"""Small made-up report rows for tests, in the delivered position_reports layout."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from vessel_lake.schemas import RAW_SCHEMA

FEED_SCHEMA = T.StructType(list(RAW_SCHEMA.fields) + [T.StructField("received_at", T.TimestampType(), True)])

BASE = {
    "timestamp": "05/03/2026 07:08:09",
    "type_of_mobile": "Class A",
    "mmsi": 219000001,
    "latitude": 55.5,
    "longitude": 11.0,
    "navigational_status": "Under way using engine",
    "rot": 0.0,
    "sog": 5.0,
    "cog": 90.0,
    "heading": 90.0,
    "imo": 9074729,
    "callsign": "OXAB1",
    "name": "MADE UP VESSEL",
    "ship_type": "70",
    "cargo_type": None,
    "width": 20.0,
    "length": 100.0,
    "position_fixing_device_type": "GPS",
    "draught": 6.0,
    "destination": "KIEL, DE",
    "eta": "06/03/2026 10:00",
    "data_source_type": "AIS",
    "size_a": 80.0,
    "size_b": 20.0,
    "size_c": 10.0,
    "size_d": 10.0,
    "received_at": dt.datetime(2026, 3, 5, 7, 8, 12),
}


def report(**changes) -> dict:
    row = dict(BASE)
    row.update(changes)
    return row


def reports(spark: SparkSession, rows: list[dict], partitions: int | None = None) -> DataFrame:
    """A made-up feed: each dict overrides the base report."""
    data = [tuple(r[f.name] for f in FEED_SCHEMA.fields) for r in rows]
    df = spark.createDataFrame(data, FEED_SCHEMA)
    return df.repartition(partitions) if partitions else df
