"""Column functions on hand-written edge cases."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from vessel_lake.functions import (
    categorize,
    composite_key,
    destination_key,
    hash_key,
    normalize_label,
    parse_eta,
    parse_report_time,
    time_key,
)


def one(spark, expr, value, dtype="string"):
    return spark.createDataFrame([(value,)], f"v {dtype}").select(expr(F.col("v")).alias("r")).first()["r"]


@pytest.mark.parametrize(
    "text, expected",
    [
        ("05/03/2024 07:08:09", dt.datetime(2024, 3, 5, 7, 8, 9)),
        ("31/12/2026 23:59:59", dt.datetime(2026, 12, 31, 23, 59, 59)),
        ("31/02/2024 00:00:00", None),
        ("5/3/2024 7:08:09", None),
        ("05/03/2024 7:08:09", None),
        (" 05/03/2024 07:08:09", None),
        ("05/03/2024 07:08:09 ", None),
        ("00/00/0000 00:00:00", None),
        ("2026-03-04T10:11:12Z", None),
        ("not available", None),
        ("", None),
        (" ", None),
        ("05/03/2024 24:00:00", None),
        (None, None),
    ],
)
def test_report_time(spark, text, expected):
    assert one(spark, parse_report_time, text) == expected


@pytest.mark.parametrize(
    "text, expected",
    [
        ("05/03/2024 07:08", dt.datetime(2024, 3, 5, 7, 8)),
        ("05/03/2024 07:08:00", None),
        ("00/00/0000 24:60", None),
        ("unknown", None),
        (None, None),
    ],
)
def test_eta(spark, text, expected):
    assert one(spark, parse_eta, text) == expected


@pytest.mark.parametrize(
    "raw, expected",
    [(" Under Way ", "under way"), ("\tMoored", "\tmoored"), ("MOORED  ", "moored"), (None, None), ("Ärø", "ärø")],
)
def test_normalize_label(spark, raw, expected):
    got = one(spark, normalize_label, raw)
    assert got == expected
    if got is not None:
        assert one(spark, normalize_label, got) == got


@pytest.mark.parametrize(
    "code, expected",
    [
        ("60", "Passenger"), ("69", "Passenger"), ("70", "Cargo"), ("79", "Cargo"), ("80", "Tanker"),
        ("89", "Tanker"), ("52", "Tug"), ("30", "Fishing"), ("31", "Other"), ("59", "Other"), ("90", "Other"),
        ("70.5", "Other"), ("070", "Other"), ("cargo", "Other"), (None, "Other"),
    ],
)
def test_categories(spark, code, expected):
    assert one(spark, categorize, code) == expected


def test_hash_keys(spark):
    other = "f97e9da0e3b879f0a9df979ae260a5f7e1371edb127c1862d4f861981166cdc1"
    assert one(spark, hash_key, "Other") == other
    assert one(spark, hash_key, None) is None
    rows = spark.createDataFrame([(1, None, "7"), (1, 7, None), (None, None, None)], "m bigint, i bigint, n string")
    keys = [r[0] for r in rows.select(composite_key(F.col("m"), F.col("i"), F.col("n"))).collect()]
    assert keys[0] == keys[1]
    assert keys[2] is not None and len(keys[2]) == 64


def test_time_key(spark):
    assert one(spark, time_key, dt.datetime(2024, 3, 5, 7, 8, 9), "timestamp") == "20240305070809"


@pytest.mark.parametrize(
    "raw, key",
    [("  korvik ,  de ", "KORVIK , DE"), ("Korvik\tDE", "KORVIK DE"), ("   ", None), (None, None), ("kiel, de", "KIEL, DE")],
)
def test_destination_key(spark, raw, key):
    assert one(spark, destination_key, raw) == key
