"""Delivery files and raw lines, against a direct reading of the same text."""

from __future__ import annotations

import csv
import datetime as dt
import io
import os
import re

import duckdb
from pyspark.sql import types as T

from vessel_lake.plans import lines
from vessel_lake.schemas import REPORT_FIELDS, REPORT_COLUMNS
from vessel_lake.sources import feed_lines

HEADER = ",".join(REPORT_COLUMNS)
GOOD = "05/03/2026 07:08:09,Class A,219000001,55.5,11.0,Moored,,0.0,90.0,511,9074729,OXAB1,MADE UP,70,,20,100,GPS,6.0,\"KIEL, DE\",06/03/2026 10:00,AIS,80,20,10,10"


def _expected(text_lines: list[str]) -> list[tuple]:
    """Rows of one delivery file read directly by the documented rules."""
    out = []
    for line in text_lines[1:]:
        text = line[:-1] if line.endswith("\r") else line
        if text == "":
            continue
        fields = (next(csv.reader(io.StringIO(text))) + [None] * 26)[:26]
        row = []
        for (_, dtype), v in zip(REPORT_FIELDS, fields):
            v = None if v == "" else v
            if v is not None and isinstance(dtype, T.LongType):
                v = int(v) if re.fullmatch(r"[+-]?[0-9]+", v) else None
            elif v is not None and isinstance(dtype, T.DoubleType):
                v = float(v) if re.fullmatch(r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+) *", v) else None
            row.append(v)
        ts = row[0]
        row[0] = None
        if ts and re.fullmatch(r"[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}", ts):
            try:
                row[0] = dt.datetime.strptime(ts, "%d/%m/%Y %H:%M:%S")
            except ValueError:
                row[0] = None
        out.append(tuple(row))
    return out


def _quarantine_expected(rows) -> set:
    kinds = []
    for name, dtype in REPORT_FIELDS:
        kinds.append("imo" if name == "imo" else "long" if isinstance(dtype, T.LongType) else "double" if isinstance(dtype, T.DoubleType) else "text")
    out = set()
    for f, n, line in rows:
        if n == 1:
            continue
        text = line[:-1] if line.endswith("\r") else line
        if text == "":
            out.add((f, n, "blank"))
            continue
        fields = next(csv.reader(io.StringIO(text)))
        if len(fields) < 26:
            out.add((f, n, "short"))
        elif len(fields) > 26:
            out.add((f, n, "long"))
        else:
            for k, v in zip(kinds, fields):
                if v == "" or (k == "imo" and v == "Unknown"):
                    continue
                if k in ("long", "imo") and not re.fullmatch(r"[+-]?[0-9]+", v):
                    out.add((f, n, "bad_number"))
                    break
                if k == "double" and not re.fullmatch(r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+) *", v):
                    out.add((f, n, "bad_number"))
                    break
    return out


def test_line_quarantine_matches_direct_reading(spark, sf_mid, sf_odd):
    for folder in (sf_mid, sf_odd):
        rows = duckdb.connect().execute(f"SELECT file_name, line_no, line FROM '{folder}/feed_lines.parquet'").fetchall()
        got = {tuple(r) for r in lines.feed_line_quarantine(feed_lines(spark, folder)).collect()}
        assert got == _quarantine_expected(rows)
