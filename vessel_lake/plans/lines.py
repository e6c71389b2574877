"""Checks on raw delivery lines: lines that cannot be one clean report, and per-file summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import is_decimal_text, is_integer_text, parse_report_time
from ..schemas import REPORT_FIELDS
from ..sources import line_text, split_fields, unquote

FIELD_COUNT = len(REPORT_FIELDS)
_MISSING_IMO = "Unknown"


def _field_kinds() -> F.Column:
    kinds = []
    for name, dtype in REPORT_FIELDS:
        if isinstance(dtype, T.LongType):
            kinds.append("imo" if name == "imo" else "long")
        elif isinstance(dtype, T.DoubleType):
            kinds.append("double")
        else:
            kinds.append("text")
    return F.array(*[F.lit(k) for k in kinds])


def _bad_number(fields: F.Column) -> F.Column:
    """True when a non-empty numeric field is not a number of its declared kind."""

    def bad(raw: F.Column, kind: F.Column) -> F.Column:
        value = unquote(raw)
        long_bad = ((kind == "long") | ((kind == "imo") & (value != _MISSING_IMO))) & ~is_integer_text(value)
        double_bad = (kind == "double") & ~is_decimal_text(value)
        return (value != "") & (long_bad | double_bad)

    return F.exists(F.zip_with(fields, _field_kinds(), bad), lambda x: x)


def feed_line_quarantine(lines: DataFrame) -> DataFrame:
    """Data lines that are blank, short, long or carry a malformed number, with the first reason."""
    text = line_text(F.col("line"))
    data = lines.where(F.col("line_no") != 1).select("file_name", "line_no", text.alias("_text"))
    fields = split_fields(F.col("_text"))
    n = F.size(fields)
    reason = (
        F.when(F.col("_text") == "", F.lit("blank"))
        .when(n < FIELD_COUNT, F.lit("short"))
        .when(n > FIELD_COUNT, F.lit("long"))
        .when(_bad_number(fields), F.lit("bad_number"))
    )
    return data.select("file_name", "line_no", reason.alias("reason")).where(F.col("reason").isNotNull())


def feed_file_summary(lines: DataFrame) -> DataFrame:
    """Per delivery file: lines, data lines, CRLF and byte-order-mark flags, report time span."""
    text = line_text(F.col("line"))
    is_data = (F.col("line_no") != 1) & (text != "")
    first_time = F.when(is_data, parse_report_time(F.substring_index(text, ",", 1)))
    return lines.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(is_data).alias("data_lines"),
        F.bool_and(F.col("line").endswith("\r")).alias("crlf"),
        F.bool_or((F.col("line_no") == 1) & F.col("line").startswith("﻿")).alias("bom"),
        F.min(first_time).alias("first_report"),
        F.max(first_time).alias("last_report"),
    )


# DuckDB reference SQL ------------------------------------------------------------------

_TEXT_SQL = "regexp_replace(line, '\\r$', '')"

FEED_FILE_SUMMARY_SQL = f"""
WITH l AS (
  SELECT file_name, line_no, line, {_TEXT_SQL} AS t,
         line_no <> 1 AND {_TEXT_SQL} <> '' AS is_data
  FROM feed_lines
), p AS (
  SELECT *, CASE WHEN is_data AND regexp_full_match(split_part(t, ',', 1), '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
                 THEN try_strptime(split_part(t, ',', 1), '%d/%m/%Y %H:%M:%S') END AS ts
  FROM l
)
SELECT file_name, count(*) AS lines, count(*) FILTER (WHERE is_data) AS data_lines,
       bool_and(ends_with(line, chr(13))) AS crlf, bool_or(line_no = 1 AND starts_with(line, chr(65279))) AS bom,
       min(ts) AS first_report, max(ts) AS last_report
FROM p GROUP BY file_name
"""
