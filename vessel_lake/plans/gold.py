"""The gold snowflake: four dimensions, the movement fact and a report read through them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import calendar_parts, categorize, date_time_labels, hash_key, time_key, vessel_id
from ..operators import with_row_number
from ..schemas import DEFAULT_CATEGORY, FACT_MEASURES, REPORT_KEY
from .layers import SILVER_CTE_SQL
from .quality import CATEGORY_SQL

VESSEL_COLUMNS = ["mmsi", "imo", "callsign", "name", "type_of_mobile", "length", "width"]


def ship_types(silver: DataFrame) -> DataFrame:
    """Distinct silver ship types, NULL included, each with its category."""
    return silver.select("ship_type").distinct().withColumn("ship_type_category", categorize(F.col("ship_type")))


def dim_ship_type_category(silver: DataFrame) -> DataFrame:
    """Categories that occur in silver, keyed by the SHA-256 of the category name."""
    return _categories(ship_types(silver))


def _categories(types: DataFrame) -> DataFrame:
    cats = types.select("ship_type_category").distinct()
    return cats.select(hash_key(F.col("ship_type_category")).alias("ship_type_category_id"), "ship_type_category")


def dim_ship_type(silver: DataFrame) -> DataFrame:
    """One row per distinct ship type, hashed, with the hash of its category.

    A category follows from the type alone, so no lookup is needed. A NULL ship type has no keys.
    """
    code = F.col("ship_type_code")
    return silver.select(F.col("ship_type").alias("ship_type_code")).distinct().select(
        hash_key(code).alias("ship_type_id"),
        code,
        F.when(code.isNotNull(), hash_key(categorize(code))).alias("ship_type_category_id"),
    )


def dim_vessel(silver: DataFrame) -> DataFrame:
    """Distinct vessel descriptions, with ``vessel_id`` hashed from mmsi, imo and name."""
    members = silver.select(*VESSEL_COLUMNS).distinct()
    return members.withColumn("vessel_id", vessel_id(F.col("mmsi"), F.col("imo"), F.col("name")))


def dim_time(silver: DataFrame) -> DataFrame:
    """One row per distinct report instant with a per-second key, calendar parts and labels."""
    ts = F.col("base_date_time")
    instants = silver.select(F.col("timestamp").alias("base_date_time")).distinct()
    parts = {"date_id": time_key(ts), **calendar_parts(ts), **date_time_labels(ts)}
    return instants.select("base_date_time", *[c.alias(n) for n, c in parts.items()])


def _keys(df: DataFrame) -> list:
    return [
        vessel_id(F.col("mmsi"), F.col("imo"), F.col("name")).alias("vessel_id"),
        hash_key(F.col("ship_type")).alias("ship_type_id"),
        time_key(F.col("timestamp")).alias("date_id"),
    ]


def fact_movements(silver: DataFrame, with_keys: bool = False, with_id: bool = True) -> DataFrame:
    """One row per silver report: a stable ``movement_id`` and ten measures.

    ``movement_id`` numbers reports from 0 by report key, so a rerun over the same silver
    gives the same ids. ``with_keys`` appends the vessel, ship type and time keys so every
    dimension is reachable from the fact.
    """
    extra = ["name", "ship_type"] if with_keys else []
    rows = silver.select(*dict.fromkeys([*REPORT_KEY, *FACT_MEASURES, *extra]))
    if with_id:
        rows = with_row_number(rows, REPORT_KEY, "movement_id")
    # Keys are hashed last, so that the numbering moves short columns only.
    return rows.select(*["movement_id"] * with_id, *FACT_MEASURES, *(_keys(rows) if with_keys else []))


def snowflake_daily_report(
    fact_keys: DataFrame,
    vessels: DataFrame,
    types: DataFrame,
    categories: DataFrame,
    times: DataFrame,
) -> DataFrame:
    """Reports, distinct vessels and mean speed per UTC date and ship type category.

    Each report gets its date from the time dimension, and reports are then counted for each date, ship type and vessel,
    so the other dimensions meet a few rows for each vessel and day. A vessel with several descriptions counts once, and
    a NULL ship type counts as the default category.
    """
    reduced = (
        fact_keys.join(times.select("date_id", F.to_date("date").alias("report_date")), "date_id", "left")
        .groupBy("report_date", "ship_type_id", "vessel_id")
        .agg(F.count(F.lit(1)).alias("_reports"), F.sum("sog").alias("_sog_sum"), F.count("sog").alias("_sog_n"))
    )
    one_vessel = vessels.select("vessel_id").distinct()
    # Category rows are bounded by the fixed code list.
    joined = (
        reduced.join(types.select("ship_type_id", "ship_type_category_id"), "ship_type_id", "left")
        .join(F.broadcast(categories), "ship_type_category_id", "left")
        .join(one_vessel.withColumnRenamed("vessel_id", "_dim_vessel_id"), F.col("vessel_id") == F.col("_dim_vessel_id"), "left")
    )
    per_vessel = joined.groupBy(
        "report_date",
        F.coalesce("ship_type_category", F.lit(DEFAULT_CATEGORY)).alias("ship_type_category"),
        F.col("_dim_vessel_id"),
    ).agg(F.sum("_reports").alias("_reports"), F.sum("_sog_sum").alias("_sog_sum"), F.sum("_sog_n").alias("_sog_n"))
    return per_vessel.groupBy("report_date", "ship_type_category").agg(
        F.sum("_reports").cast("long").alias("reports"),
        F.count("_dim_vessel_id").alias("vessels"),
        F.try_divide(F.sum("_sog_sum"), F.sum("_sog_n")).alias("mean_sog"),
    )


# DuckDB reference SQL ------------------------------------------------------------------

_VESSEL_ID_SQL = "sha256(concat_ws('-', CAST(mmsi AS VARCHAR), CAST(imo AS VARCHAR), name))"
_DATE_ID_SQL = "strftime(timestamp, '%Y%m%d%H%M%S')"
_KEY_ORDER_SQL = ", ".join(f"{c} ASC NULLS FIRST" for c in REPORT_KEY)

DIM_SHIP_TYPE_CATEGORY_SQL = f"""
WITH {SILVER_CTE_SQL}
SELECT DISTINCT sha256({CATEGORY_SQL}) AS ship_type_category_id, {CATEGORY_SQL} AS ship_type_category FROM silver
"""

DIM_SHIP_TYPE_SQL = f"""
WITH {SILVER_CTE_SQL}
SELECT DISTINCT sha256(ship_type) AS ship_type_id, ship_type AS ship_type_code,
       CASE WHEN ship_type IS NOT NULL THEN sha256({CATEGORY_SQL}) END AS ship_type_category_id
FROM silver
"""

DIM_VESSEL_SQL = f"""
WITH {SILVER_CTE_SQL}
SELECT *, {_VESSEL_ID_SQL} AS vessel_id
FROM (SELECT DISTINCT mmsi, imo, callsign, name, type_of_mobile, length, width FROM silver)
"""

DIM_TIME_SQL = f"""
WITH {SILVER_CTE_SQL}
SELECT timestamp AS base_date_time, {_DATE_ID_SQL} AS date_id,
  CAST(year(timestamp) AS INT) AS year, CAST(month(timestamp) AS INT) AS month, CAST(day(timestamp) AS INT) AS day,
  CAST(hour(timestamp) AS INT) AS hour, CAST(minute(timestamp) AS INT) AS minute, CAST(second(timestamp) AS INT) AS second,
  strftime(timestamp, '%Y-%m-%d') AS date, strftime(timestamp, '%H:%M:%S') AS time
FROM (SELECT DISTINCT timestamp FROM silver)
"""

FACT_SHIP_MOVEMENTS_SQL = f"""
WITH {SILVER_CTE_SQL}
SELECT row_number() OVER (ORDER BY {_KEY_ORDER_SQL}) - 1 AS movement_id, {', '.join(FACT_MEASURES)} FROM silver
"""

FACT_WITH_DIMENSION_KEYS_SQL = f"""
WITH {SILVER_CTE_SQL}
SELECT row_number() OVER (ORDER BY {_KEY_ORDER_SQL}) - 1 AS movement_id, {', '.join(FACT_MEASURES)},
       {_VESSEL_ID_SQL} AS vessel_id, sha256(ship_type) AS ship_type_id, {_DATE_ID_SQL} AS date_id
FROM silver
"""

SNOWFLAKE_DAILY_REPORT_SQL = f"""
WITH {SILVER_CTE_SQL}
SELECT CAST(timestamp AS DATE) AS report_date, {CATEGORY_SQL} AS ship_type_category, count(*) AS reports,
       count(DISTINCT {_VESSEL_ID_SQL}) AS vessels, avg(sog) AS mean_sog
FROM silver GROUP BY 1, 2
"""

SILVER_TO_GOLD_DIMENSIONS_SQL = f"""
WITH {SILVER_CTE_SQL}
SELECT 'dim_ship_type_category' AS table_name, count(DISTINCT {CATEGORY_SQL}) AS rows FROM silver
UNION ALL SELECT 'dim_ship_type', count(*) FROM (SELECT DISTINCT ship_type FROM silver)
UNION ALL SELECT 'dim_vessel', count(*) FROM (SELECT DISTINCT mmsi, imo, callsign, name, type_of_mobile, length, width FROM silver)
UNION ALL SELECT 'dim_time', count(DISTINCT timestamp) FROM silver
"""

GOLD_PARQUET_EXPORT_SQL = f"""
WITH {SILVER_CTE_SQL}
SELECT 'dim_ship_type_category' AS table_name, count(DISTINCT {CATEGORY_SQL}) AS rows FROM silver
UNION ALL SELECT 'dim_ship_type', count(*) FROM (SELECT DISTINCT ship_type FROM silver)
UNION ALL SELECT 'dim_vessel', count(*) FROM (SELECT DISTINCT mmsi, imo, callsign, name, type_of_mobile, length, width FROM silver)
UNION ALL SELECT 'dim_time', count(DISTINCT timestamp) FROM silver
UNION ALL SELECT 'fact_ship_movements', count(*) FROM silver
"""

DAILY_FULL_REFRESH_SQL = f"""
WITH {SILVER_CTE_SQL}
SELECT 'bronze' AS table_name, count(*) AS rows FROM bronze
UNION ALL SELECT 'silver', count(*) FROM silver
UNION ALL SELECT 'dim_ship_type_category', count(DISTINCT {CATEGORY_SQL}) FROM silver
UNION ALL SELECT 'dim_ship_type', count(*) FROM (SELECT DISTINCT ship_type FROM silver)
UNION ALL SELECT 'dim_vessel', count(*) FROM (SELECT DISTINCT mmsi, imo, callsign, name, type_of_mobile, length, width FROM silver)
UNION ALL SELECT 'dim_time', count(DISTINCT timestamp) FROM silver
UNION ALL SELECT 'fact_ship_movements', count(*) FROM silver
"""

REFRESH_IN_TABLE_FORMAT_SQL = f"""
SELECT table_format, r.* FROM (VALUES ('parquet'), ('orc')) f(table_format), ({DAILY_FULL_REFRESH_SQL}) r
"""
