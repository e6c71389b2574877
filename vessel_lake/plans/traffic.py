"""Traffic summaries over silver: by hour, day, vessel, status, grid cell, destination, category.

Distinct-vessel counts are computed in two aggregation steps (per group and vessel, then
per group), so each step is a map-side combined hash aggregate and the default radio id,
however many rows it carries, collapses to one row per group before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import categorize, destination_key, valid_position
from ..operators import nearest_rank_quantiles, with_scalar
from ..schemas import SOG_UNAVAILABLE
from .layers import SILVER_CTE_SQL
from .quality import CATEGORY_SQL


def _usable_sog():
    sog = F.col("sog")
    return F.when(sog.isNotNull() & (sog != SOG_UNAVAILABLE), sog)


def _category():
    return categorize(F.col("ship_type")).alias("category")


def _reports_and_vessels(df: DataFrame, group_cols: list[str]) -> DataFrame:
    per_vessel = df.groupBy(*group_cols, "mmsi").agg(F.count(F.lit(1)).alias("_n"))
    return per_vessel.groupBy(*group_cols).agg(F.sum("_n").cast("long").alias("reports"), F.count("mmsi").alias("vessels"))


def hourly_traffic(silver: DataFrame) -> DataFrame:
    """Per hour: reports, distinct vessels and vessels seen moving (sog at least 0.5, usable)."""
    moving = F.coalesce(_usable_sog() >= 0.5, F.lit(False))
    per_vessel = silver.groupBy(F.date_trunc("hour", "timestamp").alias("hour"), "mmsi").agg(
        F.count(F.lit(1)).alias("_n"), F.max(moving).alias("_moving")
    )
    return per_vessel.groupBy("hour").agg(
        F.sum("_n").cast("long").alias("reports"),
        F.count("mmsi").alias("vessels"),
        F.count_if("_moving").alias("moving_vessels"),
    )


def vessel_daily_activity(silver: DataFrame) -> DataFrame:
    """Per vessel and UTC date: reports, first and last report, speed summary, bounding box."""
    ok = valid_position(F.col("latitude"), F.col("longitude"))
    lat, lon = F.when(ok, F.col("latitude")), F.when(ok, F.col("longitude"))
    return silver.groupBy("mmsi", F.to_date("timestamp").alias("report_date")).agg(
        F.count(F.lit(1)).alias("reports"),
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
        F.max(_usable_sog()).alias("max_sog"),
        F.avg(_usable_sog()).alias("avg_sog"),
        F.min(lat).alias("min_lat"),
        F.max(lat).alias("max_lat"),
        F.min(lon).alias("min_lon"),
        F.max(lon).alias("max_lon"),
    )


def status_profile_daily(silver: DataFrame) -> DataFrame:
    """Per UTC date and normalized navigational status: reports and distinct vessels."""
    df = silver.select(F.to_date("timestamp").alias("report_date"), "navigational_status", "mmsi")
    return _reports_and_vessels(df, ["report_date", "navigational_status"])


def grid_density_daily(silver: DataFrame, cells_per_degree: int = 10) -> DataFrame:
    """Per UTC date and grid cell (0.1 degree by default): reports and distinct vessels."""
    ok = valid_position(F.col("latitude"), F.col("longitude"))
    df = silver.where(ok).select(
        F.to_date("timestamp").alias("report_date"),
        F.floor(F.col("latitude") * float(cells_per_degree)).cast("int").alias("lat_cell"),
        F.floor(F.col("longitude") * float(cells_per_degree)).cast("int").alias("lon_cell"),
        "mmsi",
    )
    return _reports_and_vessels(df, ["report_date", "lat_cell", "lon_cell"])


def destination_summary_daily(silver: DataFrame) -> DataFrame:
    """Per UTC date and destination (case and spacing ignored): reports and distinct vessels."""
    df = silver.select(
        F.to_date("timestamp").alias("report_date"), destination_key(F.col("destination")).alias("destination_key"), "mmsi"
    ).where(F.col("destination_key").isNotNull())
    return _reports_and_vessels(df, ["report_date", "destination_key"])


def fleet_profile(silver: DataFrame) -> DataFrame:
    """Per kind of station and ship type category: distinct vessels and reports."""
    df = silver.select("type_of_mobile", _category(), "mmsi")
    out = _reports_and_vessels(df, ["type_of_mobile", "category"])
    return out.select("type_of_mobile", "category", "vessels", "reports")


def category_share_trend(silver: DataFrame) -> DataFrame:
    """Daily share of reports per category and its change from the previous calendar date."""
    daily = silver.groupBy(F.to_date("timestamp").alias("report_date"), _category()).agg(
        F.count(F.lit(1)).alias("reports")
    )
    # One row per date and category: at most six rows per date.
    share = daily.withColumn(
        "share", F.col("reports") / F.sum("reports").over(Window.partitionBy("report_date"))
    )
    by_date = Window.partitionBy("category").orderBy("report_date")
    follows = F.lag("report_date").over(by_date) == F.date_sub("report_date", 1)
    change = F.when(follows, F.col("share") - F.lag("share").over(by_date))
    return share.select("report_date", "category", "reports", "share", change.alias("share_change"))


def top_vessels_by_reports(silver: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` radio ids with the most reports, ties to the smaller id, ranked from 1."""
    counts = silver.groupBy("mmsi").agg(F.count(F.lit(1)).alias("reports"))
    top = counts.orderBy(F.col("reports").desc(), F.col("mmsi").asc()).limit(k)
    # At most k rows remain, so a global window over them is cheap.
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(F.col("reports").desc(), F.col("mmsi").asc())))
    return ranked.select("rank", "mmsi", "reports")


def area_time_window_reports(
    silver: DataFrame,
    lat_range: tuple[float, float] = (55.0, 56.0),
    lon_range: tuple[float, float] = (10.0, 12.0),
    start: str = "2026-03-04 00:00:00",
    end: str = "2026-03-04 06:00:00",
) -> DataFrame:
    """Silver rows inside a sea area (bounds inclusive) and a time window [start, end)."""
    return silver.where(
        F.col("latitude").between(*lat_range)
        & F.col("longitude").between(*lon_range)
        & (F.col("timestamp") >= F.to_timestamp(F.lit(start)))
        & (F.col("timestamp") < F.to_timestamp(F.lit(end)))
    )


def latest_position_per_vessel(silver: DataFrame) -> DataFrame:
    """Each vessel's last report: greatest time, then latitude, then longitude, NULL lowest."""
    cols = ["timestamp", "latitude", "longitude", "sog", "cog", "heading", "navigational_status"]
    last = silver.groupBy("mmsi").agg(F.max(F.struct(*cols)).alias("_last"))
    return last.select("mmsi", *[F.col("_last")[c].alias(c) for c in cols])


def _speed_samples(silver: DataFrame) -> DataFrame:
    return silver.where(F.col("sog").isNotNull() & (F.col("sog") != SOG_UNAVAILABLE)).select(_category(), "sog")


def speed_percentiles_by_category(silver: DataFrame) -> DataFrame:
    """Exact nearest-rank median, 90th and 99th percentile of usable sog per category."""
    samples = _speed_samples(silver)
    out = nearest_rank_quantiles(samples, ["category"], "sog", {"p50": 0.5, "p90": 0.9, "p99": 0.99}, count_name="samples")
    return out.select("category", F.col("samples").cast("long"), "p50", "p90", "p99")


def approx_sog_quantiles_by_category(silver: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Estimated median, 90th and 99th percentile of usable sog per category (rank error 1/accuracy)."""
    est = F.percentile_approx("sog", [0.5, 0.9, 0.99], accuracy)
    out = _speed_samples(silver).groupBy("category").agg(F.count(F.lit(1)).alias("samples"), est.alias("_q"))
    return out.select("category", "samples", *[F.col("_q")[i].alias(n) for i, n in enumerate(["p50", "p90", "p99"])])


def approx_daily_distinct_vessels(silver: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct radio ids per UTC date (HyperLogLog++, relative std. error ``rsd``)."""
    return silver.groupBy(F.to_date("timestamp").alias("report_date")).agg(
        F.approx_count_distinct("mmsi", rsd).cast("double").alias("vessels_estimate")
    )


def approx_heavy_hitter_vessels(silver: DataFrame, share: float = 0.01) -> DataFrame:
    """Radio ids carrying at least ``share`` of all reports, with their report counts.

    Counts per id come from one map-side combined aggregate, so they are exact; the
    threshold is applied against the total through a one-row broadcast.
    """
    counts = silver.groupBy("mmsi").agg(F.count(F.lit(1)).alias("_n"))
    total = counts.agg(F.sum("_n").alias("_total"))
    hits = with_scalar(counts, total).where(F.col("_n") >= F.col("_total") * F.lit(share))
    return hits.select("mmsi", F.col("_n").cast("double").alias("estimated_reports"))


# DuckDB reference SQL ------------------------------------------------------------------

_VALID_POS_SQL = "latitude IS NOT NULL AND longitude IS NOT NULL AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180"
_USABLE_SOG_SQL = "CASE WHEN sog IS NOT NULL AND sog <> 102.3 THEN sog END"

HOURLY_TRAFFIC_SQL = f"""
WITH {SILVER_CTE_SQL}
SELECT date_trunc('hour', timestamp) AS hour, count(*) AS reports, count(DISTINCT mmsi) AS vessels,
       count(DISTINCT mmsi) FILTER (WHERE sog >= 0.5 AND sog <> 102.3) AS moving_vessels
FROM silver GROUP BY 1
"""

VESSEL_DAILY_ACTIVITY_SQL = f"""
WITH {SILVER_CTE_SQL}
SELECT mmsi, CAST(timestamp AS DATE) AS report_date, count(*) AS reports, min(timestamp) AS first_seen,
       max(timestamp) AS last_seen, max({_USABLE_SOG_SQL}) AS max_sog, avg({_USABLE_SOG_SQL}) AS avg_sog,
       min(latitude) FILTER (WHERE {_VALID_POS_SQL}) AS min_lat, max(latitude) FILTER (WHERE {_VALID_POS_SQL}) AS max_lat,
       min(longitude) FILTER (WHERE {_VALID_POS_SQL}) AS min_lon, max(longitude) FILTER (WHERE {_VALID_POS_SQL}) AS max_lon
FROM silver GROUP BY 1, 2
"""

STATUS_PROFILE_DAILY_SQL = f"""
WITH {SILVER_CTE_SQL}
SELECT CAST(timestamp AS DATE) AS report_date, navigational_status, count(*) AS reports, count(DISTINCT mmsi) AS vessels
FROM silver GROUP BY 1, 2
"""

GRID_DENSITY_DAILY_SQL = f"""
WITH {SILVER_CTE_SQL}
SELECT CAST(timestamp AS DATE) AS report_date, CAST(floor(latitude * 10.0) AS INT) AS lat_cell,
       CAST(floor(longitude * 10.0) AS INT) AS lon_cell, count(*) AS reports, count(DISTINCT mmsi) AS vessels
FROM silver WHERE {_VALID_POS_SQL} GROUP BY 1, 2, 3
"""

DESTINATION_SUMMARY_DAILY_SQL = f"""
WITH {SILVER_CTE_SQL},
d AS (SELECT timestamp, mmsi,
        upper(regexp_replace(regexp_replace(destination, '^\\s+|\\s+$', '', 'g'), '\\s+', ' ', 'g')) AS destination_key
      FROM silver)
SELECT CAST(timestamp AS DATE) AS report_date, destination_key, count(*) AS reports, count(DISTINCT mmsi) AS vessels
FROM d WHERE destination_key IS NOT NULL AND destination_key <> '' GROUP BY 1, 2
"""

FLEET_PROFILE_SQL = f"""
WITH {SILVER_CTE_SQL}
SELECT type_of_mobile, {CATEGORY_SQL} AS category, count(DISTINCT mmsi) AS vessels, count(*) AS reports
FROM silver GROUP BY 1, 2
"""

CATEGORY_SHARE_TREND_SQL = f"""
WITH {SILVER_CTE_SQL},
d AS (SELECT CAST(timestamp AS DATE) AS report_date, {CATEGORY_SQL} AS category, count(*) AS reports FROM silver GROUP BY 1, 2),
s AS (SELECT *, reports / sum(reports) OVER (PARTITION BY report_date) AS share FROM d)
SELECT s.report_date, s.category, s.reports, s.share, s.share - p.share AS share_change
FROM s LEFT JOIN s AS p ON p.category = s.category AND p.report_date = s.report_date - INTERVAL 1 DAY
"""

TOP_VESSELS_BY_REPORTS_SQL = f"""
WITH {SILVER_CTE_SQL}
SELECT CAST(row_number() OVER (ORDER BY reports DESC, mmsi) AS INT) AS rank, mmsi, reports
FROM (SELECT mmsi, count(*) AS reports FROM silver GROUP BY mmsi)
ORDER BY rank LIMIT 20
"""

AREA_TIME_WINDOW_REPORTS_SQL = f"""
WITH {SILVER_CTE_SQL}
SELECT * FROM silver
WHERE latitude BETWEEN 55.0 AND 56.0 AND longitude BETWEEN 10.0 AND 12.0
  AND timestamp >= TIMESTAMP '2026-03-04 00:00:00' AND timestamp < TIMESTAMP '2026-03-04 06:00:00'
"""

LATEST_POSITION_PER_VESSEL_SQL = f"""
WITH {SILVER_CTE_SQL}
SELECT mmsi, timestamp, latitude, longitude, sog, cog, heading, navigational_status FROM (
  SELECT *, row_number() OVER (PARTITION BY mmsi ORDER BY timestamp DESC NULLS LAST, latitude DESC NULLS LAST,
                                longitude DESC NULLS LAST) AS rn FROM silver) WHERE rn = 1
"""

SPEED_PERCENTILES_BY_CATEGORY_SQL = f"""
WITH {SILVER_CTE_SQL},
v AS (SELECT {CATEGORY_SQL} AS category, sog FROM silver WHERE sog IS NOT NULL AND sog <> 102.3),
r AS (SELECT *, row_number() OVER (PARTITION BY category ORDER BY sog) AS rn, count(*) OVER (PARTITION BY category) AS n FROM v)
SELECT category, count(*) AS samples,
       min(sog) FILTER (WHERE rn >= ceil(0.5 * n)) AS p50, min(sog) FILTER (WHERE rn >= ceil(0.9 * n)) AS p90,
       min(sog) FILTER (WHERE rn >= ceil(0.99 * n)) AS p99
FROM r GROUP BY category
"""

APPROX_HEAVY_HITTER_VESSELS_SQL = f"""
WITH {SILVER_CTE_SQL},
c AS (SELECT mmsi, count(*) AS n FROM silver GROUP BY mmsi)
SELECT mmsi, CAST(n AS DOUBLE) AS estimated_reports FROM c WHERE n >= 0.01 * (SELECT count(*) FROM silver)
"""
