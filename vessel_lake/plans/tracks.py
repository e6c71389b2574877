"""Per-vessel sequences: distances, impossible jumps, silences, trips, draught changes, history.

Steps over consecutive reports use the bucketed sequence operators, so the default radio
id, which mixes many devices and carries about a tenth of all rows, is split by minute
rather than sent to one task; each vessel's summary of buckets has at most one row per
minute of the week. Queries that exclude that id use plain per-vessel windows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import haversine_nm, valid_position
from ..operators import running_count, with_previous
from ..schemas import DEFAULT_MMSI, SOG_UNAVAILABLE
from .layers import SILVER_CTE_SQL

def _bucket() -> F.Column:
    return F.date_trunc("minute", F.col("timestamp"))


def _positions(silver: DataFrame) -> DataFrame:
    return silver.where(valid_position(F.col("latitude"), F.col("longitude"))).select(
        "mmsi", "timestamp", "latitude", "longitude"
    )


def _with_previous_position(silver: DataFrame) -> DataFrame:
    steps = with_previous(_positions(silver), ["mmsi"], ["timestamp", "latitude", "longitude"], [], _bucket())
    return steps.withColumn(
        "_dist", haversine_nm(F.col("prev_latitude"), F.col("prev_longitude"), F.col("latitude"), F.col("longitude"))
    )


def vessel_daily_distance(silver: DataFrame) -> DataFrame:
    """Per vessel and UTC date: valid positions and the distance between consecutive ones that date."""
    steps = _with_previous_position(silver)
    same_day = F.to_date("prev_timestamp") == F.to_date("timestamp")
    return steps.groupBy("mmsi", F.to_date("timestamp").alias("report_date")).agg(
        F.count(F.lit(1)).alias("positions"),
        F.coalesce(F.sum(F.when(same_day, F.col("_dist"))), F.lit(0.0)).alias("distance_nm"),
    )


def implied_speed_outliers(silver: DataFrame, max_knots: float = 60.0) -> DataFrame:
    """Consecutive valid positions of one vessel implying more than ``max_knots``."""
    steps = _with_previous_position(silver).where(F.col("prev_timestamp") != F.col("timestamp"))
    hours = (F.unix_micros("timestamp") - F.unix_micros("prev_timestamp")) / F.lit(3_600_000_000.0)
    out = steps.select(
        "mmsi",
        F.col("prev_timestamp").alias("prev_time"),
        F.col("timestamp").alias("time"),
        F.col("_dist").alias("distance_nm"),
        (F.col("_dist") / hours).alias("implied_knots"),
    )
    return out.where(F.col("implied_knots") > max_knots)


def speed_report_consistency(silver: DataFrame, max_gap_knots: float = 10.0) -> DataFrame:
    """Reports whose stated speed over ground disagrees with the speed implied by the previous position.

    Consecutive valid positions of one vessel are taken as in the implied-speed check
    (pairs with equal timestamps skipped); a report is listed when its usable sog differs
    from the implied speed by more than ``max_gap_knots`` - a sign of a faulty sensor, a
    shared radio id or a spoofed position.
    """
    rows = silver.where(valid_position(F.col("latitude"), F.col("longitude"))).select(
        "mmsi", "timestamp", "latitude", "longitude", "sog"
    )
    steps = with_previous(rows, ["mmsi"], ["timestamp", "latitude", "longitude"], [], _bucket())
    steps = steps.where(
        (F.col("prev_timestamp") != F.col("timestamp")) & F.col("sog").isNotNull() & (F.col("sog") != SOG_UNAVAILABLE)
    )
    dist = haversine_nm(F.col("prev_latitude"), F.col("prev_longitude"), F.col("latitude"), F.col("longitude"))
    hours = (F.unix_micros("timestamp") - F.unix_micros("prev_timestamp")) / F.lit(3_600_000_000.0)
    out = steps.select(
        "mmsi",
        F.col("prev_timestamp").alias("prev_time"),
        F.col("timestamp").alias("time"),
        F.col("sog").alias("reported_sog"),
        (dist / hours).alias("implied_knots"),
    ).withColumn("gap_knots", F.abs(F.col("reported_sog") - F.col("implied_knots")))
    return out.where(F.col("gap_knots") > max_gap_knots)


def track_resampling(silver: DataFrame, minutes: int = 10, max_silence_minutes: int = 60) -> DataFrame:
    """Every vessel's position at each whole ``minutes`` of the clock, interpolated between reports.

    Silences longer than ``max_silence_minutes`` are not filled. Of several positions at one time the one with
    the greatest latitude, then longitude, counts. Longitude goes the shorter way round.
    """
    place = F.max(F.struct("latitude", "longitude"))
    rows = _positions(silver).groupBy("mmsi", "timestamp").agg(place["latitude"].alias("latitude"), place["longitude"].alias("longitude"))
    steps = with_previous(rows, ["mmsi"], ["timestamp"], ["latitude", "longitude"], _bucket())
    step, end, begin = minutes * 60_000_000, F.unix_micros("timestamp"), F.unix_micros("prev_timestamp")
    # The first tick after the previous report, or after a long silence the report's own time at the earliest.
    after = F.when(end - begin <= max_silence_minutes * 60_000_000, begin + 1).otherwise(end)
    first = F.ceil(after / F.lit(step)).cast("long") * step
    last = F.floor(end / F.lit(step)).cast("long") * step
    ticks = steps.withColumn("_tick", F.explode(F.when(first <= last, F.sequence(first, last, F.lit(step).cast("long")))))
    part = F.when(F.col("_tick") < end, (F.col("_tick") - begin) / (end - begin))
    turn = F.col("longitude") - F.col("prev_longitude")
    turn = F.when(turn > 180, turn - 360).when(turn < -180, turn + 360).otherwise(turn)
    east = F.col("prev_longitude") + turn * part
    east = F.when(east > 180, east - 360).when(east < -180, east + 360).otherwise(east)
    north = F.col("prev_latitude") + (F.col("latitude") - F.col("prev_latitude")) * part
    return ticks.select(
        "mmsi",
        F.timestamp_micros("_tick").alias("instant"),
        F.when(part.isNull(), F.col("latitude")).otherwise(north).alias("latitude"),
        F.when(part.isNull(), F.col("longitude")).otherwise(east).alias("longitude"),
    )


def _distinct_times(silver: DataFrame) -> DataFrame:
    return silver.groupBy("mmsi", "timestamp").agg(F.count(F.lit(1)).alias("_rows"))


def track_gaps(silver: DataFrame, min_minutes: float = 30.0) -> DataFrame:
    """Silences longer than ``min_minutes`` between consecutive distinct report times of a vessel."""
    steps = with_previous(_distinct_times(silver), ["mmsi"], ["timestamp"], [], _bucket())
    minutes = (F.unix_micros("timestamp") - F.unix_micros("prev_timestamp")) / F.lit(60_000_000.0)
    out = steps.select(
        "mmsi", F.col("prev_timestamp").alias("gap_start"), F.col("timestamp").alias("gap_end"), minutes.alias("gap_minutes")
    )
    return out.where(F.col("gap_minutes") > min_minutes)


def trip_segmentation(silver: DataFrame, max_silence_minutes: float = 60.0) -> DataFrame:
    """Trips per vessel, split where reports fall silent for more than ``max_silence_minutes``."""
    steps = with_previous(_distinct_times(silver), ["mmsi"], ["timestamp"], [], _bucket())
    gap = F.unix_micros("timestamp") - F.unix_micros("prev_timestamp")
    starts = steps.withColumn(
        "_start", F.col("prev_timestamp").isNull() | (gap > F.lit(int(max_silence_minutes * 60_000_000)))
    )
    numbered = running_count(starts, ["mmsi"], "timestamp", "_start", _bucket(), "trip_no")
    return numbered.groupBy("mmsi", F.col("trip_no").cast("int").alias("trip_no")).agg(
        F.min("timestamp").alias("start_time"),
        F.max("timestamp").alias("end_time"),
        F.sum("_rows").cast("long").alias("reports"),
    )


def draught_change_events(silver: DataFrame) -> DataFrame:
    """Each change of a vessel's reported draught between consecutive reports that carry one."""
    rows = silver.where(F.col("draught").isNotNull()).select("mmsi", "timestamp", "draught")
    steps = with_previous(rows, ["mmsi"], ["timestamp", "draught"], [], _bucket())
    changed = steps.where(F.col("prev_draught").isNotNull() & (F.col("prev_draught") != F.col("draught")))
    return changed.select(
        "mmsi", F.col("timestamp").alias("changed_at"), F.col("prev_draught").alias("old_draught"),
        F.col("draught").alias("new_draught"),
    )


def destination_change_events(silver: DataFrame) -> DataFrame:
    """Each change of a vessel's stated destination or ETA text between consecutive reports stating a destination.

    Rows of one vessel are ordered by time, then destination, then ETA text (NULLs
    first); every consecutive pair whose destination or ETA differs gives one event, so a
    voyage's revisions can be followed over the week.
    """
    rows = silver.where(F.col("destination").isNotNull()).select("mmsi", "timestamp", "destination", "eta")
    steps = with_previous(rows, ["mmsi"], ["timestamp", "destination", "eta"], [], _bucket())
    changed = steps.where(
        F.col("prev_timestamp").isNotNull()
        & ~(F.col("prev_destination").eqNullSafe(F.col("destination")) & F.col("prev_eta").eqNullSafe(F.col("eta")))
    )
    return changed.select(
        "mmsi",
        F.col("timestamp").alias("changed_at"),
        F.col("prev_destination").alias("old_destination"),
        F.col("destination").alias("new_destination"),
        F.col("prev_eta").alias("old_eta"),
        F.col("eta").alias("new_eta"),
    )


def reporting_interval_stats(silver: DataFrame) -> DataFrame:
    """Per vessel (default id excluded): interval count, nearest-rank median and longest interval."""
    times = silver.where(F.col("mmsi") != DEFAULT_MMSI).select("mmsi", "timestamp").distinct()
    by_time = Window.partitionBy("mmsi").orderBy("timestamp")
    steps = times.withColumn(
        "interval", F.unix_seconds("timestamp") - F.unix_seconds(F.lag("timestamp").over(by_time))
    ).where(F.col("interval").isNotNull())
    by_len = Window.partitionBy("mmsi").orderBy("interval")
    ranked = steps.withColumn("_rn", F.row_number().over(by_len)).withColumn(
        "_n", F.count(F.lit(1)).over(Window.partitionBy("mmsi"))
    )
    return ranked.groupBy("mmsi").agg(
        F.count(F.lit(1)).alias("intervals"),
        F.min(F.when(F.col("_rn") == F.ceil(F.col("_n") / 2), F.col("interval"))).alias("median_interval"),
        F.max("interval").alias("max_interval"),
    )


STATE_COLUMNS = ["imo", "callsign", "name", "ship_type", "length", "width"]


def vessel_static_history(silver: DataFrame) -> DataFrame:
    """Validity periods of each vessel's static data (default id excluded), one row per unchanged run."""
    rows = silver.where(F.col("mmsi") != DEFAULT_MMSI).select("mmsi", "timestamp", *STATE_COLUMNS)
    w = Window.partitionBy("mmsi").orderBy("timestamp", *[F.col(c).asc_nulls_first() for c in STATE_COLUMNS])

    def same(offset_fn) -> F.Column:
        cond = F.lit(True)
        for c in STATE_COLUMNS:
            cond = cond & F.col(c).eqNullSafe(offset_fn(c).over(w))
        return cond

    marked = rows.withColumn("_has_prev", F.lag("timestamp").over(w).isNotNull()).withColumn(
        "_start", ~F.col("_has_prev") | ~same(lambda c: F.lag(c))
    ).withColumn(
        "_end_at", F.when(F.lead("timestamp").over(w).isNotNull() & ~same(lambda c: F.lead(c)), F.lead("timestamp").over(w))
    )
    runs = marked.withColumn("_run", F.sum(F.col("_start").cast("long")).over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return runs.groupBy("mmsi", "_run").agg(
        *[F.first(c, ignorenulls=False).alias(c) for c in STATE_COLUMNS],
        F.min("timestamp").alias("valid_from"),
        F.max("_end_at").alias("valid_to"),
        F.count(F.lit(1)).alias("reports"),
    ).select("mmsi", *STATE_COLUMNS, "valid_from", "valid_to", "reports")


def vessel_identity_conflicts(silver: DataFrame) -> DataFrame:
    """Radio ids reporting more than one distinct imo, call sign or name."""
    # Most reports repeat their vessel's identity, so they are counted before the distinct values are.
    identities = silver.groupBy("mmsi", "imo", "callsign", "name").agg(F.count(F.lit(1)).alias("_rows"))
    per = identities.groupBy("mmsi").agg(
        *[F.size(F.collect_set(c)).cast("long").alias(f"{c}s") for c in ("imo", "callsign", "name")],
        F.sum("_rows").alias("rows"),
    )
    return per.where((F.col("imos") > 1) | (F.col("callsigns") > 1) | (F.col("names") > 1))


# DuckDB reference SQL ------------------------------------------------------------------

_VALID_POS_SQL = "latitude IS NOT NULL AND longitude IS NOT NULL AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180"
_HAVERSINE_SQL = (
    "2 * 3440.065 * asin(sqrt(least(greatest(pow(sin((radians(latitude) - radians(plat)) / 2), 2) + "
    "cos(radians(plat)) * cos(radians(latitude)) * pow(sin((radians(longitude) - radians(plon)) / 2), 2), 0), 1)))"
)
_STEPS_SQL = f"""
steps AS (
  SELECT mmsi, timestamp, latitude, longitude,
         lag(timestamp) OVER w AS pts, lag(latitude) OVER w AS plat, lag(longitude) OVER w AS plon
  FROM silver WHERE {_VALID_POS_SQL}
  WINDOW w AS (PARTITION BY mmsi ORDER BY timestamp, latitude, longitude)
)"""

VESSEL_DAILY_DISTANCE_SQL = f"""
WITH {SILVER_CTE_SQL}, {_STEPS_SQL}
SELECT mmsi, CAST(timestamp AS DATE) AS report_date, count(*) AS positions,
       coalesce(sum({_HAVERSINE_SQL}) FILTER (WHERE CAST(pts AS DATE) = CAST(timestamp AS DATE)), 0.0) AS distance_nm
FROM steps GROUP BY 1, 2
"""

IMPLIED_SPEED_OUTLIERS_SQL = f"""
WITH {SILVER_CTE_SQL}, {_STEPS_SQL},
d AS (SELECT mmsi, pts AS prev_time, timestamp AS time, {_HAVERSINE_SQL} AS distance_nm,
             (epoch_us(timestamp) - epoch_us(pts)) / 3600000000.0 AS hours
      FROM steps WHERE pts IS NOT NULL AND pts <> timestamp)
SELECT mmsi, prev_time, time, distance_nm, distance_nm / hours AS implied_knots FROM d WHERE distance_nm / hours > 60
"""

SPEED_REPORT_CONSISTENCY_SQL = f"""
WITH {SILVER_CTE_SQL},
steps AS (
  SELECT mmsi, timestamp, latitude, longitude, sog,
         lag(timestamp) OVER w AS pts, lag(latitude) OVER w AS plat, lag(longitude) OVER w AS plon
  FROM silver WHERE {_VALID_POS_SQL}
  WINDOW w AS (PARTITION BY mmsi ORDER BY timestamp, latitude, longitude)
),
d AS (SELECT mmsi, pts AS prev_time, timestamp AS time, sog AS reported_sog,
             {_HAVERSINE_SQL} / ((epoch_us(timestamp) - epoch_us(pts)) / 3600000000.0) AS implied_knots
      FROM steps WHERE pts IS NOT NULL AND pts <> timestamp AND sog IS NOT NULL AND sog <> 102.3)
SELECT *, abs(reported_sog - implied_knots) AS gap_knots FROM d WHERE abs(reported_sog - implied_knots) > 10
"""

TRACK_GAPS_SQL = f"""
WITH {SILVER_CTE_SQL},
t AS (SELECT mmsi, timestamp, lag(timestamp) OVER (PARTITION BY mmsi ORDER BY timestamp) AS prev
      FROM (SELECT DISTINCT mmsi, timestamp FROM silver))
SELECT mmsi, prev AS gap_start, timestamp AS gap_end, (epoch_us(timestamp) - epoch_us(prev)) / 60000000.0 AS gap_minutes
FROM t WHERE prev IS NOT NULL AND (epoch_us(timestamp) - epoch_us(prev)) > 30 * 60000000
"""

TRIP_SEGMENTATION_SQL = f"""
WITH {SILVER_CTE_SQL},
t AS (SELECT mmsi, timestamp, count(*) AS n FROM silver GROUP BY 1, 2),
s AS (SELECT *, CASE WHEN lag(timestamp) OVER w IS NULL OR epoch_us(timestamp) - epoch_us(lag(timestamp) OVER w) > 3600000000
                     THEN 1 ELSE 0 END AS start
      FROM t WINDOW w AS (PARTITION BY mmsi ORDER BY timestamp)),
k AS (SELECT *, sum(start) OVER (PARTITION BY mmsi ORDER BY timestamp ROWS UNBOUNDED PRECEDING) AS trip_no FROM s)
SELECT mmsi, CAST(trip_no AS INT) AS trip_no, min(timestamp) AS start_time, max(timestamp) AS end_time,
       CAST(sum(n) AS BIGINT) AS reports
FROM k GROUP BY 1, 2
"""

DRAUGHT_CHANGE_EVENTS_SQL = f"""
WITH {SILVER_CTE_SQL},
t AS (SELECT mmsi, timestamp, draught, lag(draught) OVER (PARTITION BY mmsi ORDER BY timestamp, draught) AS prev
      FROM silver WHERE draught IS NOT NULL)
SELECT mmsi, timestamp AS changed_at, prev AS old_draught, draught AS new_draught FROM t WHERE prev <> draught
"""

DESTINATION_CHANGE_EVENTS_SQL = f"""
WITH {SILVER_CTE_SQL},
t AS (SELECT mmsi, timestamp, destination, eta,
             lag(timestamp) OVER w AS pts, lag(destination) OVER w AS pdest, lag(eta) OVER w AS peta
      FROM silver WHERE destination IS NOT NULL
      WINDOW w AS (PARTITION BY mmsi ORDER BY timestamp, destination NULLS FIRST, eta NULLS FIRST))
SELECT mmsi, timestamp AS changed_at, pdest AS old_destination, destination AS new_destination, peta AS old_eta, eta AS new_eta
FROM t WHERE pts IS NOT NULL AND (pdest IS DISTINCT FROM destination OR peta IS DISTINCT FROM eta)
"""

REPORTING_INTERVAL_STATS_SQL = f"""
WITH {SILVER_CTE_SQL},
t AS (SELECT mmsi, epoch(timestamp) - epoch(lag(timestamp) OVER (PARTITION BY mmsi ORDER BY timestamp)) AS iv
      FROM (SELECT DISTINCT mmsi, timestamp FROM silver WHERE mmsi <> 111111111)),
r AS (SELECT mmsi, CAST(iv AS BIGINT) AS iv, row_number() OVER (PARTITION BY mmsi ORDER BY iv) AS rn,
             count(*) OVER (PARTITION BY mmsi) AS n FROM t WHERE iv IS NOT NULL)
SELECT mmsi, count(*) AS intervals, min(iv) FILTER (WHERE rn >= ceil(0.5 * n)) AS median_interval, max(iv) AS max_interval
FROM r GROUP BY mmsi
"""

VESSEL_IDENTITY_CONFLICTS_SQL = f"""
WITH {SILVER_CTE_SQL}
SELECT * FROM (SELECT mmsi, count(DISTINCT imo) AS imos, count(DISTINCT callsign) AS callsigns,
                      count(DISTINCT name) AS names, count(*) AS rows FROM silver GROUP BY mmsi)
WHERE imos > 1 OR callsigns > 1 OR names > 1
"""

VESSEL_STATIC_HISTORY_SQL = f"""
WITH {SILVER_CTE_SQL},
o AS (SELECT mmsi, timestamp, imo, callsign, name, ship_type, length, width,
             row_number() OVER (PARTITION BY mmsi ORDER BY timestamp, imo NULLS FIRST, callsign NULLS FIRST,
                 name NULLS FIRST, ship_type NULLS FIRST, length NULLS FIRST, width NULLS FIRST) AS seq
      FROM silver WHERE mmsi <> 111111111),
m AS (SELECT *, CASE WHEN lag(seq) OVER w IS NULL OR NOT (
               imo IS NOT DISTINCT FROM lag(imo) OVER w AND callsign IS NOT DISTINCT FROM lag(callsign) OVER w AND
               name IS NOT DISTINCT FROM lag(name) OVER w AND ship_type IS NOT DISTINCT FROM lag(ship_type) OVER w AND
               length IS NOT DISTINCT FROM lag(length) OVER w AND width IS NOT DISTINCT FROM lag(width) OVER w)
             THEN 1 ELSE 0 END AS start
      FROM o WINDOW w AS (PARTITION BY mmsi ORDER BY seq)),
g AS (SELECT *, sum(start) OVER (PARTITION BY mmsi ORDER BY seq ROWS UNBOUNDED PRECEDING) AS run FROM m),
runs AS (SELECT mmsi, run, any_value(imo) AS imo, any_value(callsign) AS callsign, any_value(name) AS name,
                any_value(ship_type) AS ship_type, any_value(length) AS length, any_value(width) AS width,
                min(timestamp) AS valid_from, count(*) AS reports
         FROM g GROUP BY mmsi, run)
SELECT mmsi, imo, callsign, name, ship_type, length, width, valid_from,
       lead(valid_from) OVER (PARTITION BY mmsi ORDER BY run) AS valid_to, reports
FROM runs
"""

TRACK_RESAMPLING_SQL = f"""
WITH {SILVER_CTE_SQL},
fixes AS (SELECT mmsi, timestamp, max({{'lat': latitude, 'lon': longitude}}) AS p FROM silver WHERE {_VALID_POS_SQL} GROUP BY 1, 2),
steps AS (SELECT mmsi, epoch(timestamp) AS t, p, lead(epoch(timestamp)) OVER w AS t2, lead(p) OVER w AS p2
          FROM fixes WINDOW w AS (PARTITION BY mmsi ORDER BY timestamp)),
ticks AS (SELECT *, unnest(range(CAST(ceil(t / 600) * 600 AS BIGINT), CAST(CASE WHEN t2 - t <= 3600 THEN t2 ELSE t + 1 END AS BIGINT), 600)) AS tick
          FROM steps),
turns AS (SELECT *, CASE WHEN tick > t THEN (tick - t) / (t2 - t) ELSE 0 END AS part, p2.lon - p.lon AS turn FROM ticks),
placed AS (SELECT mmsi, tick, CASE WHEN part = 0 THEN p.lat ELSE p.lat + (p2.lat - p.lat) * part END AS latitude,
                  CASE WHEN part = 0 THEN p.lon ELSE p.lon + part * (turn - CASE WHEN turn > 180 THEN 360 WHEN turn < -180 THEN -360 ELSE 0 END) END AS lon
           FROM turns)
SELECT mmsi, CAST(make_timestamp(CAST(tick * 1000000 AS BIGINT)) AS TIMESTAMP) AS instant, latitude,
       lon - CASE WHEN lon > 180 THEN 360 WHEN lon < -180 THEN -360 ELSE 0 END AS longitude
FROM placed
"""
