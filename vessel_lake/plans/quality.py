"""Checks on the raw feed and on the model: parsing, flagged values, repeats, delays, keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import categorize, imo_check_digit_ok, normalize_label, parse_eta, parse_report_time, seconds_between
from ..operators import nearest_rank_quantiles
from ..schemas import (
    HEADING_UNAVAILABLE,
    LABEL_COLUMNS,
    LATITUDE_UNAVAILABLE,
    LONGITUDE_UNAVAILABLE,
    REPORT_COLUMNS,
    REPORT_KEY,
    SOG_UNAVAILABLE,
)
from .layers import BRONZE_CTE_SQL, PARSE_REPORT_TIME_SQL, SILVER_CTE_SQL, require


def report_time_parsing(reports: DataFrame) -> DataFrame:
    """Each distinct raw report-time text, the instant it names (or NULL) and its row count."""
    texts = reports.groupBy(F.col("timestamp").alias("timestamp_text")).agg(F.count(F.lit(1)).alias("rows"))
    return texts.select("timestamp_text", parse_report_time(F.col("timestamp_text")).alias("parsed"), "rows")


def eta_parsing(reports: DataFrame) -> DataFrame:
    """Each distinct raw ETA text, the instant it names at minute precision (or NULL), its rows."""
    texts = reports.groupBy(F.col("eta").alias("eta_text")).agg(F.count(F.lit(1)).alias("rows"))
    return texts.select("eta_text", parse_eta(F.col("eta_text")).alias("eta_ts"), "rows")


def label_normalization(reports: DataFrame) -> DataFrame:
    """How each raw status, ship type and cargo label is normalized, with row counts."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_value")) for c in LABEL_COLUMNS])
    stacked = reports.select(F.inline(pairs))
    counted = stacked.groupBy("column_name", "raw_value").agg(F.count(F.lit(1)).alias("rows"))
    return counted.select("column_name", "raw_value", normalize_label(F.col("raw_value")).alias("normalized"), "rows")


def ship_type_categorization(silver: DataFrame) -> DataFrame:
    """Each distinct silver ship type with its category and row count."""
    counted = silver.groupBy("ship_type").agg(F.count(F.lit(1)).alias("rows"))
    return counted.select("ship_type", categorize(F.col("ship_type")).alias("category"), "rows")


def _position_flags(lat, lon):
    unavailable = (lat == LATITUDE_UNAVAILABLE) | (lon == LONGITUDE_UNAVAILABLE)
    lat_out = (lat != LATITUDE_UNAVAILABLE) & ((lat < -90.0) | (lat > 90.0))
    lon_out = (lon != LONGITUDE_UNAVAILABLE) & ((lon < -180.0) | (lon > 180.0))
    return F.coalesce(unavailable, F.lit(False)), F.coalesce(lat_out, F.lit(False)) | F.coalesce(lon_out, F.lit(False))


def report_quality_daily(reports: DataFrame) -> DataFrame:
    """Per UTC arrival date: rows and counts of unusable or flagged values."""
    lat, lon = F.col("latitude"), F.col("longitude")
    both = lat.isNotNull() & lon.isNotNull()
    unavailable = both & ((lat == LATITUDE_UNAVAILABLE) | (lon == LONGITUDE_UNAVAILABLE))
    out_of_range = both & ~unavailable & ((lat < -90.0) | (lat > 90.0) | (lon < -180.0) | (lon > 180.0))
    return reports.groupBy(F.to_date("received_at").alias("arrival_date")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(parse_report_time(F.col("timestamp")).isNull()).alias("bad_time"),
        F.count_if(F.col("mmsi").isNull()).alias("null_mmsi"),
        F.count_if(~both).alias("no_position"),
        F.count_if(unavailable).alias("unavailable_position"),
        F.count_if(out_of_range).alias("out_of_range_position"),
        F.count_if(F.col("sog") == SOG_UNAVAILABLE).alias("sog_unavailable"),
        F.count_if(F.col("heading") == HEADING_UNAVAILABLE).alias("heading_unavailable"),
    )


def with_reasons(reports: DataFrame) -> DataFrame:
    """Append ``reasons``: the broken validation rules, sorted ascending (empty when valid)."""
    lat, lon = F.col("latitude"), F.col("longitude")
    unavailable, out_of_range = _position_flags(lat, lon)
    rules = [
        ("bad_timestamp", parse_report_time(F.col("timestamp")).isNull()),
        ("missing_mmsi", F.col("mmsi").isNull()),
        ("missing_position", lat.isNull() | lon.isNull()),
        ("out_of_range_position", out_of_range),
        ("unavailable_position", unavailable),
    ]
    rules.sort(key=lambda r: r[0])
    return reports.withColumn("reasons", F.array_compact(F.array(*[F.when(cond, F.lit(n)) for n, cond in rules])))


def split_valid_quarantined(reports: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Valid rows (no rule broken) and quarantined rows with their reasons; each row lands once."""
    tagged = with_reasons(reports)
    valid = tagged.where(F.size("reasons") == 0).drop("reasons")
    quarantined = tagged.where(F.size("reasons") > 0)
    return valid, quarantined


def report_validation_quarantine(reports: DataFrame) -> DataFrame:
    """Input rows that break at least one rule, unchanged, with every broken rule named."""
    return split_valid_quarantined(reports)[1]


def duplicate_reception_daily(bronze_df: DataFrame) -> DataFrame:
    """Per UTC report date: rows, exact repeats, repeated report keys and keys whose copies differ.

    Exact copies are counted first with a map-side combined aggregate over the full row, so
    even a run of copies holding a large share of the feed collapses before any shuffle;
    the per-key step then works on distinct rows only.
    """
    per_row = require(bronze_df).groupBy(*REPORT_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))
    per_key = per_row.groupBy(*REPORT_KEY).agg(
        F.sum("_copies").alias("_rows"), F.count(F.lit(1)).alias("_distinct_rows")
    )
    return per_key.groupBy(F.to_date("timestamp").alias("report_date")).agg(
        F.sum("_rows").cast("long").alias("rows"),
        (F.sum("_rows") - F.sum("_distinct_rows")).cast("long").alias("exact_repeats"),
        (F.sum("_rows") - F.count(F.lit(1))).cast("long").alias("key_repeats"),
        F.count_if(F.col("_distinct_rows") > 1).alias("conflicting_keys"),
    )


def arrival_latency_hourly(reports: DataFrame) -> DataFrame:
    """Per report hour: rows, late (over an hour) and early arrivals, exact delay percentiles."""
    ts = parse_report_time(F.col("timestamp"))
    timed = reports.select(ts.alias("_ts"), "received_at").where(F.col("_ts").isNotNull())
    timed = timed.select(
        F.date_trunc("hour", "_ts").alias("hour"), seconds_between(F.col("received_at"), F.col("_ts")).alias("latency")
    )
    counts = timed.groupBy("hour").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("latency") > 3600).alias("late_rows"),
        F.count_if(F.col("latency") < 0).alias("ahead_rows"),
    )
    quantiles = nearest_rank_quantiles(timed, ["hour"], "latency", {"p50_latency": 0.5, "p95_latency": 0.95})
    return counts.join(quantiles, "hour").select("hour", "rows", "late_rows", "ahead_rows", "p50_latency", "p95_latency")


def arrival_latency_by_vessel(reports: DataFrame) -> DataFrame:
    """Per radio id: delivery delay of its reports, to find transponders or links that lag.

    Rows with a parseable report time and an mmsi count, repeated rows each time: rows,
    late rows (over an hour), rows arriving before their report time, and exact
    nearest-rank median and 95th percentile delay. The default radio id is one group here;
    the distributed quantiles never gather it into one task.
    """
    ts = parse_report_time(F.col("timestamp"))
    timed = reports.where(F.col("mmsi").isNotNull()).select("mmsi", ts.alias("_ts"), "received_at")
    timed = timed.where(F.col("_ts").isNotNull()).select(
        "mmsi", seconds_between(F.col("received_at"), F.col("_ts")).alias("latency")
    )
    counts = timed.groupBy("mmsi").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("latency") > 3600).alias("late_rows"),
        F.count_if(F.col("latency") < 0).alias("ahead_rows"),
    )
    quantiles = nearest_rank_quantiles(timed, ["mmsi"], "latency", {"p50_latency": 0.5, "p95_latency": 0.95})
    return counts.join(quantiles, "mmsi").select("mmsi", "rows", "late_rows", "ahead_rows", "p50_latency", "p95_latency")


def imo_check_digit_validation(silver: DataFrame) -> DataFrame:
    """Each non-NULL silver imo: whether its check digit holds, radio ids using it, rows."""
    per_imo = silver.where(F.col("imo").isNotNull()).groupBy("imo").agg(
        F.count_distinct("mmsi").alias("mmsi_count"), F.count(F.lit(1)).alias("rows")
    )
    return per_imo.select("imo", imo_check_digit_ok(F.col("imo")).alias("valid"), "mmsi_count", "rows")


def vessel_dimension_consistency(silver: DataFrame) -> DataFrame:
    """Size reports whose antenna offsets do not add up to the stated length or width."""
    c = F.col
    length_gap = c("size_a") + c("size_b") - c("length")
    width_gap = c("size_c") + c("size_d") - c("width")
    off = F.coalesce(length_gap != 0, F.lit(False)) | F.coalesce(width_gap != 0, F.lit(False))
    cols = ["mmsi", "length", "width", "size_a", "size_b", "size_c", "size_d"]
    counted = silver.where(off).groupBy(*cols).agg(F.count(F.lit(1)).alias("rows"))
    return counted.select(*cols, length_gap.alias("length_gap"), width_gap.alias("width_gap"), "rows")


def gold_referential_integrity(
    fact_keys: DataFrame, vessels: DataFrame, types: DataFrame, times: DataFrame
) -> DataFrame:
    """Per fact key: rows with the key, keys missing from the dimension, NULL keys."""
    checks = [("vessel_id", vessels), ("ship_type_id", types), ("date_id", times)]
    out = None
    for key, dim in checks:
        found = dim.select(key).where(F.col(key).isNotNull()).distinct().withColumn("_found", F.lit(True))
        # One row per key value is joined, however many movements share it.
        joined = fact_keys.groupBy(key).agg(F.count(F.lit(1)).alias("_rows")).join(found, key, "left")

        def rows(condition: Column) -> Column:
            return F.coalesce(F.sum(F.when(condition, F.col("_rows"))), F.lit(0))

        present = F.col(key).isNotNull()
        stats = joined.agg(
            rows(present).alias("fact_rows"),
            rows(present & F.col("_found").isNull()).alias("missing"),
            rows(~present).alias("null_keys"),
        ).select(F.lit(key).alias("key_name"), "fact_rows", "missing", "null_keys")
        out = stats if out is None else out.unionByName(stats)
    return out


# DuckDB reference SQL ------------------------------------------------------------------

REPORT_TIME_PARSING_SQL = f"""
SELECT timestamp AS timestamp_text, {PARSE_REPORT_TIME_SQL('timestamp')} AS parsed, count(*) AS rows
FROM position_reports GROUP BY timestamp
"""

ETA_PARSING_SQL = """
SELECT eta AS eta_text,
       CASE WHEN regexp_full_match(eta, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}')
            THEN try_strptime(eta, '%d/%m/%Y %H:%M') END AS eta_ts,
       count(*) AS rows
FROM position_reports GROUP BY eta
"""

LABEL_NORMALIZATION_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {c} AS raw_value, lower(trim({c}, ' ')) AS normalized, count(*) AS rows "
    f"FROM position_reports GROUP BY {c}"
    for c in LABEL_COLUMNS
)

_CATEGORY_SQL = """CASE WHEN ship_type IN ('70','71','72','73','74','75','76','77','78','79') THEN 'Cargo'
 WHEN ship_type IN ('80','81','82','83','84','85','86','87','88','89') THEN 'Tanker'
 WHEN ship_type IN ('60','61','62','63','64','65','66','67','68','69') THEN 'Passenger'
 WHEN ship_type = '52' THEN 'Tug' WHEN ship_type = '30' THEN 'Fishing' ELSE 'Other' END"""
CATEGORY_SQL = _CATEGORY_SQL

SHIP_TYPE_CATEGORIZATION_SQL = f"""
WITH {SILVER_CTE_SQL}
SELECT ship_type, {_CATEGORY_SQL} AS category, count(*) AS rows FROM silver GROUP BY ship_type
"""

REPORT_QUALITY_DAILY_SQL = f"""
SELECT CAST(received_at AT TIME ZONE 'UTC' AS DATE) AS arrival_date,
  count(*) AS rows,
  count(*) FILTER (WHERE ({PARSE_REPORT_TIME_SQL('timestamp')}) IS NULL) AS bad_time,
  count(*) FILTER (WHERE mmsi IS NULL) AS null_mmsi,
  count(*) FILTER (WHERE latitude IS NULL OR longitude IS NULL) AS no_position,
  count(*) FILTER (WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND (latitude = 91 OR longitude = 181)) AS unavailable_position,
  count(*) FILTER (WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND NOT (latitude = 91 OR longitude = 181)
                   AND (latitude < -90 OR latitude > 90 OR longitude < -180 OR longitude > 180)) AS out_of_range_position,
  count(*) FILTER (WHERE sog = 102.3) AS sog_unavailable,
  count(*) FILTER (WHERE heading = 511) AS heading_unavailable
FROM position_reports GROUP BY 1
"""

REPORT_VALIDATION_QUARANTINE_SQL = f"""
SELECT * REPLACE (received_at AT TIME ZONE 'UTC' AS received_at) FROM (
  SELECT *, list_filter([
    CASE WHEN ({PARSE_REPORT_TIME_SQL('timestamp')}) IS NULL THEN 'bad_timestamp' END,
    CASE WHEN mmsi IS NULL THEN 'missing_mmsi' END,
    CASE WHEN latitude IS NULL OR longitude IS NULL THEN 'missing_position' END,
    CASE WHEN coalesce(latitude <> 91 AND (latitude < -90 OR latitude > 90), false)
           OR coalesce(longitude <> 181 AND (longitude < -180 OR longitude > 180), false) THEN 'out_of_range_position' END,
    CASE WHEN coalesce(latitude = 91, false) OR coalesce(longitude = 181, false) THEN 'unavailable_position' END
  ], lambda x: x IS NOT NULL) AS reasons
  FROM position_reports
) WHERE len(reasons) > 0
"""

DUPLICATE_RECEPTION_DAILY_SQL = f"""
WITH {BRONZE_CTE_SQL},
b AS (SELECT * FROM bronze WHERE mmsi IS NOT NULL AND timestamp IS NOT NULL),
per_key AS (
  SELECT timestamp, mmsi, latitude, longitude, sum(c) AS n, count(*) AS d
  FROM (SELECT {', '.join(REPORT_COLUMNS)}, count(*) AS c FROM b GROUP BY ALL)
  GROUP BY timestamp, mmsi, latitude, longitude
)
SELECT CAST(timestamp AS DATE) AS report_date, CAST(sum(n) AS BIGINT) AS rows,
       CAST(sum(n) - sum(d) AS BIGINT) AS exact_repeats, CAST(sum(n) - count(*) AS BIGINT) AS key_repeats,
       count(*) FILTER (WHERE d > 1) AS conflicting_keys
FROM per_key GROUP BY 1
"""

ARRIVAL_LATENCY_HOURLY_SQL = f"""
WITH t AS (
  SELECT date_trunc('hour', ts) AS hour, (epoch_us(received_at) - epoch_us(ts)) / 1000000.0 AS latency
  FROM (SELECT {PARSE_REPORT_TIME_SQL('timestamp')} AS ts, received_at FROM position_reports) WHERE ts IS NOT NULL
), r AS (
  SELECT *, row_number() OVER (PARTITION BY hour ORDER BY latency) AS rn, count(*) OVER (PARTITION BY hour) AS n FROM t
)
SELECT hour, count(*) AS rows, count(*) FILTER (WHERE latency > 3600) AS late_rows,
       count(*) FILTER (WHERE latency < 0) AS ahead_rows,
       min(latency) FILTER (WHERE rn >= ceil(0.5 * n)) AS p50_latency,
       min(latency) FILTER (WHERE rn >= ceil(0.95 * n)) AS p95_latency
FROM r GROUP BY hour
"""

ARRIVAL_LATENCY_BY_VESSEL_SQL = f"""
WITH t AS (
  SELECT mmsi, (epoch_us(received_at) - epoch_us(ts)) / 1000000.0 AS latency
  FROM (SELECT mmsi, {PARSE_REPORT_TIME_SQL('timestamp')} AS ts, received_at FROM position_reports)
  WHERE ts IS NOT NULL AND mmsi IS NOT NULL
), r AS (
  SELECT *, row_number() OVER (PARTITION BY mmsi ORDER BY latency) AS rn, count(*) OVER (PARTITION BY mmsi) AS n FROM t
)
SELECT mmsi, count(*) AS rows, count(*) FILTER (WHERE latency > 3600) AS late_rows,
       count(*) FILTER (WHERE latency < 0) AS ahead_rows,
       min(latency) FILTER (WHERE rn >= ceil(0.5 * n)) AS p50_latency,
       min(latency) FILTER (WHERE rn >= ceil(0.95 * n)) AS p95_latency
FROM r GROUP BY mmsi
"""

IMO_CHECK_DIGIT_VALIDATION_SQL = f"""
WITH {SILVER_CTE_SQL}
SELECT imo,
  imo BETWEEN 1000000 AND 9999999 AND
  ((7 * (imo // 1000000 % 10) + 6 * (imo // 100000 % 10) + 5 * (imo // 10000 % 10) + 4 * (imo // 1000 % 10)
    + 3 * (imo // 100 % 10) + 2 * (imo // 10 % 10)) % 10) = imo % 10 AS valid,
  count(DISTINCT mmsi) AS mmsi_count, count(*) AS rows
FROM silver WHERE imo IS NOT NULL GROUP BY imo
"""

VESSEL_DIMENSION_CONSISTENCY_SQL = f"""
WITH {SILVER_CTE_SQL}
SELECT mmsi, length, width, size_a, size_b, size_c, size_d,
       size_a + size_b - length AS length_gap, size_c + size_d - width AS width_gap, count(*) AS rows
FROM silver
WHERE coalesce(size_a + size_b <> length, false) OR coalesce(size_c + size_d <> width, false)
GROUP BY ALL
"""

GOLD_REFERENTIAL_INTEGRITY_SQL = f"""
WITH {SILVER_CTE_SQL}
SELECT 'vessel_id' AS key_name, count(*) AS fact_rows, 0::BIGINT AS missing, 0::BIGINT AS null_keys FROM silver
UNION ALL
SELECT 'ship_type_id', count(ship_type), 0::BIGINT, count(*) FILTER (WHERE ship_type IS NULL) FROM silver
UNION ALL
SELECT 'date_id', count(*), 0::BIGINT, 0::BIGINT FROM silver
"""
