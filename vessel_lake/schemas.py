"""Declared schemas, key columns, text patterns and the ship type code list.

Everything that must be the same across the layers lives here, so the
ingest, cleaning and modelling steps agree on one declared form.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 26 fields of a position report, in delivery order, with their declared types.
REPORT_FIELDS: list[tuple[str, T.DataType]] = [
    ("timestamp", T.StringType()),
    ("type_of_mobile", T.StringType()),
    ("mmsi", T.LongType()),
    ("latitude", T.DoubleType()),
    ("longitude", T.DoubleType()),
    ("navigational_status", T.StringType()),
    ("rot", T.DoubleType()),
    ("sog", T.DoubleType()),
    ("cog", T.DoubleType()),
    ("heading", T.DoubleType()),
    ("imo", T.LongType()),
    ("callsign", T.StringType()),
    ("name", T.StringType()),
    ("ship_type", T.StringType()),
    ("cargo_type", T.StringType()),
    ("width", T.DoubleType()),
    ("length", T.DoubleType()),
    ("position_fixing_device_type", T.StringType()),
    ("draught", T.DoubleType()),
    ("destination", T.StringType()),
    ("eta", T.StringType()),
    ("data_source_type", T.StringType()),
    ("size_a", T.DoubleType()),
    ("size_b", T.DoubleType()),
    ("size_c", T.DoubleType()),
    ("size_d", T.DoubleType()),
]

REPORT_COLUMNS: list[str] = [name for name, _ in REPORT_FIELDS]

# Raw delivery schema: every field nullable, the report time still text.
RAW_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in REPORT_FIELDS])

# Bronze: the same 26 columns with the report time parsed.
BRONZE_SCHEMA = T.StructType(
    [T.StructField(n, T.TimestampType() if n == "timestamp" else t, True) for n, t in REPORT_FIELDS]
)

# Silver: bronze, then the parsed ETA.
SILVER_SCHEMA = T.StructType(list(BRONZE_SCHEMA.fields) + [T.StructField("eta_ts", T.TimestampType(), True)])
SILVER_COLUMNS: list[str] = REPORT_COLUMNS + ["eta_ts"]

# One silver row per report key; NULL compares equal to NULL.
REPORT_KEY: list[str] = ["timestamp", "mmsi", "latitude", "longitude"]

# Columns that decide which duplicate survives: all non-key columns in declared order.
SURVIVOR_ORDER: list[str] = [c for c in REPORT_COLUMNS if c not in REPORT_KEY]

# Columns that must be present for a report to reach silver.
REQUIRED_COLUMNS: list[str] = ["mmsi", "timestamp"]

# Free-text labels trimmed and lower-cased in silver.
LABEL_COLUMNS: list[str] = ["navigational_status", "ship_type", "cargo_type"]

# Report time and ETA text forms (Spark datetime patterns) and the exact shapes they must have.
REPORT_TIME_PATTERN = "dd/MM/yyyy HH:mm:ss"
REPORT_TIME_SHAPE = r"^[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
ETA_PATTERN = "dd/MM/yyyy HH:mm"
ETA_SHAPE = r"^[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}\z"

# Ship type categories: each category with its two-digit AIS type codes, first match wins.
SHIP_TYPE_CATEGORIES: dict[str, list[str]] = {
    "Cargo": [str(c) for c in range(70, 80)],
    "Tanker": [str(c) for c in range(80, 90)],
    "Passenger": [str(c) for c in range(60, 70)],
    "Tug": ["52"],
    "Fishing": ["30"],
}
DEFAULT_CATEGORY = "Other"
ALL_CATEGORIES: list[str] = list(SHIP_TYPE_CATEGORIES) + [DEFAULT_CATEGORY]

# Radio id left in by several unrelated transponders; it mixes many devices.
DEFAULT_MMSI = 111111111

# "Not available" sentinels of the AIS message fields.
LATITUDE_UNAVAILABLE = 91.0
LONGITUDE_UNAVAILABLE = 181.0
SOG_UNAVAILABLE = 102.3
HEADING_UNAVAILABLE = 511.0

# Mean Earth radius in nautical miles, for great-circle distances.
EARTH_RADIUS_NM = 3440.065

# Gold table names, in the order the export writes them.
GOLD_TABLES: list[str] = [
    "dim_ship_type_category",
    "dim_ship_type",
    "dim_vessel",
    "dim_time",
    "fact_ship_movements",
]

FACT_MEASURES: list[str] = [
    "timestamp",
    "imo",
    "sog",
    "cog",
    "rot",
    "heading",
    "latitude",
    "longitude",
    "draught",
    "destination",
]
