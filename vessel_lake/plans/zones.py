"""When vessels enter and leave sea zones of any shape."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import minute_of, valid_position
from ..operators import with_previous
from .layers import SILVER_CTE_SQL
from .tracks import _VALID_POS_SQL

TRACK_ORDER = ["timestamp", "latitude", "longitude"]
# Corners as (latitude, longitude) in degrees, by zone number.
Zones = dict[int, Sequence[tuple[float, float]]]
WATCHED_ZONES: Zones = {
    1: [(55, 10), (56.5, 10), (55.8, 11.5), (56.5, 13), (55, 13)],
    2: [(54, 5), (57, 7), (54.5, 11)],
}
# Twice the area, in square degrees, of the triangle between a side and a point that still counts as on the side.
_ON_SIDE = 1e-9


def in_zone(lat: Column, lon: Column, corners: Sequence[tuple[float, float]]) -> Column:
    """Whether a position lies in a polygon with straight sides on plain degrees, the sides included.

    A position is inside if a line from it to the east crosses an odd number of sides.
    """
    on_side, crossings = [], []
    for (a_lat, a_lon), (b_lat, b_lon) in zip(corners, [*corners[1:], corners[0]]):
        turn = (lon - float(a_lon)) * float(b_lat - a_lat) - (lat - float(a_lat)) * float(b_lon - a_lon)
        beside = lat.between(min(a_lat, b_lat), max(a_lat, b_lat)) & lon.between(min(a_lon, b_lon), max(a_lon, b_lon))
        on_side.append(beside & (F.abs(turn) <= _ON_SIDE))
        rising = (lat >= float(a_lat)) & (lat < float(b_lat)) & (turn < 0)
        falling = (lat >= float(b_lat)) & (lat < float(a_lat)) & (turn > 0)
        crossings.append((rising | falling).cast("int"))
    return reduce(Column.__or__, on_side) | (reduce(Column.__add__, crossings) % 2 == 1)


def area_entry_exit_events(silver: DataFrame, zones: Zones = WATCHED_ZONES) -> DataFrame:
    """One row for each time a vessel's position is inside a zone and its previous one was not, or the reverse.

    All zones are judged in one pass over the tracks. A vessel's first position gives no event.
    """
    lat, lon = F.col("latitude"), F.col("longitude")
    inside = F.array(*[in_zone(lat, lon, corners) for corners in zones.values()]).alias("inside")
    rows = silver.where(valid_position(lat, lon)).select("mmsi", *TRACK_ORDER, inside)
    steps = with_previous(rows, ["mmsi"], TRACK_ORDER, ["inside"], minute_of(F.col("timestamp")))
    changed = steps.where("prev_timestamp IS NOT NULL AND inside != prev_inside")
    each = changed.select("*", F.posexplode("inside").alias("_at", "_now")).where(F.col("_now") != F.col("prev_inside")[F.col("_at")])
    zone = F.element_at(F.array(*[F.lit(number) for number in zones]), F.col("_at") + 1)
    return each.select("mmsi", zone.alias("zone"), *TRACK_ORDER, F.when(F.col("_now"), "enter").otherwise("leave").alias("event"))


def _sides_sql(zones: Zones) -> str:
    sides = [(zone, *a, *b) for zone, corners in zones.items() for a, b in zip(corners, [*corners[1:], corners[0]])]
    return ", ".join(f"({', '.join(map(str, side))})" for side in sides)


AREA_ENTRY_EXIT_EVENTS_SQL = f"""
WITH {SILVER_CTE_SQL},
sides(zone, lat1, lon1, lat2, lon2) AS (VALUES {_sides_sql(WATCHED_ZONES)}),
placed AS (
  SELECT mmsi, zone, timestamp, latitude, longitude,
         bool_or(latitude BETWEEN least(lat1, lat2) AND greatest(lat1, lat2) AND longitude BETWEEN least(lon1, lon2) AND greatest(lon1, lon2)
                 AND abs((longitude - lon1) * (lat2 - lat1) - (latitude - lat1) * (lon2 - lon1)) <= 1e-9)
         OR sum(CASE WHEN (lat1 > latitude) <> (lat2 > latitude)
                      AND longitude < lon1 + (latitude - lat1) * (lon2 - lon1) / (lat2 - lat1) THEN 1 ELSE 0 END) % 2 = 1 AS inside
  FROM silver, sides WHERE {_VALID_POS_SQL} GROUP BY ALL),
steps AS (SELECT *, lag(inside) OVER (PARTITION BY mmsi, zone ORDER BY timestamp, latitude, longitude) AS before FROM placed)
SELECT mmsi, zone, timestamp, latitude, longitude, CASE WHEN inside THEN 'enter' ELSE 'leave' END AS event
FROM steps WHERE inside <> before
"""
