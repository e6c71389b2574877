"""Grid cells for joining points that lie within a given distance of each other.

Latitude bands are twice the search distance tall, and each is split into longitude cells at least
twice as wide as that distance at its latitude. A point therefore reaches at most four cells:
one side of the join stands in its own cell, the other is repeated for every cell it reaches, and an
equality join on ``band`` and ``cell`` finds every pair within the distance. The caller then
measures the exact distance.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..schemas import EARTH_RADIUS_NM

_MARGIN = 1 + 1e-9


def _reach(max_nm: float) -> float:
    """The search distance in degrees of latitude, with room for rounding."""
    return math.degrees(max_nm / EARTH_RADIUS_NM) * _MARGIN


def _band(latitude: Column, max_nm: float) -> Column:
    return F.floor((latitude + F.lit(90.0)) / F.lit(2 * _reach(max_nm))).cast("int")


def _with_cells(df: DataFrame, max_nm: float) -> DataFrame:
    """Append the widest longitude difference two near points of a band can have, and its number of cells.

    Near a pole any longitude can be near, so the band is one cell.
    """
    reach = _reach(max_nm)
    low = F.col("band") * F.lit(2 * reach) - F.lit(90.0) - F.lit(reach)
    high = (F.col("band") + 1) * F.lit(2 * reach) - F.lit(90.0) + F.lit(reach)
    steepest = F.least(F.greatest(F.abs(low), F.abs(high)), F.lit(90.0))
    ratio = F.lit(math.sin(math.radians(reach) / 2)) / F.cos(F.radians(steepest))
    widest = F.when((ratio > 0) & (ratio < 1), F.degrees(F.asin(ratio)) * 2)
    cells = F.when(widest.isNull(), F.lit(1)).otherwise(F.greatest(F.floor(F.lit(360.0) / (widest * 2)), F.lit(1)))
    return df.withColumn("_widest", F.coalesce(widest, F.lit(0.0))).withColumn("_cells", cells.cast("int"))


def _cell(longitude: Column, side: int) -> Column:
    shifted = longitude + F.lit(180.0) + F.lit(float(side)) * F.col("_widest")
    return F.pmod(F.floor(shifted / (F.lit(360.0) / F.col("_cells"))).cast("int"), F.col("_cells"))


def in_own_cell(df: DataFrame, latitude: str, longitude: str, max_nm: float) -> DataFrame:
    """Append the ``band`` and ``cell`` each point lies in."""
    placed = _with_cells(df.withColumn("band", _band(F.col(latitude), max_nm)), max_nm)
    return placed.withColumn("cell", _cell(F.col(longitude), 0)).drop("_widest", "_cells")


def in_reached_cells(df: DataFrame, latitude: str, longitude: str, max_nm: float) -> DataFrame:
    """Repeat each point for every ``band`` and ``cell`` that a point within ``max_nm`` can lie in."""
    reach = F.lit(_reach(max_nm))
    bands = F.array_distinct(F.array(_band(F.col(latitude) - reach, max_nm), _band(F.col(latitude) + reach, max_nm)))
    placed = _with_cells(df.withColumn("band", F.explode(bands)), max_nm)
    cells = F.array_distinct(F.array(_cell(F.col(longitude), -1), _cell(F.col(longitude), 1)))
    return placed.withColumn("cell", F.explode(cells)).drop("_widest", "_cells")
