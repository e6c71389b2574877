"""Areas of densely placed points, of any number and shape.

Points are first reduced to distinct positions. A cell is small enough for all points in it to be within
the search distance of each other. So a cell with enough points is dense as a whole, only the few points
of other cells are counted against their neighbourhood, and areas are chains of cells instead of points.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import haversine_nm
from ..schemas import EARTH_RADIUS_NM
from ..sources import stored
from .graph import connected_components
from .nearby import in_own_cell, in_reached_cells

# Halvings of a cell; a box then measures less than a millimetre for distances below 100 nautical miles.
_HALVINGS = 28


def _placed(positions: DataFrame, max_nm: float) -> DataFrame:
    """Append each position's place in a grid of cells (``_y``, ``_x``) and its ``area_cell``.

    A cell's sides are at most the search distance over the square root of two.
    """
    side = math.degrees(max_nm / EARTH_RADIUS_NM) / math.sqrt(2) * (1 - 1e-6)
    y = (F.col("latitude") + 90.0) / side
    south = F.floor("_y") * side - 90.0
    # The parallel of the band that is nearest to the equator, where its cells are widest.
    widest = F.greatest(south, -(south + side), F.lit(0.0))
    cells = F.greatest(F.ceil(F.cos(F.radians(widest)) * 360.0 / side), F.lit(1))
    placed = positions.withColumn("_y", y).withColumn("_x", (F.col("longitude") + 180.0) / 360.0 * cells)
    return placed.withColumn("area_cell", F.shiftleft(F.floor("_y"), 32) + F.floor("_x"))


def _dense(placed: DataFrame, max_nm: float, least: int) -> DataFrame:
    """Positions with at least ``least`` rows within ``max_nm``, their own included."""
    full = placed.groupBy("area_cell").agg(F.sum("rows").alias("_in_cell")).where(F.col("_in_cell") >= least)
    few = in_reached_cells(placed.join(full, "area_cell", "left_anti"), "latitude", "longitude", max_nm)
    others = in_own_cell(
        placed.select(F.col("latitude").alias("_lat"), F.col("longitude").alias("_lon"), F.col("rows").alias("_rows")),
        "_lat", "_lon", max_nm,
    )
    near = haversine_nm(F.col("latitude"), F.col("longitude"), F.col("_lat"), F.col("_lon")) <= max_nm
    columns = ["latitude", "longitude", "_y", "_x", "area_cell"]
    counted = few.join(others, ["band", "cell"]).where(near).groupBy(*columns).agg(F.sum("_rows").alias("_near"))
    return placed.join(full, "area_cell", "left_semi").select(*columns).union(
        counted.where(F.col("_near") >= least).select(*columns)
    )


def _boxes(dense: DataFrame, halvings: int, side: str) -> DataFrame:
    """Cells halved ``halvings`` times: one position of each box, and whether it is the only one."""
    row, column = (F.floor(F.col(c) * float(1 << halvings)) for c in ("_y", "_x"))
    boxes = dense.groupBy("area_cell", row.alias("_row"), column.alias("_column")).agg(
        F.min(F.struct("latitude", "longitude")).alias("_at"), (F.count(F.lit(1)) == 1).alias("_alone")
    )
    return boxes.select(
        F.col("area_cell").alias(f"cell_{side}"), F.struct("_row", "_column").alias(f"box_{side}"),
        F.col("_at.latitude").alias(f"lat_{side}"), F.col("_at.longitude").alias(f"lon_{side}"),
        F.col("_alone").alias(f"alone_{side}"),
    )


def _parent(side: str) -> Column:
    box = F.col(f"box_{side}")
    return F.struct(F.shiftright(box["_row"], 1).alias("_row"), F.shiftright(box["_column"], 1).alias("_column"))


def _cell_links(dense: DataFrame, max_nm: float) -> DataFrame:
    """Pairs of cells that hold two positions within ``max_nm`` of each other.

    One position stands for each cell. If two of them are near, their cells are linked; if they are farther apart
    than the cells' size can explain, they are not. Only pairs in between are halved and compared again,
    so two crowded cells never have all their positions compared.
    """
    home = in_own_cell(_boxes(dense, 0, "b"), "lat_b", "lon_b", 3 * max_nm)
    probe = in_reached_cells(_boxes(dense, 0, "a"), "lat_a", "lon_a", 3 * max_nm)
    pairs = probe.join(home, ["band", "cell"]).where(F.col("cell_a") < F.col("cell_b"))
    cells, links = ["cell_a", "cell_b"], []
    for halvings in range(_HALVINGS):
        apart = haversine_nm(F.col("lat_a"), F.col("lon_a"), F.col("lat_b"), F.col("lon_b"))
        size = F.lit(max_nm / (1 << halvings))
        slack = F.when(F.col("alone_a"), 0.0).otherwise(size) + F.when(F.col("alone_b"), 0.0).otherwise(size)
        judged = pairs.where(apart <= max_nm + slack).select(*cells, "box_a", "box_b", (apart <= max_nm).alias("_near"))
        judged = stored(judged, "density-pairs")
        links.append(judged.where("_near").select(*cells).distinct())
        unsure = judged.where("NOT _near").drop("_near").join(links[-1], cells, "left_anti")
        if unsure.isEmpty():
            break
        pairs = unsure.withColumnsRenamed({"box_a": "_in_a", "box_b": "_in_b"})
        for side in ("a", "b"):
            halves = _boxes(dense, halvings + 1, side).withColumn(f"_in_{side}", _parent(side))
            pairs = pairs.join(halves, [f"cell_{side}", f"_in_{side}"])
    return reduce(DataFrame.union, links)


def dense_areas(positions: DataFrame, max_nm: float, least: int) -> DataFrame:
    """The area of every dense position: ``latitude``, ``longitude`` and ``area``.

    ``positions`` has distinct valid ``latitude`` and ``longitude`` and the number of ``rows`` at each. A position is
    dense when at least ``least`` rows, its own included, lie within ``max_nm`` nautical miles. Dense
    positions are in one area when a chain of them links the two in steps of at most ``max_nm``.
    """
    dense = stored(_dense(stored(_placed(positions, max_nm), "density-positions"), max_nm, least), "density-dense")
    roots = connected_components(_cell_links(dense, max_nm), "cell_a", "cell_b").withColumnRenamed("node", "area_cell")
    return dense.join(roots, "area_cell", "left").select(
        "latitude", "longitude", F.coalesce("component", "area_cell").alias("area")
    )
