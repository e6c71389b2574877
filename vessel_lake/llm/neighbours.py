"""Approximate nearest neighbours along shifted space-filling curves.

Vectors are projected to a few random axes, and the cells of a shifted grid over these are put in the order of a
Hilbert curve, where close cells mostly stand close together. Each further curve has other axes and another shift, so
neighbours that one curve parts are found by the next.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.ordering import with_row_number
from .arrays import runs
from .tables import first_rows, stored

CURVES, AXES, BITS = 4, 4, 15
REACH = 16_384
BLOCK_ROWS = 4096
_QUERIES_AT_ONCE = 256


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Place on the Hilbert curve of every grid cell, given as a row of coordinates below 2**bits.

    From the coarsest level down, a cell's later coordinates are mirrored or swapped with the first one as the part of
    the curve they lie in demands; a Gray code then gives the order of the parts.
    """
    axes = [column.astype(np.int64) for column in cells.T]
    for level in range(bits - 1, 0, -1):
        finer = (1 << level) - 1
        for i, axis in enumerate(axes):
            upper = (axis >> level & 1).astype(bool)
            swap = np.where(upper, 0, (axes[0] ^ axis) & finer)
            axes[0] = axes[0] ^ np.where(upper, finer, swap)
            axes[i] = axes[i] ^ swap
    for i in range(1, len(axes)):
        axes[i] = axes[i] ^ axes[i - 1]
    turned = np.zeros(len(cells), np.int64)
    for level in range(bits - 1, 0, -1):
        turned ^= np.where(axes[-1] >> level & 1, (1 << level) - 1, 0)
    keys = np.zeros(len(cells), np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            keys = keys << 1 | ((axis ^ turned) >> level & 1)
    return keys


def curve_keys(vectors: np.ndarray, scale: float, curve: int) -> np.ndarray:
    """Order of ``vectors`` along one curve; ``scale`` is the usual size of a component."""
    random = np.random.default_rng([2027, curve])
    axes = np.linalg.qr(random.normal(size=(vectors.shape[1], vectors.shape[1])))[0][:, :AXES]
    spread = np.clip(vectors @ axes / scale, -4, 4) + 4
    cells = (spread + 8 * random.random(axes.shape[1])) / 16 * ((1 << BITS) - 1)
    return hilbert_keys(cells.astype(np.int64), BITS)


def closest(queries: np.ndarray, points: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` nearest points of each query as query number, id and Euclidean distance; ties to smaller ids."""
    squares = (queries**2).sum(1)[:, None] + (points**2).sum(1) - 2 * queries @ points.T
    last = min(k, len(points)) - 1
    bound = np.partition(squares, last, axis=1)[:, last]
    # Rounding of the fast form must not decide between points at almost the same distance.
    query, point = np.nonzero(squares <= (bound + 1e-9 * (1 + np.abs(bound)))[:, None])
    exact = np.sqrt(((queries[query] - points[point]) ** 2).sum(1))
    order = np.lexsort((ids[point], exact, query))
    query, point, exact = query[order], point[order], exact[order]
    first = runs(query)
    keep = np.arange(len(query)) - np.repeat(first[:-1], np.diff(first)) < k
    return query[keep], ids[point[keep]], exact[keep]


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: not null or zero, and all components finite."""
    finite = F.forall(vector, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda v: v != 0), F.lit(False))


def _with_curve_keys(rows: DataFrame, scale: float) -> DataFrame:
    """``asks`` and ``id`` of every row once for each curve, with its key there."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                vectors = _matrix(batch.column(2))
                for curve in range(CURVES):
                    columns = [pa.array(np.full(len(vectors), curve)), pa.array(curve_keys(vectors, scale, curve))]
                    yield pa.RecordBatch.from_arrays([*columns, *batch.columns[:2]], names=["curve", "key", "asks", "id"])

    return rows.mapInArrow(compute, "curve long, key long, asks boolean, id long")


def _search_blocks(rows: DataFrame, k: int) -> DataFrame:
    """The nearest points of each query within each block of ``rows``."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, points, ids = None, np.zeros((0, 0)), np.zeros(0, np.int64)
        for batch in batches:
            blocks, asks, own = (batch.column(i).to_numpy(zero_copy_only=False) for i in range(3))
            bounds = runs(blocks * 2 + asks)
            for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
                vectors = _matrix(batch.column(3).slice(a, b - a))
                if blocks[a] != block:
                    block, points, ids = blocks[a], vectors[:0], own[:0]
                if not asks[a]:
                    points, ids = np.concatenate([points, vectors]), np.concatenate([ids, own[a:b]])
                    continue
                for at in range(0, (b - a) * bool(len(points)), _QUERIES_AT_ONCE):
                    query, found, distance = closest(vectors[at : at + _QUERIES_AT_ONCE], points, ids, k)
                    columns = [pa.array(own[a + at + query]), pa.array(found), pa.array(distance)]
                    yield pa.RecordBatch.from_arrays(columns, names=["asked", "found", "score"])

    placed = rows.select("block", "asks", "id", "vector").repartition("block").sortWithinPartitions("block", "asks", "id")
    return placed.mapInArrow(search, "asked long, found long, score double")


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    key: str = "vec_id",
    vector: str = "embedding",
    reach: int = REACH,
) -> DataFrame:
    """The ``k`` nearest ``vectors`` of every row of ``queries`` that were found, by Euclidean distance.

    Returns ``query_id``, ``rank`` (from 1), ``key`` and ``score`` (the distance in double precision); ties go to
    smaller keys, which are integers. Candidates of a query are the rows up to ``reach`` places before and after it on
    each curve, so a table of fewer rows is searched in full. The work grows in proportion to the rows; vectors without
    any structure need a reach in proportion to them as well, to keep their recall.

    Of equal vectors only those with the smallest keys can be among the nearest, so only these enter the index, and equal
    queries are searched for once. A row never finds the row with its own key. Vectors that are null, zero, not finite or of an
    unusual length take no part, nor do rows without a key.
    """

    def valid(rows: DataFrame) -> DataFrame:
        rows = rows.select(F.col(key).cast("long").alias("id"), F.col(vector).alias("vector"))
        return rows.where(F.col("id").isNotNull() & usable(F.col("vector"))).distinct()

    length = valid(vectors).select(F.mode(F.size("vector"), True)).first()[0] or 0
    right_length = F.size("vector") == length
    points = first_rows(valid(vectors).where(right_length), "vector", ["id"], k + 1).select(F.lit(False).alias("asks"), "id", "vector")
    asked = stored(valid(queries).where(right_length), "neighbour-queries")
    distinct = asked.groupBy("vector").agg(F.min("id").alias("id")).select(F.lit(True).alias("asks"), "id", "vector")
    rows = stored(points.unionByName(distinct), "neighbour-rows")
    squares = F.aggregate("vector", F.lit(0.0), lambda total, v: total + v.cast("double") * v)
    count, square = rows.agg(F.count(F.lit(1)), F.avg(squares)).first()
    scale = ((square or 1.0) / max(length, 1)) ** 0.5
    # Every curve has all rows, so places on it follow from the places in the order of all curves.
    order = with_row_number(_with_curve_keys(rows, scale), ["curve", "key", "asks", "id"], "place")
    at, last = F.col("place") % max(count, 1), max(count - 1, 0) // BLOCK_ROWS
    first_block = F.floor(F.greatest(at - reach, F.lit(0)) / BLOCK_ROWS)
    last_block = F.least(F.floor((at + reach) / BLOCK_ROWS), F.lit(last))
    own_block = F.floor(at / BLOCK_ROWS)
    near = F.when(F.col("asks"), F.sequence(first_block, last_block)).otherwise(F.array(own_block))
    blocks = order.select("asks", "id", "curve", F.explode(near).alias("part")).select(
        "asks", "id", (F.col("curve") * (last + 1) + F.col("part")).alias("block")
    )
    found = _search_blocks(blocks.join(rows, ["asks", "id"]), k + 1).groupBy("asked", "found").agg(F.min("score").alias("score"))
    nearest = first_rows(found, "asked", ["score", "found"], k + 1).drop("rank")
    askers = asked.withColumnRenamed("id", "query_id").join(distinct.select("vector", F.col("id").alias("asked")), "vector")
    answers = askers.select("query_id", "asked").join(nearest, "asked").where("query_id != found")
    return first_rows(answers.distinct(), "query_id", ["score", "found"], k).select("query_id", "rank", F.col("found").alias(key), "score")
