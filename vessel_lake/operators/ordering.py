"""Exact global numbering, grouped running totals and nearest-rank quantiles.

A single ``row_number()`` over an unpartitioned window sends every row to one task, and a
window per group sends a hot group to one task. These operators range-partition on the
full ordering instead, so every task holds about the same number of rows whatever the key
skew, then stitch partitions together with a table of per-partition totals whose size is
bounded by the partition count (plus the group count for grouped totals).
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpoint_dir
from .scalar import with_scalar

_PID = "_range_part"


def _partitions(df: DataFrame, num_partitions: int | None) -> int:
    if num_partitions:
        return num_partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _ranged(df: DataFrame, order: Sequence[Column], num_partitions: int | None) -> DataFrame:
    """Range-partition on ``order`` and materialize, so partition ids are fixed for reuse."""
    checkpoint_dir(df.sparkSession)
    n = _partitions(df, num_partitions)
    return df.repartitionByRange(n, *order).withColumn(_PID, F.spark_partition_id()).checkpoint(eager=True)


def with_row_number(
    df: DataFrame, order_by: Sequence[str], name: str, num_partitions: int | None = None
) -> DataFrame:
    """Append ``name``: 0 to n-1 in ascending ``order_by`` order, NULLs first, no gaps.

    The order must be total (a unique key) for the numbers to repeat across runs.
    """
    order = [F.col(c).asc_nulls_first() for c in order_by]
    ranged = _ranged(df, order, num_partitions).sortWithinPartitions(*order)
    local = ranged.withColumn(
        "_local", F.monotonically_increasing_id() - F.shiftleft(F.col(_PID).cast("long"), 33)
    )
    counts = ranged.groupBy(_PID).agg(F.count(F.lit(1)).alias("_rows"))
    offsets = counts.withColumn(
        "_offset",
        F.coalesce(F.sum("_rows").over(Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    ).select(_PID, "_offset")
    # One row per range partition: the broadcast side is bounded by the partition count.
    out = local.join(F.broadcast(offsets), _PID).withColumn(name, F.col("_offset") + F.col("_local"))
    return out.drop(_PID, "_local", "_offset")


def grouped_running_total(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[str],
    weight: str,
    name: str,
    num_partitions: int | None = None,
) -> DataFrame:
    """Append ``name``: the sum of ``weight`` over rows of the same group up to this row.

    Rows are ordered by ``order_by`` ascending, NULLs first; the order must be total within
    a group. A group larger than a partition is spread over several partitions.
    """
    order = [F.col(c).asc_nulls_first() for c in [*group_cols, *order_by]]
    ranged = _ranged(df, order, num_partitions)
    in_part = Window.partitionBy(_PID, *group_cols).orderBy(*[F.col(c).asc_nulls_first() for c in order_by])
    local = ranged.withColumn("_local_sum", F.sum(weight).over(in_part.rowsBetween(Window.unboundedPreceding, 0)))
    totals = ranged.groupBy(_PID, *group_cols).agg(F.sum(weight).alias("_part_sum"))
    # At most one row per (partition, group) pair: a group's rows here number at most the partitions.
    before = Window.partitionBy(*group_cols).orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.withColumn("_offset", F.coalesce(F.sum("_part_sum").over(before), F.lit(0))).drop("_part_sum")
    cond = [local[_PID] == offsets[_PID]] + [local[c].eqNullSafe(offsets[c]) for c in group_cols]
    out = local.join(offsets, cond).select(local["*"], offsets["_offset"])
    out = out.withColumn(name, F.col("_offset") + F.col("_local_sum"))
    return out.drop(_PID, "_local_sum", "_offset")


def nearest_rank_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value: str,
    probabilities: dict[str, float],
    count_name: str | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Exact nearest-rank quantiles of ``value`` per group (NULL values ignored).

    For each probability p the result is the smallest v such that at least ceil(p x n) of
    the group's n values are at most v. Values are first counted per distinct value (a
    map-side combined aggregate), then ranked with a distributed running total, so no
    group is ever gathered into one task.
    """
    vals = df.where(F.col(value).isNotNull())
    hist = vals.groupBy(*group_cols, value).agg(F.count(F.lit(1)).alias("_w"))
    ranked = grouped_running_total(hist, group_cols, [value], "_w", "_cum", num_partitions)
    sizes = hist.groupBy(*group_cols).agg(F.sum("_w").alias("_n"))
    cond = [ranked[c].eqNullSafe(sizes[c]) for c in group_cols]
    joined = ranked.join(sizes, cond).select(ranked["*"], sizes["_n"]) if group_cols else with_scalar(ranked, sizes)
    aggs = []
    for out_name, p in probabilities.items():
        exact = F.lit(Decimal(str(p))).cast("decimal(20,10)")
        target = F.greatest(F.ceil(exact * F.col("_n")), F.lit(1))
        aggs.append(F.min(F.when(F.col("_cum") >= target, F.col(value))).alias(out_name))
    if count_name:
        aggs.insert(0, F.first("_n").alias(count_name))
    return joined.groupBy(*group_cols).agg(*aggs)
