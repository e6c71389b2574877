"""Per-entity sequence steps (previous row, running counts) that tolerate a hot entity.

A window partitioned by an entity alone sends all of one entity's rows to one task; the
default radio id carries about a tenth of all reports. These operators partition by
(entity, time bucket) instead, and link each bucket to the previous non-empty bucket of
the same entity through a summary table with one row per (entity, bucket). Entity and bucket form one
struct, in which NULLs are equal, so the window and the join with the summary share one shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

_BUCKET = "_seq_bucket"


def _bucket_of(entity_cols: Sequence[str], bucket: Column) -> Column:
    return F.struct(*[F.col(c).alias(f"entity_{i}") for i, c in enumerate(entity_cols)], bucket.alias("bucket"))


def _buckets_in_order(entity_cols: Sequence[str]) -> WindowSpec:
    """Buckets of one entity, over a summary with one row for each."""
    return Window.partitionBy(*[F.col(_BUCKET)[f"entity_{i}"] for i in range(len(entity_cols))]).orderBy(F.col(_BUCKET)["bucket"])


def with_previous(
    df: DataFrame,
    entity_cols: Sequence[str],
    order_by: Sequence[str],
    carry: Sequence[str],
    bucket: Column,
    prefix: str = "prev_",
) -> DataFrame:
    """Append ``prefix + c`` for each column of ``order_by`` and ``carry``: the previous row's value.

    Rows are ordered by ``order_by`` ascending, NULLs first, within each entity; the first
    row of an entity gets NULLs. ``bucket`` must not decrease along that order (for example
    the hour of a timestamp that leads ``order_by``).
    """
    cols = list(dict.fromkeys([*order_by, *carry]))
    order = [F.col(c).asc_nulls_first() for c in order_by]
    b = df.withColumn(_BUCKET, _bucket_of(entity_cols, bucket))
    in_bucket = Window.partitionBy(_BUCKET).orderBy(*order)
    b = b.withColumn("_seq_first", F.row_number().over(in_bucket) == 1)
    for c in cols:
        b = b.withColumn(prefix + c, F.lag(c).over(in_bucket))
    last = b.groupBy(_BUCKET).agg(F.max(F.struct(*[F.col(c) for c in cols])).alias("_seq_last"))
    prev_bucket = _buckets_in_order(entity_cols)
    links = last.withColumn("_seq_prev", F.lag("_seq_last").over(prev_bucket)).drop("_seq_last")
    out = b.join(links, _BUCKET, "left")
    for c in cols:
        out = out.withColumn(
            prefix + c, F.when(F.col("_seq_first"), F.col("_seq_prev")[c]).otherwise(F.col(prefix + c))
        )
    return out.drop(_BUCKET, "_seq_first", "_seq_prev")


def running_totals(
    df: DataFrame, entity_cols: Sequence[str], order_by: Sequence[str], totals: dict[str, Column], bucket: Column
) -> DataFrame:
    """Append, for each entry of ``totals``, the sum of its integer column over the entity's rows up to this one.

    Rows with equal ``order_by`` count together. ``bucket`` must not decrease along that order.
    """
    b = df.withColumn(_BUCKET, _bucket_of(entity_cols, bucket)).withColumns({f"_seq_{n}": c.cast("long") for n, c in totals.items()})
    order = [F.col(c).asc_nulls_first() for c in order_by]
    upto = Window.partitionBy(_BUCKET).orderBy(*order).rangeBetween(Window.unboundedPreceding, 0)
    sums = b.groupBy(_BUCKET).agg(*[F.sum(f"_seq_{n}").alias(f"_seq_{n}") for n in totals])
    before = _buckets_in_order(entity_cols).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select(_BUCKET, *[F.sum(f"_seq_{n}").over(before).alias(f"_seq_before_{n}") for n in totals])
    b = b.withColumns({f"_seq_{n}": F.sum(f"_seq_{n}").over(upto) for n in totals})
    out = b.join(offsets, _BUCKET, "left")
    out = out.withColumns({n: F.coalesce(f"_seq_before_{n}", F.lit(0)) + F.col(f"_seq_{n}") for n in totals})
    return out.drop(_BUCKET, *[f"_seq_{n}" for n in totals], *[f"_seq_before_{n}" for n in totals])


def running_count(
    df: DataFrame, entity_cols: Sequence[str], order_by: str, flag: str, bucket: Column, name: str
) -> DataFrame:
    """Append ``name``: the number of true ``flag`` rows of the entity with ``order_by`` at most this row's."""
    return running_totals(df, entity_cols, [order_by], {name: F.col(flag)}, bucket)


def with_last_known(
    df: DataFrame, entity_cols: Sequence[str], order_by: Sequence[str], columns: Sequence[str], bucket: Column
) -> DataFrame:
    """Fill each NULL in ``columns`` with the entity's last value before the row, if it had any.

    ``order_by`` must be a total order within an entity, and ``bucket`` must not decrease along it.
    """
    b = df.withColumn(_BUCKET, _bucket_of(entity_cols, bucket))
    order = [F.col(c).asc_nulls_first() for c in order_by]
    place = F.struct(*order_by)
    last = b.groupBy(_BUCKET).agg(
        *[F.max_by(c, F.when(F.col(c).isNotNull(), place)).alias(f"_seq_{c}") for c in columns]
    )
    before = _buckets_in_order(entity_cols).rowsBetween(Window.unboundedPreceding, -1)
    links = last.select(_BUCKET, *[F.last(f"_seq_{c}", True).over(before).alias(f"_seq_{c}") for c in columns])
    upto = Window.partitionBy(_BUCKET).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    b = b.withColumns({c: F.last(c, True).over(upto) for c in columns})
    out = b.join(links, _BUCKET, "left")
    out = out.withColumns({c: F.coalesce(c, f"_seq_{c}") for c in columns})
    return out.drop(_BUCKET, *[f"_seq_{c}" for c in columns])
