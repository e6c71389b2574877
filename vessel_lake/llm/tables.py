"""Intermediate tables in the shared folder, and joins that broadcast only what was counted."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import scratch_dir

BROADCAST_ROWS = 500_000


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a result to the shared folder once and read it back, so that later steps and retries reuse it."""
    path = scratch_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """Mark a stored table of short rows for broadcast if it has at most ``rows``; larger ones are shuffled."""
    return F.broadcast(df) if df.count() <= rows else df


def without(docs: DataFrame, dropped: DataFrame, key: str) -> DataFrame:
    """``docs`` less the rows whose ``key`` is in ``dropped``. Texts stay in place if ``dropped`` is small."""
    return docs.join(broadcast_if_small(stored(dropped.select(key), "dropped")), key, "left_anti").select(docs.columns)


def first_rows(rows: DataFrame, by: str, order: Sequence[str | Column], most: int) -> DataFrame:
    """The first ``most`` rows of each group with their ``rank`` from 1; larger groups are cut before they are shuffled."""
    window = Window.partitionBy(by).orderBy(*order)
    return rows.withColumn("rank", F.row_number().over(window)).where(F.col("rank") <= most)
