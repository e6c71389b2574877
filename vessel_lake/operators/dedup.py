"""Keyed duplicate removal with a repeatable survivor."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def keep_first_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """One row per ``keys`` (NULL equal to NULL): the first by ``order_by`` ascending, NULLs first.

    Planned as one shuffle on the keys; Spark adds a group limit on both sides of it, so
    only the leading row of each key per map task crosses the network.
    """
    order = [F.col(c).asc_nulls_first() for c in order_by]
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_survivor_rank", F.row_number().over(w)).where("_survivor_rank = 1").drop("_survivor_rank")
