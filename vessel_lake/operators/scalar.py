"""Attach a one-row aggregate to every row of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_scalar(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Append the columns of a single-row aggregate (a global ``agg``) to every row.

    The right side is one row by construction, so it is broadcast; this is the plan Spark
    uses for an uncorrelated scalar subquery.
    """
    return df.join(F.broadcast(one_row), F.lit(True), "inner")
