"""Ship type categories as a native CASE expression."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..schemas import DEFAULT_CATEGORY, SHIP_TYPE_CATEGORIES


def categorize(
    code: Column,
    mapping: Mapping[str, Sequence[str]] = SHIP_TYPE_CATEGORIES,
    default: str = DEFAULT_CATEGORY,
) -> Column:
    """Category of a ship type code compared as text; the first listed category wins.

    Codes are matched as exact strings, so labels, ``070`` or ``70.5`` fall to the default,
    as does NULL.
    """
    expr = None
    for label, codes in mapping.items():
        cond = code.isin(list(codes))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    if expr is None:
        return F.lit(default)
    return expr.otherwise(F.lit(default))
