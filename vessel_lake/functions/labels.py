"""Normalization of free-text labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize_label(text: Column) -> Column:
    """Trim U+0020 spaces at both ends (tabs stay) and lower-case; NULL stays NULL."""
    return F.lower(F.trim(text))


def destination_key(text: Column) -> Column:
    """Destination with outer white space removed, inner runs made one space, upper-cased.

    Empty results become NULL so that callers can drop them.
    """
    collapsed = F.regexp_replace(F.regexp_replace(text, r"(?U)^\s+|\s+$", ""), r"(?U)\s+", " ")
    return F.when(collapsed != "", F.upper(collapsed))
