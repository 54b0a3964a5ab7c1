"""Small helpers for turning names into Columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_col(c) -> Column:
    """A Column from a Column or a column name."""
    return c if isinstance(c, Column) else F.col(c)


def as_list(x) -> list:
    """A list from a single name or a sequence of names."""
    if x is None:
        return []
    if isinstance(x, (str, Column)):
        return [x]
    return list(x)
