"""Top-k reports: a global ordering cut to k rows, then ranked.

``orderBy(...).limit(k)`` plans as ``TakeOrderedAndProject``: each task keeps its
own k best rows and only those reach the final merge, so the sort never sees
the whole table in one place. Ranks are then assigned over at most k rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def newest_rows(df: DataFrame, id_col: str, n: int) -> DataFrame:
    """The ``n`` rows with the largest id, newest first."""
    return df.orderBy(F.col(id_col).desc()).limit(n)


def head_rows(df: DataFrame, order_col: str, n: int | None) -> DataFrame:
    """The first ``n`` rows by ascending order column, or all of them when ``n`` is None."""
    ordered = df.orderBy(F.col(order_col).asc())
    return ordered if n is None else ordered.limit(n)


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows by ``order`` with a gap-free 1-based rank."""
    best = df.orderBy(*order).limit(k)
    return best.select(F.row_number().over(Window.orderBy(*order)).alias(rank_col), *best.columns)
