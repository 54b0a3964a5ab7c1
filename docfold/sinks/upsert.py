"""Replace-whole-document upserts as a DataFrame operation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docfold.functions.columns import as_list


def latest_change(changes: DataFrame, keys, order_col: str) -> DataFrame:
    """The last change per key by ``order_col``, whole (NULL fields included)."""
    keys = as_list(keys)
    others = [c for c in changes.columns if c not in keys and c != order_col]
    newest = changes.groupBy(*keys).agg(
        F.max(F.struct(F.col(order_col), *[F.col(c) for c in others])).alias("_c")
    )
    return newest.select(*keys, *[F.col("_c").getField(c).alias(c) for c in [order_col, *others]])


def upsert_by_key(
    target: DataFrame,
    changes: DataFrame,
    keys: Sequence[str] | str,
    order_col: str | None = None,
) -> DataFrame:
    """Target rows replaced or added by key from ``changes``; a change replaces the whole row.

    With ``order_col`` only the last change per key counts (and that column is
    dropped); without it, ``changes`` must hold one row per key. One shuffle on
    the key for the anti-join, none for the union.
    """
    keys = as_list(keys)
    if order_col is not None:
        changes = latest_change(changes, keys, order_col).drop(order_col)
    untouched = target.join(changes.select(*keys), keys, "left_anti")
    return untouched.unionByName(changes.select(*target.columns))
