"""Neighbouring rows within a key, without sorting a hot key in one task.

``lag`` over ``Window.partitionBy(key)`` puts every row of a key into one task;
a key that owns a large share of the table then becomes one huge sort. Keys
with many rows are therefore windowed per (key, order range) instead, and the
first row of each range takes its predecessor from the last row of the key's
previous non-empty range. Those per-range summaries are one row per (key,
range), so even the hot key only contributes as many rows as it has ranges.
All other keys use a plain window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docfold.functions.columns import as_list
from docfold.operators.aggregate import DEFAULT_HOT_KEY_ROWS, split_hot_keys


def with_previous(
    df: DataFrame,
    keys,
    order_cols: Sequence[str],
    value_cols: Sequence[str],
    chunk: Column,
    prefix: str = "prev_",
    hot_key_rows: int | None = DEFAULT_HOT_KEY_ROWS,
) -> DataFrame:
    """Add ``prev_<c>`` for each value column: its value on the previous row of the key.

    Rows are ordered by ``order_cols`` (which must order rows uniquely within a
    key); ``chunk`` is a number that never decreases along that order, such as a
    range of the first order column. The first row of a key gets NULLs. Keys
    with at least ``hot_key_rows`` rows are windowed per chunk (None: every key).
    """
    keys = as_list(keys)
    order_cols = list(order_cols)
    value_cols = list(value_cols)
    if hot_key_rows is None:
        return _chunked_previous(df, keys, order_cols, value_cols, chunk, prefix)
    ordinary, hot = split_hot_keys(df, keys, hot_key_rows)
    w = Window.partitionBy(*keys).orderBy(*order_cols)
    plain = ordinary.withColumns({prefix + c: F.lag(c).over(w) for c in value_cols})
    if hot is None:
        return plain
    return plain.unionByName(_chunked_previous(hot, keys, order_cols, value_cols, chunk, prefix))


def _chunked_previous(df, keys, order_cols, value_cols, chunk, prefix) -> DataFrame:
    d = df.withColumn("_chunk", chunk)
    w = Window.partitionBy(*keys, "_chunk").orderBy(*order_cols)
    d = d.withColumn("_first_in_chunk", F.row_number().over(w) == 1)
    d = d.withColumns({prefix + c: F.lag(c).over(w) for c in value_cols})

    ordering = F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order_cols)])
    last = d.groupBy(*keys, "_chunk").agg(
        F.max(F.struct(ordering.alias("_ord"), F.struct(*[F.col(c) for c in value_cols]).alias("_v"))).alias("_last")
    )
    w2 = Window.partitionBy(*keys).orderBy("_chunk")
    boundary = last.select(*keys, "_chunk", F.lag(F.col("_last").getField("_v")).over(w2).alias("_before"))
    d = d.join(boundary, [*keys, "_chunk"], "left")
    d = d.withColumns(
        {
            prefix + c: F.when(F.col("_first_in_chunk"), F.col("_before").getField(c)).otherwise(F.col(prefix + c))
            for c in value_cols
        }
    )
    return d.drop("_chunk", "_first_in_chunk", "_before")


def id_chunk(order_col: str, width: int) -> Column:
    """Range of an integer order column, ``width`` values per range."""
    return F.floor(F.col(order_col) / F.lit(width))
