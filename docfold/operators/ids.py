"""Consecutive ids and cohorts, computed without funnelling rows through one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Rows per order range that one window task numbers in assign_ids.
DEFAULT_ROWS_PER_RANGE = 1_000_000


def assign_ids(
    df: DataFrame,
    order_col: str,
    id_col: str = "row_id",
    start: int = 1,
    ranges: int | None = None,
    rows_per_range: int = DEFAULT_ROWS_PER_RANGE,
) -> DataFrame:
    """Number rows consecutively by a numeric ``order_col``, like an identity column.

    The id is ``start`` plus the number of rows with a smaller order value, so ids
    have no gaps or repeats when the order values are distinct. The order span is
    cut into equal ranges, by default one per ``rows_per_range`` rows; each range
    is numbered by its own window task, and a running total over the per-range
    counts shifts each range into place. That table has one row per range, a
    bound fixed before it is broadcast. An unpartitioned window would run in a
    single task.
    """
    o = F.col(order_col)
    bounds = df.agg(F.min(o).alias("lo"), F.max(o).alias("hi"), F.count(o).alias("n")).first()
    if bounds is None or bounds["lo"] is None:
        return df.withColumn(id_col, F.lit(None).cast("bigint")).limit(0)
    lo, hi = int(bounds["lo"]), int(bounds["hi"])
    ranges = ranges or max(1, -(-int(bounds["n"]) // rows_per_range))
    width = max(1, -(-(hi - lo + 1) // ranges))
    bucketed = df.withColumn("_range", F.floor((o - F.lit(lo)) / F.lit(width)).cast("bigint"))
    sizes = bucketed.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_range",
        (F.sum("_n").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1))).alias("_before"),
    ).fillna(0, subset=["_before"])
    numbered = bucketed.withColumn("_rn", F.row_number().over(Window.partitionBy("_range").orderBy(o)))
    return (
        numbered.join(F.broadcast(offsets), "_range")
        .withColumn(id_col, (F.col("_before") + F.col("_rn") + F.lit(start - 1)).cast("bigint"))
        .drop("_range", "_rn", "_before")
    )


def bucket_of(c, modulus: int):
    """Cohort by integer remainder; the remainder keeps the sign of the value (``%``)."""
    return F.col(c) % F.lit(modulus) if isinstance(c, str) else c % F.lit(modulus)


def number_within(
    df: DataFrame, group: str, order_col: str, out: str, ranges: int | None = None, rows_per_range: int = DEFAULT_ROWS_PER_RANGE
) -> DataFrame:
    """Number the rows of each ``group`` from 1, by a numeric ``order_col`` without NULLs.

    A group may hold most rows, so it is numbered in ranges of the order column,
    each shifted by the group's rows in earlier ranges. Ties get arbitrary numbers.
    """
    o = F.col(order_col)
    lo, hi, n = df.agg(F.min(o), F.max(o), F.count(F.lit(1))).first()
    if not n:
        return df.withColumn(out, F.lit(None).cast("bigint"))
    width = max(1, -(-(int(hi) - int(lo) + 1) // (ranges or max(1, -(-n // rows_per_range)))))
    parts = df.withColumn("_range", F.floor((o - F.lit(int(lo))) / F.lit(width)).cast("bigint"))
    sizes = parts.groupBy(group, "_range").agg(F.count(F.lit(1)).alias("_n"))
    upto = Window.partitionBy(group).orderBy("_range")
    sizes = sizes.select(group, "_range", (F.sum("_n").over(upto) - F.col("_n")).alias("_before"))
    row = F.row_number().over(Window.partitionBy(group, "_range").orderBy(o))
    return parts.withColumn("_row", row).join(sizes, [group, "_range"]).withColumn(
        out, F.col("_before") + F.col("_row")
    ).drop("_range", "_row", "_before")


def unused_numbers(
    requests: DataFrame, taken: DataFrame, group: str, order_col: str, number: str, out: str, block: int = 100_000
) -> DataFrame:
    """Give each row of ``requests`` the lowest number from 1 up that its ``group`` hasn't used yet, in order.

    ``taken`` holds the used values of ``number``; repeats and values below 1 don't
    matter. The k-th request of a group gets k plus the used numbers below its own. A
    run of used numbers counts as one gap between free ones, so a block of requests
    meets only the gaps within it and the sum of those before, whatever a group holds.
    """
    used = taken.select(group, F.col(number).cast("bigint").alias("_u")).where("_u >= 1").distinct()
    used = number_within(used, group, "_u", "_place")
    # Before the j-th used number u lie u - j free ones.
    gaps = used.groupBy(group, (F.col("_u") - F.col("_place") + 1).alias("_key")).agg(F.count(F.lit(1)).alias("_used"))
    ranked = number_within(requests, group, order_col, "_key")
    events = ranked.withColumn("_used", F.lit(0).cast("bigint")).withColumn("_asks", F.lit(1))
    events = events.unionByName(gaps.withColumn("_asks", F.lit(0)), allowMissingColumns=True)
    events = events.withColumn("_block", F.floor(F.col("_key") / block))
    sums = events.groupBy(group, "_block").agg(F.sum("_used").alias("_n"))
    upto = Window.partitionBy(group).orderBy("_block")
    sums = sums.select(group, "_block", (F.sum("_n").over(upto) - F.col("_n")).alias("_earlier"))
    here = F.sum("_used").over(Window.partitionBy(group, "_block").orderBy("_key", "_asks"))
    found = events.withColumn("_here", here).where("_asks = 1").join(sums, [group, "_block"])
    return found.withColumn(out, F.col("_key") + F.col("_earlier") + F.col("_here")).drop(
        "_key", "_used", "_asks", "_block", "_earlier", "_here"
    )
