"""Reading source tables, whole or by increasing id."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A Parquet table ``<root>/<name>.parquet``."""
    return spark.read.parquet(table_path(root, name))


def id_range(id_col: str, after=None, until=None):
    """``after < id <= until``; a NULL bound is open."""
    cond = F.lit(True)
    if after is not None:
        cond = cond & (F.col(id_col) > F.lit(after))
    if until is not None:
        cond = cond & (F.col(id_col) <= F.lit(until))
    return cond


def incremental_scan(df: DataFrame, id_col: str, after=None, until=None) -> DataFrame:
    """Rows whose increasing id lies above the saved mark and at or below ``until``.

    The predicate reaches the Parquet scan (or the database, for JDBC) as a
    pushed filter, so row groups below the mark are skipped by their statistics.
    Chaining calls with the ``until`` of one as the ``after`` of the next returns
    every row exactly once.
    """
    return df.where(id_range(id_col, after, until))


def read_jdbc_increment(
    spark: SparkSession,
    url: str,
    table: str,
    id_col: str,
    after: int | None,
    until: int,
    num_partitions: int = 8,
    properties: dict | None = None,
) -> DataFrame:
    """An id range of a database table, read in parallel slices of the id span.

    The bounds only split the read into ``num_partitions`` queries; the filter
    decides which rows come back. Times are read zone-free.
    """
    lower = (after or 0) + 1
    opts = {"preferTimestampNTZ": "true", **(properties or {})}
    df = spark.read.jdbc(
        url,
        table,
        column=id_col,
        lowerBound=lower,
        upperBound=max(until, lower),
        numPartitions=num_partitions,
        properties=opts,
    )
    return incremental_scan(df, id_col, after, until)
