"""Table layouts and typed appends."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def write_clustered(df: DataFrame, path: str, time_col: str, id_col: str, num_files: int) -> None:
    """Write ``df`` so that each file covers its own range of ``time_col``.

    Rows are range-partitioned on time alone — Spark samples it to pick the
    boundaries — so rows of one time share a file. They are sorted by (time, id)
    within each file, so files cover non-overlapping
    time ranges and Parquet's min/max statistics let a time-range read skip the
    files and row groups outside it. This replaces the (time, id) indexes of the
    source database.
    """
    (
        df.repartitionByRange(num_files, F.col(time_col))
        .sortWithinPartitions(time_col, id_col)
        .write.parquet(path)
    )


def append_rows(df: DataFrame, path: str, schema: StructType) -> None:
    """Append rows to a typed table, cast to its schema; missing nullable columns are NULL."""
    present = set(df.columns)
    cols = [
        (F.col(f.name) if f.name in present else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in schema.fields
    ]
    df.select(*cols).write.mode("append").parquet(path)
