"""Follow growing source tables: one running job that keeps polling them and appends their new rows to JSON logs.

A row counts as new if the log doesn't hold its id yet, in whatever order rows become
visible. Above the highest logged id that is sure. At or below it, a row may have
committed late or be a copy, so only those ids are looked up, in the part of the log
that covers their range. Ids that never come hold nothing up.

The log itself is the progress: a batch is staged, then moved into the log in one step.
After a stop at any point, or with a lost checkpoint, rows are read again, found in the
log and left out.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from docfold import fs
from docfold.sources.ingest import RANGE_PREFIX, log_records, read_log, saved_mark
from docfold.streaming import runner

POLL_EVERY = "5 seconds"


def append_new(rows: DataFrame, table: str, id_col: str, log_root: str) -> int:
    """Append the rows whose id the table's log lacks; returns how many. Rows without an id are left out.

    Of several rows with one id, one is logged.
    """
    spark = rows.sparkSession
    log_dir = f"{log_root.rstrip('/')}/{table}"
    mark = saved_mark(spark, log_dir)
    # Each file of the log covers a narrow range of ids, which later lookups skip by.
    rows = rows.where(F.col(id_col).isNotNull()).repartitionByRange(id_col).persist()
    try:
        new = rows
        if mark is not None:
            below = rows.where(F.col(id_col) <= mark)
            low, high = below.agg(F.min(id_col), F.max(id_col)).first()
            if low is not None:
                logged = read_log(spark, log_dir).where(F.col("source_id").between(low, high))
                late = below.join(logged.select(F.col("source_id").alias(id_col)), id_col, "left_anti")
                new = rows.where(F.col(id_col) > mark).unionByName(late)
        staging = f"{log_root.rstrip('/')}/_staging/{table}-{uuid.uuid4().hex}"
        log_records(new, table, id_col).write.parquet(staging)
        count, top = spark.read.parquet(staging).agg(F.count("*"), F.max("source_id")).first()
        if not count:
            fs.delete(spark, staging)
            return 0
        target = f"{log_dir}/{RANGE_PREFIX}{max(int(top), mark or 0):020d}-{uuid.uuid4().hex[:8]}"
        if not fs.rename(spark, staging, target):
            raise OSError(f"could not move {staging} to {target}")
        return count
    finally:
        rows.unpersist()


def follow_tables(
    spark: SparkSession, sources: Mapping[str, tuple[str, str]], log_root: str, every: str = POLL_EVERY
) -> list[StreamingQuery]:
    """Start polling ``sources`` (``name -> (Parquet path, id column)``) into ``<log_root>/<name>``.

    New files are picked up ``every`` so often until the queries are stopped. Called
    again with the same ``log_root``, they go on where they stopped.
    """
    queries = []
    for name, (path, id_col) in sources.items():
        rows = spark.readStream.schema(spark.read.parquet(path).schema).parquet(fs.stream_source_path(spark, path))

        def append(batch: DataFrame, _: int, name: str = name, id_col: str = id_col) -> None:
            append_new(batch, name, id_col, log_root)

        queries.append(
            runner.start(
                rows,
                f"{log_root.rstrip('/')}/_checkpoints/{name}",
                foreach_batch=append,
                output_mode="append",
                trigger={"processingTime": every},
            )
        )
    return queries


def catch_up(queries: list[StreamingQuery]) -> None:
    """Wait until the queries have read all that is there now, and raise what made one fail."""
    for q in queries:
        q.processAllAvailable()
