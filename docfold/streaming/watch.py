"""Push queries: follow a changelog folder and stop after the first matching changes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession

from docfold.streaming import runner


def watch_changes(
    spark: SparkSession,
    changelog: str,
    schema: str,
    predicate: Column,
    n: int,
    work: str,
) -> DataFrame:
    """The first ``n`` changelog records matching ``predicate``, as they were appended.

    A stateless stream over the changelog folder (every file below it), in
    append mode, where ``limit`` is allowed; the matches land in ``<work>/watched``.
    """
    changes = spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(changelog)
    runner.run_to_end(
        changes.where(predicate).limit(n),
        f"{work}/_checkpoints/watch",
        output_mode="append",
        path=f"{work}/watched",
    )
    return spark.read.schema(schema).parquet(f"{work}/watched")
