"""Fan rows out to timed milestones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def expand_steps(
    df: DataFrame,
    time_col: str,
    steps: int,
    every_hours: int,
    step_col: str = "step",
    at_col: str = "expected_at",
) -> DataFrame:
    """Each row with a non-NULL time gives ``steps`` rows, step k at ``time + k * every_hours``.

    ``explode(sequence(...))`` multiplies rows inside the task that holds them:
    no join and no shuffle.
    """
    base = df.where(F.col(time_col).isNotNull())
    exploded = base.withColumn(step_col, F.explode(F.sequence(F.lit(1), F.lit(steps))))
    return exploded.withColumn(
        at_col,
        F.timestamp_add("HOUR", F.col(step_col) * F.lit(every_hours), F.col(time_col)),
    )
