"""Groups of linked rows: inside one task with numpy, over a whole corpus with Spark.

Near-duplicate search yields links between rows. Each task first reduces its own
links to one link per row (``local_roots``), so a group of a million copies never
leaves a task as a trillion pairs. ``connected_components`` then joins the links
of all tasks.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docfold.session import new_work_dir


def stored(spark: SparkSession, df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back.

    Cuts the lineage in a way that survives lost executors, and keeps a costly
    step from running again for each branch that uses it.
    """
    path = new_work_dir(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def local_roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For ``n`` nodes with links ``a[i] - b[i]``: the smallest node each one reaches."""
    root = np.arange(n)
    while a.size:
        ra, rb = root[a], root[b]
        apart = ra != rb
        a, b, ra, rb = a[apart], b[apart], ra[apart], rb[apart]
        np.minimum.at(root, np.maximum(ra, rb), np.minimum(ra, rb))
        while True:
            above = root[root]
            if np.array_equal(above, root):
                break
            root = above
    return root


def connected_components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """``(id, component)`` for every id in ``links(a, b)``; component is the smallest id reached.

    Alternates two steps until nothing changes: link all larger neighbours of an
    id to its smallest neighbour, then link an id's smaller neighbours to the
    smallest of them. Each round is written to the shared folder, and the number
    of rounds grows with the logarithm of the largest group. Ids that are only
    linked to themselves, and null ids, are left out.
    """
    edges = stored(
        spark,
        links.where("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(),
        "links",
    )
    before = None
    while True:
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if state == before or state[0] == 0:
            break
        before = state
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        low = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.where("v > u").join(low, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        low = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(low, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = stored(spark, small.unionByName(low.withColumnRenamed("m", "v")).distinct(), "links")
    stars = edges.select(F.col("u").alias("id"), F.col("v").alias("component"))
    return stars.unionByName(edges.select(F.col("v").alias("id"), F.col("v").alias("component")).distinct())
