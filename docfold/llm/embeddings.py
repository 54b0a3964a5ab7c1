"""Near-duplicate vectors by cosine similarity.

Vectors are compared tile by tile as 8-bit integers, with one matrix product for
each tile. Every vector carries the exact length of its rounding error, which
bounds how far an integer product can be from the true cosine. Only pairs that
the bound can't rule out are computed again in double precision, so the links
are those of a full double-precision comparison.

Which tiles meet: vectors are dealt to the nearest of a number of centres that
grows with the table. A vector visits another centre's tile only if the triangle
inequality for angles allows a link with a member of it. Clustered vectors thus
meet few tiles. Vectors without any cluster structure meet them all, and the work
then grows with the square of their number.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType

from docfold.llm.links import connected_components, local_roots, stored

TILE_ROWS = 8192
STRIP_ROWS = 256
# Vectors that a task holds at once beside its input, however many tiles they visit or pairs they are in.
HELD_ROWS = 20_000
# Above the rounding of float32 arithmetic on unit vectors.
SLACK = 1e-5


def _matrix(column: pd.Series) -> np.ndarray:
    return np.stack(column.to_numpy()).astype(np.float64) if len(column) else np.zeros((0, 1))


def _unit(x: np.ndarray) -> np.ndarray:
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def quantise(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(codes, scale, error): ``unit = codes * scale + e`` with codes in -127..127 and ``|e| = error``."""
    scale = np.abs(unit).max(axis=1) / 127
    codes = np.rint(unit / scale[:, None]).astype(np.int8)
    error = np.linalg.norm(unit - codes * scale[:, None], axis=1)
    return codes, scale, error


def tile_links(left: np.ndarray, right: np.ndarray, threshold: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs of the unit vectors of two tiles with a cosine of ``threshold`` or more."""
    lc, ls, le = quantise(left)
    rc, rs, re = quantise(right)
    # Sums of integer products stay exact in float32 up to 2**24.
    kind = np.float32 if 127 * 127 * left.shape[1] < 2**24 else np.float64
    turned = np.ascontiguousarray(rc.T.astype(kind))
    # |x.y - x'.y'| <= |ex| |y| + |x'| |ey|, with |y| = 1 and |x'| <= 1 + |ex|.
    slack = le + (1 + le) * re.max() + SLACK
    least = ((threshold - slack) / (ls * np.where(threshold - slack > 0, rs.max(), rs.min()))).astype(kind)
    for at in range(0, len(left), STRIP_ROWS):
        strip = slice(at, at + STRIP_ROWS)
        product = lc[strip].astype(kind) @ turned
        i, j = np.nonzero(product >= least[strip, None])
        near = product[i, j] * ls[strip][i] * rs[j] >= threshold - (le[strip][i] + (1 + le[strip][i]) * re[j] + SLACK)
        i, j = i[near] + at, j[near]
        for part in range(0, len(i), HELD_ROWS):
            a, b = i[part : part + HELD_ROWS], j[part : part + HELD_ROWS]
            exact = np.einsum("ij,ij->i", left[a], right[b]) >= threshold
            yield a[exact], b[exact]


def _compare(rows: pd.DataFrame, threshold: float) -> pd.DataFrame:
    """Per vector of a tile pair: how many others it links with, and one of the group it belongs to."""
    same = rows["lo"].iat[0] == rows["hi"].iat[0]
    rows = rows.sort_values("id", ignore_index=True)
    unit, ids, weight = _unit(_matrix(rows["embedding"])), rows["id"].to_numpy(), rows["copies"].to_numpy()
    first = rows["tile"].to_numpy() == rows["lo"].iat[0]
    left = np.flatnonzero(first)
    right = left if same else np.flatnonzero(~first)
    links, root = np.zeros(len(rows), np.int64), np.arange(len(rows))
    if len(left) and len(right):
        for a, b in tile_links(unit[left], unit[right], threshold):
            a, b = left[a], right[b]
            if same:
                a, b = a[a != b], b[a != b]
            links += np.bincount(a, weight[b], len(rows)).astype(np.int64)
            if not same:
                links += np.bincount(b, weight[a], len(rows)).astype(np.int64)
            moved = np.flatnonzero(root != np.arange(len(rows)))
            root = local_roots(len(rows), np.concatenate([a, moved]), np.concatenate([b, root[moved]]))
    linked = np.flatnonzero(links)
    return pd.DataFrame({"a": ids[linked], "b": ids[root[linked]], "links": links[linked]})


def cosine_groups(
    spark: SparkSession,
    vectors: DataFrame,
    threshold: float = 0.95,
    id_col: str = "vec_id",
    embedding: str = "embedding",
) -> DataFrame:
    """``(id, n_links, component)`` for each row of ``vectors``.

    ``n_links`` counts the other vectors at a cosine of ``threshold`` (above 0) or
    more, and ``component`` is the smallest id reachable over such links. Vectors
    that are null, empty, all zero, or hold a null or non-finite component link
    with nothing; so do vectors of another length. Equal vectors are compared
    once and counted with their copies; repeated rows of one id are one vector. A
    row without an id has no component and isn't counted by others.
    """
    # Single precision is kept while vectors are moved; all arithmetic is in double precision.
    kind = "array<float>" if vectors.schema[embedding].dataType == ArrayType(FloatType()) else "array<double>"
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(embedding).cast(kind).alias("embedding"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.col("id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0)
    classes = rows.where(usable).groupBy("embedding").agg(F.min("id").alias("first"), F.countDistinct("id").alias("copies"))
    classes = stored(spark, classes, "vectors")
    measured = None
    for width in [r[0] for r in classes.select(F.size("embedding")).distinct().sort(F.size("embedding")).collect()]:
        part = _linked_classes(spark, classes.where(F.size("embedding") == width), width, threshold)
        measured = part if measured is None else measured.unionByName(part)
    if measured is None:
        return rows.select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component"))
    measured = stored(spark, measured, "vector-links")
    groups = connected_components(spark, measured.select("a", "b"))
    counts = measured.groupBy(F.col("a").alias("first")).agg(F.sum("links").alias("links"))
    named = (
        classes.join(counts, "first", "left")
        .join(groups.withColumnRenamed("id", "first"), "first", "left")
        .select(
            F.xxhash64("embedding").alias("hash"),
            F.col("embedding").alias("class"),
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "first").alias("component"),
        )
    )
    rows = rows.withColumn("usable", F.coalesce(usable, F.lit(False))).withColumn("hash", F.xxhash64("embedding"))
    same = (rows.hash == named.hash) & rows.usable & (rows.embedding == named["class"])
    return rows.join(named, same, "left").select(
        "id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component", "id").alias("component"),
    )


def _linked_classes(spark: SparkSession, classes: DataFrame, width: int, threshold: float) -> DataFrame:
    """``(a, b, links)`` for the distinct vectors of one length."""
    count = classes.count()
    centres = _unit(_matrix(classes.sort(F.xxhash64("first")).limit(max(1, math.ceil(count / TILE_ROWS))).toPandas()["embedding"]))
    reach = math.acos(min(1.0, threshold)) + 1e-6

    def angles(batch: pd.DataFrame) -> np.ndarray:
        return np.arccos(np.clip(_unit(_matrix(batch["embedding"])) @ centres.T, -1, 1))

    def nearest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                apart = angles(batch)
                yield pd.DataFrame({"cell": apart.argmin(axis=1), "angle": apart.min(axis=1)})

    # One row for each centre: how many vectors it has, and the angle of the farthest.
    cells = classes.mapInPandas(nearest, "cell int, angle double").groupBy("cell").agg(F.count("*").alias("n"), F.max("angle").alias("radius"))
    cells = cells.toPandas().set_index("cell").sort_index()
    parts = np.ones(len(centres), np.int64)
    parts[cells.index] = np.ceil(cells["n"] / TILE_ROWS)
    radius = np.full(len(centres), -np.inf)
    radius[cells.index] = cells["radius"]
    start = np.concatenate([[0], np.cumsum(parts)])
    cell_of = np.repeat(np.arange(len(centres)), parts)

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                apart = angles(batch)
                cell = apart.argmin(axis=1)
                # Tiles of one centre are dealt by a multiplicative hash of the id.
                spread = (batch["first"].to_numpy().astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(33)
                tile = start[cell] + (spread % parts[cell].astype(np.uint64)).astype(np.int64)
                may = apart <= radius[None, :] + reach
                may[np.arange(len(batch)), cell] = True
                rows, others = np.nonzero(may[:, cell_of])
                for at in range(0, len(rows), HELD_ROWS):
                    row, other = rows[at : at + HELD_ROWS], others[at : at + HELD_ROWS]
                    yield pd.DataFrame(
                        {
                            "lo": np.minimum(tile[row], other),
                            "hi": np.maximum(tile[row], other),
                            "tile": tile[row],
                            "id": batch["first"].to_numpy()[row],
                            "copies": batch["copies"].to_numpy()[row],
                            "embedding": batch["embedding"].to_numpy()[row],
                        }
                    )

    kind = classes.schema["embedding"].dataType.simpleString()
    dealt = classes.mapInPandas(deal, f"lo int, hi int, tile int, id long, copies long, embedding {kind}")
    return dealt.groupBy("lo", "hi").applyInPandas(lambda rows: _compare(rows, threshold), "a long, b long, links long")


def near_duplicate_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Every vector with its number of near-duplicates (cosine 0.95 or more), its group, and whether to keep it."""
    groups = cosine_groups(spark, spark.read.parquet(f"{root}/embeddings.parquet"), 0.95)
    return groups.select(
        F.col("id").alias("vec_id"),
        "n_links",
        F.col("component").alias("component_id"),
        F.coalesce(F.col("id") == F.col("component"), F.lit(False)).alias("kept"),
    )
