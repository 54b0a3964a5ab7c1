"""A Merkle manifest of a dataset: one digest for the whole table, and for each row a short proof that it belongs.

Each row's digest is a leaf. In every group the leaves stand in id order, and each
run of ``fan_out`` neighbours is hashed to a parent, until one node is left. These
subroots are joined the same way to the root. Whoever holds the root can check a
single row with its path, without the other rows.

All levels are window functions over numbered rows: at level k the nodes lie
``fan_out ** k`` rows apart, so a node finds its siblings at fixed lags and leads.
A group may hold most of the table, so it is never one window: the windows hold
``SPAN`` rows, their tops make the next, far smaller table, and its levels go on
from there.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docfold.llm.links import stored

SPAN = 1024


def row_digest(*fields: str | Column) -> Column:
    """SHA-256 in hex of the fields in order, each as its length in bytes, a colon and its text; a null is a dash."""
    texts = [(F.col(f) if isinstance(f, str) else f).cast("string") for f in fields]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def folded(leaf: str | Column, path: str | Column) -> Column:
    """The root that a row's digest leads to along its path; any other root than the manifest's means a changed row."""
    leaf = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(path, leaf, lambda h, level: F.sha2(F.concat(level["before"], h, level["after"]).cast("binary"), 256))


def numbered(spark: SparkSession, rows: DataFrame, group: str, order: Sequence[str]) -> DataFrame:
    """``rows`` with ``pos``, counted from 0 in each group, and ``n``, the rows of the group.

    Rows are dealt by ranges of group and order, each range is numbered on its own
    and shifted by the ranges before it. Nulls come first.
    """
    rows = rows.withColumn("__tie", F.monotonically_increasing_id())
    rows = stored(
        spark,
        rows.repartitionByRange(group, *order, "__tie").withColumn("__range", F.spark_partition_id()),
        "manifest",
    )
    sizes = rows.groupBy(F.col(group).alias("__group"), F.col("__range").alias("__part")).agg(F.count("*").alias("__rows"))
    upto = Window.partitionBy("__group").orderBy("__part")
    sizes = sizes.withColumn("__before", F.sum("__rows").over(upto) - F.col("__rows"))
    sizes = sizes.withColumn("n", F.sum("__rows").over(Window.partitionBy("__group")))
    within = Window.partitionBy("__range", group).orderBy(*order, "__tie")
    rows = rows.withColumn("__row", F.row_number().over(within) - 1)
    same = (F.col("__range") == F.col("__part")) & F.col(group).eqNullSafe(F.col("__group"))
    placed = rows.join(sizes, same).withColumn("pos", F.col("__before") + F.col("__row"))
    return placed.drop("__tie", "__range", "__group", "__part", "__rows", "__before", "__row")


def _climb(nodes: DataFrame, fan_out: int, levels: int) -> DataFrame:
    """``nodes(grp, pos, n, hash)`` with ``path`` over the next levels; ``hash`` becomes that of the window's top.

    At each level the first row of a node stands for it. Only first children hash
    their parent, and the other rows lose their hash.
    """
    window = Window.partitionBy("grp", F.floor(F.col("pos") / fan_out**levels)).orderBy("pos")
    for k in range(levels):
        step = fan_out**k
        count, index = F.ceil(F.col("n") / step), F.floor(F.col("pos") / step)
        slot = index % fan_out
        run = F.least(F.lit(fan_out), count - index + slot)
        before = [F.when(slot >= j, F.lag("hash", j * step).over(window)) for j in range(fan_out - 1, 0, -1)]
        after = [F.when(slot + j < run, F.lead("hash", j * step).over(window)) for j in range(1, fan_out)]
        joins = (F.col("pos") % step == 0) & (count > 1)
        nodes = nodes.withColumn(
            f"__{k}", F.when(joins, F.struct(F.concat_ws("", *before).alias("before"), F.concat_ws("", *after).alias("after")))
        )
        parent = F.sha2(F.concat("hash", F.col(f"__{k}.after")).cast("binary"), 256)
        nodes = nodes.withColumn("hash", F.when(~joins, F.col("hash")).when(slot == 0, parent))
    # The other rows of a node have the path of its first row.
    so_far = window.rowsBetween(Window.unboundedPreceding, 0)
    path = [F.last(f"__{k}", ignorenulls=True).over(so_far) for k in range(levels)]
    return nodes.withColumn("path", F.array_compact(F.array(*path))).drop(*(f"__{k}" for k in range(levels)))


def _tree(spark: SparkSession, nodes: DataFrame, fan_out: int) -> tuple[DataFrame, DataFrame]:
    """``(paths, tops)`` of ``nodes(grp, pos, n, hash)``: each node's path below its group's top, and ``tops(grp, hash)``."""
    most = nodes.agg(F.max("n")).first()[0] or 1
    levels = 1
    while fan_out**levels < most and fan_out ** (levels + 1) <= SPAN:
        levels += 1
    span = fan_out**levels
    climbed = _climb(nodes, fan_out, levels)
    tops = climbed.where(F.col("pos") % span == 0).select(
        "grp", F.floor(F.col("pos") / span).alias("pos"), F.ceil(F.col("n") / span).alias("n"), "hash"
    )
    tops = stored(spark, tops, "manifest")
    if most <= span:
        return climbed, tops.select("grp", "hash")
    above, roots = _tree(spark, tops, fan_out)
    above = above.select(F.col("grp").alias("__grp"), F.col("pos").alias("__pos"), F.col("path").alias("__path"))
    under = F.col("grp").eqNullSafe(F.col("__grp")) & (F.floor(F.col("pos") / span) == F.col("__pos"))
    paths = climbed.join(above, under).withColumn("path", F.concat("path", "__path"))
    return paths.drop("__grp", "__pos", "__path"), roots


def merkle_manifest(
    spark: SparkSession,
    rows: DataFrame,
    fields: Sequence[str],
    id_col: str = "doc_id",
    group_col: str = "lang",
    fan_out: int = 2,
    keep: dict[str, Column] | None = None,
) -> DataFrame:
    """``(id, grp, leaf, subroot, root, path)`` for each row, and the columns that ``keep`` names.

    ``leaf`` is the digest of ``fields``. ``path`` lists, from the leaf up to the
    root, the digests ``before`` and ``after`` it in its run; ``folded`` follows it.
    Nulls have digests of their own, a null group is a group and comes first, and
    rows with equal ids are ordered by their leaves, so the root depends on the
    rows alone, repeated ones included. An empty table gives no rows. Other columns
    of ``rows`` aren't covered.
    """
    if fan_out < 2:
        raise ValueError("a node needs two children or more")
    kept = [c.alias(f"__keep_{name}") for name, c in (keep or {}).items()]
    leaves = rows.select(F.col(id_col).alias("id"), F.col(group_col).alias("grp"), row_digest(*fields).alias("leaf"), *kept)
    leaves = stored(spark, numbered(spark, leaves, "grp", ["id", "leaf"]).withColumn("hash", F.col("leaf")), "manifest")
    paths, tops = _tree(spark, leaves, fan_out)

    # The subroots are the leaves of one more tree, a single group in order of their names.
    tops = tops.select(F.lit(0).alias("grp"), F.col("grp").alias("name"), F.col("hash").alias("subroot"))
    tops = numbered(spark, tops, "grp", ["name"]).withColumn("hash", F.col("subroot"))
    upper, roots = _tree(spark, stored(spark, tops, "manifest"), fan_out)
    upper = upper.join(roots.select("grp", F.col("hash").alias("root")), "grp")
    upper = upper.select("name", "subroot", "root", F.col("path").alias("upper"))
    return paths.join(upper, F.col("grp").eqNullSafe(F.col("name"))).select(
        "id",
        "grp",
        "leaf",
        "subroot",
        "root",
        F.concat("path", "upper").alias("path"),
        *(F.col(f"__keep_{name}").alias(name) for name in keep or {}),
    )
