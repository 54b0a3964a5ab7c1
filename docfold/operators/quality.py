"""Source constraints recast as reports over tables that do not enforce them."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructType

from docfold.functions.columns import as_list


def check_columns(
    df: DataFrame,
    id_col: str,
    not_null: Sequence[str] = (),
    max_len: Mapping[str, int] | None = None,
    allowed: Mapping[str, Sequence] | None = None,
) -> DataFrame:
    """One row per id and broken rule, in a single pass over the table.

    Rules are named ``not_null:<col>``, ``max_len:<col>`` (length in code
    points, NULL breaks none) and ``bit:<col>`` for values outside an allowed
    set (NULL breaks none). Repeated rows of an id report once.
    """
    checks = [F.when(F.col(c).isNull(), F.lit("not_null:" + c)) for c in not_null]
    for c, n in (max_len or {}).items():
        checks.append(F.when(F.char_length(F.col(c)) > n, F.lit("max_len:" + c)))
    for c, values in (allowed or {}).items():
        checks.append(F.when(F.col(c).isNotNull() & ~F.col(c).isin(*values), F.lit("bit:" + c)))
    broken = F.array_compact(F.array(*checks))
    return (
        df.select(F.col(id_col), F.explode(broken).alias("rule"))
        .dropDuplicates([id_col, "rule"])
    )


def find_duplicate_keys(df: DataFrame, keys, distinct_col: str | None = None) -> DataFrame:
    """Keys stored more than once.

    Without ``distinct_col`` a key is reported when it has two or more rows
    (``copies``). With it, when it carries two or more distinct values of that
    column (``ids``), alongside its row count and the smallest and largest value.
    """
    keys = as_list(keys)
    present = df
    for k in keys:
        present = present.where(F.col(k).isNotNull())
    if distinct_col is None:
        return present.groupBy(*keys).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)
    return (
        present.groupBy(*keys)
        .agg(
            F.count_distinct(distinct_col).alias("ids"),
            F.count(F.lit(1)).alias("rows"),
            F.min(distinct_col).alias("first_id"),
            F.max(distinct_col).alias("last_id"),
        )
        .where(F.col("ids") > 1)
    )


def find_orphans(child: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    """Child rows whose non-NULL key matches no parent key (exact comparison)."""
    parent_keys = parent.select(key).where(F.col(key).isNotNull())
    return child.where(F.col(key).isNotNull()).join(parent_keys, key, "left_anti")


def reconcile_counts(source: DataFrame, target: DataFrame) -> DataFrame:
    """Exactly one row: the two row counts and target minus source."""
    target_count = target.agg(F.count(F.lit(1))).scalar()
    s = source.agg(F.count(F.lit(1)).alias("source_count"))
    return s.select("source_count", target_count.alias("target_count")).select(
        "source_count",
        "target_count",
        (F.col("target_count") - F.col("source_count")).alias("difference"),
    )


def _hashed(value: Column, kind: DataType) -> list[Column]:
    """Inputs of a hash that tell a NULL field from a missing one, and from the same value in the next field."""
    if isinstance(kind, StructType):
        return [value.isNull(), *[h for f in kind for h in _hashed(value.getField(f.name), f.dataType)]]
    return [value.isNull(), value if isinstance(kind, (ArrayType, MapType)) else value.cast(kind)]


def _comparable(name: str, kind: DataType) -> Column:
    """A column as it is compared: an array as its size and a 64-bit hash of its elements in order."""
    if not isinstance(kind, ArrayType):
        return F.col(name)
    elements = F.transform(name, lambda x: F.xxhash64(*_hashed(x, kind.elementType)))
    return F.when(F.col(name).isNotNull(), F.struct(F.size(name).alias("size"), F.xxhash64(elements).alias("hash"))).alias(name)


def diff_collections(
    expected: DataFrame,
    actual: DataFrame,
    key: str,
    compare: Sequence[str],
) -> DataFrame:
    """Per key: ``missing`` (expected only), ``extra`` (actual only) or ``changed``.

    ``changed_fields`` lists the differing columns in name order, NULL-safe and
    with array order counting; equal documents are not listed. Arrays are hashed before
    the join, so that long ones are never moved or sorted.
    """
    kinds = {c: expected.schema[c].dataType for c in compare}
    e, a = (
        df.select(F.col(key), F.struct(*[_comparable(c, kinds[c]) for c in compare]).alias(doc), F.lit(True).alias(side))
        for df, doc, side in ((expected, "_e", "_in_e"), (actual, "_a", "_in_a"))
    )
    joined = e.join(a, key, "full_outer")
    diffs = F.array_compact(
        F.array(*[F.when(~F.col("_e").getField(c).eqNullSafe(F.col("_a").getField(c)), F.lit(c)) for c in sorted(compare)])
    )
    change = (
        F.when(F.col("_in_a").isNull(), F.lit("missing"))
        .when(F.col("_in_e").isNull(), F.lit("extra"))
        .when(F.size(diffs) > 0, F.lit("changed"))
    )
    return (
        joined.select(F.col(key), change.alias("change"), diffs.alias("_diffs"))
        .where(F.col("change").isNotNull())
        .select(key, "change", F.when(F.col("change") == "changed", F.col("_diffs")).alias("changed_fields"))
    )


def diff_rows(expected: DataFrame, actual: DataFrame, keys: Sequence[str], compare: Sequence[str]) -> DataFrame:
    """Per key: ``missing`` (expected only), ``extra`` (actual only) or ``changed``, for tables with repeated keys.

    ``changed_fields`` lists the columns, in name order, that don't have one and the
    same value in all rows of a key on both sides; NULL is a value like any.

    Instead of joining the sides, their rows are folded together: a field agrees if
    its smallest and largest 64-bit hash are equal. Repeated keys are folded before
    the only shuffle, and no task holds more than one row of a key.
    """
    fields = sorted(compare)
    hashes = [F.xxhash64(F.col(c).isNull(), F.col(c)).alias(f"_{i}") for i, c in enumerate(fields)]
    sides = [df.select(*keys, F.lit(n).alias("_side"), *hashes) for n, df in enumerate((expected, actual))]
    bounds = [f(f"_{i}").alias(f"{name}_{i}") for i in range(len(fields)) for name, f in (("_min", F.min), ("_max", F.max))]
    folded = sides[0].unionByName(sides[1]).groupBy(*keys).agg(F.min("_side").alias("_first"), F.max("_side").alias("_last"), *bounds)
    diffs = F.array_compact(F.array(*[F.when(F.col(f"_min_{i}") != F.col(f"_max_{i}"), c) for i, c in enumerate(fields)]))
    change = F.when(F.col("_last") == 0, "missing").when(F.col("_first") == 1, "extra").when(F.size(diffs) > 0, "changed")
    return (
        folded.select(*keys, change.alias("change"), diffs.alias("_diffs"))
        .where(F.col("change").isNotNull())
        .select(*keys, "change", F.when(F.col("change") == "changed", F.col("_diffs")).alias("changed_fields"))
    )
