"""Shaping rows into documents: nesting, flags, key columns, lookups and rule labels."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docfold.functions.flags import flag_is_set


def nest_columns(df: DataFrame, name: str, cols: Sequence[str], keep: bool = False) -> DataFrame:
    """Fold flat columns into one struct column ``name`` (placed where the first was).

    The struct itself is never NULL, even when all its fields are.
    """
    cols = list(cols)
    nested = F.struct(*[F.col(c) for c in cols]).alias(name)
    out: list[Column] = []
    placed = False
    for c in df.columns:
        if c in cols:
            if not placed:
                out.append(nested)
                placed = True
            if keep:
                out.append(F.col(c))
        else:
            out.append(F.col(c))
    return df.select(*out)


def flags_to_boolean(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Integer 0/1 flags to booleans: true only for 1."""
    return df.withColumns({c: flag_is_set(c) for c in cols})


def project_document(df: DataFrame, key: str, key_name: str | None = None) -> DataFrame:
    """Put the business key first as its own key column, keeping it in the body too."""
    key_name = key_name or key + "_key"
    return df.select(F.col(key).alias(key_name), *[F.col(c) for c in df.columns])


def business_key(df: DataFrame, allow_list: Sequence[str], id_col: str = "_id") -> DataFrame:
    """Add a document identity built from an allow-list of fields.

    Two documents share an identity exactly when they share every allow-listed
    field; comparison is exact.
    """
    return df.withColumn(id_col, F.struct(*[F.col(c) for c in allow_list]))


def find_documents(df: DataFrame, **equals) -> DataFrame:
    """Documents whose fields equal the given values; a NULL value means no filter."""
    out = df
    for name, value in equals.items():
        if value is not None:
            out = out.where(F.col(name) == F.lit(value))
    return out


def label_by_rules(rules: Sequence[tuple[str, Column]], default=None) -> Column:
    """First-matching rule label, like a nested ``CASE``; ``default`` when none match."""
    expr = None
    for label, cond in rules:
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    if expr is None:
        return F.lit(default)
    return expr.otherwise(F.lit(default)) if default is not None else expr

