"""The Merkle manifest against a plain recursive tree, on made-up rows."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from docfold.llm import manifest

FIELDS = ["doc_id", "lang", "text"]
SCHEMA = "doc_id long, lang string, text string, path string, hash string, n int"


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(row) -> str:
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:3]))


def climb(nodes: list[str], fan_out: int) -> tuple[str, list[list[tuple[str, str]]]]:
    """The top of the nodes and each node's siblings, level by level."""
    if len(nodes) == 1:
        return nodes[0], [[]]
    runs = [nodes[i : i + fan_out] for i in range(0, len(nodes), fan_out)]
    top, above = climb([digest(*r) for r in runs], fan_out)
    own = [("".join(r[:k]), "".join(r[k + 1 :])) for r in runs for k in range(len(r))]
    return top, [[siblings, *above[i // fan_out]] for i, siblings in enumerate(own)]


def expected(rows, fan_out: int) -> list[tuple]:
    groups: dict = {}
    for r in rows:
        groups.setdefault(r[1], []).append((r[0] is not None, r[0] or 0, leaf_of(r)))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: climb([leaf for *_, leaf in sorted(groups[g])], fan_out) for g in names}
    root, upper = climb([trees[g][0] for g in names], fan_out)
    return sorted(
        (leaf, trees[g][0], root, tuple(path + upper[i]))
        for i, g in enumerate(names)
        for (*_, leaf), path in zip(sorted(groups[g]), trees[g][1], strict=True)
    )


@pytest.mark.parametrize(("fan_out", "span"), [(2, 8), (2, 1024), (3, 9), (5, 4)])
def test_manifest_equals_a_recursive_tree(spark, monkeypatch, fan_out, span):
    monkeypatch.setattr(manifest, "SPAN", span)
    sizes = {"en": 37, "de": 8, None: 3, "fr": 1, "é": 17, "": 2}
    rows = [(100 * k - i, lang, f"text {i} ü", "x", "y", 1) for k, (lang, n) in enumerate(sizes.items()) for i in range(n)]
    rows += [(None, "en", None, "x", "y", 1), (5, "en", "", "x", "y", 1), (5, "en", "", "x", "y", 1), (5, "en", "w " * 50_000, "x", "y", 1)]
    got = manifest.merkle_manifest(spark, spark.createDataFrame(rows, SCHEMA), FIELDS, fan_out=fan_out)
    got = got.withColumn("folds", manifest.folded("leaf", "path")).collect()
    assert sorted((r["leaf"], r["subroot"], r["root"], tuple(map(tuple, r["path"]))) for r in got) == expected(rows, fan_out)
    assert all(r["folds"] == r["root"] for r in got)


def test_a_changed_row_leads_to_another_root(spark):
    rows = spark.createDataFrame([(i, "en", f"t{i}", "", "", i) for i in range(20)], SCHEMA)
    changed = manifest.row_digest("doc_id", "lang", F.when(F.col("doc_id") == 7, F.lit("forged")).otherwise(F.col("text")))
    made = manifest.merkle_manifest(spark, rows, FIELDS, keep={"now": changed})
    wrong = made.where(manifest.folded("now", "path") != F.col("root")).collect()
    assert [r["id"] for r in wrong] == [7]


def test_empty_table_and_single_row(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert manifest.merkle_manifest(spark, none, FIELDS).count() == 0
    one = manifest.merkle_manifest(spark, spark.createDataFrame([(1, None, None, "", "", 1)], SCHEMA), FIELDS).first()
    assert one["leaf"] == one["subroot"] == one["root"] and one["path"] == []
