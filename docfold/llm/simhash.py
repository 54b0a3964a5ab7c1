"""Near-duplicate documents by SimHash fingerprints.

A document's fingerprint has 64 bits. Each word shingle is hashed, and a bit is
set if more than half of the hashes set it. Similar texts differ in few bits.

Search: equal fingerprints collapse to one row first. Two fingerprints that
differ in ``max_bits`` bits agree on some whole blocks of bits, so rows meet by
those blocks. Inside such a group a table of distances to fixed reference
fingerprints (pivots) rules pairs out: by the triangle inequality, two
fingerprints whose distances to any pivot differ by more than ``max_bits`` are
themselves further apart than that. Only the survivors are compared bit by bit.
No pair is missed, and no group is capped: a group above ``TILE_ROWS`` is split
into tiles that are compared two by two in separate tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docfold.llm.links import connected_components, local_roots, stored

SEED = 42
BITS = 64
PIVOTS = 16
TILE_ROWS = 20_000
PENDING_LINKS = 2_000_000


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """The signed 64-bit fingerprint of a text; 0 for a null text or one without words.

    Words are runs of bytes other than blank and \\t to \\r, with A-Z in lower
    case. A text of fewer words than a shingle is one shingle.
    """
    import xxhash

    words = (text or "").encode().lower().split()
    if not words:
        return 0
    k = min(shingle_words, len(words))
    n = len(words) - k + 1
    shingles = map(b" ".join, zip(*(words[i:] for i in range(k)), strict=False))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64, n)
    counts = np.zeros(BITS, np.int64)
    for at in range(0, n, 65_536):
        part = np.unpackbits(hashes[at : at + 65_536].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += np.add.reduce(part, axis=0, dtype=np.uint32)
    return int(np.packbits(counts * 2 > n, bitorder="little").view(np.int64)[0])


def with_fingerprint(docs: DataFrame, text: str = "text", out: str = "fingerprint", shingle_words: int = 3) -> DataFrame:
    """``docs`` with a long column ``out``."""

    @F.pandas_udf("long")
    def fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return docs.withColumn(out, fingerprints(F.col(text)))


def _block_keys(max_bits: int) -> list[tuple[int, int]]:
    """(number, mask) of each choice of bit blocks; fingerprints within ``max_bits`` agree on one at least."""
    blocks = max_bits + 2
    edges = [round(i * BITS / blocks) for i in range(blocks + 1)]
    masks = [sum(1 << b for b in range(lo, hi)) for lo, hi in zip(edges, edges[1:], strict=False)]
    return list(enumerate(a | b for a, b in combinations(masks, 2)))


def _pivots() -> np.ndarray:
    return np.random.default_rng(SEED).integers(0, 2**64, PIVOTS, dtype=np.uint64)


def _group_links(rows: pd.DataFrame, max_bits: int) -> pd.DataFrame:
    """One link per row that has a near neighbour in its group: to the first row it reaches."""
    prints = rows["print"].to_numpy().view(np.uint64)
    table = np.bitwise_count(prints[:, None] ^ _pivots()[None, :]).astype(np.int8)
    group = pd.factorize(pd.MultiIndex.from_frame(rows[["key", "lo", "hi"]]))[0]
    order = np.lexsort((table[:, 0], group))
    prints, table, group = prints[order], table[order], group[order]
    block, ids = rows["block"].to_numpy()[order], rows["id"].to_numpy()[order]
    across = (rows["lo"] != rows["hi"]).to_numpy()[order]
    n, near, held = len(ids), [], 0
    left, lag = np.arange(n), 1
    while left.size:
        left = left[left + lag < n]
        right = left + lag
        # Sorted by the first pivot distance: once too far apart, later rows are as well.
        open_ = (group[right] == group[left]) & (table[right, 0] - table[left, 0] <= max_bits)
        left, right = left[open_], right[open_]
        maybe = ~across[left] | (block[left] != block[right])
        a, b = left[maybe], right[maybe]
        maybe = np.abs(table[a] - table[b]).max(axis=1, initial=0) <= max_bits
        a, b = a[maybe], b[maybe]
        found = np.bitwise_count(prints[a] ^ prints[b]) <= max_bits
        near.append((a[found], b[found]))
        held += int(found.sum())
        if held > PENDING_LINKS:
            root = local_roots(n, *map(np.concatenate, zip(*near, strict=True)))
            moved = np.flatnonzero(root != np.arange(n))
            near, held = [(moved, root[moved])], 0
        lag += 1
    root = local_roots(n, *map(np.concatenate, zip(*near, strict=True))) if near else np.arange(n)
    moved = np.flatnonzero(root != np.arange(n))
    return pd.DataFrame({"a": ids[moved], "b": ids[root[moved]]})


def near_links(spark: SparkSession, prints: DataFrame, max_bits: int) -> DataFrame:
    """Links ``(a, b)`` that join all rows of ``prints(id, print)`` within ``max_bits`` of each other.

    ``print`` is distinct. The links span each group; they aren't all of its pairs.
    """
    keys = F.array(
        *(F.xxhash64(F.lit(i), F.col("print").bitwiseAND(F.lit(_signed(mask)))) for i, mask in _block_keys(max_bits))
    )
    rows = prints.select("id", "print", F.explode(keys).alias("key"))
    sizes = rows.groupBy("key").count().where("count > 1")
    tiles = F.ceil(F.col("count") / TILE_ROWS).cast("int")
    rows = (
        rows.join(sizes, "key")
        .withColumn("tiles", tiles)
        .withColumn("block", F.pmod(F.xxhash64("print"), F.col("tiles")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
        .select("key", "id", "print", "block", F.least("block", "other").alias("lo"), F.greatest("block", "other").alias("hi"))
    )

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for batch in batches:
            rows = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
            last = rows.iloc[-1] if len(rows) else None
            if last is None:
                continue
            # The last group may go on in the next batch.
            open_ = (rows["key"] == last["key"]) & (rows["lo"] == last["lo"]) & (rows["hi"] == last["hi"])
            rest = rows[open_]
            if not open_.all():
                yield _group_links(rows[~open_], max_bits)
        if rest is not None:
            yield _group_links(rest, max_bits)

    # Every tile of a hot group is dealt out on its own.
    dealt = rows.repartition("key", "lo", "hi").sortWithinPartitions("key", "lo", "hi")
    return dealt.mapInPandas(search, "a long, b long")


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def simhash_groups(
    spark: SparkSession,
    docs: DataFrame,
    id_col: str = "doc_id",
    text: str = "text",
    shingle_words: int = 3,
    max_bits: int = 3,
) -> DataFrame:
    """``(id, fingerprint, component)`` for each row of ``docs``.

    ``component`` is the smallest id reachable over links of at most ``max_bits``
    differing bits, the row's own included. Texts that are null or without words
    have fingerprint 0 and link like any other. Repeated rows come back repeated.
    A row without an id keeps its fingerprint and has no component.
    """
    prints = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text).alias("text"))
    prints = stored(spark, with_fingerprint(prints, "text", "print", shingle_words).drop("text"), "fingerprints")
    # One row for each distinct fingerprint, named by its smallest id.
    firsts = prints.where("id is not null").groupBy("print").agg(F.min("id").alias("id"))
    # An id that comes with two texts ties their fingerprints together.
    repeated = prints.where("id is not null").join(firsts.withColumnRenamed("id", "a"), "print").select("a", F.col("id").alias("b"))
    several = prints.where("id is not null").groupBy("id").agg(F.countDistinct("print").alias("n")).where("n > 1")
    repeated = repeated.join(several.withColumnRenamed("id", "b"), "b", "left_semi")
    links = near_links(spark, firsts, max_bits).unionByName(repeated)
    groups = connected_components(spark, links)
    named = firsts.join(groups, "id", "left").select("print", F.coalesce("component", "id").alias("component"))
    return prints.join(named, "print", "left").select(
        "id",
        F.col("print").alias("fingerprint"),
        F.when(F.col("id").isNotNull(), F.col("component")).alias("component"),
    )


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one row of each near-duplicate group, the one of the smallest id.

    Rows without an id can't be named as a copy of another and stay.
    """
    groups = simhash_groups(spark, docs, id_col, text)
    kept = groups.where("id = component").select(F.col("id").alias("__kept"))
    alone = docs.where(F.col(id_col).isNotNull())
    alone = alone.join(kept, F.col(id_col) == F.col("__kept"), "left_semi").dropDuplicates([id_col])
    return alone.unionByName(docs.where(F.col(id_col).isNull()))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's fingerprint in hex and the group of near-duplicates it belongs to."""
    groups = simhash_groups(spark, spark.read.parquet(f"{root}/documents.parquet"))
    return groups.select(
        F.col("id").alias("doc_id"),
        F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        F.col("component").alias("component_id"),
    )
