"""Find and remove benchmark passages in training text.

Every run of ``WINDOW_WORDS`` words of a benchmark item is a window. The windows'
hashes go to all tasks as one table, each document is scanned once with
vectorised rolling hashes, and every hash hit is verified word by word. A
benchmark above ``TABLE_BYTES`` of text is split, and the documents are scanned
once for each part, so the table in memory stays bounded.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docfold.llm.links import stored

WINDOW_WORDS = 10
TABLE_BYTES = 32_000_000
CHUNK_BYTES = 4_000_000
HITS = "n_words long, starts array<long>, ends array<long>, items array<long>"

# Words are runs of digits, a-z and all characters above ASCII; A-Z count as a-z.
_WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)
# Odd multipliers have an inverse modulo 2**64, so a prefix sum gives any range's hash.
_BYTE_BASE, _WORD_BASE = 0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F
_FILTER_BITS = 22


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n + 1, base, np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


class _Ranges:
    """Hashes of ranges of a sequence, from one prefix sum."""

    def __init__(self, base: int):
        self.base, self.up, self.down = base, _powers(base, 0), _powers(base, 0)

    def of(self, values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        if len(values) >= len(self.up):
            self.up = _powers(self.base, len(values) + len(values) // 4)
            self.down = _powers(pow(self.base, -1, 2**64), len(values) + len(values) // 4)
        sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * self.up[: len(values)], out=sums[1:])
        mixed = (sums[ends] - sums[starts]) * self.down[starts]
        return (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)


class Words:
    """The words of a list of texts, as positions in one normalised buffer."""

    def __init__(self, texts: list[str | None]):
        parts = [(t or "").encode() for t in texts]
        self.buffer = b" ".join(parts).translate(_WORD_BYTES) + b" "
        data = np.frombuffer(self.buffer, np.uint8)
        inside = np.zeros(len(data) + 1, np.int8)
        inside[1:] = data != 32
        change = np.flatnonzero(np.diff(inside))
        self.starts, self.ends = change[::2], change[1::2]
        at = np.cumsum([0] + [len(p) + 1 for p in parts])
        self.first = np.searchsorted(self.starts, at)

    def hashes(self, ranges: _Ranges) -> np.ndarray:
        data = np.frombuffer(self.buffer, np.uint8)
        return ranges.of(data.astype(np.uint64) + np.uint64(1), self.starts, self.ends)

    def phrase(self, at: int, length: int) -> tuple[bytes, ...]:
        return tuple(self.buffer[self.starts[at] : self.ends[at + length - 1]].split())


class WindowTable:
    """The windows of all benchmark items: by length, sorted hashes and the phrases behind them."""

    def __init__(self, ids: list[int], texts: list[str | None], window: int):
        words, ranges = Words(texts), (_Ranges(_BYTE_BASE), _Ranges(_WORD_BASE))
        hashes = words.hashes(ranges[0])
        found: dict[int, dict[tuple[int, tuple[bytes, ...]], set[int]]] = {}
        for k, item in enumerate(ids):
            lo, hi = words.first[k], words.first[k + 1]
            size = min(window, hi - lo)
            if size:
                at = np.arange(lo, hi - size + 1)
                for h, p in zip(ranges[1].of(hashes, at, at + size).tolist(), at.tolist(), strict=True):
                    found.setdefault(int(size), {}).setdefault((h, words.phrase(p, size)), set()).add(item)
        self.sizes = {}
        for size, phrases in found.items():
            sorted_hashes = np.unique(np.fromiter((h for h, _ in phrases), np.uint64))
            maybe = np.zeros(1 << _FILTER_BITS, bool)
            maybe[sorted_hashes >> np.uint64(64 - _FILTER_BITS)] = True
            self.sizes[size] = (maybe, sorted_hashes, {p: sorted(items) for (_, p), items in phrases.items()})

    def scan(self, texts: list[str | None], ranges: tuple[_Ranges, _Ranges]) -> list[tuple]:
        """(n_words, starts, ends, items) of each text; word ranges are merged and half open."""
        words = Words(texts)
        counts = np.diff(words.first)
        spans: list[list[tuple[int, int]]] = [[] for _ in texts]
        items: list[set[int]] = [set() for _ in texts]
        hashes = words.hashes(ranges[0]) if self.sizes else None
        for size, (maybe, known, phrases) in self.sizes.items():
            at = np.arange(max(0, len(hashes) - size + 1))
            window = ranges[1].of(hashes, at, at + size)
            at = at[maybe[window >> np.uint64(64 - _FILTER_BITS)]]
            at = at[np.isin(window[at], known)]
            text = np.searchsorted(words.first, at, side="right") - 1
            whole = at + size <= words.first[text + 1]
            for k, p in zip(text[whole].tolist(), at[whole].tolist(), strict=True):
                if found := phrases.get(words.phrase(p, size)):
                    spans[k].append((p - int(words.first[k]), p - int(words.first[k]) + size))
                    items[k].update(found)
        return [(int(n), *_merged(s), sorted(i)) for n, s, i in zip(counts, spans, items, strict=True)]


def _merged(spans: list[tuple[int, int]]) -> tuple[list[int], list[int]]:
    starts: list[int] = []
    ends: list[int] = []
    for lo, hi in sorted(spans):
        if ends and lo <= ends[-1]:
            ends[-1] = max(ends[-1], hi)
        else:
            starts.append(lo)
            ends.append(hi)
    return starts, ends


def _chunks(texts: list[str | None]) -> Iterator[list[str | None]]:
    part, held = [], 0
    for t in texts:
        part.append(t)
        held += len(t or "")
        if held > CHUNK_BYTES:
            yield part
            part, held = [], 0
    if part:
        yield part


def _scanner(spark: SparkSession, items: pd.DataFrame, window: int):
    table = spark.sparkContext.broadcast(WindowTable(items["id"].tolist(), items["text"].tolist(), window))

    @F.pandas_udf(HITS)
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        ranges = _Ranges(_BYTE_BASE), _Ranges(_WORD_BASE)
        for texts in batches:
            rows = [row for part in _chunks(texts.tolist()) for row in table.value.scan(part, ranges)]
            yield pd.DataFrame(rows, columns=["n_words", "starts", "ends", "items"])

    return scan


def _join_hits(one: pd.DataFrame, two: pd.DataFrame) -> pd.DataFrame:
    rows = []
    for a, b in zip(one.itertuples(index=False), two.itertuples(index=False), strict=True):
        spans = [*zip(a.starts, a.ends, strict=True), *zip(b.starts, b.ends, strict=True)]
        rows.append((a.n_words, *_merged([(int(x), int(y)) for x, y in spans]), sorted({*a.items, *b.items})))
    return pd.DataFrame(rows, columns=["n_words", "starts", "ends", "items"])


def find_passages(
    spark: SparkSession,
    docs: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    window_words: int = WINDOW_WORDS,
    out: str = "passages",
) -> DataFrame:
    """``docs`` with a struct column ``out``: n_words, starts, ends, items.

    ``starts`` and ``ends`` are the word ranges covered by benchmark windows, and
    ``items`` the ids of the items they come from. An item with fewer words than a
    window is one window. Null and empty texts have no words and no windows, and
    items without an id aren't searched for. An empty benchmark finds nothing.
    """
    items = benchmark.where(F.col(item_id).isNotNull() & F.col(item_text).isNotNull())
    items = items.select(F.col(item_id).cast("long").alias("id"), F.col(item_text).alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(1, math.ceil(size / TABLE_BYTES))
    for k in range(parts):
        part = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(parts)) == k).toPandas()
        hits = _scanner(spark, part, window_words)(F.col(text))
        if k:
            hits = F.pandas_udf(_join_hits, HITS)(F.col(out), hits)
        docs = docs.withColumn(out, hits)
        if k < parts - 1:
            docs = stored(spark, docs, "passages")
    return docs


def without_passages(text: str | Column, passages: str | Column) -> Column:
    """The text with the words of ``passages`` cut out, and everything between those words."""
    import re

    word = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")

    @F.pandas_udf("string")
    def cut(texts: pd.Series, found: pd.DataFrame) -> pd.Series:
        out = []
        for t, starts, ends in zip(texts, found["starts"], found["ends"], strict=True):
            if t and len(starts):
                at = [m.span() for m in word.finditer(t)]
                for lo, hi in sorted(zip(starts, ends, strict=True), reverse=True):
                    t = t[: at[lo][0]] + t[at[hi - 1][1] :]
            out.append(t)
        return pd.Series(out, dtype=object)

    return cut(text, passages)


def drop_contaminated(
    spark: SparkSession, docs: DataFrame, benchmark: DataFrame, text: str = "text", whole: bool = True
) -> DataFrame:
    """``docs`` without those that hold a benchmark window, or (``whole=False``) with only the passages cut out."""
    found = find_passages(spark, docs, benchmark, text, out="__passages")
    if whole:
        return found.where(F.size("__passages.items") == 0).drop("__passages")
    return found.withColumn(text, without_passages(text, "__passages")).drop("__passages")


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document lie in benchmark passages, and in passages of which items."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    found = find_passages(spark, docs, spark.read.parquet(f"{root}/benchmark.parquet"))
    words = F.aggregate(
        F.zip_with("passages.starts", "passages.ends", lambda a, b: b - a), F.lit(0).cast("long"), lambda s, x: s + x
    )
    names = F.array_join(F.array_sort(F.transform("passages.items", lambda i: i.cast("string"))), ",")
    return found.select("doc_id", "passages", words.alias("n_hit")).select(
        "doc_id",
        "passages.n_words",
        "n_hit",
        F.size("passages.items").cast("long").alias("n_items"),
        F.sha2(names, 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
