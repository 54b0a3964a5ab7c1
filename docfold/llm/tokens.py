"""Count the tokens of texts under a byte-level BPE vocabulary.

A text is cut into pieces by the vocabulary's split rule. In each piece the
adjacent pair with the lowest merge rank is joined, again and again: a heap holds
the pairs by rank and a linked list holds the symbols, so a piece of n bytes takes
n log n steps. Each join takes one symbol away, which makes the count without any
token being written down. Pieces repeat a lot, so their counts are kept.
"""

from __future__ import annotations

import base64
import json
import os
from collections.abc import Iterator
from dataclasses import dataclass
from heapq import heapify, heappop, heappush

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Contractions, words, numbers and other signs with the blank before them, and white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
KEPT_PIECES = 1_000_000
LONGEST_KEPT = 64
_ID_BITS = 24


@dataclass(frozen=True)
class Vocabulary:
    """``joins`` maps a pair of symbols to the rank of their merge and the joined symbol; symbols 0-255 are bytes."""

    joins: dict[int, int]
    special: tuple[str, ...]


def _printable_bytes() -> dict[str, int]:
    """The characters that stand for bytes in a vocabulary file: visible Latin-1 as it is, the rest from U+0100 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def read_vocabulary(path: str) -> Vocabulary:
    """Read a byte-level BPE vocabulary from a tokenizer's .json file. The file is read on the driver."""
    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    if spec["model"]["type"] != "BPE" or spec["pre_tokenizer"]["type"] != "ByteLevel":
        raise ValueError(f"{path} isn't a byte-level BPE vocabulary")
    as_byte = _printable_bytes()
    ids = {bytes([b]): b for b in range(256)}
    joins = {}
    for rank, pair in enumerate(spec["model"]["merges"]):
        left, right = (bytes(as_byte[c] for c in part) for part in (pair.split(" ") if isinstance(pair, str) else pair))
        joined = ids.setdefault(left + right, len(ids))
        joins.setdefault(ids[left] << _ID_BITS | ids[right], rank << _ID_BITS | joined)
    return Vocabulary(joins, tuple(t["content"] for t in spec["added_tokens"]))


def count_piece(piece: bytes, joins: dict[int, int]) -> int:
    """Tokens of one piece: its bytes minus the merges."""
    n = len(piece)
    symbols, after, before = list(piece), list(range(1, n + 1)), list(range(-1, n - 1))
    find = joins.get
    heap = []
    for i in range(n - 1):
        if (join := find(symbols[i] << _ID_BITS | symbols[i + 1])) is not None:
            heap.append((join, i))
    heapify(heap)
    left = n
    while heap:
        join, i = heappop(heap)
        j = after[i]
        # Entries of symbols that have changed since are out of date.
        if j >= n or symbols[i] < 0 or find(symbols[i] << _ID_BITS | symbols[j]) != join:
            continue
        symbols[i], symbols[j] = join & ((1 << _ID_BITS) - 1), -1
        k = after[i] = after[j]
        left -= 1
        if k < n:
            before[k] = i
            if (join := find(symbols[i] << _ID_BITS | symbols[k])) is not None:
                heappush(heap, (join, i))
        if (h := before[i]) >= 0 and (join := find(symbols[h] << _ID_BITS | symbols[i])) is not None:
            heappush(heap, (join, h))
    return left


class Counter(dict):
    """Tokens by piece, counted when first asked for."""

    def __init__(self, vocabulary: Vocabulary):
        import regex

        super().__init__()
        self.joins = vocabulary.joins
        self.pieces = regex.compile(SPLIT).findall
        self.special = regex.compile("|".join(map(regex.escape, vocabulary.special))) if vocabulary.special else None

    def __missing__(self, piece: str) -> int:
        n = count_piece(piece.encode(), self.joins)
        if len(piece) <= LONGEST_KEPT:
            if len(self) >= KEPT_PIECES:
                self.clear()
            self[piece] = n
        return n

    def count(self, text: str | None) -> int:
        """Tokens of a text. A special token's string in it is that one token."""
        if not text:
            return 0
        parts = self.special.split(text) if self.special else [text]
        return len(parts) - 1 + sum(sum(map(self.__getitem__, self.pieces(p))) for p in parts)


def token_count(spark: SparkSession, text: str | Column, vocabulary: Vocabulary) -> Column:
    """A long column: the tokens of each whole text; 0 for null and empty texts."""
    shared = spark.sparkContext.broadcast(vocabulary)

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = Counter(shared.value)
        for texts in batches:
            yield pd.Series([counter.count(t) for t in texts], dtype="int64")

    return count(text)


def document_tokens(spark: SparkSession, root: str, tokenizer: str | None = None, limit: int = 1024) -> DataFrame:
    """Bytes and tokens of every document, and whether it has more than ``limit`` tokens.

    ``tokenizer`` is a vocabulary file, by default byte_bpe_50k.json in the folder
    that the environment variable TOKENIZER_DIR names.
    """
    vocabulary = read_vocabulary(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    docs = spark.read.parquet(f"{root}/documents.parquet")
    return docs.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        token_count(spark, "text", vocabulary).alias("n_tokens"),
    ).withColumn("over_limit", F.col("n_tokens") > limit)
