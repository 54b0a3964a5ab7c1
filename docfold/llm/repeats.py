"""Find stretches of a text that repeat the same few words over and over, and cut them to one turn.

A run of period q is a stretch whose words equal those q places before them, and
that no neighbouring word extends. It shows in the suffixes of the text: the ones
starting at the run's first word and q words later share all words up to the run's
end, and differ in the word before them. Such a maximal pair whose distance is small
against its length is exactly a run.

The pairs come from the tree of common prefixes (LCP intervals), built from the
longest prefixes down. Each interval lists its suffixes in text order, with the class
of the word on their left. When two intervals join, a suffix of the smaller one is
compared with its nearest neighbours in the other, as a suffix further off belongs to
a multiple of the period. So a text of n words takes about n log n steps, however
often it repeats. Suffixes that share fewer words than the shortest run needs are
never sorted.
"""

from __future__ import annotations

from bisect import bisect, insort
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MIN_WORDS = 6
MIN_TURNS = 4
BATCH_WORDS = 100_000
RUNS = "n_words long, starts array<long>, lengths array<long>, periods array<long>, collapsed string"


def _ranked(high: np.ndarray, low: np.ndarray) -> np.ndarray:
    """Dense ranks of pairs of small numbers."""
    return np.unique(high * (int(low.max(initial=0)) + 1) + low, return_inverse=True)[1]


def _ahead(ranks: np.ndarray, k: int) -> np.ndarray:
    """The ranks ``k`` places on, plus one; 0 beyond the end."""
    moved = np.zeros_like(ranks)
    moved[: max(0, len(ranks) - k)] = ranks[k:] + 1
    return moved


def _common_prefixes(words: np.ndarray, text: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """``(suffixes, shared)``: suffixes in order, and the words each shares with the one before it.

    Only suffixes that share ``least`` words with another of their ``text`` come back.
    """
    ranks = {1: _ranked(text, words)}
    width = 1
    while width < least:
        step = min(width, least - width)
        ranks[width + step] = _ranked(ranks[width], _ahead(ranks[width], step))
        width += step
    while True:
        current = ranks[width]
        shared = np.flatnonzero(np.bincount(current)[current] > 1)
        if not shared.size:
            break
        # Ranks of single suffixes are final. The others are told apart by the words that follow.
        follow = _ahead(current, width)[shared]
        order = np.lexsort((follow, current[shared]))
        at, key = shared[order], current[shared][order]
        new_group = np.r_[True, key[1:] != key[:-1]]
        new_rank = new_group | np.r_[True, follow[order][1:] != follow[order][:-1]]
        place = np.arange(len(at))
        first = np.maximum.accumulate(np.where(new_rank, place, 0)) - np.maximum.accumulate(np.where(new_group, place, 0))
        # Room for as many ranks as a group has suffixes.
        if width == least:
            sizes = np.bincount(current)
            current = ranks[width] = (np.cumsum(sizes) - sizes)[current]
        finer = current.copy()
        finer[at] = current[at] + first
        width *= 2
        ranks[width] = finer
    some = ranks[least]
    order = np.argsort(ranks[width], kind="stable")
    counts = np.bincount(some)[some]
    order = order[counts[order] > 1]
    if not order.size:
        return order, order
    a, b = order[:-1].copy(), order[1:].copy()
    length = np.zeros(len(a), np.int64)
    for w in sorted(ranks, reverse=True):
        inside = (a < len(words)) & (b < len(words))
        same = np.zeros(len(a), bool)
        same[inside] = ranks[w][a[inside]] == ranks[w][b[inside]]
        length += w * same
        a += w * same
        b += w * same
    return order, np.r_[0, length]


def find_runs(words: np.ndarray, text: np.ndarray, min_words: int = MIN_WORDS, min_turns: int = MIN_TURNS) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of all runs in ``words``, by start, then period.

    ``words`` holds the numbers of the words of several texts, and ``text`` the number
    of the text each belongs to. Runs have ``min_words`` words and ``min_turns`` times
    their period at least.
    """
    if min_turns < 3 or min_words <= min_turns:
        raise ValueError("runs need three turns or more, and more words than turns")
    if not len(words):
        return []
    # A run of period q and length n shows as a pair q apart that shares n - q words.
    least = min(max(min_words, min_turns * q) - q for q in range(1, min_words))
    suffixes, shared = _common_prefixes(words, text, least)
    left = np.r_[-1, words[:-1]]
    left[np.r_[True, text[1:] != text[:-1]]] = -1
    left = left.tolist()
    starts = [[s] for s in suffixes.tolist()]
    # Each interval is held at its first and at its last place in the order.
    lower, upper = list(range(len(starts))), list(range(len(starts)))
    length = shared.tolist()
    found: dict[tuple[int, int], int] = {}
    for k in np.argsort(-shared, kind="stable").tolist():
        n = length[k]
        if n < least:
            break
        low, high = lower[k - 1], upper[k]
        one, two = starts[low], starts[k]
        if len(one) < len(two):
            one, two = two, one
        reach = n // (min_turns - 1)
        for s in two:
            i = bisect(one, s)
            for t in one[max(0, i - 1) : i + 1]:
                a, b = (s, t) if s < t else (t, s)
                q = b - a
                if q <= reach and q + n >= min_words and left[a] != left[b]:
                    run = a, q + n
                    found[run] = min(q, found.get(run, q))
        for s in two:
            insort(one, s)
        starts[low], starts[k] = one, None
        lower[high], upper[low] = low, high
    return sorted(((start, size, q) for (start, size), q in found.items()), key=lambda r: (r[0], r[2]))


def _runs_of_texts(texts: list[str | None], min_words: int, min_turns: int) -> list[tuple]:
    split = [(t or "").encode().split() for t in texts]
    sizes = np.array([len(w) for w in split], np.int64)
    words = pd.factorize(np.array([w for ws in split for w in ws] or [b""], dtype=object))[0][: sizes.sum()].astype(np.int64)
    runs = find_runs(words, np.repeat(np.arange(len(texts)), sizes), min_words, min_turns)
    first = np.cumsum(sizes) - sizes
    rows = [(int(n), [], [], []) for n in sizes]
    owner = np.searchsorted(np.cumsum(sizes), [r[0] for r in runs], side="right").tolist()
    for k, (start, size, q) in zip(owner, runs, strict=True):
        for column, value in zip(rows[k][1:], (start - int(first[k]), size, q), strict=True):
            column.append(value)
    return [(*row, _collapsed(ws, *row[1:])) for row, ws in zip(rows, split, strict=True)]


def _collapsed(words: list[bytes], starts: list[int], lengths: list[int], periods: list[int]) -> str:
    if starts:
        edges = np.zeros(len(words) + 1, np.int64)
        np.add.at(edges, np.add(starts, periods), 1)
        np.add.at(edges, np.add(starts, lengths), -1)
        words = [w for w, inside in zip(words, np.cumsum(edges).tolist(), strict=False) if not inside]
    return b" ".join(words).decode()


def repeated_runs(text: str | Column, min_words: int = MIN_WORDS, min_turns: int = MIN_TURNS) -> Column:
    """A struct column: n_words, the runs' starts, lengths and smallest periods, and the text ``collapsed``.

    Words stand between blanks and \\t to \\r, and count from 0. Runs are sorted by
    start, then period; they may overlap. Collapsed, each run is cut to its first turn,
    a word that several runs hold goes if any drops it, and the others are joined by
    blanks. Null, empty and blank texts have no words and no runs.
    """

    @F.pandas_udf(RUNS)
    def search(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            part, held = [], 0
            for t in texts:
                part.append(t)
                held += len(t or "") // 5
                if held > BATCH_WORDS:
                    yield _frame(part)
                    part, held = [], 0
            if part:
                yield _frame(part)

    def _frame(texts: list[str | None]) -> pd.DataFrame:
        return pd.DataFrame(_runs_of_texts(texts, min_words, min_turns), columns=["n_words", "starts", "lengths", "periods", "collapsed"])

    return search(text)


def without_repeats(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with every run in ``text`` cut to its first turn; texts without runs stay as they are, white space included."""
    found = docs.withColumn("__runs", repeated_runs(text))
    cut = F.when(F.size("__runs.starts") > 0, F.col("__runs.collapsed")).otherwise(F.col(text))
    return found.withColumn(text, cut).drop("__runs")


def repetition_report(docs: DataFrame, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """How much each text repeats itself: its runs, the one with the most turns, and digests of all runs and of the text without them.

    Of runs with equally many turns, the first counts, then that of the smallest period. Texts
    without runs have nulls there.
    """
    found = docs.select(F.col(id_col), repeated_runs(text).alias("runs"))
    run = F.arrays_zip(*(F.col(f"runs.{c}").alias(c) for c in ("starts", "lengths", "periods")))
    best = F.array_min(
        F.transform(
            run,
            lambda r: F.struct(
                (-r["lengths"] / r["periods"]).alias("turns"),
                r["starts"].alias("start"),
                r["periods"].alias("period"),
                r["lengths"].alias("length"),
            ),
        )
    )
    lines = F.transform(run, lambda r: F.concat(F.concat_ws(",", r["starts"], r["lengths"], r["periods"]), F.lit("\n")))
    return found.withColumn("best", best).select(
        id_col,
        F.size("runs.starts").cast("long").alias("n_runs"),
        "best.start",
        "best.length",
        "best.period",
        F.floor(F.col("best.length") * 1000 / F.col("best.period")).cast("long").alias("exponent_milli"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("runs.collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )
