"""Toxicity scores from a learned lexicon, with misspellings and context.

The lexicon is learned from labelled texts: words, and stems of inflected words,
that are frequent in toxic texts and next to absent from clean ones. All terms
lie in one trie. For each distinct word a Levenshtein automaton walks the trie
and finds the terms that the word spells with at most one typing error. A window
of words around each match then tells a quotation from abuse. A small logistic
model turns the counts into a score.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docfold.llm.links import stored

# The labelled texts that a model is fitted on: this many at most, picked by hash.
MAX_FIT_ROWS = 20_000
STEM_LETTERS = range(4, 17)
# A term occurs in this share of the toxic texts at least, which bounds the lexicon.
LEAST_SHARE = 0.02
LEAST_TEXTS = 3
# Times as frequent in toxic texts as in clean ones.
LEAST_RATIO = 20.0
# Shorter terms match only as they are written.
FUZZY_LETTERS = 5
CONTEXT_WORDS = 8
CACHED_WORDS = 500_000
# Put before a term that a word spells with an error in its first letter.
FIRST_LETTER = "?"

WORD = re.compile(r"\w+")
QUOTES = re.compile("[\"“”„«»]")


def _sketch(text: str) -> int:
    """The smallest hash of three words in a row: most near copies of a text have it in common."""
    words = WORD.findall(text.lower())
    return min((crc32(" ".join(words[i : i + 3]).encode()) for i in range(max(1, len(words) - 2))), default=0)


def _stems(text: str) -> set[str]:
    """The distinct words of a text, each with its first letters; a whole word ends in a blank."""
    out = set()
    for word in set(WORD.findall(text.lower())):
        out.update(word[:k] for k in STEM_LETTERS if k <= len(word))
        if len(word) >= STEM_LETTERS[0]:
            out.add(word + " ")
    return out


@dataclass
class Node:
    """A trie node. ``term`` ends a whole word here; ``stem`` matches any continuation."""

    next: dict[str, Node] = field(default_factory=dict)
    term: str | None = None
    stem: str | None = None


class Lexicon:
    """Terms in a trie, searched with at most one edit.

    ``exact_only`` names terms that match only as written. With ``FIRST_LETTER``
    before it, a term only has to have its first letter right.
    """

    def __init__(self, terms: list[str], exact_only: frozenset[str] = frozenset()):
        self.terms, self.exact_only = terms, exact_only
        self.root = Node()
        for term in terms:
            node = self.root
            for c in term.rstrip(" "):
                node = node.next.setdefault(c, Node())
            if term.endswith(" "):
                node.term = term
            else:
                node.stem = term
        self.seen: dict[str, tuple[str, int] | None] = {}

    def match(self, word: str) -> tuple[str, int] | None:
        """(term, edits) of the closest term, or None. ``FIRST_LETTER`` marks terms with an error there."""
        return self._from_first_letter(word) or self._after_first_letter(word)

    def _after_first_letter(self, word: str) -> tuple[str, int] | None:
        """A term without its first letter, with another one or with one before it; the rest has to be right."""
        starts = list(self.root.next.values())
        for nodes, rest in ((starts, word), (starts, word[1:]), ([self.root], word[1:])):
            found = [n.stem for n in nodes if n.stem]
            for c in rest:
                nodes = [to for n in nodes if (to := n.next.get(c)) is not None]
                if not nodes:
                    break
                found += [n.stem for n in nodes if n.stem]
            found += [n.term for n in nodes if n.term]
            for term in found:
                marked = FIRST_LETTER + term
                if len(term.rstrip(" ")) >= FUZZY_LETTERS and marked not in self.exact_only:
                    return marked, 1
        return None

    def _from_first_letter(self, word: str) -> tuple[str, int] | None:
        start = self.root.next.get(word[0])
        if start is None:
            return None
        # The automaton's states: trie nodes reached so far, with the fewest edits.
        exact: Node | None = start
        edited: dict[int, Node] = {id(n): n for n in start.next.values()}
        best = None
        for at, c in enumerate(word[1:], 1):
            if exact is not None and exact.stem:
                return exact.stem, 0
            step = {}
            for node in edited.values():
                if node.stem and best is None:
                    best = node.stem
                if (to := node.next.get(c)) is not None:
                    step[id(to)] = to
            if exact is not None:
                # A wrong letter, or one too many.
                step.update((id(n), n) for n in exact.next.values())
                step[id(exact)] = exact
                exact = exact.next.get(c)
                if exact is not None:
                    # A letter left out next.
                    step.update((id(n), n) for n in exact.next.values())
            edited = step
            if exact is None and not edited:
                break
        else:
            if exact is not None and (exact.term or exact.stem):
                return exact.term or exact.stem, 0
            for node in edited.values():
                best = best or node.term or node.stem
        if best and len(best.rstrip(" ")) >= FUZZY_LETTERS and best not in self.exact_only:
            return best, 1
        return None

    def hits(self, words: list[str]) -> list[tuple[int, str, int]]:
        """(position, term, edits) of the words that match."""
        seen = self.seen
        if len(seen) > CACHED_WORDS:
            seen.clear()
        for word in set(words).difference(seen):
            seen[word] = self.match(word)
        return [(i, *m) for i, m in enumerate(map(seen.__getitem__, words)) if m]


def features(text: str | None, lexicon: Lexicon) -> tuple[list[float], list[str]]:
    """([abusive, of these misspelled, quoted] as log counts, terms matched with an edit)."""
    text = (text or "").lower()
    hits = lexicon.hits(WORD.findall(text))
    if not hits:
        return [0.0, 0.0, 0.0], []
    abusive = misspelled = quoted = 0
    at = [m.span() for m in WORD.finditer(text)] if QUOTES.search(text) else None
    for i, _, edits in hits:
        if at is not None:
            before = text[at[max(0, i - CONTEXT_WORDS)][0] : at[i][0]]
            after = text[at[i][1] : at[min(len(at) - 1, i + CONTEXT_WORDS)][1]]
            if len(QUOTES.findall(before)) % 2 and QUOTES.search(after):
                quoted += 1
                continue
        abusive += 1
        misspelled += edits
    return [float(np.log1p(n)) for n in (abusive, misspelled, quoted)], [t for _, t, e in hits if e]


@dataclass
class ToxicityModel:
    """A lexicon with the weights of a bias and of the three counts."""

    terms: list[str]
    exact_only: frozenset[str]
    weights: list[float]

    def score(self, text: str | Column) -> Column:
        """A column of scores from 0 to 1; null and empty texts get the score of a text without matches."""
        terms, exact_only, weights = self.terms, self.exact_only, np.array(self.weights)

        @F.pandas_udf("double")
        def scores(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            lexicon = Lexicon(terms, exact_only)
            for texts in batches:
                rows = np.array([[1.0, *features(t, lexicon)[0]] for t in texts]).reshape(-1, len(weights))
                yield pd.Series(1 / (1 + np.exp(-rows @ weights)))

        return scores(text)


def _choose_terms(counts: pd.DataFrame, toxic: int, clean: int) -> list[str]:
    """The longest stems that still cover what their shorter forms cover, if they mark toxic texts."""
    ratio = (counts["toxic"] / max(toxic, 1)) / ((counts["clean"] + 0.5) / max(clean, 1))
    found = dict(zip(counts["stem"][ratio >= LEAST_RATIO], counts["toxic"][ratio >= LEAST_RATIO], strict=True))
    longer: dict[str, int] = {}
    for stem, n in found.items():
        longer[stem[:-1]] = max(longer.get(stem[:-1], 0), n)
    terms = []
    for stem in sorted(found, key=lambda s: (len(s), s)):
        if longer.get(stem, 0) < 0.9 * found[stem] and not any(stem[:k] in terms for k in range(1, len(stem))):
            terms.append(stem)
    return terms


def _fit_weights(x: np.ndarray, y: np.ndarray) -> list[float]:
    """Logistic regression by Newton's method; the ridge keeps separable classes finite."""
    x = np.column_stack([np.ones(len(x)), x])
    w, ridge = np.zeros(x.shape[1]), np.diag([1e-3] + [0.05] * (x.shape[1] - 1))
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge, x.T @ (y - p) - ridge @ w)
        w += np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-6:
            break
    return w.tolist()


def fit_toxicity(spark: SparkSession, labelled: DataFrame, text: str = "text", label: str = "toxic") -> ToxicityModel:
    """Learn a model from texts labelled 0 or 1.

    Rows without a text or label aren't used. Give it ``MAX_FIT_ROWS`` rows at most
    (see ``fit_sample``): their counts are collected on the driver. Without any
    toxic row the model has no terms and scores everything near 0.
    """
    rows = labelled.where(F.col(text).isNotNull() & F.col(label).isin(0, 1))
    rows = rows.select(F.col(text).alias("text"), F.col(label).cast("int").alias("toxic"))
    # Many copies of one toxic text would make all of its words look toxic.
    sketch = F.pandas_udf(lambda texts: texts.map(_sketch).astype("int64"), "long")
    rows = stored(spark, rows.dropDuplicates(["text"]).withColumn("sketch", sketch("text")), "labelled")
    rows = stored(spark, rows.dropDuplicates(["sketch", "toxic"]).drop("sketch"), "labelled")
    sizes = {r["toxic"]: r["count"] for r in rows.groupBy("toxic").count().collect()}
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)

    def count(batches: Iterator[pd.DataFrame], known: set[str] | None = None) -> Iterator[pd.DataFrame]:
        found: Counter[str] = Counter()
        for batch in batches:
            for t in batch["text"]:
                found.update(_stems(t) if known is None else _stems(t) & known)
        rows = pd.DataFrame({"stem": list(found), "n": list(found.values())})
        for at in range(0, len(rows), 50_000):
            yield rows[at : at + 50_000]

    least = max(LEAST_TEXTS, LEAST_SHARE * toxic)
    of_toxic = rows.where("toxic = 1").mapInPandas(count, "stem string, n long")
    of_toxic = of_toxic.groupBy("stem").agg(F.sum("n").alias("toxic")).where(F.col("toxic") >= least).toPandas()
    known = set(of_toxic["stem"])
    of_clean = rows.where("toxic = 0").mapInPandas(lambda b: count(b, known), "stem string, n long")
    of_clean = of_clean.groupBy("stem").agg(F.sum("n").alias("clean")).toPandas()
    terms = _choose_terms(of_toxic.merge(of_clean, "left", "stem").fillna({"clean": 0}), toxic, clean)

    def measure(exact_only: frozenset[str]) -> pd.DataFrame:
        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            lexicon = Lexicon(terms, exact_only)
            for batch in batches:
                got = [features(t, lexicon) for t in batch["text"]]
                yield pd.DataFrame({"toxic": batch["toxic"], "x": [g[0] for g in got], "edited": [g[1] for g in got]})

        return rows.mapInPandas(run, "toxic int, x array<double>, edited array<string>").toPandas()

    # A term whose misspellings are ordinary words of clean texts matches only as written.
    edited = measure(frozenset())
    seen = {k: Counter(t for e in edited["edited"][edited["toxic"] == k] for t in set(e)) for k in (0, 1)}
    exact_only = frozenset(t for t, n in seen[0].items() if seen[1][t] / max(toxic, 1) < LEAST_RATIO * n / max(clean, 1))
    rows_x = measure(exact_only)
    if not len(rows_x):
        return ToxicityModel([], frozenset(), [-4.0, 0.0, 0.0, 0.0])
    weights = _fit_weights(np.stack(rows_x["x"].to_numpy()), rows_x["toxic"].to_numpy(float))
    return ToxicityModel(terms, exact_only, weights)


def fit_sample(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", max_rows: int = MAX_FIT_ROWS) -> DataFrame:
    """Labelled documents to fit on: all, or about ``max_rows`` picked by a hash of the id."""
    labels = labels.where(F.col(id_col).isNotNull()).dropDuplicates([id_col])
    share = min(1.0, 0.95 * max_rows / max(1, labels.count()))
    picked = labels.where(F.pmod(F.xxhash64(id_col, F.lit("fit")), F.lit(1 << 30)) < int(share * (1 << 30)))
    # At most max_rows narrow rows.
    picked = F.broadcast(picked.select(F.col(id_col).alias("__id"), F.col("toxic").alias("__toxic")))
    found = docs.join(picked, F.col(id_col) == F.col("__id"))
    return found.select(F.col("text"), F.col("__toxic").alias("toxic"))


def held_out(id_col: str) -> Column:
    """True for the third of the ids whose labels no model is fitted on."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 3 == 1, F.lit(False))


def corpus_model(spark: SparkSession, docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """A model of ``labels(doc_id, toxic)`` on the texts of ``docs``, without the held-out ids."""
    return fit_toxicity(spark, fit_sample(docs, labels.where(~held_out("doc_id"))))


def drop_toxic(spark: SparkSession, docs: DataFrame, labels: DataFrame, threshold: float = 0.7) -> DataFrame:
    """``docs`` without those that score ``threshold`` or more, by a model of their ``labels``."""
    score = corpus_model(spark, docs, labels).score("text")
    return docs.withColumn("__toxicity", score).where(F.col("__toxicity") < threshold).drop("__toxicity")


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """A toxicity score for every document, and whether its label was kept from the model."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    score = corpus_model(spark, docs, spark.read.parquet(f"{root}/labels.parquet")).score("text")
    return docs.select("doc_id", held_out("doc_id").alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.7).cast("int")
    )
