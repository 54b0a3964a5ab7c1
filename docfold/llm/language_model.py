"""How likely each text is under a language model that is trained on the corpus itself.

The model is a maximum-entropy one. A word's probability is that of its class times
that of the word in its class, each a softmax over weights of what stands before it:
the last word, the last two, and the words two and three places back on their own.
These features are hashed into tables of fixed size. Classes group word endings that
have the same neighbours, so rare words profit from the context as well; within a
class, the rarer words share one place by their counts.

Counts cover all training texts. Every task trains on its own texts, starting from
the same weights, and the weights are averaged by how often a task met a feature.
Only the most frequent words go to all tasks; the counts of the others are joined.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import chain, repeat
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docfold.llm.links import stored

SENT_WORDS = 200_000
CLASSES = 32
MEMBERS = 32
ENDINGS = 512
FREQUENT = 4096
TABLE_BITS = 14
RATE = 0.3
MINIBATCH = 4096
BATCH_WORDS = 200_000
COUNTED_WORDS = 300_000
_UNIT = 1 << 16
SCORES = "n_tokens long, n_known long, counts_log double, model_log double, others array<string>, times array<long>"
_MIX = np.uint64(0x9E3779B97F4A7C15)


def ending(word: bytes) -> int:
    """The number of a word's last two bytes, below ``ENDINGS``. The end of a text has the number ``ENDINGS``."""
    return crc32(word[-2:]) % ENDINGS


def _words(text: str | None) -> list[bytes]:
    return (text or "").encode().lower().split()


def _parts(texts: pd.Series) -> Iterator[list[list[bytes]]]:
    """The words of the texts, some texts at a time."""
    part, held = [], 0
    for t in texts:
        part.append(_words(t))
        held += len(part[-1])
        if held > BATCH_WORDS:
            yield part
            part, held = [], 0
    if part:
        yield part


def count_words(spark: SparkSession, texts: DataFrame) -> DataFrame:
    """``(word, pair, n)`` of ``texts(text)``: counts of words (``pair`` is -1; a null word is the end of a text),
    and of neighbouring endings (``pair`` is the first times ``ENDINGS + 1``, plus the second)."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known: dict[bytes, int] = {}
        sizes, endings, pairs, texts_ = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros((ENDINGS + 1) ** 2, np.int64), 0

        def counted() -> pd.DataFrame:
            return pd.DataFrame({"word": pd.Series([w.decode() for w in known], dtype=object), "pair": -1, "n": sizes[: len(known)]})

        for batch in batches:
            for part in _parts(batch["text"]):
                fresh = set().union(*part) - known.keys()
                known.update(zip(fresh, range(len(known), len(known) + len(fresh)), strict=True))
                endings = np.r_[endings, np.fromiter(map(ending, fresh), np.int64, len(fresh))]
                lengths = np.array([len(ws) for ws in part])
                ids = np.fromiter(map(known.__getitem__, chain.from_iterable(part)), np.int64, lengths.sum())
                new = np.bincount(ids, minlength=len(known))
                new[: len(sizes)] += sizes
                sizes, texts_ = new, texts_ + len(part)
                # A text's last word is followed by its end.
                seq = np.full(len(ids) + len(part), ENDINGS)
                seq[np.arange(len(ids)) + np.repeat(np.arange(len(part)), lengths)] = endings[ids]
                inside = seq[:-1] != ENDINGS
                pairs += np.bincount((seq[:-1] * (ENDINGS + 1) + seq[1:])[inside], minlength=len(pairs))
                if len(known) > COUNTED_WORDS:
                    yield counted()
                    known, sizes, endings = {}, np.zeros(0, np.int64), np.zeros(0, np.int64)
        yield counted()
        at = np.flatnonzero(pairs)
        yield pd.DataFrame({"word": None, "pair": np.r_[at, -1], "n": np.r_[pairs[at], texts_]})

    counts = texts.select("text").mapInPandas(count, "word string, pair long, n long")
    return stored(spark, counts.groupBy("word", "pair").agg(F.sum("n").alias("n")).where("n > 0"), "words")


def ending_classes(pairs: np.ndarray, classes: int) -> np.ndarray:
    """The class of each ending, from counts of neighbouring endings: those with the same neighbours go together.

    Spherical k-means from the most frequent endings. The end of a text is the last class.
    """
    both = np.hstack([pairs, pairs.T])[:ENDINGS].astype(float)
    weight = both.sum(1)
    rows = np.sqrt(both / np.maximum(weight, 1)[:, None])
    centres = rows[np.argsort(-weight, kind="stable")[: classes - 1]]
    for _ in range(20):
        nearest = np.argmax(rows @ centres.T, axis=1)
        for k in range(classes - 1):
            total = (rows[nearest == k] * weight[nearest == k, None]).sum(0)
            if size := np.linalg.norm(total):
                centres[k] = total / size
    return np.r_[nearest, classes - 1]


@dataclass
class Model:
    """The words sent to all tasks, most frequent first, with their counts and what the model knows of them.

    ``member`` is a word's place in its class; the last place is that of all other words, whose
    counts add up to ``rest``. ``visits`` counts how often training met each row of the tables.
    """

    words: list[bytes | None]
    counts: np.ndarray
    classes: np.ndarray
    member: np.ndarray
    rest: np.ndarray
    class_bias: np.ndarray
    member_bias: np.ndarray
    tables: np.ndarray
    visits: np.ndarray

    @cached_property
    def ids(self) -> dict[bytes | None, int]:
        return {w: i for i, w in enumerate(self.words)}

    @cached_property
    def endings(self) -> np.ndarray:
        return np.array([ENDINGS if w is None else ending(w) for w in self.words], np.int64)

    @cached_property
    def slopes(self) -> np.ndarray:
        return np.full(self.visits.shape, 0.01, np.float32)

    def encoded(self, texts: list[list[bytes]]) -> Encoded:
        """The tokens of some texts: all words, then one end each."""
        sizes = np.array([len(ws) + 1 for ws in texts])
        tokens = chain.from_iterable(chain(ws, (None,)) for ws in texts)
        word = np.fromiter(map(self.ids.get, tokens, repeat(-1)), np.int64, sizes.sum())
        last = self.endings[word]
        unsent = np.flatnonzero(word < 0)
        text = np.repeat(np.arange(len(texts)), sizes)
        place = np.arange(len(word)) - (np.cumsum(sizes) - sizes)[text]
        others = [texts[t][p] for t, p in zip(text[unsent].tolist(), place[unsent].tolist(), strict=True)]
        last[unsent] = np.fromiter(map(ending, others), np.int64, len(others))
        return Encoded(word, last, text, place, unsent, others)

    def outcomes(self, tokens: Encoded) -> tuple[np.ndarray, np.ndarray]:
        return self.classes[tokens.ending], np.where(tokens.word < 0, MEMBERS - 1, self.member[tokens.word])

    def log_chances(self, tokens: Encoded, train: bool = False) -> np.ndarray:
        """The natural log of each token's class and member probability; ``train`` also moves the weights."""
        group, member = self.outcomes(tokens)
        features = _features(tokens, group)
        out = np.empty(len(group))
        for at in range(0, len(group), MINIBATCH):
            part = slice(at, at + MINIBATCH)
            rows = [f[part] for f in features]
            k, m = group[part], member[part]
            score = self.tables[0].take(rows[0], axis=0)
            for f in rows[1:-1]:
                score += self.tables[0].take(f, axis=0)
            inner = self.tables[1].take(rows[-1], axis=0) + self.member_bias.take(k, axis=0)
            score += self.class_bias
            (log, chances), (inner_log, inner_chances) = _softmax(score, k, train), _softmax(inner, m, train)
            out[part] = log + inner_log
            if train:
                score, inner = np.ascontiguousarray(chances.T), np.ascontiguousarray(inner_chances.T)
                each = np.arange(len(k))
                score[each, k] -= 1
                inner[each, m] -= 1
                for f in rows[:-1]:
                    self._move(0, f, score)
                self._move(1, rows[-1], inner)
        return out

    def _move(self, table: int, rows: np.ndarray, slope: np.ndarray) -> None:
        """One step against the summed slopes of each row, shorter the more a row has moved before."""
        order = np.argsort(rows.astype(np.uint16), kind="stable")
        ordered = rows[order]
        starts = np.r_[True, ordered[1:] != ordered[:-1]]
        first = np.flatnonzero(starts)
        times = np.diff(np.r_[first, len(rows)])
        moved, total = ordered[first], slope.take(order[first], axis=0)
        # Most rows come once; only the others need adding up.
        if (several := times > 1).any():
            again = np.repeat(several, times)
            inner = np.flatnonzero(starts[again])
            # Seen as complex numbers, two columns are added at a time.
            pairs = slope.take(order[again], axis=0).view(np.complex64)
            total[several] = np.add.reduceat(pairs, inner, axis=0).view(np.float32)
        weights, slopes, visits = self.tables[table], self.slopes[table], self.visits[table]
        grown = slopes[moved] + np.einsum("ij,ij->i", total, total) / total.shape[1]
        slopes[moved] = grown
        total *= (RATE / np.sqrt(grown))[:, None]
        weights[moved] = weights.take(moved, axis=0) - total
        visits[moved] += times


@dataclass
class Encoded:
    """Tokens in text order; ``word`` is -1 for those in ``others``, which stand at ``unsent``."""

    word: np.ndarray
    ending: np.ndarray
    text: np.ndarray
    place: np.ndarray
    unsent: np.ndarray
    others: list[bytes]


def _softmax(scores: np.ndarray, chosen: np.ndarray, whole: bool) -> tuple[np.ndarray, np.ndarray]:
    """Log probabilities of the chosen columns and, if ``whole``, all probabilities with a row for each column.

    Numpy is several times faster along long rows than across short ones.
    """
    turned = np.ascontiguousarray(scores.T)
    turned -= turned.max(axis=0)
    log = turned[chosen, np.arange(len(chosen))].astype(float)
    np.exp(turned, out=turned)
    total = turned.sum(axis=0)
    if whole:
        turned /= total
    return log - np.log(total), turned


def _features(tokens: Encoded, group: np.ndarray) -> list[np.ndarray]:
    """Table rows of each token's context: four for its class, one for its place in the class."""
    frequent = (tokens.word >= 0) & (tokens.word < FREQUENT)
    symbol = np.where(frequent, tokens.word, FREQUENT + tokens.ending)
    many = FREQUENT + ENDINGS + 2

    def back(k: int) -> np.ndarray:
        moved = np.full(len(symbol), many - 1)
        moved[k:] = np.where(tokens.place[k:] >= k, symbol[:-k], many - 1)
        return moved

    def row(kind: int, value: np.ndarray) -> np.ndarray:
        return ((value * 8 + kind).astype(np.uint64) * _MIX >> np.uint64(64 - TABLE_BITS)).astype(np.int64)

    one, two, three = back(1), back(2), back(3)
    return [row(1, one), row(2, two), row(3, three), row(4, one * many + two), row(5, one * CLASSES + group)]


def _start(counts: DataFrame) -> tuple[Model, int, int]:
    """The untrained model of ``count_words``, with the number of training tokens and of distinct ones."""
    words = counts.where("pair < 0")
    size = F.floor(F.log2("n") * 16)
    sizes = words.where("word is not null").groupBy(size.alias("size")).agg(F.count("*").alias("words")).toPandas()
    sizes = sizes.sort_values("size", ascending=False)
    sent = sizes[sizes["words"].cumsum() <= SENT_WORDS]["size"]
    top = words.where("word is not null").where(size >= int(sent.min())).toPandas() if len(sent) else pd.DataFrame({"word": [], "n": []})
    top = top.sort_values(["n", "word"], ascending=[False, True])
    ends = words.where("word is null").agg(F.sum("n")).first()[0] or 0
    known = [None, *(w.encode() for w in top["word"])]
    known_counts = np.r_[ends, top["n"].to_numpy(np.int64)].astype(np.int64)

    pairs = np.zeros((ENDINGS + 1) ** 2, np.int64)
    seen = counts.where("pair >= 0").select("pair", "n").toPandas()
    pairs[seen["pair"]] = seen["n"]
    classes = ending_classes(pairs.reshape(ENDINGS + 1, ENDINGS + 1), CLASSES)

    # The most frequent words of a class have a place each.
    group = classes[[ENDINGS, *map(ending, known[1:])]]
    member, taken = np.full(len(known), MEMBERS - 1), [0] * CLASSES
    for i, k in enumerate(group.tolist()):
        if taken[k] < MEMBERS - 1:
            member[i] = taken[k]
            taken[k] += 1

    last = F.crc32(F.substring(F.col("word").cast("binary"), -2, 2)) % ENDINGS
    by_ending = words.where("word is not null").groupBy(last.alias("ending")).agg(F.sum("n").alias("n"), F.count("*").alias("words")).toPandas()
    tokens = np.bincount(classes[by_ending["ending"]], by_ending["n"], CLASSES)
    distinct = np.bincount(classes[by_ending["ending"]], by_ending["words"], CLASSES)
    own = member < MEMBERS - 1
    in_class = np.bincount(group[own] * MEMBERS + member[own], known_counts[own], CLASSES * MEMBERS).reshape(CLASSES, MEMBERS)
    tokens[-1], distinct[-1] = tokens[-1] + ends, distinct[-1] + (ends > 0)
    others = tokens - in_class.sum(1)
    rest = others + 0.1 * (distinct - np.array(taken) + 1).clip(1)
    in_class[:, -1] = others
    exists = np.arange(MEMBERS)[None, :] < np.array(taken)[:, None]
    exists[:, -1] = True
    # The end has its class to itself.
    exists[-1, -1] = False
    member_bias = np.where(exists, np.log(in_class + 0.1), -1e4).astype(np.float32)
    # No word can be in a class without endings.
    class_bias = np.where(np.isin(np.arange(CLASSES), classes), np.log(tokens + 0.5), -1e4).astype(np.float32)
    shape = (2, 1 << TABLE_BITS)
    model = Model(
        known,
        known_counts,
        classes,
        member,
        rest,
        class_bias,
        member_bias,
        np.zeros((*shape, CLASSES), np.float32),
        np.zeros(shape, np.int64),
    )
    return model, int(tokens.sum()), int(distinct.sum())


def _trained(spark: SparkSession, model: Model, texts: DataFrame) -> Model:
    """``model`` after one pass over all ``texts(text)``."""
    shared = spark.sparkContext.broadcast(model)
    rows_in_block = 1024

    def train(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = Model(**vars(shared.value) | {"tables": shared.value.tables.copy(), "visits": shared.value.visits.copy()})
        for batch in batches:
            for part in _parts(batch["text"]):
                own.log_chances(own.encoded(part), train=True)
        # Whole numbers add up to the same sum in any order.
        weighted = np.rint(own.tables * float(_UNIT)).astype(np.int64) * own.visits[:, :, None]
        for b, (w, v) in enumerate(zip(weighted.reshape(-1, rows_in_block, CLASSES), own.visits.reshape(-1, rows_in_block), strict=True)):
            if v.any():
                yield pd.DataFrame({"block": [b], "weights": [w.tobytes()], "visits": [v.tobytes()]})

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[int, list[np.ndarray]] = {}
        for batch in batches:
            for row in batch.itertuples(index=False):
                arrays = [np.frombuffer(x, np.int64) for x in (row.weights, row.visits)]
                sums[row.block] = [a + b for a, b in zip(sums[row.block], arrays, strict=True)] if row.block in sums else arrays
        if sums:
            yield pd.DataFrame({"block": [*sums], "weights": [w.tobytes() for w, _ in sums.values()], "visits": [v.tobytes() for _, v in sums.values()]})

    kind = "block long, weights binary, visits binary"
    blocks = texts.select("text").mapInPandas(train, kind).repartition("block").mapInPandas(add, kind)
    tables, visits = np.zeros_like(model.tables), np.zeros_like(model.visits)
    for row in blocks.collect():
        v = np.frombuffer(row["visits"], np.int64)
        w = np.frombuffer(row["weights"], np.int64).reshape(-1, CLASSES)
        tables.reshape(-1, rows_in_block, CLASSES)[row["block"]] = w / np.maximum(v, 1)[:, None] / _UNIT
        visits.reshape(-1, rows_in_block)[row["block"]] = v
    return Model(**vars(model) | {"tables": tables, "visits": visits})


def _text_score(spark: SparkSession, model: Model, text: str) -> Column:
    """A struct column: n_tokens, n_known, counts_log, model_log, others, times.

    The numbers cover the tokens that were sent to all tasks, and lack the counts of ``others``.
    """
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf(SCORES)
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        model = shared.value
        counts_log, rest_log = np.log10(model.counts + 0.1), np.log10(model.rest)

        def scores(part: list[list[bytes]]) -> pd.DataFrame:
            tokens, n = model.encoded(part), len(part)
            group, member = model.outcomes(tokens)
            sent = tokens.word >= 0
            from_counts = np.where(sent, counts_log[tokens.word], 0.0)
            chance = model.log_chances(tokens) / np.log(10)
            chance += np.where(member == MEMBERS - 1, from_counts - rest_log[group], 0.0)
            others: list[dict[bytes, int]] = [{} for _ in part]
            for t, w in zip(tokens.text[tokens.unsent].tolist(), tokens.others, strict=True):
                others[t][w] = others[t].get(w, 0) + 1
            return pd.DataFrame(
                {
                    "n_tokens": np.bincount(tokens.text, minlength=n),
                    "n_known": np.bincount(tokens.text, sent & (model.counts[tokens.word] > 0), n).astype(np.int64),
                    "counts_log": np.bincount(tokens.text, from_counts, n),
                    "model_log": np.bincount(tokens.text, chance, n),
                    "others": [[w.decode() for w in o] for o in others],
                    "times": [[*o.values()] for o in others],
                }
            )

        for texts in batches:
            yield pd.concat([scores(part) for part in _parts(texts)] or [scores([])], ignore_index=True)

    return score(text)


def language_model_scores(
    spark: SparkSession, docs: DataFrame, train: Column, id_col: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``(id, train, n_tokens, n_known, train_tokens, base_score, score)`` for each row of ``docs``.

    Tokens are the words of a text, with A-Z in lower case, and its end; a null or
    empty text is only an end. Counts and weights come from the rows where ``train``
    is true, repeated rows included. ``n_known`` tokens occur there. ``score`` is the
    model's log10 probability of the text, and ``base_score`` that of the words'
    frequencies alone. Without any row to train on, all tokens are unknown.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(train, F.lit(False)).alias("train"), F.col(text).alias("text"))
    seen = rows.where("train").select("text")
    counts = count_words(spark, seen)
    model, n, distinct = _start(counts)
    model = _trained(spark, model, seen)

    # Rows are told apart by number, as ids may repeat or be missing.
    scored = rows.select("id", "train", F.monotonically_increasing_id().alias("row"), _text_score(spark, model, "text").alias("s"))
    scored = stored(spark, scored.select("id", "train", "row", "s.*"), "scores")
    others = scored.select("row", F.explode(F.arrays_zip("others", "times")).alias("o")).select("row", F.col("o.others").alias("word"), "o.times")
    found = others.join(counts.where("pair < 0").select("word", "n"), "word", "left")
    known = F.col("n").isNotNull()
    found = found.groupBy("row").agg(
        F.sum(F.col("times") * F.log10(F.coalesce("n", F.lit(0)) + 0.1)).alias("more_log"),
        F.sum(F.when(known, F.col("times")).otherwise(0)).alias("more_known"),
    )
    more = F.coalesce("more_log", F.lit(0.0))
    return scored.join(found, "row", "left").select(
        "id",
        "train",
        "n_tokens",
        (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(n).cast("long").alias("train_tokens"),
        (F.col("counts_log") + more - F.col("n_tokens") * float(np.log10(n + 0.1 * (distinct + 1)))).alias("base_score"),
        (F.col("model_log") + more).alias("score"),
    )


def scored_documents(spark: SparkSession, root: str) -> DataFrame:
    """The likelihood of every document under a model trained on nine tenths of them."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    tenth = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10
    scores = language_model_scores(spark, docs, tenth != 0)
    return scores.select(F.col("id").alias("doc_id"), (~F.col("train")).alias("held_out"), *scores.columns[2:])
