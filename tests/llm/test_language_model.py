"""The language model: plain counts, probabilities that add up to one, and gains on texts it hasn't seen. All texts are made up."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from docfold.llm import language_model as lm

SCHEMA = "doc_id long, text string, word string, n int, row string"


def corpus(rng: random.Random, n: int) -> list[str]:
    """Texts in two languages; a verb follows a noun, and the end follows a verb."""
    tongues = [(["cat", "dog", "cow"], ["runs", "eats", "naps"]), (["chat", "chien", "vache"], ["court", "mange", "dort"])]
    out = []
    for _ in range(n):
        nouns, verbs = rng.choice(tongues)
        out.append(" ".join(f"{rng.choice(nouns)} {rng.choice(verbs)}" for _ in range(rng.randint(1, 20))))
    return out


@pytest.fixture(scope="module")
def docs(spark):
    texts = corpus(random.Random(5), 300)
    odd = [None, "", " \t\n", "CAT Runs", "É " * 40_000, "unseen words here", texts[0]]
    rows = [(i, t, "w", i, "r") for i, t in enumerate([*texts, *odd])]
    return spark.createDataFrame([*rows, rows[3], (None, "cat runs", "w", 1, "r")], SCHEMA)


def test_counts_equal_plain_ones_and_context_helps(spark, docs, monkeypatch):
    monkeypatch.setattr(lm, "SENT_WORDS", 5)
    monkeypatch.setattr(lm, "COUNTED_WORDS", 4)
    got = lm.language_model_scores(spark, docs, F.col("doc_id") % 5 != 0).collect()
    assert len(got) == docs.count()
    rows = [(r["doc_id"], [*(r["text"] or "").replace("CAT Runs", "cat runs").split(), None]) for r in docs.collect()]
    c: Counter = Counter()
    for i, w in rows:
        if i is not None and i % 5:
            c.update(w)
    n, v = sum(c.values()), len(c)
    want = sorted((i or -1, len(w), sum(x in c for x in w), round(sum(math.log10((c[x] + 0.1) / (n + 0.1 * (v + 1))) for x in w), 3)) for i, w in rows)
    assert sorted((r["id"] or -1, r["n_tokens"], r["n_known"], round(r["base_score"], 3)) for r in got) == want
    assert {r["train_tokens"] for r in got} == {n}
    ordinary = [r for r in got if r["id"] is not None and r["id"] < 300 and not r["train"]]
    assert sum(r["score"] for r in ordinary) > 0.6 * sum(r["base_score"] for r in ordinary)
    assert all(r["score"] < 0 for r in got)


def test_the_chances_of_all_next_words_add_up_to_one(spark, docs):
    seen = docs.where("doc_id < 200")
    model, _, distinct = lm._start(lm.count_words(spark, seen))
    model = lm._trained(spark, model, seen)
    words = [w for w in model.words if w is not None]
    assert len(words) + 1 == distinct
    # One unseen word for each class stands for all of them.
    unseen = {}
    for w in (bytes([a, b]) for a in range(33, 127) for b in range(33, 127)):
        unseen.setdefault(int(model.classes[lm.ending(w)]), w)
    total = 0.0
    for before in ([b"cat"], [b"vache", b"dort"]):
        texts = [[*before, w] for w in [*words, *unseen.values()]] + [before]
        tokens = model.encoded(texts)
        group, member = model.outcomes(tokens)
        chance = np.exp(model.log_chances(tokens))
        other = member == lm.MEMBERS - 1
        chance[other] *= (np.where(tokens.word < 0, 0, model.counts[tokens.word])[other] + 0.1) / model.rest[group[other]]
        total += chance[tokens.place == len(before)].sum()
    assert unseen.keys() == set(model.classes[:-1].tolist())
    assert total == pytest.approx(2, abs=1e-3)


def test_nothing_to_train_on_and_no_rows(spark, docs):
    rows = lm.language_model_scores(spark, docs.limit(5), F.lit(False)).collect()
    assert len(rows) == 5 and all(r["n_known"] == 0 and r["train_tokens"] == 0 and r["base_score"] == 0 for r in rows)
    assert lm.language_model_scores(spark, docs.limit(0), F.lit(True)).count() == 0
