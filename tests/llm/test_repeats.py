"""Periodic runs against a search over all periods, on made-up words."""

from __future__ import annotations

import random

import numpy as np
import pytest

from docfold.llm import repeats


def plain_runs(words, min_words=6, min_turns=4):
    """Every stretch whose words equal those q before them; the smallest period of each."""
    found = {}
    for q in range(1, len(words) // min_turns + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j > i and j - i + q >= max(min_words, min_turns * q):
                found.setdefault((i, j - i + q), q)
            i = j + 1
    return sorted(((s, n, q) for (s, n), q in found.items()), key=lambda r: (r[0], r[2]))


def made_up(rng: random.Random) -> str:
    words = []
    for _ in range(rng.randint(0, 6)):
        turn = rng.choices("abc", k=rng.randint(1, 6))
        words += turn * rng.randint(1, 9) + turn[: rng.randint(0, len(turn))] + rng.choices("abcdef", k=rng.randint(0, 3))
    return " ".join(words)


@pytest.mark.parametrize(("min_words", "min_turns"), [(6, 4), (9, 3), (20, 5)])
def test_runs_of_many_texts_equal_a_plain_search(min_words, min_turns):
    rng = random.Random(3)
    texts = [made_up(rng) for _ in range(1500)] + [None, "", " ", "a", "a " * 6, "a b " * 500, "x y z " * 7 + "x"]
    got = repeats._runs_of_texts(texts, min_words, min_turns)
    for t, (n, *runs, _) in zip(texts, got, strict=True):
        words = (t or "").split()
        assert n == len(words)
        assert list(zip(*runs, strict=True)) == plain_runs(words, min_words, min_turns), t


def test_a_word_repeated_through_a_long_text_takes_no_quadratic_time():
    words = np.zeros(300_000, np.int64)
    assert repeats.find_runs(words, words) == [(0, 300_000, 1)]


def test_report_and_removal(spark):
    texts = {1: "so so so so so so it  goes", 2: None, 3: "", 4: "plain  text", 5: "a b " * 4 + "c " * 6, 6: "é\t" * 8}
    docs = spark.createDataFrame([(i, t, "runs") for i, t in [*texts.items(), (None, "z " * 7), (4, "plain  text")]], "doc_id long, text string, runs string")
    clean = {r["doc_id"]: r["text"] for r in repeats.without_repeats(docs).collect()}
    assert clean == {1: "so it goes", 2: None, 3: "", 4: "plain  text", 5: "a b c", 6: "é", None: "z"}
    rows = {r["doc_id"]: r for r in repeats.repetition_report(docs).collect()}
    assert [rows[5][c] for c in ("n_runs", "start", "length", "period", "exponent_milli")] == [2, 8, 6, 1, 6000]
    assert rows[2]["n_runs"] == 0 and rows[2]["start"] is None and rows[2]["runs_sha256"] == rows[3]["collapsed_sha256"]
    assert repeats.repetition_report(docs.limit(0)).count() == 0


def test_a_batch_may_end_with_the_text_that_fills_a_part(spark, monkeypatch):
    monkeypatch.setattr(repeats, "BATCH_WORDS", 3)
    docs = spark.createDataFrame([(i, "so " * 8) for i in range(20)], "doc_id long, text string")
    assert {r["text"] for r in repeats.without_repeats(docs).collect()} == {"so"}
    assert repeats._runs_of_texts([], 6, 4) == []
