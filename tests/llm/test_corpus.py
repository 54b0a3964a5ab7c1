"""Corpus operators against brute-force versions, round trips and held-out labels, on small made-up rows."""

from __future__ import annotations

import os
import random
import re
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import functions as F

from docfold.llm import chat, decontaminate, embeddings, links, mixing, pii, simhash, tokens, toxicity, urls

LETTERS = "abcdefghijklmnopqrstuvwxyz"


def prose(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choices(LETTERS, k=rng.randint(2, 8))) for _ in range(n))


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Unrelated texts, exact and near copies, null, empty, blank and very long ones."""
    rng = random.Random(7)
    base = [prose(rng, rng.randint(1, 120)) for _ in range(40)]
    long = prose(rng, 30_000)
    near = [base[0] + " tail", base[1].replace(" ", "  "), base[2].upper()]
    return [*base, *base[:5], *near, long, long + " x", None, "", " \t\n", "É ünï 漢字 " * 30]


def frame(spark, texts):
    # An extra column whose name the operators use themselves.
    rows = [(i, t, "id") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, component string")


def components(n: int, pairs) -> list[int]:
    root = list(range(n))
    for _ in range(n):
        changed = False
        for a, b in pairs:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
        if not changed:
            break
    return root


def test_connected_components_of_a_long_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 160)] + [(7, 7), (300, 299)]
    got = {r["id"]: r["component"] for r in links.connected_components(spark, spark.createDataFrame(edges, "a long, b long")).collect()}
    want = components(301, edges)
    assert got == {i: want[i] for e in edges for i in e}


def test_simhash_groups_match_all_pairs(spark, texts):
    got = {r["id"]: r for r in simhash.simhash_groups(spark, frame(spark, texts)).collect()}
    prints = [simhash.fingerprint(t) for t in texts]
    pairs = [(i, j) for i in range(len(texts)) for j in range(i) if ((prints[i] ^ prints[j]) & (2**64 - 1)).bit_count() <= 3]
    assert [got[i]["fingerprint"] for i in range(len(texts))] == prints
    assert [got[i]["component"] for i in range(len(texts))] == components(len(texts), pairs)


def test_simhash_splits_a_large_group_into_tiles(spark, monkeypatch):
    monkeypatch.setattr(simhash, "TILE_ROWS", 8)
    rng = random.Random(1)
    start = rng.getrandbits(63)
    prints = sorted({start ^ (1 << rng.randrange(62)) ^ (1 << rng.randrange(62)) for _ in range(60)})
    found = simhash.near_links(spark, spark.createDataFrame(list(enumerate(prints)), "id long, print long"), 3).collect()
    pairs = [(i, j) for i in range(len(prints)) for j in range(i) if (prints[i] ^ prints[j]).bit_count() <= 3]
    n = len(prints)
    assert components(n, [tuple(r) for r in found]) == components(n, pairs)


def test_near_duplicate_removal_keeps_one_of_each_group_and_rows_without_id(spark):
    rows = [(2, "a b c d"), (1, "a b c d"), (1, "a b c d"), (None, "a b c d"), (3, "q w e r t z u")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(r["doc_id"] or 0 for r in simhash.drop_near_duplicates(spark, docs).collect()) == [0, 1, 3]


def test_vectors_match_all_pairs_in_double_precision(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "TILE_ROWS", 20)
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(6, 16))
    x = np.concatenate([centres[rng.integers(0, 6, 90)] + 0.28 * rng.normal(size=(90, 16)), rng.normal(size=(30, 16))])
    x[5] = x[4]
    x = x.astype(np.float32)
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [1.0] * 15 + [None], [float("inf")] * 16]
    rows = [(i, [float(v) for v in r]) for i, r in enumerate(x)] + [(200 + i, v) for i, v in enumerate(odd)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = {r["id"]: (r["n_links"], r["component"]) for r in embeddings.cosine_groups(spark, vectors).collect()}
    u = x.astype(float) / np.linalg.norm(x.astype(float), axis=1)[:, None]
    near = u @ u.T >= 0.95
    np.fill_diagonal(near, False)
    root = components(len(x), list(zip(*np.nonzero(near), strict=True)))
    want = {i: (int(near[i].sum()), root[i]) for i in range(len(x))} | {200 + i: (0, 200 + i) for i in range(len(odd))}
    assert near.any()
    assert got == want


def test_copies_and_visits_are_held_in_small_parts(spark, monkeypatch):
    same = np.full((200, 4), 0.5)
    sizes = [len(a) for a, _ in embeddings.tile_links(same, same, 0.95)]
    assert sum(sizes) == 40_000 and max(sizes) <= embeddings.HELD_ROWS
    monkeypatch.setattr(embeddings, "TILE_ROWS", 5)
    monkeypatch.setattr(embeddings, "HELD_ROWS", 7)
    vectors = spark.createDataFrame([(i, [1.0, i / 1000]) for i in range(40)], "vec_id long, embedding array<double>")
    assert {tuple(r) for r in embeddings.cosine_groups(spark, vectors).collect()} == {(i, 39, 0) for i in range(40)}


def test_quantisation_error_is_exact():
    unit = np.random.default_rng(0).normal(size=(50, 64))
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    codes, scale, error = embeddings.quantise(unit)
    assert np.allclose(np.linalg.norm(unit - codes * scale[:, None], axis=1), error)
    assert error.max() < 0.02


def test_benchmark_passages_match_a_plain_search(spark):
    rng = random.Random(5)
    items = [prose(rng, 25), prose(rng, 4), "", None, "one two"]
    middle = items[0].split()
    docs = [
        items[0],
        prose(rng, 50) + " " + " ".join(middle[3:15]).upper() + ", " + prose(rng, 5),
        " ".join(middle[:9]),
        "see one--two. One two",
        None,
        "",
        prose(rng, 40_000) + " " + items[1],
    ]
    found = decontaminate.find_passages(spark, frame(spark, docs), spark.createDataFrame(list(enumerate(items)), "item_id long, text string"))
    word = re.compile("[0-9a-z\x80-\U0010ffff]+")
    for row in found.collect():
        words = word.findall((docs[row["doc_id"]] or "").lower())
        hit, named = set(), set()
        for i, item in enumerate(items):
            own = word.findall((item or "").lower())
            size = min(10, len(own))
            for a in range(len(own) - size + 1 if size else 0):
                for b in range(len(words) - size + 1):
                    if words[b : b + size] == own[a : a + size]:
                        hit.update(range(b, b + size))
                        named.add(i)
        got = row["passages"]
        spans = {p for a, b in zip(got["starts"], got["ends"], strict=True) for p in range(a, b)}
        assert (got["n_words"], spans, got["items"]) == (len(words), hit, sorted(named)), row["doc_id"]


def test_benchmark_in_several_parts_and_cut_passages(spark, monkeypatch):
    items = spark.createDataFrame([(i, f"item{i} a{i} b{i} c{i}") for i in range(6)], "item_id long, text string")
    docs = frame(spark, ["x item1 a1 b1 c1, y item4 a4 b4 c4. z", "clean"])
    monkeypatch.setattr(decontaminate, "TABLE_BYTES", 40)
    cut = decontaminate.drop_contaminated(spark, docs, items, whole=False).orderBy("doc_id").collect()
    assert [r["text"] for r in cut] == ["x , y . z", "clean"]
    assert [r["doc_id"] for r in decontaminate.drop_contaminated(spark, docs, items).collect()] == [1]


def test_pseudonyms_keep_format_validity_and_links():
    make = pii.Pseudonyms("secret")
    # Made-up personal data in public test formats.
    text = "card 4111 1111 1111 1111 or 4111111111111111, ssn 123-45-6789, on 2024-02-29, ip 10.0.0.255, call +1 (555) 123-4567, mail ann.b7@example.com"
    new, kinds = make.replace(text)
    assert sorted(kinds) == ["card", "card", "date", "email", "ip", "phone", "ssn"]
    assert re.sub(r"\d", "9", re.sub(r"ip [\d.]+", "", new)).replace(new.split("mail ")[1].split("@")[0], "") != text
    cards = re.findall(r"4[\d ]{15,18}", new)
    assert cards[0].replace(" ", "").strip() == cards[1].strip()
    assert pii.luhn_digit(cards[1].strip()[:-1]) == int(cards[1].strip()[-1])
    assert new.endswith("@example.com")
    for same in ("4111 1111 1111 1112", "999.1.1.1", "2023-02-29", "version 3.1.4.1.5", "", "no data"):
        assert make.replace(same) == (same, [])
    assert make.replace(None) == (None, [])
    assert pii.Pseudonyms("other").replace(text)[0] != new


@pytest.mark.parametrize("size", [1, 2, 10, 97, 1000])
def test_the_permutation_is_one_to_one(size):
    permute = pii.Permutation(b"k")
    assert sorted(permute("x", i, size) for i in range(size)) == list(range(size))


def test_numbers_in_digits_of_other_scripts_are_validated_by_value():
    # Made-up numbers in Arabic digits: the first has the area 000, which isn't given out.
    make = pii.Pseudonyms("k")
    assert make.replace("\u0660\u0660\u0660-\u0661\u0662-\u0661\u0662\u0663\u0664") == ("\u0660\u0660\u0660-\u0661\u0662-\u0661\u0662\u0663\u0664", [])
    assert make.replace("\u0661\u0662\u0663-\u0664\u0665-\u0666\u0667\u0668\u0669") == make.replace("123-45-6789")


def test_social_security_pseudonyms_are_valid_at_the_edges():
    make = pii.Pseudonyms("k")
    make.permute = lambda kind, value, size: value
    for text in ("001-01-0001", "665-99-9999", "667-01-0001", "899-99-9999"):
        assert make.ssn(text) == text


def test_token_counts_match_the_library(spark, texts):
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = tokenizers.Tokenizer.from_file(path)
    texts = [*texts, "a" * 20_000, "x<|endoftext|> y", "\u00a0\u2028 it's  \n\n"]
    got = frame(spark, texts).select("doc_id", tokens.token_count(spark, "text", tokens.read_vocabulary(path)).alias("n")).collect()
    assert {r["doc_id"]: r["n"] for r in got} == {
        i: len(library.encode(t or "", add_special_tokens=False).ids) for i, t in enumerate(texts)
    }


def test_mix_meets_capped_targets(spark):
    rng = random.Random(2)
    rows = [(i, prose(rng, rng.randint(0, 60)), rng.choice(["a", "a", "a", "b", "c", None])) for i in range(400)]
    rows += [rows[0]] * 3 + [(None, None, "d")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = mixing.mix_sources(spark, docs, [5, 2, 1], 1.5, 2.0).collect()
    assert len(got) == len(rows)
    sizes = {s: sum(len((t or "").split()) for _, t, x in rows if x == s) for s in ("a", "b", "c", "d", None)}
    weight = dict(zip(sizes, (5, 2, 1, 5, 2), strict=True))
    capped: set = set()
    while True:
        left = 1.5 * sum(sizes.values()) - sum(2 * sizes[s] for s in capped)
        share = sum(w for s, w in weight.items() if s not in capped)
        target = {s: 2 * sizes[s] if s in capped else left * w / share for s, w in weight.items()}
        if not (more := {s for s in target if target[s] > 2 * sizes[s] + 1e-9} - capped):
            break
        capped |= more
    for s in sizes:
        own = [r for r in got if r["source"] == s]
        assert own[0]["target"] == pytest.approx(target[s])
        assert sum(r["taken"] for r in own) == pytest.approx(target[s], abs=3)
        assert all(0 <= r["taken"] <= 2 * r["size"] for r in own)


def within_one_edit(a: str, b: str) -> bool:
    if a == b:
        return True
    edits = {a[:i] + a[i + 1 :] for i in range(len(a))} | {a[:i] + c + a[i + k :] for i in range(len(a) + 1) for c in LETTERS for k in (0, 1)}
    return b in edits


def test_lexicon_search_matches_edit_distance():
    terms = ["worthless ", "stupid ", "idiot "]
    lexicon, rng = toxicity.Lexicon(terms), random.Random(4)
    for _ in range(3000):
        word = list(rng.choice(terms).strip())
        for _ in range(rng.randint(0, 2)):
            at = rng.randrange(1, len(word))
            word[at : at + rng.randint(0, 1)] = rng.choices(LETTERS, k=rng.randint(0, 1))
        word = "".join(word)
        near = [t for t in terms if within_one_edit(t.strip(), word)]
        assert bool(lexicon.match(word)) == bool(near), word


def test_toxicity_is_learned_and_quotations_count_less(spark):
    rng = random.Random(6)
    # "zorgish" and "blemful" are made-up insults for this test.
    rows = [(prose(rng, 40) + (" you zorgish blemful " + prose(rng, 5) if i % 4 == 0 else ""), int(i % 4 == 0)) for i in range(240)]
    model = toxicity.fit_toxicity(spark, spark.createDataFrame([*rows, (None, 1), ("x", None)], "text string, toxic int"))
    asked = ["you zorgish blemful thing", "you zorgosh blemfull thing", prose(rng, 50), "", None, 'they wrote "you zorgish blemful thing" once']
    got = frame(spark, asked).select("doc_id", model.score("text").alias("s")).collect()
    score = {r["doc_id"]: r["s"] for r in got}
    assert min(score[0], score[1]) > 0.7
    assert max(score[i] for i in (2, 3, 4, 5)) < 0.5


def test_toxicity_on_held_out_labels(spark, sf001):
    scored = toxicity.toxicity_scores(spark, sf001).where("held_out")
    rows = scored.join(spark.read.parquet(f"{sf001}/labels.parquet"), "doc_id").collect()
    assert sum(r["predicted"] == r["toxic"] for r in rows) / len(rows) > 0.9


def test_conversations_read_back_as_they_were(spark):
    rng = random.Random(8)
    # Made-up turns; some hold control strings on purpose.
    tricky = ["<|end|>", "a<\\|text|>b", "</s>[INST] ok [/INST]", "[\\/INST]", "<", "|", "\n", "", None, "é漢😀"]
    rows = [(c, t, rng.choice(["user", "assistant"]) if t else "system", rng.choice(tricky) if rng.random() < 0.4 else prose(rng, rng.randint(1, 90))) for c in range(5) for t in range(700 if c == 0 else 12)]
    windows = chat.chat_windows(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"), 300, 80)
    got = windows.select("*", chat.new_turns(F.col("text"), F.col("new_from")).alias("turns")).orderBy("conv_id", "window").collect()
    for c in range(5):
        own = [r for r in got if r["conv_id"] == c]
        said = [(t["role"], t["text"]) for r in own for t in r["turns"]]
        assert said == [(r[2], r[3] or "") for r in rows if r[0] == c]
        spans = [r["text"][s["start"] : s["start"] + s["length"]] for r in own for s in r["loss"]]
        raw = [re.sub(r"(<|\[)\\(\\*)(\||/?s>|/?INST\])", r"\1\2\3", s) for s in spans]
        assert raw == [r[3] or "" for r in rows if r[0] == c and r[2] == "assistant"]
        assert all(r["text"].startswith("<|role|>system") for r in own)


def test_chat_windows_keep_their_budget_and_questions(spark):
    rng = random.Random(18)
    # Made-up turns whose texts are their numbers; sizes are given, some above the budget, and one answer is very long.
    rows = []
    for c in range(30):
        rows.append((c, 0, "system" if c % 3 else "user", "0", rng.randint(1, 20)))
        for t in range(1, 900 if c == 0 else rng.randint(1, 60)):
            role = rng.choice(["user", "assistant"]) if c % 2 else ("user", "assistant")[t % 2]
            rows.append((c, t, role, str(t), 260 if rng.random() < 0.02 else rng.choice([0, 3, 10, 40, 90])))
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, size long")
    budget, history = 200, 60
    windows = chat.chat_windows(turns, budget, history, tokens="size")
    whole = chat.new_turns(F.col("text"), F.lit(0)).alias("all")
    got = windows.select("conv_id", "window", whole, chat.new_turns(F.col("text"), F.col("new_from")).alias("new")).orderBy("conv_id", "window").collect()
    table = {(c, t): (role, max(size, 1)) for c, t, role, _, size in rows}
    seen = []
    for r in got:
        c, held, new = r["conv_id"], [int(t["text"]) for t in r["all"]], [int(t["text"]) for t in r["new"]]
        seen += [(c, t) for t in new]
        assert held == sorted(set(held)) and held[-len(new) :] == new
        assert sum(table[c, t][1] for t in held) <= budget or len(new) == 1
        assert table[c, 0][0] != "system" or held[0] == 0
        if table[c, new[0]][0] == "assistant":
            questions = [t for t in range(new[0]) if table[c, t][0] == "user"]
            assert not questions or questions[-1] in held
        repeated = [t for t in held if t < new[0] and table[c, t][0] != "system"]
        assert sum(table[c, t][1] for t in repeated[1:]) <= history
    assert seen == [(c, t) for c, t, *_ in rows]
    assert len(got) < 2.2 * sum(max(size, 1) for *_, size in rows) / (budget - history)


def test_url_rules_match_a_plain_search(spark):
    rng = random.Random(9)
    hosts = ["com", "a.com", "b.a.com", "xa.com", "org", "", "a..com"]
    paths = ["/", "/x/", "/x/y", "", "/é"]
    rules = list({(rng.choice(hosts[:5]), rng.choice(paths)): rng.choice(["allow", "block"]) for _ in range(12)}.items())
    rules = [(*k, v) for k, v in rules]
    asked = [f"http://{rng.choice(hosts)}{rng.choice(paths)}{rng.choice(['', '?q=://', '#f', 'z'])}" for _ in range(300)]
    asked += ["http://A.com/x/"] * 400 + [None, "", "a.com/x/", "x://"]
    pages = spark.createDataFrame(list(enumerate(asked)), "page_id long, url string")
    got = urls.judge_urls(spark, pages, spark.createDataFrame(rules, "host string, path string, verdict string")).collect()
    assert len(got) == len(asked)
    for r in got:
        url = asked[r["id"]] or ""
        rest = url.split("://", 1)[1] if "://" in url else ""
        host = re.match("[^/?#]*", rest)[0]
        path = re.match("[^?#]*", rest[len(host) :])[0]
        host = host.lower()
        fit = [(len(h + p), h + p, v) for h, p, v in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
        longest = [f[1:] for f in fit if f[0] == max(fit)[0]]
        assert (r["host"], r["path"]) == (host, path)
        assert (r["rule"], r["verdict"]) in (longest or [(None, "allow")]), url


def test_card_numbers_beside_other_numbers_are_replaced():
    make = pii.Pseudonyms("secret")
    # Made-up text around a public test number.
    card = "4111 1111 1111 1111"
    new = make.replace(card)[0]
    for text in ("{} 123", "2 {}", "1234 {}", "1234-5678 {} 12/27", "AB12 {}", "{} 2024-13-45"):
        assert make.replace(text.format(card)) == (text.format(new), ["card"]), text
    assert make.replace("2 4111111111111111") == ("2 " + new.replace(" ", ""), ["card"])
    assert make.replace(card + " 2024-02-29")[1] == ["card", "date"]
    table = " ".join(str(n) for n in range(10, 99))
    assert make.replace(f"{table}, {card}") == (f"{table}, {new}", ["card"])


def test_phone_numbers_without_a_plus_are_replaced():
    make = pii.Pseudonyms("secret")
    # Made-up numbers of the range kept for fiction.
    new = make.replace("+1 212-555-0143")[0].removeprefix("+1 ")
    assert new != "212-555-0143"
    for text in ("{}", "call {}.", "1-{}", "{} 5552", "{} 917"):
        assert make.replace(text.format("212-555-0143")) == (text.format(new), ["phone"]), text
    for sep in ". ":
        two = sep.join(["212", "555", "0143"])
        assert make.replace(f"{two} {two}") == (" ".join([new.replace("-", sep)] * 2), ["phone", "phone"])
    for same in ("112-555-0143", "212-155-0143", "212-555-014", "3212-555-0143"):
        assert make.replace(same) == (same, [])


def test_lexicon_search_finds_errors_in_the_first_letter():
    terms = ["worthless ", "stupid ", "moron ", "idiot"]
    lexicon = toxicity.Lexicon(terms, frozenset({toxicity.FIRST_LETTER + "moron "}))
    for word in ("ztupid", "tupid", "xstupid", "1diot", "diots", "orthless", "morom"):
        assert lexicon.match(word)[1] == 1, word
    assert lexicon.match("stupid") == ("stupid ", 0)
    for word in ("boron", "oron", "upid", "ztupit", "s", "stupidly"):
        assert lexicon.match(word) is None, word


def test_first_letter_errors_that_are_ordinary_words_are_clean(spark):
    rng = random.Random(15)
    # "zorgish" and "blemful" are made-up insults, and "torgish" is an ordinary word here.
    rows = [(prose(rng, 40) + (" zorgish blemful" if i % 4 == 0 else " torgish"), int(i % 4 == 0)) for i in range(240)]
    model = toxicity.fit_toxicity(spark, spark.createDataFrame(rows, "text string, toxic int"))
    got = frame(spark, ["you xlemful lemful thing", "a torgish torgish thing"]).select("doc_id", model.score("text").alias("s"))
    score = {r["doc_id"]: r["s"] for r in got.collect()}
    assert score[0] > 0.7 and score[1] < 0.5


def test_mixed_texts_hold_the_words_that_the_mix_takes(spark):
    rows = [(1, "a b\tc ", 3, 7), (2, "d  e f", 3, 2), (3, "g", 1, 2), (4, "h", 1, 0), (5, None, 0, 0)]
    mixed = spark.createDataFrame(rows, "doc_id long, text string, size long, taken long")
    got = sorted((r["doc_id"], r["text"], r["taken"]) for r in mixing.repeated_texts(mixed).collect())
    assert got == [(1, "a", 1), (1, "a b\tc ", 3), (1, "a b\tc ", 3), (2, "d  e", 2), (3, "g", 1), (3, "g", 1)]


def test_a_target_just_below_an_epoch_is_that_epoch(spark):
    docs = spark.createDataFrame([(1, "w " * 101, "a"), (2, "w " * 76, "b")], "doc_id long, text string, source string")
    got = {r["source"]: (round(r["target"], 2), r["taken"]) for r in mixing.mix_sources(spark, docs, [5, 2, 1]).collect()}
    assert got["b"] == (75.86, 76)


def test_personal_data_beside_commas_and_slashes_and_in_other_spellings():
    """All values are made up."""
    make = pii.Pseudonyms("k")

    def replace(text):
        return make.replace(text)[0]

    new = replace("John,4111111111111111,12/27")
    assert new.startswith("John,4") and new.endswith(",12/27") and "4111111111111111" not in new
    for text in ("7,4111111111111111,5", "1980-02-03T00:00", "+49 30 1234567"):
        assert replace(text) != text
    one, two = replace("10.0.0.1,10.0.0.2").split(",")
    assert one != "10.0.0.1" and two != "10.0.0.2"
    one, two = replace("212-555-0143/212-555-0144").split("/")
    assert one == replace("212-555-0143") != "212-555-0143" and two == replace("212-555-0144") != "212-555-0144"
    same = {re.sub(r"\D", "", replace(t))[-10:] for t in ("+15551234567", "+1 555 123 4567", "(555) 123-4567", "+1-555-123-4567")}
    assert len(same) == 1
    assert re.sub(r"\D", "", replace("+49 30 1234567")) == re.sub(r"\D", "", replace("+49301234567"))
    numbers = {replace(f"212-555-{i:04d}") for i in range(500)}
    assert len(numbers) == 500 and all(re.fullmatch(r"[2-9]\d\d-[2-9]\d\d-\d{4}", n) for n in numbers)
    assert replace("3,14159265358979 and 1,234,567.89") == "3,14159265358979 and 1,234,567.89"


def test_a_cluster_without_a_key_gets_a_secret_of_its_own(spark):
    def session(master, **conf):
        return SimpleNamespace(conf=conf, sparkContext=SimpleNamespace(master=master))

    drawn = pii.pseudonym_key(session("spark://host:7077"))
    assert len(drawn) == 64 and drawn == pii.pseudonym_key(session("yarn"))
    assert pii.pseudonym_key(session("yarn", **{pii.KEY_SETTING: "made up"})) == "made up"
    assert pii.pseudonym_key(spark) == "trial"
