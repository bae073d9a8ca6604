import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from fleetlens.llm import contamination, language, likelihood

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def test_passages_equal_brute_force_and_map_to_the_text(spark, monkeypatch):
    item = " ".join(f"w{i}" for i in range(20))
    items = [(1, item), (2, "Short one"), (3, None), (None, "lonely item"), (10, item), (2, "Short one"), (5, "")]
    texts = [
        None, "", "nothing here", "SHORT, one! and more", "é " + item.upper().replace(" ", "--") + " tail", "short-one" * 3,
        " ".join(f"w{i}" for i in range(12)), "x " * 30 + " ".join(f"w{i}" for i in range(3, 17)), "a lonely item",
    ]
    docs = spark.createDataFrame([(i, t, "old") for i, t in enumerate(texts)], "doc_id long, text string, items string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for size in (1 << 24, 40):
        monkeypatch.setattr(contamination, "AUTOMATON_BYTES", size)
        rows = contamination.find_passages(docs, benchmark).select("*", contamination.hit_words().alias("hit")).collect()
        for row in rows:
            own, hit, found = words(row.text), set(), set()
            for number, text in items:
                parts = words(text)
                for i in range(max(1, len(parts) - 12) if parts else 0):
                    window = parts[i : i + 13]
                    for at in range(len(own) - len(window) + 1):
                        if own[at : at + len(window)] == window:
                            hit |= set(range(at, at + len(window)))
                            found |= {number} - {None}
            assert (row.n_words, row.hit, set(row["items"])) == (len(own), len(hit), found)
            spans = [words(row.text[p.start : p.end]) for p in row.passages]
            assert spans == [own[p.first_word : p.end_word] for p in row.passages]


def test_windows_equal_brute_force_on_texts_of_few_words():
    rng = random.Random(3)
    for length in (1, 2, 3, 4, 7):
        items = [(i, " ".join(rng.choices("abc", k=rng.randint(0, 12)))) for i in range(6)]
        windows = contamination.Windows(items, length)
        for _ in range(200):
            own = rng.choices("abcd", k=rng.randint(0, 25))
            hit, found = set(), set()
            for number, text in items:
                parts = text.split()
                for i in range(max(1, len(parts) - length + 1) if parts else 0):
                    window = parts[i : i + length]
                    for at in range(len(own) - len(window) + 1):
                        if own[at : at + len(window)] == window:
                            hit |= set(range(at, at + len(window)))
                            found.add(number)
            firsts, ends, ids = windows.find([w.encode() for w in own])
            assert {at for a, b in zip(firsts, ends, strict=True) for at in range(a, b)} == hit
            assert ids == found


def test_ten_megabytes_of_benchmark_take_one_scan(spark):
    # 2,000 made-up items of 5 KB that all begin with the same 20 words.
    own = F.transform(F.sequence(F.lit(1), F.lit(500)), lambda i: F.concat(F.lit("w"), F.col("id") * 499 + i, F.lit("x")))
    item = F.concat_ws(" ", F.lit(" ".join(f"start{i}" for i in range(20))), own)
    benchmark = spark.range(2000).select(F.col("id").alias("item_id"), item.alias("text"))
    docs = benchmark.where("item_id = 7").select("item_id", F.substring_index("text", " ", 40).alias("text"))
    found = contamination.find_passages(docs, benchmark)
    assert found._jdf.queryExecution().toString().split("== Physical Plan ==")[1].count("MapInArrow") == 1
    row = found.first()
    assert len(row["items"]) == 2000
    assert [(p.first_word, p.end_word) for p in row.passages] == [(0, 40)]


def test_likelihood_counts_and_prefers_the_corpus(spark):
    texts = [None, "", "The cat sat on the mat", "the cat", "THE mat x", "zzqq " * 3]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    train = docs.where("doc_id < 4")
    model = likelihood.learn(train, likelihood.default_pieces())
    counts = Counter(w for t in texts[:4] for w in re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower()))
    tokens = sum(counts.values()) + 4
    assert model.tokens == tokens
    for row in likelihood.score(docs, model).collect():
        own = re.findall(r"[^\x20\x09-\x0D]+", (texts[row.doc_id] or "").lower())
        base = sum(math.log10((n + 1) / (tokens + len(counts) + 2)) for n in [*(counts[w] for w in own), 4])
        assert (row.n_tokens, row.n_known) == (len(own) + 1, sum(w in counts for w in own) + 1)
        assert row.base_score == pytest.approx(base)
        assert row.score < 0
    score = {r.doc_id: r.score for r in likelihood.score(docs, model).collect()}
    assert score[3] > score[5]


def test_word_score_sums_over_all_segmentations():
    import numpy as np

    pieces = sorted([b" a", b" ab", b"b", b"a", b" "])
    share = {b" a": 0.3, b" ab": 0.2, b"b": 0.1, b"a": 0.15, b" ": 0.25}
    lattice = likelihood.Lattice.of(pieces, np.log([share[p] for p in pieces]))
    got = lattice.word_scores(np.frombuffer(b"abb", np.uint8), np.array([0]), np.array([2]))
    assert math.exp(got[0]) == pytest.approx(0.2 + 0.3 * 0.1 + 0.25 * 0.15 * 0.1)


def test_lattice_score_sums_over_all_segmentations_of_every_word(spark):
    docs = spark.createDataFrame([(1, "The cat zq"), (2, None), (3, "cat cat")], "doc_id long, text string")
    model = likelihood.learn(docs, likelihood.default_pieces())
    weights = dict(zip(model.pieces, model.weights.tolist(), strict=True))

    def share(rest):
        """Probability of the bytes left, by trying every piece that they start with."""
        starts = [rest[:i] for i in range(1, len(rest) + 1) if rest[:i] in weights]
        return sum(math.exp(weights[piece]) * share(rest[len(piece) :]) for piece in starts) if rest else 1.0

    end = (3 + 1) / (model.tokens + 2)
    for row in likelihood.score(docs, model).collect():
        words = {1: [b" the", b" cat", b" zq"], 2: [], 3: [b" cat", b" cat"]}[row.doc_id]
        assert row.lattice_score == pytest.approx(math.log10(end) + sum(math.log10(share(w) * (1 - end)) for w in words))
    assert likelihood.score(docs.where("false"), model).count() == 0


def test_languages_of_held_out_texts(spark, sf001):
    rows = language.document_languages(spark, sf001).join(spark.read.parquet(f"{sf001}/documents.parquet"), "doc_id")
    held_out = [r for r in rows.select("held_out", "lang", "lang_pred", "score").collect() if r.held_out]
    assert sum(r.lang == r.lang_pred for r in held_out) >= 0.97 * len(held_out)
    assert all(0 <= r.score <= 1 for r in held_out)


def test_texts_without_letters_have_no_language(spark):
    network = language.train(["the cat and the dog " * 9, "der Hund und die Katze " * 9] * 4, ["en", "de"] * 4)
    docs = spark.createDataFrame([(None, 1), ("", 2), ("12 !?", 3), ("é", 4), ("und die Katze", 5)], "text string, score int")
    found = {r.text: r for r in language.identify(docs, network).collect()}
    assert [found[t].lang_pred for t in (None, "", "12 !?")] == [language.UNKNOWN] * 3
    assert found["é"].lang_pred != language.UNKNOWN
    assert found["und die Katze"].lang_pred == "de"
    unlabelled = spark.createDataFrame([("x", None)], "text string, lang string")
    assert language.learn_languages(unlabelled).languages == []
