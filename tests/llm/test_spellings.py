import random
import re
from collections import Counter

import pytest

from fleetlens.llm import spellings

UPPER = {ord(c): c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"}


def one_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and (a[i + 1 :] == b[i + 1 :] if len(a) == len(b) else a[i:] == b[i + 1 :])


def brute_force(counts):
    rows = {}
    for word, n in counts.items():
        near = [w for w in counts if abs(len(w) - len(word)) < 2 and one_apart(w, word)]
        best = min(near, key=lambda w: (-counts[w], w), default=None)
        form = best if best and counts[best] >= 10 * n else None
        rows[word] = [form, None, n, len(near), counts[form] if form else None]
    for word, row in rows.items():
        root = word
        while rows[root][0]:
            root = rows[root][0]
        row[1] = root
    return {w: tuple(r) for w, r in rows.items()}


def made_up_words():
    # Invented words with edits of all kinds at all places, in long and short words.
    draw = random.Random(3)
    words = Counter({"".join(draw.choices("abcéñz", k=7)): draw.choice([1, 2, 30, 400]) for _ in range(300)})
    long = "".join(draw.choices("abcdefgh", k=64))
    for word in [*list(words)[:80], "aaaaaaaa", long, long + "xyxyx"]:
        for _ in range(4):
            i = draw.randrange(len(word) + 1)
            words[word[:i] + draw.choice(["", "a", "y", "ÿ"]) + word[i + draw.randrange(2) :]] += draw.choice([1, 5])
    words.update({"x" * 3000: 2, "x" * 2999: 40, "x" * 2998: 400, long: 50, long + "x": 4, "abcabcd": 10, "abcabce": 100, "abcabcf": 1000})
    return words


@pytest.mark.parametrize("symbols", [2, 8])
def test_groups_as_by_brute_force(spark, monkeypatch, symbols):
    monkeypatch.setattr(spellings, "SYMBOLS", symbols)
    words = made_up_words()
    table = spark.createDataFrame([(7, *r) for r in words.items()] + [(7, None, 3)], "key int, word string, n long")
    got = {r.word: tuple(r)[1:] for r in spellings.group_spellings(table).collect()}
    assert got == brute_force(words)


def test_words_are_counted_over_whole_texts(spark):
    texts = ["Straßen-STRASSEN straßen", "déjà×vues déjà×vues", None, "", "short words", "ÀÉÎÕÜÝÞ Àéîõüýþ ÀÉÎÕÜÝÞ", "Ωstrassen Ж", "strassen " * 5000]
    docs = spark.createDataFrame([(t,) for t in [*texts, texts[0]]], "text string")
    counts = Counter(w for t in [*texts, texts[0]] for w in re.findall("[A-Za-zÀ-ÿ]+", (t or "").translate(UPPER)))
    got = {r.word: r.n for r in spellings.count_words(docs).collect()}
    assert got == {w: n for w, n in counts.items() if len(w) >= 7 and n >= 2}


def test_empty_tables(spark):
    words = spellings.count_words(spark.createDataFrame([], "text string"))
    assert spellings.group_spellings(words).count() == 0
