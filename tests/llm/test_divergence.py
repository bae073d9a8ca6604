import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from fleetlens.llm import divergence

UPPER = {ord(c): c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"}


def brute_force(rows, min_docs=3):
    count, held, groups = Counter(), Counter(), defaultdict(set)
    for text, lang, source in rows:
        lang, source = lang or "", source or ""
        groups[lang].add(source)
        words = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(UPPER))
        count.update((lang, source, w) for w in words)
        held.update((lang, w) for w in set(words))
    pairs, terms = {}, {}
    for lang, sources in groups.items():
        kept = [w for (own, w), n in held.items() if own == lang and n >= min_docs]
        total = {s: sum(count[lang, s, w] for w in kept) for s in sources}

        def share(n, all_n):
            return 1 + 1_000_000_000 * (n + 1) // (all_n + len(kept))

        for s in sources:
            p = {w: share(count[lang, s, w], total[s]) for w in kept}
            for o in sources - {s}:
                q = {w: share(count[lang, o, w], total[o]) for w in kept}
                pairs[lang, s, o] = sum((p[w] - q[w]) ** 2 // q[w] for w in kept)
            for w in kept:
                q = share(sum(count[lang, o, w] for o in sources), sum(total.values()))
                if count[lang, s, w] and p[w] > q:
                    terms[lang, s, w] = (p[w] - q) ** 2 // q
    return pairs, terms


def odd_rows():
    draw = random.Random(5)
    words = ["Éa", "éa", "the", "The", "x1y", "naïve", "ж", *("w" + chr(97 + i) for i in range(20))]
    rows = [
        (" ".join(draw.choices(words, k=draw.randrange(30))), draw.choice(["en", "de", None]), draw.choice(["a", "b", "c", "é", None]))
        for _ in range(200)
    ]
    return [*rows, *rows[:5], (None, "en", "a"), ("", "fr", "only"), ("12 !", "fr", "two"), ("rare rare", "en", "no term"), ("the " * 3000, "en", "a")]


@pytest.mark.parametrize("tile_counts", [1 << 16, 8])
def test_sources_compare_as_by_brute_force(spark, monkeypatch, tile_counts):
    monkeypatch.setattr(divergence, "TILE_COUNTS", tile_counts)
    rows = odd_rows()
    # Further columns, named like those that the comparison makes, change nothing.
    docs = spark.createDataFrame([(*r, 1, 2) for r in rows], "text string, lang string, source string, term int, n int")
    found = divergence.compare_sources(docs)
    pairs, terms = brute_force(rows)
    assert {tuple(r)[:3]: r.value for r in found.pairs.collect()} == pairs
    assert {tuple(r)[:3]: r.value for r in found.terms.collect()} == terms


def test_empty_table(spark):
    found = divergence.compare_sources(spark.createDataFrame([], "text string, lang string, source string"))
    assert found.pairs.count() == found.terms.count() == 0


def test_tree_walks_pairs_in_small_steps(monkeypatch):
    monkeypatch.setattr(divergence, "WALK", 3)
    matrix = np.random.default_rng(1).integers(0, 4, (5, 19)) // 3
    rows, columns = np.nonzero(matrix)
    tree = divergence.QuadTree(5, rows, columns, 100 * rows + columns)
    met = Counter()
    for one, two, node, other in tree.meetings():
        for i, j, a, b in zip(one.tolist(), two.tolist(), node.tolist(), other.tolist(), strict=True):
            column = tree.values[a if a >= 0 else b] % 100
            assert (a >= 0, b >= 0) == (matrix[i, column] > 0, matrix[j, column] > 0)
            met[i, j, column] += 1
    assert met == {(i, j, k): 1 for i in range(5) for j in range(i + 1, 5) for k in range(19) if matrix[i, k] or matrix[j, k]}
