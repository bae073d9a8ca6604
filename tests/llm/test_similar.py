import random
import re

import numpy as np

from fleetlens.operators.components import connected_components
from fleetlens.llm.embedding_forest import Trees, _grow, similar_vectors
from fleetlens.llm.similar_texts import Forest, matched_nodes, similar_texts


def classes_of(nodes, linked):
    """Smallest reachable node of each, by plain search."""
    found = {}
    for root in sorted(nodes):
        stack = [root]
        while stack:
            node = stack.pop()
            if node not in found:
                found[node] = root
                stack += linked[node]
    return found


def test_components_are_named_after_their_smallest_node(spark):
    edges = [(1, 2), (2, 3), (9, 8), (3, 3), (7, 7), (8, 9), (None, 1)] + [(100 + i, 101 + i) for i in range(40)]
    rows = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    expected = {1: 1, 2: 1, 3: 1, 7: 7, 8: 8, 9: 8} | {100 + i: 100 for i in range(41)}
    assert {r.node: r.component for r in rows} == expected


def test_similar_texts_equal_brute_force(spark):
    rng = random.Random(2)
    vocabulary = [f"w{i}" for i in range(400)]
    texts = [None, "", "!!", "one", "One!", "two words"]
    for _ in range(25):
        words = [rng.choice(vocabulary) for _ in range(rng.choice([6, 40, 150]))]
        texts.append(" ".join(words))
        for _ in range(rng.randint(0, 6)):
            words = list(words)
            words[rng.randrange(len(words))] = rng.choice(vocabulary)
            texts.append(" ".join(words).upper())
    docs = spark.createDataFrame([(10 + i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, id string")
    # Small blocks, so that groups are compared in several parts.
    rows = {r.doc_id: r for r in similar_texts(docs, forest=Forest(block=3)).collect()}

    def shingles(text):
        words = re.findall(r"[a-z0-9]+", (text or "").lower())
        return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    sets = {10 + i: shingles(t) for i, t in enumerate(texts)}
    linked = {
        a: [b for b in sets if a != b and sets[a] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])] for a in sets
    }
    assert {k: r.n_links for k, r in rows.items()} == {k: len(v) for k, v in linked.items()}
    assert {k: r.class_id for k, r in rows.items()} == classes_of(sets, linked)


def test_similar_texts_of_rows_without_ids_and_of_nothing(spark):
    docs = spark.createDataFrame([(None, "a b c d e f"), (3, "a b c d e f")], "doc_id long, text string")
    assert sorted(similar_texts(docs).collect(), key=str) == [(3, 0, 3), (None, 0, None)]
    assert similar_texts(docs.where("false")).count() == 0


def test_texts_that_share_an_id_have_links_of_their_own(spark):
    near, other = " ".join(f"a{i}" for i in range(60)), " ".join(f"b{i}" for i in range(60))
    rows = [(1, near), (1, other), (2, near + " end"), (3, other + " end"), (4, "alone"), (4, "alone")]
    found = similar_texts(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(tuple(r) for r in found) == [(1, 1, 1), (1, 1, 1), (2, 1, 1), (3, 1, 1), (4, 1, 4), (4, 1, 4)]


def test_crowded_trie_nodes_give_way_to_longer_prefixes():
    root = np.array([1, 1, 1, 2, 2, 2, 2, 2, 3])
    path = np.array([(0, 1), (0, 2), (5, 1), (0, 1), (0, 1), (0, 1), (0, 2), (7, 1), (0, 0)]) @ [1 << 32, 1]
    assert matched_nodes(root, path, sparse=3).tolist() == [0, 3, 6, 7, 8, 9]
    assert matched_nodes(root, path, sparse=4).tolist() == [0, 3, 7, 8, 9]
    assert matched_nodes(root, path, sparse=5).tolist() == [0, 3, 8, 9]


def test_similar_vectors_equal_brute_force_and_skip_unusable_ones(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(60, 16))
    vectors = [(c + rng.normal(size=16) * 0.12).tolist() for c in centres for _ in range(10)]
    vectors[7] = vectors[5]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [1.0] * 3]
    rows = list(enumerate(vectors + odd))
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = {r.vec_id: r for r in similar_vectors(table, trees=Trees(leaf=64)).collect()}
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    np.fill_diagonal(near, False)
    linked = {i: np.flatnonzero(row).tolist() for i, row in enumerate(near)}
    links = sum(r.n_links for r in found.values())
    assert links >= 0.97 * near.sum()
    assert all(found[i].n_links <= len(linked[i]) for i in linked)
    for i in range(len(vectors), len(rows)):
        assert tuple(found[i]) == (i, 0, i, True)
    same = sum(found[i].component_id == c for i, c in classes_of(linked, linked).items())
    assert same >= 0.97 * len(vectors)


def test_similar_vectors_count_all_links_of_a_group_that_fills_many_leaves(spark):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(2, 16))
    vectors = [(centres[i % 3 // 2] + rng.normal(size=16) * 0.05).tolist() for i in range(1500)]
    vectors[3] = vectors[0]
    table = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")
    # Small blocks, so that the groups are compared in several parts.
    found = {r.vec_id: r for r in similar_vectors(table, trees=Trees(leaf=32, block=300)).collect()}
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    assert {i: r.n_links for i, r in found.items()} == {i: int(row.sum()) - 1 for i, row in enumerate(near)}
    assert {r.component_id for r in found.values()} == {0, 2}


def test_vectors_of_one_direction_go_through_the_forest_as_one(spark):
    rng = np.random.default_rng(5)
    one = rng.normal(size=8)
    # Scaled copies, nearly equal vectors whose projections are equal, and others.
    vectors = [one * s for s in rng.uniform(0.1, 9, 600)] + [-one + rng.normal(size=8) * 1e-9 for _ in range(600)]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = similar_vectors(table, trees=Trees(leaf=64)).collect()
    assert {(r.vec_id // 600, r.n_links, r.component_id) for r in found} == {(0, 599, 0), (1, 599, 600)}


def test_equal_projections_are_split_between_both_sides(spark):
    members = spark.range(4000).selectExpr("id", "1L as leaf", "array_repeat(float(0.5), 5) as places")
    leaves = _grow(members, Trees(), 5).groupBy("leaf").count().collect()
    assert len(leaves) == 32
    assert max(r["count"] for r in leaves) < 400


def test_vectors_that_share_an_id_have_links_of_their_own(spark):
    rows = [(1, [1.0, 0.0]), (1, [0.0, 1.0]), (2, [1.0, 0.1]), (3, [0.1, 1.0])]
    found = similar_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert sorted(tuple(r) for r in found) == [(1, 1, 1, True), (1, 1, 1, True), (2, 1, 1, False), (3, 1, 1, False)]
    nothing = spark.createDataFrame([], "vec_id long, embedding array<double>")
    assert similar_vectors(nothing).count() == 0
