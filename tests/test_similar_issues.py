"""Issues whose messages differ by few words form families."""

import random

from pyspark.sql import functions as F

from fleetlens.functions import fingerprint as fp
from fleetlens.operators import errors as E
from fleetlens.operators.similar_sets import similar_families
from fleetlens.plans import errors


def brute_force(sets, likeness=0.8):
    """The smallest id that similar sets of one kind lead to, comparing all pairs."""
    family = {i: i for _, i, _ in sets}
    links = [
        (i, j) for k, i, a in sets for m, j, b in sets
        if i < j and k == m and a and b and len(set(a) & set(b)) / len(set(a) | set(b)) >= likeness
    ]
    changed = True
    while changed:
        changed = False
        for i, j in links:
            low = min(family[i], family[j])
            changed |= family[i] != low or family[j] != low
            family[i] = family[j] = low
    return family


def test_families_as_by_brute_force(spark):
    draw = random.Random(11)
    words = [f"w{i}" for i in range(14)]
    sets = []
    for i in range(250):
        base = draw.sample(words, draw.choice([0, 1, 3, 4, 5, 8, 9, 10, 12]))
        sets.append((draw.choice("ab"), f"{i:03}", base))
    # Exactly 0.8: four of five, and eight of ten.
    sets += [("c", "900", list("abcd")), ("c", "901", list("abcde")), ("c", "902", list("abcdefghi")), ("c", "903", list("abcdefghz"))]
    # Near copies in a large family, and one that only their common words reach.
    sets += [("d", f"x{i:03}", [*"abcdefghijk", f"own{i}"]) for i in range(60)] + [("d", "y", list("abcdefghij")), ("d", "z", None)]
    table = spark.createDataFrame(sets, "kind string, id string, items array<string>")
    got = {r.id: r.family for r in similar_families(table).collect()}
    assert got == brute_force(sets)
    assert got["901"] == "900" and got["903"] == "902" and got["y"] == "x000"


def test_issues_of_made_up_events(spark):
    # Invented messages: the first two differ in one word of nine, the last has the same words in another class.
    texts = [("A", "the cart could not be saved for user anna", 2), ("A", "the cart could not be saved for user bob now", 1),
             ("A", "the cart could not be saved for user bob", 3), ("A", "", 1), ("B", "the cart could not be saved for user bob", 1)]
    rows = [(c, m) for c, m, n in texts for _ in range(n)]
    events = E.issue_keys(spark.createDataFrame(rows, "exception_class string, message string").withColumns(
        {"message_fingerprint": F.lit(None).cast("string"), "user": F.lit(None).cast("string")}))
    got = sorted((r.exception_class, r.events, r.family_issues, r.family_events) for r in E.merge_similar_issues(events).collect())
    assert got == [("A", 1, 1, 1), ("A", 1, 3, 6), ("A", 2, 3, 6), ("A", 3, 3, 6), ("B", 1, 1, 1)]


def test_families_of_landed_issues(spark, sf001):
    keyed = errors.issue_events(spark, sf001).withColumn("template", fp.normalize_message(F.col("message")))
    issues = {(r.exception_class, r.fingerprint): r for r in keyed.groupBy("exception_class", "fingerprint").agg(
        F.count("*").alias("n"), F.min("template").alias("template")).collect()}
    expected = brute_force([(c, (c, f), r.template.split()) for (c, f), r in issues.items()])
    got = {(r.exception_class, r.fingerprint): r for r in errors.merge_similar_issues(spark, sf001).collect()}
    assert {k: (k[0], r.family) for k, r in got.items()} == expected
    for key, r in got.items():
        members = [k for k in expected if expected[k] == expected[key]]
        assert (r.events, r.family_issues, r.family_events) == (issues[key].n, len(members), sum(issues[k].n for k in members))
