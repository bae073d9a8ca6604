"""Containers of intervals, found in one pass."""

import random
import time

from fleetlens.operators.nesting import innermost_containers

SCHEMA = "thread long, id string, start double, end double, holds boolean"


def containers(spark, rows):
    return {r.id: r.container for r in innermost_containers(spark.createDataFrame(rows, SCHEMA), ["thread"]).collect()}


def test_containers_as_by_comparing_all_pairs(spark):
    draw = random.Random(2)
    rows = []
    for i in range(1500):
        start = float(draw.randrange(40))
        length = draw.choice([0, 1, 2, 5, 5, 9, 30, float("inf"), -3])
        rows.append((draw.choice([1, 2, 3, None]), f"{i:04}", start, start + length, draw.random() < 0.7))
    expected = {}
    for thread, own, start, end, _ in rows:
        around = [
            (s, -e, i) for t, i, s, e, holds in rows
            if holds and t == thread and i != own and s <= start <= e and e >= end
        ]
        if around:
            expected[own] = max(around)[2]
    assert containers(spark, rows + rows[:50]) == expected


def test_a_busy_thread_takes_time_in_proportion(spark):
    # One open span holds all others, which overlap each other in thousands.
    def seconds(n):
        rows = [(1, "outer", 0.0, 1e12, True)] + [(1, f"{i:07}", float(i), i + 5000.0, True) for i in range(1, n)]
        began = time.monotonic()
        found = containers(spark, rows)
        assert len(found) == n - 1 and set(found.values()) == {"outer"}
        return time.monotonic() - began

    seconds(1000)
    assert seconds(100_000) < 60
