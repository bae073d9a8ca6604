"""Which open interval each interval began in, in one ordered pass."""

from __future__ import annotations

import sys
from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The pass travels to Python workers by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def innermost_containers(intervals: DataFrame, within: list[str]) -> DataFrame:
    """(id, container): the container with the latest start around each interval.

    ``intervals`` has the columns ``within``, ``id``, ``start`` and ``end``
    (doubles, ends may be infinite) and ``holds``, whether an interval can be
    a container.  A container has the same ``within``, starts no later than
    the interval, contains its start and ends no earlier.  Of several with one
    start, the shortest counts, then the greatest id.  Intervals without a
    container give no row, and copies of an interval count once.

    Rows are dealt by ``within`` and sorted by start, and a task keeps only
    the containers that can still matter: one that started earlier and ended
    earlier than another never will.  So a group takes time in proportion to
    its rows and memory for its deepest nesting, however many rows it has.
    """
    group = F.to_json(F.array(*(F.col(c).cast("string") for c in within))).alias("group")
    rows = intervals.select(group, "id", "start", F.nanvl("end", F.lit(float("inf"))).alias("end"), "holds")
    ordered = rows.repartition("group").sortWithinPartitions("group", "start", F.desc("end"), "id")
    return ordered.mapInArrow(_containers, "id string, container string")


def _containers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    # Open containers, ends falling; kept negated, as bisect wants them rising.
    ends: list[float] = []
    ids: list[str] = []
    together: list[tuple[str, float]] = []
    last = None

    def settle() -> Iterator[tuple[str, str]]:
        """Containers of the intervals that share the last start."""
        for own, end in together:
            at = bisect_right(ends, -end) - 1
            if at >= 0 and ids[at] == own:
                at -= 1
            if at >= 0:
                yield own, ids[at]
        together.clear()

    def to_batch(found: list[tuple[str, str]]) -> pa.RecordBatch:
        columns = zip(*found, strict=True) if found else ([], [])
        return pa.RecordBatch.from_arrays([pa.array(c, pa.string()) for c in columns], ["id", "container"])

    for batch in batches:
        found: list[tuple[str, str]] = []
        for group, own, start, end, holds in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if last != (group, start):
                found += settle()
                if last is None or last[0] != group:
                    ends.clear()
                    ids.clear()
                last = group, start
            if together and together[-1][0] == own:
                continue
            if holds and end >= start:
                while ends and ends[-1] > -end:
                    ends.pop()
                    ids.pop()
                ends.append(-end)
                ids.append(own)
            together.append((own, max(start, end)))
        yield to_batch(found)
    yield to_batch(list(settle()))
