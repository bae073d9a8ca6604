"""The spans that decided how long a trace took."""

from __future__ import annotations

import sys
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.routes import transaction_name
from fleetlens.operators.traces import MAX_SPAN_US

# The walk travels to Python workers by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def critical_path(spans: DataFrame) -> DataFrame:
    """Time on the critical path per root name, span name and kind.

    ``spans`` are those of stored traces, so a trace has few enough to be one
    row.  A span's run is cut to that of its parent.  Read backwards from the
    root's end, a span waits for the child that ended last, which is read
    likewise; the time between its children is its own.  Spans that ran beside
    the path have no time on it.  Runs that are empty or not finite are left
    out with all spans below them.
    """
    start = F.unix_micros("started_at")
    finite = F.col("duration_ms").between(0, MAX_SPAN_US / 1000)
    end = start + F.when(finite, F.round(F.col("duration_ms") * 1000)).otherwise(0).cast("bigint")
    item = F.struct("span_id", "parent_span_id", start.alias("start"), end.alias("end"), transaction_name(F.col("name")).alias("name"), "kind")
    traces = spans.groupBy("trace_id").agg(F.collect_list(item).alias("spans"))
    walked = traces.select("spans").mapInArrow(_walk_traces, "root_name string, name string, kind string, own_us long")
    return walked.groupBy("root_name", "name", "kind").agg(F.count("*").alias("traces"), F.sum("own_us").alias("critical_us"))


def _walk_traces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per trace, name and kind with time on the path."""
    for batch in batches:
        found = []
        for spans in batch.column("spans").to_pylist():
            below = defaultdict(list)
            for span in spans:
                below[span["parent_span_id"]].append(span)
            for root in below.pop(None, ()):
                own = defaultdict(int)
                for span, us in _path(root, below):
                    own[span["name"], span["kind"]] += us
                found += [(root["name"], *key, us) for key, us in own.items() if us]
        columns = zip(*found, strict=True) if found else ([], [], [], [])
        types = [pa.string(), pa.string(), pa.string(), pa.int64()]
        arrays = [pa.array(c, t) for c, t in zip(columns, types, strict=True)]
        yield pa.RecordBatch.from_arrays(arrays, ["root_name", "name", "kind", "own_us"])


def _path(root: dict, below: dict[str, list[dict]]) -> Iterator[tuple[dict, int]]:
    """(span, own time) along the path, from the end of ``root`` to its start."""

    def children(span: dict) -> Iterator[dict]:
        cut = [{**c, "start": max(c["start"], span["start"]), "end": min(c["end"], span["end"])} for c in below.get(span["span_id"], ())]
        return iter(sorted((c for c in cut if c["start"] < c["end"]), key=lambda c: (-c["end"], c["start"], c["span_id"])))

    at = root["end"]
    open_spans = [(root, children(root))]
    while open_spans:
        span, earlier = open_spans[-1]
        child = next((c for c in earlier if c["end"] <= at), None)
        since = child["end"] if child else span["start"]
        yield span, at - since
        at = since
        if child:
            open_spans.append((child, children(child)))
        else:
            open_spans.pop()
