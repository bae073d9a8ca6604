"""Requests join their traces, and critical paths add up."""

import datetime as dt
import math

from pyspark.sql import functions as F
from fleetlens.operators import traces as TR
from fleetlens.operators.critical_path import critical_path
from fleetlens.plans import traces

START = dt.datetime(2026, 3, 1, 12)
SPANS = "trace_id string, span_id string, parent_span_id string, name string, kind string, started_at timestamp, duration_ms double"


def test_a_critical_path_worked_out_by_hand(spark):
    # Milliseconds from the root's start.  b ends last and waits for c; a runs beside b but for its first 20 ms.
    runs = [("root", None, 0, 100), ("a", "root", 10, 40), ("b", "root", 30, 60), ("c", "b", 50, 100), ("d", "c", 60, math.inf),
            ("e", "root", 5, 0), ("f", "b", 20, 15)]
    rows = [("t", i, parent, i, "job", START + dt.timedelta(milliseconds=at), float(ms)) for i, parent, at, ms in runs]
    got = {r.name: (r.traces, r.critical_us) for r in critical_path(spark.createDataFrame(rows, SPANS)).collect()}
    # From 100 back: root 90-100, c 50-90 (cut to b), b 35-50, f 30-35 (cut to b), root 0-30, as a ended after 30.
    assert got == {"root": (1, 40000), "c": (1, 40000), "b": (1, 15000), "f": (1, 5000)}


def test_critical_paths_add_up_to_root_durations(spark, sf001):
    spans = traces.kept_spans(spark, sf001)
    found = traces.trace_critical_path(spark, sf001)
    total = found.groupBy("root_name").agg(F.sum("critical_us").alias("us"))
    roots = TR._root_names(spans).join(spans.where("is_root"), "trace_id").groupBy("root_name").agg(F.sum(F.round(F.col("duration_ms") * 1000)).cast("long").alias("us"))
    assert sorted(map(tuple, total.collect())) == sorted(map(tuple, roots.collect())) != []


def test_requests_join_their_trace(spark):
    kept = [("t", "root", True, "production", "1.0"), ("t", "x", False, "production", "1.0"), ("u", "other", True, None, None)]
    kept = spark.createDataFrame(kept, "trace_id string, span_id string, is_root boolean, environment string, release string")
    raw = [("root", True, START, 1000.004), ("x", False, START, 5.0), ("other", True, START, 2000.0)]
    raw = spark.createDataFrame(raw, "span_id string, is_root boolean, started_at timestamp, duration_ms double")
    # Ends in milliseconds: r4 ends first, r1 with the root, r2 after it; only three places are left.
    ends = {"r1": ("t", 1000.004, 200), "r2": ("t", 1000.01, 200), "r3": ("t", 700.0, None), "r4": ("t", 5.0, 0), "r5": ("t", 800.0, 404),
            "r6": (None, 1.0, 200), "r7": ("gone", 1.0, 200), "r8": ("u", 1500.0, 201)}
    rows = [(t, i, "post", "https://api.example/x", status, None, START, ms) for i, (t, ms, status) in ends.items()]
    requests = spark.createDataFrame(
        rows, "trace_id string, span_id string, method string, url string, status int, traceparent string, started_at timestamp, duration_ms double")
    got = {r.span_id: (r.parent_span_id, r.data, r.environment, r.name, r.kind) for r in TR.request_spans(requests, raw, kept, 5).collect()}
    name = "POST api.example", "http"
    assert got == {
        "r3": ("root", {}, "production", *name), "r4": ("root", {}, "production", *name), "r5": ("root", {"status": "404"}, "production", *name),
        "r8": ("other", {"status": "201"}, None, *name),
    }


def test_complete_traces_keep_all_their_spans(spark, sf001, out_dir):
    stored = traces.complete_traces(spark, sf001, out_dir=out_dir)
    spans = traces.ingest_traces(spark, sf001, out_dir=out_dir)
    assert spans.drop("data").exceptAll(stored.drop("data")).count() == 0
    assert stored.count() == stored.select("span_id").distinct().count() > spans.count()
    assert stored.groupBy("trace_id").count().agg(F.max("count")).first()[0] <= 500
