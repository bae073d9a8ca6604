"""Inputs at the edge: very many rules, endless spans, repeated keys and repeated runs."""

import datetime as dt
import json
import math

from pyspark.sql import functions as F

from fleetlens.functions.users import user_id_text
from fleetlens.operators.context import attach_trace
from fleetlens.operators.targets import match_trace_targets
from fleetlens.operators.traces import assign_span_parents
from fleetlens.plans import envelopes, metrics, performance
from fleetlens.sources.tables import read_table

START = dt.datetime(2026, 3, 1, 12)


def test_thousands_of_target_rules_all_count(spark):
    rules = [("host", f".Site{i}.example") for i in range(1000)] + [("regex", rf"^api{i}\.") for i in range(1000)]
    rules += [("regex", "("), ("host", ""), ("host", None), ("other", "else.example")]
    urls = {
        "a": ("https://x.site999.example/1", True), "b": ("https://notsite1.example/", False), "c": ("http://API731.other/", True),
        "d": ("http://else.example", False), "e": (None, False), "f": ("http://site0.example", True),
    }
    requests = spark.createDataFrame([(k, u) for k, (u, _) in urls.items()], "span_id string, url string")
    table = spark.createDataFrame(rules, "rule_kind string, rule string")
    assert {r.span_id: r.allowed for r in match_trace_targets(requests, table).collect()} == {k: v for k, (_, v) in urls.items()}
    assert not any(r.allowed for r in match_trace_targets(requests, table.where("false")).collect())
    assert {r.span_id for r in match_trace_targets(requests).collect() if r.allowed} == set("abcdf")


def test_endless_spans_are_parents_like_any_other(spark):
    century = 100 * 365 * 86_400_000.0
    spans = [
        ("t", "root", 1, True, True, START, 10.0),
        ("t", "endless", 1, False, True, START, math.inf),
        ("t", "century", 1, False, True, START + dt.timedelta(seconds=1), century),
        ("t", "late", 1, False, False, START + dt.timedelta(days=9000), 5.0),
        ("t", "early", 1, False, False, START + dt.timedelta(milliseconds=500), 5.0),
        ("t", "other", 2, False, False, START, math.nan),
    ]
    schema = "trace_id string, span_id string, thread_id long, is_root boolean, scoped boolean, started_at timestamp, duration_ms double"
    found = {r.span_id: r.parent_span_id for r in assign_span_parents(spark.createDataFrame(spans, schema)).collect()}
    assert found == {"root": None, "endless": "root", "century": "endless", "late": "century", "early": "endless", "other": "root"}


def test_errors_find_endless_traces(spark):
    roots = [("r", 1, "endless", True, START, math.inf), ("r", 1, "short", True, START, 1000.0)]
    spans = spark.createDataFrame(
        roots, "run_id string, thread_id long, trace_id string, is_root boolean, started_at timestamp, duration_ms double"
    )
    times = [(1, START), (2, START + dt.timedelta(days=4000)), (3, START - dt.timedelta(seconds=1))]
    errors = spark.createDataFrame(
        [("r", seq, 1, at, None) for seq, at in times],
        "run_id string, seq long, thread_id long, occurred_at timestamp, trace_id string",
    )
    assert {r.seq: r.trace_id for r in attach_trace(errors, spans).collect()} == {1: "short", 2: "endless", 3: None}


def test_objects_with_a_repeated_key_are_read(spark, sf001):
    read_table(spark, sf001, "targets")
    users = spark.createDataFrame([('{"id": 1, "id": 2}',)], "u string")
    assert users.select(user_id_text(F.col("u"))).first()[0] == "2"


def test_imported_samples_are_the_stored_ones(spark, sf001):
    stored = performance.ingest_performance(spark, sf001)
    read = envelopes.import_envelopes(spark, sf001).where("kind = 'samples'").select("record").collect()
    records = [json.loads(r.record) for r in read]
    assert len(records) == stored.count()
    assert sum(r["request_count"] for r in records) == stored.agg(F.sum("request_count")).first()[0]
