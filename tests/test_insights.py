"""Jobs that look for causes: each case is small and made up, with its answer written out."""

import datetime as dt
from dataclasses import replace
from fleetlens.operators import errors as E
from fleetlens.operators import targets as TG
from fleetlens.operators import traces as TR
from fleetlens.plans import errors
from fleetlens.policy import DEFAULT

T0 = dt.datetime(2024, 5, 1, 12, 0)


def at(seconds):
    return T0 + dt.timedelta(seconds=seconds)


def rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=repr)


def test_returning_issue_skips_a_release(spark):
    data = [
        ("E", "f", "production", "r1", at(0)), ("E", "f", "production", "r3", at(50)), ("E", "f", "production", "r3", at(60)),
        ("G", "g", "production", "r2", at(20)), ("G", "g", "production", "r3", at(70)), ("G", "g", "production", None, at(80)),
    ]
    keyed = spark.createDataFrame(data, "exception_class string, fingerprint string, environment string, release string, occurred_at timestamp")
    found = rows(E.returning_issues(keyed), "exception_class", "release", "last_release", "events", "first_seen", "last_seen")
    assert found == [("E", "r3", "r1", 2, at(50), at(60))]


def test_precursor_lift(spark):
    # Invented breadcrumbs: "tap" precedes only class A, "load" precedes everything.
    crumb = "array<struct<category:string,message:string>>"
    data = [("A", [("ui", "tap"), ("ui", "tap"), ("net", None)]), ("A", [("net", None)]), ("B", [("net", None)]), ("B", None)]
    events = spark.createDataFrame(data, f"exception_class string, breadcrumbs {crumb}")
    found = {(r.exception_class, r.category): (r.errors, r.class_errors, round(r.lift, 6)) for r in E.error_precursors(events).collect()}
    assert found == {("A", "ui"): (1, 2, 2.0), ("A", "net"): (2, 2, round(4 / 3, 6)), ("B", "net"): (1, 2, round(2 / 3, 6))}


def test_statement_only_when_switched_on(spark, odd):
    on = replace(DEFAULT, breadcrumbs=False, capture_sql_statement=True)
    assert "sql_statement" not in errors.error_events(spark, odd, with_trace=False).columns
    assert "sql_statement" not in errors.error_events(spark, odd, replace(on, strict_privacy=True), with_trace=False).columns
    # An invented failing statement.
    raw = spark.createDataFrame(
        [("s", "r", 1, "SQLError", "while executing `SELECT a FROM t WHERE mail = 'jo@example.com' AND n = 7`", T0)],
        "source_id string, run_id string, seq bigint, exception_class string, message string, occurred_at timestamp",
    ).selectExpr(
        "*", "'production' environment", "'1' release", "'h' server_name", "null::string context", "null::string user",
        "null::string trace_id", "null::array<string> stack", "null::array<struct<sql:string,message:string>> causes",
    )
    found = rows(E.failing_statements(E.build_error_events(raw, on)), "sql_statement", "events", "runs", "first_seen")
    assert found == [("SELECT a FROM t WHERE mail = ? AND n = ?", 1, 1, T0)]


SPAN = (
    "trace_id string, span_id string, parent_span_id string, is_root boolean, name string, kind string,"
    "started_at timestamp, duration_ms double, data map<string,string>"
)


def test_own_time_takes_overlapping_children_off_once(spark):
    data = [
        ("t", "root", None, True, "GET /a", "controller", at(0), 1000.0, None),
        ("t", "x", "root", False, "x", "other", at(0.1), 300.0, None),
        ("t", "y", "root", False, "y", "other", at(0.2), 100.0, None),
        ("t", "z", "root", False, "z", "other", at(0.9), 500.0, None),
        ("t", "endless", "gone", False, "w", "other", at(0.5), float("inf"), None),
    ]
    found = {r.name: r.own_us for r in TR.time_breakdown(spark.createDataFrame(data, SPAN)).collect()}
    assert found == {"GET /a": 600_000, "x": 300_000, "y": 100_000, "z": 500_000, "w": 0}


def test_repeated_statements_need_one_parent(spark):
    query = {"db.statement": "SELECT ?"}
    data = [("t", "root", None, True, "GET /a", "controller", T0, 1000.0, None)]
    data += [("t", f"a{i}", "root", False, "q", "database", T0, 2.0, query) for i in range(5)]
    data += [("t", f"b{i}", "a0", False, "q", "database", T0, 2.0, query) for i in range(4)]
    found = rows(TR.repeated_statements(spark.createDataFrame(data, SPAN)), "root_name", "db_system", "traces", "bursts", "spans", "largest", "total_ms")
    assert found == [("GET /a", None, 1, 1, 5, 5, 10.0)]


def test_trace_id_exposure(spark):
    requests = spark.createDataFrame(
        [("1", "https://api.shop.test/x", "t", None), ("2", "https://API.shop.test/y", "t", "00-given"),
         ("3", "https://ads.test/", "t", None), ("4", None, "t", None), ("5", "https://ads.test/", None, None)],
        "span_id string, url string, trace_id string, traceparent string",
    )
    targets = spark.createDataFrame([("host", "shop.test")], "rule_kind string, rule string")
    found = rows(TG.trace_id_exposure(requests, targets), "host", "requests", "preset", "without_list", "with_list")
    assert found == [("ads.test", 2, 0, 1, 0), ("api.shop.test", 2, 1, 1, 1), (None, 1, 0, 1, 0)]
