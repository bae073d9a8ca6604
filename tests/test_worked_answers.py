"""Jobs over a small folder of invented tables, with answers worked out by hand."""

import datetime as dt
import json

import pytest

from fleetlens.functions.fingerprint import message_fingerprint
from fleetlens.plans import errors, metrics, operations, performance, traces

T0 = dt.datetime(2026, 3, 2, 10, 0, 0)
DAY = dt.date(2026, 3, 2)


def at(seconds):
    return T0 + dt.timedelta(seconds=seconds)


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("worked")

    def write(name, schema, rows):
        spark.createDataFrame(rows, schema).write.parquet(str(folder / f"{name}.parquet"))

    def timing(name, ms, environment="production", release="1", n=1, second=0):
        return [("s", "r1", at(second), name, ms, environment, release)] * n

    write(
        "timings", "source_id string, run_id string, ts timestamp, transaction_name string, duration_ms double, environment string, release string",
        [
            *timing("GET /items/41", 40.0), *timing("GET /items/42", 60.0), *timing("GET /items/41", 40.0),
            *timing("slow", 700.0, release="2", n=100), *timing("fast", 70.0, release="2", n=100), *timing("fast", 300.0, release="10", n=60),
            *timing("rare", 9000.0, n=99), *timing("other", 1.0, "Production"), *timing("none", 1.0, None), *timing("GET /x", 5.0, "staging", None, second=61),
        ],
    )
    # Both runs reach a database in the same words; r2's second event is an exact copy.
    broken = 'near "x": syntax error: SELECT * FROM carts WHERE id = 5'
    causes = "array<struct<sql:string,message:string>>"
    error_rows = [
        ("s", "r1", 1, 5, at(0), "DbError", broken, None, [("SELECT a FROM carts JOIN items ON b = 7", None)], None, None, None, "production", "1", None),
        ("s", "r2", 1, 5, at(10), "DbError", broken, None, [("SELECT a FROM carts JOIN items ON b = 8", None)], None, '{"id":4}', "t1", "production", "2", None),
        ("s", "r2", 1, 5, at(10), "DbError", broken, None, [("SELECT a FROM carts JOIN items ON b = 8", None)], None, '{"id":4}', "t1", "production", "2", None),
        ("s", "r2", 3, 5, at(20), "Oops", "mail a@b.example and c@d.example", None, None, None, None, "gone", "production", "2", None),
        ("s", "r3", 1, 5, at(90000), "Oops", "mail e@f.example and g@h.example", None, None, None, '{"id":"4"}', None, "production", "3", None),
        ("s", "r3", 2, 5, at(90001), "Oops", "nobody listens", None, None, None, None, None, "test", "3", None),
    ]
    write(
        "raw_errors",
        f"source_id string, run_id string, seq long, thread_id long, occurred_at timestamp, exception_class string, message string, "
        f"stack array<string>, causes {causes}, context string, user string, trace_id string, environment string, release string, server_name string",
        error_rows,
    )
    write(
        "activity", "run_id string, seq long, ts timestamp, action string, category string, level string, message string, data string, user string",
        [("r2", 2, at(15), "set_user", None, None, None, None, '{"id":9}'), ("r2", 4, at(16), "breadcrumb", "ui", None, "wrote to x@y.example", None, None),
         ("r1", 9, at(17), "breadcrumb", "card x@y.example", "key x@y.example", "tap", None, None),
         ("r1", 0, at(0), "breadcrumb", "card x@y.example", "key x@y.example", "tap", None, None)],
    )
    spans = [
        ("t1", "root", "r1", 1, 4, True, True, "GET /a/77", "db", at(0), 1000.0, None, None, None),
        ("t1", "q1", "r1", 1, 1, False, True, "load", "database", at(0.1), 100.006, '{"rows":"5"}', "SELECT a FROM carts WHERE id = 5", " SQLite "),
        ("t1", "q2", "r1", 1, 2, False, False, "load", "database", at(0.15), 20.0, '{"db.system":"SQLITE","db.statement":"SELECT a FROM carts WHERE id = 6"}', " ", None),
        ("t1", "web", "r1", 2, 3, False, False, "GET https://api.example/v1/5", "http", at(0.2), 50.0, '{"status":"200"}', None, None),
        ("t1", "after", "r1", 1, 5, False, False, "late", "job", at(0.3), 5.0, None, None, None),
        ("t2", "quick", "r2", 1, 1, True, True, "quick", "job", at(0), 999.996, None, None, None),
        ("t3", "stray", "r2", 1, 1, False, True, "stray", "Database", at(0), 5000.0, None, "CALL refresh_carts(1)", "x"),
    ]
    write(
        "raw_spans",
        "trace_id string, span_id string, run_id string, thread_id long, seq long, is_root boolean, scoped boolean, name string, kind string, "
        "started_at timestamp, duration_ms double, data string, statement string, db_system string",
        spans,
    )
    captures = [("custom", "carts", "2", None), ("custom", "carts", None, None), ("custom", "carts", "-6.5", None), ("custom", "carts", "abc", None),
                ("infrastructure", "cpu", "10", "h1"), ("infrastructure", "cpu", "20", "h1"), ("infrastructure", "cpu", "30", "H1")]
    write(
        "metrics",
        "recorded_at timestamp, kind string, metric_name string, value string, hostname string, server_name string, environment string, release string, source_id string",
        [(at(299 + i), kind, name, value, host, None, "production", "1", "s") for i, (kind, name, value, host) in enumerate(captures)],
    )
    write(
        "attempts", "source_id string, kind string, seq long, status int, n_records long, attempted_at timestamp",
        [("s", "spans", 1, 500, 5, at(0)), ("s", "spans", 2, 200, 7, at(1)), ("s", "spans", 3, 404, 1, at(2)), ("s", "samples", 1, None, 3, at(3)),
         ("s", "spans", 4, 204, 2, at(4)), ("s", "spans", 5, 200, 2, at(86400))],
    )
    body = json.dumps({"exception_class": "E", "message": "m 5", "occurred_at": "2026-03-02T10:00:00Z"})
    write(
        "spool_files", "path string, source_id string, modified_at timestamp, body string",
        [("reports/s/a.json", "s", T0, body), ("reports/s/b.json", "s", T0, "{"), (f"reports/s/signal-11-{int(T0.replace(tzinfo=dt.timezone.utc).timestamp())}.txt", "s", T0, "SIGSEGV\n0 App x")],
    )
    crumbs = "array<struct<category:string,message:string,level:string,timestamp:timestamp,data:string>>"
    write("trails", f"source_id string, written_at timestamp, breadcrumbs {crumbs}", [("s", T0, [("ui", "tap", "info", T0, None)])])
    return str(folder)


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.fixture(scope="module")
def key_of(spark):
    def key(message):
        return spark.createDataFrame([(message,)], "m string").select(message_fingerprint("m")).first()[0]

    return key


def test_gate_keeps_enabled_environments_with_repeats(spark, tables):
    kept = performance.gate_records(spark, tables)
    assert kept.count() == 3 + 100 + 100 + 60 + 99 + 1
    assert {r.environment for r in kept.collect()} == {"production", "staging"}


def test_slowest_transactions_need_a_hundred_requests(spark, tables):
    # A percentile is its bucket's bound: 1000 for 700 ms; of fast's 160 requests, 60 took 300 ms, in the bucket up to 500.
    assert rows(performance.slowest_transactions(spark, tables)) == [("production", 1, "slow", 1000.0, 100), ("production", 2, "fast", 500.0, 160)]


def test_releases_compare_with_the_one_before_in_text_order(spark, tables):
    found = {(r.transaction_name, r.release): r for r in performance.release_latency_comparison(spark, tables).collect()}
    ten, two = found["fast", "10"], found["fast", "2"]
    assert (ten.prev_release, ten.p95_ratio, two.prev_release) == (None, None, "10")
    assert two.p95_ratio == pytest.approx(two.p95_ms / ten.p95_ms) and (two.mean_ms, two.request_count) == (70.0, 100)


def test_strict_samples_merge_reduced_names(spark, tables, tmp_path):
    found = {r.transaction_name: r for r in performance.ingest_performance_strict(spark, tables, out_dir=str(tmp_path)).collect()}
    (items,) = (r for name, r in found.items() if "items" in name)
    # The two timings of item 41 are copies, so they count once.
    assert (items.request_count, items.duration_sum_ms, items.max_duration_ms) == (2, 100.0, 60.0)
    assert "41" not in items.transaction_name and found["slow"].request_count == 1


def test_issues(spark, tables, key_of):
    mail, db = key_of("mail <email> and <email>"), next(r.fingerprint for r in errors.group_issues(spark, tables).collect() if r.exception_class == "DbError")
    got = {(r.exception_class, r.environment): r for r in errors.group_issues(spark, tables).collect()}
    assert len(got) == 2
    oops, broken = got["Oops", "production"], got["DbError", "production"]
    # The users are 9, current in r2, and 4, given in r3; the copy of r2's first error counts once.
    assert (oops.events, oops.users, oops.runs, oops.first_seen, oops.last_seen, oops.releases) == (2, 2, 2, at(20), at(90000), ["2", "3"])
    assert (broken.events, broken.users, broken.runs, broken.releases) == (2, 1, 2, ["1", "2"])
    assert rows(errors.top_issues(spark, tables)) == sorted(
        [("production", DAY, 1, "DbError", db, 2, 1), ("production", DAY, 2, "Oops", oops.fingerprint, 1, 1),
         ("production", DAY + dt.timedelta(days=1), 1, "Oops", oops.fingerprint, 1, 1)], key=repr)
    assert rows(errors.new_issues_by_release(spark, tables)) == sorted(
        [("DbError", db, "production", "1", at(0), 1), ("Oops", oops.fingerprint, "production", "2", at(20), 1)], key=repr)
    assert len(mail) == 32


def test_errors_by_the_relations_of_their_statement(spark, tables):
    assert rows(errors.errors_by_relation(spark, tables)) == [("carts", "DbError", 2, 2), ("items", "DbError", 2, 2)]


def test_errors_link_to_all_spans_of_their_trace(spark, tables):
    names = {"root": "GET /a/77", "q1": "load", "q2": "load", "web": "GET https://api.example/v1/5", "after": "late"}
    expected = [("r2", 1, "t1", span, name) for span, name in names.items()] + [("r2", 3, "gone", None, None)]
    assert rows(errors.link_errors_to_spans(spark, tables)) == sorted(expected, key=repr)


def test_redactions_are_counted_by_release(spark, tables):
    # r2's breadcrumb takes the release of r2's errors; r1's breadcrumbs have clean messages.
    assert rows(errors.redaction_audit(spark, tables)) == [
        ("2", "activity.message", "EMAIL", 1, 1), ("2", "raw_errors.message", "EMAIL", 2, 1), ("3", "raw_errors.message", "EMAIL", 2, 1)]


def test_breadcrumbs_of_events_hold_no_secret_in_any_field(spark, tables, tmp_path):
    stored = errors.ingest_errors(spark, tables, out_dir=str(tmp_path)).where("run_id = 'r1'").first()
    (crumb,) = stored.breadcrumbs
    assert (crumb.category, crumb.level, crumb.message) == ("card [EMAIL FILTERED]", "key [EMAIL FILTERED]", "tap")


def test_failing_statements_of_strict_events(spark, tables):
    assert errors.E.failing_statements(errors.error_events(spark, tables, errors.DEFAULT.strict((), "k"), with_trace=False)).count() == 0


def test_spans_are_normalised(spark, tables):
    found = {r.span_id: (r.kind, r.duration_ms, r.data) for r in traces.normalize_spans(spark, tables).collect()}
    masked = "SELECT a FROM carts WHERE id = ?"
    assert found["q1"] == ("database", 100.01, {"rows": "5", "db.system": "sqlite", "db.statement": masked})
    assert found["q2"] == ("database", 20.0, {"db.system": "sqlite", "db.statement": masked})
    assert found["root"][0] == "controller" and found["web"] == ("http", 50.0, {"status": "200"})
    assert found["stray"] == ("other", 5000.0, None) and found["quick"][:2] == ("controller", 1000.0)


def test_strict_spans_keep_only_database_data(spark, tables):
    found = {r.span_id: (r.name, r.data) for r in traces.strict_spans(spark, tables).collect()}
    assert found["q1"] == ("load", None) and found["web"] == ("GET api.example", None)
    assert found["q2"][1] == {"db.system": "SQLITE", "db.statement": "SELECT a FROM carts WHERE id = 6"}
    assert "77" not in found["root"][0] and found["root"][0].startswith("GET /a/")


def test_slow_traces_are_kept_whole(spark, tables):
    assert rows(traces.keep_slow_traces(spark, tables)) == sorted(("t1", s) for s in ("root", "q1", "q2", "web", "after"))


def test_stored_traces(spark, tables, tmp_path):
    for strict, ingest in enumerate((traces.ingest_traces, traces.ingest_traces_strict)):
        found = {r.span_id: r for r in ingest(spark, tables, out_dir=str(tmp_path)).collect()}
        # A span that ended after the root is gone; q2 began inside q1 on its thread, web on another thread.
        assert {s: r.parent_span_id for s, r in found.items()} == {"root": None, "q1": "root", "q2": "q1", "web": "root"}
        # r1 reported (production, 1), (production, 10), (Production, 1) and others; capitals come first.
        assert {(r.environment, r.release) for r in found.values()} == {("Production", "1")}
        assert found["web"].data == (None if strict else {"status": "200"})
        assert found["root"].duration_ms == 1000.0 and found["q1"].started_at == at(0.1)


def test_traces_in_short(spark, tables):
    (t,) = traces.trace_summary(spark, tables).collect()
    # The error of r2 names the trace, and r1's happened on another thread.
    assert tuple(t) == ("t1", "GET /a/77", 1000.0, 4, 2, 1, pytest.approx(120.01), 50.0, 1)


def test_statements_and_what_they_touch(spark, tables):
    assert rows(traces.sql_object_usage(spark, tables)) == [("carts", "relation", 1, 100.006)]
    assert rows(traces.slow_statements(spark, tables)) == sorted(
        [("sqlite", "SELECT a FROM carts WHERE id = ?", 1, 100.006, 100.006, 1), (None, None, 1, 20.0, 20.0, 1)], key=repr)


def test_metrics_by_period(spark, tables):
    # A capture without a value counts as one, and text that is no number is dropped.
    assert rows(metrics.metric_rollup(spark, tables)) == [("carts", "production", T0, 3, -3.5, pytest.approx(-3.5 / 3), -6.5, 2.0)]
    assert rows(metrics.host_metric_rollup(spark, tables)) == [("H1", "cpu", at(300), 1, 30.0, 30.0, 30.0), ("h1", "cpu", at(300), 2, 15.0, 10.0, 20.0)]


def test_lost_records_by_day(spark, tables):
    assert rows(operations.delivery_loss_summary(spark, tables)) == sorted(
        [("samples", DAY, "retained", 1, 3), ("spans", DAY, "dropped", 1, 5), ("spans", DAY, "delivered", 2, 9), ("spans", DAY, "rejected", 1, 1),
         ("spans", DAY + dt.timedelta(days=1), "delivered", 1, 2)], key=repr)
