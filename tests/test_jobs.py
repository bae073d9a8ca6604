"""Small hand-built inputs with odd rows for the record-shaping jobs."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F
from fleetlens.operators import latency as LAT
from fleetlens.operators import metrics as M
from fleetlens.operators import errors as E
from fleetlens.sources import envelopes as ENV

T0 = dt.datetime(2026, 11, 1, 12, 0, 0)


def ts(seconds):
    return T0 + dt.timedelta(seconds=seconds)


def test_histogram_edges_and_counts(spark):
    durations = [10.0, 30.0, 50.0, 50.5, 100.0, 120.0, 700.0, 10000.0, 10000.001, 12000.0, -5.0, float("nan"), float("inf"), None]
    rows = [("s", "r", ts(1), "t", d, "production", "1.0") for d in durations]
    df = spark.createDataFrame(rows, "source_id string, run_id string, ts timestamp, transaction_name string, duration_ms double, environment string, release string")
    s = LAT.performance_samples(df).collect()
    assert len(s) == 1
    r = s[0]
    assert r.request_count == 11
    assert r.histogram == {"50": 4, "100": 2, "250": 1, "1000": 1, "10000": 1, "inf": 2}
    assert sum(r.histogram.values()) == r.request_count
    assert r.max_duration_ms == 12000


def test_all_negative_max_is_zero(spark):
    df = spark.createDataFrame([("s", "r", ts(1), "t", -3.0, "staging", None)], "source_id string, run_id string, ts timestamp, transaction_name string, duration_ms double, environment string, release string")
    assert LAT.performance_samples(df).first().max_duration_ms == 0.0


def test_merge_of_any_split_equals_whole(spark, sf001):
    from fleetlens.sources.tables import read_table

    timings = read_table(spark, sf001, "timings")
    a, b = timings.randomSplit([0.5, 0.5], seed=7)
    split = LAT.sample_buckets(a).unionByName(LAT.sample_buckets(b))
    keys = ("transaction_name", "environment")
    merged = {(r.transaction_name, r.environment): r for r in LAT.merge_samples(split, keys).collect()}
    whole = {(r.transaction_name, r.environment): r for r in LAT.merge_samples(LAT.sample_buckets(timings), keys).collect()}
    assert merged.keys() == whole.keys()
    for k in whole:
        assert merged[k].request_count == whole[k].request_count
        assert merged[k].histogram == whole[k].histogram
        assert merged[k].max_duration_ms == whole[k].max_duration_ms
        assert abs(merged[k].duration_sum_ms - whole[k].duration_sum_ms) < 1e-6


def test_clean_metrics_rules(spark):
    values = ["-12.5", " 3 ", "NaN", "Infinity", "-Infinity", "1e309", "abc", "", None, "0", "+2.", ".5"]
    rows = [(ts(i), "custom", "m", v, None, None, "production", "1", "S") for i, v in enumerate(values)]
    rows.append((ts(99), "custom", "m", "1", None, None, "dev", "1", "S"))
    df = spark.createDataFrame(rows, "recorded_at timestamp, kind string, metric_name string, value string, hostname string, server_name string, environment string, release string, source_id string")
    got = sorted(r.value for r in M.clean_metrics(df).collect())
    assert got == sorted([-12.5, 3.0, 1.0, 0.0, 2.0, 0.5])


def test_clean_infra_host_fallback(spark):
    rows = [
        (ts(1), "infrastructure", "cpu", "0.5", None, "web-1"),
        (ts(2), "infrastructure", "cpu", "0.5", "", "web-1"),
        (ts(3), "infrastructure", "cpu", "0.5", None, None),
        (ts(4), "infrastructure", "cpu", None, "db-1", None),
        (ts(5), "infrastructure", "cpu", "NaN", "db-1", None),
        (ts(6), "infrastructure", "cpu", "-1", "db-1", None),
    ]
    df = spark.createDataFrame(rows, "recorded_at timestamp, kind string, metric_name string, value string, hostname string, server_name string")
    got = [(r.hostname, r.value) for r in M.clean_infra_readings(df).orderBy("recorded_at").collect()]
    assert got == [("web-1", 0.5), ("db-1", -1.0)]


CHANGE_SCHEMA = "id string, kind string, title string, details string, environment string, service string, actor string, url string, occurred_at timestamp"


ATTEMPT_SCHEMA = "source_id string, kind string, seq long, status int, n_records long, attempted_at timestamp"


SPOOL_SCHEMA = "path string, source_id string, modified_at timestamp, body string"


def test_strict_events_twice_equals_once(spark, sf001):
    from fleetlens.plans import errors

    events = errors.build_error_events(spark, sf001)
    once = E.strict_events(events, ("screen", "attempt"), "k")
    twice = E.strict_events(once, ("screen", "attempt"), "k")
    cols = ["run_id", "seq", "message", "message_fingerprint", "context", "user"]
    assert sorted(map(tuple, once.select(cols).collect())) == sorted(map(tuple, twice.select(cols).collect()))
    for r in once.select(cols).collect():
        assert r.message is None
        assert r.user is None or json.loads(r.user)["id"].startswith("h1:")
        if r.context:
            assert set(json.loads(r.context)) <= {"screen", "attempt"}


@pytest.mark.parametrize("kind", ["samples", "metrics", "infrastructure", "spans", "change"])
def test_envelope_round_trip(spark, sf001, kind):
    from fleetlens.plans.envelopes import _exports

    df = _exports(spark, sf001)[kind]
    bodies = ENV.envelope_bodies(df, kind, max_rows=50)
    if kind in ("samples", "metrics", "infrastructure"):
        key = "samples" if kind == "samples" else "metrics"
        sizes = bodies.select(F.size(F.from_json("body", f"struct<{key}:array<string>>")[key]).alias("n")).collect()
        assert max(r.n for r in sizes) <= 50
    back = ENV.records_as_json(ENV.read_envelopes(bodies, kind), kind)
    cols = [c for c in ENV.read_envelopes(bodies, kind).columns]
    exported = ENV.records_as_json(df.select(*cols), kind)
    assert sorted(r.record for r in back.collect()) == sorted(r.record for r in exported.collect())


def test_with_position_numbers_rows_in_order(spark):
    from fleetlens.operators.ordering import with_position

    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5000).alias("k"), (F.col("id") % 3).alias("g"))
    rows = with_position(df, ["k"], "pos").collect()
    assert sorted(r.pos for r in rows) == list(range(1, 5001))
    assert all(r.pos == r.k + 1 for r in rows)


@pytest.mark.parametrize("pad", [0, 300])
def test_match_trace_targets_rules(spark, pad):
    from fleetlens.operators import targets as TG

    requests = spark.createDataFrame(
        [("1", "https://API.Example.COM/x"), ("2", "http://badexample.com"), ("3", "/relative"), ("4", "svc.internal:8080/a"),
         ("5", None), ("6", "https://example.com.evil.org")],
        "span_id string, url string",
    )
    # Made-up rules: host rules with case and a leading dot, an empty rule, a null, a valid and an invalid regex.
    rules = [("host", ".Example.com"), ("host", ""), ("host", None), ("regex", r"\.internal$"), ("regex", "([")]
    rules += [("host", f"filler{i}.test") for i in range(pad)]
    targets = spark.createDataFrame(rules, "rule_kind string, rule string")
    got = {r.span_id: (r.host, r.allowed) for r in TG.match_trace_targets(requests, targets).collect()}
    assert got == {
        "1": ("api.example.com", True),
        "2": ("badexample.com", False),
        "3": (None, False),
        "4": ("svc.internal", True),
        "5": (None, False),
        "6": ("example.com.evil.org", False),
    }
    empty = spark.createDataFrame([], "rule_kind string, rule string")
    assert not any(r.allowed for r in TG.match_trace_targets(requests, empty).collect())


def test_ingest_errors_redacts_and_attaches(spark, sf001, out_dir):
    from fleetlens.plans import errors as PE

    rows = PE.ingest_errors(spark, sf001, out_dir=out_dir).collect()
    assert rows and len({(r.run_id, r.seq) for r in rows}) == len(rows)
    assert all(r.environment in ("production", "staging") and r.sdk_name == "swift" for r in rows)
    assert all(r.message_fingerprint is None for r in rows)
    redacted = spark.createDataFrame([(r.message,) for r in rows], "m string")
    # A redacted message may still hold harmless candidate shapes, but no email survives.
    assert redacted.filter(F.col("m").rlike(r"[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}")).count() == 0
    crumbs = [c for r in rows for c in (r.breadcrumbs or [])]
    assert crumbs and all("@mail.example" not in (c.message or "") for c in crumbs)
    assert any(r.user is not None for r in rows) and any(r.trace_id is not None for r in rows)


def test_ingest_errors_strict_keeps_no_free_text(spark, sf001, out_dir):
    from fleetlens.plans import errors as PE

    rows = PE.ingest_errors_strict(spark, sf001, user_key="k", out_dir=out_dir).collect()
    assert rows
    for r in rows:
        assert r.message is None and r.breadcrumbs is None
        assert r.message_fingerprint is not None and len(r.message_fingerprint) == 32
        assert r.user is None or set(json.loads(r.user)) == {"id"}
        assert r.context is None or set(json.loads(r.context)) <= {"screen", "attempt"}


def test_rollup_subtotals_add_up(spark, sf001):
    from fleetlens.sources.tables import read_table

    buckets = LAT.sample_buckets(read_table(spark, sf001, "timings"))
    rolled = LAT.rollup_samples(buckets, ("environment", "transaction_name")).collect()
    total = [r for r in rolled if r.level == 0]
    per_env = [r for r in rolled if r.level == 1]
    finest = [r for r in rolled if r.level == 2]
    assert len(total) == 1
    assert total[0].request_count == sum(r.request_count for r in per_env) == sum(r.request_count for r in finest)
    for env in per_env:
        rows = [r for r in finest if r.environment == env.environment]
        assert env.request_count == sum(r.request_count for r in rows)
        assert sum(env.histogram.values()) == env.request_count


REQUEST_SCHEMA = "trace_id string, span_id string, method string, url string, status int, traceparent string, started_at timestamp, duration_ms double"


def test_http_spans_and_host_latency(spark):
    from fleetlens.operators import traces as TR

    # Made-up request log rows.
    rows = [
        ("t1", "s1", "post", "https://user:pw@API.shop.example:443/v1/cart?x=1", 201, None, ts(0), 1.005),
        ("t1", "s2", None, "/relative/path", 503, None, ts(1), 60.0),
        (None, "s3", "GET", "http://localhost:8080/health", 0, None, ts(2), 120.0),
        ("t2", "s4", "GET", None, None, "00-keep-this-01", ts(3), 50.0),
    ]
    df = spark.createDataFrame(rows, REQUEST_SCHEMA)
    spans = {r.span_id: r for r in TR.http_spans(df).collect()}
    assert spans["s1"].name == "POST API.shop.example" and spans["s1"].duration_ms == 1.0
    assert spans["s1"].traceparent == "00-t1-s1-01" and spans["s1"].kind == "http"
    assert spans["s2"].name == "GET unknown host"
    assert spans["s3"].name == "GET localhost" and spans["s3"].traceparent is None
    assert spans["s4"].traceparent == "00-keep-this-01"
    hosts = {(r.host, r.method): r for r in TR.host_latency(df).collect()}
    unknown = hosts[("unknown host", "GET")]
    assert unknown.requests == 2 and unknown.failed == 1 and unknown.histogram == {"50": 1, "100": 1}
    assert hosts[("localhost", "GET")].failed == 1
    assert hosts[("API.shop.example", "POST")].failed == 0


def test_plan_invariants_on_landed_tables(spark, sf001):
    import re

    from fleetlens.plans import errors as PE
    from fleetlens.plans import traces as PT

    hashed = PE.pseudonymize_users(spark, sf001).collect()
    assert hashed and all(r.hashed_id is None or re.fullmatch(r"h1:[0-9a-f]{32}", r.hashed_id) for r in hashed)
    assert any(r.hashed_id is None for r in hashed) and any(r.hashed_id for r in hashed)
    routes = PT.generalize_paths(spark, sf001).collect()
    assert len({r.path for r in routes}) == len(routes)
    for r in routes:
        assert r.route.startswith("/")
        templated = re.search(r"(^|/)(:.|\*|\{.+\}|<.+>|\[.+\])", r.route)
        assert templated or not re.search(r"[0-9]", r.route), r
    urls = PT.generalize_urls(spark, sf001).collect()
    assert all("?" not in r.reduced and "#" not in r.reduced for r in urls if r.reduced)
    fingerprints = PE.fingerprint_messages(spark, sf001).collect()
    assert all(re.fullmatch(r"[0-9a-f]{32}", r.fingerprint) for r in fingerprints)
