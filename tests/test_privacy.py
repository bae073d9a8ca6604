"""Stored data is brought under strict privacy in place."""

import os

import pytest

from fleetlens.plans import errors, performance, privacy, traces
from fleetlens.sources import sinks

KEY = "key made up for this test"


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stored_tables_become_what_a_strict_ingest_gives(spark, data_root, folder, out_dir):
    tables_dir = os.path.join(data_root, folder)
    jobs = {"error_events": errors.ingest_errors, "spans": traces.ingest_traces, "performance_samples": performance.ingest_performance}
    before = {name: job(spark, tables_dir, out_dir=out_dir).count() for name, job in jobs.items()}
    paths = {name: sinks.table_path(spark, name, tables_dir, out_dir) for name in jobs}

    def run():
        return privacy.apply_strict_privacy(spark, privacy.StoredTables(*paths.values()), ("screen",), KEY).collect()

    report = run()
    for dataset, name in zip(("errors", "spans", "samples"), jobs, strict=True):
        assert sum(r.rows_before for r in report if r.dataset == dataset) == before[name]
    assert all(r.rows_before == r.rows_after for r in report if r.dataset != "samples")
    assert any(r.names_after < r.names_before for r in report if r.dataset == "spans")

    def rows(df, columns):
        return sorted((repr([round(v, 3) if isinstance(v, float) else v for v in r]) for r in df.select(*columns).collect()))

    strict = {
        "spans": (traces.ingest_traces_strict(spark, tables_dir, out_dir=out_dir), ["span_id", "name", "kind", "duration_ms", "environment", "data"]),
        "performance_samples": (
            performance.ingest_performance_strict(spark, tables_dir, out_dir=out_dir),
            ["transaction_name", "environment", "release", "period_started_at", "period_ended_at", "request_count", "duration_sum_ms", "max_duration_ms"],
        ),
    }
    for name, (expected, columns) in strict.items():
        assert rows(spark.read.parquet(paths[name]), columns) == rows(expected, columns)
    events = spark.read.parquet(paths["error_events"])
    assert events.where("message IS NOT NULL OR breadcrumbs IS NOT NULL OR message_fingerprint IS NULL").count() == 0
    assert events.where("user IS NOT NULL").where("user NOT LIKE '{\"id\":\"h1:%'").count() == 0

    again = run()
    assert all((r.rows_before, r.names_before) == (r.rows_after, r.names_after) for r in again)
    for name, (expected, columns) in strict.items():
        assert rows(spark.read.parquet(paths[name]), columns) == rows(expected, columns)
