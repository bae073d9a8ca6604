"""Deliveries that arrive late are folded into stored samples once."""

import datetime as dt

import pytest

from fleetlens.plans import performance
from fleetlens.sources import loads, sinks

SCHEMA = "source_id string, run_id string, ts timestamp, transaction_name string, duration_ms double, environment string, release string"


def timing(run, minute, ms, name="GET /a", release="1.0", environment="production", day=1):
    return ("s", run, dt.datetime(2024, 5, day, 12, minute, 30), name, ms, environment, release)


# Invented timings: b repeats a minute of a, adds a minute and a day, and holds an exact copy.
A = [timing("a", 0, 40.0), timing("a", 0, 700.0), timing("a", 1, 60.0, release=None), timing("a", 1, 5.0, environment="staging")]
B = [timing("b", 0, 9000.0), timing("b", 1, 70.0, release=None), timing("b", 1, 70.0, release=None), timing("b", 2, 1.0), timing("b", 0, 2.0, day=3)]


def rows(df):
    return sorted((tuple(r)[:8] + (tuple(sorted(r.histogram.items())),) for r in df.collect()), key=repr)


@pytest.fixture
def expected(spark, tmp_path):
    spark.createDataFrame(A + B, SCHEMA).write.parquet(str(tmp_path / "all" / "timings.parquet"))
    return rows(performance.ingest_performance(spark, str(tmp_path / "all"), out_dir=str(tmp_path / "stored")))


@pytest.mark.parametrize("order", [(A, B, A), (B, A, B, B)])
def test_deliveries_in_any_order_and_again(spark, tmp_path, expected, order):
    path = str(tmp_path / "samples")
    for part in order:
        stored = performance.load_timings(spark, spark.createDataFrame(part, SCHEMA), "a" if part is A else "b", path)
    assert rows(stored) == expected
    both = next(r for r in stored.collect() if r.request_count == 3)
    assert (both.duration_sum_ms, both.max_duration_ms) == (9740.0, 9000.0)


def test_an_interrupted_load_is_finished_once(spark, tmp_path, expected, monkeypatch):
    path = str(tmp_path / "samples")
    performance.load_timings(spark, spark.createDataFrame(A, SCHEMA), "a", path)
    write = sinks.write_partitioned

    def stop_after_writing(*args):
        write(*args)
        raise OSError("stopped for the test")

    monkeypatch.setattr(loads.sinks, "write_partitioned", stop_after_writing)
    with pytest.raises(OSError):
        performance.load_timings(spark, spark.createDataFrame(B, SCHEMA), "b", path)
    monkeypatch.undo()
    assert rows(performance.load_timings(spark, spark.createDataFrame([], SCHEMA), "none", path)) == expected
    assert rows(performance.load_timings(spark, spark.createDataFrame(B, SCHEMA), "b", path)) == expected


def test_table_names_hold_on_any_file_system(spark, tmp_path, monkeypatch):
    one = sinks.table_path(spark, "t", "file:///data/tables", "out")
    monkeypatch.chdir(tmp_path)
    assert sinks.table_path(spark, "t", "file:///data/tables/", "out") == sinks.table_path(spark, "t", "/data/tables", "out") == one
