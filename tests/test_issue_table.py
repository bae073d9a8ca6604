"""The issue table equals grouping all errors, however they are delivered."""

import datetime as dt

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from fleetlens.operators import errors as E
from fleetlens.plans import errors, issues

EVENTS = "exception_class string, fingerprint string, environment string, user_id string, run_id string, release string, occurred_at timestamp"


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def event(name, day, user, run="r", release=None, environment="production"):
    return name, "f" * 32, environment, user, run, release, dt.datetime(2026, 3, day)


def test_history_worked_out_by_hand(spark, tmp_path):
    # Invented errors: user a comes back on the second day, b is new then; B has no user at first.
    days = {
        "2026-03-01": [event("A", 1, "a", release="1"), event("A", 1, "a"), event("B", 1, None)],
        "2026-03-02": [event("A", 2, "a", "r2", "2"), event("A", 2, "b"), event("A", 2, "b", environment="staging")],
        "2026-03-03": [event("B", 3, "a")],
    }
    path = str(tmp_path / "issues")
    for day, found in days.items():
        for _ in range(2):
            table = issues.load_events(spark, spark.createDataFrame(found, EVENTS), day, path)
    everything = spark.createDataFrame([e for found in days.values() for e in found], EVENTS)
    assert rows(table) == rows(E.group_issues(everything))
    history = {(r.exception_class, r.environment, r.delivery[-1]): tuple(r)[4:] for r in issues.issue_history(spark, path).collect()}
    assert history == {
        ("A", "production", "1"): (2, 1, 1, 2, 1, True), ("B", "production", "1"): (1, 0, 0, 1, 0, True),
        ("A", "production", "2"): (2, 2, 1, 4, 2, False), ("A", "staging", "2"): (1, 1, 1, 1, 1, True),
        ("B", "production", "3"): (1, 1, 1, 2, 1, False),
    }


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_landed_errors_in_mixed_order(spark, data_root, tmp_path, folder):
    events = errors.issue_events(spark, f"{data_root}/{folder}")
    part = F.pmod(F.dayofmonth("occurred_at"), F.lit(3))
    for delivery in (2, 0, 1, 0):
        table = issues.load_events(spark, events.where(part == delivery), str(delivery), str(tmp_path / "issues"))
    assert rows(table) == rows(errors.group_issues(spark, f"{data_root}/{folder}"))


def test_members_do_not_pass_through_the_driver(spark, tmp_path, monkeypatch):
    plans = {}
    write = DataFrameWriter.parquet

    def noted(writer, path, *args, **kwargs):
        plans[path.rpartition("_loads/")[2]] = writer._df._jdf.queryExecution().executedPlan().toString()
        write(writer, path, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", noted)
    for day in (1, 2):
        issues.load_events(spark, spark.createDataFrame([event("A", day, "a")], EVENTS), str(day), str(tmp_path / "issues"))
    for name in ("2/members", "2/summary"):
        assert "SortMergeJoin" in plans[name]
        assert "Broadcast" not in plans[name]
