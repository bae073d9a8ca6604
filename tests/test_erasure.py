"""Records of users who asked to be forgotten go, and only those."""

import datetime as dt
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from fleetlens.functions.users import user_id_text
from fleetlens.plans import erasure

ERRORS = "run_id string, seq bigint, user string, message string"
ACTIVITY = "run_id string, seq bigint, ts timestamp, action string, user string, message string"


def write(spark, folder, errors, activity):
    spark.createDataFrame(errors, ERRORS).write.parquet(f"{folder}/raw_errors.parquet")
    rows = [(run, seq, dt.datetime(2024, 5, 1), action, user, text) for run, seq, action, user, text in activity]
    spark.createDataFrame(rows, ACTIVITY).write.parquet(f"{folder}/activity.parquet")


def test_a_forgotten_users_records_go(spark, tmp_path):
    # Invented users: 7 asked to be forgotten, 8 did not.
    activity = [
        ("r", 1, "breadcrumb", None, "before anyone"), ("r", 2, "set_user", '{"id":8}', None), ("r", 3, "breadcrumb", None, "of 8"),
        ("r", 4, "set_user", '{"id":"7","email":"a@b.example"}', None), ("r", 5, "breadcrumb", None, "of 7"), ("r", 6, "clear", None, None),
        ("r", 9, "set_user", "{ }", None), ("r", 10, "breadcrumb", None, "of nobody"), ("quiet", 1, "clear", None, None),
    ]
    errors = [("r", 7, None, "of 7"), ("r", 7, None, "of 7"), ("r", 8, '{"id":8}', "given 8"), ("r", 11, '{"id":7.0}', "given 7"),
              ("r", 12, "{}", "of nobody"), ("alone", 1, None, "no activity")]
    write(spark, tmp_path / "in", errors, activity)
    users = spark.createDataFrame([("7",), ("99",)], "user_id string")
    report = erasure.erase_users(spark, str(tmp_path / "in"), users, str(tmp_path / "out"))
    assert sorted(map(tuple, report.collect())) == [("alone", 1, 0, 0, 0), ("quiet", 0, 0, 1, 0), ("r", 2, 3, 6, 2)]
    left = {n: spark.read.parquet(str(tmp_path / "out" / f"{n}.parquet")) for n in ("raw_errors", "activity")}
    assert sorted(r.message for r in left["raw_errors"].collect()) == ["given 8", "no activity", "of nobody"]
    assert sorted(r.seq for r in left["activity"].where("run_id = 'r'").collect()) == [1, 2, 3, 6, 9, 10]
    again = erasure.erase_users(spark, str(tmp_path / "out"), users, str(tmp_path / "twice"))
    assert again.agg(F.sum("errors_removed") + F.sum("activity_removed")).first()[0] == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_landed_tables_as_by_replaying_each_run(spark, data_root, tmp_path, folder):
    tables = {n: spark.read.parquet(f"{data_root}/{folder}/{n}.parquet").withColumn("id", user_id_text(F.col("user"))) for n in ("raw_errors", "activity")}
    events = defaultdict(list)
    for r in tables["raw_errors"].collect():
        events[r.run_id].append((r.seq, "error", r.user is not None, r.id))
    for r in tables["activity"].collect():
        events[r.run_id].append((r.seq, r.action, True, r.id))
    expected, ids = {}, set()
    for run, rows in events.items():
        current, counts = None, Counter()
        for _, action, given, own in sorted(rows, key=lambda r: r[0]):
            if action == "set_user":
                current = own
            owner = None if action == "clear" else own if action == "set_user" or (action == "error" and given) else current
            ids.add(own)
            counts[action == "error", (owner or "").endswith("7")] += 1
        expected[run] = tuple(counts[k] for k in ((True, False), (True, True), (False, False), (False, True)))
    users = spark.createDataFrame([(i,) for i in ids if i and i.endswith("7")], "user_id string")
    report = erasure.erase_users(spark, f"{data_root}/{folder}", users, str(tmp_path / "out"))
    assert {r.run_id: tuple(r)[1:] for r in report.collect()} == expected
    assert sum(e[1] for e in expected.values()) > 0
