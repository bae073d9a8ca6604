import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLES = (
    "timings", "marks", "raw_errors", "activity", "trails", "spool_files", "raw_spans", "requests", "targets",
    "metrics", "changes", "attempts",
)


def duck(tables_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(tables_dir, t + '.parquet')}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def _split(row):
    normed = tuple(_norm(v) for v in row)
    key = tuple("<float>" if isinstance(v, float) else v for v in normed)
    floats = tuple(v for v in normed if isinstance(v, float))
    return key, floats


def as_multiset(rows):
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def assert_same_rows(spark_rows, expected_rows, columns=None):
    """Equal as multisets; floats compare with a relative tolerance."""
    got, want = {}, {}
    for rows, into in ((spark_rows, got), (expected_rows, want)):
        for r in rows:
            key, floats = _split(r)
            into.setdefault(key, []).append(floats)
    missing = [k for k in want if k not in got or len(got[k]) != len(want[k])]
    extra = [k for k in got if k not in want]
    assert not missing and not extra, (
        f"{len(missing)} keys missing or miscounted, {len(extra)} extra; "
        f"missing e.g. {missing[:3]}, extra e.g. {extra[:3]}"
    )
    for k in want:
        a, b = sorted(got[k]), sorted(want[k])
        for fa, fb in zip(a, b):
            for x, y in zip(fa, fb):
                assert math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-6), (k, fa, fb)
