"""Reference SQL (DuckDB dialect) stating what some jobs return.

Each ``<job>.sql`` file beside this module computes that job's rows from the
landed tables, registered as views under their table names.  They are
written independently of the Spark plans and serve as executable
specifications in the tests.
"""

from __future__ import annotations

import os

HERE = os.path.dirname(os.path.abspath(__file__))
JOBS = (
    "gate_records",
    "latency_percentiles",
    "slowest_transactions",
    "release_latency_comparison",
    "clean_metrics",
    "clean_infra_readings",
    "metric_rollup",
    "host_metric_rollup",
    "pair_timings",
    "delivery_loss_summary",
    "keep_slow_traces",
    "cap_spans",
    "retain_reports",
)


def reference_sql(job: str) -> str:
    """The reference SQL of ``job``."""
    with open(os.path.join(HERE, f"{job}.sql"), encoding="utf-8") as f:
        return f.read()
