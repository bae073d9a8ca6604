"""Plan properties: no cartesian products, no nested-loop joins, Python only where needed."""

import pytest

from fleetlens.plans import errors, metrics, performance, traces
# Jobs whose plans may evaluate Python: text and JSON redaction.
PYTHON_ALLOWED = {"group_issues"}


def test_scan_prunes_columns_and_pushes_filters(spark, sf001):
    plan = performance.performance_samples(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [In(environment" in plan
    assert "ReadSchema: struct<ts:timestamp,transaction_name:string,duration_ms:double,environment:string,release:string>" in plan
    assert "source_id" not in plan.split("ReadSchema")[1].split(">")[0]
