"""Keep records from enabled environments whose kind is switched on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.policy import DEFAULT, Policy


def gate(df: DataFrame, kind: str, policy: Policy = DEFAULT, environment_col: str = "environment") -> DataFrame:
    """Rows whose environment is enabled (exact, case-sensitive; null never matches).

    A kind that is switched off yields no rows; strict privacy switches
    breadcrumbs off, so for ``kind="activity"`` breadcrumb rows are dropped.
    The filter is a plain ``IN`` predicate, which Parquet scans push down.
    """
    if kind == "activity":
        if policy.kind_enabled("breadcrumb"):
            return df
        return df.filter(F.col("action") != F.lit("breadcrumb"))
    if not policy.kind_enabled(kind):
        return df.filter(F.lit(False))
    return df.filter(F.col(environment_col).isin(list(policy.enabled_environments)))
