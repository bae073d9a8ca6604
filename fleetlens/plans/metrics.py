"""Metric jobs over a folder of landed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlens.operators import metrics as M
from fleetlens.policy import DEFAULT, Policy
from fleetlens.sources import sinks
from fleetlens.sources.tables import read_table


def clean_metrics(spark: SparkSession, tables_dir: str, policy: Policy = DEFAULT) -> DataFrame:
    """Valid custom metric captures."""
    return M.clean_metrics(read_table(spark, tables_dir, "metrics"), policy)


def clean_infra_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid infrastructure readings with a resolved host."""
    return M.clean_infra_readings(read_table(spark, tables_dir, "metrics"))


def ingest_metrics(
    spark: SparkSession, tables_dir: str, policy: Policy = DEFAULT, out_dir: str | None = None
) -> DataFrame:
    """Validate both metric kinds and append them, unaggregated, to the metrics table.

    The table lies under ``out_dir`` and is added to on every run; without
    ``out_dir`` each run starts a new one.
    """
    rows = M.metric_records(read_table(spark, tables_dir, "metrics"), policy)
    path = sinks.lasting_path(spark, "metrics", out_dir)
    sinks.append_table(rows, path)
    return spark.read.schema(rows.schema).parquet(path).select(*M.METRIC_TABLE_COLUMNS)


def metric_rollup(spark: SparkSession, tables_dir: str, period_s: int = 3600) -> DataFrame:
    """Hourly exact statistics of custom metrics."""
    return M.metric_rollup(clean_metrics(spark, tables_dir), period_s)


def host_metric_rollup(spark: SparkSession, tables_dir: str, period_s: int = 300) -> DataFrame:
    """Five-minute statistics of infrastructure readings per host."""
    return M.host_metric_rollup(clean_infra_readings(spark, tables_dir), period_s)
