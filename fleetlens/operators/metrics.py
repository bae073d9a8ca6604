"""Custom metrics and infrastructure readings: validation and roll-ups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.text import atrim, floor_period
from fleetlens.operators.gating import gate
from fleetlens.policy import DEFAULT, Policy

# Decimal number text: optional sign, digits with an optional fraction (or a
# bare fraction), optional exponent.
DECIMAL_NUMBER = r"\A[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z"


def parse_value(text: F.Column) -> F.Column:
    """Metric value text as a finite double, else null (NaN, infinities and overflow are null)."""
    trimmed = atrim(text)
    number = F.when(trimmed.rlike(DECIMAL_NUMBER), trimmed.try_cast("double"))
    return F.when(~F.isnan(number) & (F.abs(number) < F.lit(float("inf"))), number)


def clean_metrics(metrics: DataFrame, policy: Policy = DEFAULT) -> DataFrame:
    """Valid custom metric captures; a capture without a value is a counter worth 1."""
    custom = gate(metrics.filter(F.col("kind") == "custom"), "metric", policy)
    value = F.when(F.col("value").isNull(), F.lit(1.0)).otherwise(parse_value(F.col("value")))
    return (
        custom.select("metric_name", value.alias("value"), "environment", "release", "recorded_at")
        .filter(F.col("value").isNotNull())
    )


def clean_infra_readings(metrics: DataFrame) -> DataFrame:
    """Valid infrastructure readings with a host; a null host falls back to the server name."""
    infra = metrics.filter(F.col("kind") == "infrastructure")
    host = F.coalesce(F.col("hostname"), F.col("server_name"))
    return (
        infra.select("metric_name", parse_value(F.col("value")).alias("value"), host.alias("hostname"), "recorded_at")
        .filter(F.col("value").isNotNull() & F.col("hostname").isNotNull() & (F.col("hostname") != ""))
    )


METRIC_TABLE_COLUMNS = ["kind", "metric_name", "value", "hostname", "environment", "release", "recorded_at"]


def metric_records(metrics: DataFrame, policy: Policy = DEFAULT) -> DataFrame:
    """Both kinds in one unaggregated table, each kept capture once."""
    custom = clean_metrics(metrics, policy).select(
        F.lit("custom").alias("kind"),
        "metric_name",
        "value",
        F.lit(None).cast("string").alias("hostname"),
        "environment",
        "release",
        "recorded_at",
    )
    infra = clean_infra_readings(metrics).select(
        F.lit("infrastructure").alias("kind"),
        "metric_name",
        "value",
        "hostname",
        F.lit(None).cast("string").alias("environment"),
        F.lit(None).cast("string").alias("release"),
        "recorded_at",
    )
    return custom.unionByName(infra)


def metric_rollup(clean: DataFrame, period_s: int = 3600) -> DataFrame:
    """Exact count, sum, mean, min and max per metric, environment and period."""
    return (
        clean.withColumn("period_started_at", floor_period(F.col("recorded_at"), period_s))
        .groupBy("metric_name", "environment", "period_started_at")
        .agg(
            F.count(F.lit(1)).alias("count"),
            F.sum("value").alias("sum"),
            F.min("value").alias("min"),
            F.max("value").alias("max"),
        )
        .select(
            "metric_name", "environment", "period_started_at", "count", "sum",
            (F.col("sum") / F.col("count")).alias("mean"), "min", "max",
        )
    )


def host_metric_rollup(readings: DataFrame, period_s: int = 300) -> DataFrame:
    """Count, mean, min and max per host, metric and period."""
    return (
        readings.withColumn("period_started_at", floor_period(F.col("recorded_at"), period_s))
        .groupBy("hostname", "metric_name", "period_started_at")
        .agg(
            F.count(F.lit(1)).alias("count"),
            F.avg("value").alias("mean"),
            F.min("value").alias("min"),
            F.max("value").alias("max"),
        )
    )
