"""Bringing stored data under strict privacy when a project switches it on."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions import latency as L
from fleetlens.functions.routes import transaction_name
from fleetlens.functions.text import utc_day
from fleetlens.operators import errors as E
from fleetlens.operators import latency as lat
from fleetlens.operators import traces as TR
from fleetlens.sources import sinks
from fleetlens.sources.staging import stage


@dataclass(frozen=True)
class StoredTables:
    """Where a project's error events, spans and performance samples are stored."""

    errors: str
    spans: str
    samples: str


def strict_samples(samples: DataFrame) -> DataFrame:
    """Samples with names reduced to routes; those that then agree in name, environment, release and period are merged."""
    reduced = samples.withColumn("transaction_name", transaction_name(F.col("transaction_name")))
    merged = lat.merge_sample_buckets(reduced.withColumn("period", F.col("period_started_at")), [*lat.SAMPLE_KEYS, "period"])
    return merged.withColumn("histogram", L.histogram_map())


def apply_strict_privacy(spark: SparkSession, tables: StoredTables, allowed_fields: tuple[str, ...], user_key: str | None) -> DataFrame:
    """Rewrite stored errors, spans and samples so that no free text or raw user id stays behind.

    Each table is reduced into the checkpoint folder first and then replaced,
    partition by partition where it has any.  Its reduced form is the same
    when it is reduced again, so a run that was stopped is simply repeated.
    Returns the rows and the distinct names before and after, per dataset,
    environment and UTC day.
    """
    steps = (
        ("errors", tables.errors, "occurred_at", None, lambda rows: E.strict_events(rows, allowed_fields, user_key)),
        ("spans", tables.spans, "started_at", "name", TR.strict_spans),
        ("samples", tables.samples, "period_started_at", "transaction_name", strict_samples),
    )
    reports = [_rewrite(spark, *step) for step in steps]
    return reports[0].unionByName(reports[1]).unionByName(reports[2])


def _rewrite(
    spark: SparkSession, dataset: str, path: str, time: str, name: str | None, reduce: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    stored = spark.read.parquet(path)
    day = utc_day(F.col(time))
    before = stage(_tally(stored, day, name, "before"), "tally")
    reduced = reduce(stored)
    if "date" in stored.columns:
        reduced = stage(reduced.withColumn("date", day).select(*stored.columns), f"strict-{dataset}")
        sinks.write_partitioned(reduced, path, ["environment", "date"])
    else:
        reduced = stage(reduced.select(*stored.columns), f"strict-{dataset}")
        sinks.overwrite_table(reduced, path)
    after = _tally(reduced, day, name, "after")
    same = before.environment.eqNullSafe(after.environment) & (before.day == after.day)
    return before.join(after, same).select(
        F.lit(dataset).alias("dataset"), before.environment, before.day, "rows_before", "rows_after", "names_before", "names_after"
    )


def _tally(rows: DataFrame, day: F.Column, name: str | None, when: str) -> DataFrame:
    names = F.count_distinct(name) if name else F.lit(None).cast("long")
    return rows.groupBy("environment", day.alias("day")).agg(F.count(F.lit(1)).alias(f"rows_{when}"), names.alias(f"names_{when}"))
