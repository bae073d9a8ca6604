"""Latency jobs over a folder of landed tables.

Each function takes the Spark session and the folder holding the tables and
returns the result DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions import latency as L
from fleetlens.functions.routes import transaction_name
from fleetlens.operators import latency as lat
from fleetlens.operators.gating import gate
from fleetlens.policy import DEFAULT, Policy
from fleetlens.schemas import SAMPLE_COLUMNS
from fleetlens.sources import sinks
from fleetlens.sources.loads import fold_in
from fleetlens.sources.staging import stage
from fleetlens.sources.tables import read_table
from fleetlens.functions.text import utc_day


def _timings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "timings")


def gate_records(spark: SparkSession, tables_dir: str, policy: Policy = DEFAULT) -> DataFrame:
    """Timings from enabled environments, unchanged, repeats kept."""
    return gate(_timings(spark, tables_dir), "performance", policy)


def performance_samples(spark: SparkSession, tables_dir: str, policy: Policy = DEFAULT) -> DataFrame:
    """Per-minute performance samples with latency histograms."""
    return lat.performance_samples(_timings(spark, tables_dir), policy)


def merge_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Samples rolled up per transaction and environment over the whole span."""
    return lat.merge_samples(lat.sample_buckets(_timings(spark, tables_dir)))


def latency_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean and p50/p95/p99 per transaction and environment."""
    keys = ("transaction_name", "environment")
    merged = lat.merge_sample_buckets(lat.sample_buckets(_timings(spark, tables_dir)), keys)
    return lat.latency_percentiles(merged, keys)


def slowest_transactions(spark: SparkSession, tables_dir: str, k: int = 10, min_count: int = 100) -> DataFrame:
    """Top transactions by p95 per environment."""
    return lat.slowest_transactions(latency_percentiles(spark, tables_dir), k, min_count)


def release_latency_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each transaction's latency per release against the previous release."""
    return lat.release_latency_comparison(lat.sample_buckets(_timings(spark, tables_dir)))


def delivered_samples(
    spark: SparkSession, tables_dir: str, policy: Policy = DEFAULT, strict_names: bool = False
) -> DataFrame:
    """Samples of enabled environments in which a timing that was delivered twice counts once."""
    timings = gate(_timings(spark, tables_dir), "performance", policy).dropDuplicates()
    if strict_names:
        timings = timings.withColumn("transaction_name", transaction_name(F.col("transaction_name")))
    return lat.performance_samples(timings, policy).select(*SAMPLE_COLUMNS)


def _ingest(spark, tables_dir, policy, name, out_dir, strict_names: bool):
    samples = delivered_samples(spark, tables_dir, policy, strict_names)
    path = sinks.table_path(spark, name, tables_dir, out_dir)
    stored = samples.withColumn("date", utc_day(F.col("period_started_at")))
    return sinks.write_partitioned(stored, path, ["environment", "date"]).select(*SAMPLE_COLUMNS)


def ingest_performance(
    spark: SparkSession, tables_dir: str, policy: Policy = DEFAULT, out_dir: str | None = None
) -> DataFrame:
    """Gate, drop redelivered copies, aggregate per minute and store the samples.

    The sample table is partitioned by environment and UTC date; a rerun
    replaces the same partitions, so it is idempotent.
    """
    return _ingest(spark, tables_dir, policy, "performance_samples", out_dir, strict_names=False)


def load_timings(
    spark: SparkSession, timings: DataFrame, delivery: str, path: str, policy: Policy = DEFAULT
) -> DataFrame:
    """Fold one delivery of timings into the samples stored at ``path``, and return all samples.

    Devices that were offline report late, into minutes that are stored
    already.  Where a new sample meets a stored one, counts, sums and buckets
    add up and the greater maximum stays, so no timing is read again.  Copies
    within a delivery count once, and so does a delivery, by its name,
    however often it is loaded.
    """
    copies_dropped = gate(timings, "performance", policy).dropDuplicates()
    samples = lat.performance_samples(copies_dropped, policy).select(*SAMPLE_COLUMNS)

    def combine(rows: DataFrame) -> DataFrame:
        by = [*lat.SAMPLE_KEYS, "date", "period"]
        merged = lat.merge_sample_buckets(rows.withColumn("period", F.col("period_started_at")), by)
        return merged.withColumn("histogram", L.histogram_map())

    dated = samples.withColumn("date", utc_day(F.col("period_started_at")))
    return fold_in(stage(dated, "delivery"), path, ["environment", "date"], combine, delivery).select(*SAMPLE_COLUMNS)


def ingest_performance_strict(
    spark: SparkSession, tables_dir: str, policy: Policy = DEFAULT, out_dir: str | None = None
) -> DataFrame:
    """As ``ingest_performance`` with names reduced to routes before grouping."""
    return _ingest(spark, tables_dir, policy, "performance_samples_strict", out_dir, strict_names=True)
