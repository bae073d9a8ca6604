"""Performance samples: per-period latency tallies and their roll-ups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions import latency as L
from fleetlens.functions.text import floor_period
from fleetlens.operators.gating import gate
from fleetlens.policy import DEFAULT, Policy

SAMPLE_KEYS = ("transaction_name", "environment", "release")


def _finish_samples(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.select(
        *keys,
        "period_started_at",
        "period_ended_at",
        F.col("request_count").cast("bigint").alias("request_count"),
        "duration_sum_ms",
        "max_duration_ms",
        L.histogram_map().alias("histogram"),
    )


def sample_buckets(
    timings: DataFrame, policy: Policy = DEFAULT, keys: Sequence[str] = SAMPLE_KEYS
) -> DataFrame:
    """Per key and period: count, sum, max and the nine bucket counts.

    Invalid durations (null, NaN, infinite) are dropped; negatives count in
    the first bucket.  Max starts at 0.  The aggregate runs partial-then-final,
    so a hot transaction ships one partial row per map task.
    """
    period_s = policy.performance_period_s
    d = F.col("duration_ms")
    valid = gate(timings, "performance", policy).filter(L.is_valid_duration(d))
    return (
        valid.withColumn("period_started_at", floor_period(F.col("ts"), period_s))
        .groupBy(*keys, "period_started_at")
        .agg(
            F.count(F.lit(1)).alias("request_count"),
            F.sum(d).alias("duration_sum_ms"),
            F.greatest(F.max(d), F.lit(0.0)).alias("max_duration_ms"),
            *L.bucket_count_aggs(d),
        )
        .withColumn(
            "period_ended_at",
            F.col("period_started_at") + F.expr(f"make_interval(0, 0, 0, 0, 0, 0, {period_s})"),
        )
    )


def performance_samples(timings: DataFrame, policy: Policy = DEFAULT) -> DataFrame:
    """Count, sum, max and latency histogram per transaction, environment, release and period."""
    return _finish_samples(sample_buckets(timings, policy), SAMPLE_KEYS)


def merge_sample_buckets(samples: DataFrame, by: Sequence[str]) -> DataFrame:
    """Roll samples up to ``by``: counts, sums and buckets add, max takes the max."""
    if "histogram" in samples.columns and L.BUCKET_COLUMNS[0] not in samples.columns:
        samples = samples.select("*", *L.histogram_columns(F.col("histogram")))
    return samples.groupBy(*by).agg(
        F.min("period_started_at").alias("period_started_at"),
        F.max("period_ended_at").alias("period_ended_at"),
        F.sum("request_count").cast("bigint").alias("request_count"),
        F.sum("duration_sum_ms").alias("duration_sum_ms"),
        F.max("max_duration_ms").alias("max_duration_ms"),
        *[F.sum(c).cast("bigint").alias(c) for c in L.BUCKET_COLUMNS],
    )


def merge_samples(samples: DataFrame, by: Sequence[str] = ("transaction_name", "environment")) -> DataFrame:
    """Samples merged over periods or dimensions, histogram as a map."""
    return _finish_samples(merge_sample_buckets(samples, by), by)


def latency_percentiles(
    merged: DataFrame, by: Sequence[str] = ("transaction_name", "environment"), ps=(50, 95, 99)
) -> DataFrame:
    """Mean and bucket-accurate percentiles from merged histograms.

    ``merged`` may hold a ``histogram`` map or the nine bucket columns.
    """
    if L.BUCKET_COLUMNS[0] not in merged.columns:
        merged = merged.select("*", *L.histogram_columns(F.col("histogram")))
    n = F.col("request_count")
    return merged.select(
        *by,
        n.alias("request_count"),
        (F.col("duration_sum_ms") / n).alias("mean_ms"),
        *[L.percentile_bound(p, n, F.col("max_duration_ms")).alias(f"p{p}_ms") for p in ps],
    )


def slowest_transactions(percentiles: DataFrame, k: int = 10, min_count: int = 100) -> DataFrame:
    """The ``k`` transactions with the largest p95 per environment.

    Ties go to the larger request count, then the smaller name.  The
    ``rank <= k`` filter over ``row_number`` is planned as a group limit, so
    each map task forwards at most ``k`` rows per environment.
    """
    from pyspark.sql import Window

    w = Window.partitionBy("environment").orderBy(
        F.col("p95_ms").desc(), F.col("request_count").desc(), F.col("transaction_name").asc()
    )
    return (
        percentiles.filter(F.col("request_count") >= min_count)
        .withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
        .select("environment", F.col("rank").cast("int"), "transaction_name", "p95_ms", "request_count")
    )


def release_latency_comparison(buckets: DataFrame) -> DataFrame:
    """Per transaction, environment and release: count, mean and p95 against the previous release.

    The previous release is the next smaller release string of the same
    transaction and environment; a null release is its own group and has no
    previous one.
    """
    from pyspark.sql import Window

    keys = ("transaction_name", "environment", "release")
    merged = merge_sample_buckets(buckets, keys)
    pct = latency_percentiles(merged, keys, ps=(95,))
    w = Window.partitionBy("transaction_name", "environment", F.col("release").isNull()).orderBy("release")
    prev_release = F.lag("release").over(w)
    prev_p95 = F.lag("p95_ms").over(w)
    return pct.select(
        *keys,
        "request_count",
        "mean_ms",
        "p95_ms",
        prev_release.alias("prev_release"),
        F.when(prev_p95 != 0, F.col("p95_ms") / prev_p95).alias("p95_ratio"),
    )


def rollup_samples(samples: DataFrame, dims: Sequence[str] = ("environment", "transaction_name")) -> DataFrame:
    """Samples merged at every prefix of ``dims``, from the finest level up to the grand total.

    A ``rollup`` adds subtotal rows in one aggregation; ``level`` counts the
    dimensions kept (a rolled-up dimension is null there, which
    ``grouping_id`` distinguishes from a null value).
    """
    if "histogram" in samples.columns and L.BUCKET_COLUMNS[0] not in samples.columns:
        samples = samples.select("*", *L.histogram_columns(F.col("histogram")))
    rolled = samples.rollup(*dims).agg(
        F.grouping_id().alias("_gid"),
        F.min("period_started_at").alias("period_started_at"),
        F.max("period_ended_at").alias("period_ended_at"),
        F.sum("request_count").cast("bigint").alias("request_count"),
        F.sum("duration_sum_ms").alias("duration_sum_ms"),
        F.max("max_duration_ms").alias("max_duration_ms"),
        *[F.sum(c).cast("bigint").alias(c) for c in L.BUCKET_COLUMNS],
    )
    level = F.lit(len(dims)) - F.expr("bit_count(_gid)")
    return rolled.select(
        *dims,
        level.cast("int").alias("level"),
        "period_started_at",
        "period_ended_at",
        "request_count",
        "duration_sum_ms",
        "max_duration_ms",
        L.histogram_map().alias("histogram"),
    )
