"""JSON delivery bodies: export tables in the collector's shapes and read them back.

Bodies are ``{"samples": [...]}`` for performance samples, ``{"metrics": [...]}``
for custom metrics and infrastructure readings (one envelope for both, so the
kind is named by the caller), ``{"trace_id": ..., "spans": [...]}`` per trace,
and one bare JSON object per error event or change.  Batched kinds are split
into bodies of at most ``max_rows`` records; nothing is dropped.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlens.schemas import ERROR_EVENT, HISTOGRAM

SECONDS = "yyyy-MM-dd'T'HH:mm:ss'Z'"
MILLIS = "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"

SAMPLE = T.StructType(
    [
        T.StructField("transaction_name", T.StringType()),
        T.StructField("environment", T.StringType()),
        T.StructField("release", T.StringType()),
        T.StructField("period_started_at", T.TimestampType()),
        T.StructField("period_ended_at", T.TimestampType()),
        T.StructField("request_count", T.LongType()),
        T.StructField("duration_sum_ms", T.DoubleType()),
        T.StructField("max_duration_ms", T.DoubleType()),
        T.StructField("histogram", HISTOGRAM),
    ]
)
CUSTOM_METRIC = T.StructType(
    [
        T.StructField("metric_name", T.StringType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("environment", T.StringType()),
        T.StructField("release", T.StringType()),
        T.StructField("recorded_at", T.TimestampType()),
    ]
)
READING = T.StructType(
    [
        T.StructField("metric_name", T.StringType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("hostname", T.StringType()),
        T.StructField("recorded_at", T.TimestampType()),
    ]
)
SPAN = T.StructType(
    [
        T.StructField("span_id", T.StringType()),
        T.StructField("parent_span_id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("started_at", T.TimestampType()),
        T.StructField("duration_ms", T.DoubleType()),
        T.StructField("environment", T.StringType()),
        T.StructField("release", T.StringType()),
        T.StructField("data", T.MapType(T.StringType(), T.StringType())),
    ]
)
CHANGE = T.StructType(
    [
        T.StructField(n, T.StringType())
        for n in ("id", "kind", "title", "details", "environment", "service", "actor", "url")
    ]
    + [T.StructField("occurred_at", T.TimestampType())]
)

# kind -> (list key, record type, time format, batch key columns)
BATCHED = {
    "samples": ("samples", SAMPLE, SECONDS, ["environment", "period_started_at"]),
    "metrics": ("metrics", CUSTOM_METRIC, SECONDS, ["environment", "_minute"]),
    "infrastructure": ("metrics", READING, SECONDS, ["hostname", "_minute"]),
}
SINGLE = {"event": (ERROR_EVENT, SECONDS), "change": (CHANGE, MILLIS)}
KINDS = tuple(BATCHED) + ("spans",) + tuple(SINGLE)


def _record(df: DataFrame, schema: T.StructType) -> F.Column:
    return F.struct(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def envelope_bodies(df: DataFrame, kind: str, max_rows: int = 1000) -> DataFrame:
    """The delivery bodies of ``df`` for ``kind``, one JSON text per row in column ``body``."""
    if kind in BATCHED:
        key, schema, fmt, batch_cols = BATCHED[kind]
        if "_minute" in batch_cols:
            ts = F.unix_seconds("recorded_at")
            df = df.withColumn("_minute", ts - F.pmod(ts, F.lit(60)))
        order = [F.col(f.name) for f in schema.fields if f.dataType != HISTOGRAM and not isinstance(f.dataType, T.MapType)]
        # Each task numbers its own rows, so a busy minute is never in one place.
        chunked = df.sortWithinPartitions(*batch_cols, *order).withColumn("_chunk", F.monotonically_increasing_id())
        chunked = chunked.withColumn("_chunk", F.floor(F.col("_chunk") / F.lit(max_rows)))
        grouped = chunked.groupBy(*batch_cols, "_chunk").agg(F.collect_list(_record(chunked, schema)).alias("records"))
        body = F.to_json(F.struct(F.col("records").alias(key)), {"timestampFormat": fmt})
        return grouped.select(body.alias("body"))
    if kind == "spans":
        key = F.struct(F.col("parent_span_id").isNotNull().alias("child"), F.col("started_at"), F.col("span_id"))
        item = F.struct(key.alias("k"), _record(df, SPAN).alias("s"))
        by_key = lambda a, b: F.when(a["k"] < b["k"], -1).when(a["k"] > b["k"], 1).otherwise(0)
        grouped = df.groupBy("trace_id").agg(F.array_sort(F.collect_list(item), by_key).alias("items"))
        body = F.to_json(
            F.struct(F.col("trace_id"), F.transform("items", lambda x: x["s"]).alias("spans")),
            {"timestampFormat": MILLIS},
        )
        return grouped.select(body.alias("body"))
    schema, fmt = SINGLE[kind]
    return df.select(F.to_json(_record(df, schema), {"timestampFormat": fmt}).alias("body"))


def write_envelopes(df: DataFrame, kind: str, path: str, max_rows: int = 1000) -> str:
    """Write ``kind``'s bodies as text, one body per line, under ``path/kind``."""
    target = os.path.join(path, kind)
    envelope_bodies(df, kind, max_rows).write.mode("overwrite").text(target)
    return target


def read_envelopes(bodies: DataFrame, kind: str) -> DataFrame:
    """Flatten delivery bodies (column ``body`` or ``value``) back into a typed record table."""
    body = F.col("body") if "body" in bodies.columns else F.col("value")
    if kind in BATCHED:
        key, schema, fmt, _ = BATCHED[kind]
        parsed = F.from_json(body, T.StructType([T.StructField(key, T.ArrayType(schema))]), {"timestampFormat": fmt})
        return bodies.select(F.inline(parsed[key]))
    if kind == "spans":
        schema = T.StructType([T.StructField("trace_id", T.StringType()), T.StructField("spans", T.ArrayType(SPAN))])
        parsed = bodies.select(F.from_json(body, schema, {"timestampFormat": MILLIS}).alias("b"))
        return parsed.select("b.trace_id", F.inline("b.spans"))
    schema, fmt = SINGLE[kind]
    return bodies.select(F.from_json(body, schema, {"timestampFormat": fmt}).alias("r")).select("r.*")


def records_as_json(records: DataFrame, kind: str) -> DataFrame:
    """``kind`` and each record's own columns as JSON object text."""
    fmt = MILLIS if kind in ("spans", "change") else SECONDS
    return records.select(
        F.lit(kind).alias("kind"), F.to_json(F.struct(*records.columns), {"timestampFormat": fmt}).alias("record")
    )
