"""Spark types of the records the jobs produce."""

from pyspark.sql import types as T

FRAME = T.StructType(
    [
        T.StructField("file", T.StringType()),
        T.StructField("line", T.IntegerType()),
        T.StructField("method", T.StringType()),
        T.StructField("in_app", T.BooleanType()),
    ]
)
BACKTRACE = T.ArrayType(FRAME)

CRUMB = T.StructType(
    [
        T.StructField("category", T.StringType()),
        T.StructField("message", T.StringType()),
        T.StructField("level", T.StringType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("data", T.StringType()),
    ]
)
CRUMBS = T.ArrayType(CRUMB)

SQL_OBJECTS = T.StructType(
    [
        T.StructField("operation", T.StringType()),
        T.StructField("procedures", T.ArrayType(T.StringType())),
        T.StructField("relations", T.ArrayType(T.StringType())),
    ]
)

HISTOGRAM = T.MapType(T.StringType(), T.LongType())

ERROR_EVENT_COLUMNS = [
    "source_id",
    "run_id",
    "seq",
    "exception_class",
    "message",
    "backtrace",
    "occurred_at",
    "environment",
    "release",
    "server_name",
    "context",
    "breadcrumbs",
    "sql_objects",
    "user",
    "trace_id",
    "message_fingerprint",
    "sdk_name",
]

ERROR_EVENT = T.StructType(
    [
        T.StructField("source_id", T.StringType()),
        T.StructField("run_id", T.StringType()),
        T.StructField("seq", T.LongType()),
        T.StructField("exception_class", T.StringType()),
        T.StructField("message", T.StringType()),
        T.StructField("backtrace", BACKTRACE),
        T.StructField("occurred_at", T.TimestampType()),
        T.StructField("environment", T.StringType()),
        T.StructField("release", T.StringType()),
        T.StructField("server_name", T.StringType()),
        T.StructField("context", T.StringType()),
        T.StructField("breadcrumbs", CRUMBS),
        T.StructField("sql_objects", SQL_OBJECTS),
        T.StructField("user", T.StringType()),
        T.StructField("trace_id", T.StringType()),
        T.StructField("message_fingerprint", T.StringType()),
        T.StructField("sdk_name", T.StringType()),
    ]
)

SAMPLE_COLUMNS = [
    "transaction_name",
    "environment",
    "release",
    "period_started_at",
    "period_ended_at",
    "request_count",
    "duration_sum_ms",
    "max_duration_ms",
    "histogram",
]

SPAN_COLUMNS = [
    "trace_id",
    "span_id",
    "parent_span_id",
    "name",
    "kind",
    "started_at",
    "duration_ms",
    "environment",
    "release",
    "data",
]
