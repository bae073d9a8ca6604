"""Traces and spans: tail sampling, parents, caps, normalisation and assembly.

Every operator here is keyed by ``trace_id`` (and thread for parents), so a
chain of them shuffles by trace once and then stays partitioned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions import latency as L
from fleetlens.functions.routes import host_of, span_name, transaction_name
from fleetlens.functions.sqltext import mask_sql
from fleetlens.functions.text import is_blank, utrim
from fleetlens.operators.nesting import innermost_containers

# Span kinds kept as they are; anything else is "other".
SPAN_KINDS = ("controller", "service", "database", "redis", "http", "job")
STRICT_DATA_KEYS = ("db.statement", "db.system")
_DATA = "map<string,string>"
# Longest time a span can cover, about 3,000 years: sums of it stay within 64 bits.
MAX_SPAN_US = 1e17


def round_ms(ms: F.Column) -> F.Column:
    """Milliseconds rounded to two decimals as ``round(ms * 100) / 100`` (1.005 gives 1.0)."""
    return F.round(ms * 100.0) / 100.0


def keep_slow_traces(spans: DataFrame, threshold_ms: float = 1000.0) -> DataFrame:
    """Whole traces whose root took at least ``threshold_ms`` (unrounded); rootless traces go."""
    slow = spans.filter(F.col("is_root") & (F.col("duration_ms") >= threshold_ms)).select("trace_id").distinct()
    return spans.join(slow, "trace_id", "left_semi")


def assign_span_parents(spans: DataFrame) -> DataFrame:
    """Each span's parent: the innermost open scoped span on its trace and thread, else the root.

    The latest-starting container wins (ties: the shorter, then the greater id).
    """
    started_us = F.unix_micros("started_at").cast("double")
    children = spans.filter(~F.col("is_root")).select(
        "trace_id", "thread_id", F.col("span_id").alias("id"), started_us.alias("start"),
        (started_us + F.col("duration_ms") * 1000.0).alias("end"), F.col("scoped").alias("holds"),
    )
    innermost = innermost_containers(children, ["trace_id", "thread_id"]).toDF("span_id", "innermost")
    roots = spans.filter(F.col("is_root")).groupBy("trace_id").agg(F.min("span_id").alias("root_id"))
    return (
        spans.join(innermost, "span_id", "left")
        .join(roots, "trace_id", "left")
        .withColumn(
            "parent_span_id",
            F.when(F.col("is_root"), F.lit(None).cast("string")).otherwise(F.coalesce("innermost", "root_id")),
        )
        .drop("innermost", "root_id")
    )


def cap_spans(spans: DataFrame, n: int = 500) -> DataFrame:
    """The root plus the ``n - 1`` first children to complete; spans completed after the root go.

    Traces without a root keep nothing.  Children completed before the root
    are a prefix of the completion order, so the ``n - 1`` earliest children
    of each trace are the only candidates: ``row_number() <= n - 1`` is
    planned as a group limit that also runs before the shuffle, so even a
    huge trace ships at most ``n - 1`` rows per map task.  The candidates
    then meet their trace's root.
    """
    ordered = Window.partitionBy("trace_id").orderBy("seq")
    candidates = (
        spans.filter(~F.col("is_root"))
        .withColumn("_rank", F.row_number().over(ordered))
        .filter(F.col("_rank") <= n - 1)
        .drop("_rank")
    )
    roots = spans.filter(F.col("is_root"))
    root_seq = roots.groupBy("trace_id").agg(F.min("seq").alias("_root_seq"))
    kept = candidates.join(root_seq, "trace_id").filter(F.col("seq") < F.col("_root_seq")).drop("_root_seq")
    return kept.unionByName(roots)


def normalize_spans(spans: DataFrame) -> DataFrame:
    """Known kinds (the root is ``controller``), rounded durations, and clean SQL on database spans.

    For database spans the explicit system and statement columns beat the
    values in ``data``; the system is trimmed and lower-cased, the statement
    masked for that system, and blank values are removed.
    """
    kind = (
        F.when(F.col("is_root"), F.lit("controller"))
        .when(F.col("kind").isin(*SPAN_KINDS), F.col("kind"))
        .otherwise(F.lit("other"))
    )
    data = F.from_json(F.col("data"), _DATA)
    given = F.coalesce(data, F.create_map().cast(_DATA))
    system = F.lower(utrim(F.when(~is_blank(F.col("db_system")), F.col("db_system")).otherwise(given["db.system"])))
    system = F.when(system != "", system)
    statement = F.when(~is_blank(F.col("statement")), F.col("statement")).otherwise(given["db.statement"])
    masked = mask_sql(statement, system)
    db_entries = F.map_from_entries(
        F.filter(
            F.array(
                F.struct(F.lit("db.system").alias("key"), system.alias("value")),
                F.struct(F.lit("db.statement").alias("key"), masked.alias("value")),
            ),
            lambda e: e["value"].isNotNull(),
        )
    )
    others = F.map_filter(given, lambda k, v: ~k.isin(*STRICT_DATA_KEYS))
    db_data = F.map_concat(others, db_entries)
    is_db = kind == "database"
    return spans.withColumn("data", F.when(is_db, db_data).otherwise(data)).withColumn("kind", kind).withColumn(
        "duration_ms", round_ms(F.col("duration_ms"))
    )


def strict_data(data: F.Column) -> F.Column:
    """Span data reduced to the database statement and system; null when neither remains."""
    kept = F.map_filter(data, lambda k, v: k.isin(*STRICT_DATA_KEYS))
    return F.when(F.size(kept) > 0, kept)


def strict_spans(spans: DataFrame) -> DataFrame:
    """Span names reduced to routes, data reduced to the database keys."""
    return spans.withColumn("name", span_name(F.col("name"))).withColumn("data", strict_data(F.col("data")))


def assemble_traces(spans: DataFrame) -> DataFrame:
    """One row per trace: the root first, then the other spans in completion order.

    Groups are bounded by the span cap applied before assembly.
    """
    item = F.struct(
        (~F.col("is_root")).alias("_child"),
        F.col("seq").alias("_seq"),
        F.struct("span_id", "parent_span_id", "name", "kind", "started_at", "duration_ms").alias("span"),
    )
    grouped = spans.groupBy("trace_id").agg(F.array_sort(F.collect_list(item)).alias("items"))
    return grouped.select(
        "trace_id",
        F.size("items").cast("int").alias("span_count"),
        F.transform("items", lambda x: x["span"]).alias("spans"),
    )


def span_tree(spans: DataFrame) -> DataFrame:
    """Depth, path from the root and an orphan flag for every span.

    Each trace's parent links form a small map (traces are capped), which
    every span walks upward with ``aggregate``.  A span whose chain leaves
    the trace's rows is an orphan.
    """
    links = spans.groupBy("trace_id").agg(
        F.map_from_entries(F.collect_list(F.struct("span_id", "parent_span_id"))).alias("parents"),
        F.collect_set(F.when(F.col("is_root"), F.col("span_id"))).alias("roots"),
        F.count(F.lit(1)).alias("n"),
    )
    walked = spans.select("trace_id", "span_id").join(links, "trace_id")
    walk = F.expr(
        """
        aggregate(
          sequence(1, n),
          named_struct('cur', span_id, 'path', array(span_id), 'done', false, 'orphan', false),
          (acc, i) -> CASE
            WHEN acc.done THEN acc
            WHEN array_contains(roots, acc.cur) THEN named_struct('cur', acc.cur, 'path', acc.path, 'done', true, 'orphan', false)
            WHEN parents[acc.cur] IS NULL OR NOT map_contains_key(parents, parents[acc.cur])
              THEN named_struct('cur', acc.cur, 'path', acc.path, 'done', true, 'orphan', true)
            ELSE named_struct('cur', parents[acc.cur], 'path', concat(array(parents[acc.cur]), acc.path), 'done', false, 'orphan', false)
          END)
        """
    )
    result = walked.withColumn("w", walk)
    orphan = ~F.col("w.done") | F.col("w.orphan")
    return result.select(
        "trace_id",
        "span_id",
        F.when(~orphan, F.size("w.path") - 1).cast("int").alias("depth"),
        F.when(~orphan, F.col("w.path")).alias("path"),
        orphan.alias("orphan"),
    )


def _root_names(spans: DataFrame) -> DataFrame:
    """Reduced root name of each trace."""
    return spans.filter("is_root").groupBy("trace_id").agg(transaction_name(F.min("name")).alias("root_name"))


def repeated_statements(spans: DataFrame, min_repeats: int = 5) -> DataFrame:
    """Statements that traces run at least ``min_repeats`` times under one parent.

    ``spans`` are normalised.  Such a burst often stands where one query would do.
    """
    statement = F.col("data")["db.statement"]
    bursts = (
        spans.filter((F.col("kind") == "database") & statement.isNotNull())
        .groupBy("trace_id", "parent_span_id", F.col("data")["db.system"].alias("db_system"), statement.alias("statement"))
        .agg(F.count(F.lit(1)).alias("n"), F.sum("duration_ms").alias("ms"))
        .filter(F.col("n") >= min_repeats)
    )
    return bursts.join(_root_names(spans), "trace_id", "left").groupBy("root_name", "db_system", "statement").agg(
        F.count_distinct("trace_id").alias("traces"),
        F.count(F.lit(1)).alias("bursts"),
        F.sum("n").alias("spans"),
        F.max("n").alias("largest"),
        F.sum("ms").alias("total_ms"),
    )


def time_breakdown(spans: DataFrame) -> DataFrame:
    """Own time of spans, without their children's, per root name, span name and kind.

    Children are cut to their parent's time.  In order of their start, each
    takes off only what reaches beyond all earlier ones, so overlaps count
    once.  Durations that are negative or not finite cover nothing.
    """
    ms = F.col("duration_ms")
    finite = (ms > 0) & (ms < float("inf"))
    length = F.when(finite, F.round(F.least(ms * 1000, F.lit(MAX_SPAN_US))).cast("bigint")).otherwise(F.lit(0).cast("bigint"))
    start = F.unix_micros("started_at")
    timed = spans.select(
        "trace_id", "span_id", "parent_span_id", "name", "kind", start.alias("start"), (start + length).alias("end")
    )
    parents = timed.select("trace_id", F.col("span_id").alias("parent_span_id"), F.col("start").alias("from"), F.col("end").alias("to"))
    cut = timed.join(parents, ["trace_id", "parent_span_id"]).select(
        "trace_id", "parent_span_id", F.greatest("start", "from").alias("start"), F.least("end", "to").alias("end")
    ).filter("start < end")
    earlier = Window.partitionBy("trace_id", "parent_span_id").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    fresh = F.col("end") - F.greatest("start", F.coalesce(F.max("end").over(earlier), F.col("start")))
    covered = (
        cut.withColumn("fresh", F.greatest(fresh, F.lit(0)))
        .groupBy("trace_id", F.col("parent_span_id").alias("span_id"))
        .agg(F.sum("fresh").alias("covered"))
    )
    own = F.col("end") - F.col("start") - F.coalesce("covered", F.lit(0))
    return (
        timed.join(covered, ["trace_id", "span_id"], "left")
        .join(_root_names(spans), "trace_id", "left")
        .groupBy("root_name", transaction_name(F.col("name")).alias("name"), "kind")
        .agg(F.count(F.lit(1)).alias("spans"), F.sum(own).alias("own_us"))
    )


def trace_summary(spans: DataFrame, error_counts: DataFrame) -> DataFrame:
    """Per trace: root name and duration, span counts by kind, database and http time, linked errors."""
    is_db = F.col("kind") == "database"
    is_http = F.col("kind") == "http"
    per_trace = spans.groupBy("trace_id").agg(
        F.max(F.when(F.col("is_root"), F.struct("name", "duration_ms"))).alias("root"),
        F.count(F.lit(1)).alias("spans"),
        F.count_if(is_db).alias("db_spans"),
        F.count_if(is_http).alias("http_spans"),
        F.coalesce(F.sum(F.when(is_db, F.col("duration_ms"))), F.lit(0.0)).alias("db_ms"),
        F.coalesce(F.sum(F.when(is_http, F.col("duration_ms"))), F.lit(0.0)).alias("http_ms"),
    )
    return per_trace.join(error_counts, "trace_id", "left").select(
        "trace_id",
        F.col("root.name").alias("root_name"),
        F.col("root.duration_ms").alias("root_ms"),
        "spans",
        "db_spans",
        "http_spans",
        "db_ms",
        "http_ms",
        F.coalesce(F.col("errors"), F.lit(0)).cast("bigint").alias("errors"),
    )


def request_method(method: F.Column) -> F.Column:
    """The upper-cased request method; an unknown one is ``GET``."""
    return F.upper(F.coalesce(method, F.lit("GET")))


def request_host(url: F.Column) -> F.Column:
    """The host a request went to, else ``unknown host``."""
    return F.coalesce(host_of(url), F.lit("unknown host"))


def http_spans(requests: DataFrame) -> DataFrame:
    """The request log as ``http`` spans named by method and host, with status and traceparent."""
    built = F.concat(F.lit("00-"), F.col("trace_id"), F.lit("-"), F.col("span_id"), F.lit("-01"))
    return requests.select(
        "span_id",
        "trace_id",
        F.concat(request_method(F.col("method")), F.lit(" "), request_host(F.col("url"))).alias("name"),
        F.lit("http").alias("kind"),
        F.col("status").cast("int").alias("status"),
        F.coalesce(F.col("traceparent"), built).alias("traceparent"),
        "started_at",
        round_ms(F.col("duration_ms")).alias("duration_ms"),
    )


def request_spans(requests: DataFrame, raw_spans: DataFrame, kept: DataFrame, n: int = 500) -> DataFrame:
    """Requests made inside the ``kept`` traces, as spans below the root.

    A request belongs to its trace if it ended no later than the root; both
    ends go by the durations as measured.  Requests take the places that a
    trace's other spans leave of ``n``, the first to end first.  At most ``n``
    of a trace's requests are candidates, which holds before the shuffle too.
    """
    end_us = F.unix_micros("started_at") + F.col("duration_ms") * 1000.0
    ends = raw_spans.filter("is_root").select(F.col("span_id").alias("root_id"), end_us.alias("root_end"))
    roots = kept.filter("is_root").groupBy("trace_id").agg(F.min(F.struct("span_id", "environment", "release")).alias("root"))
    counts = kept.groupBy("trace_id").agg(F.count(F.lit(1)).alias("n_spans"))
    traces = roots.select("trace_id", F.col("root.span_id").alias("root_id"), "root.environment", "root.release").join(ends, "root_id").join(counts, "trace_id")

    ended = requests.select("trace_id", "span_id", "status", end_us.alias("end_us")).filter(F.col("trace_id").isNotNull())
    first_to_end = Window.partitionBy("trace_id").orderBy("end_us", "span_id")
    candidates = ended.withColumn("place", F.row_number().over(first_to_end)).filter(F.col("place") < n)
    joined = candidates.join(traces, "trace_id").filter((F.col("end_us") <= F.col("root_end")) & (F.col("place") <= n - F.col("n_spans")))
    status = F.when(F.col("status") != 0, F.create_map(F.lit("status"), F.col("status").cast("string")))
    placed = joined.select(
        "span_id", F.col("root_id").alias("parent_span_id"), "environment", "release",
        F.coalesce(status, F.create_map().cast(_DATA)).alias("data"),
    )
    return placed.join(http_spans(requests).drop("status", "traceparent"), "span_id")


def host_latency(requests: DataFrame) -> DataFrame:
    """Per host and method: requests, failures and a latency histogram."""
    status = F.col("status")
    failed = status.isNotNull() & (status.isin(0, 408, 429) | ((status >= 500) & (status < 600)))
    d = F.when(L.is_valid_duration(F.col("duration_ms")), F.col("duration_ms"))
    grouped = requests.groupBy(
        request_host(F.col("url")).alias("host"), request_method(F.col("method")).alias("method")
    ).agg(F.count(F.lit(1)).alias("requests"), F.count_if(failed).alias("failed"), *L.bucket_count_aggs(d))
    return grouped.select("host", "method", "requests", "failed", L.histogram_map().alias("histogram"))
