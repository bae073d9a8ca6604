"""Trace, span and request jobs over a folder of landed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions import sqltext as sq
from fleetlens.functions.routes import strict_path, strict_url, transaction_name
from fleetlens.functions.text import utrim
from fleetlens.operators import context as ctx
from fleetlens.operators import targets as TG
from fleetlens.operators import traces as TR
from fleetlens.operators.critical_path import critical_path
from fleetlens.plans.errors import run_attributes
from fleetlens.policy import DEFAULT, Policy
from fleetlens.schemas import SPAN_COLUMNS
from fleetlens.sources import sinks
from fleetlens.sources.tables import read_table


def _spans(spark, tables_dir) -> DataFrame:
    """Raw spans; the collector lands each span once, so ``span_id`` is unique."""
    return read_table(spark, tables_dir, "raw_spans")


def _requests(spark, tables_dir) -> DataFrame:
    """The request log; each request is landed once, so ``span_id`` is unique."""
    return read_table(spark, tables_dir, "requests")


def keep_slow_traces(spark: SparkSession, tables_dir: str, threshold_ms: float = 1000.0) -> DataFrame:
    """Every span of the traces whose root took at least the threshold."""
    return TR.keep_slow_traces(_spans(spark, tables_dir), threshold_ms).select("trace_id", "span_id")


def assign_span_parents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each span's parent span id."""
    return TR.assign_span_parents(_spans(spark, tables_dir)).select("trace_id", "span_id", "parent_span_id")


def cap_spans(spark: SparkSession, tables_dir: str, n: int = 500) -> DataFrame:
    """The spans each trace keeps under the cap."""
    return TR.cap_spans(_spans(spark, tables_dir), n).select("trace_id", "span_id", "seq")


def normalize_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spans with known kinds, rounded durations and clean database data."""
    return TR.normalize_spans(_spans(spark, tables_dir)).select("span_id", "kind", "duration_ms", "data")


def strict_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Span names reduced and data limited to the database keys."""
    spans = _spans(spark, tables_dir).withColumn("data", F.from_json(F.col("data"), "map<string,string>"))
    return TR.strict_spans(spans).select("span_id", "name", "data")


def mask_sql(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Masked statements of database spans."""
    db = _spans(spark, tables_dir).filter((F.col("kind") == "database") & F.col("statement").isNotNull())
    system = F.lower(utrim(F.col("db_system")))
    return db.select("span_id", sq.mask_sql(F.col("statement"), system).alias("masked"))


def sql_objects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Operation, procedures and relations of each masked database statement."""
    return mask_sql(spark, tables_dir).select("span_id", sq.sql_objects(F.col("masked")).alias("sql_objects"))


def sql_object_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per relation and procedure: spans naming it and their total time."""
    db = _spans(spark, tables_dir).filter((F.col("kind") == "database") & F.col("statement").isNotNull())
    system = F.lower(utrim(F.col("db_system")))
    objects = db.select(
        "span_id", "duration_ms", sq.sql_objects(sq.mask_sql(F.col("statement"), system)).alias("o")
    )
    names = objects.select(
        "span_id",
        "duration_ms",
        F.explode(
            F.concat(
                F.transform(F.coalesce("o.relations", F.array().cast("array<string>")), lambda n: F.struct(n.alias("name"), F.lit("relation").alias("role"))),
                F.transform(F.coalesce("o.procedures", F.array().cast("array<string>")), lambda n: F.struct(n.alias("name"), F.lit("procedure").alias("role"))),
            )
        ).alias("obj"),
    )
    return names.groupBy(F.col("obj.name").alias("name"), F.col("obj.role").alias("role")).agg(
        F.count(F.lit(1)).alias("spans"), F.sum("duration_ms").alias("total_ms")
    )


def slow_statements(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` masked statements with most total time per database system."""
    from pyspark.sql import Window

    db = _spans(spark, tables_dir).filter((F.col("kind") == "database") & F.col("statement").isNotNull())
    system = F.lower(utrim(F.col("db_system")))
    system = F.when(system != "", system)
    grouped = db.select(
        system.alias("db_system"), sq.mask_sql(F.col("statement"), system).alias("statement"), "duration_ms"
    ).groupBy("db_system", "statement").agg(
        F.count(F.lit(1)).alias("count"), F.sum("duration_ms").alias("total_ms"), F.max("duration_ms").alias("max_ms")
    )
    w = Window.partitionBy("db_system").orderBy(F.col("total_ms").desc(), F.col("statement").asc())
    return (
        grouped.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
        .select("db_system", "statement", "count", "total_ms", "max_ms", F.col("rank").cast("int"))
    )


def kept_spans(spark: SparkSession, tables_dir: str, policy: Policy = DEFAULT) -> DataFrame:
    """Spans of slow traces with parents, cap and normalisation applied (internal columns kept)."""
    slow = TR.keep_slow_traces(_spans(spark, tables_dir), policy.slow_trace_threshold_ms)
    with_parents = TR.assign_span_parents(slow)
    capped = TR.cap_spans(with_parents, policy.max_spans_per_trace)
    return TR.normalize_spans(capped)


def trace_rows(spark: SparkSession, tables_dir: str, policy: Policy = DEFAULT) -> DataFrame:
    """The kept spans with their run's environment and release, reduced under strict privacy."""
    slow = TR.keep_slow_traces(_spans(spark, tables_dir), policy.slow_trace_threshold_ms)
    runs = run_attributes(spark, tables_dir, slow.select("run_id"))
    out = kept_spans(spark, tables_dir, policy).join(runs, "run_id", "left")
    if policy.strict_privacy:
        out = TR.strict_spans(out)
    return out


def _store_spans(spark, rows: DataFrame, tables_dir, name, out_dir) -> DataFrame:
    return sinks.overwrite_table(rows.select(*SPAN_COLUMNS), sinks.table_path(spark, name, tables_dir, out_dir))


def ingest_traces(spark: SparkSession, tables_dir: str, policy: Policy = DEFAULT, out_dir: str | None = None) -> DataFrame:
    """Slow traces, parented, capped and normalised, stored as one span table."""
    return _store_spans(spark, trace_rows(spark, tables_dir, policy), tables_dir, "spans", out_dir)


def ingest_traces_strict(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The trace ingest with span names and data reduced for strict privacy."""
    policy = DEFAULT.strict()
    return _store_spans(spark, trace_rows(spark, tables_dir, policy), tables_dir, "spans_strict", out_dir)


def assemble_traces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per kept trace, root first, then children in completion order."""
    return TR.assemble_traces(trace_rows(spark, tables_dir))


def span_tree(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Depth, path and orphan flag of every kept span."""
    return TR.span_tree(trace_rows(spark, tables_dir))


def trace_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per kept trace: root, span counts by kind, database and http time and linked errors."""
    errors = ctx.distinct_errors(read_table(spark, tables_dir, "raw_errors"))
    linked = ctx.attach_trace(errors, _spans(spark, tables_dir)).filter(F.col("trace_id").isNotNull())
    counts = linked.groupBy("trace_id").agg(F.count(F.lit(1)).alias("errors"))
    return TR.trace_summary(trace_rows(spark, tables_dir), counts)


def repeated_statements(spark: SparkSession, tables_dir: str, min_repeats: int = 5) -> DataFrame:
    """Database statements that slow traces run again and again under one parent."""
    return TR.repeated_statements(kept_spans(spark, tables_dir), min_repeats)


def trace_critical_path(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The spans that decided how long slow traces took, with their time on the critical path."""
    return critical_path(kept_spans(spark, tables_dir))


def complete_traces(spark: SparkSession, tables_dir: str, policy: Policy = DEFAULT, out_dir: str | None = None) -> DataFrame:
    """Slow traces with the requests made inside them as further spans, stored as one span table."""
    rows = trace_rows(spark, tables_dir, policy)
    requests = TR.request_spans(_requests(spark, tables_dir), _spans(spark, tables_dir), rows, policy.max_spans_per_trace)
    completed = rows.select(*SPAN_COLUMNS).unionByName(requests.select(*SPAN_COLUMNS))
    return _store_spans(spark, completed, tables_dir, "complete_spans", out_dir)


def trace_time_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where slow traces spend their time, by each span's own time."""
    return TR.time_breakdown(kept_spans(spark, tables_dir))


def http_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The request log as http spans."""
    return TR.http_spans(_requests(spark, tables_dir))


def host_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latency histogram and failures of outgoing requests per host and method."""
    return TR.host_latency(_requests(spark, tables_dir))


def match_trace_targets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each request may carry trace headers to its host."""
    return TG.match_trace_targets(_requests(spark, tables_dir), read_table(spark, tables_dir, "targets"))


def trace_id_exposure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which hosts learn trace ids without a target list and with the stored one."""
    return TG.trace_id_exposure(_requests(spark, tables_dir), read_table(spark, tables_dir, "targets"))


def generalize_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct raw request paths and their routes."""
    paths = read_table(spark, tables_dir, "timings").select(F.col("transaction_name").alias("path"))
    paths = paths.filter(F.col("path").startswith("/")).distinct()
    return paths.select("path", strict_path(F.col("path")).alias("route"))


def generalize_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct span and transaction names and their reductions."""
    names = read_table(spark, tables_dir, "timings").select(F.col("transaction_name").alias("name")).unionByName(
        read_table(spark, tables_dir, "raw_spans").select("name")
    )
    return names.filter(F.col("name").isNotNull()).distinct().select("name", transaction_name(F.col("name")).alias("reduced"))


def generalize_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct request URLs and their reductions."""
    urls = read_table(spark, tables_dir, "requests").select("url").filter(F.col("url").isNotNull()).distinct()
    return urls.select("url", strict_url(F.col("url")).alias("reduced"))


def slow_span_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latency of kept spans per reduced name and kind: count, mean, p95 and total time.

    Names are reduced to routes first so that ids do not split groups; the
    histogram buckets add map-side, so a hot dependency costs one partial
    row per task.
    """
    from fleetlens.functions import latency as L

    rows = trace_rows(spark, tables_dir).select(
        transaction_name(F.col("name")).alias("name"), "kind", "duration_ms"
    )
    d = F.col("duration_ms")
    grouped = rows.groupBy("name", "kind").agg(
        F.count(F.lit(1)).alias("spans"),
        F.sum(d).alias("total_ms"),
        F.greatest(F.max(d), F.lit(0.0)).alias("max_ms"),
        *L.bucket_count_aggs(d),
    )
    return grouped.select(
        "name",
        "kind",
        "spans",
        (F.col("total_ms") / F.col("spans")).alias("mean_ms"),
        L.percentile_bound(95, F.col("spans"), F.col("max_ms")).alias("p95_ms"),
        "total_ms",
    )
