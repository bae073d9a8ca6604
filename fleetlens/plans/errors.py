"""Error jobs over a folder of landed tables."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions import fingerprint as fp
from fleetlens.functions import redaction as red
from fleetlens.functions import sqltext as sq
from fleetlens.functions.frames import parse_backtrace
from fleetlens.functions.text import utc_day
from fleetlens.functions.users import pseudonymize_user
from fleetlens.operators import context as ctx
from fleetlens.operators import errors as E
from fleetlens.operators.gating import gate
from fleetlens.policy import DEFAULT, Policy
from fleetlens.schemas import ERROR_EVENT, ERROR_EVENT_COLUMNS
from fleetlens.sources import sinks
from fleetlens.sources.tables import read_table

# Key used by the registered strict-privacy jobs.  Deployments pass their own.
EXAMPLE_USER_KEY = "fleetlens-example-key"
STRICT_ALLOWED_FIELDS = ("screen", "attempt")


def _raw(spark, tables_dir):
    return read_table(spark, tables_dir, "raw_errors")


def _activity(spark, tables_dir):
    return read_table(spark, tables_dir, "activity")


def _spans(spark, tables_dir):
    return read_table(spark, tables_dir, "raw_spans")


def parse_backtraces(spark: SparkSession, tables_dir: str, policy: Policy = DEFAULT) -> DataFrame:
    """Structured frames of every raw error's stack."""
    return _raw(spark, tables_dir).select("run_id", "seq", parse_backtrace(F.col("stack"), policy.app_image).alias("backtrace"))


def frame_table(spark: SparkSession, tables_dir: str, policy: Policy = DEFAULT) -> DataFrame:
    """One row per parsed frame, for counting the most common crashing symbols."""
    return parse_backtraces(spark, tables_dir, policy).select(
        "run_id", "seq", F.posexplode("backtrace").alias("position", "frame")
    ).select("run_id", "seq", F.col("position").cast("int"), "frame.file", "frame.method", "frame.in_app")


def find_sql(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The failing SQL statement of each raw error, unmasked."""
    return _raw(spark, tables_dir).select("run_id", "seq", sq.find_sql(F.col("message"), F.col("causes")).alias("statement"))


def fingerprint_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Message template and grouping key of each raw error."""
    normalized = fp.normalize_message(F.col("message"))
    return _raw(spark, tables_dir).select(
        "run_id", "seq", normalized.alias("normalized"), fp.fingerprint_of_normalized(normalized).alias("fingerprint")
    )


def pseudonymize_users(spark: SparkSession, tables_dir: str, key: str = EXAMPLE_USER_KEY) -> DataFrame:
    """Keyed hashes of the user ids given on errors and user changes."""
    users = (
        _raw(spark, tables_dir).select("run_id", "seq", "user")
        .unionByName(_activity(spark, tables_dir).select("run_id", "seq", "user"))
        .filter(F.col("user").isNotNull())
    )
    return users.select("run_id", "seq", pseudonymize_user(F.col("user"), key).alias("hashed_id"))


def redact_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw error messages with personal data and secrets redacted."""
    return _raw(spark, tables_dir).select("run_id", "seq", red.redact_text(F.col("message")).alias("message"))


def redact_nested(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Error context and breadcrumb data JSON with sensitive keys and text redacted."""
    errors = _raw(spark, tables_dir).select(
        F.lit("raw_errors").alias("source"), "run_id", "seq", red.redact_json(F.col("context")).alias("redacted")
    )
    crumbs = _activity(spark, tables_dir).select(
        F.lit("activity").alias("source"), "run_id", "seq", red.redact_json(F.col("data")).alias("redacted")
    )
    return errors.unionByName(crumbs)


def redaction_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Redactions per release, column and label in error messages and breadcrumb messages.

    Breadcrumbs carry no release of their own; they take the release their
    run reported on its errors and timings.
    """
    raw = _raw(spark, tables_dir)
    errors = raw.select("release", F.lit("raw_errors.message").alias("column"), F.col("message").alias("text"))
    runs = run_attributes(spark, tables_dir)
    crumbs = (
        _activity(spark, tables_dir)
        .filter(F.col("action") == "breadcrumb")
        .select("run_id", F.col("message").alias("text"))
        .join(runs, "run_id", "left")
        .select("release", F.lit("activity.message").alias("column"), "text")
    )
    return E.redaction_audit(errors.unionByName(crumbs))


def run_attributes(spark: SparkSession, tables_dir: str, runs: DataFrame | None = None) -> DataFrame:
    """Environment and release of each run, from one of its errors or timings.

    Of the pairs that a run reported, the smallest counts, nulls last.  With
    ``runs(run_id)``, only these runs' rows are read into the aggregate.
    """
    columns = ["run_id", "environment", "release"]
    seen = read_table(spark, tables_dir, "timings").select(*columns).unionByName(_raw(spark, tables_dir).select(*columns))
    if runs is not None:
        seen = seen.join(runs, "run_id", "left_semi")
    return E.smallest_pairs(seen)


def build_error_events(spark: SparkSession, tables_dir: str, policy: Policy = DEFAULT) -> DataFrame:
    """Raw errors from enabled environments shaped into error events (repeats kept)."""
    return E.build_error_events(_raw(spark, tables_dir), policy)


def attach_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each error's current user."""
    return ctx.attach_user(ctx.distinct_errors(_raw(spark, tables_dir)), _activity(spark, tables_dir))


def attach_breadcrumbs(spark: SparkSession, tables_dir: str, n: int = 30) -> DataFrame:
    """Each error's newest breadcrumbs since the last clear."""
    return ctx.attach_breadcrumbs(ctx.distinct_errors(_raw(spark, tables_dir)), _activity(spark, tables_dir), n)


def attach_trace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each error's trace id."""
    return ctx.attach_trace(ctx.distinct_errors(_raw(spark, tables_dir)), _spans(spark, tables_dir))


def error_events(
    spark: SparkSession, tables_dir: str, policy: Policy = DEFAULT, with_trace: bool = True
) -> DataFrame:
    """Stored-form error events: shaped, with user, breadcrumbs and trace attached.

    Copies of an event are dropped first.  Breadcrumb text is redacted
    before it is attached, like every other free-text field of an event.
    Jobs that need neither trail nor trace switch them off, which removes
    those joins from the plan.
    """
    raw = ctx.distinct_errors(_raw(spark, tables_dir))
    events = E.build_error_events(raw, policy)
    activity = _activity(spark, tables_dir)
    base_errors = gate(raw, "error", policy)
    users = ctx.attach_user(base_errors, activity)
    out = events.drop("user", "breadcrumbs").join(users, ["run_id", "seq"], "left")
    if with_trace:
        traces = ctx.attach_trace(base_errors, _spans(spark, tables_dir))
        out = out.drop("trace_id").join(traces, ["run_id", "seq"], "left")
    if policy.kind_enabled("breadcrumb"):
        # Few runs have errors; only their breadcrumbs need redaction.
        trails = activity.join(base_errors.select("run_id"), "run_id", "left_semi")
        crumb = E.redacted_crumb() if policy.scrub_pii else None
        crumbs = ctx.attach_breadcrumbs(base_errors, trails, policy.max_breadcrumbs, crumb)
        out = out.join(crumbs, ["run_id", "seq"], "left")
    else:
        out = out.withColumn("breadcrumbs", F.lit(None).cast(ERROR_EVENT["breadcrumbs"].dataType))
    out = out.select(*_event_columns(out))
    if policy.strict_privacy:
        out = E.strict_events(out, policy.allowed_fields, policy.user_key)
    return out


def _event_columns(events: DataFrame) -> list[str]:
    """The event columns, and the failing statement where the policy captures it."""
    return [*ERROR_EVENT_COLUMNS, *(c for c in ("sql_statement",) if c in events.columns)]


def _store_events(spark, events: DataFrame, tables_dir: str, name: str, out_dir) -> DataFrame:
    path = sinks.table_path(spark, name, tables_dir, out_dir)
    stored = events.withColumn("date", utc_day(F.col("occurred_at")))
    return sinks.write_partitioned(stored, path, ["environment", "date"]).select(*_event_columns(events))


def ingest_errors(spark: SparkSession, tables_dir: str, policy: Policy = DEFAULT, out_dir: str | None = None) -> DataFrame:
    """Build error events and store them partitioned by environment and UTC date (idempotent rerun)."""
    return _store_events(spark, error_events(spark, tables_dir, policy), tables_dir, "error_events", out_dir)


def ingest_errors_strict(
    spark: SparkSession,
    tables_dir: str,
    allowed_fields=STRICT_ALLOWED_FIELDS,
    user_key: str = EXAMPLE_USER_KEY,
    out_dir: str | None = None,
) -> DataFrame:
    """The error ingest under strict privacy."""
    policy = DEFAULT.strict(allowed_fields, user_key)
    return _store_events(spark, error_events(spark, tables_dir, policy), tables_dir, "error_events_strict", out_dir)


def strict_events(
    spark: SparkSession, tables_dir: str, allowed_fields=STRICT_ALLOWED_FIELDS, user_key: str = EXAMPLE_USER_KEY
) -> DataFrame:
    """Shaped error events reduced to their strict form."""
    events = E.strict_events(build_error_events(spark, tables_dir), allowed_fields, user_key)
    return events.select("run_id", "seq", "message", "message_fingerprint", "context", "user", "sql_objects")


def issue_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Error events with their issue key and user id, without trail and trace."""
    policy = replace(DEFAULT, breadcrumbs=False)
    events = error_events(spark, tables_dir, policy, with_trace=False)
    return E.issue_keys(events.select("run_id", "exception_class", "message", "message_fingerprint", "user", "occurred_at", "environment", "release"))


def group_issues(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Issues with event count, affected users and runs, first and last seen and releases."""
    return E.group_issues(issue_events(spark, tables_dir))


def merge_similar_issues(spark: SparkSession, tables_dir: str, likeness: float = 0.8) -> DataFrame:
    """Issues with their family, so that one fault whose message varies by a word is triaged once."""
    return E.merge_similar_issues(issue_events(spark, tables_dir), likeness)


def top_issues(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The most frequent issues per environment and day."""
    return E.top_issues(issue_events(spark, tables_dir), k)


def new_issues_by_release(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Issues first seen in each release."""
    return E.new_issues_by_release(issue_events(spark, tables_dir))


def returning_issues(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Issues that came back after a release or more without them."""
    return E.returning_issues(issue_events(spark, tables_dir))


def failing_statements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Errors per failing SQL statement, with literals masked."""
    policy = replace(DEFAULT, breadcrumbs=False, capture_sql_statement=True)
    return E.failing_statements(error_events(spark, tables_dir, policy, with_trace=False))


def error_precursors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Breadcrumbs that precede each class of errors, with how telling each is."""
    return E.error_precursors(error_events(spark, tables_dir, with_trace=False))


def errors_by_relation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Error events and runs per SQL relation of the failing statement and exception class."""
    raw = ctx.distinct_errors(_raw(spark, tables_dir))
    objects = sq.sql_objects(sq.mask_sql(sq.find_sql(F.col("message"), F.col("causes"))))
    rel = raw.select("run_id", "exception_class", F.explode(objects["relations"]).alias("relation"))
    return rel.groupBy("relation", "exception_class").agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct("run_id").alias("runs")
    )


def link_errors_to_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Errors with a trace, next to every span of that trace (or once, when it has none)."""
    traced = attach_trace(spark, tables_dir).filter(F.col("trace_id").isNotNull())
    spans = _spans(spark, tables_dir).select(
        "trace_id", "span_id", F.col("name").alias("span_name")
    )
    return traced.join(spans, "trace_id", "left").select("run_id", "seq", "trace_id", "span_id", "span_name")


def crash_free_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of runs without an error, per environment, release and UTC day.

    A run counts on each day it reported a timing or an error; it is
    crash-free on a day without errors.  Timings and errors are tagged and
    unioned, then reduced to one row per run and day by an aggregate that
    combines map-side, so no join is needed.
    """
    keys = ["run_id", "environment", "release", "day"]
    timings = read_table(spark, tables_dir, "timings").select(
        "run_id", "environment", "release", utc_day(F.col("ts")).alias("day"), F.lit(0).alias("is_error")
    )
    raw = _raw(spark, tables_dir).select(
        "run_id", "environment", "release", utc_day(F.col("occurred_at")).alias("day"), F.lit(1).alias("is_error")
    )
    runs = (
        timings.unionByName(raw)
        .filter(F.col("environment").isNotNull())
        .groupBy(*keys)
        .agg(F.max("is_error").alias("errored"))
    )
    per_day = runs.groupBy("environment", "release", "day").agg(
        F.count(F.lit(1)).alias("runs"), F.sum("errored").cast("bigint").alias("errored_runs")
    )
    return per_day.withColumn("crash_free_share", 1.0 - F.col("errored_runs") / F.col("runs"))


def top_crash_frames(spark: SparkSession, tables_dir: str, k: int = 10, policy: Policy = DEFAULT) -> DataFrame:
    """The ``k`` most common crashing app frames per exception class.

    An event's crashing app frame is the first in-app frame of its parsed
    backtrace.  Events are counted once (copies dropped); ties go to the
    smaller method name.  The rank filter is planned as a group limit.
    """
    from pyspark.sql import Window

    raw = ctx.distinct_errors(_raw(spark, tables_dir))
    frames = parse_backtrace(F.col("stack"), policy.app_image)
    top = F.get(F.filter(frames, lambda f: f["in_app"]), 0)
    per_event = raw.select("exception_class", "run_id", top["method"].alias("method")).filter(F.col("method").isNotNull())
    counted = per_event.groupBy("exception_class", "method").agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct("run_id").alias("runs")
    )
    w = Window.partitionBy("exception_class").orderBy(F.col("events").desc(), F.col("method").asc())
    return (
        counted.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
        .select("exception_class", F.col("rank").cast("int"), "method", "events", "runs")
    )
