"""Error events: shaping, strict reduction and grouping into issues."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions import fingerprint as fp
from fleetlens.functions import redaction as red
from fleetlens.functions import sqltext as sq
from fleetlens.functions.frames import parse_backtrace
from fleetlens.functions.text import utc_day
from fleetlens.functions.users import strict_user, user_id_text
from fleetlens.operators.context import crumb_struct
from fleetlens.operators.gating import gate
from fleetlens.operators.similar_sets import similar_families
from fleetlens.policy import DEFAULT, Policy
from fleetlens.schemas import CRUMBS, ERROR_EVENT_COLUMNS, SQL_OBJECTS
from fleetlens.sources.staging import stage

_SCALAR_TYPES = ("STRING", "BOOLEAN", "BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")


def build_error_events(raw: DataFrame, policy: Policy = DEFAULT) -> DataFrame:
    """Shape raw errors into error events.

    Frames come from the stack lines, SQL object names from the masked
    failing statement, and the message and context are redacted.  The user
    and trace id are copied unredacted; breadcrumbs and the fingerprint are
    left for later stages.  With ``capture_sql_statement`` on, each event also
    carries its masked and redacted failing statement; never under strict
    privacy.
    """
    events = gate(raw, "error", policy)
    message = F.coalesce(F.col("message"), F.lit(""))
    if policy.scrub_pii:
        message = red.redact_text(message)
        context = red.redact_json(F.col("context"))
    else:
        context = F.col("context")
    if policy.capture_sql_objects:
        statement = sq.find_sql(F.col("message"), F.col("causes"))
        objects = sq.sql_objects(sq.mask_sql(statement))
    else:
        objects = F.lit(None).cast(SQL_OBJECTS)
    statements = []
    if policy.capture_sql_statement and not policy.strict_privacy:
        events = events.withColumn("masked_statement", sq.mask_sql(sq.find_sql(F.col("message"), F.col("causes"))))
        statements = [red.redact_text(F.col("masked_statement")).alias("sql_statement")]
    return events.select(
        "source_id",
        "run_id",
        "seq",
        "exception_class",
        message.alias("message"),
        parse_backtrace(F.col("stack"), policy.app_image).alias("backtrace"),
        "occurred_at",
        "environment",
        "release",
        "server_name",
        context.alias("context"),
        F.lit(None).cast(CRUMBS).alias("breadcrumbs"),
        objects.alias("sql_objects"),
        "user",
        "trace_id",
        F.lit(None).cast("string").alias("message_fingerprint"),
        F.lit(policy.sdk_name).alias("sdk_name"),
        *statements,
    )


def redacted_crumb() -> F.Column:
    """An activity row's breadcrumb with all its text redacted."""
    category, message, level = (red.redact_text(F.col(c)) for c in ("category", "message", "level"))
    return crumb_struct(category, message, level, F.col("ts"), red.redact_json(F.col("data")))


def smallest_pairs(seen: DataFrame) -> DataFrame:
    """Each run's smallest (environment, release) pair on any one row, nulls last."""
    pair = F.struct(F.col("environment").isNull(), "environment", F.col("release").isNull(), "release")
    smallest = seen.groupBy("run_id").agg(F.min(pair).alias("pair"))
    return smallest.select("run_id", "pair.environment", "pair.release")


def allowed_context(context: F.Column, allowed_fields) -> F.Column:
    """Only the allowed top-level keys whose value is a string, number or boolean; null when none remain."""
    if not allowed_fields:
        return F.lit(None).cast("string")
    v = F.try_parse_json(context)
    keys = list(allowed_fields)
    values = [F.try_variant_get(v, "$['" + k.replace("'", "\\'") + "']", "variant") for k in keys]
    kept = F.map_filter(
        F.map_from_arrays(F.array(*[F.lit(k) for k in keys]), F.array(*values)),
        lambda k, x: F.schema_of_variant(x).isin(*_SCALAR_TYPES) | F.schema_of_variant(x).startswith("DECIMAL"),
    )
    return F.when(F.size(kept) > 0, F.to_json(kept))


def strict_events(events: DataFrame, allowed_fields=(), user_key: str | None = None) -> DataFrame:
    """Events with no free text: only a fingerprint of the message, allowed scalar context and a hashed user.

    An event that already carries a valid fingerprint keeps it, and hashed
    ids stay as they are, so applying this twice changes nothing.
    """
    fingerprint = F.coalesce(
        fp.valid_fingerprint(F.col("message_fingerprint")), fp.message_fingerprint(F.col("message"))
    )
    replaced = {
        "message": F.lit(None).cast("string"),
        "breadcrumbs": F.lit(None).cast(CRUMBS),
        "message_fingerprint": fingerprint,
        "context": allowed_context(F.col("context"), allowed_fields),
        "user": strict_user(F.col("user"), user_key),
    }
    if "sql_statement" in events.columns:
        replaced["sql_statement"] = F.lit(None).cast("string")
    return events.withColumns(replaced)


def issue_keys(events: DataFrame) -> DataFrame:
    """Events with their issue key: exception class and fingerprint of the redacted message."""
    return events.withColumn(
        "fingerprint",
        F.coalesce(fp.valid_fingerprint(F.col("message_fingerprint")), fp.message_fingerprint(F.col("message"))),
    ).withColumn("user_id", user_id_text(F.col("user")))


def group_issues(keyed: DataFrame) -> DataFrame:
    """Per issue and environment: events, distinct users and runs, first and last seen, releases."""
    return keyed.groupBy("exception_class", "fingerprint", "environment").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("user_id").alias("users"),
        F.count_distinct("run_id").alias("runs"),
        F.min("occurred_at").alias("first_seen"),
        F.max("occurred_at").alias("last_seen"),
        F.array_sort(F.collect_set("release")).alias("releases"),
    )


def merge_similar_issues(keyed: DataFrame, likeness: float = 0.8) -> DataFrame:
    """Issues with the family of issues whose message templates differ by few words.

    Issues of one exception class are alike when the words that their
    templates share are at least ``likeness`` of all distinct words of the
    two.  Likeness passes on, so a family may hold issues that are not alike.
    ``family`` is its smallest fingerprint.
    """
    template = fp.normalize_message(F.col("message"))
    issues = keyed.groupBy("exception_class", "fingerprint").agg(F.count(F.lit(1)).alias("events"), F.min(template).alias("template"))
    issues = stage(issues.withColumn("id", F.concat_ws(" ", "exception_class", "fingerprint")), "issues")
    words = F.array_remove(F.array_distinct(F.split("template", r"[ \t\n\r\x0B\f]+")), "")
    families = similar_families(issues.select(F.col("exception_class").alias("kind"), "id", words.alias("items")), likeness)
    known = issues.join(families, "id").drop("id", "template")
    totals = known.groupBy("family").agg(F.count(F.lit(1)).alias("family_issues"), F.sum("events").alias("family_events"))
    return known.join(totals, "family").select(
        "exception_class", "fingerprint", "events",
        F.substring("family", -fp.FINGERPRINT_LENGTH, fp.FINGERPRINT_LENGTH).alias("family"),
        "family_issues", "family_events",
    )


def top_issues(keyed: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` issues with most events per environment and UTC day."""
    daily = keyed.groupBy("environment", utc_day(F.col("occurred_at")).alias("day"), "exception_class", "fingerprint").agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct("user_id").alias("users")
    )
    w = Window.partitionBy("environment", "day").orderBy(
        F.col("events").desc(), F.col("users").desc(), F.col("exception_class").asc(), F.col("fingerprint").asc()
    )
    return (
        daily.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
        .select("environment", "day", F.col("rank").cast("int"), "exception_class", "fingerprint", "events", "users")
    )


def new_issues_by_release(keyed: DataFrame) -> DataFrame:
    """Issues by the release of their earliest event, with that time and their count in that release."""
    released = keyed.filter(F.col("release").isNotNull())
    key = ["exception_class", "fingerprint", "environment"]
    first = released.groupBy(*key).agg(F.min(F.struct("occurred_at", "release")).alias("first"))
    per_release = released.groupBy(*key, "release").agg(F.count(F.lit(1)).alias("events"))
    return (
        first.select(*key, F.col("first.release").alias("release"), F.col("first.occurred_at").alias("first_seen"))
        .join(per_release, key + ["release"])
        .select(*key, "release", "first_seen", "events")
    )


def returning_issues(keyed: DataFrame) -> DataFrame:
    """Releases in which an issue has events again after a release or more without any.

    An environment's releases follow each other by their first event.  Both
    windows run over aggregates: an environment's releases, and an issue's.
    """
    released = keyed.filter(F.col("release").isNotNull())
    issue = ["exception_class", "fingerprint", "environment"]
    in_order = Window.partitionBy("environment").orderBy("first_at", "release")
    releases = (
        released.groupBy("environment", "release")
        .agg(F.min("occurred_at").alias("first_at"))
        .select("environment", "release", F.row_number().over(in_order).alias("position"))
    )
    seen = released.groupBy(*issue, "release").agg(
        F.count(F.lit(1)).alias("events"),
        F.min("occurred_at").alias("first_seen"),
        F.max("occurred_at").alias("last_seen"),
    )
    before = Window.partitionBy(*issue).orderBy("position")
    return (
        seen.join(releases, ["environment", "release"])
        .withColumn("last_release", F.lag("release").over(before))
        .withColumn("last_position", F.lag("position").over(before))
        .filter(F.col("last_position") < F.col("position") - 1)
        .select(*issue, "release", "last_release", "events", "first_seen", "last_seen")
    )


def failing_statements(events: DataFrame) -> DataFrame:
    """Events and runs per masked failing statement and exception class.

    Events without a statement form groups that count none; filtering those
    after the aggregate keeps the redaction out of the scan's filter.  Events
    that were built without statements, as under strict privacy, give no row.
    """
    if "sql_statement" not in events.columns:
        events = events.withColumn("sql_statement", F.lit(None).cast("string"))
    grouped = events.groupBy("sql_statement", "exception_class").agg(
        F.count("sql_statement").alias("events"),
        F.count_distinct("run_id").alias("runs"),
        F.min("occurred_at").alias("first_seen"),
        F.max("occurred_at").alias("last_seen"),
    )
    return grouped.filter("events > 0")


def error_precursors(events: DataFrame) -> DataFrame:
    """How much more often a breadcrumb precedes one class of errors than errors in general.

    A step is a breadcrumb's category and message template, counted once per
    error.  ``lift`` is its share among the class's errors over its share
    among all errors.
    """
    step = F.transform(
        "breadcrumbs",
        lambda c: F.struct(
            c["category"].alias("category"),
            fp.normalize_message(F.coalesce(c["message"], F.lit(""))).alias("template"),
        ),
    )
    class_errors = events.groupBy("exception_class").agg(F.count(F.lit(1)).alias("class_errors"))
    classes = class_errors.withColumn("all_errors", F.sum("class_errors").over(Window.partitionBy()))
    per_class = (
        events.select("exception_class", F.explode(F.array_distinct(step)).alias("step"))
        .groupBy("exception_class", "step.category", "step.template")
        .agg(F.count(F.lit(1)).alias("errors"))
        .withColumn("step_errors", F.sum("errors").over(Window.partitionBy("category", "template")))
    )
    share = F.col("errors") / F.col("class_errors")
    return per_class.join(classes, "exception_class").select(
        "exception_class", "category", "template", "errors", "class_errors",
        (share / (F.col("step_errors") / F.col("all_errors"))).alias("lift"),
    )


def redaction_audit(texts: DataFrame) -> DataFrame:
    """Redaction markers per release, column and label: total markers and rows with one.

    ``texts`` has ``release``, ``column`` and ``text``.  Labels are counted
    per row first, so no distinct count is needed.
    """
    labels = red.marker_labels(red.redact_text(F.col("text")))
    per_row = texts.select("release", "column", labels.alias("labels")).filter(F.size("labels") > 0)
    exploded = per_row.select("release", "column", F.explode(F.array_distinct("labels")).alias("label"), "labels")
    counted = exploded.select(
        "release", "column", "label", F.size(F.filter("labels", lambda x: x == F.col("label"))).alias("n")
    )
    return counted.groupBy("release", "column", "label").agg(
        F.sum("n").cast("bigint").alias("matches"), F.count(F.lit(1)).alias("rows")
    )


__all__ = [
    "ERROR_EVENT_COLUMNS",
    "build_error_events",
    "strict_events",
    "group_issues",
    "merge_similar_issues",
    "top_issues",
    "new_issues_by_release",
    "returning_issues",
    "failing_statements",
    "error_precursors",
    "redaction_audit",
]
