"""What was current when an error happened: its run's user, trail and trace.

The device keeps one current user and one breadcrumb trail per run and a
span stack per thread.  Here that state is a table, so each lookup becomes
an as-of or interval join:

* the user is the last ``set_user`` before the error in the run,
* the trail is the newest crumbs since the last clear before the error,
* the trace is the innermost root span open on the error's thread.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.operators.intervals import interval_bins, point_bins
from fleetlens.schemas import CRUMB

_EMPTY_USER = r"(?U)\A\s*\{\s*\}\s*\z"


def signed_out(user: F.Column) -> F.Column:
    """A user update that clears the user: null or an empty object."""
    return user.isNull() | user.rlike(_EMPTY_USER)


def distinct_errors(raw_errors: DataFrame) -> DataFrame:
    """One row per error: rows equal in (run_id, seq) are copies."""
    return raw_errors.dropDuplicates(["run_id", "seq"])


# Width of a seq bucket.  Per-row windows are partitioned by (run, bucket), so
# no task holds more than one bucket of a run however long the run is; state
# crosses bucket edges through one small summary row per bucket.
SEQ_BUCKET = 4096


def _bucket(seq: F.Column, width: int) -> F.Column:
    return F.floor(seq / F.lit(width))


def _last_n(arr: F.Column, n: int) -> F.Column:
    return F.slice(arr, F.greatest(F.size(arr) - F.lit(n - 1), F.lit(1)), n)


def _carry_in(error_buckets: DataFrame, summaries: DataFrame, value: str) -> DataFrame:
    """For each (run, bucket) with errors, ``value`` of the latest summary of an earlier bucket."""
    marks = error_buckets.select("run_id", "b", F.lit(0).alias("_order"), F.lit(None).alias(value))
    marks = marks.withColumn(value, F.col(value).cast(summaries.schema[value].dataType))
    rows = marks.unionByName(summaries.select("run_id", "b", F.lit(1).alias("_order"), value))
    w = Window.partitionBy("run_id").orderBy("b", "_order").rowsBetween(Window.unboundedPreceding, -1)
    return (
        rows.withColumn("carry", F.last(value, ignorenulls=True).over(w))
        .filter(F.col("_order") == 0)
        .select("run_id", "b", "carry")
    )


def attach_user(errors: DataFrame, activity: DataFrame, bucket_width: int = SEQ_BUCKET) -> DataFrame:
    """Each error with the user current in its run at that moment, as JSON text.

    The error's own user wins when given, even ``{}``.  Otherwise the last
    ``set_user`` before it (by ``seq``) in the same run decides; a null or
    empty update signs the user out.  Within a seq bucket a running
    ``last(..., ignorenulls)`` carries the state forward; the struct wrapper
    lets a sign-out overwrite an earlier user.  Across buckets, each bucket's
    last update is an aggregate and an as-of over those summaries supplies
    the state an error's bucket starts with.
    """
    state = F.struct(F.when(~signed_out(F.col("user")), F.col("user")).alias("user"))
    updates = activity.filter(F.col("action") == "set_user").select(
        "run_id", "seq", _bucket(F.col("seq"), bucket_width).alias("b"), F.lit(False).alias("is_error"),
        F.lit(None).cast("string").alias("own_user"), state.alias("state"),
    )
    errs = errors.select(
        "run_id", "seq", _bucket(F.col("seq"), bucket_width).alias("b"), F.lit(True).alias("is_error"),
        F.col("user").alias("own_user"), F.lit(None).cast("struct<user:string>").alias("state"),
    )
    summaries = updates.groupBy("run_id", "b").agg(F.max_by("state", "seq").alias("last_state"))
    carry = _carry_in(errs.select("run_id", "b").distinct(), summaries, "last_state")
    w = Window.partitionBy("run_id", "b").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    within = (
        errs.unionByName(updates)
        .withColumn("current", F.last("state", ignorenulls=True).over(w))
        .filter(F.col("is_error"))
    )
    return within.join(carry, ["run_id", "b"], "left").select(
        "run_id",
        "seq",
        F.coalesce(F.col("own_user"), F.coalesce(F.col("current"), F.col("carry"))["user"]).alias("user"),
    )


def crumb_struct(category, message, level, ts, data) -> F.Column:
    """A breadcrumb with the defaults of an unset category and level."""
    return F.struct(
        F.when(category.isNull() | (category == ""), F.lit("custom")).otherwise(category).alias("category"),
        message.alias("message"),
        F.coalesce(level, F.lit("info")).alias("level"),
        ts.alias("timestamp"),
        data.alias("data"),
    )


def attach_breadcrumbs(
    errors: DataFrame, activity: DataFrame, n: int = 30, crumb=None, bucket_width: int = SEQ_BUCKET
) -> DataFrame:
    """Each error with its run's newest ``n`` breadcrumbs since the last clear, oldest first.

    Within a seq bucket, one running pass numbers the clears (the trail's
    epoch) and the crumbs, and a range window collects for every row the
    crumbs whose number is within ``n`` of its own; error rows carry no crumb
    of their own, so each sees exactly the crumbs before it.  Each bucket is
    summarised by whether it clears the trail and its last ``n`` crumbs after
    its last clear; folding up to ``n`` earlier summaries gives the trail a
    bucket starts with, which errors before the bucket's first clear extend.
    """
    if crumb is None:
        crumb = crumb_struct(F.col("category"), F.col("message"), F.col("level"), F.col("ts"), F.col("data"))
    trail = activity.filter(F.col("action").isin("breadcrumb", "clear")).select(
        "run_id",
        "seq",
        _bucket(F.col("seq"), bucket_width).alias("b"),
        F.lit(False).alias("is_error"),
        (F.col("action") == "clear").cast("int").alias("clears"),
        (F.col("action") == "breadcrumb").cast("int").alias("crumbs"),
        F.when(F.col("action") == "breadcrumb", crumb).alias("crumb"),
    )
    errs = errors.select(
        "run_id",
        "seq",
        _bucket(F.col("seq"), bucket_width).alias("b"),
        F.lit(True).alias("is_error"),
        F.lit(0).alias("clears"),
        F.lit(0).alias("crumbs"),
        F.lit(None).cast(CRUMB).alias("crumb"),
    )

    by_seq = lambda a, b: F.when(a["seq"] < b["seq"], -1).when(a["seq"] > b["seq"], 1).otherwise(0)
    summaries = (
        trail.groupBy("run_id", "b")
        .agg(
            F.max(F.when(F.col("clears") == 1, F.col("seq"))).alias("last_clear"),
            F.collect_list(F.when(F.col("crumb").isNotNull(), F.struct("seq", "crumb"))).alias("items"),
        )
        .select(
            "run_id",
            "b",
            F.col("last_clear").isNotNull().alias("cleared"),
            _last_n(
                F.array_sort(
                    F.filter("items", lambda x: x["seq"] > F.coalesce(F.col("last_clear"), F.lit(-(2**62)))), by_seq
                ),
                n,
            ).alias("tail"),
        )
    )
    # Trail at the end of each bucket: fold the bucket and up to n-1 earlier
    # summaries from the newest back, stopping after one that clears.
    recent = Window.partitionBy("run_id").orderBy("b").rowsBetween(-(n - 1), 0)
    window_items = F.reverse(F.collect_list(F.struct("cleared", "tail")).over(recent))
    empty = F.array().cast("array<struct<seq:bigint,crumb:" + CRUMB.simpleString() + ">>")
    folded = F.aggregate(
        window_items,
        F.struct(empty.alias("crumbs"), F.lit(False).alias("stopped")),
        lambda acc, item: F.when(acc["stopped"], acc).otherwise(
            F.struct(F.concat(item["tail"], acc["crumbs"]).alias("crumbs"), item["cleared"].alias("stopped"))
        ),
    )
    ends = summaries.select("run_id", "b", _last_n(folded["crumbs"], n).alias("trail_end"))
    carry = _carry_in(errs.select("run_id", "b").distinct(), ends, "trail_end")

    running = Window.partitionBy("run_id", "b").orderBy("seq").rowsBetween(Window.unboundedPreceding, 0)
    numbered = (
        errs.unionByName(trail)
        .withColumn("epoch", F.sum("clears").over(running))
        .withColumn("ordinal", F.sum("crumbs").over(running))
    )
    recent_in_bucket = Window.partitionBy("run_id", "b", "epoch").orderBy("ordinal").rangeBetween(-(n - 1), 0)
    collected = F.collect_list(F.when(F.col("crumb").isNotNull(), F.struct("seq", "crumb"))).over(recent_in_bucket)
    local = numbered.withColumn("local", F.array_sort(collected, by_seq)).filter(F.col("is_error"))
    joined = local.join(carry, ["run_id", "b"], "left")
    combined = F.when(
        F.col("epoch") == 0, _last_n(F.concat(F.coalesce(F.col("carry"), empty), F.col("local")), n)
    ).otherwise(F.col("local"))
    crumbs = F.transform(combined, lambda x: x["crumb"])
    return joined.select("run_id", "seq", F.when(F.size(crumbs) > 0, crumbs).alias("breadcrumbs"))


def attach_trace(errors: DataFrame, spans: DataFrame, bin_seconds: int = 300) -> DataFrame:
    """Each error's trace: its explicit id, else the innermost root span open on its thread.

    Root spans are joined on (run, thread, time bin), each root listed in two
    bins at most, however long it lasts, so an error only meets roots that can
    contain it; the latest-starting container wins, ties by greater trace id.
    """
    bin_us = bin_seconds * 1_000_000
    roots = spans.filter(F.col("is_root")).select(
        "run_id",
        "thread_id",
        "trace_id",
        F.unix_micros("started_at").alias("start_us"),
        (F.unix_micros("started_at") + F.col("duration_ms") * 1000.0).alias("end_us"),
    )
    roots = roots.withColumn("bin", F.explode(interval_bins(F.col("start_us"), F.col("end_us"), bin_us)))
    looking = errors.filter(F.col("trace_id").isNull()).select(
        "run_id", "seq", "thread_id", F.unix_micros("occurred_at").alias("at_us")
    ).withColumn("bin", F.explode(point_bins(F.col("at_us"), bin_us)))
    matched = (
        looking.join(roots, ["run_id", "thread_id", "bin"])
        .filter((F.col("start_us") <= F.col("at_us")) & (F.col("at_us") <= F.col("end_us")))
        .groupBy("run_id", "seq")
        .agg(F.max_by("trace_id", F.struct("start_us", "trace_id")).alias("found"))
    )
    return (
        errors.select("run_id", "seq", F.col("trace_id").alias("own"))
        .join(matched, ["run_id", "seq"], "left")
        .select("run_id", "seq", F.coalesce("own", "found").alias("trace_id"))
    )
