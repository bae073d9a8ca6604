"""An issue table that stays current from new errors alone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.sources.loads import fold_in, planned_loads

ISSUE = ["exception_class", "fingerprint", "environment"]


def load_events(spark: SparkSession, events: DataFrame, delivery: str, path: str) -> DataFrame:
    """Fold one delivery of error events into the issue table at ``path``, and return the table.

    ``events`` carry their issue key and ``user_id``.  Beside the table lies,
    per delivery, which users, runs and releases each issue had for the first
    time, so distinct counts stay exact and earlier events are not read again.
    The table equals grouping all events at once, in whatever order the
    deliveries came; a delivery that is loaded again changes nothing.
    """
    earlier = planned_loads(spark, path)
    folder = f"{path}_loads/{delivery}"
    if folder not in earlier:
        _describe(spark, events, folder, earlier)
    summary = spark.read.parquet(f"{folder}/summary").drop("day_users")
    return fold_in(summary, path, ["environment"], _combine, delivery).select(
        *ISSUE, "events", "users", "runs", "first_seen", "last_seen", "releases"
    )


def _describe(spark: SparkSession, events: DataFrame, folder: str, earlier: list[str]) -> None:
    """Write what a delivery adds: members new to their issue, and one summary row per issue.

    Both joins merge sorted rows.  A broadcast would send all known members
    through the driver again for each delivery.
    """
    kinds = (("user", "user_id"), ("run", "run_id"), ("release", "release"))
    members = F.inline(F.array(*(F.struct(F.lit(kind).alias("kind"), F.col(c).alias("member")) for kind, c in kinds)))
    named = events.select(*ISSUE, members).filter(F.col("member").isNotNull()).distinct()
    new = named
    if earlier:
        known = spark.read.schema(named.schema).parquet(*(f"{load}/members" for load in earlier))
        new = named.join(known.hint("merge"), named.columns, "left_anti")
    new.write.mode("overwrite").parquet(f"{folder}/members")

    new = spark.read.schema(named.schema).parquet(f"{folder}/members")
    added = new.groupBy(*ISSUE).agg(
        F.count_if(F.col("kind") == "user").alias("users"),
        F.count_if(F.col("kind") == "run").alias("runs"),
        F.array_sort(F.collect_list(F.when(F.col("kind") == "release", F.col("member")))).alias("releases"),
    )
    seen = events.groupBy(*ISSUE).agg(
        F.count(F.lit(1)).alias("events"),
        F.min("occurred_at").alias("first_seen"),
        F.max("occurred_at").alias("last_seen"),
        F.count_distinct("user_id").alias("day_users"),
    )
    summary = seen.join(added.hint("merge"), ISSUE, "left").fillna(0, ["users", "runs"])
    summary = summary.withColumn("releases", F.coalesce("releases", F.array().cast("array<string>")))
    summary.write.mode("overwrite").parquet(f"{folder}/summary")


def _combine(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*ISSUE).agg(
        *(F.sum(c).alias(c) for c in ("events", "users", "runs")),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("releases")))).alias("releases"),
    )


def issue_history(spark: SparkSession, path: str) -> DataFrame:
    """Per issue and delivery: its events and users, how many users are new, and the totals so far.

    Deliveries count in the order of their names, in which they must have been
    loaded; their names are returned as ``delivery``.
    """
    loads = [spark.read.parquet(f"{load}/summary").withColumn("delivery", F.lit(load.rpartition("/")[2])) for load in planned_loads(spark, path)]
    summaries = loads[0]
    for load in loads[1:]:
        summaries = summaries.unionByName(load)
    so_far = Window.partitionBy(*ISSUE).orderBy("delivery").rowsBetween(Window.unboundedPreceding, 0)
    total = F.sum("events").over(so_far)
    return summaries.select(
        *ISSUE, "delivery", "events", F.col("day_users").alias("users"), F.col("users").alias("new_users"),
        total.alias("total_events"), F.sum("users").over(so_far).alias("total_users"), (total == F.col("events")).alias("is_new"),
    )
