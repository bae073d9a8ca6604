"""Finding the records of users who asked to be forgotten."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.users import user_id_text
from fleetlens.operators.context import attach_user, distinct_errors

KEY = ["run_id", "seq"]


def records_of_users(errors: DataFrame, activity: DataFrame, user_ids: DataFrame) -> DataFrame:
    """(run_id, seq) of all errors and activity rows that belong to one of ``user_ids(user_id)``.

    An error belongs to its user, given or current; a breadcrumb to the user
    current in its run; a user change to the user that it names.  Clears
    belong to nobody.  Errors and activity share one ``seq`` in a run, so
    breadcrumbs find their user by the same as-of join as errors do.
    """
    crumbs = activity.filter(F.col("action") == "breadcrumb").select(*KEY, F.lit(None).cast("string").alias("user"))
    owned = attach_user(distinct_errors(errors.select(*KEY, "user").unionByName(crumbs)), activity)
    changes = activity.filter((F.col("action") == "set_user") & F.col("user").isNotNull()).select(*KEY, "user")
    owners = owned.unionByName(changes).select(*KEY, user_id_text(F.col("user")).alias("user_id"))
    return owners.join(user_ids.select("user_id"), "user_id", "left_semi").select(*KEY).distinct()


def erasure_report(errors: DataFrame, activity: DataFrame, erased: DataFrame) -> DataFrame:
    """Rows kept and removed in both tables, per run; repeated rows count each time."""
    marked = erased.withColumn("gone", F.lit(True))
    tables = errors.select(*KEY, F.lit(True).alias("is_error")).unionByName(activity.select(*KEY, F.lit(False).alias("is_error")))
    rows = tables.join(marked, KEY, "left")
    gone, is_error = F.col("gone").isNotNull(), F.col("is_error")
    return rows.groupBy("run_id").agg(
        F.count_if(is_error & ~gone).alias("errors_kept"),
        F.count_if(is_error & gone).alias("errors_removed"),
        F.count_if(~is_error & ~gone).alias("activity_kept"),
        F.count_if(~is_error & gone).alias("activity_removed"),
    )
