"""Operational jobs over a folder of landed tables: timed work, deliveries, retention."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlens.operators import operations as O
from fleetlens.sources.tables import read_table


def pair_timings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Durations of timed work from start and finish marks."""
    return O.pair_timings(read_table(spark, tables_dir, "marks"))


def audit_deliveries(spark: SparkSession, tables_dir: str, max_failures: int = 5) -> DataFrame:
    """Each delivery attempt labelled delivered, rejected, retained or dropped."""
    return O.audit_deliveries(read_table(spark, tables_dir, "attempts"), max_failures).select(
        "source_id", "kind", "seq", "label", "streak"
    )


def delivery_loss_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attempts and records per kind, day and label."""
    return O.delivery_loss_summary(O.audit_deliveries(read_table(spark, tables_dir, "attempts")))


def retain_reports(spark: SparkSession, tables_dir: str, as_of=None, days: int = 7, n: int = 20) -> DataFrame:
    """Retention of the report spool at ``as_of`` (default: the spool's snapshot time)."""
    files = read_table(spark, tables_dir, "spool_files").select("path", "source_id", "modified_at")
    if as_of is None:
        as_of = O.spool_snapshot_time(files)
    return O.retain_reports(files, as_of, days, n).select("path", "source_id", "keep", "rank")
