"""Export stored tables as delivery bodies, and read bodies back into tables."""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.operators import changes as C
from fleetlens.operators import metrics as M
from fleetlens.plans import errors, performance, traces
from fleetlens.sources import envelopes as ENV
from fleetlens.sources import sinks
from fleetlens.sources.tables import read_table


def _exports(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    metric_rows = M.metric_records(read_table(spark, tables_dir, "metrics"))
    return {
        "samples": performance.delivered_samples(spark, tables_dir),
        "metrics": metric_rows.filter(F.col("kind") == "custom"),
        "infrastructure": metric_rows.filter(F.col("kind") == "infrastructure"),
        "spans": traces.trace_rows(spark, tables_dir),
        "event": errors.build_error_events(spark, tables_dir),
        "change": C.dedupe_changes(C.normalize_changes(read_table(spark, tables_dir, "changes"))),
    }


def export_envelopes(spark: SparkSession, tables_dir: str, out_dir: str | None = None, max_rows: int = 1000) -> DataFrame:
    """Write samples, metrics, readings, traces, events and changes as delivery bodies, one dataset per kind.

    Returns every written body with its kind.
    """
    root = sinks.fresh_path(spark, "envelopes", out_dir)
    written = []
    for kind, df in _exports(spark, tables_dir).items():
        target = ENV.write_envelopes(df, kind, root, max_rows)
        written.append(spark.read.text(target).select(F.lit(kind).alias("kind"), F.col("value").alias("body")))
    out = written[0]
    for w in written[1:]:
        out = out.unionByName(w)
    return out


def import_envelopes(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Export stored samples, metrics, readings and traces, then read the bodies back as records."""
    root = sinks.fresh_path(spark, "envelopes", out_dir)
    exports = _exports(spark, tables_dir)
    out = None
    for kind in ("samples", "metrics", "infrastructure", "spans"):
        target = ENV.write_envelopes(exports[kind], kind, root)
        records = ENV.read_envelopes(spark.read.text(target), kind)
        as_json = ENV.records_as_json(records, kind)
        out = as_json if out is None else out.unionByName(as_json)
    return out
