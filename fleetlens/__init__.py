"""fleetlens: fleet-wide application telemetry analytics on Apache Spark.

Error events, breadcrumbs, timings, traces, metrics and change records from
many app installs are shaped, sanitised, correlated and aggregated with
DataFrame and Structured Streaming jobs.  Every job is a plain function of
DataFrames (``operators``), column-expression building blocks live in
``functions``, table readers and writers in ``sources``, end-to-end jobs over
a folder of tables in ``plans`` and continuous jobs in ``streaming``.
"""

from fleetlens.policy import Policy

__all__ = ["Policy"]
