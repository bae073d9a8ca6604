"""Reading the collector's landed tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One landed table, ``<tables_dir>/<name>.parquet``, as a DataFrame.

    Parquet keeps column pruning and predicate pushdown available to every
    job that reads through here.  Telemetry times are UTC; the session time
    zone is set to UTC so that formatted times and parsed ISO text agree.
    JSON objects with a repeated key are read like others.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    if spark.conf.get("spark.sql.session.timeZone", "UTC") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark.read.parquet(os.path.join(tables_dir, f"{name}.parquet"))
