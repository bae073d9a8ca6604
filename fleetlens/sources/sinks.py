"""Durable tables the ingest jobs write.

Tables live under an output root that the caller names.  Without one, the
session's warehouse directory is used, which on a cluster is shared storage.
Partitioned tables are written with dynamic partition overwrite, so rerunning
a job over the same input replaces exactly the partitions it produced and
leaves the table as one run left it.
"""

from __future__ import annotations

import hashlib
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def output_root(spark: SparkSession, out_dir: str | None = None) -> str:
    """Where job tables go: ``out_dir``, else ``<spark.sql.warehouse.dir>/fleetlens``."""
    if out_dir:
        return out_dir
    warehouse = spark.conf.get("spark.sql.warehouse.dir", "spark-warehouse")
    if warehouse.startswith("file:"):
        warehouse = warehouse[len("file:"):]
    return os.path.join(warehouse, "fleetlens")


def table_path(spark: SparkSession, name: str, source: str, out_dir: str | None = None) -> str:
    """A stable table location for the data read from ``source``, on any file system."""
    folder, files = hadoop_path(spark, source)
    whole = folder.makeQualified(files.getUri(), files.getWorkingDirectory()).toString()
    digest = hashlib.sha1(whole.encode()).hexdigest()[:12]
    return os.path.join(output_root(spark, out_dir), digest, name)


def fresh_path(spark: SparkSession, name: str, out_dir: str | None = None) -> str:
    """A new, unused table location, for jobs that must start from an empty table."""
    return os.path.join(output_root(spark, out_dir), "runs", uuid.uuid4().hex, name)


def lasting_path(spark: SparkSession, name: str, out_dir: str | None = None) -> str:
    """``<out_dir>/<name>``, the same on every run; a new location without ``out_dir``."""
    return os.path.join(out_dir, name) if out_dir else fresh_path(spark, name)


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether a table lies at ``path``, on any file system that Spark reads."""
    folder, files = hadoop_path(spark, path)
    return files.exists(folder)


def hadoop_path(spark: SparkSession, path: str):
    """``path`` as Hadoop sees it, and the file system that it lies on."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return folder, folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def write_partitioned(
    df: DataFrame, path: str, partition_cols: list[str], schema: T.StructType | None = None
) -> DataFrame:
    """Write ``df`` partitioned by ``partition_cols``, replacing only the partitions it holds.

    Rows are rebalanced by the partition columns first: adaptive execution
    then splits a hot partition (a busy day) over several tasks and merges
    small ones, so files come out evenly sized.  Returns the table read back
    with ``df``'s columns, so callers see exactly what was stored.
    """
    spark = df.sparkSession
    df = df.hint("rebalance", *partition_cols)
    previous = spark.conf.get("spark.sql.sources.partitionOverwriteMode", "static")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        df.write.mode("overwrite").partitionBy(*partition_cols).parquet(path)
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)
    read_schema = T.StructType(list(df.schema.fields))
    return spark.read.schema(read_schema).parquet(path).select(*df.columns)


def append_table(df: DataFrame, path: str) -> None:
    """Append rows to a Parquet table."""
    df.write.mode("append").parquet(path)


def overwrite_table(df: DataFrame, path: str) -> DataFrame:
    """Replace a whole Parquet table with ``df`` and return it read back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)
