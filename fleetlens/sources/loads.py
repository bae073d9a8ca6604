"""Folding new rows into a stored table, once for each load."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from fleetlens.sources import sinks


def fold_in(
    new: DataFrame, path: str, partition_cols: list[str], combine: Callable[[DataFrame], DataFrame], load: str
) -> DataFrame:
    """Fold ``new`` into the table at ``path`` and return the table; the load named ``load`` counts once.

    Only partitions that ``new`` has rows for are read and written anew;
    ``combine`` merges their old and new rows.  What they become is written
    beside the table first, under ``<path>_loads/<load>``.  So a load that was
    interrupted is finished by the next one, from those rows, and nothing is
    folded in twice.  Loads of one table must not run at the same time.
    ``new`` is read twice, so it should be a written table.
    """
    spark = new.sparkSession
    loads = f"{path}_loads"
    _finish_loads(path, partition_cols, new.schema, spark)
    if not sinks.table_exists(spark, f"{loads}/{load}/planned"):
        rows = new
        if sinks.table_exists(spark, path):
            touched = rows.select(*partition_cols).distinct()
            stored = spark.read.schema(new.schema).parquet(path)
            same = [stored[c].eqNullSafe(touched[c]) for c in partition_cols]
            rows = stored.join(touched, reduce(and_, same), "left_semi").unionByName(rows)
        combine(rows).select(*new.columns).write.mode("overwrite").parquet(f"{loads}/{load}/rows")
        _mark(spark, f"{loads}/{load}/planned")
        _finish_loads(path, partition_cols, new.schema, spark)
    return spark.read.schema(new.schema).parquet(path).select(*new.columns)


def planned_loads(spark: SparkSession, path: str) -> list[str]:
    """Folders of the loads that the table at ``path`` holds, or will once they are finished."""
    folder, files = sinks.hadoop_path(spark, f"{path}_loads")
    entries = files.listStatus(folder) if files.exists(folder) else []
    loads = sorted(f"{path}_loads/{entry.getPath().getName()}" for entry in entries)
    return [load for load in loads if sinks.table_exists(spark, f"{load}/planned")]


def _mark(spark: SparkSession, path: str) -> None:
    folder, files = sinks.hadoop_path(spark, path)
    files.create(folder, True).close()


def _finish_loads(path: str, partition_cols: list[str], schema: T.StructType, spark: SparkSession) -> None:
    """Write the planned rows of loads that have not reached the table yet."""
    for load in planned_loads(spark, path):
        if not sinks.table_exists(spark, f"{load}/done"):
            sinks.write_partitioned(spark.read.schema(schema).parquet(f"{load}/rows"), path, partition_cols)
            _mark(spark, f"{load}/done")
