"""Global row positions without funnelling all rows through one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.sources import sinks


def _materialize(df: DataFrame) -> DataFrame:
    """Pin ``df``'s rows and partition ids: a reliable checkpoint, else a written table."""
    spark = df.sparkSession
    if spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None):
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(spark.conf.get("spark.checkpoint.dir"))
        return df.checkpoint(eager=True)
    path = sinks.fresh_path(spark, "positions")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def with_position(df: DataFrame, order: Sequence[str], name: str = "position") -> DataFrame:
    """``df`` with its 1-based position in ``order`` (ties in any order).

    Rows are range-partitioned and sorted by ``order``; each partition's
    count gives its offset, so every task numbers only its own rows.  The
    offsets table has one row per partition, a known bound, and is
    broadcast.
    """
    spark = df.sparkSession
    parts = max(1, int(spark.conf.get("spark.sql.shuffle.partitions", "200")))
    ranged = df.repartitionByRange(parts, *order).sortWithinPartitions(*order)
    tagged = _materialize(
        ranged.withColumn("_pid", F.spark_partition_id()).withColumn("_mid", F.monotonically_increasing_id())
    )
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    joined = tagged.join(F.broadcast(offsets.select("_pid", "_offset", "_first")), "_pid")
    position = F.col("_offset") + (F.col("_mid") - F.col("_first")) + 1
    return joined.withColumn(name, position).drop("_pid", "_mid", "_offset", "_first")
