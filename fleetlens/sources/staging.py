"""Intermediate tables in the cluster's shared checkpoint folder."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame

from fleetlens.session import checkpoint_dir
from fleetlens.sources import sinks


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once and read it back, so that later steps don't compute it again.

    The table lies under ``spark.checkpoint.dir``, or under the warehouse
    where that isn't set; it outlives any executor.
    """
    spark = df.sparkSession
    root = checkpoint_dir(spark) or sinks.output_root(spark)
    path = os.path.join(root, "stages", f"{name}-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
