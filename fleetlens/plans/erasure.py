"""Removing the records of users who asked to be forgotten."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from fleetlens.operators import erasure as E
from fleetlens.sources.staging import stage
from fleetlens.sources.tables import read_table


def erase_users(spark: SparkSession, tables_dir: str, user_ids: DataFrame, out_dir: str) -> DataFrame:
    """Write ``raw_errors`` and ``activity`` anew under ``out_dir`` without the records of ``user_ids(user_id)``.

    The tables read stay as they are, and ``out_dir`` must not hold tables of
    these names yet.  Returns how many rows each run kept and lost.  Run again
    on the written tables, the job removes nothing.
    """
    tables = {name: read_table(spark, tables_dir, name) for name in ("raw_errors", "activity")}
    erased = stage(E.records_of_users(*tables.values(), user_ids), "erased")
    for name, table in tables.items():
        table.join(erased, E.KEY, "left_anti").select(*table.columns).write.parquet(os.path.join(out_dir, f"{name}.parquet"))
    return E.erasure_report(*tables.values(), erased)
