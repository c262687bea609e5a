"""Reading source tables and placing job outputs.

Source tables are Parquet datasets named ``<name>.parquet`` inside a folder.
Job outputs go under the shared folder that the cluster names in
``spark.checkpoint.dir``, so they survive the loss of any executor.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesframe.sources.paths import join_path

#: Narrow tables of up to so many rows may be sent to every executor.
MAX_BROADCAST_ROWS = 100_000


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One source table of ``tables_dir``; column pruning and filters reach the scan."""
    return spark.read.parquet(join_path(tables_dir, f"{name}.parquet"))


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, from ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; it must name a folder that all executors share"
        )
    return root


def new_output_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared root."""
    return join_path(shared_root(spark), "salesframe", job, uuid.uuid4().hex)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet to a new folder ``path`` and return the written table.

    The folder must not exist yet: nothing already stored is ever replaced.
    Reading the written table back cuts the lineage: later actions start from
    the stored files, not from a recomputation of the whole plan.
    """
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS, otherwise: str | None = None) -> DataFrame:
    """``df`` with a broadcast hint when a count proves it small, else with the join hint ``otherwise``, if any."""
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df.hint(otherwise) if otherwise else df


def is_local_path(path: str) -> bool:
    return "://" not in path or path.startswith("file:")


def local_path(path: str) -> str:
    """A ``file:`` URI or plain path as a plain path."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path


def spread_small_input(df: DataFrame) -> DataFrame:
    """Spread a fact table over every core when its scan has fewer splits than cores.

    A small file (or one with few Parquet row groups) is read by a handful of
    tasks, which would leave most cores idle during the per-row parsing. A
    large input already has more splits than cores and is returned unchanged,
    so no shuffle is added at scale.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target)
