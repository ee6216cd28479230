"""Scratch and intermediate tables live below the cluster's shared checkpoint
folder (``spark.checkpoint.dir``), never on a machine-local path, so a lost
executor can always re-read them."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def work_root(spark: SparkSession) -> str:
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir must name a shared folder for intermediate tables")
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder name for one intermediate table of this run."""
    return f"{work_root(spark)}/txmine/{label}-{uuid.uuid4().hex}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(work_root(spark))


def materialize(df: DataFrame, label: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as parquet below the checkpoint folder and read it back.

    This cuts the lineage (a retried task re-reads the file instead of
    recomputing the whole plan) and gives later scans partition pruning.
    The schema is given on read: an empty partitioned write leaves no file
    to infer it from.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, label)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def checkpoint(df: DataFrame) -> DataFrame:
    """Reliable checkpoint into the shared checkpoint folder."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
