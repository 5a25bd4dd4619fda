"""Writers.  Every job writes into a new folder and never over one it reads.

Output folders live under the shared folder the cluster names in
``spark.checkpoint.dir`` unless the caller passes one.  Parquet has no atomic
update, so a changed table is written as a new version folder and read back.
"""

from __future__ import annotations

import os
import tempfile
import time
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    Read from the session; only a local-mode session without one gets a fresh
    private folder, so that tests and single-machine runs work.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if configured:
        return configured
    if spark.sparkContext.master.startswith("local"):
        configured = tempfile.mkdtemp(prefix="coursegrid-")
        spark.sparkContext.setCheckpointDir(configured)
        return configured
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint()`` has the shared folder to write to."""
    folder = shared_dir(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(folder)
    return folder


def new_output_dir(spark: SparkSession, job: str, base: str | None = None) -> str:
    """A folder name that no earlier run used: ``<base>/<job>/<time>-<random>``."""
    root = base or os.path.join(shared_dir(spark), "coursegrid-output")
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return os.path.join(root, job, f"{stamp}-{uuid.uuid4().hex[:12]}")


def write_new(df: DataFrame, path: str, partition_by=None) -> str:
    """Write a DataFrame as Parquet into a folder that must not exist yet."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def write_and_read(spark: SparkSession, df: DataFrame, path: str, partition_by=None) -> DataFrame:
    """Write to a new folder and return the rows as read back from it.

    Reading back cuts the lineage, so later steps never recompute the input.
    """
    write_new(df, path, partition_by)
    return spark.read.schema(df.schema).parquet(path) if not partition_by else spark.read.parquet(path)
