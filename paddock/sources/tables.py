"""Reading the job's input tables from a folder of Parquet files, and work folders."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs keep their written tables and streaming checkpoints there, so every executor
    sees them and a lost executor loses nothing. When the setting is missing in local
    mode, a folder is created and set; on a cluster the setting is required, because a
    machine-local folder would not be shared.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root:
        # The context adds a per-application sub-folder; keep job output beside it.
        return os.path.dirname(root.rstrip("/"))
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        sc.setCheckpointDir(root)
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder shared by the cluster")
    root = tempfile.mkdtemp(prefix="paddock-")
    sc.setCheckpointDir(root)
    return root


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder path under the checkpoint root for one run of job ``name``."""
    return f"{checkpoint_root(spark)}/paddock/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet in the cluster's shared folder and read it back.

    Later steps start from the files, so a lost executor costs only the tasks it ran, and
    nothing before this point runs twice.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
