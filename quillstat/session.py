"""Session helpers: table loading and the shared folder used for checkpoints and outputs."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table `<data_dir>/<name>.parquet`."""
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for lineage cuts and job outputs.

    Uses `spark.checkpoint.dir` (or the SparkContext's checkpoint folder). Only
    when neither is set, as in a local session, a fresh folder is created and
    registered as the checkpoint folder.
    """
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        return conf
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    local = tempfile.mkdtemp(prefix="quillstat-")
    spark.sparkContext.setCheckpointDir(local)
    spark.conf.set("spark.checkpoint.dir", local)
    return local


def new_output_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder under the shared folder for one run's output."""
    return os.path.join(shared_dir(spark), f"{label}-{uuid.uuid4().hex[:12]}")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise `df` into the shared checkpoint folder and return it with short lineage."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
