"""Session-level helpers: shared storage folders and table reads."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for tables this library writes.

    It is the session's ``spark.checkpoint.dir``.  Only a local session
    without one gets a fresh private folder; a cluster session must name a
    shared folder, since a machine-local path would vanish with its executor.
    """
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    ctx_dir = spark.sparkContext.getCheckpointDir()
    chosen = conf_dir or ctx_dir
    if chosen:
        return chosen.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    local = tempfile.mkdtemp(prefix="regstar-")
    spark.conf.set("spark.checkpoint.dir", local)
    spark.sparkContext.setCheckpointDir(local)
    return local


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder under the shared folder for one run of ``job``."""
    return f"{shared_dir(spark)}/regstar/{job}/{uuid.uuid4().hex}"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")

