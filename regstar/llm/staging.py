"""Lineage cuts: intermediate tables written to the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from regstar.session import run_dir


def staged(df: DataFrame, job: str, compression: str = "snappy") -> DataFrame:
    """Write ``df`` as Parquet under the shared folder and read it back.

    Later steps then start from stored rows: a lost executor costs only the
    running step, and values that were drawn once stay the same.
    """
    path = run_dir(df.sparkSession, job)
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)
