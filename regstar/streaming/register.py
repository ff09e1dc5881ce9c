"""Incremental merge of register snapshots into the company dimension.

Snapshots arrive one file at a time, sometimes out of date order, and a day's
snapshot may come in several files.  The store keeps, under one folder in shared
storage:

- ``states/<run>``: what one file says of each company on its date;
- ``dim/<run>/bucket=<n>``: the versions of the companies in one bucket, by a hash of
  their code; a merge writes only buckets in which a version changed;
- ``_merged``: one row per merged file that names both folders and those buckets.

A merge counts once its row is in the log, so a stopped one leaves the dimension as
it was, and its folders are never read.  A file that only confirms the version in
force on its date changes nothing.  Only the other companies' versions are worked out
anew, from their states in all files.  Version ids hash the code and the version
start, so a version that survives a merge keeps its id.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regstar.plans import register as R

MERGE_LOG = "_merged"
LOG_FIELDS = "merge_no int, source_file string, run string, buckets array<int>, emptied array<int>"
# Companies are told apart into this many buckets.  More of them leave more untouched,
# but make more files.
BUCKETS = 64


def _log(spark: SparkSession, store: str) -> list:
    """The merged files in merge order: one row per delivered file."""
    try:
        return spark.read.schema(LOG_FIELDS).parquet(f"{store}/{MERGE_LOG}").orderBy("merge_no").collect()
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return []
        raise


def merged_files(spark: SparkSession, store: str) -> list[str]:
    """Source files already merged, in merge order."""
    return [r.source_file for r in _log(spark, store)]


def bucket_paths(spark: SparkSession, store: str) -> dict[int, str]:
    """The folder that holds each bucket's current versions; none for an empty bucket."""
    paths: dict[int, str] = {}
    for r in _log(spark, store):
        paths |= {b: f"{store}/dim/{r.run}/bucket={b}" for b in r.buckets}
        paths = {b: path for b, path in paths.items() if b not in r.emptied}
    return paths


def current_dimension(spark: SparkSession, store: str) -> DataFrame | None:
    """The dimension after the latest merge, or None before the first."""
    if not _log(spark, store):
        return None
    paths = bucket_paths(spark, store).values()
    return spark.read.schema(R.DIM_COMPANY_FIELDS).parquet(*paths) if paths else spark.createDataFrame([], R.DIM_COMPANY_FIELDS)


def _bucket(buckets: int):
    return F.pmod(F.xxhash64("registry_code"), F.lit(buckets)).cast("int")


def _combined(states: DataFrame) -> DataFrame:
    """One state per company and date, whatever number of files it comes from."""
    return states.groupBy("registry_code", "snapshot_date").agg(
        F.sum("row_count").alias("row_count"), F.min("attrs_lo").alias("attrs_lo"), F.max("attrs_hi").alias("attrs_hi")
    )


def _changing(states: DataFrame, versions: DataFrame, earlier_days: list) -> DataFrame:
    """Codes whose state isn't just that of the version in force on its date.

    Conflicting rows are no news either, unless another file has spoken for their date.
    """
    agree = F.col("attrs_lo").eqNullSafe(F.col("attrs_hi"))
    states = states.where(agree | F.col("snapshot_date").isin(earlier_days))
    at = F.col("snapshot_date").cast("timestamp_ntz")
    held = versions.select("registry_code", "valid_from", "valid_to", F.struct(*R.TRACKED_ATTRIBUTES).alias("held"))
    same = states.join(held, "registry_code").where(
        (F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (at < F.col("valid_to")))
        & F.col("attrs_lo").eqNullSafe(F.col("held")) & F.col("attrs_hi").eqNullSafe(F.col("held"))
    )
    return states.join(same.select("registry_code", "snapshot_date"), ["registry_code", "snapshot_date"], "left_anti").select(
        "registry_code"
    ).distinct()


def merge_snapshot(spark: SparkSession, rows: DataFrame, source_file: str, store: str, buckets: int = BUCKETS) -> DataFrame:
    """Merge the rows of one arrived register file into the dimension.

    A file already merged is skipped, so merging twice changes nothing.  A store keeps
    the number of ``buckets`` that its first merge had.
    """
    log = _log(spark, store)
    if source_file in [r.source_file for r in log]:
        return current_dimension(spark, store)
    run = uuid.uuid4().hex
    states = R.snapshot_states(R.clean_register(rows.where(F.col("source_file") == source_file)))
    states.select("registry_code", "snapshot_date", "row_count", "attrs_lo", "attrs_hi").write.parquet(f"{store}/states/{run}")
    arrived = spark.read.parquet(f"{store}/states/{run}")
    previous = current_dimension(spark, store)
    runs = [f"{store}/states/{r.run}" for r in log]
    if previous is None:
        codes = arrived.select("registry_code").distinct()
    else:
        days = spark.read.parquet(*runs).select("snapshot_date").distinct()
        codes = _changing(_combined(arrived), previous, [r.snapshot_date for r in days.collect()])
    codes.write.parquet(f"{store}/changed/{run}")
    codes = spark.read.parquet(f"{store}/changed/{run}").withColumn("bucket", _bucket(buckets))
    # One number per bucket reaches the driver, never a company.
    written = sorted(r.bucket for r in codes.select("bucket").distinct().collect())
    stored = spark.read.parquet(*runs, f"{store}/states/{run}")
    versions, _ = R.company_versions(_combined(stored.join(codes, "registry_code", "left_semi")))
    kept = bucket_paths(spark, store)
    beside = [kept[b] for b in written if b in kept]
    if beside:
        others = spark.read.schema(R.DIM_COMPANY_FIELDS).parquet(*beside)
        versions = others.join(codes, "registry_code", "left_anti").unionByName(versions)
    versions.withColumn("bucket", _bucket(buckets)).repartition("bucket").sortWithinPartitions(
        "bucket", "registry_code", "valid_from"
    ).write.partitionBy("bucket").parquet(f"{store}/dim/{run}")
    found = spark.read.schema("registry_code string, bucket int").parquet(f"{store}/dim/{run}")
    held = sorted(r.bucket for r in found.select("bucket").distinct().collect())
    entry = (len(log) + 1, source_file, run, held, sorted(set(written) - set(held)))
    spark.createDataFrame([entry], LOG_FIELDS).write.mode("append").parquet(f"{store}/{MERGE_LOG}")
    return current_dimension(spark, store)


def arrival_order(rows: DataFrame) -> list[str]:
    """Register files in the order they arrived (one row per file)."""
    files = rows.groupBy("source_file").agg(F.max("received_at").alias("received_at"))
    return [r.source_file for r in files.orderBy("received_at", "source_file").collect()]


def merge_new_snapshots(spark: SparkSession, rows: DataFrame, store: str) -> DataFrame:
    """Merge every arrived file not yet merged, one per run, in arrival order;
    after a stop, only the files not yet merged are merged."""
    done = set(merged_files(spark, store))
    dim = current_dimension(spark, store)
    for name in arrival_order(rows):
        if name not in done:
            dim = merge_snapshot(spark, rows, name, store)
    return dim
