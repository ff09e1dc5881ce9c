"""Incremental notice ingestion with Structured Streaming.

A delivery is a folder of Parquet files with all rows of one weekly export (the
field table of ``mtr_export_rows``), in any number of files.  Once a delivery is
complete, a row is added to the manifest: the export's file name, the delivery's
number, its arrival time and its folder.  The stream reads only the manifest, so
a delivery is loaded whole or not at all.  It replaces the rows of its own
``source_file`` in the bronze table: a corrected re-delivery replaces its file,
and a late file leaves newer ones alone.

Progress lives in two places under shared storage: the stream checkpoint (which
manifest files were read) and a delivery log next to bronze (which delivery of
each file was loaded, with its arrival time).  A batch that is replayed after a
failure rewrites the same partitions with the same rows.  A delivery older than
the one already loaded for its file is skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from regstar.plans import ingest as I

DELIVERY_LOG = "_deliveries"
# Arrival times have no zone, like those of the exports.
MANIFEST = "source_file string, delivery int, received_at timestamp_ntz, path string"


def delivery_log_path(bronze_path: str) -> str:
    return f"{bronze_path.rstrip('/')}{DELIVERY_LOG}"


def _loaded(spark: SparkSession, bronze_path: str) -> DataFrame | None:
    try:
        return spark.read.schema(MANIFEST).parquet(delivery_log_path(bronze_path))
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return None
        raise


def load_deliveries(manifest: DataFrame, bronze_path: str, schema: StructType) -> None:
    """Load the deliveries that one micro-batch of the manifest names.

    Of several deliveries of a file only the latest counts, and only if it
    arrived after the one already loaded.  One row per delivery reaches the
    driver, never the rows of the exports.
    """
    spark = manifest.sparkSession
    latest = manifest.groupBy("source_file").agg(F.max(F.struct("received_at", "delivery", "path")).alias("new"))
    arrived = latest.select("source_file", "new.delivery", "new.received_at", "new.path")
    log = _loaded(spark, bronze_path)
    if log is not None:
        done = log.groupBy("source_file").agg(F.max("received_at").alias("done_at"))
        arrived = arrived.join(done, "source_file", "left").where(
            F.col("done_at").isNull() | (F.col("received_at") > F.col("done_at"))
        ).drop("done_at")
    fresh = arrived.collect()
    if not fresh:
        return
    rows = spark.read.schema(schema).parquet(*(r.path for r in fresh))
    I.write_bronze(I.bronze_rows(rows), bronze_path, [r.source_file for r in fresh])
    spark.createDataFrame(fresh, MANIFEST).write.mode("append").parquet(delivery_log_path(bronze_path))


def ingest_new_exports(
    spark: SparkSession, manifest_dir: str, bronze_path: str, checkpoint_dir: str, schema: StructType
) -> None:
    """Load every delivery that the manifest names and that isn't loaded yet, then stop.

    ``schema`` is that of the delivered rows.  Run it again, after new deliveries
    or after a stop, and it resumes from the checkpoint.
    """
    I.require_columns(spark.createDataFrame([], schema), I.BRONZE_SOURCE_COLUMNS)
    query = (
        spark.readStream.schema(MANIFEST).parquet(manifest_dir)
        .writeStream.foreachBatch(lambda rows, _batch_id: load_deliveries(rows, bronze_path, schema))
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_bronze(spark: SparkSession, bronze_path: str) -> DataFrame:
    """The bronze table with its columns in declared order."""
    return spark.read.parquet(bronze_path).select(*I.BRONZE_COLUMNS)
