"""Take whole raw files from disk into the stored tables.

Quoted cells may hold separators, quotes and line breaks, so records are found with
:mod:`regstar.sources.records`.  Each job writes under the folder ``base``, a new one for
each run, and returns what it stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regstar.plans import ingest as I
from regstar.sources.exports import NOTICE_FIELDS, REGISTER_FIELDS, read_clean_register_csv, read_notice_snapshots
from regstar.sources.records import read_records


def import_notice_files(spark: SparkSession, path: str, base: str, encoding: str = "windows-1257") -> DataFrame:
    """Validate the raw notice files under ``path``: ``source_file`` and the nine notice fields.

    Records without a registry code are rejected.  ``base/rejected_notice_rows`` holds
    their count per file and five of them; ``base/snapshots`` holds one dated snapshot for
    each file, from which the result is read.
    """
    records = read_records(spark, path, f"{base}/records", encoding=encoding)
    # Splitting records is the dearest step, so it runs once.
    I.notice_line_cells(records).write.parquet(f"{base}/notice_cells")
    cells = spark.read.parquet(f"{base}/notice_cells")
    # The report reads its rows twice, to count and to show them, so these are set apart first.
    cells.where("registrikood is null").write.parquet(f"{base}/notices_without_code")
    I.cell_rejects(spark.read.parquet(f"{base}/notices_without_code")).write.parquet(f"{base}/rejected_notice_rows")
    I.write_notice_snapshots(cells.where("registrikood is not null"), f"{base}/snapshots")
    return read_notice_snapshots(spark, f"{base}/snapshots").select(F.col("snapshot").alias("source_file"), *NOTICE_FIELDS)


def import_company_files(
    spark: SparkSession, path: str, base: str, companies: str | None = None, encoding: str = "windows-1257"
) -> DataFrame:
    """Bring the raw company files under ``path`` into the company table and return this run's rows.

    Records of other than 17 fields go to ``base/rejected_register_lines``.  The clean CSV goes
    to ``base/clean_register``, one folder for each file.  From there, typed rows are appended
    to the table ``companies`` (by default ``base/companies``), ordered by registry code.
    """
    records = read_records(spark, path, f"{base}/records", encoding=encoding)
    # Records are split once.  Only those to be rejected keep their text beside their fields.
    rejected = F.when(F.col("field_count") != len(REGISTER_FIELDS), F.col("line"))
    I.register_fields(records).withColumn("line", rejected).write.parquet(f"{base}/company_fields")
    records = spark.read.parquet(f"{base}/company_fields")
    I.register_line_rejects(records).write.parquet(f"{base}/rejected_register_lines")
    I.write_clean_csv(I.named_register_cells(records), f"{base}/clean_register")
    clean = read_clean_register_csv(spark, f"{base}/clean_register")
    filled = clean.select(F.col("file_name").alias("source_file"), *(F.when(F.col(c) != "", F.col(c)).alias(c) for c in REGISTER_FIELDS))
    rows = I.typed_companies(filled)
    I.append_company_register(rows, companies or f"{base}/companies")
    # The run's own table holds just these rows; a given one may hold those of other runs.
    return rows if companies else spark.read.schema(rows.schema).parquet(f"{base}/companies")
