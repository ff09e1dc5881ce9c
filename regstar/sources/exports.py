"""Readers for the delivered export tables.

The notice exports arrive weekly as files; a file can be delivered again as a
correction, which replaces the earlier delivery as a whole.  The register
exports arrive monthly as full snapshots.  Both are stored as field tables:
every field a nullable string, exactly as a CSV reader delivers it.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from regstar.functions.csvline import cp1257_table, field_count
from regstar.operators.joins import lookup_join
from regstar.session import read_table

# The nine notice fields, named as the normalised export headers.
NOTICE_FIELDS = [
    "number", "ettevotja_nimi", "registrikood", "kehtivuse_algus", "kehtivuse_lopp",
    "kehtiv", "tegevusala", "tegevusala_liik", "lisainfo",
]

# The seventeen company-register fields, in file order.
REGISTER_FIELDS = [
    "nimi", "ariregistri_kood", "ettevotja_oiguslik_vorm", "ettevotja_oigusliku_vormi_alaliik",
    "kmkr_nr", "ettevotja_staatus", "ettevotja_staatus_tekstina", "ettevotja_esmakande_kpv",
    "ettevotja_aadress", "asukoht_ettevotja_aadressis", "asukoha_ehak_kood",
    "asukoha_ehak_tekstina", "indeks_ettevotja_aadressis", "ads_adr_id", "ads_ads_oid",
    "ads_normaliseeritud_taisaadress", "teabesysteemi_link",
]


def notice_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """All delivered notice rows (every delivery of every file)."""
    return read_table(spark, data_dir, "mtr_export_rows")


def register_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """All company-register snapshot rows."""
    return read_table(spark, data_dir, "register_rows")


def register_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw register export lines, one row per physical line."""
    return read_table(spark, data_dir, "register_lines")


def notice_raw_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw, not yet validated notice export lines (windows-1257 bytes)."""
    return read_table(spark, data_dir, "mtr_raw_lines")


def latest_deliveries(exports: DataFrame) -> DataFrame:
    """One row per source file: the delivery received last, with its metadata."""
    return exports.groupBy("source_file").agg(
        F.max_by("delivery", "received_at").alias("delivery"),
        F.max("received_at").alias("received_at"),
    )


def current_rows(exports: DataFrame) -> DataFrame:
    """Rows of each source file's latest-received delivery only.

    A corrected re-delivery replaces its file as a whole.  The choice is made
    on a per-file aggregate (one row per delivered file), which is then
    joined back as a size-checked lookup, so the export rows themselves are
    never shuffled for it.
    """
    chosen = latest_deliveries(exports).select("source_file", "delivery")
    return lookup_join(exports, chosen, ["source_file", "delivery"], "left_semi")


# ------------------------------------------------------------- CSV files
# Raw header of the weekly notice export, in file order.
NOTICE_HEADER = [
    "Number", "Ettevõtja nimi", "Registrikood", "Kehtivuse algus", "Kehtivuse lopp",
    "Kehtiv", "Tegevusala", "Tegevusala liik", "Lisainfo",
]


def field_name(header: str) -> str:
    """Column name of a raw header: stripped, lowercased, accents removed,
    spaces as underscores (``'Ettevõtja nimi'`` becomes ``ettevotja_nimi``)."""
    decomposed = unicodedata.normalize("NFKD", header.strip().lower())
    plain = "".join(ch for ch in decomposed if not unicodedata.combining(ch))
    return "_".join(plain.split())


def read_notice_csv(spark: SparkSession, path: str, encoding: str = "windows-1257") -> DataFrame:
    """Read notice export CSV files (``;``-separated, header, ``"`` quoting)
    as all-string columns named by :func:`field_name`, plus ``source_file``.

    Each line is one record (no field spans lines), so files split into
    many tasks.  Spark's CSV reader accepts only a few charsets, so
    ``windows-1257`` files are read as ISO-8859-1 (one character per byte,
    which keeps ``;`` and ``"`` exact) and every cell is then remapped with
    the windows-1257 table; other encodings are passed to the reader.

    Records with more fields than the header are left out, also where the last
    ones are empty.  Empty cells are null.
    """
    single_byte = encoding.lower() in ("windows-1257", "cp1257")
    reader = (
        spark.read.option("sep", ";").option("header", True).option("quote", '"').option("escape", '"')
        .option("encoding", "ISO-8859-1" if single_byte else encoding)
        .option("inferSchema", False).option("mode", "PERMISSIVE")
    )
    header = reader.csv(path).columns
    # The reader keeps the line of each record with more or fewer fields than the header.
    fields = StructType([StructField(c, StringType()) for c in [*header, "_line"]])
    df = reader.schema(fields).option("columnNameOfCorruptRecord", "_line").csv(path)
    df = df.where(F.col("_line").isNull() | (field_count("_line") < len(header))).drop("_line")
    if single_byte:
        src, dst = cp1257_table()
        headers = [c.encode("latin-1").decode("cp1257", errors="replace") for c in df.columns]
        df = df.select(*[F.translate(F.col(f"`{c}`"), src, dst).alias(h) for c, h in zip(df.columns, headers)])
    renamed = df.toDF(*[field_name(c) for c in df.columns])
    return renamed.withColumn("source_file", F.element_at(F.split(F.input_file_name(), "/"), -1))


class SnapshotMissing(FileNotFoundError):
    """No validated notice snapshot exists for the requested day."""


def _snapshot_reader(spark: SparkSession) -> DataFrameReader:
    """Cells may hold line breaks of any kind; only a line feed outside quotes ends a row.

    Snapshots are stored in several files each, which are read side by side.
    """
    return spark.read.options(header=True, escape='"', lineSep="\n", multiLine=True)


def read_notice_snapshot(spark: SparkSession, snapshots_dir: str, day: str) -> DataFrame:
    """The validated snapshot ``MTR_<day>.csv`` written by the validation job;
    raises :class:`SnapshotMissing` when that day has none."""
    name = f"MTR_{day}.csv"
    try:
        df = _snapshot_reader(spark).csv(f"{snapshots_dir}/snapshot={name}")
        df.schema
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            raise SnapshotMissing(f"no notice snapshot {name} in {snapshots_dir}") from err
        raise
    return df.withColumn("allikas", F.lit(name))


def read_notice_snapshots(spark: SparkSession, snapshots_dir: str) -> DataFrame:
    """All validated snapshots in a folder, each row with its ``snapshot``."""
    fields = StructType([StructField(c, StringType()) for c in [*NOTICE_FIELDS, "snapshot"]])
    return _snapshot_reader(spark).schema(fields).csv(snapshots_dir)


def read_clean_register_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the clean register CSV (UTF-8, ``;``, header, minimal quoting) as
    strings, keeping empty cells as empty strings."""
    return (
        spark.read.option("sep", ";").option("header", True).option("quote", '"').option("escape", '"')
        .option("emptyValue", "").option("inferSchema", False).option("lineSep", "\n").option("multiLine", True).csv(path)
    )
