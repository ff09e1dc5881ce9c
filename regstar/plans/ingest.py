"""Ingestion plans: raw export lines to clean rows, bronze and silver notices.

Two kinds of raw input reach the loaders.  Register exports arrive as text
lines (``register_lines``) that must be split, counted and cleaned; notice
exports arrive either as raw windows-1257 lines (``mtr_raw_lines``) that must
be validated, or as field tables already read with their header
(``mtr_export_rows``) that the bronze loader types.  Every step is a narrow
projection or a filter over the lines, so it runs inside whole-stage code
generation and needs no shuffle; only the per-file header lookup is a join,
against a one-row-per-file table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regstar.functions.csvline import decode_cp1257, split_fields, unquote
from regstar.functions.dates import bronze_end_date, bronze_start_date, parse_date_text
from regstar.functions.text import is_missing, missing_to_null, scrub
from regstar.operators.joins import lookup_join
from regstar.sources.exports import NOTICE_FIELDS, REGISTER_FIELDS, current_rows

# Columns the bronze loader needs from a notice export.
BRONZE_SOURCE_COLUMNS = ["source_file", "received_at", "delivery", *NOTICE_FIELDS]
BRONZE_COLUMNS = ["registrikood", "tegevusala", "alguskuupaev", "loppkuupaev", "staatus", "allikas"]
# The status value silver keeps, compared exactly.
ACTIVE_STATUS = "aktiivne"
# Rows shown per file in the reject reports.
SAMPLE_ROWS = 5
# Rows that one task sorts for the bronze table, and tasks at least.
ROWS_PER_TASK = 200_000
LEAST_TASKS = 3


# ------------------------------------------------------------ register lines
def register_fields(lines: DataFrame) -> DataFrame:
    """Register lines with their raw fields split out and counted; lines stored that way are taken as they are."""
    if "fields" in lines.columns:
        return lines
    return lines.select(
        "file_name", "line_no", "line",
        split_fields("line").alias("fields"),
    ).withColumn("field_count", F.size("fields"))


def _clean_cells(fields: Column) -> Column:
    """Each field unquoted, its quotes deleted and whitespace stripped."""
    return F.transform(fields, lambda f: scrub(unquote(f)))


def register_cells(lines: DataFrame) -> DataFrame:
    """Lines of exactly 17 fields as arrays of cleaned cells, header included."""
    split = register_fields(lines).where(F.col("field_count") == len(REGISTER_FIELDS))
    return split.select("file_name", "line_no", _clean_cells(F.col("fields")).alias("cells"))


def clean_register_export(lines: DataFrame) -> DataFrame:
    """Kept register data lines with their 17 cleaned cells, by position.

    Empty cells stay empty strings, as in the clean CSV the job writes.
    """
    cells = register_cells(lines).where(F.col("line_no") > 1)
    return cells.select(
        "file_name", "line_no",
        *[F.col("cells")[i].alias(name) for i, name in enumerate(REGISTER_FIELDS)],
    )


def register_line_rejects(lines: DataFrame) -> DataFrame:
    """Data lines dropped by cleaning because they do not hold 17 fields."""
    split = register_fields(lines)
    return split.where((F.col("line_no") > 1) & (F.col("field_count") != len(REGISTER_FIELDS))).select(
        "file_name", "line_no", F.col("field_count").cast("int").alias("field_count"), "line"
    )


def write_clean_csv(clean: DataFrame, path: str) -> None:
    """Write cleaned rows as UTF-8 ';'-separated CSV with a header, one folder
    per source file, quoting only where needed; empty cells are written empty."""
    (
        clean.sortWithinPartitions("file_name", "line_no").drop("line_no").write.mode("overwrite")
        .partitionBy("file_name")
        .option("sep", ";").option("header", True).option("escape", '"')
        .option("emptyValue", "").option("encoding", "UTF-8").option("lineSep", "\n")
        .csv(path)
    )


def register_headers(lines: DataFrame) -> DataFrame:
    """One row per file: its cleaned header cells (NULL when line 1 does not
    hold 17 fields)."""
    files = lines.select("file_name").distinct()
    heads = register_cells(lines).where(F.col("line_no") == 1).select(
        "file_name", F.col("cells").alias("header")
    )
    return files.join(heads, "file_name", "left")


def seed_header_check(lines: DataFrame) -> DataFrame:
    """Per file, whether its cleaned header equals the declared columns."""
    declared = F.array(*[F.lit(c) for c in REGISTER_FIELDS])
    return register_headers(lines).select(
        "file_name", F.coalesce(F.col("header") == declared, F.lit(False)).alias("header_ok"), "header"
    )


class HeaderMismatch(ValueError):
    """A register file's header differs from the declared seed columns."""


def load_register_seed(lines: DataFrame, strict: bool = True) -> DataFrame:
    """Seed rows: 17 text columns, empty cells NULL, from files whose header
    matches the declared columns.

    The load raises :class:`HeaderMismatch` naming every failing file; without
    ``strict`` those files give no rows, and :func:`seed_header_check` lists them.  The check is a
    one-row-per-file aggregate, so only file names reach the driver.
    """
    check = seed_header_check(lines)
    if strict:
        bad = [r.file_name for r in check.where(~F.col("header_ok")).select("file_name").collect()]
        if bad:
            raise HeaderMismatch(f"register header differs from the declared columns in: {', '.join(sorted(bad))}")
    good = check.where(F.col("header_ok")).select("file_name")
    rows = lookup_join(clean_register_export(lines), good, "file_name", "left_semi")
    return rows.select(
        "file_name", "line_no", *[F.when(F.col(c) != "", F.col(c)).alias(c) for c in REGISTER_FIELDS]
    )


def named_register_cells(lines: DataFrame) -> DataFrame:
    """Cleaned company rows, columns matched to each file's header by name.

    The positions of all names in a file's header (one row per file) are joined to
    its data lines, and each declared column takes the cell at its position, NULL
    when it is empty or the header lacks it.
    """
    cells = register_cells(lines)
    data = cells.where(F.col("line_no") > 1)
    heads = register_headers(lines.where(F.col("line_no") == 1)).where(F.col("header").isNotNull())
    # Names are looked up once for each file, not for each of its lines.
    positions = F.array(*(F.array_position("header", c).cast("int") for c in REGISTER_FIELDS))
    joined = lookup_join(data, heads.select("file_name", positions.alias("positions")), "file_name")

    def at_position(i: int) -> Column:
        cell = F.get("cells", F.get("positions", F.lit(i)) - 1)
        return F.when(cell != "", cell)

    return joined.select("file_name", "line_no", *[at_position(i).alias(c) for i, c in enumerate(REGISTER_FIELDS)])


def typed_companies(named: DataFrame) -> DataFrame:
    """Company rows with the first entry date as a date; all other columns stay
    text, so codes keep leading zeros."""
    return named.withColumn("ettevotja_esmakande_kpv", parse_date_text("ettevotja_esmakande_kpv"))


def load_company_register(lines: DataFrame) -> DataFrame:
    """Typed company rows of raw register lines, matched to each file's header by name."""
    return typed_companies(named_register_cells(lines))


def append_company_register(rows: DataFrame, path: str) -> None:
    """Append typed company rows to the company table by column name, stored
    ordered by registry code within each written file."""
    rows.sortWithinPartitions("ariregistri_kood").write.mode("append").option("mergeSchema", "false").parquet(path)


# --------------------------------------------------------------- notice lines
def notice_lines(raw: DataFrame) -> DataFrame:
    """Raw notice lines split and counted; bytes are decoded from windows-1257, text is taken as it is."""
    line = F.col("line") if "line" in raw.columns else decode_cp1257("raw")
    decoded = raw.select("file_name", "line_no", line.alias("line"))
    return decoded.withColumn("fields", split_fields("line")).withColumn("field_count", F.size("fields"))


def raw_notice_line_rejects(raw: DataFrame) -> DataFrame:
    """Non-empty data lines that validation skips for holding over 9 fields."""
    lines = notice_lines(raw)
    return lines.where(
        (F.col("line_no") > 1) & (F.col("line") != "") & (F.col("field_count") > len(NOTICE_FIELDS))
    ).select("file_name", "line_no", F.col("field_count").cast("int").alias("field_count"), "line")


def notice_line_cells(raw: DataFrame) -> DataFrame:
    """Data lines validation reads: non-empty, at most 9 fields, cells unquoted,
    short lines padded with NULL, missing cells NULL."""
    lines = notice_lines(raw).where(
        (F.col("line_no") > 1) & (F.col("line") != "") & (F.col("field_count") <= len(NOTICE_FIELDS))
    )
    # One expression names the fields once.  Otherwise a filter on a cell would split its line
    # again for each mention, some thirty times.
    cells = F.transform(F.transform("fields", unquote), missing_to_null)
    named = lines.select("file_name", "line_no", cells.alias("cells"))
    return named.select("file_name", "line_no", *(F.get("cells", F.lit(i)).alias(name) for i, name in enumerate(NOTICE_FIELDS)))


def validate_notice_export(raw: DataFrame) -> DataFrame:
    """Validated notice rows: those with a registry code."""
    return notice_line_cells(raw).where(F.col("registrikood").isNotNull())


def validation_rejects(raw: DataFrame) -> DataFrame:
    """Per file the rows rejected for a missing registry code, with their count
    and the first five of them.

    ``row_number() <= 5`` is planned as a window group limit, so each map task
    keeps at most five rows per file before the shuffle.
    """
    return cell_rejects(notice_line_cells(raw))


def cell_rejects(cells: DataFrame) -> DataFrame:
    """As :func:`validation_rejects`, of lines already split by :func:`notice_line_cells`."""
    rejected = cells.where(F.col("registrikood").isNull())
    counts = rejected.groupBy("file_name").agg(F.count(F.lit(1)).alias("rejected_count"))
    order = Window.partitionBy("file_name").orderBy("line_no")
    sample = rejected.withColumn("sample_no", F.row_number().over(order)).where(F.col("sample_no") <= SAMPLE_ROWS)
    return counts.join(sample, "file_name")


def file_day(file_name: Column | str) -> Column:
    """The first ``yyyy-MM-dd`` in a file's name, as text; empty without one."""
    return F.regexp_extract(file_name, r"([0-9]{4}-[0-9]{2}-[0-9]{2})", 1)


def snapshot_name(file_name: Column) -> Column:
    """``MTR_<date>.csv`` for a raw file ``mtr_notices_<date>_NNN.csv``."""
    return F.concat(F.lit("MTR_"), file_day(file_name), F.lit(".csv"))


def write_notice_snapshots(valid: DataFrame, path: str) -> None:
    """Write validated rows as one ','-separated CSV snapshot per export date.

    Dynamic partition overwrite replaces only the dates being written, so
    rerunning a date overwrites its snapshot and leaves the others.
    """
    out = valid.withColumn("snapshot", snapshot_name(F.col("file_name")))
    (
        out.sortWithinPartitions("file_name", "line_no").drop("file_name", "line_no")
        .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy("snapshot").option("header", True).option("escape", '"').option("lineSep", "\n")
        # Cells keep their text, spaces at either end included.
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def scan_notices_inferred(raw: DataFrame) -> DataFrame:
    """Validated notice rows with column types inferred from their text.

    A column becomes an integer, a ``d.M.yyyy`` date or a boolean when every
    non-null value parses as one; otherwise it stays text.  The check is one
    aggregate over the rows, so only one flag per column reaches the driver.
    """
    rows = validate_notice_export(raw)
    fields = [c for c in NOTICE_FIELDS]
    checks = []
    for c in fields:
        v = F.col(c)
        checks += [
            F.bool_and(F.coalesce(v.rlike(r"^-?[0-9]{1,18}$"), F.lit(True))).alias(f"{c}__int"),
            F.bool_and(F.coalesce(parse_date_text(v).isNotNull(), F.lit(True))).alias(f"{c}__date"),
            F.bool_and(F.coalesce(F.lower(v).isin("true", "false"), F.lit(True))).alias(f"{c}__bool"),
        ]
    flags = rows.agg(*checks).first().asDict()
    out = []
    for c in fields:
        v = F.col(c)
        if flags[f"{c}__int"]:
            out.append(v.cast("bigint").alias(c))
        elif flags[f"{c}__date"]:
            out.append(parse_date_text(v).alias(c))
        elif flags[f"{c}__bool"]:
            out.append((F.lower(v) == "true").alias(c))
        else:
            out.append(v)
    return rows.select("file_name", "line_no", *out)


# ---------------------------------------------------------- bronze and silver
class MissingColumns(ValueError):
    """A notice export lacks columns the bronze loader needs."""


def require_columns(df: DataFrame, required: list[str]) -> None:
    """Raise one error naming every required column ``df`` lacks."""
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise MissingColumns(f"notice export lacks required columns: {', '.join(missing)}")


def bronze_rows(rows: DataFrame) -> DataFrame:
    """Typed bronze rows of the given export rows (no delivery choice).

    Missing cells become NULL and rows without a registry code are dropped;
    codes, activity areas and statuses keep their exact text.
    """
    return rows.select(
        missing_to_null("registrikood").alias("registrikood"),
        missing_to_null("tegevusala").alias("tegevusala"),
        bronze_start_date(missing_to_null("kehtivuse_algus")).alias("alguskuupaev"),
        bronze_end_date(missing_to_null("kehtivuse_lopp")).alias("loppkuupaev"),
        missing_to_null("kehtiv").alias("staatus"),
        F.col("source_file").alias("allikas"),
    ).where(F.col("registrikood").isNotNull())


def load_bronze_notices(exports: DataFrame) -> DataFrame:
    """The bronze notice table: every file's latest-received delivery, typed."""
    require_columns(exports, BRONZE_SOURCE_COLUMNS)
    return bronze_rows(current_rows(exports))


def bronze_load_log(exports: DataFrame, run_date: dt.date) -> DataFrame:
    """Per loaded file: delivery, rows read, rows dropped for a missing code
    and rows kept, stamped with the run date."""
    chosen = current_rows(exports)
    return chosen.groupBy("source_file", "delivery").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(is_missing("registrikood")).alias("dropped_count"),
    ).select(
        "source_file", "delivery", "row_count", "dropped_count",
        (F.col("row_count") - F.col("dropped_count")).alias("kept_count"),
        F.lit(run_date).cast("date").alias("run_date"),
    )


def write_bronze(bronze: DataFrame, path: str, loaded_files: list[str] | None = None) -> None:
    """Write bronze partitioned by ``allikas``, replacing only loaded files.

    Dynamic partition overwrite replaces the partitions present in the
    data and keeps every other file's rows.  A loaded file with no kept rows
    gets an empty overwrite of its own partition, so it is emptied too.

    Rows are range-partitioned by (file, registry code, row hash) and sorted
    within each task, so every written part is ordered by registry code and
    the parts of one file cover disjoint code ranges.  The row hash lets the
    range partitioner split a company holding a large share of a file's rows
    across several tasks; being computed from the row, it is the same when a
    lost task is recomputed.  The number of tasks follows the number of rows,
    so a larger load has more tasks, not larger sorts.
    """
    tie = F.xxhash64(*[F.col(c) for c in BRONZE_COLUMNS])
    tasks = LEAST_TASKS + bronze.count() // ROWS_PER_TASK
    (
        bronze.repartitionByRange(tasks, "allikas", "registrikood", tie).sortWithinPartitions("allikas", "registrikood")
        .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy("allikas").parquet(path)
    )
    if loaded_files:
        present = {r.allikas for r in bronze.select("allikas").distinct().collect()}
        empty = bronze.drop("allikas").limit(0)
        for name in sorted(set(loaded_files) - present):
            empty.write.mode("overwrite").parquet(f"{path}/allikas={name}")


def build_silver_notices(bronze: DataFrame) -> DataFrame:
    """Silver: bronze rows whose status is exactly 'aktiivne', area lowercased."""
    return bronze.where(F.col("staatus") == ACTIVE_STATUS).withColumn("tegevusala", F.lower("tegevusala")).select(
        *BRONZE_COLUMNS
    )


def bronze_file_counts(bronze: DataFrame) -> DataFrame:
    """Rows, distinct codes and active rows per source file of bronze."""
    return bronze.groupBy("allikas").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct("registrikood").alias("distinct_codes"),
        F.count_if(F.col("staatus") == ACTIVE_STATUS).alias("active_count"),
    )


def silver_unique_violations(silver: DataFrame) -> DataFrame:
    """Registry codes held by more than one silver row, with their row count."""
    per = silver.where(F.col("registrikood").isNotNull()).groupBy("registrikood").agg(
        F.count(F.lit(1)).alias("n_records")
    )
    return per.where(F.col("n_records") > 1).select(F.col("registrikood").alias("unique_field"), "n_records")


def silver_tests(silver: DataFrame) -> DataFrame:
    """The three data tests on silver as one report, never raising.

    Not-null counts come from one pass over silver; the uniqueness test
    aggregates per code, combining map-side before its shuffle.
    """
    nulls = silver.agg(
        F.count_if(F.col("registrikood").isNull()).alias("not_null_registrikood"),
        F.count_if(F.col("alguskuupaev").isNull()).alias("not_null_alguskuupaev"),
    )
    dupes = silver_unique_violations(silver).agg(F.count(F.lit(1)).alias("failures")).select(
        F.lit("unique_registrikood").alias("test_name"), "failures"
    )
    null_tests = nulls.select(F.explode(F.array(
        F.struct(F.lit("not_null_registrikood").alias("test_name"), F.col("not_null_registrikood").alias("failures")),
        F.struct(F.lit("not_null_alguskuupaev").alias("test_name"), F.col("not_null_alguskuupaev").alias("failures")),
    )).alias("t")).select("t.test_name", "t.failures")
    report = null_tests.unionByName(dupes).select("test_name", F.col("failures").cast("bigint").alias("failures"))
    failing = F.col("failures") != 0
    return report.select("test_name", "failures", failing.alias("should_warn"), failing.alias("should_error"))


def missing_key_report(exports: DataFrame) -> DataFrame:
    """Per delivered file: rows, rows missing a registry code, rows kept."""
    per = exports.groupBy("source_file", "delivery").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(is_missing("registrikood")).alias("missing_key_count"),
    )
    return per.select(
        "source_file", "delivery", "row_count", "missing_key_count",
        (F.col("row_count") - F.col("missing_key_count")).alias("kept_count"),
    )


def missing_key_samples(exports: DataFrame) -> DataFrame:
    """The five rejected rows per delivered file with the smallest numbers."""
    rejected = exports.where(is_missing("registrikood"))
    order = Window.partitionBy("source_file", "delivery").orderBy("number")
    return rejected.withColumn("sample_no", F.row_number().over(order)).where(F.col("sample_no") <= SAMPLE_ROWS)
