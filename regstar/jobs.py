"""Load jobs: the ingestion plans with their writes.

Each job writes its tables under a folder it is given (on a cluster, a
folder in the shared storage named by ``spark.checkpoint.dir``) and returns
a small report.  A table that later steps read is written first and read
back, so each step starts from stored data rather than recomputing, and a
lost executor costs only the running step.
"""

from __future__ import annotations

import datetime as dt
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regstar.plans import ingest as I
from regstar.plans.integrity import impossible_calendar_days
from regstar.plans.notices import FACT_MTR_COLUMNS, notice_candidates, notice_facts, with_company_version
from regstar.plans.register import legal_members, member_rows, status_members, store_states
from regstar.plans.star import Star
from regstar.sources.exports import NOTICE_FIELDS, REGISTER_FIELDS, latest_deliveries, read_notice_snapshots
from regstar.tables import Tables


def new_folder(base: str, name: str) -> str:
    """A folder for one run, under ``base/name``."""
    return f"{base.rstrip('/')}/{name}/{uuid.uuid4().hex}"


def clean_register_export(lines: DataFrame, out: str) -> DataFrame:
    """Write the clean register CSV (one folder per source file) and return
    per file the lines kept, dropped and read; kept plus dropped is all."""
    I.write_clean_csv(I.clean_register_export(lines), out)
    data = I.register_fields(lines).where(F.col("line_no") > 1)
    return data.groupBy("file_name").agg(
        F.count_if(F.col("field_count") == len(I.REGISTER_FIELDS)).alias("kept"),
        F.count_if(F.col("field_count") != len(I.REGISTER_FIELDS)).alias("dropped"),
        F.count(F.lit(1)).alias("lines"),
    )


def load_register_seed(lines: DataFrame, out: str) -> DataFrame:
    """Replace the seed table with the register files; raise naming every file
    whose header differs from the declared columns."""
    seed = I.load_register_seed(lines, strict=True)
    seed.write.mode("overwrite").parquet(out)
    return lines.sparkSession.read.parquet(out)


def load_company_register(lines: DataFrame, out: str) -> DataFrame:
    """Append typed company rows to the company table, by column name."""
    I.append_company_register(I.load_company_register(lines), out)
    return lines.sparkSession.read.parquet(out)


def validate_notice_export(raw: DataFrame, out: str) -> DataFrame:
    """Write one CSV snapshot per export date and return the per-file report
    of rejected rows (count and the first five)."""
    I.write_notice_snapshots(I.validate_notice_export(raw), out)
    return I.validation_rejects(raw)


def load_bronze(exports: DataFrame, tables: Tables, run_date: dt.date) -> DataFrame:
    """Load the latest delivery of every file into bronze, replacing only those
    files' partitions, and return the load log stamped with ``run_date``."""
    path = new_folder(tables.base, "bronze")
    I.write_bronze(I.load_bronze_notices(exports), path)
    loaded = {("bronze", r.source_file): None for r in latest_deliveries(exports).select("source_file").collect()}
    tables.switch(loaded | tables.parts_under("bronze", path))
    return I.bronze_load_log(exports, run_date)


def build_silver(tables: Tables) -> DataFrame:
    """Replace silver with what bronze holds now, and return it."""
    tables.switch({"silver": tables.write("silver", I.build_silver_notices(tables.read("bronze")))})
    return tables.read("silver")


def weekly_refresh(spark: SparkSession, exports: DataFrame, base: str, run_date: dt.date) -> DataFrame:
    """Bronze load, silver rebuild and the three silver tests, in one run.

    The tables ``bronze`` and ``silver`` are kept under ``base``, and the load log is
    appended to ``base/load_log``.  Returns the test report; failing tests are reported, not raised.
    """
    tables = Tables(spark, base)
    load_bronze(exports, tables, run_date).write.mode("append").parquet(f"{base}/load_log")
    return I.silver_tests(build_silver(tables))


# The stored star's tables that follow the exports, with their natural keys.
STAR_KEYS = {
    "dim_companies": ["registry_code", "valid_from"],
    "dim_legal": ["legal_form", "legal_form_subtype"],
    "dim_status": ["status_code"],
    "dim_activity": ["activity_area", "activity_type", "additional_info"],
    "fact_companies": ["registry_code"],
    "fact_mtr": ["mtr_registry_code"],
}


def refresh_star(star: Star, base: str) -> DataFrame:
    """Replace the star kept under ``base`` and return the row count of every table.

    All tables switch together at the end, so a run that stops before leaves the earlier star.
    """
    tables = Tables(star.exports.sparkSession, base)
    places = write_star(star, tables)
    tables.switch(places)
    return tables.counts([p if isinstance(p, str) else p[0] for p in places])


def write_star(star: Star, tables: Tables) -> dict:
    """Write all five dimensions and both facts in one run, plus the notices and
    register rows the build rejected, and return the folders to switch to.

    Legal forms, statuses and activities keep their members and only grow; the other
    tables are replaced.  Ids are computed from natural keys, so whatever stays keeps its id.

    The per-snapshot register states feed several tables, so they are written first and
    read back: every later table starts from stored data, and a lost executor never sends
    the run back to the raw exports.  The facts are built from the stored company dimension.
    """
    spark, run = tables.spark, new_folder(tables.base, "_staging")
    star.__dict__["register_states"] = store_states(star.register_states, f"{run}/register_states")
    places: dict = {name: tables.write(name, rows) for name, rows in (
        ("dim_companies", star.dim_companies), ("dim_companies_conflicts", star.company_conflicts)
    )}
    star.__dict__["_versions"] = tuple(spark.read.parquet(path) for path in places.values())
    # A few rows, so the register is read once for both dimensions.
    values = _stored(member_rows(star.cleaned_register), f"{run}/register_members")
    for name, members in (("dim_legal", legal_members(values)), ("dim_status", status_members(values))):
        places[name, run.rsplit("/", 1)[1]] = tables.new_members(name, members, STAR_KEYS[name])
    places["dim_date"] = tables.write("dim_date", star.dim_date())
    if not impossible_calendar_days(spark.read.parquet(places["dim_date"])).isEmpty():
        raise ValueError("the calendar dimension holds days out of range")
    places["fact_companies"] = tables.write("fact_companies", star.fact_companies)
    return places | write_notices(star, tables)


def write_notices(star: Star, tables: Tables) -> dict:
    """Write the star's tables that follow the notice exports: activities, the notice fact and
    the rejected notices.  Returns the folders to switch to.

    The latest listings and the accepted ones among them are written first and read back.
    Spellings of areas and companies with very many notices are then looked for in these, not
    in all exports.
    """
    run = new_folder(tables.base, "_staging")
    star.__dict__["listings"] = _stored(star.listings, f"{run}/listings")
    star.__dict__["notice_candidates"] = _stored(notice_candidates(star.dated_notices), f"{run}/notice_candidates")
    star.__dict__["_facts"] = notice_facts(star.notice_candidates, star.dim_companies)
    return {
        ("dim_activity", run.rsplit("/", 1)[1]): tables.new_members("dim_activity", star.dim_activity, STAR_KEYS["dim_activity"]),
        "fact_mtr": tables.write("fact_mtr", star.fact_mtr),
        "fact_mtr_rejects": tables.write("fact_mtr_rejects", star.notice_rejects),
    }


def grow_dimension(star: Star, name: str, tables: Tables) -> DataFrame:
    """Append to an insert-only dimension the members it lacks, and return it."""
    path = tables.new_members(name, star.table(name), STAR_KEYS[name])
    tables.switch({(name, path.rsplit("/", 1)[1]): path})
    return tables.read(name)


def build_dim_companies(star: Star, tables: Tables) -> DataFrame:
    """Replace the company dimension and the list of conflicting snapshots that it leaves out."""
    star.__dict__["register_states"] = store_states(star.register_states, new_folder(tables.base, "_staging"))
    tables.switch({
        "dim_companies": tables.write("dim_companies", star.dim_companies),
        "dim_companies_conflicts": tables.write("dim_companies_conflicts", star.company_conflicts),
    })
    return tables.read("dim_companies")


def build_fact_mtr(star: Star, tables: Tables) -> DataFrame:
    """Replace the notice fact and the list of notices it rejects, each with a reason."""
    star.__dict__["listings"] = _stored(star.listings, new_folder(tables.base, "_staging"))
    tables.switch({
        "fact_mtr": tables.write("fact_mtr", star.fact_mtr), "fact_mtr_rejects": tables.write("fact_mtr_rejects", star.notice_rejects),
    })
    return tables.read("fact_mtr")


def append_new_members(members: DataFrame, path: str, natural_key: list[str]) -> DataFrame:
    """Append to an insert-only dimension the members whose natural key it
    lacks (NULLs equal), and return the dimension.

    Existing members are never rewritten, so their ids stay as they are; an
    anti join against the stored keys picks the new ones.
    """
    spark = members.sparkSession
    try:
        stored = spark.read.parquet(path).select(*natural_key)
    except Exception as err:
        if "PATH_NOT_FOUND" not in str(err) and "does not exist" not in str(err):
            raise
        stored = None
    fresh = members
    if stored is not None:
        on = [members[k].eqNullSafe(stored[k]) for k in natural_key]
        fresh = members.join(stored, on, "left_anti")
    fresh.write.mode("append").parquet(path)
    return spark.read.parquet(path)


def star_keys(tables: Tables) -> DataFrame:
    """``table_name, key``: a digest of the natural key of every row that the stored star holds."""
    found = [
        tables.read(name).select(
            F.lit(name).alias("table_name"), F.sha2(F.to_json(F.struct(*keys)), 256).alias("key")
        )
        for name, keys in STAR_KEYS.items()
    ]
    return reduce(DataFrame.unionByName, found)


def refresh_stored_star(star: Star, base: str, report: str) -> DataFrame:
    """Refresh the star stored under ``base`` and count, per table, the keys before
    and after, those added and those removed.

    ``report`` is a new folder; the keys held before are kept there.
    """
    spark = star.exports.sparkSession
    star_keys(Tables(spark, base)).write.parquet(f"{report}/keys_before")
    refresh_star(star, base)
    before = spark.read.parquet(f"{report}/keys_before").withColumns({"old": F.lit(1), "new": F.lit(0)})
    after = star_keys(Tables(spark, base)).withColumns({"old": F.lit(0), "new": F.lit(1)})
    keys = before.unionByName(after).groupBy("table_name", "key").agg(F.max("old").alias("old"), F.max("new").alias("new"))
    counts = keys.groupBy("table_name").agg(
        F.sum("old").alias("first_count"), F.sum("new").alias("final_count"),
        F.count_if(F.col("old") < F.col("new")).alias("added_count"),
        F.count_if(F.col("old") > F.col("new")).alias("removed_count"),
    )
    names = spark.range(1).select(F.explode(F.array(*map(F.lit, STAR_KEYS))).alias("table_name"))
    return names.join(counts, "table_name", "left").na.fill(0)


def _stored(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def write_notice_history(history: DataFrame, path: str) -> DataFrame:
    """Replace the stored notice history and return it."""
    return _stored(history, path)


def snapshot_exports(raw: DataFrame, base: str) -> DataFrame:
    """Validate raw notice files into ``base/snapshots`` and return these as export rows.

    Files without a date in their name are refused.  Rejected rows go to
    ``base/rejected_notice_rows`` and overlong lines to ``base/rejected_notice_lines``.
    """
    cells = _stored(I.notice_line_cells(raw), f"{base}/notice_cells")
    _stored(I.cell_rejects(cells).withColumn("reason", F.lit("no registry code")), f"{base}/rejected_notice_rows")
    _stored(I.raw_notice_line_rejects(raw).withColumn("reason", F.lit("too many fields")), f"{base}/rejected_notice_lines")
    dated = I.file_day("file_name") != ""
    I.write_notice_snapshots(cells.where(dated & F.col("registrikood").isNotNull()), f"{base}/snapshots")
    names = raw.where(dated).select(I.snapshot_name(F.col("file_name")).alias("snapshot")).distinct()
    loaded = read_notice_snapshots(raw.sparkSession, f"{base}/snapshots").join(F.broadcast(names), "snapshot", "left_semi")
    return loaded.select(
        F.col("snapshot").alias("source_file"), I.file_day("snapshot").cast("date").alias("export_date"), *NOTICE_FIELDS
    )


def raw_files_to_silver(raw: DataFrame, base: str, run_date: dt.date) -> DataFrame:
    """Take raw notice files through snapshots and bronze to silver, all under ``base``, and return silver.

    The results of silver's three tests go to ``base/silver_tests``.
    """
    exports = snapshot_exports(raw, base).withColumns(
        {"delivery": F.lit(1), "received_at": F.lit(run_date).cast("timestamp_ntz")}
    )
    _stored(weekly_refresh(raw.sparkSession, exports, base, run_date), f"{base}/silver_tests")
    return Tables(raw.sparkSession, base).read("silver")


def raw_files_to_star(lines: DataFrame, raw: DataFrame, earlier: Star, base: str) -> DataFrame:
    """Add raw register and notice files to the ``earlier`` data, write the star of all of it
    under ``base`` and return every notice with its company's name and its activity area.

    The raw files count as received last.  Rejected lines are written with a reason.
    """
    clean_register_export(lines, f"{base}/clean_register")
    _stored(I.register_line_rejects(lines).withColumn("reason", F.lit("not 17 fields")), f"{base}/rejected_register_lines")
    last = earlier.exports.agg(
        F.max("delivery").alias("delivery"), (F.max("received_at") + F.expr("interval 1 second")).cast("string").alias("at")
    ).first()
    received = F.lit(last["at"] or "1970-01-01").cast("timestamp_ntz").alias("received_at")
    exports = snapshot_exports(raw, base).select(
        "*", F.lit((last["delivery"] or 0) + 1).alias("delivery"), received
    )
    companies = I.clean_register_export(lines).where(I.file_day("file_name") != "").select(
        F.col("file_name").alias("source_file"), I.file_day("file_name").cast("date").alias("snapshot_date"), received, *REGISTER_FIELDS
    )
    star = Star(
        earlier.exports.select(exports.columns).unionByName(exports),
        earlier.register_rows.select(companies.columns).unionByName(companies),
    )
    refresh_star(star, f"{base}/star")
    notices = with_company_version(star.notice_candidates, star.dim_companies, "company_name", counted=star.company_codes)
    columns = [c for c in FACT_MTR_COLUMNS if not c.startswith("dim_")]
    return notices.where("dim_companies_id is not null").select(*columns[:2], "company_name", *columns[2:], "activity_area")
