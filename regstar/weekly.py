"""Weekly runs over delivered notice exports: catching up after a stop, and taking a file back."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from regstar import jobs
from regstar.functions.text import is_missing
from regstar.operators.joins import spread_join
from regstar.plans import ingest as I
from regstar.plans.star import Star
from regstar.tables import Tables

STEPS = ("bronze", "silver", "tests")
STEP_FIELDS = "source_file string, delivery int, step string, counts map<string,bigint>"
RUN_FIELDS = (
    "run_no int, source_file string, delivery int, rejected_count bigint, bronze_count bigint, "
    "silver_count bigint, duplicate_code_count bigint"
)


def _finished(tables: Tables) -> dict[tuple[str, int, str], dict]:
    """The logged steps with their counts: three rows for every delivered file."""
    try:
        log = tables.spark.read.schema(STEP_FIELDS).parquet(f"{tables.base}/_steps").collect()
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return {}
        raise
    return {(r.source_file, r.delivery, r.step): r.counts for r in log}


def _run_step(step: str, exports: DataFrame, source_file: str, delivery: int, tables: Tables) -> dict:
    """Run one step and return what it counted; rows are counted while they are written."""
    seen = Observation()
    if step == "bronze":
        rows = exports.where((F.col("source_file") == source_file) & (F.col("delivery") == delivery))
        missing = is_missing("registrikood")
        counted = rows.observe(seen, F.count_if(missing).alias("rejected"), F.count_if(~missing).alias("kept"))
        path = tables.write("bronze", I.bronze_rows(counted).sortWithinPartitions("registrikood"))
        tables.switch({("bronze", source_file): path})
        return seen.get
    if step == "silver":
        silver = I.build_silver_notices(tables.read("bronze")).observe(seen, F.count(F.lit(1)).alias("rows"))
        tables.switch({"silver": tables.write("silver", silver)})
        return seen.get
    return {r.test_name: r.failures for r in I.silver_tests(tables.read("silver")).collect()}


def catch_up(exports: DataFrame, tables: Tables, max_steps: int | None = None) -> DataFrame:
    """Run every weekly run not yet done, one for each delivered file in arrival order.

    A run loads its delivery into bronze in place of the file's earlier rows, rebuilds
    silver and tests it; failing tests don't end the chain.  Every finished step is
    logged, so after a stop only the others run.  ``max_steps`` ends a sitting early.
    Returns the log of complete runs: the delivery's rows without a registry code, all rows
    of bronze and silver after the run, and the codes that silver holds twice or more.
    """
    arrived = exports.groupBy("source_file", "delivery").agg(F.max("received_at").alias("received_at"))
    done, ran, runs, current = _finished(tables), 0, [], {}
    for run_no, d in enumerate(arrived.orderBy("received_at", "source_file", "delivery").collect(), start=1):
        for step in STEPS:
            key = (d.source_file, d.delivery, step)
            if key in done:
                continue
            if ran == max_steps:
                return tables.spark.createDataFrame(runs, RUN_FIELDS)
            done[key] = _run_step(step, exports, d.source_file, d.delivery, tables)
            tables.spark.createDataFrame([(*key, done[key])], STEP_FIELDS).write.mode("append").parquet(f"{tables.base}/_steps")
            ran += 1
        bronze, silver, tests = (done[d.source_file, d.delivery, step] for step in STEPS)
        current[d.source_file] = bronze["kept"]
        runs.append((run_no, d.source_file, d.delivery, bronze["rejected"], sum(current.values()), silver["rows"], tests["unique_registrikood"]))
    return tables.spark.createDataFrame(runs, RUN_FIELDS)


def _notices(tables: Tables) -> DataFrame:
    """Every stored notice with the values that a reader sees, ids left out."""
    members = tables.read("dim_activity").withColumnRenamed("id", "dim_activity_id")
    seen = ["registry_code", "valid_from", "valid_to", "end_kind"]
    activity = ["activity_area", "activity_type", "additional_info"]
    notices = spread_join(tables.read("fact_mtr").select("mtr_registry_code", *seen, "dim_activity_id"), members, "dim_activity_id")
    return notices.select("mtr_registry_code", F.struct(*seen).alias("notice"), F.struct(*activity).alias("activity"))


def withdraw_export(star: Star, source_file: str, tables: Tables) -> DataFrame:
    """Take every delivery of a notice file back out of bronze, silver and the stored star.

    ``star`` is over all delivered data.  Other files' rows in bronze stay where they are,
    activity members stay, and so do all ids.  Company tables follow the register alone, so
    they stay as stored.  All tables switch at the end, together.
    Returns the notices that this ``removed``, ``added`` or ``changed``, with their values
    afterwards, or those before for removed ones.  A file that was never delivered changes nothing.
    """
    before = _notices(tables)
    if source_file in tables.parts("bronze"):
        rest = Star(star.exports.where(F.col("source_file") != source_file), star.register_rows)
        rest.__dict__["_versions"] = tables.read("dim_companies"), tables.read("dim_companies_conflicts")
        silver = I.build_silver_notices(tables.read("bronze").where(F.col("allikas") != source_file))
        before.write.parquet(place := jobs.new_folder(tables.base, "_notices_before"))
        before = tables.spark.read.parquet(place)
        tables.switch({("bronze", source_file): None, "silver": tables.write("silver", silver)} | jobs.write_notices(rest, tables))
    old, new = before.toDF("mtr_registry_code", "old", "old_activity"), _notices(tables).toDF("mtr_registry_code", "new", "new_activity")
    same = F.col("old").eqNullSafe(F.col("new")) & F.col("old_activity").eqNullSafe(F.col("new_activity"))
    change = F.when(F.col("new").isNull(), "removed").when(F.col("old").isNull(), "added").otherwise("changed")
    differing = old.join(new, "mtr_registry_code", "full").where(~same)
    return differing.select("mtr_registry_code", change.alias("change"), F.coalesce("new", "old").alias("n")).select("mtr_registry_code", "change", "n.*")
