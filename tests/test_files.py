"""File round trips: raw notice CSV files, dated snapshots, the clean register
CSV, and append-only dimension members."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from regstar import api, jobs
from regstar.plans import ingest
from regstar.plans.star import Star
from regstar.sources.exports import (
    NOTICE_FIELDS, SnapshotMissing, notice_raw_lines, read_clean_register_csv, read_notice_csv,
    read_notice_snapshot, register_lines,
)


def _key(row):
    return tuple("" if v is None else str(v) for v in row)


def test_notice_csv_reader(spark, small_dir, scratch_dir):
    raw = notice_raw_lines(spark, small_dir).orderBy("file_name", "line_no").collect()
    folder = f"{scratch_dir}/csv"
    os.makedirs(folder)
    by_file: dict = {}
    for r in raw:
        by_file.setdefault(r.file_name, []).append(bytes(r.raw))
    for name, lines in by_file.items():
        with open(f"{folder}/{name}", "wb") as out:
            # Records made up for the test: too many fields, the last one empty or not.
            long = [b"over-10;a;b;c;d;e;f;g;h;", b"over-11;a;b;c;d;e;f;g;h;i;j"]
            out.write(b"\n".join([*(line for line in lines if line), *long]) + b"\n")
    df = read_notice_csv(spark, folder)
    assert df.columns == [*NOTICE_FIELDS, "source_file"]
    plain = [r for r in raw if r.line_no > 1 and bytes(r.raw) and b'"' not in bytes(r.raw)
             and bytes(r.raw).count(b";") == 8]
    got = {(r.source_file, r.number, r.lisainfo or "") for r in df.collect()}
    assert not [g for g in got if g[1] and g[1].startswith("over-")]
    for r in plain:
        cells = bytes(r.raw).decode("cp1257").split(";")
        assert (r.file_name, cells[0], cells[8]) in got


def test_snapshot_round_trip(spark, small_dir, scratch_dir):
    out = f"{scratch_dir}/snapshots"
    # Start dates padded for the test: they are unknown dates and must stay so.
    valid = api.validate_notice_export(spark, small_dir).withColumn("kehtivuse_algus", F.concat(F.lit(" "), "kehtivuse_algus", F.lit("  ")))
    ingest.write_notice_snapshots(valid, out)
    day = valid.select(F.regexp_extract("file_name", r"(\d{4}-\d{2}-\d{2})", 1)).first()[0]
    snap = read_notice_snapshot(spark, out, day)
    expected = valid.where(F.col("file_name").contains(day))
    rows = [sorted((tuple(r) for r in df.select(*NOTICE_FIELDS).collect()), key=_key) for df in (snap, expected)]
    assert rows[0] == rows[1]
    with pytest.raises(SnapshotMissing):
        read_notice_snapshot(spark, out, "1999-01-01")


def test_seed_names_files_with_another_header(spark, small_dir):
    lines = register_lines(spark, small_dir).select("file_name", "line_no", "line")
    # A file made up for the test, with one column renamed.
    other = lines.withColumns({"file_name": F.lit("other.csv"), "line": F.regexp_replace("line", "^\"?nimi", "name")})
    with pytest.raises(ingest.HeaderMismatch, match="other.csv"):
        ingest.load_register_seed(lines.unionByName(other))
    kept = ingest.load_register_seed(lines.unionByName(other), strict=False)
    assert kept.count() == ingest.load_register_seed(lines).count() > 0


def test_clean_register_csv_round_trip(spark, small_dir, scratch_dir):
    lines = register_lines(spark, small_dir)
    out = f"{scratch_dir}/clean"
    report = jobs.clean_register_export(lines, out).collect()
    assert all(r.kept + r.dropped == r.lines for r in report)
    back = read_clean_register_csv(spark, out)
    clean = api.clean_register_export(spark, small_dir).drop("line_no")
    cols = [c for c in clean.columns]
    got = sorted((tuple(r) for r in back.select(*cols).fillna("").collect()), key=_key)
    expected = sorted((tuple(r) for r in clean.select(*cols).collect()), key=_key)
    assert got == expected


def test_insert_only_members(spark, odd_dir, scratch_dir):
    members = Star.from_tables(spark, odd_dir).dim_legal
    path = f"{scratch_dir}/dim_legal"
    first = members.orderBy("legal_form", "legal_form_subtype").limit(3)
    jobs.append_new_members(first, path, ["legal_form", "legal_form_subtype"])
    dim = jobs.append_new_members(members, path, ["legal_form", "legal_form_subtype"])
    again = jobs.append_new_members(members, path, ["legal_form", "legal_form_subtype"])
    assert sorted(map(_key, dim.collect())) == sorted(map(_key, members.collect()))
    assert again.count() == members.count()


def test_a_larger_bronze_load_has_more_tasks_not_larger_ones(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(ingest, "ROWS_PER_TASK", 500, raising=False)
    # One company holds most of the made-up notices.
    company = F.when(F.col("id") % 4 == 0, F.col("id")).otherwise(7).cast("string")
    day = F.lit(None).cast("date")
    bronze = spark.range(6_000).select(
        company.alias("registrikood"), F.concat(F.lit("area "), "id").alias("tegevusala"), day.alias("alguskuupaev"),
        day.alias("loppkuupaev"), F.lit("aktiivne").alias("staatus"), F.lit("a.csv").alias("allikas"),
    )
    ingest.write_bronze(bronze, f"{scratch_dir}/bronze")
    stored = spark.read.parquet(f"{scratch_dir}/bronze").select(*bronze.columns)
    assert stored.exceptAll(bronze).isEmpty() and stored.count() == 6_000
    sizes = [r["count"] for r in stored.groupBy(F.input_file_name()).count().collect()]
    assert max(sizes) < 1_000
