"""Whole raw files through validation and cleaning into the stored tables."""

from __future__ import annotations

import csv
import datetime as dt
import os

from pyspark.sql import functions as F

from regstar import imports
from regstar.plans import ingest
from regstar.sources.exports import NOTICE_FIELDS, NOTICE_HEADER, REGISTER_FIELDS, read_notice_snapshots

LINE = "file_name string, line_no long, line string"


def write(path, header, rows):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="cp1257", newline="") as out:
        csv.writer(out, delimiter=";", lineterminator="\n").writerows([header, *rows])


def test_notice_files_with_breaks_in_cells(spark, scratch_dir):
    # Notices made up for the test.
    kept = [f"N{i}" for i in range(3)]
    rows = [[n, 'Õun "AÜ"', "12345678", "1.2.2024", "Tähtajatu", " aktiivne", "müük", "", f"rida\r\n;\r{n}\n"] for n in kept]
    rejected = [[f"R{i}", "x", code, "", "", "", "", "", "a\nb"] for i, code in enumerate(["", " ", "NA", "null", "\t", "", ""])]
    write(f"{scratch_dir}/raw/mtr_notices_2024-10-06_001.csv", NOTICE_HEADER, rows + rejected)
    found = imports.import_notice_files(spark, f"{scratch_dir}/raw", f"{scratch_dir}/out").orderBy("number").collect()
    expected = [("MTR_2024-10-06.csv", *(c or None for c in row)) for row in rows]
    assert [tuple(r) for r in found] == expected
    report = spark.read.parquet(f"{scratch_dir}/out/rejected_notice_rows").orderBy("sample_no").collect()
    assert [(r.rejected_count, r.number) for r in report] == [(7, f"R{i}") for i in range(5)]


def test_company_files_match_columns_by_name(spark, scratch_dir):
    # Companies made up for the test, in a file with its columns the other way round.
    values = {c: f" {c}\nx " for c in REGISTER_FIELDS} | {"ariregistri_kood": '"01234567"', "ettevotja_esmakande_kpv": "03.02.1999", "kmkr_nr": ""}
    header = REGISTER_FIELDS[::-1]
    write(f"{scratch_dir}/raw/companies.csv", header, [[values[c] for c in header], ["too", "short"]])
    out, table = f"{scratch_dir}/out", f"{scratch_dir}/companies"
    for run in (1, 2):
        (row,) = imports.import_company_files(spark, f"{scratch_dir}/raw", f"{out}{run}", table).collect()
        assert (row.ariregistri_kood, row.ettevotja_esmakande_kpv, row.kmkr_nr) == ("01234567", dt.date(1999, 2, 3), None)
        assert row.nimi == "nimi\nx" and row.source_file == "companies.csv"
        assert spark.read.parquet(table).count() == run
        assert spark.read.parquet(f"{out}{run}/rejected_register_lines").count() == 1


def test_company_rows_come_from_the_runs_own_table(spark, scratch_dir):
    # A company made up for the test.
    write(f"{scratch_dir}/raw/companies.csv", REGISTER_FIELDS, [[*"abcdefghijklmnopq"], ["too", "short"]])
    rows = imports.import_company_files(spark, f"{scratch_dir}/raw", f"{scratch_dir}/out")
    assert rows.count() == 1 and all("/out/companies/" in f for f in rows.inputFiles())


def test_stored_fields_are_not_split_again(spark, scratch_dir):
    lines = spark.createDataFrame([("a.csv", 1, ";".join(REGISTER_FIELDS)), ("a.csv", 2, ";" * 16)], LINE)
    ingest.register_fields(lines).write.parquet(f"{scratch_dir}/fields")
    fields = spark.read.parquet(f"{scratch_dir}/fields")
    for found in (ingest.named_register_cells(fields), ingest.register_line_rejects(fields)):
        assert "regexp_extract_all" not in found._jdf.queryExecution().optimizedPlan().toString()


def test_cells_follow_each_files_header(spark):
    # Companies made up for the test: b.csv names a column twice and lacks another, c.csv has no whole header, d.csv none.
    doubled = ["kmkr_nr", *REGISTER_FIELDS[1:]]
    data = [str(i) for i in range(17)]
    lines = [
        ("a.csv", 1, ";".join(REGISTER_FIELDS)), ("a.csv", 2, ";".join(data)), ("a.csv", 3, ";".join(data)), ("a.csv", 4, None),
        ("a.csv", 5, '"";' + " ;" * 15), ("b.csv", 1, ";".join(doubled)), ("b.csv", 2, ";".join(data)), ("b.csv", 3, ""),
        ("c.csv", 1, "nimi"), ("c.csv", 2, ";".join(data)), ("d.csv", 2, ";".join(data)), (None, 1, ";".join(REGISTER_FIELDS)), (None, 2, ";".join(data)),
    ]
    found = ingest.named_register_cells(spark.createDataFrame(lines, LINE)).orderBy("file_name", "line_no").collect()
    swapped = [None, *data[1:4], "0", *data[5:]]
    assert [tuple(r) for r in found] == [
        ("a.csv", 2, *data), ("a.csv", 3, *data), ("a.csv", 5, *[None] * 17), ("b.csv", 2, *swapped),
    ]


def test_snapshots_keep_breaks_quotes_and_spaces_in_every_cell(spark, scratch_dir):
    cells = [' a\rb', "c\n", "\r\nd", 'e"', ";,f ", '"g"', "h\\", "i\\n", "'j"]
    rows = spark.createDataFrame([("mtr_notices_2024-10-06_001.csv", i, *(cells[i:] + cells[:i])) for i in range(9)], ["file_name", "line_no", *NOTICE_FIELDS])
    ingest.write_notice_snapshots(rows, f"{scratch_dir}/snapshots")
    back = read_notice_snapshots(spark, f"{scratch_dir}/snapshots").select(*NOTICE_FIELDS)
    assert sorted(map(tuple, back.collect())) == sorted(tuple(r)[2:] for r in rows.collect())
    assert read_notice_snapshots(spark, f"{scratch_dir}/snapshots").where(F.col("snapshot") != "MTR_2024-10-06.csv").isEmpty()
