"""Jobs that go from raw files to stored tables, and the histories built over them."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from regstar import api, jobs
from regstar.plans import ingest as I
from regstar.plans.quality import recovered_registry_codes
from regstar.plans.star import Star
from regstar.sources.exports import NOTICE_FIELDS, notice_raw_lines, register_snapshots
from tests.brute import missing

QUOTE = '"'


def test_history_gives_back_every_export(spark, odd_dir):
    rows = Star.from_tables(spark, odd_dir).current_exports
    listed = defaultdict(set)
    for r in rows.select("export_date", *NOTICE_FIELDS).collect():
        listed[r[0]].add(tuple(r[1:]))
    history = [tuple(r) for r in api.build_notice_history(spark, odd_dir).collect()]
    for day, states in listed.items():
        assert Counter(r[:9] for r in history if r[9] <= day <= r[10]) == Counter(states)
    # Runs are as long as can be: none starts right after another of the same state ends.
    following = dict(zip(sorted(listed), sorted(listed)[1:]))
    starts = {r[:10] for r in history}
    assert not any((*r[:9], following.get(r[10])) in starts for r in history)


def test_codes_recovered_as_by_hand(spark, odd_dir):
    star = Star.from_tables(spark, odd_dir)
    # Half of the numbers lose their other listings, so that only a name can help.
    current = star.current_exports.where("registrikood is null or right(number, 1) in ('0', '2', '4', '6', '8')")
    rows = current.collect()
    register = register_snapshots(spark, odd_dir).collect()

    def clean(v):
        return (v or "").replace(QUOTE, "").strip() or None

    by_number, by_name = defaultdict(set), defaultdict(set)
    for r in rows:
        if not missing(r.registrikood):
            by_number[r.number].add(r.registrikood.strip())
    for r in register:
        if clean(r.nimi) and clean(r.ariregistri_kood):
            by_name[clean(r.nimi).lower()].add(clean(r.ariregistri_kood))
    expected = set()
    for r in rows:
        if missing(r.registrikood):
            name = clean(r.ettevotja_nimi)
            found = (None, None)
            if len(by_number[r.number]) == 1:
                found = (*by_number[r.number], "number")
            elif name and len(by_name[name.lower()]) == 1:
                found = (*by_name[name.lower()], "name")
            expected.add((r.source_file, r.number, name, *found))
    got = [tuple(r) for r in recovered_registry_codes(current, star.cleaned_register).collect()]
    assert len(got) == len(set(got)) and set(got) == expected
    assert {r[4] for r in got} == {None, "number", "name"}


def test_files_reach_silver_unchanged_by_the_snapshot(spark, odd_dir, scratch_dir):
    raw = notice_raw_lines(spark, odd_dir)
    # Made-up lines: spaces, quotes and separators in cells, and a file without a date.
    text = 'N1;" A, ""B"" \\ ";123; 01.01.2020;;aktiivne;  Ehitus, ""x"" ;;\nN2;B;124;01.01.2020;; aktiivne;x;;'
    made = [(-i, name, i + 2, line.encode("cp1257")) for name in ("mtr_2030-01-01.csv", "mtr.csv") for i, line in enumerate(text.split("\n"))]
    extra = spark.createDataFrame(made, "line_id long, file_name string, line_no int, raw binary")
    both = raw.select(extra.columns).unionByName(extra)
    def run():
        silver = jobs.raw_files_to_silver(both, scratch_dir, dt.date(2030, 1, 2))
        return Counter(tuple(r) for r in silver.select(*I.BRONZE_COLUMNS).collect())

    dated = I.validate_notice_export(both).where(I.file_day("file_name") != "")
    plain = I.build_silver_notices(I.bronze_rows(dated.withColumn("source_file", I.snapshot_name(F.col("file_name")))))
    first = run()
    assert first == Counter(tuple(r) for r in plain.collect())
    assert [r[0] for r in first if r[5] == "MTR_2030-01-01.csv"] == ["123"]
    assert run() == first
    assert spark.read.parquet(f"{scratch_dir}/silver_tests").count() == 3


def test_validation_splits_a_line_few_times(spark):
    """A filter on a cell must not repeat the costly split for each mention of the cell."""
    raw = spark.range(1, 2).selectExpr("'a.csv' as file_name", "id + 2 as line_no", "concat('N', id, ';Firma;123') as line")
    valid = I.validate_notice_export(raw)
    assert [(r.number, r.registrikood, r.lisainfo) for r in valid.collect()] == [("N1", "123", None)]
    assert valid._jdf.queryExecution().optimizedPlan().toString().count("regexp_extract_all") <= 4
