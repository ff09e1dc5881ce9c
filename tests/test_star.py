"""Star schema: declared keys hold, planted violations are counted, and the
refresh job writes every table."""

from __future__ import annotations

from pyspark.sql import functions as F

from regstar import jobs
from regstar.plans.integrity import impossible_calendar_days, star_integrity_checks
from regstar.plans.notices import PAYLOAD, latest_listings
from regstar.plans.star import Star


def _checks(star):
    return {r.check_name: r.failures for r in star_integrity_checks(star.table).collect()}


def test_clean_star_has_no_violations(spark, small_dir):
    assert set(_checks(Star.from_tables(spark, small_dir)).values()) == {0}


def test_planted_violations_are_counted(spark, small_dir):
    star = Star.from_tables(spark, small_dir)
    dims = star.dim_companies
    first = dims.orderBy("registry_code", "valid_from").limit(1)
    # A made-up copy of one version, shifted by a day so that it overlaps the original.
    shifted = first.withColumn("valid_from", F.col("valid_from") + F.expr("INTERVAL 1 DAY"))
    star.__dict__["_versions"] = (dims.unionByName(first).unionByName(shifted), star.company_conflicts)
    checks = _checks(star)
    # The original, its exact copy and the shifted copy all carry one id.
    assert checks["pk_dim_companies"] == 3
    assert checks["scd_overlap"] >= 2
    assert checks["pk_fact_mtr"] == 0


def test_refresh_star_writes_all_tables(spark, small_dir, scratch_dir):
    star = Star.from_tables(spark, small_dir)
    counts = {r.table_name: r.row_count for r in jobs.refresh_star(star, f"{scratch_dir}/star").collect()}
    fresh = Star.from_tables(spark, small_dir)
    assert counts["fact_mtr"] == fresh.fact_mtr.count()
    assert counts["dim_companies"] == fresh.dim_companies.count()
    assert {*jobs.STAR_KEYS, "dim_date"} <= set(counts)


def test_each_check_counts_its_own_violations(spark):
    """A star of one row a table, then with one bad row planted for each check."""
    company = "id long, registry_code string, valid_from timestamp_ntz, valid_to timestamp_ntz"
    day = F.lit("2024-01-01").cast("timestamp_ntz")
    tables = {
        "fact_mtr": spark.sql("select 'N1' mtr_registry_code, 1L dim_companies_id, 1L dim_activity_id"),
        "fact_companies": spark.sql("select 1L fact_company_id, 1L dim_companies_id, 1L dim_legal_form_id, 1L dim_status_id"),
        "dim_companies": spark.createDataFrame([(1, "10", None, None)], company).withColumn("valid_from", day),
    } | {name: spark.sql("select 1L id") for name in ("dim_legal", "dim_status", "dim_date", "dim_activity")}

    def violations(changed):
        found = {r.check_name: r.failures for r in star_integrity_checks((tables | changed).get).collect()}
        assert len(found) == 14
        return {check: n for check, n in found.items() if n}

    assert violations({}) == {}
    keys = {"fact_mtr": "mtr_registry_code", "fact_companies": "fact_company_id"}
    for name, table in tables.items():
        key = keys.get(name, "id")
        overlap = {"scd_overlap": 2} if name == "dim_companies" else {}
        assert violations({name: table.union(table)}) == {f"pk_{name}": 2} | overlap
        if name in keys:
            lost = table.withColumn(key, F.lit(None).cast(table.schema[key].dataType))
            assert violations({name: lost}) == {f"pk_{name}": 1}
    for name, column, check in [
        ("fact_mtr", "dim_companies_id", "fk_fact_mtr_company"), ("fact_mtr", "dim_activity_id", "fk_fact_mtr_activity"),
        ("fact_companies", "dim_companies_id", "fk_fact_companies_company"), ("fact_companies", "dim_legal_form_id", "fk_fact_companies_legal"),
        ("fact_companies", "dim_status_id", "fk_fact_companies_status"),
    ]:
        for value in (7, None):
            assert violations({name: tables[name].withColumn(column, F.lit(value).cast("long"))}) == {check: 1}
    nameless = tables["dim_companies"].withColumn("registry_code", F.lit(None).cast("string"))
    assert violations({"dim_companies": nameless}) == {"not_null_registry_code": 1}


def test_days_out_of_range_are_found(spark):
    days = spark.sql("select * from values (1, 2024, 1, 31), (2, 1899, 1, 1), (3, 2024, 13, 1), (4, 2024, 1, 0), (5, null, 1, 1) t(id, year, month, day)")
    assert sorted(r.id for r in impossible_calendar_days(days).collect()) == [2, 3, 4, 5]


def test_known_companies_need_no_versions(spark, small_dir):
    star = Star.from_tables(spark, small_dir)
    codes = star.cleaned_register.select("registry_code").distinct()
    known = star.of_known_companies(codes)
    assert "Window" not in known._jdf.queryExecution().optimizedPlan().toString()
    assert sorted(r[0] for r in known.collect()) == sorted(r[0] for r in star.dim_companies.select("registry_code").distinct().collect())


def test_only_latest_listings_are_compared(spark):
    """Made-up listings: the sort that compares rows comes after the choice of dates."""
    fields = ", ".join(f"{c} string" for c in PAYLOAD)
    cells = ("A", "10", None, None, "x", "y", None, None)
    rows = [("N1", 1, *cells), ("N1", 2, *cells), ("N2", 1, *cells), ("N2", 2, *cells), ("N2", 2, "B", *cells[1:]), ("N3", 1, *cells), (None, 2, *cells)]
    listed = spark.createDataFrame(rows, f"number string, day int, {fields}").withColumn("export_date", F.date_add(F.lit("2024-01-01"), "day"))
    found = latest_listings(listed.repartition(3))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert {(r.number, r.export_date.day, r.is_conflict) for r in found.collect()} == {("N1", 3, False), ("N2", 3, True), ("N3", 2, False), (None, 3, False)}
    assert 0 < plan.index("SortAggregate") < plan.index("ShuffledHashJoin") and "Sort" not in plan[plan.index("ShuffledHashJoin") :]
