"""Reports on patterns and plausibility checked against Python loops over collected tables."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from regstar.operators.joins import lookup_join
from regstar.plans import analytics as A
from regstar.plans import history as H
from regstar.plans import patterns as P
from regstar.plans import quality as Q
from regstar.plans.star import Star
from tests import brute

DAY = dt.date(2024, 10, 1)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def star_and_fact(request, spark, data_root):
    star = Star.from_tables(spark, f"{data_root}/{request.param}")
    return star, star.fact_mtr_wide.collect()


def test_notice_survival(star_and_fact):
    star, fact = star_and_fact
    spans = defaultdict(list)
    for r in fact:
        if r.valid_from is None or r.valid_from > DAY or r.end_kind not in ("open", "dated"):
            continue
        if r.valid_to is not None and r.valid_to < r.valid_from:
            continue
        ended = r.valid_to is not None and r.valid_to < DAY
        spans[r.activity_area].append((((r.valid_to if ended else DAY) - r.valid_from).days, ended))
    expected = {}
    for area, lives in spans.items():
        left = 1.0
        for days in sorted({d for d, ended in lives if ended}):
            at_risk = sum(d >= days for d, _ in lives)
            gone = sum(d == days and ended for d, ended in lives)
            left *= 1 - gone / at_risk
            expected[area, days] = (at_risk, gone, pytest.approx(left))
    got = {(r[0], r[1]): tuple(r[2:]) for r in P.notice_survival(star, DAY).collect()}
    assert expected and got == expected


def test_activity_area_pairs(star_and_fact):
    star, fact = star_and_fact
    areas = defaultdict(set)
    for r in fact:
        if r.activity_area is not None:
            areas[r.registry_code].add(r.activity_area)
    single = Counter(a for held in areas.values() for a in held)
    pairs = Counter(p for held in areas.values() for p in combinations(sorted(held), 2))
    got = {(r.area_a, r.area_b): (r.company_count, r.lift) for r in P.activity_area_pairs(star).collect()}
    assert pairs and got == {
        (a, b): (n, pytest.approx(n * len(areas) / (single[a] * single[b]))) for (a, b), n in pairs.items()
    }


def test_company_notice_timeline(star_and_fact):
    current = star_and_fact[0].current_exports
    rows = current.collect()
    codes = {r.registrikood.strip() for r in rows if not brute.missing(r.registrikood)}
    numbers = defaultdict(set)
    for r in rows:
        start, kind = brute.date_text(r.kehtivuse_algus), brute.end_kind(r.kehtivuse_lopp)
        if brute.missing(r.registrikood) or start is None or start > r.export_date or kind == "unknown":
            continue
        if kind == "open" or brute.date_text(r.kehtivuse_lopp.strip()) >= r.export_date:
            numbers[r.registrikood.strip(), r.export_date].add(r.number)
    got = P.company_notice_timeline(current).collect()
    assert {(r.registry_code, r.export_date): r.notice_count for r in got} == {
        (c, d): len(numbers[c, d]) for c in codes for d in {r.export_date for r in rows}
    }
    assert all(r.activity_areas == sorted(set(r.activity_areas)) for r in got)
    assert all(r.notice_count or not r.activity_areas for r in got)


def test_county_churn(star_and_fact):
    cleaned = star_and_fact[0].cleaned_register
    named = defaultdict(lambda: defaultdict(set))
    for r in cleaned.select("snapshot_date", "registry_code", "asukoha_ehak_tekstina").collect():
        if r.registry_code is not None:
            _, comma, tail = (r.asukoha_ehak_tekstina or "").rpartition(",")
            named[r.snapshot_date][r.registry_code] |= {tail.strip()} if comma and tail.strip() else set()
    states = {d: {c: min(s) if len(s) == 1 else None for c, s in v.items()} for d, v in named.items()}
    expected = defaultdict(lambda: [0] * 5)
    for before, day in zip(sorted(states), sorted(states)[1:]):
        old, new = states[before], states[day]
        for c in old.keys() | new.keys():
            if c in new:
                row = expected[day, before, new[c]]
                row[0] += 1
                row[1] += c not in old
                row[3] += c in old and old[c] != new[c]
            if c in old:
                row = expected[day, before, old[c]]
                row[2] += c not in new
                row[4] += c in new and old[c] != new[c]
    got = {tuple(r[:3]): list(r[3:]) for r in H.county_churn(cleaned).collect()}
    assert expected and got == dict(expected)


def test_implausible_notice_dates(spark):
    # Notices and company versions made up for the test.
    notices = spark.createDataFrame(
        [("fine", "1", dt.date(2020, 1, 1), dt.date(2020, 1, 1)), ("early", "1", dt.date(1899, 12, 31), None),
         ("late", "1", dt.date(2021, 1, 1), dt.date(2101, 1, 1)), ("edge", "2", dt.date(1900, 1, 1), dt.date(2100, 12, 31)),
         ("back", "1", dt.date(2021, 1, 2), dt.date(2021, 1, 1)), ("none", "1", None, None),
         ("unknown company", "3", dt.date(1800, 1, 1), None)],
        "mtr_registry_code string, registry_code string, valid_from date, valid_to date",
    )
    versions = spark.createDataFrame(
        [("a", "1", dt.datetime(2024, 1, 1), dt.datetime(2020, 1, 1)), ("b", "2", dt.datetime(2024, 1, 1), None)],
        "id string, registry_code string, valid_from timestamp_ntz, initial_registration_date timestamp_ntz",
    )
    got = {(r.mtr_registry_code, r.problem) for r in Q.implausible_notice_dates(notices, versions).collect()}
    assert got == {("early", "outside_calendar"), ("early", "before_registration"), ("late", "outside_calendar"),
                   ("back", "end_before_start")}


def test_flatten_star(star_and_fact):
    star, fact = star_and_fact
    versions = {r.id: r for r in star.dim_companies.collect()}
    status = {r.status_code: r.status_name for r in star.dim_status.collect()}
    companies = {r.registry_code: r for r in star.fact_companies_wide.collect()}
    flat = A.flatten_star(star).collect()
    got = {r.mtr_registry_code: r for r in flat}
    assert len(flat) == len(fact) and got.keys() == {r.mtr_registry_code for r in fact}
    for r in fact:
        row, version, company = got[r.mtr_registry_code], versions[r.dim_companies_id], companies.get(r.registry_code)
        assert (row.company_name, row.vat_code) == (version.company_name, version.vat_code)
        assert row.activity_area == r.activity_area
        assert row.status_code == (company and company.status_code)
        assert row.status_name == (company and status[company.status_code])


def test_sector_reports_match_the_fact(star_and_fact):
    star, fact = star_and_fact
    county = {r.registry_code: r.county for r in star.counties.collect()}
    for report, key in [
        (A.sector_trends, lambda r: (r.activity_area, r.valid_from and r.valid_from.year)),
        (A.regional_activity, lambda r: (county.get(r.registry_code), r.activity_area)),
        (A.regional_trends, lambda r: (county.get(r.registry_code), r.valid_from and r.valid_from.year)),
    ]:
        codes = defaultdict(list)
        for r in fact:
            codes[key(r)].append(r.registry_code)
        got = {(r[0], r[1]): (r.notice_count, r.company_count) for r in report(star).collect()}
        assert got == {k: (len(v), len(set(v))) for k, v in codes.items()}


def test_same_year_registration(star_and_fact):
    star, fact = star_and_fact
    years = {r.id: r.initial_registration_date and r.initial_registration_date.year for r in star.dim_companies.collect()}
    hits = {r.registry_code for r in fact if r.valid_from and years[r.dim_companies_id] == r.valid_from.year}
    assert A.same_year_registration(star).first()[0] == len(hits)


def test_lookup_is_broadcast_only_within_its_bounds(spark):
    big = spark.range(100).select((F.col("id") % 3).cast("string").alias("k"))
    small = spark.createDataFrame([("0", "x" * 50), ("1", None)], "k string, v string")
    for bounds in [{}, {"max_rows": 1}, {"max_bytes": 10}]:
        joined = lookup_join(big, small, "k", "left", **bounds)
        assert joined.count() == 100
        hinted = "strategy=broadcast" in joined._jdf.queryExecution().logical().toString()
        assert hinted == (not bounds)
