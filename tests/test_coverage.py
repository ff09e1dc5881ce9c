"""KPI slices, activity periods and company documents against plain Python."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from itertools import combinations

import pytest

from regstar import api
from regstar.plans.star import Star

DAY = dt.date(2024, 10, 1)


@pytest.fixture(scope="module")
def stored(spark, odd_dir):
    star = Star.from_tables(spark, odd_dir)
    areas = {r.id: r for r in star.dim_activity.collect()}
    notices = [(r, areas[r.dim_activity_id]) for r in star.fact_mtr.collect()]
    return star, notices


def test_slices_count_each_company_once(spark, odd_dir, stored):
    star, notices = stored
    county = {r.registry_code: r.county for r in star.counties.collect()}
    legal = {r.registry_code: r.legal_form for r in star.fact_companies_wide.collect()}
    groups = defaultdict(list)
    for n, activity in notices:
        values = {"county": county.get(n.registry_code), "legal_form": legal.get(n.registry_code), "activity_area": activity.activity_area}
        expired = n.end_kind == "dated" and n.valid_to < DAY
        for size in range(4):
            for chosen in combinations(values, size):
                groups[",".join(chosen), *(v if c in chosen else None for c, v in values.items())].append((n.registry_code, expired))
    expected = {}
    for key, found in groups.items():
        companies, late = {c for c, _ in found}, {c for c, expired in found if expired}
        expected[key] = (len(found), len(companies), pytest.approx(len(found) / len(companies)), pytest.approx(100 * len(late) / len(companies)))
    got = api.kpis_by_slice(spark, odd_dir).collect()
    assert len(got) == len(expected) and {tuple(r)[:4]: tuple(r)[4:] for r in got} == expected
