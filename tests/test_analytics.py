"""Reports over the star checked against Python loops over the collected fact.

The notice fact itself is checked elsewhere; here each report is recomputed
row by row from it, so the report's grouping, windows and change-point
expansion are what is tested.
"""

from __future__ import annotations

import calendar
import datetime as dt
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest

from regstar.plans import analytics as A
from regstar.plans.star import Star

DAY = dt.date(2024, 10, 1)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def star_and_fact(request, spark, data_root):
    star = Star.from_tables(spark, f"{data_root}/{request.param}")
    return star, star.fact_mtr_wide.collect()


def _month_ends(first: dt.date, last: dt.date):
    y, m = first.year, first.month
    while True:
        d = dt.date(y, m, calendar.monthrange(y, m)[1])
        if d > last:
            return
        yield d
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)


def test_active_notices_monthly(star_and_fact):
    star, fact = star_and_fact
    expected = Counter()
    for d in _month_ends(dt.date(2020, 1, 31), dt.date(2024, 9, 30)):
        for r in fact:
            running = r.end_kind == "open" or (r.end_kind == "dated" and r.valid_to >= d)
            if r.valid_from is not None and r.valid_from <= d and running:
                expected[(d, r.activity_area)] += 1
    got = {(r.month_end, r.activity_area): r.active_count for r in A.active_notices_monthly(star).collect()}
    assert got == dict(expected)


def _pct(a: int, b: int):
    if b == 0:
        return None
    return float((Decimal(100 * a) / Decimal(b)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))


def test_company_kpis(star_and_fact):
    star, fact = star_and_fact
    by_code = defaultdict(list)
    for r in fact:
        by_code[r.registry_code].append(r)
    expired = {c for c, rs in by_code.items() if any(r.end_kind == "dated" and r.valid_to < DAY for r in rs)}

    def all_gone(rs):
        ends = [dt.date(9999, 12, 31) if r.end_kind == "open" else r.valid_to for r in rs
                if r.end_kind in ("open", "dated")]
        return bool(ends) and max(ends) < DAY

    assert A.terminated_companies(star, DAY).first()[0] == len(expired)
    assert A.expired_share(star, DAY).first()[0] == _pct(len(expired), len(by_code))
    assert A.all_expired_share(star, DAY).first()[0] == _pct(sum(all_gone(rs) for rs in by_code.values()),
                                                             len(by_code))
    multi = sum(1 for rs in by_code.values()
                if len(rs) > 1 and len({r.dim_activity_id for r in rs}) > 1)
    assert A.multi_sector_companies(star).first()[0] == multi
    areas = sum(1 for rs in by_code.values() if len(rs) > 1 and len({r.activity_area for r in rs if r.activity_area}) > 1)
    assert A.multi_area_companies(star).first()[0] == areas


def test_durations(star_and_fact):
    star, fact = star_and_fact
    both = [(r.valid_to - r.valid_from).days for r in fact if r.valid_from and r.valid_to]
    avg = A.avg_notice_duration(star).first()[0]
    if both:
        exact = (Decimal(sum(both)) / Decimal(len(both))).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
        assert avg == float(exact)
    per_area = defaultdict(list)
    for r in fact:
        if r.valid_from and r.valid_to:
            per_area[r.activity_area].append((r.valid_to - r.valid_from).days)
    got = {r.activity_area: (r.notice_count, r.min_days, r.max_days)
           for r in A.notice_duration_by_sector(star).collect()}
    assert got == {a: (len(v), min(v), max(v)) for a, v in per_area.items()}


def test_upcoming_expiries(star_and_fact):
    star, fact = star_and_fact
    soon = defaultdict(list)
    for r in fact:
        if r.end_kind == "dated" and DAY <= r.valid_to < DAY + dt.timedelta(days=90):
            soon[r.registry_code].append(r.valid_to)
    got = {r.registry_code: (r.expiring_count, r.first_expiry) for r in A.upcoming_expiries(star, DAY).collect()}
    assert got == {c: (len(v), min(v)) for c, v in soon.items()}
