"""The company dimension and the notice fact, rebuilt row by row in Python
from the delivered tables and compared with the Spark plans."""

from __future__ import annotations

import datetime as dt
import unicodedata

import pandas as pd
import pytest

from regstar.plans.star import Star
from tests import brute

TRACKED = ["nimi", "kmkr_nr", "ettevotja_esmakande_kpv", "ads_normaliseeritud_taisaadress",
           "indeks_ettevotja_aadressis", "ads_adr_id"]
FIELDS = ["number", "ettevotja_nimi", "registrikood", "kehtivuse_algus", "kehtivuse_lopp", "kehtiv",
          "tegevusala", "tegevusala_liik", "lisainfo"]


def _clean(v):
    if v is None or isinstance(v, float):
        return None
    s = v.replace('"', "").strip()
    return s or None


def _midnight(d):
    return None if d is None else dt.datetime(d.year, d.month, d.day)


def _versions(reg: pd.DataFrame) -> dict:
    """code -> list of (valid_from, valid_to, attrs) from the dimension rules."""
    per: dict = {}
    for r in reg.itertuples(index=False):
        code = _clean(r.ariregistri_kood)
        if code is None:
            continue
        attrs = [_clean(getattr(r, c)) for c in TRACKED]
        attrs[2] = _midnight(brute.date_text(attrs[2]))
        per.setdefault(code, {}).setdefault(r.snapshot_date, set()).add(tuple(attrs))
    out = {}
    for code, snaps in per.items():
        starts = []
        prev = None
        for day in sorted(snaps):
            if len(snaps[day]) != 1:
                continue
            (attrs,) = snaps[day]
            if prev is None or attrs != prev:
                starts.append((_midnight(day), attrs))
            prev = attrs
        out[code] = [(s, starts[i + 1][0] if i + 1 < len(starts) else None, a) for i, (s, a) in enumerate(starts)]
    return out


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def built(request, spark, data_root):
    d = f"{data_root}/{request.param}"
    return Star.from_tables(spark, d), pd.read_parquet(f"{d}/register_rows.parquet"), \
        pd.read_parquet(f"{d}/mtr_export_rows.parquet")


def test_dim_companies(built):
    star, reg, _ = built
    expected = sorted(
        (code, s, e, *a) for code, vs in _versions(reg).items() for s, e, a in vs
    )
    got = sorted(
        (r.registry_code, r.valid_from, r.valid_to, r.company_name, r.vat_code, r.initial_registration_date,
         r.normalized_address, r.postal_code, r.adr_id)
        for r in star.dim_companies.collect()
    )
    assert got == expected


def _area(v):
    if v is None or isinstance(v, float):
        return None
    s = unicodedata.normalize("NFC", v).strip().lower()
    return s or None


def test_fact_mtr(built):
    star, reg, ex = built
    versions = _versions(reg)
    last = ex.sort_values("received_at").groupby("source_file").tail(1)[["source_file", "delivery"]]
    cur = ex.merge(last, on=["source_file", "delivery"])
    cur = cur[~cur["registrikood"].map(brute.missing)]
    expected = {}
    for number, g in cur.groupby("number"):
        newest = g[g.export_date == g.export_date.max()]
        rows = {tuple(None if isinstance(v, float) else v for v in r) for r in newest[FIELDS].itertuples(index=False)}
        if len(rows) != 1:
            continue
        (row,) = rows
        code = row[2].strip()
        if code not in versions or not versions[code]:
            continue
        start = brute.date_text(row[3])
        kind = brute.end_kind(row[4])
        end = brute.date_text(row[4].strip().lower()) if kind == "dated" else None
        vs = versions[code]
        at = _midnight(start)
        chosen = [v for v in vs if at is not None and v[0] <= at]
        version = chosen[-1] if chosen else vs[0]
        expected[number] = (code, version[0], start, end, kind, _area(row[6]))
    dims = {r.id: r.valid_from for r in star.dim_companies.collect()}
    got = {
        r.mtr_registry_code: (r.registry_code, dims[r.dim_companies_id], r.valid_from, r.valid_to, r.end_kind,
                              r.activity_area)
        for r in star.fact_mtr_wide.collect()
    }
    assert got == expected


def test_stored_company_states_hold_each_agreeing_value_once(spark, tmp_path):
    from regstar.plans.register import TRACKED_ATTRIBUTES, snapshot_states, store_states

    day = dt.date(2024, 6, 30)
    texts = [*TRACKED_ATTRIBUTES, "legal_form", "legal_form_subtype", "status_code", "asukoha_ehak_tekstina"]
    rows = [
        ("1", day, *["a"] * 10), ("1", day, *["a"] * 10),
        ("2", day, *["a"] * 6, "OÜ", None, "R", "x"), ("2", day, *["b"] * 6, "OÜ", None, "L", "x"),
        ("3", day, *[None] * 10), ("3", day, None, "v", *[None] * 8),
    ]
    cleaned = spark.createDataFrame(rows, "registry_code string, snapshot_date date, " + ", ".join(f"{c} string" for c in texts))
    states = snapshot_states(cleaned)
    read = store_states(states, f"{tmp_path}/states")
    assert sorted(read.collect()) == sorted(states.select(read.columns).collect())
    written = spark.read.parquet(f"{tmp_path}/states").orderBy("registry_code")
    kept = written.selectExpr("attrs_hi is not null", "legal_hi is not null", "place_hi is not null").collect()
    assert [tuple(r) for r in kept] == [(False, False, False), (True, True, False), (True, False, False)]
