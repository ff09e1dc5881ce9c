"""Reports over a small star, worked out again in plain Python."""

from __future__ import annotations

import datetime as dt
import statistics
import unicodedata
from collections import Counter, defaultdict

import pytest

from regstar import api
from regstar.plans.quality import TEXT_LIMITS
from regstar.plans.star import Star
from regstar.sources.exports import NOTICE_FIELDS, REGISTER_FIELDS
from tests.brute import date_text, missing, split_line

DAY = dt.date(2024, 10, 1)


def clean(value):
    return (value or "").replace('"', "").strip() or None


def rows(df, *columns):
    return Counter(tuple(r) for r in (df.select(*columns) if columns else df).collect())


class Data:
    """The raw register, the current notice rows and the star's notices, in plain Python."""

    def __init__(self, spark, folder):
        self.star = Star.from_tables(spark, folder)
        self.register = [
            {c: clean(r[c]) for c in REGISTER_FIELDS} | {"day": r.snapshot_date} for r in self.star.register_rows.collect()
        ]
        self.register = [r for r in self.register if r["ariregistri_kood"]]
        self.current = self.star.current_exports.collect()
        areas = {r.id: r for r in self.star.dim_activity.collect()}
        self.notices = [r.asDict() | {"area": areas[r.dim_activity_id].activity_area} for r in self.star.fact_mtr.collect()]
        self.versions = sorted(self.star.dim_companies.collect(), key=lambda v: v.valid_from)
        self.of = defaultdict(list)
        for n in self.notices:
            self.of[n["registry_code"]].append(n)

    def latest(self, *fields):
        """Each company's values from its last snapshot whose rows agree on them."""
        seen = defaultdict(lambda: defaultdict(set))
        for r in self.register:
            seen[r["ariregistri_kood"]][r["day"]].add(tuple(r[f] for f in fields))
        agreeing = {code: [d for d, values in days.items() if len(values) == 1] for code, days in seen.items()}
        return {code: next(iter(seen[code][max(days)])) for code, days in agreeing.items() if days}

    def companies(self):
        """Legal form, subtype, status and county of every company in the company fact."""
        known = {v.registry_code for v in self.versions}
        places = self.latest("asukoha_ehak_tekstina")
        for code, (form, subtype, status) in self.latest("ettevotja_oiguslik_vorm", "ettevotja_oigusliku_vormi_alaliik", "ettevotja_staatus").items():
            if code in known and form and status:
                place = places.get(code, (None,))[0] or ""
                yield code, form, subtype, status, (place.rsplit(",", 1)[1].strip() or None) if "," in place else None


@pytest.fixture(scope="module", params=["small_dir", "odd_dir"])
def data(request, spark):
    folder = request.getfixturevalue(request.param)
    return folder, Data(spark, folder)


def test_small_dimensions(spark, data):
    folder, d = data
    forms = {(r["ettevotja_oiguslik_vorm"], r["ettevotja_oigusliku_vormi_alaliik"]) for r in d.register if r["ettevotja_oiguslik_vorm"]}
    assert rows(api.build_dim_legal(spark, folder), "legal_form", "legal_form_subtype") == Counter(forms)
    names = {}
    for r in sorted(d.register, key=lambda r: (r["day"], r["ettevotja_staatus_tekstina"] is None, r["ettevotja_staatus_tekstina"] or "")):
        if r["ettevotja_staatus"]:
            names.setdefault(r["ettevotja_staatus"], r["ettevotja_staatus_tekstina"])
    assert rows(api.build_dim_status(spark, folder), "status_code", "status_name") == Counter(names.items())
    ids = [r.id for r in api.build_dim_activity(spark, folder).collect()]
    assert len(ids) == len(set(ids)) and {n["dim_activity_id"] for n in d.notices} <= set(ids)


def test_company_fact_and_reports_over_it(spark, data):
    folder, d = data
    companies = list(d.companies())
    legal = {r.id: (r.legal_form, r.legal_form_subtype) for r in api.build_dim_legal(spark, folder).collect()}
    status = {r.id: r.status_code for r in api.build_dim_status(spark, folder).collect()}
    current = {v.id: v for v in d.versions if v.valid_to is None}
    facts = api.build_fact_companies(spark, folder).collect()
    got = {(f.registry_code, current[f.dim_companies_id].registry_code, *legal[f.dim_legal_form_id], status[f.dim_status_id]) for f in facts}
    assert got == {(code, code, form, subtype, state) for code, form, subtype, state, _ in companies} and len(facts) == len(got)

    assert rows(api.companies_by_county(spark, folder)) == Counter({(*k, n): 1 for k, n in Counter((c[4], c[3]) for c in companies).items()})
    idle = Counter(c[4] for c in companies if c[3] == "R" and c[0] not in d.of)
    assert rows(api.companies_without_notices(spark, folder)) == Counter({(k, n): 1 for k, n in idle.items()})
    by_form = defaultdict(list)
    for code, form, *_ in companies:
        by_form[form].append(len(d.of.get(code, [])))
    assert rows(api.legal_form_activity(spark, folder)) == Counter((k, len(v), sum(n > 0 for n in v), sum(v)) for k, v in by_form.items())
    registered = {v.registry_code: v.initial_registration_date for v in current.values()}
    years = Counter((registered[c[0]] and registered[c[0]].year, c[1]) for c in companies)
    assert rows(api.registrations_by_year(spark, folder)) == Counter((*k, n) for k, n in years.items())

    def in_force(n):
        return n["valid_from"] and n["valid_from"] <= DAY and (n["end_kind"] == "open" or n["end_kind"] == "dated" and n["valid_to"] >= DAY)

    live = {code: sum(bool(in_force(n)) for n in held) for code, held in d.of.items()}
    inactive = Counter((c[0], c[3], live[c[0]]) for c in companies if c[3] in "LNK" and live.get(c[0]))
    assert rows(api.inactive_companies_with_notices(spark, folder)) == inactive

    county = {code: None for code in d.of} | {v.registry_code: None for v in d.versions}
    for code, (place,) in d.latest("asukoha_ehak_tekstina").items():
        county[code] = (place.rsplit(",", 1)[1].strip() or None) if place and "," in place else None
    pairs = defaultdict(Counter)
    for n in d.notices:
        pairs[county[n["registry_code"]]][n["area"]] += 1
    top = Counter()
    for place, counts in pairs.items():
        ranked = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0] is None, kv[0] or ""))[:3]
        top.update((place, i, *kv) for i, kv in enumerate(ranked, start=1) if place)
    assert rows(api.top_sectors_by_county(spark, folder), "county", "rank", "activity_area", "notice_count") == top


def test_reports_over_notices(spark, data):
    folder, d = data
    profile = Counter()
    for code, held in d.of.items():
        starts = [n["valid_from"] for n in held if n["valid_from"]]
        expired = sum(n["end_kind"] == "dated" and n["valid_to"] < DAY for n in held)
        profile[code, len(held), len({n["area"] for n in held} - {None}), min(starts, default=None), expired] += 1
    assert rows(api.activity_profile(spark, folder)) == profile
    first = {}
    for v in d.versions:
        first.setdefault(v.registry_code, v.initial_registration_date)
    lags = Counter()
    for code, held in d.of.items():
        starts = [n["valid_from"] for n in held if n["valid_from"]]
        if starts and first[code]:
            lags[code, first[code].date(), min(starts), (min(starts) - first[code].date()).days] += 1
    assert rows(api.first_notice_lag(spark, folder)) == lags
    holders, durations = defaultdict(set), defaultdict(list)
    for n in d.notices:
        holders[n["area"]].add(n["registry_code"])
        if n["valid_from"] and n["valid_to"]:
            durations[n["area"]].append((n["valid_to"] - n["valid_from"]).days)
    found = {r.activity_area: r.approx_company_count for r in api.approx_distinct_companies_by_sector(spark, folder).collect()}
    assert found.keys() == holders.keys() and all(abs(n - len(holders[a])) <= 1 + 0.05 * len(holders[a]) for a, n in found.items())
    quantiles = {r.activity_area: r for r in api.approx_duration_quantiles(spark, folder).collect()}
    assert quantiles.keys() == durations.keys()
    for area, days in durations.items():
        r = quantiles[area]
        assert r.notice_count == len(days) and r.p50_days == statistics.median_low(days) and r.p90_days in days
        assert sum(x <= r.p90_days for x in days) >= 0.9 * len(days) - 1e-9 > sum(x < r.p90_days for x in days) - 1


def test_state_and_names_at_a_moment(spark, data):
    folder, d = data

    def at(moment):
        return [v for v in d.versions if v.valid_from <= moment and (v.valid_to is None or moment < v.valid_to)]

    assert rows(api.companies_as_of(spark, folder)) == Counter(map(tuple, at(dt.datetime(2024, 8, 15))))
    newest = max(r.export_date for r in d.current)
    names = {v.registry_code: v.company_name for v in at(dt.datetime.combine(newest, dt.time()))}
    expected = set()
    for r in d.current:
        if r.export_date == newest and not missing(r.registrikood):
            code, name = r.registrikood.strip(), clean(r.ettevotja_nimi)
            if name and names.get(code) and names[code] != name:
                expected.add((r.number, code, name, names[code]))
    assert rows(api.notice_name_mismatch(spark, folder)) == Counter(expected)


def test_quality_reports(spark, data):
    folder, d = data
    groups = defaultdict(list)
    for r in d.register:
        groups[r["day"], r["ariregistri_kood"]].append(tuple(r[c] for c in REGISTER_FIELDS))
    conflicts = Counter((*k, len(v), len(set(v))) for k, v in groups.items() if len(set(v)) > 1)
    assert rows(api.conflicting_register_rows(spark, folder)) == conflicts
    spellings = Counter(r.tegevusala for r in d.current if r.tegevusala is not None)
    normal = {s: unicodedata.normalize("NFC", s).strip().lower() or None for s in spellings}
    shared = Counter(normal.values())
    variants = Counter((normal[s], s, n) for s, n in spellings.items() if shared[normal[s]] > 1 and normal[s])
    assert rows(api.activity_area_variants(spark, folder).where("activity_area is not null")) == variants
    long = defaultdict(set)
    fields = {
        "company_name": "nimi", "registry_code": "ariregistri_kood", "vat_code": "kmkr_nr", "postal_code": "indeks_ettevotja_aadressis",
        "normalized_address": "ads_normaliseeritud_taisaadress", "adr_id": "ads_adr_id",
    }
    for r in d.register:
        for column, field in fields.items():
            if len(r[field] or "") > TEXT_LIMITS["dim_companies", column]:
                long["dim_companies", column].add(r[field])
    got = {(r.table_name, r.column_name): (r.violation_count, r.max_length) for r in api.overlong_values(spark, folder).collect()}
    assert {k: v for k, v in got.items() if k[0] == "dim_companies"} == {k: (len(v), max(map(len, v))) for k, v in long.items()}


def test_loads_keep_every_row(spark, data, scratch_dir):
    folder, d = data
    kept = [r for r in d.current if not missing(r.registrikood)]
    cells = Counter((r.registrikood, None if missing(r.tegevusala) else r.tegevusala, None if missing(r.kehtiv) else r.kehtiv, r.source_file) for r in kept)
    bronze = api.load_bronze_notices(spark, folder, f"{scratch_dir}/bronze")
    assert rows(bronze, "registrikood", "tegevusala", "staatus", "allikas") == cells
    lines = spark.read.parquet(f"{folder}/register_lines.parquet").collect()
    split = {(r.file_name, r.line_no): split_line(r.line) for r in lines}
    companies = Counter()
    for (name, no), found in split.items():
        if no > 1 and len(found) == 17:
            values = dict(zip((clean(h) for h in split[name, 1]), map(clean, found)))
            start = date_text(values["ettevotja_esmakande_kpv"])
            companies[name, no, *(start if c == "ettevotja_esmakande_kpv" else values[c] for c in REGISTER_FIELDS)] += 1
    for times in (1, 2):
        table = api.load_company_register(spark, folder, f"{scratch_dir}/companies")
        assert rows(table) == Counter({k: times for k in companies})
    raw = {(r.file_name, r.line_no): bytes(r.raw).decode("cp1257", "replace") for r in spark.read.parquet(f"{folder}/mtr_raw_lines.parquet").collect()}
    overlong = Counter((*k, len(split_line(v)), v) for k, v in raw.items() if k[1] > 1 and len(split_line(v)) > 9)
    assert rows(api.raw_notice_line_rejects(spark, folder)) == overlong
    valid = api.validate_notice_export(spark, folder, f"{scratch_dir}/valid")
    assert rows(api.scan_notices_inferred(spark, folder), "file_name", "line_no") == rows(valid, "file_name", "line_no")
    assert spark.read.parquet(f"{scratch_dir}/valid/rejected_notice_rows").groupBy("file_name").count().where("count > 5").isEmpty()
    api.missing_key_report(spark, folder, f"{scratch_dir}/report")
    samples = defaultdict(list)
    for r in spark.read.parquet(f"{folder}/mtr_export_rows.parquet").select("source_file", "delivery", *NOTICE_FIELDS).collect():
        if missing(r.registrikood):
            samples[r.source_file, r.delivery].append(r.number)
    shown = defaultdict(list)
    for r in spark.read.parquet(f"{scratch_dir}/report/rejected_samples").orderBy("sample_no").collect():
        shown[r.source_file, r.delivery].append(r.number)
    assert shown == {k: sorted(v)[:5] for k, v in samples.items()}
