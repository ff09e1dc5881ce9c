"""Reports checked against brute-force pandas versions over the small tables.

Each test reads the same Parquet tables with pandas, applies the rules
row by row in Python and compares the whole result with the Spark one.
"""

from __future__ import annotations

import pandas as pd
import pytest

from regstar import api
from tests import brute


def _pdf(d, name):
    return pd.read_parquet(f"{d}/{name}.parquet")


def _current(exports: pd.DataFrame) -> pd.DataFrame:
    last = exports.sort_values("received_at").groupby("source_file").tail(1)[["source_file", "delivery"]]
    return exports.merge(last, on=["source_file", "delivery"])


def _rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


@pytest.fixture(params=["small", "odd"])
def tables(request, small_dir, odd_dir):
    return small_dir if request.param == "small" else odd_dir


def test_missing_key_report(spark, tables):
    ex = _pdf(tables, "mtr_export_rows")
    ex["miss"] = ex["registrikood"].map(brute.missing)
    exp = ex.groupby(["source_file", "delivery"]).agg(n=("miss", "size"), m=("miss", "sum")).reset_index()
    expected = sorted((r.source_file, r.delivery, r.n, r.m, r.n - r.m) for r in exp.itertuples())
    got = _rows(api.missing_key_report(spark, tables),
                ["source_file", "delivery", "row_count", "missing_key_count", "kept_count"])
    assert got == expected


def test_date_parse_quality(spark, tables):
    cur = _current(_pdf(tables, "mtr_export_rows"))
    cur["start_bad"] = cur["kehtivuse_algus"].map(lambda v: brute.date_text(v) is None)
    cur["kind"] = cur["kehtivuse_lopp"].map(brute.end_kind)
    expected = []
    for f, g in cur.groupby("source_file"):
        k = g["kind"].value_counts()
        expected.append((f, len(g), int(g["start_bad"].sum()), int(k.get("open", 0)), int(k.get("dated", 0)),
                         int(k.get("unknown", 0))))
    got = _rows(api.date_parse_quality(spark, tables),
                ["source_file", "row_count", "start_unknown", "end_open", "end_dated", "end_unknown"])
    assert got == sorted(expected)


def test_bronze_and_silver_tests(spark, tables):
    cur = _current(_pdf(tables, "mtr_export_rows"))
    cur = cur[~cur["registrikood"].map(brute.missing)]
    silver = cur[cur["kehtiv"] == "aktiivne"]
    per_code = silver.groupby("registrikood").size()
    counts = sorted(
        (f, len(g), g["registrikood"].nunique(), int((g["kehtiv"] == "aktiivne").sum()))
        for f, g in cur.groupby("source_file")
    )
    assert _rows(api.bronze_file_counts(spark, tables),
                 ["allikas", "row_count", "distinct_codes", "active_count"]) == counts
    report = {r.test_name: r.failures for r in api.weekly_refresh(spark, tables).collect()}
    assert report == {"not_null_registrikood": 0, "not_null_alguskuupaev": 0,
                      "unique_registrikood": int((per_code > 1).sum())}


def test_late_deliveries(spark, tables):
    ex = _pdf(tables, "mtr_export_rows")
    per = ex.groupby(["source_file", "delivery"]).agg(
        export_date=("export_date", "max"), received_at=("received_at", "max"), n=("number", "size")
    ).reset_index()
    expected = []
    for r in per.itertuples():
        later = per[(per.export_date > r.export_date) & (per.received_at < r.received_at)]
        replaced = per[(per.source_file == r.source_file) & (per.received_at > r.received_at)]
        expected.append((r.source_file, r.delivery, r.n, len(later) > 0, len(replaced) > 0))
    got = _rows(api.late_deliveries(spark, tables), ["source_file", "delivery", "row_count", "is_late", "is_replaced"])
    assert got == sorted(expected)


def _set_changes(states: dict, dates: list) -> list:
    out = []
    for prev, cur in zip(dates, dates[1:]):
        a, b = states.get(prev, {}), states.get(cur, {})
        out.append((cur, prev, len(b.keys() - a.keys()), len(a.keys() - b.keys()),
                    sum(1 for k in a.keys() & b.keys() if a[k] != b[k]),
                    sum(1 for k in a.keys() & b.keys() if a[k] == b[k])))
    return out


def test_notice_export_changes(spark, tables):
    cur = _current(_pdf(tables, "mtr_export_rows"))
    fields = ["number", "ettevotja_nimi", "registrikood", "kehtivuse_algus", "kehtivuse_lopp", "kehtiv",
              "tegevusala", "tegevusala_liik", "lisainfo"]
    states: dict = {}
    for r in cur[["export_date", *fields]].itertuples(index=False):
        states.setdefault(r[0], {}).setdefault(r[1], set()).add(tuple(r[1:]))
    expected = _set_changes(states, sorted(states))
    got = _rows(api.notice_export_changes(spark, tables),
                ["export_date", "previous_date", "added_count", "removed_count", "changed_count", "unchanged_count"])
    assert got == sorted(expected)


def _clean(v):
    if v is None:
        return None
    s = v.replace('"', "").strip()
    return s or None


def test_register_snapshot_changes_and_transitions(spark, tables):
    reg = _pdf(tables, "register_rows")
    cols = ["nimi", "kmkr_nr", "ettevotja_esmakande_kpv", "ads_normaliseeritud_taisaadress",
            "indeks_ettevotja_aadressis", "ads_adr_id", "ettevotja_staatus"]
    states: dict = {}
    status: dict = {}
    for r in reg.itertuples(index=False):
        code = _clean(r.ariregistri_kood)
        if code is None:
            continue
        vals = [_clean(getattr(r, c)) for c in cols]
        vals[2] = brute.date_text(vals[2])
        states.setdefault(r.snapshot_date, {}).setdefault(code, set()).add(tuple(vals))
        if vals[-1] is not None:
            status.setdefault(r.snapshot_date, {}).setdefault(code, set()).add(vals[-1])
    dates = sorted(reg["snapshot_date"].unique())
    got = _rows(api.register_snapshot_changes(spark, tables),
                ["snapshot_date", "previous_date", "new_count", "removed_count", "changed_count", "unchanged_count"])
    assert got == sorted(_set_changes(states, dates))
    moves: dict = {}
    for prev, cur in zip(dates, dates[1:]):
        a, b = status.get(prev, {}), status.get(cur, {})
        for code in a.keys() & b.keys():
            if len(a[code]) == 1 and len(b[code]) == 1 and a[code] != b[code]:
                key = (prev, cur, next(iter(a[code])), next(iter(b[code])))
                moves[key] = moves.get(key, 0) + 1
    got = _rows(api.status_transitions(spark, tables),
                ["previous_date", "snapshot_date", "from_status", "to_status", "company_count"])
    assert got == sorted((*k, v) for k, v in moves.items())


def test_register_cleaning_covers_every_line(spark, tables):
    lines = _pdf(tables, "register_lines")
    data = lines[lines.line_no > 1]
    kept = api.clean_register_export(spark, tables)
    dropped = api.register_line_rejects(spark, tables)
    assert kept.count() + dropped.count() == len(data)
    expected_kept = sorted(
        (r.file_name, r.line_no, *[c.replace('"', "").strip() for c in brute.split_line(r.line)])
        for r in data.itertuples() if len(brute.split_line(r.line)) == 17 and '"' not in r.line
    )
    got = kept.where(~kept.file_name.isNull()).collect()
    quoted = set(lines[lines.line.str.contains('"', regex=False)].apply(lambda r: (r.file_name, r.line_no), axis=1))
    got_plain = sorted(tuple(r) for r in got if (r.file_name, r.line_no) not in quoted)
    assert got_plain == expected_kept


def test_validated_notice_lines(spark, tables):
    raw = _pdf(tables, "mtr_raw_lines")
    expected = []
    for r in raw.itertuples():
        if r.line_no == 1:
            continue
        line = bytes(r.raw).decode("cp1257")
        if line == "" or '"' in line:
            continue
        cells = brute.split_line(line)
        if len(cells) > 9:
            continue
        cells = [None if brute.missing(c) else c for c in cells + [None] * (9 - len(cells))]
        if cells[2] is not None:
            expected.append((r.file_name, r.line_no, *cells))
    got = api.validate_notice_export(spark, tables).collect()
    quoted = {(r.file_name, r.line_no) for r in raw.itertuples() if b'"' in bytes(r.raw)}
    assert sorted(tuple(r) for r in got if (r.file_name, r.line_no) not in quoted) == sorted(expected)


def test_top_holders_agree_with_counts(spark, tables):
    counts = {r.registry_code: r.notice_count for r in api.notices_per_company(spark, tables).collect()}
    top = api.top_notice_holders(spark, tables).collect()
    ranked = sorted(counts.values(), reverse=True)[: len(top)]
    assert [r.notice_count for r in top] == ranked
    hist = api.notice_count_histogram(spark, tables).collect()
    assert sum(r.company_count for r in hist) == len(counts)


def test_notice_churn_by_sector(spark, tables):
    import unicodedata

    def area(v):
        if v is None:
            return None
        s = unicodedata.normalize("NFC", v).strip().lower()
        return s or None

    cur = _current(_pdf(tables, "mtr_export_rows"))
    per: dict = {}
    for r in cur[["export_date", "number", "tegevusala"]].itertuples(index=False):
        a = area(r.tegevusala)
        d = per.setdefault(r.export_date, {})
        if r.number not in d:
            d[r.number] = a
        elif a is not None and (d[r.number] is None or a < d[r.number]):
            d[r.number] = a
    dates = sorted(per)
    expected: dict = {}
    for prev, now in zip(dates, dates[1:]):
        for n in per[now].keys() - per[prev].keys():
            k = (now, prev, per[now][n])
            expected[k] = (expected.get(k, (0, 0))[0] + 1, expected.get(k, (0, 0))[1])
        for n in per[prev].keys() - per[now].keys():
            k = (now, prev, per[prev][n])
            expected[k] = (expected.get(k, (0, 0))[0], expected.get(k, (0, 0))[1] + 1)
    got = {(r.export_date, r.previous_date, r.activity_area): (r.added_count, r.removed_count)
           for r in api.notice_churn_by_sector(spark, tables).collect()}
    assert got == expected
