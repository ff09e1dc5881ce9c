"""Reports compared with their reference SQL, run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt

import duckdb
import pytest

from regstar import api
from regstar.plans.sql import reference_names, reference_sql

TABLES = ["register_rows", "register_lines", "mtr_export_rows", "mtr_raw_lines"]


def _norm(v):
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, float):
        return round(v, 6)
    return v


def _sorted(rows):
    rows = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(rows, key=lambda r: tuple("" if v is None else str(v) for v in r))


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", reference_names())
def test_report_matches_reference_sql(spark, data_root, tables, name):
    d = f"{data_root}/{tables}"
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{d}/{t}.parquet')")
    expected = con.execute(reference_sql(name)).fetchall()
    got = getattr(api, name)(spark, d).collect()
    assert _sorted(got) == _sorted(expected)
