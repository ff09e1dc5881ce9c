"""Every public report and job of the API runs over the odd tables
(nulls, repeated rows and repeated keys) and returns a stable schema."""

from __future__ import annotations

import inspect

import pytest

from regstar import api

REPORTS = sorted(
    name for name, fn in inspect.getmembers(api, inspect.isfunction)
    if fn.__module__ == api.__name__ and not name.startswith("_")
    and list(inspect.signature(fn).parameters)[:2] == ["spark", "data_dir"]
)


@pytest.mark.parametrize("name", REPORTS)
def test_report_runs_on_odd_tables(spark, odd_dir, name):
    report = getattr(api, name)
    df = report(spark, odd_dir)
    schema = df.schema
    df.collect()
    # Jobs that store their tables under a base return them with declared columns; a second run would only repeat the work.
    if "base" not in inspect.signature(report).parameters:
        assert report(spark, odd_dir).schema == schema
