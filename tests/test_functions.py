"""Cell-level expressions checked against plain Python on handmade values."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from regstar.functions.dates import bronze_end_date, end_kind, parse_date_text
from regstar.functions.numbers import ratio_half_up
from regstar.functions.text import NA_TOKENS, is_missing, normalize_area, strip_ws


def _one_col(spark, values, type_="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {type_}")


def test_strip_matches_python(spark):
    values = ["  a b　\t", " x ", "", "   ", None, "\u0085z\u001f", "Põhja "]
    got = [r[0] for r in _one_col(spark, values).select(strip_ws("v")).collect()]
    assert got == [v.strip() if v is not None else None for v in values]


def test_missing_cells(spark):
    values = [None, "", " \t ", *NA_TOKENS, " NA", "12345678", " 12345678 ", "na"]
    got = [r[0] for r in _one_col(spark, values).select(is_missing("v")).collect()]
    expected = [True, True, True, *[True] * len(NA_TOKENS), False, False, False, False]
    assert got == expected


def test_date_texts(spark):
    values = ["5.6.2023", "05.06.2023", "31.02.2023", "00.00.0000", "01.01.0000", "2023-06-05",
              "05.06.23", " 05.06.2023", "29.02.2024", None, "abc"]
    got = [r[0] for r in _one_col(spark, values).select(parse_date_text("v")).collect()]
    assert got == [dt.date(2023, 6, 5), dt.date(2023, 6, 5), None, None, None, None, None, None,
                   dt.date(2024, 2, 29), None, None]


def test_end_dates(spark):
    values = ["Tähtajatu", " TÄHTAJATU ", "Kehtib tähtajatult", " 04.01.2012 ", "bad", None]
    rows = _one_col(spark, values).select(bronze_end_date("v"), end_kind("v")).collect()
    assert [r[0] for r in rows] == [dt.date(9999, 12, 31)] * 3 + [dt.date(2012, 1, 4), dt.date(1900, 1, 1),
                                                                 dt.date(1900, 1, 1)]
    assert [r[1] for r in rows] == ["open", "open", "open", "dated", "unknown", "unknown"]


def test_activity_area_normalisation(spark):
    values = ["MAJUTUS", "majutus ", "Majutus", "Jäätmekäitlus", "jäätmekäitlus", " ", None]
    got = [r[0] for r in _one_col(spark, values).select(normalize_area("v")).collect()]
    assert got == ["majutus"] * 3 + ["jäätmekäitlus"] * 2 + [None, None]


def test_ratio_rounds_half_up(spark):
    df = spark.createDataFrame([(376225, 1000), (1, 3), (2, 3), (-5, 2), (1, 0)], "n long, d long")
    got = [r[0] for r in df.select(ratio_half_up(F.col("n"), F.col("d"))).collect()]
    assert got == [376.23, 0.33, 0.67, -2.5, None]
