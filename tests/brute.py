"""Plain-Python versions of the cell rules, used as brute-force references."""

from __future__ import annotations

import csv
import datetime as dt
import io
import re

NA = {"#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN", "<NA>",
      "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null"}
_DATE = re.compile(r"^[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}$")


def missing(v) -> bool:
    return v is None or (isinstance(v, float)) or v.strip() == "" or v in NA


def date_text(v):
    if not isinstance(v, str) or not _DATE.match(v):
        return None
    d, m, y = (int(x) for x in v.split("."))
    try:
        return dt.date(y, m, d) if y >= 1 else None
    except ValueError:
        return None


def end_kind(v) -> str:
    t = v.strip().lower() if isinstance(v, str) else None
    if t is not None and "tähtajatu" in t:
        return "open"
    return "dated" if date_text(t) is not None else "unknown"


def split_line(line: str) -> list[str]:
    if line == "":
        return []
    return next(csv.reader(io.StringIO(line), delimiter=";", quotechar='"', doublequote=True, strict=False))
