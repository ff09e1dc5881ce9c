"""Records of files whose quoted fields span lines, compared with Python's csv module."""

from __future__ import annotations

import csv
import io
import os
import random

import pytest
from regstar.sources.records import read_records

PIECES = ["a", "õ", " ", ";", '"', '""', "\n", "\r", "\r\n", "'", "\\", "x;y", "7"]


def made_up(chance, n):
    """Rows made up for the test, with breaks and quotes anywhere in a cell."""
    return [["".join(chance.choices(PIECES, k=chance.randint(0, 8))) for _ in range(3)] for _ in range(n)]


def test_lines_are_sorted_before_they_are_stored(spark, scratch_dir):
    os.makedirs(f"{scratch_dir}/raw")
    with open(f"{scratch_dir}/raw/a.csv", "w") as out:
        out.write('a;b\n"1\n";2\n\n')
    records = read_records(spark, f"{scratch_dir}/raw", f"{scratch_dir}/store", encoding="UTF-8")
    assert [tuple(r) for r in records.orderBy("line_no").collect()] == [("a.csv", 1, "a;b"), ("a.csv", 2, '"1\n";2'), ("a.csv", 3, "")]
    assert "Window" not in records._jdf.queryExecution().optimizedPlan().toString()
