"""Repeated passages against a plain comparison of all windows."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from regstar.llm import hashing, phrases


def brute(rows, window):
    seen, found = set(), {}
    for i, text in sorted(rows, key=lambda r: r[0]):
        words = (text or "").encode().split()
        gone = set()
        for s in range(len(words) - window + 1):
            run = tuple(words[s : s + window])
            if run in seen:
                gone.update(range(s, s + window))
            seen.add(run)
        kept = b" ".join(w for j, w in enumerate(words) if j not in gone)
        found[i] = (len(words), len(gone), hashlib.sha256(kept).hexdigest(), kept.decode() if gone else None)
    return found


def texts():
    draw = random.Random(7)
    words = ["a", "b", "É", "(x)", *(f"w{i}" for i in range(300))]
    passages = [[draw.choice(words) for _ in range(draw.choice([19, 20, 21, 60]))] for _ in range(12)]
    rows = []
    for i in range(150):
        own = [draw.choice(words) for _ in range(draw.choice([0, 3, 40, 200]))]
        for p in draw.sample(passages, draw.randint(0, 3)):
            own[(at := draw.randint(0, len(own))) : at] = p[draw.randint(0, 2) :]
        rows.append(draw.choice([" ", "\n", "\t "]).join(own))
    # Made-up odd texts: null, blank, copies, one word over and over, a no-break space.
    return [*rows, None, " \n", rows[3], rows[3], "la " * 70, "la " * 25, "  ".join(rows[5].split())]


@pytest.mark.parametrize("shard_bytes", [2_000, 8 << 20])
def test_equal_to_brute_force(spark, monkeypatch, shard_bytes):
    monkeypatch.setattr(phrases, "SHARD_BYTES", shard_bytes)
    rows = texts()
    order = list(range(len(rows)))
    random.Random(1).shuffle(order)
    rows = list(zip(order, rows))
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, shard string")
    got = {r.doc_id: tuple(r)[1:] for r in phrases.without_repeats(docs).collect()}
    assert got == brute(rows, 20)


def test_rows_of_one_id_and_without_id(spark):
    run = " ".join(map(str, range(30)))
    docs = spark.createDataFrame([(1, run), (1, run), (None, run), (None, "new"), (2, "x " + run)], "doc_id long, text string")
    got = sorted((r.doc_id or 9, r.n_words, r.n_removed) for r in phrases.without_repeats(docs).collect())
    assert got == [(1, 30, 0), (1, 30, 30), (2, 31, 30), (9, 1, 0), (9, 30, 30)]


def test_empty_table(spark):
    assert phrases.without_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_marks_lie_in_every_span():
    hashes = np.random.default_rng(0).integers(0, 50, 2000).astype(np.uint64)
    found = hashing.marks(hashes, 16)
    assert np.diff(found).max() <= 16 and found[0] < 16
    assert set(found) == {s + i for s in range(1985) for i in np.flatnonzero(hashes[s : s + 16] == hashes[s : s + 16].min())}
