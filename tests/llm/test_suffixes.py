"""Repeated strings against a plain comparison, and suffix arrays against sorting."""

from __future__ import annotations

import hashlib
import random

import pytest

from regstar.llm import suffixes


def test_suffix_array_is_sorted_suffixes():
    draw = random.Random(1)
    for _ in range(600):
        text = [draw.randint(1, draw.choice([1, 2, 3, 200])) for _ in range(draw.randint(0, 60))]
        text = (text * draw.choice([1, 1, 3])) + [0]
        assert suffixes.suffix_array(text) == sorted(range(len(text)), key=lambda i: text[i:])


def brute(rows, width):
    seen = {}
    for i, text in rows:
        for s in range(len(text) - width + 1):
            seen.setdefault(text[s : s + width], []).append((i, s))
    gone = {i: set() for i, _ in rows}
    for places in seen.values():
        for i, s in places if len(places) > 1 else ():
            gone[i].update(range(s, s + width))
    for i, text in rows:
        kept = bytes(b for j, b in enumerate(text) if j not in gone[i])
        spans = sum(j - 1 not in gone[i] for j in gone[i])
        yield i, len(text), len(gone[i]), spans, hashlib.sha256(kept).hexdigest()


@pytest.mark.parametrize("shard_bytes", [4_000, 2 << 20])
def test_equal_to_brute_force(spark, monkeypatch, shard_bytes):
    monkeypatch.setattr(suffixes, "SHARD_BYTES", shard_bytes)
    draw = random.Random(5)
    letters = "abcdé .\n"
    passages = ["".join(draw.choices(letters, k=draw.choice([395, 400, 401, 700]))) for _ in range(8)]
    texts = []
    for _ in range(60):
        own = "".join(draw.choices(letters, k=draw.choice([0, 10, 500, 900])))
        at = draw.randint(0, len(own))
        texts.append(own[:at] + "".join(p[draw.randint(0, 3) :] for p in draw.sample(passages, draw.randint(0, 2))) + own[at:])
    # Made-up odd texts: null, empty, copies, one character over and over.
    texts += [None, "", texts[3], texts[3], "short", "short", "x" * 900, "ab" * 210, "y" * 400]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, row int")
    got = sorted(tuple(r)[:5] for r in suffixes.without_repeated_strings(docs).collect())
    assert got == list(brute([(i, (t or "").encode()) for i, t in enumerate(texts)], 400))


def test_empty_table(spark):
    assert suffixes.without_repeated_strings(spark.createDataFrame([], "doc_id long, text string")).count() == 0
