"""Fingerprints: the lexicon against a plain count, and how they bear edits."""

from __future__ import annotations

import math
import random

import xxhash
from pyspark.sql import functions as F

from regstar.llm import imatch


def code(word):
    return xxhash.xxh64_intdigest(word.encode(), 42) % (1 << imatch.TERM_BITS)


def corpus():
    draw = random.Random(1)
    words = [f"w{int(draw.paretovariate(0.5))}" for _ in range(40000)]
    return [" ".join(draw.choice(words) for _ in range(draw.choice([5, 60, 900]))) for _ in range(300)]


def printed(spark, texts, bits):
    rows = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    return [r.f for r in rows.select("id", imatch.fingerprint(F.col("text"), bits).alias("f")).orderBy("id").collect()]


def test_lexicon_is_the_band(spark):
    texts = [*corpus(), None, ""]
    bits = imatch.lexicon(spark.createDataFrame([(t,) for t in texts], "text string"), min_idf=1.0, max_idf=4.0)
    found = {64 * i + b for i, word in enumerate(bits) for b in range(64) if word >> b & 1}
    counts = {}
    for t in texts:
        for c in {code(w) for w in (t or "").split()}:
            counts[c] = counts.get(c, 0) + 1
    assert found == {c for c, n in counts.items() if 1.0 <= math.log(len(texts) / n) <= 4.0}


def test_likeness(spark):
    texts = corpus()
    bits = imatch.lexicon(spark.createDataFrame([(t,) for t in texts], "text string"))
    edited = [t[: len(t) * 3 // 4] + texts[i - 1][: len(t) // 4] for i, t in enumerate(texts)]
    prints = [printed(spark, x, bits) for x in (texts, edited)]
    pairs = [(a, b, c) for a, b, c in zip(*prints, prints[0][1:])]
    rows = spark.createDataFrame(pairs, "a string, b string, c string").select(
        imatch.likeness(F.col("a"), F.col("b")).alias("edited"), imatch.likeness(F.col("a"), F.col("c")).alias("other"),
        imatch.likeness(F.col("a"), F.col("a")).alias("same"),
    ).collect()
    assert sum(r.edited for r in rows) / len(rows) > 0.4
    assert sum(r.other for r in rows) / len(rows) < 0.05
    assert all(r.same == 1 and 0 <= r.edited <= 1 for r in rows)


def test_odd_texts(spark):
    bits = [0] * (1 << (imatch.TERM_BITS - 6))
    same_words, shuffled, other, null, empty, blank = printed(spark, ["a B  c", "c\nb A a", "a b d", None, "", " \t"], bits)
    assert same_words == shuffled != other
    assert null == empty == blank
    assert set(imatch.lexicon(spark.createDataFrame([], "text string"))) == {0}
