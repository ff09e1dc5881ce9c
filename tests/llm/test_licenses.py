import math
import random
import re

import pytest
from pyspark.sql import functions as F

from regstar.llm import licenses

WORD = re.compile(r"[0-9a-z\u0080-\U0010ffff]+")
KNOWN = [("long", "one two three four five six seven eight nine ten"), ("short", "red green blue")]
PHRASES = {"cc-by": "cc by", "twice": "very very good", "kind": "ok kind"}


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(text):
    """Every block compared with every notice, every place with every phrase."""
    all_words = words(text)
    places = {
        label: [i for i in range(len(all_words)) if all_words[i : i + len(phrase.split())] == phrase.split()] for label, phrase in PHRASES.items()
    }
    at = [i for found in places.values() for i in found]
    labels = {label for label, found in places.items() if found}
    score = 1.0 if labels else 0.0
    base = sorted(labels)
    for start in range(0, len(all_words), 64):
        block = set(all_words[start : start + 128])
        for label, notice in KNOWN:
            n = len(set(notice.split()))
            shared = len(block & set(notice.split()))
            if shared >= math.ceil(0.9 * n):
                labels.add(label)
                score = max(score, shared / n)
    return len(all_words), len(at), min(at, default=None), max(at, default=None), base, sorted(labels), score


def found(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumns({"row": F.lit("x"), "words": F.lit(1)})
    rows = licenses.find_notices(docs, notices=KNOWN, phrases=PHRASES).orderBy("doc_id").collect()
    return [tuple(r)[1:] for r in rows]


def test_matches_equal_those_of_comparing_everything(spark):
    chance = random.Random(3)
    vocabulary = "one two three four five six seven eight nine ten red green blue cc by very good Cc-BY other words õun".split()
    texts = [" ".join(chance.choices(vocabulary, k=chance.choice([1, 5, 12, 63, 64, 65, 200, 400]))) for _ in range(120)]
    texts += ["filler " * 62 + "very very very good", None, "", "...", "CC\n\tby", "cK cc by", "word " * 300_000 + "cc by"]
    texts += ["filler " * k + KNOWN[0][1].replace("four", "4th") + " filler" * 100 for k in range(0, 130, 9)]
    assert found(spark, texts) == [expected(t) for t in texts]


def test_texts_are_split_at_the_gaps_between_words(spark):
    texts = [None, "", " ", ".a", "a.", "..A--b\x00c\n", "\x7fÕun\u00a0x\u2028y z", "K\u212a \u0130 ß", "\U0001f600 9\U0001f600a", "`{a}[Z]@0:9/"]
    split = spark.createDataFrame(list(enumerate(texts)), "id long, text string").select("id", licenses.text_words(F.col("text")).alias("words"))
    lowered = [re.sub("\u212a", "\u00e5", t or "").lower() for t in texts]
    assert [r.words for r in split.orderBy("id").collect()] == [WORD.findall(t) for t in lowered]
    assert "regexp_extract_all" not in split._jdf.queryExecution().optimizedPlan().toString()


def test_common_notices_are_told_apart(spark):
    texts = [
        "Code by us. Licensed under the Apache License, Version 2.0.", "Released under the MIT License.",
        "This work is licensed under the GNU General Public License, version 3.", "Licensed under CC BY-NC 4.0. All rights reserved.",
        "The license office released all the cars under the bridge.",
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = [r.labels for r in licenses.find_notices(docs).orderBy("doc_id").collect()]
    assert labels == [["apache-2.0"], ["mit"], ["gpl", "gpl-3.0"], ["cc-by", "cc-by-nc", "reserved"], []]


def test_nothing_gives_nothing_and_overlong_notices_are_refused(spark):
    assert found(spark, []) == []
    with pytest.raises(ValueError, match="65 words at most"):
        licenses.find_notices(spark.range(1).selectExpr("id doc_id", "'' text"), notices=[("a", "w " * 66)])
