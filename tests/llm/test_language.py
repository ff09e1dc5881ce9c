"""Language identification: held-out accuracy and odd texts."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from regstar.llm import language, queries


def test_held_out_accuracy(spark, data_root):
    folder = f"{data_root}/sf0.01"
    langs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    found = queries.document_languages(spark, folder).join(langs, "doc_id").filter("held_out and lang is not null")
    right, n = found.select(F.avg((F.col("lang") == F.col("lang_pred")).cast("double")), F.count("*")).first()
    assert n > 200 and right > 0.98


def test_bundle_adds_bound_letter_vectors():
    """The profile equals a sum over trigrams written out one by one."""
    first, second, third = language._vectors()
    total = np.zeros(language.DIMENSIONS)
    padded = [0, *(1 + ord(c) % 1023 for c in "ab"), 0, *(1 + ord(c) % 1023 for c in "ça"), 0]
    for a, b, c in zip(padded, padded[1:], padded[2:]):
        total += first[a].astype(int) * second[b] * third[c]
    assert np.allclose(language.profile("  AB, 7 ça!"), total / np.linalg.norm(total))


def test_odd_texts(spark):
    rows = [(1, "the cat and the dog", "en"), (2, "der Hund und die Katze", "de"), (3, None, "en"), (4, "12 — 34", "de"),
            (5, "", None), (6, "the dog", None), (7, "und " * 20000, None), (1, "the cat and the dog", "en"), (None, "die Katze", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    learned = language.prototypes(docs)
    assert list(learned) == ["de", "en"]
    found = language.predict_languages(docs, learned).collect()
    assert len(found) == len(rows)
    by_id = {r.doc_id: r for r in found}
    assert [by_id[i].lang_pred for i in (1, 2, 3, 4, 5, 6, 7, None)] == ["en", "de", "und", "und", "und", "en", "de", "de"]
    assert all(0 <= r.score <= 1 for r in found)
    nothing = docs.filter("false")
    assert language.prototypes(nothing) == {}
    assert language.predict_languages(docs, {}).filter("lang_pred <> 'und'").count() == 0
    assert language.predict_languages(nothing, learned).count() == 0


def test_texts_with_letters_stay_where_nothing_was_learned(spark):
    rows = [(1, "the cat", None), (2, "12 34", None), (3, None, None), (4, "собака", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = language.in_learned_language(docs, language.prototypes(docs), 0.5)
    assert sorted(r.doc_id for r in found.collect()) == [1, 4]


def test_every_letter_counts():
    """Also those whose code point is a multiple of 1,024, such as these three."""
    assert all(language.profile(c) is not None for c in "가က一")
    assert language.profile("1, 2!") is None
