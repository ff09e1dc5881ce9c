"""The pipeline's stages on a few documents made up for the test."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

import corpus_pipeline as pipeline


def test_stages(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    passage = "he was there with his own men for it had been as they said by then but not one from which any could have an idea"
    odd = [(9001, None), (9002, "12 34 --"), (9003, f"the first of them {passage} and\nthe rest"), (9004, f"of that {passage} is the other and then more of it")]
    made = spark.createDataFrame([(i, t, "en", None, len(t or "")) for i, t in odd], docs.schema)
    given = docs.unionByName(made)
    stages = dict(pipeline.STAGES)
    known = stages["language"](spark, given, small_dir)
    ids = {r.doc_id for r in known.collect()}
    assert 9003 in ids and not {9001, 9002} & ids and len(ids) == given.count() - 2
    single = stages["near duplicates"](spark, known, small_dir)
    cut = stages["repeated passages"](spark, single, small_dir)
    assert single.columns == cut.columns == docs.columns and cut.schema.names == docs.schema.names
    texts = {r.doc_id: r for r in cut.filter("doc_id > 9000").collect()}
    assert texts[9003].text == odd[2][1] and texts[9003].n_chars == len(odd[2][1])
    assert texts[9004].text == "of that is the other and then more of it" and texts[9004].n_chars == len(texts[9004].text)
    packed = stages["packing"](spark, cut, small_dir)
    assert packed.select("doc_id").distinct().count() == cut.count()
    assert packed.groupBy("sequence_id").agg(F.sum("length").alias("n")).filter("n > 2048").count() == 0


def test_passages_of_rows_with_equal_or_no_ids(spark, small_dir):
    """Every row keeps its own columns, whatever its id."""
    passage = " ".join(f"word{i}" for i in range(30))
    rows = [(None, "no id", "a"), (1, "short", "b"), (1, "short", "c"), (2, passage, "d"), (2, passage, "e"), (3, "one text", "f"), (3, "another text", "g")]
    schema = spark.read.parquet(f"{small_dir}/documents.parquet").schema
    docs = spark.createDataFrame([(i, t, "en", source, len(t)) for i, t, source in rows], schema)
    got = pipeline.without_repeated_passages(spark, docs, small_dir).collect()
    found = {r.source: (r.doc_id, r.text, r.n_chars) for r in got}
    # One of the two equal passages goes.
    assert len(got) == len(found) == 6 and len({"d", "e"} & set(found)) == 1
    assert all(found[source] == (i, t, len(t)) for i, t, source in rows if source in found)


def test_texts_in_unknown_languages_go_and_known_ones_stay(spark, data_root):
    folder = f"{data_root}/sf0.01"
    docs = spark.read.parquet(f"{folder}/documents.parquet").filter("text rlike '[A-Za-z]'")
    # Made-up words of Greek, Cyrillic and kana letters.
    chance = random.Random(2)
    scripts = [(0x3B1, 0x3C9), (0x430, 0x44F), (0x3042, 0x3093)]

    def text(script):
        return " ".join("".join(chr(chance.randint(*script)) for _ in range(chance.randint(2, 9))) for _ in range(chance.choice([4, 40, 200])))

    made = [(100_000 + i, text(scripts[i % 3]), None, None, 0) for i in range(300)]
    kept = pipeline.in_known_language(spark, docs.unionByName(spark.createDataFrame(made, docs.schema)), folder)
    unknown = kept.filter("doc_id >= 100000").count()
    assert unknown <= 15 and kept.count() - unknown >= 0.98 * docs.count()


def test_an_empty_table_gives_no_sequences(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").limit(0)
    for _, stage in pipeline.STAGES:
        docs = stage(spark, docs, small_dir)
    assert docs.count() == 0
