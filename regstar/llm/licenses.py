"""Find license notices in text, all in Spark SQL expressions.

Known notices and short phrases are sets of words.  Texts are cut into overlapping
blocks, and an exact set-similarity join finds every block that holds enough of a
notice's words.
"""

from __future__ import annotations

import math
import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regstar.llm.staging import staged

# Runs of digits, small Latin letters and anything beyond ASCII.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# What stands between them.
GAP = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# The Kelvin sign is the only other character whose small form lies within A to Z.
KELVIN, NO_LETTER = "\u212a", "\u00c5"
# Phrases that count wherever their words stand next to each other.
PHRASES = {"cc-by": "cc by", "gpl": "general public license", "reserved": "all rights reserved"}
# Opening words of common notices; a label may have several.
NOTICES = [
    ("apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License"),
    ("gpl-3.0", "Licensed under the GNU General Public License, version 3"),
    ("mit", "Released under the MIT License"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
]
# The share of a notice's distinct words that a block must hold.
THRESHOLD = 0.9
# A block starts every so many words and is twice as long, so every passage of up
# to this many words and one more lies whole in some block.
STRIDE = 64


def _words(text: str) -> list[str]:
    return re.findall(WORD, re.sub("[A-Z]", lambda m: m[0].lower(), text))


def text_words(text: Column) -> Column:
    """A text's words, with A to Z in lower case; none if it is null.

    Splitting at the gaps takes about a third of the time of extracting each word.
    """
    lowered = F.lower(F.replace(text, F.lit(KELVIN), F.lit(NO_LETTER)))
    # A gap at either end of a text leaves an empty part there.
    return F.coalesce(F.array_remove(F.split(lowered, GAP), ""), F.array().cast("array<string>"))


def _strings(values: Sequence[str]) -> Column:
    return F.array(*map(F.lit, values)).cast("array<string>")


def find_notices(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    notices: Sequence[tuple[str, str]] = NOTICES, phrases: Mapping[str, str] = PHRASES, threshold: float = THRESHOLD,
) -> DataFrame:
    """Which notices and phrases every document holds, and where.

    A block matches a notice if it holds ``threshold`` of its distinct words, and a
    phrase if its words stand there in a row.  Returns the id column, ``n_words``,
    ``n_places`` (of phrases), ``first_word`` and ``last_word`` (the first and last of these
    places, from 0; else null), ``phrases`` and ``labels`` (both sorted; the second with
    those of notices) and ``score``: the largest share of a notice or phrase found, 0
    without any.  Every row gives one row; a null text has no words.

    Words are ordered by how many documents hold them, rare ones first.  A block that
    matches must hold one of a notice's first few words in that order, so only such
    blocks are compared.  Where the first shared word stands then bounds how many more
    can follow.  All that is broadcast comes from the notices, never from the documents.
    """
    known = [(label, _words(text), False) for label, text in notices] + [(label, _words(text), True) for label, text in phrases.items()]
    longest = max((len(words) for _, words, _ in known), default=0)
    if longest > STRIDE + 1:
        raise ValueError(f"notices may have {STRIDE + 1} words at most, not {longest}")
    vocabulary = sorted({w for _, words, _ in known for w in words})
    words = text_words(F.col(text_col))
    held = docs.select(F.explode(F.array_intersect(_strings(vocabulary), words)).alias("word"))
    documents = {r["word"]: r["count"] for r in held.groupBy("word").count().collect()}
    ranked = sorted(vocabulary, key=lambda w: (documents.get(w, 0), w))

    entries, leading = [], set()
    for label, notice, in_a_row in known:
        distinct = sorted(set(notice), key=ranked.index)
        least = len(distinct) if in_a_row else math.ceil(threshold * len(distinct))
        first = distinct[: len(distinct) - least + 1]
        leading.update(first)
        entries += [
            F.struct(
                F.lit(word).alias("word"), F.lit(i).alias("at"), F.lit(label).alias("label"), _strings(distinct).alias("notice"),
                F.lit(least).alias("least"), _strings(notice if in_a_row else []).alias("phrase"),
            )
            for i, word in enumerate(first)
        ]
    first_words = _strings(sorted(leading))

    def blocks(found: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(found) - 1, F.lit(STRIDE))
        cut = F.transform(starts, lambda i: F.struct(i.alias("start"), F.slice(found, i + 1, F.lit(2 * STRIDE)).alias("words")))
        return F.when(F.arrays_overlap(found, first_words), F.filter(cut, lambda b: F.arrays_overlap(b["words"], first_words)))

    scanned = docs.select(F.col(id_col).alias("id"), words.alias("words")).select(
        F.monotonically_increasing_id().alias("row"), "id", F.size("words").cast("bigint").alias("n_words"), blocks(F.col("words")).alias("blocks")
    )
    scanned = staged(scanned, "notice-blocks", compression="zstd")
    rare = F.array_intersect(_strings(ranked), F.col("words"))
    shared = scanned.select("row", F.inline("blocks")).withColumn("ranked", rare).select("*", F.posexplode("ranked").alias("place", "word"))
    index = docs.sparkSession.range(1).select(F.inline(F.array(*entries)))
    most = F.least(F.size("notice") - F.col("at"), F.size("ranked") - F.col("place"))
    pairs = shared.join(F.broadcast(index), "word").filter((F.size("ranked") >= F.col("least")) & (most >= F.col("least")))
    share = F.size(F.array_intersect("notice", "ranked"))
    in_a_row = F.filter(
        F.sequence(F.lit(0), F.lit(STRIDE - 1)), lambda i: F.slice("words", i + 1, F.size("phrase")) == F.col("phrase")
    )
    is_phrase = F.size("phrase") > 0
    matches = pairs.filter(share >= F.col("least")).select(
        "row", "label", "start", is_phrase.alias("is_phrase"), (share / F.size("notice")).alias("score"), F.when(is_phrase, in_a_row).alias("places")
    ).filter("not is_phrase or size(places) > 0")
    found = matches.groupBy("row").agg(
        F.sum(F.when(F.col("is_phrase"), F.size("places"))).alias("n_places"),
        F.min(F.col("start") + F.array_min("places")).alias("first_word"), F.max(F.col("start") + F.array_max("places")).alias("last_word"),
        F.sort_array(F.collect_set(F.when(F.col("is_phrase"), F.col("label")))).alias("phrases"),
        F.sort_array(F.collect_set("label")).alias("labels"), F.max("score").alias("score"),
    )
    none = F.array().cast("array<string>")
    return scanned.select("row", "id", "n_words").join(found, "row", "left").select(
        F.col("id").alias(id_col), "n_words", F.coalesce("n_places", F.lit(0)).cast("bigint").alias("n_places"),
        F.col("first_word").cast("bigint"), F.col("last_word").cast("bigint"),
        F.coalesce("phrases", none).alias("phrases"), F.coalesce("labels", none).alias("labels"), F.coalesce("score", F.lit(0.0)).alias("score"),
    )
