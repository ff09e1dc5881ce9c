"""Packing: ids as the tokenizers library gives them, each in exactly one piece."""

from __future__ import annotations

import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from regstar.llm import packing
from regstar.llm.tokens import encoder, tokenizer_path


@pytest.fixture(scope="module")
def path():
    return tokenizer_path("byte_bpe_50k.json")


def texts():
    draw = random.Random(2)
    words = ["the", "Größe", "où", "of", "x1", "\n", "—", "ñandú", "  ", "it's"]
    long = [" ".join(draw.choice(words) for _ in range(draw.choice([1, 9, 200, 900, 1500, 5000]))) for _ in range(120)]
    # Made-up odd texts: null, empty, a special token's own string, repeats.
    return [*long, None, "", "<|endoftext|> a", "a <|endoftext|>", *["one two"] * 30]


def test_ids_equal_the_tokenizers_library(path):
    theirs = Tokenizer.from_file(path)
    for text in texts():
        want = theirs.encode(text or "", add_special_tokens=False).ids
        assert encoder(path).encode(text or "", allowed_special="all") == want


def test_every_id_lies_in_one_piece(spark, path):
    rows = list(enumerate(texts())) + [(3, "a repeated id")]
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, length int")
    pieces = packing.pack(docs, path).collect()
    sequences, found = {}, {}
    for p in pieces:
        ids = np.frombuffer(p.ids, "<u4")
        assert len(ids) == p.length > 0
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
        found.setdefault((p.doc_id, p.doc_tokens), []).append((p.start, ids))
    for i, text in rows:
        want = encoder(path).encode(text or "", allowed_special="all") + [1]
        parts = sorted(found[i, len(want)], key=lambda x: x[0])
        assert np.concatenate([ids for _, ids in parts]).tolist() == want
        assert [s for s, _ in parts] == np.cumsum([0, *(len(ids) for _, ids in parts)])[:-1].tolist()
    for spans in sequences.values():
        ends = np.cumsum([n for _, n in sorted(spans)])
        assert [o for o, _ in sorted(spans)] == [0, *ends[:-1]] and ends[-1] <= 2048
    short = [s for s in sequences.values() if sum(n for _, n in s) < 2048]
    assert len(short) <= 1


def test_counts_fit_the_histogram():
    draw = np.random.default_rng(4)
    histogram = draw.poisson(2000 * np.exp(-np.arange(2048) / 400))
    mixes = packing.combinations()
    assert (mixes.sum(axis=1) == 2048).all()
    counts = packing.repeat_counts(histogram, mixes)
    used = np.bincount(mixes.ravel(), weights=np.repeat(counts, 3), minlength=2048)
    assert (used[1:] <= histogram[1:]).all()
    # Long lengths are rare here, so they limit what can be filled; nearly all are used.
    assert used[1025:].sum() > 0.9 * histogram[1025:].sum()


def test_empty_table(spark, path):
    assert packing.pack(spark.createDataFrame([], "doc_id long, text string"), path).count() == 0
