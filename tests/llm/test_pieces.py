"""SentencePiece: the same ids as the library's unigram model, and round trips."""

from __future__ import annotations

import random

import pytest
from sentencepiece import SentencePieceProcessor

from regstar.llm import pieces
from regstar.llm.tokens import tokenizer_path


@pytest.fixture(scope="module")
def path():
    return tokenizer_path("piece_bpe_32k.model")


def _field(data, at):
    """Number, value span and end of the message field that starts at ``at``."""
    def varint(at):
        value = shift = 0
        while True:
            value |= (data[at] & 127) << shift
            at, shift = at + 1, shift + 7
            if data[at - 1] < 128:
                return value, at

    tag, at = varint(at)
    if tag & 7 == 2:
        size, at = varint(at)
        return tag >> 3, at, at + size
    end = {0: lambda: varint(at)[1], 1: lambda: at + 8, 5: lambda: at + 4}[tag & 7]()
    return tag >> 3, at, end


def as_unigram(path):
    """The library's own processor over the same pieces, declared a unigram model."""
    data = bytearray(open(path, "rb").read())
    at = 0
    while at < len(data):
        number, start, at = _field(data, at)
        if number == 2:  # how it was trained
            inner = start
            while inner < at:
                number, value, inner = _field(data, inner)
                if number == 3:  # the type: 1 is unigram
                    data[value] = 1
    return SentencePieceProcessor(model_proto=bytes(data))


def texts():
    draw = random.Random(4)
    words = ["the", "thethe", "Straße", "où", "unbelievable", "tionation", "x", "inging", "der"]
    return [" ".join("".join(draw.choices(words, k=draw.randint(1, 3))) for _ in range(30)) for _ in range(40)]


def test_same_scores_as_the_library(path):
    theirs, known = as_unigram(path), pieces.vocabulary(path)
    for text in texts():
        words = pieces.WORDS.findall(pieces.SPACE + text.replace(" ", pieces.SPACE))
        ours = [i for w in words for i in pieces.encode_words([w], known)[w]]
        # The library's list of best segmentations; its single-best shortcut
        # sometimes returns one of lower score.
        want = theirs.nbest_encode_as_ids(text, 2)[0]
        # Equal totals: segmentations of one score are equally good.
        assert sum(map(theirs.get_score, ours)) == sum(map(theirs.get_score, want))
        assert theirs.decode(ours) == pieces.decode(want, known) == text


def test_shared_prefixes_change_nothing(path):
    known = pieces.vocabulary(path)
    words = {w for t in texts() for w in t.split()}
    together = pieces.encode_words(words, known)
    assert together == {w: pieces.encode_words([w], known)[w] for w in words}


def test_round_trip(spark, path):
    # Made-up odd texts: null, empty, spaces, line breaks, characters without a piece.
    rows = list(enumerate([*texts(), None, "", "   a  b ", "a\n\nb\t", "𓀀 ok 🙂", "x" * 50_000]))
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, pieces string")
    found = pieces.decoded(pieces.encode(docs, path), path).collect()
    assert {r.doc_id: r.decoded for r in found} == dict(rows)
    assert pieces.encode(docs.filter("false"), path).count() == 0
