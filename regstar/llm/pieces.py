"""SentencePiece encoding and decoding with a trie of the text's own words."""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterable, Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

SPACE = "▁"
# An unknown character costs this much more than the worst piece.
UNKNOWN_PENALTY = 10.0
# A word starts at its space marks; no piece goes on past one.
WORDS = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
# Encoded words that a Python worker remembers between batches.
REMEMBERED = 300_000


class Vocabulary(NamedTuple):
    """The pieces of a SentencePiece model."""

    ids: dict[str, int]
    endings: dict[str, float]
    unknown: float
    bytes: list[int]
    texts: list[bytes]


@cache
def _remembered(path: str) -> dict[str, tuple[bytes, bytes]]:
    """Words that this process has encoded before: ids as 32-bit numbers, and their text."""
    return {}


@cache
def vocabulary(path: str) -> Vocabulary:
    """Read a model file once in each process."""
    model = SentencePieceProcessor(model_file=path)
    ids, by_byte, texts = {}, [model.unk_id()] * 256, []
    for i in range(model.vocab_size()):
        piece = model.id_to_piece(i)
        if model.is_byte(i):
            by_byte[int(piece[3:5], 16)] = i
            texts.append(bytes([int(piece[3:5], 16)]))
        elif model.is_control(i) or model.is_unknown(i):
            texts.append(" ⁇ ".encode() if model.is_unknown(i) else b"")
        else:
            ids[piece] = i
            texts.append(piece.replace(SPACE, " ").encode())
    scores = {p: model.get_score(i) for p, i in ids.items()}
    # How pieces end, with the score of those endings that are pieces themselves.
    endings = dict.fromkeys((p[i:] for p in ids for i in range(1, len(p))), float("-inf")) | scores
    return Vocabulary(ids, endings, min(scores.values()) - UNKNOWN_PENALTY, by_byte, texts)


def encode_words(words: Iterable[str], known: Vocabulary) -> dict[str, list[int]]:
    """The best segmentation of every word: the one of highest total score.

    The distinct words in order are a trie walked depth-first: each word keeps
    the forward scores of the prefix that it shares with the one before, and
    only the rest of it is scored.  Of equal scores, the longer last piece wins.
    Characters without a piece are written as bytes.
    """
    best, back, last = [0.0], [0], ""
    found = {}
    score_of, id_of = known.endings.get, known.ids.get
    for word in sorted(set(words)):
        shared = 0
        for a, b in zip(word, last):
            if a != b:
                break
            shared += 1
        del best[shared + 1 :], back[shared + 1 :]
        for end in range(shared + 1, len(word) + 1):
            top, start = best[end - 1] + known.unknown, end - 1
            for i in range(end - 1, -1, -1):
                score = score_of(word[i:end])
                if score is None:
                    break
                score += best[i]
                if score >= top:
                    top, start = score, i
            best.append(top)
            back.append(start)
        ids, end = [], len(word)
        while end:
            piece = word[back[end] : end]
            number = id_of(piece)
            if number is None:
                ids += [known.bytes[b] for b in reversed(piece.encode())]
            else:
                ids.append(number)
            end = back[end]
        found[word], last = ids[::-1], word
    return found


def _written(ids: Iterable[int], known: Vocabulary) -> bytes:
    return b"".join([known.texts[i] for i in ids])


def decode(ids: Iterable[int], known: Vocabulary) -> str:
    """The text of ``ids``; bytes that aren't UTF-8 show as U+FFFD."""
    return _written(ids, known).decode("utf-8", "replace").removeprefix(" ")


def encode(docs: DataFrame, model: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, pieces, same_text``: every text as ids of a SentencePiece vocabulary.

    Segments by piece scores, as a unigram model does, whatever type the file
    declares.  The text isn't normalised; a space is put before it, and a null
    text gives null, an empty one no ids.  Each batch of documents encodes its
    distinct words once.  ``same_text`` tells whether the ids decode to the text,
    which they don't where it holds a space mark itself.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, seen = vocabulary(model), _remembered(model)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                texts = part.column(1).to_pylist()
                split = [t and WORDS.findall(SPACE + t.replace(" ", SPACE)) for t in texts]
                if len(seen) > REMEMBERED:
                    seen.clear()
                new = encode_words({w for words in split for w in words or ()} - seen.keys(), known)
                seen.update({w: (array("i", x).tobytes(), _written(x, known)) for w, x in new.items()})
                found = [None if t is None else [seen[w] for w in t] for t in split]
                ids = [None if x is None else np.frombuffer(b"".join([i for i, _ in x]), dtype=np.int32) for x in found]
                same = [None if x is None else b"".join([w for _, w in x]).removeprefix(b" ") == t.encode() for x, t in zip(found, texts)]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(ids, pa.list_(pa.int32())), pa.array(same, pa.bool_())], ["id", "pieces", "same_text"]
                )

    return rows.mapInArrow(encoded, f"id {kind}, pieces array<int>, same_text boolean").withColumnRenamed("id", id_col)


def decoded(rows: DataFrame, model: str, pieces_col: str = "pieces") -> DataFrame:
    """Add ``decoded``, the text of each row's ids; null stays null."""

    @F.pandas_udf("string")
    def text_of(ids):
        known = vocabulary(model)
        return ids.map(lambda x: None if x is None else decode(x.tolist(), known))

    return rows.withColumn("decoded", text_of(pieces_col))
