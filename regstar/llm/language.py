"""Language identification with hyperdimensional letter profiles."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DIMENSIONS = 2048
# One slot stands for all that is no letter.  Letters whose code points differ by a
# multiple of the others share a vector; the Latin, Greek and Cyrillic lower-case letters don't.
LETTER_SLOTS = 1024
SAMPLE_PER_LANGUAGE = 2_000
UNDETERMINED = "und"
# Distinct n-grams whose vectors are built at a time.
GRAM_CHUNK = 1 << 13


@cache
def _letters() -> np.ndarray:
    """For every code point, its letter slot, or 0 for what isn't a letter."""
    alpha = np.fromiter((chr(c).isalpha() for c in range(0x110000)), dtype=bool)
    return np.where(alpha, 1 + np.arange(0x110000) % (LETTER_SLOTS - 1), 0).astype(np.uint32)


@cache
def _vectors() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Random +1/-1 vectors of all letter slots, permuted for each n-gram position."""
    base = np.random.default_rng(1).choice(np.array([-1, 1], dtype=np.int8), (LETTER_SLOTS, DIMENSIONS))
    return np.roll(base, 2, axis=1), np.roll(base, 1, axis=1), base


def profile(text: str | None) -> np.ndarray | None:
    """The unit bundle of a text's letter-trigram vectors; None without a letter.

    Letters are lower-cased, everything else counts as one space between words.
    A trigram binds its letters' vectors, each permuted by its position.
    """
    points = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    slots = np.concatenate(([0], _letters()[points], [0])).astype(np.uint32)
    slots = slots[np.concatenate(([True], (slots[1:] != 0) | (slots[:-1] != 0)))]
    if not slots.any():
        return None
    grams, counts = np.unique((slots[:-2] << 20) | (slots[1:-1] << 10) | slots[2:], return_counts=True)
    first, second, third = _vectors()
    bundle = np.zeros(DIMENSIONS, dtype=np.float64)
    for i in range(0, len(grams), GRAM_CHUNK):
        g = grams[i : i + GRAM_CHUNK]
        bound = first[g >> 20] * second[(g >> 10) & 1023] * third[g & 1023]
        bundle += counts[i : i + GRAM_CHUNK].astype(np.float32) @ bound.astype(np.float32)
    size = np.linalg.norm(bundle)
    return bundle / size if size else bundle


def prototypes(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
    sample_per_language: int = SAMPLE_PER_LANGUAGE,
) -> dict[str, np.ndarray]:
    """Each language's prototype: the unit sum of its documents' profiles.

    Learns from about ``sample_per_language`` documents of each language, drawn
    by a hash of their id.  Rows without language, id or letters teach nothing.
    What comes to the driver is one vector per language.
    """
    known = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
    known = known.dropna()
    rates = {r.lang: sample_per_language / r["count"] for r in known.groupBy("lang").count().collect()}
    if not rates:
        return {}
    rate = F.create_map(*chain.from_iterable((F.lit(k), F.lit(v)) for k, v in rates.items()))[F.col("lang")]
    drawn = known.filter(F.pmod(F.xxhash64("id"), F.lit(1 << 20)) < rate * (1 << 20)).select("lang", "text")

    def bundled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(*(c.to_pylist() for c in batch.columns)):
                if (found := profile(text)) is not None:
                    # Whole numbers add up to the same sum in any order.
                    sums[lang] = sums.get(lang, 0) + np.rint(found * 1e6).astype(np.int64)
        yield pa.RecordBatch.from_arrays(
            [pa.array(sums, pa.string()), pa.array(map(list, sums.values()), pa.list_(pa.int64()))], ["lang", "bundle"]
        )

    parts = drawn.mapInArrow(bundled, "lang string, bundle array<bigint>")
    sums = parts.select("lang", F.posexplode("bundle")).groupBy("lang", "pos").agg(F.sum("col").alias("sum"))
    found: dict[str, np.ndarray] = {}
    for r in sums.collect():
        found.setdefault(r.lang, np.zeros(DIMENSIONS))[r.pos] = r.sum
    return {k: v / np.linalg.norm(v) for k, v in sorted(found.items()) if v.any()}


def predict_languages(
    docs: DataFrame, learned: dict[str, np.ndarray], id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``id_col, lang_pred, score``: the language whose prototype is nearest by cosine.

    ``score`` is that cosine, from 0 to 1.  A null text or one without a letter
    gets ``und`` and 0, and so does every text when nothing was learned.  Equal
    cosines go to the language first in order of name.
    """
    names, matrix = list(learned), np.array(list(learned.values()), dtype=np.float64)

    def guessed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs, scores = [], []
            for text in batch.column(1):
                found = profile(text.as_py()) if names else None
                likeness = None if found is None else matrix @ found
                langs.append(UNDETERMINED if found is None else names[int(likeness.argmax())])
                scores.append(0.0 if found is None else float(min(1.0, max(0.0, likeness.max()))))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(langs, pa.string()), pa.array(scores)], ["id", "lang_pred", "score"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(guessed, f"id {kind}, lang_pred string, score double").withColumnRenamed("id", id_col)


def in_learned_language(docs: DataFrame, learned: dict[str, np.ndarray], least: float, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text has letters and a cosine of ``least`` or
    more with some learned language.  Where nothing was learned, every text that
    has a letter stays.  Texts don't leave their partition."""
    matrix = np.array(list(learned.values()), dtype=np.float64)
    place = docs.columns.index(text_col)

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = (profile(text.as_py()) for text in batch.column(place))
            likely = [f is not None and (not len(matrix) or bool((matrix @ f).max() >= least)) for f in found]
            yield batch.filter(pa.array(likely, pa.bool_()))

    return docs.mapInArrow(kept, docs.schema)


def held_out(id_col: str = "doc_id") -> Column:
    """A fixed quarter of all ids, kept from learning to measure accuracy on."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 4 == 2
