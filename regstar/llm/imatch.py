"""Document fingerprints from terms of middling rarity, all in Spark SQL expressions."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Terms are told apart by this many bits of their hash.
TERM_BITS = 20
# The band: natural logarithms of all documents over those with the term.
MIN_IDF = 3.0
MAX_IDF = 7.0
# Disjoint random subsets of the lexicon, and how much of each is kept at each
# level: thin subsets survive edits of long texts, full ones describe short texts.
SUBSETS = 32
KEPT_OF = (1, 8, 64)
DIGITS = 4
EMPTY = "-" * DIGITS


def _with(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then`` applied to a value that is computed once, however often it is used."""
    return F.get(F.transform(F.array(value), then), 0)


def term_codes(text: Column) -> Column:
    """The distinct terms of a text as numbers under ``2 ** TERM_BITS``.

    Terms are lower-cased and separated by ASCII white space.
    """
    words = F.split(F.translate(F.lower(F.coalesce(text, F.lit(""))), "\t\n\x0b\x0c\r", "     "), " ")
    hashed = F.transform(F.filter(words, lambda w: w != ""), lambda w: F.pmod(F.xxhash64(w), F.lit(1 << TERM_BITS)).cast("int"))
    return F.array_distinct(hashed)


def lexicon(docs: DataFrame, text_col: str = "text", min_idf: float = MIN_IDF, max_idf: float = MAX_IDF) -> list[int]:
    """The terms whose inverse document frequency lies in the band, as a bit set.

    Frequencies cover all of ``docs``.  The result is one 64-bit word for every
    64 term codes, so its size doesn't depend on the corpus.
    """
    rows = docs.select(term_codes(F.col(text_col)).alias("codes"))
    found = rows.select(F.explode("codes").alias("code")).groupBy("code").count()
    idf = F.log(F.lit(rows.count()) / F.col("count"))
    words = found.filter(idf.between(min_idf, max_idf)).groupBy(F.shiftright("code", 6).alias("word")).agg(
        F.expr("bit_or(shiftleft(1L, code & 63))").alias("bits")
    )
    bits = [0] * (1 << (TERM_BITS - 6))
    for r in words.collect():
        bits[r.word] = r.bits
    return bits


def fingerprint(text: Column, lexicon_bits: Sequence[int]) -> Column:
    """The fingerprint of a text: a hash for every random subset of the lexicon.

    Each hash covers the text's distinct terms in that subset, in order; a
    subset without any of them shows dashes.  A text without any term of the
    lexicon is described by all of its terms, so texts of equal words always
    get equal fingerprints.  Null counts as empty.
    """
    # One constant array: Spark folds the cast when it plans the query.
    known = F.split(F.lit(" ".join(map(str, lexicon_bits))), " ").cast("array<bigint>")

    def terms(codes: Column) -> Column:
        inside = F.filter(codes, lambda c: F.getbit(F.get(known, F.shiftright(c, 6)), c.bitwiseAND(63)) == 1)
        return _with(inside, lambda found: F.array_sort(F.when(F.size(found) > 0, found).otherwise(codes)))

    def subsets(codes: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.lit(SUBSETS - 1)), lambda s: F.filter(codes, lambda c: c % SUBSETS == s))

    def hashed(part: Column) -> Column:
        return F.when(F.size(part) == 0, F.lit(EMPTY)).otherwise(F.lower(F.right(F.hex(F.xxhash64(part)), F.lit(DIGITS))))

    def hashes(parts: Column) -> Column:
        levels = F.transform(F.array(*map(F.lit, KEPT_OF)), lambda kept_of: F.transform(
            parts, lambda part: hashed(F.filter(part, lambda c: F.shiftright(c, 5) % kept_of == 0))
        ))
        return F.concat_ws("", F.flatten(levels))

    return _with(_with(_with(term_codes(text), terms), subsets), hashes)


def likeness(a: Column, b: Column) -> Column:
    """How alike two fingerprints are, from 0 to 1.

    For each level, the share of equal hashes among subsets that either text
    has terms in; the level with the highest share counts.  Thin levels count
    only with four such subsets or more.  Equal fingerprints are at 1.
    """
    cells = F.sequence(F.lit(0), F.lit(SUBSETS * len(KEPT_OF) - 1))
    equal = F.filter(
        F.transform(cells, lambda i: F.struct(
            F.floor(i / SUBSETS).alias("level"),
            F.substring(a, i * DIGITS + 1, F.lit(DIGITS)).alias("x"), F.substring(b, i * DIGITS + 1, F.lit(DIGITS)).alias("y"),
        )),
        lambda c: (c["x"] != EMPTY) | (c["y"] != EMPTY),
    )

    def share(level: int, least: int) -> Callable[[Column], Column]:
        def of(part: Column) -> Column:
            return F.when(F.size(part) >= least, F.size(F.filter(part, lambda c: c["x"] == c["y"])) / F.size(part)).otherwise(0.0)

        return lambda found: _with(F.filter(found, lambda c: c["level"] == level), of)

    shares = [share(i, 4 if i else 1) for i in range(len(KEPT_OF))]
    return F.when(a == b, 1.0).otherwise(_with(equal, lambda found: F.greatest(*(s(found) for s in shares))))
