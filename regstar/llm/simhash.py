"""Near-duplicate documents by SimHash fingerprints a few bits apart."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regstar.llm.components import connected_components
from regstar.llm.staging import staged
from regstar.operators.joins import lookup_join

SHINGLE_WORDS = 3
MAX_BITS = 3
HASH_SEED = 42
# Shingles whose bits are counted at a time: 64 bytes each.
VOTE_CHUNK = 1 << 16


def fingerprint(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of one UTF-8 text, as a signed integer.

    A-Z is lower-cased, words are split at ASCII white space, and every run of
    ``shingle_words`` words votes with its hash, repeats included.  A shorter
    text votes as a whole; a text without words, or null, gets 0.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(shingle_words))) if len(words) >= shingle_words else [words]
    hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(r), HASH_SEED) for r in runs), dtype="<u8")
    votes = np.zeros(64, dtype=np.int64)
    for i in range(0, len(hashes), VOTE_CHUNK):
        part = hashes[i : i + VOTE_CHUNK].view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(votes * 2 > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """``id_col, fingerprint`` (a long) for every row of ``docs``."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(t.as_py(), shingle_words) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints, pa.int64())], ["id", "fingerprint"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(hashed, f"id {kind}, fingerprint bigint").withColumnRenamed("id", id_col)


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def near_fingerprints(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Pairs ``a < b`` of distinct fingerprints at most ``max_bits`` bits apart.

    The 64 bits are cut into so few segments that, between two such
    fingerprints, at least one segment differs in one bit or none.  Every
    fingerprint is indexed under each of its segments with each bit in turn
    left out; near fingerprints meet under equal keys and are then verified
    in full.  The first key under which a pair can meet is the only one that
    emits it.
    """
    n = max_bits // 2 + 1
    cuts = [64 * i // n for i in range(n + 1)]
    masks = [(1 << hi) - (1 << lo) for lo, hi in zip(cuts, cuts[1:])]
    keys = F.array(*(
        F.struct(F.lit(bit).alias("bit"), F.lit(_signed(mask & ~(1 << bit))).alias("kept"))
        for mask, lo, hi in zip(masks, cuts, cuts[1:]) for bit in range(lo, hi)
    ))
    index = (
        prints.select("fingerprint").filter("fingerprint is not null").distinct()
        .select("fingerprint", F.explode(keys).alias("key"))
        .select("fingerprint", "key.bit", F.col("fingerprint").bitwiseAND(F.col("key.kept")).alias("rest"))
    )
    apart = F.col("x.fingerprint").bitwiseXOR(F.col("y.fingerprint"))
    bit = F.col("x.bit")

    def first_met(j: int) -> Column:
        here = apart.bitwiseAND(F.lit(_signed(masks[j])))
        single = (here == F.expr("shiftleft(1L, x.bit)")) | ((here == 0) & (bit == cuts[j]))
        earlier = (F.bit_count(apart.bitwiseAND(F.lit(_signed(m)))) > 1 for m in masks[:j])
        return reduce(Column.__and__, earlier, (bit >= cuts[j]) & (bit < cuts[j + 1]) & single)

    # The index has 64 rows for each fingerprint, which Spark's size estimate leaves out:
    # without the hint it would send the whole index to every task.
    return index.alias("x").join(
        index.alias("y").hint("merge"),
        (bit == F.col("y.bit")) & (F.col("x.rest") == F.col("y.rest"))
        & (F.col("x.fingerprint") < F.col("y.fingerprint")) & (F.bit_count(apart) <= max_bits)
        & reduce(Column.__or__, (first_met(j) for j in range(n))),
    ).select(F.col("x.fingerprint").alias("a"), F.col("y.fingerprint").alias("b"))


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS,
) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of ``max_bits`` bits.

    Returns ``id_col``, ``fingerprint`` (16 hex digits) and ``component_id``,
    the smallest id reachable.  Null and wordless texts share fingerprint zero
    and are linked like any other.  Repeated rows come back repeated.

    Only distinct fingerprints are compared, so any number of exact copies
    costs one entry in the index; they join their group by fingerprint.
    """
    prints = staged(fingerprints(docs, id_col, text_col, shingle_words), "fingerprints")
    roots = connected_components(near_fingerprints(prints, max_bits))
    root = F.coalesce("component", "fingerprint")
    firsts = (
        prints.groupBy("fingerprint").agg(F.min(id_col).alias("first"))
        .join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
        .select("fingerprint", "first", root.alias("root"))
    )
    least = firsts.groupBy("root").agg(F.min("first").alias("component_id"))
    groups = firsts.join(least, "root").select("fingerprint", "component_id")
    return prints.join(groups, "fingerprint").select(
        id_col, F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def one_per_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with exactly one row of each group of near duplicates.

    The row of smallest id stays.  Of rows that share it, one does; a row
    without an id only does if no row of its group has one.  ``docs`` is stored first,
    unless it is a table read from files as it is.
    """
    # Ids may repeat or be null, so a row is known by its place in the stored files.
    at = F.struct(F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("index")).alias("row")
    try:
        numbered = docs.select(F.struct("*").alias("doc"), at)
    except AnalysisException:
        numbered = staged(docs, "documents").select(F.struct("*").alias("doc"), at)
    doc_id = F.col("doc")[id_col]
    place = F.struct(doc_id.isNull().alias("unnamed"), doc_id.alias("id"), "row")
    groups = near_duplicates(numbered.select(place.alias("place"), F.col("doc")[text_col].alias("text")), "place", "text")
    others = staged(groups.filter("place.row <> component_id.row").select("place.row"), "near-duplicates")
    return lookup_join(numbered, others, "row", "left_anti").select("doc.*")
