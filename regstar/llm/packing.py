"""Pack tokenised documents into sequences of one window length."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from regstar.llm.staging import staged
from regstar.llm.tokens import encoder

WINDOW = 2048
END_ID = 1
# Combinations of three lengths are tried with a shortest length on this grid.
SHORTEST_STEP = 64
SOLVER_STEPS = 300
# Rows that one task numbers or adds up in order.
ROWS_PER_PART = 50_000
# Bytes of ids in one batch that goes back to Spark.
BATCH_BYTES = 8 << 20


def tokenised(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text", end_id: int = END_ID) -> DataFrame:
    """``id, n_tokens, ids`` of every document, with ``end_id`` after its text.

    ``ids`` holds little-endian unsigned integers of two bytes, or of four if
    the vocabulary needs them.  A null text counts as empty.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, width = encoder(tokenizer), id_type(tokenizer)

        def packed(ids: list, counts: list, blobs: list, schema: pa.Schema) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(ids, schema[0].type), pa.array(counts, pa.int64()), pa.array(blobs, pa.binary())], ["id", "n_tokens", "ids"])

        for batch in batches:
            ids, counts, blobs, size = [], [], [], 0
            for doc, text in zip(*batch.columns):
                found = coder.encode(text.as_py() or "", allowed_special="all")
                found.append(end_id)
                ids.append(doc.as_py())
                counts.append(len(found))
                blobs.append(np.array(found, dtype=width).tobytes())
                size += len(blobs[-1])
                if size > BATCH_BYTES:
                    yield packed(ids, counts, blobs, batch.schema)
                    ids, counts, blobs, size = [], [], [], 0
            yield packed(ids, counts, blobs, batch.schema)

    return rows.mapInArrow(encoded, f"id {kind}, n_tokens bigint, ids binary")


def id_type(tokenizer: str) -> str:
    """The narrowest of two unsigned types that holds the vocabulary's ids."""
    return "<u2" if encoder(tokenizer).n_vocab <= 1 << 16 else "<u4"


class Slot(NamedTuple):
    """Where documents of one length go: those ranked ``first`` to ``last``
    take offset ``offset`` of sequences ``sequence``, ``sequence + 1``, ..."""

    length: int
    first: int
    last: int
    sequence: int
    offset: int


def combinations(window: int = WINDOW) -> np.ndarray:
    """All pairs of lengths that fill a window, and triples with a shortest
    length on a grid; a pair has a third length of 0."""
    short = np.arange(1, window // 2 + 1)
    pairs = np.stack([np.zeros_like(short), short, window - short], axis=1)
    triples = [
        (a, b, window - a - b)
        for a in range(SHORTEST_STEP, window // 3 + 1, SHORTEST_STEP) for b in range(a, (window - a) // 2 + 1)
    ]
    return np.concatenate([pairs, np.array(triples, dtype=pairs.dtype).reshape(-1, 3)])


def repeat_counts(histogram: np.ndarray, mixes: np.ndarray) -> np.ndarray:
    """How often to use each combination: non-negative least squares, rounded.

    Minimises the squared difference between the lengths used and the
    ``histogram`` (documents by length) by accelerated projected gradient steps.
    Rounding starts with the most used combination and never takes more
    documents of a length than there are.
    """
    window = len(histogram)
    target = histogram.astype(np.float64)
    target[0] = 0

    def used(x: np.ndarray) -> np.ndarray:
        total = np.bincount(mixes.ravel(), weights=np.repeat(x, 3), minlength=window)[:window]
        total[0] = 0
        return total

    per_length = np.bincount(mixes.ravel(), minlength=window)
    step = 1.0 / (3 * per_length[1:].max())
    x = ahead = np.zeros(len(mixes))
    pace = 1.0
    for _ in range(SOLVER_STEPS):
        miss = used(ahead) - target
        new = np.maximum(0.0, ahead - step * miss[mixes].sum(axis=1))
        faster = (1 + (1 + 4 * pace * pace) ** 0.5) / 2
        ahead, x, pace = new + (pace - 1) / faster * (new - x), new, faster
    left, counts = histogram.copy(), np.zeros(len(mixes), dtype=np.int64)
    for i in np.argsort(-x, kind="stable"):
        if x[i] < 0.5:
            break
        lengths, times = np.unique(mixes[i][mixes[i] > 0], return_counts=True)
        counts[i] = min(round(x[i]), *(left[lengths] // times))
        left[lengths] -= counts[i] * times
    return counts


def slots(histogram: np.ndarray, first_sequence: int) -> tuple[list[Slot], int]:
    """The places that the solved combinations offer, and the next free sequence."""
    mixes = combinations(len(histogram))
    ranked = np.zeros(len(histogram), dtype=np.int64)
    found, sequence = [], first_sequence
    for mix, n in zip(mixes.tolist(), repeat_counts(histogram, mixes).tolist()):
        offset = 0
        for length in mix if n else ():
            if length:
                found.append(Slot(length, int(ranked[length]), int(ranked[length]) + n - 1, sequence, offset))
                ranked[length] += n
                offset += length
        sequence += n
    return found, sequence


def _running(rows: DataFrame, by: list[str], value: str, name: str, n_rows: int) -> DataFrame:
    """Add ``name``: the sum of ``value`` over all earlier rows with equal ``by``.

    Rows are dealt over parts, so no group is summed in one task: each part's
    total comes first, then the order within the part.
    """
    dealt = rows.withColumn("part", F.pmod(F.xxhash64("row"), F.lit(1 + n_rows // ROWS_PER_PART)))
    before = (Window.unboundedPreceding, -1)
    totals = dealt.groupBy(*by, "part").agg(F.sum(value).alias("total")).withColumn(
        "base", F.coalesce(F.sum("total").over(Window.partitionBy(*by).orderBy("part").rowsBetween(*before)), F.lit(0))
    ).drop("total")
    inside = F.coalesce(F.sum(value).over(Window.partitionBy(*by, "part").orderBy("row").rowsBetween(*before)), F.lit(0))
    return dealt.withColumn("inside", inside).join(totals, [*by, "part"]).withColumn(
        name, F.col("base") + F.col("inside")
    ).drop("part", "inside", "base")


def placed(lengths: DataFrame, window: int = WINDOW) -> DataFrame:
    """Give every document, ``row, n_tokens``, its place in the sequences.

    Whole windows of a document become sequences from ``full_sequence`` on.
    What remains starts at ``offset`` of ``sequence``; ``head`` ids of it fit
    there, and the others start the next sequence.

    The remainders' histogram (at most one row per length) decides which
    combinations of two or three of them fill a window exactly, and how often.
    Remainders left over by rounding are laid end to end and cut at windows.
    """
    tail = lengths.select("row", "n_tokens", (F.col("n_tokens") % window).alias("length"), F.floor(F.col("n_tokens") / window).alias("full"))
    bins = tail.groupBy("length").agg(F.count("*").alias("n"), F.sum("full").alias("full")).collect()
    histogram = np.zeros(window, dtype=np.int64)
    for b in bins:
        histogram[b.length] = b.n
    n_rows, n_full = int(histogram.sum()), sum(b.full for b in bins)
    offers, free = slots(histogram, n_full)
    spark = lengths.sparkSession
    offered = spark.createDataFrame(offers, "length long, first long, last long, first_sequence long, offset long")
    ranked = _running(tail.withColumn("one", F.lit(1)), ["length"], "one", "rank", n_rows).join(
        # One row for each used length of a combination, however many documents.
        F.broadcast(offered.withColumnRenamed("length", "of")),
        (F.col("length") == F.col("of")) & F.col("rank").between(F.col("first"), F.col("last")), "left",
    )
    ranked = staged(ranked.select(
        "row", "length", "full", (F.col("first_sequence") + F.col("rank") - F.col("first")).alias("sequence"), "offset"
    ), "placements")
    fits = ranked.filter("sequence is not null or length = 0").withColumn("head", F.col("length"))
    laid = _running(ranked.filter("sequence is null and length > 0"), [], "length", "at", n_rows)
    laid = laid.withColumns({"sequence": F.floor(F.col("at") / window) + free, "offset": F.col("at") % window})
    laid = laid.withColumn("head", F.least(F.col("length"), window - F.col("offset"))).drop("at")
    return _running(fits.unionByName(laid), [], "full", "full_sequence", n_rows).select(
        "row", "full", "full_sequence", "length", "sequence", "offset", "head"
    )


def pack(
    docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text",
    window: int = WINDOW, end_id: int = END_ID,
) -> DataFrame:
    """Cut all documents into pieces that fill sequences of ``window`` ids.

    Returns a row for each piece: ``id_col``, ``start`` (its document's ids
    before it), ``length``, ``doc_tokens``, ``sequence_id``, ``offset`` (where it
    starts in its sequence) and ``ids`` (little-endian unsigned 32-bit).  Every
    sequence but the last is full.  Null and empty texts still bring their end
    id; repeated rows are packed one by one; no rows give no sequences.
    """
    # Ids are stored once, so that planning doesn't tokenise a second time.
    rows = tokenised(docs, tokenizer, id_col, text_col, end_id).withColumn("row", F.monotonically_increasing_id())
    rows = staged(rows, "tokens", compression="zstd")
    joined = rows.join(placed(rows.select("row", "n_tokens"), window), "row")
    kind, width = rows.schema["id"].dataType.simpleString(), id_type(tokenizer)
    numbers = ["start", "length", "doc_tokens", "sequence_id", "offset"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pieces, size = [], 0
            for doc, n, blob, *place in zip(*batch.columns):
                full, full_sequence, length, sequence, offset, head = (p.as_py() for p in place)
                spans = [(i * window, window, full_sequence + i, 0) for i in range(full)]
                spans += [(full * window, head, sequence, offset)] if length else []
                spans += [(full * window + head, length - head, sequence + 1, 0)] if length > (head or 0) else []
                ids = np.frombuffer(blob.as_buffer(), dtype=width).astype("<u4")
                for start, long, at, there in spans:
                    pieces.append((doc.as_py(), start, long, n.as_py(), at, there, ids[start : start + long].tobytes()))
                    size += 4 * long
                    if size > BATCH_BYTES:
                        yield batched(pieces, batch.schema[0].type)
                        pieces, size = [], 0
            if pieces:
                yield batched(pieces, batch.schema[0].type)

    def batched(pieces: list[tuple], id_kind: pa.DataType) -> pa.RecordBatch:
        ids, *others, blobs = zip(*pieces)
        return pa.RecordBatch.from_arrays(
            [pa.array(ids, id_kind), *(pa.array(o, pa.int64()) for o in others), pa.array(blobs, pa.binary())], ["id", *numbers, "ids"]
        )

    columns = ["id", "n_tokens", "ids", "full", "full_sequence", "length", "sequence", "offset", "head"]
    return joined.select(*columns).mapInArrow(
        cut, f"id {kind}, {', '.join(f'{n} bigint' for n in numbers)}, ids binary"
    ).withColumnRenamed("id", id_col)
