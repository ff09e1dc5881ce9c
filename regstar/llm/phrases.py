"""Remove repeated word passages, located with Aho-Corasick automata."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.window import Window

from regstar.llm.hashing import FIRST, SECOND, marks, rolling
from regstar.llm.shards import dealt
from regstar.llm.staging import staged
from regstar.operators.joins import lookup_join

WINDOW = 20
# Words of the phrases that automata look for.  Every window holds one whose
# hash is its smallest, so repeated windows share a repeated phrase.
PHRASE = 8
# Bytes of text that share one automaton.
SHARD_BYTES = 4 << 20


class Words(NamedTuple):
    """One text's words, their hashes and those of its phrases."""

    words: list[bytes]
    hashes: np.ndarray
    phrases: np.ndarray
    marked: np.ndarray


def read_words(text: bytes | None, window: int) -> Words:
    """Split a text at ASCII white space; mark a phrase in each of its windows."""
    words = (text or b"").split()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), dtype=np.uint64, count=len(words))
    phrases = rolling(hashes, PHRASE)
    return Words(words, hashes, phrases, marks(phrases, window - PHRASE + 1))


def automaton(docs: list[Words], known: dict[int, bool]) -> ahocorasick.Automaton | None:
    """An automaton of the marked phrases in ``docs`` whose hashes are ``known``.

    A match gives the phrase's length and what ``known`` says of it.
    """
    found = ahocorasick.Automaton()
    for doc in docs:
        for i, phrase in zip(doc.marked.tolist(), doc.phrases[doc.marked].tolist()):
            if phrase in known:
                words = b" ".join([b"", *doc.words[i : i + PHRASE], b""]).decode("latin-1")
                found.add_word(words, (len(words), known[phrase]))
    if not len(found):
        return None
    found.make_automaton()
    return found


def located(doc: Words, known: ahocorasick.Automaton, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts of the windows that hold a phrase of the automaton, and for each
    whether ``known`` was true for such a phrase."""
    text = b" ".join([b"", *doc.words, b""]).decode("latin-1")
    hits = np.array([(end - length + 1, far) for end, (length, far) in known.iter(text)], dtype=np.int64).reshape(-1, 2)
    # A phrase's first character is the space before its first word.
    spaces = np.cumsum([0, *(len(w) + 1 for w in doc.words)])
    at = np.searchsorted(spaces, hits[:, 0])

    def around(at: np.ndarray) -> np.ndarray:
        edges = np.zeros(len(doc.words) + 2, dtype=np.int64)
        np.add.at(edges, np.maximum(0, at - (window - PHRASE)), 1)
        np.add.at(edges, at + 1, -1)
        return np.cumsum(edges)[: max(0, len(doc.words) - window + 1)] > 0

    starts = np.flatnonzero(around(at))
    return starts, around(at[hits[:, 1] == 1])[starts]


def _without(words: list[bytes], starts: np.ndarray, window: int) -> tuple[int, str, bytes | None]:
    """How many words the windows at ``starts`` cover, the SHA-256 of the others
    joined by spaces, and these themselves if they aren't all."""
    edges = np.zeros(len(words) + 1, dtype=np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + window, -1)
    left = b" ".join(w for w, gone in zip(words, np.cumsum(edges)[:-1].tolist()) if not gone)
    n = int((np.cumsum(edges)[:-1] > 0).sum())
    return n, hashlib.sha256(left).hexdigest(), left if n else None


def without_repeats(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = WINDOW, whole: bool = False
) -> DataFrame:
    """Find the words that earlier text already holds in a passage of ``window``.

    A word goes if it lies in ``window`` consecutive words whose sequence also
    starts earlier: in a document of smaller id, or further up in the same one.
    Windows are judged on the input.  Returns ``id_col, n_words, n_removed,
    kept_sha256`` (of the kept words joined by one space) and ``kept``: those
    words, or null where nothing was removed.  With ``whole``, ``kept`` is then
    the text as it came, and ``others`` holds the row's other columns, so that
    nothing has to be joined back by id.  A null text has no words.  Rows that
    share an id follow each other in some order; rows without one come last.

    Phrases that occur twice anywhere mark what may recur.  Documents are dealt
    over shards, each with an automaton of the marked phrases its texts can
    hold; it runs over every text of the shard.  Only windows around a match are
    compared, by two 64-bit hashes: first within the shard, then, if a phrase
    also occurs elsewhere, one row per shard and window across all.  So a passage
    in very many documents is small by the time it meets in one place.
    """
    others = [F.col(c) for c in docs.columns if whole and c not in (id_col, text_col)]
    rows = docs.select(
        F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"),
        (F.struct(*others) if others else F.lit(None).cast("boolean")).alias("others"),
    )
    kind = rows.schema["id"].dataType.simpleString()
    rows = dealt(rows.withColumn("row", F.monotonically_increasing_id()), SHARD_BYTES)

    def marked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            phrases = []
            for text in batch.column(0):
                found = read_words(text.as_py(), window)
                phrases.append(found.phrases[found.marked].view(np.int64))
            lengths = np.cumsum([0, *map(len, phrases)]).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(lengths), pa.array(np.concatenate([np.zeros(0, np.int64), *phrases])))
            yield pa.RecordBatch.from_arrays([batch.column(1), lists], ["shard", "phrases"])

    # At most one row for each shard and phrase meets in the second step.
    by_shard = rows.select("text", "shard").mapInArrow(marked, "shard int, phrases array<bigint>").select(
        "shard", F.explode("phrases").alias("phrase")
    ).groupBy("phrase", "shard").count()
    everywhere = Window.partitionBy("phrase")
    recurring = by_shard.withColumns({
        "n": F.sum("count").over(everywhere), "elsewhere": F.count("*").over(everywhere) > 1
    }).filter("n > 1").select("shard", "phrase", "elsewhere")

    def searched(texts: pa.Table, known: pa.Table) -> pa.Table:
        texts = texts.sort_by([("id", "ascending"), ("row", "ascending")])
        given = texts["text"].to_pylist()
        contents = [t or b"" for t in given]
        firsts: dict[bytes, int] = {}
        copies = [firsts.setdefault(t, i) != i for i, t in enumerate(contents)]
        found = [Words(t.split(), *[none] * 3) if again else read_words(t, window) for t, again in zip(contents, copies)]
        phrases = automaton(found, dict(zip(known["phrase"].to_numpy().view(np.uint64).tolist(), known["elsewhere"].to_pylist())))
        places = [(none, none == 0) if again or not phrases else located(d, phrases, window) for d, again in zip(found, copies)]
        starts = [at for at, _ in places]
        keys = [
            np.concatenate([none.view(np.uint64), *(rolling(d.hashes, window, base)[at] for d, at in zip(found, starts) if len(at))])
            for base in (FIRST, SECOND)
        ]
        order = np.lexsort(keys[::-1])
        again = np.zeros(len(order), dtype=bool)
        again[order[1:]] = (keys[0][order[1:]] == keys[0][order[:-1]]) & (keys[1][order[1:]] == keys[1][order[:-1]])
        columns: dict[str, list] = {field.name: [] for field in searched_schema(pa.int64(), pa.bool_())}
        del columns["id"], columns["row"], columns["others"]
        lo = 0
        for text, doc, (at, elsewhere), copy in zip(given, found, places, copies):
            hi = lo + len(at)
            # Windows new to the shard are compared with other shards' where these
            # know such a phrase.
            seen = again[lo:hi]
            new = ~seen & elsewhere
            # Every window of a copy starts earlier too.
            gone = np.arange(max(0, len(doc.words) - window + 1)) if copy else at[seen]
            n, sha, kept = _without(doc.words, gone, window)
            waits = bool(new.any()) and n < len(doc.words)
            kept = text if whole and not n else kept
            values = (
                len(doc.words), n, sha, None if waits else kept, text if waits else None, gone if waits else none,
                keys[0][lo:hi][new].view(np.int64), keys[1][lo:hi][new].view(np.int64), at[new],
            )
            for column, value in zip(columns.values(), values):
                column.append(value)
            lo = hi
        schema = searched_schema(texts.schema.field("id").type, texts.schema.field("others").type)
        return pa.Table.from_arrays([texts["id"], texts["row"], *map(pa.array, columns.values()), texts["others"]], schema.names).cast(schema)

    none = np.zeros(0, dtype=np.int64)

    def searched_schema(id_type: pa.DataType, others_type: pa.DataType) -> pa.Schema:
        kinds = {"id": id_type, "row": pa.int64(), "n_words": pa.int64(), "n_removed": pa.int64(), "kept_sha256": pa.string(), "kept": pa.binary(), "text": pa.binary()}
        return pa.schema([*kinds.items(), *((n, pa.list_(pa.int64())) for n in ("gone", "a", "b", "start")), ("others", others_type)])

    result = f"id {kind}, n_words bigint, n_removed bigint, kept_sha256 string, kept binary"

    def with_others(columns: str) -> StructType:
        return StructType.fromDDL(columns).add("others", rows.schema["others"].dataType)

    found = staged(
        rows.groupBy("shard").cogroup(recurring.groupBy("shard")).applyInArrow(
            searched,
            with_others(result.replace(",", ", row bigint,", 1) + ", text binary, gone array<bigint>, a array<bigint>, b array<bigint>, start array<bigint>"),
        ), "passages", compression="zstd",
    )
    windows = found.select("id", "row", F.inline(F.arrays_zip("a", "b", "start")))
    earlier_first = Window.partitionBy("a", "b").orderBy(F.asc_nulls_last("id"), "row", "start")
    later = windows.withColumn("place", F.row_number().over(earlier_first)).filter("place > 1")
    later = staged(later.groupBy("row").agg(F.collect_list("start").alias("later")), "later-windows")

    def removed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, n_words, *lists, carried = batch.columns
            done = [
                _without(text.as_py().split(), np.array([*gone.as_py(), *(later.as_py() or [])], dtype=np.int64), window)
                for text, gone, later in zip(*lists)
            ]
            if whole:
                done = [(n, sha, kept if n else text.as_py()) for (n, sha, kept), text in zip(done, lists[0])]
            columns = [pa.array([d[i] for d in done], k) for i, k in enumerate((pa.int64(), pa.string(), pa.binary()))]
            yield pa.RecordBatch.from_arrays([ids, n_words, *columns, carried], ["id", "n_words", "n_removed", "kept_sha256", "kept", "others"])

    # Few texts hold such windows, so as a rule the others' need not be shuffled.
    waiting = lookup_join(found.filter("text is not null"), later, "row", "left")
    changed = waiting.select("id", "n_words", "text", "gone", "later", "others").mapInArrow(removed, with_others(result))
    done = found.filter("text is null").select(*changed.columns).unionByName(changed).withColumn("kept", F.col("kept").cast("string"))
    return (done if others else done.drop("others")).withColumnRenamed("id", id_col)
