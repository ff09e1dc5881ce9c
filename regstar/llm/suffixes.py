"""Remove byte strings that occur more than once, found in suffix arrays."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from regstar.llm.hashing import FIRST, SECOND, between, lowest, marks, rolling
from regstar.llm.shards import dealt
from regstar.llm.staging import staged

WIDTH = 400
# Of every SPAN runs of RUN bytes in a row, the one of lowest hash is marked.  A string of
# WIDTH bytes recurs only if the marked run of each such span in it does.
RUN = 64
SPAN = 112
# Strings that are compared with their neighbours at a time.
COMPARED = 1 << 14
SHARD_BYTES = 2 << 20
# Phrases of the suffix arrays: one byte pair in so many ends one.
CUTS = np.random.default_rng(4).random((256, 256)) < 1 / 16
BYTE_VALUES = np.random.default_rng(3).integers(1, 1 << 63, 256, dtype=np.uint64)


def suffix_array(text: Sequence[int]) -> list[int]:
    """The suffixes of ``text`` in order; its last symbol must be its smallest, once.

    First, suffixes are grouped by their longest Lyndon prefix.  Groups are taken
    from the largest down.  Each member points at the nearest suffix before it in a
    smaller group, whose prefix it continues: the suffixes pointed at leave their
    group for new ones right above it, by how many pointers they got.  Then each
    suffix, in order, puts those whose Lyndon prefix ends before it next in their
    group.  Both parts take linear time and rename nothing.
    """
    n = len(text)
    order = np.argsort(np.asarray(text), kind="stable")
    ranked = np.asarray(text)[order]
    firsts = np.concatenate([[True], ranked[1:] != ranked[:-1]])
    starts = np.flatnonzero(firsts)
    group_of = np.empty(n, dtype=np.int64)
    group_of[order] = starts[np.cumsum(firsts) - 1]
    places = np.empty(n, dtype=np.int64)
    places[order] = np.arange(n)
    sizes = np.zeros(n, dtype=np.int64)
    sizes[starts] = np.diff(np.append(starts, n))
    at, group, place, size = order.tolist(), group_of.tolist(), places.tolist(), sizes.tolist()
    smaller, length = [-1] * n, [1] * n
    high = n - 1
    while high >= 0:
        low = group[at[high]]
        members = sorted(at[low : high + 1])
        pointers: dict[int, int] = {}
        for i in members:
            p = i - 1
            while p >= 0 and group[p] >= low:
                p = smaller[p]
            smaller[i] = p
            if p >= 0:
                pointers[p] = pointers.get(p, 0) + 1
        levels: dict[int, list[int]] = {}
        for p, times in pointers.items():
            levels.setdefault(times, []).append(p)
        unit = length[members[0]]
        for times in sorted(levels, reverse=True):
            moved = levels[times]
            for j in moved:
                g = group[j]
                size[g] -= 1
                last, now = g + size[g], place[j]
                other = at[last]
                at[now], place[other], at[last], place[j] = other, now, j, last
            for j, new in zip(moved, [group[j] + size[group[j]] for j in moved]):
                group[j] = new
                size[new] += 1
                length[j] += times * unit
        high = low - 1
    head, following = [-1] * (n + 1), [-1] * n
    for i, long in enumerate(length):
        following[i], head[i + long] = head[i + long], i
    found, free = [n - 1] * n, list(range(n))
    for rank in range(n):
        j = head[found[rank]]
        while j >= 0:
            g = group[j]
            found[free[g]] = j
            free[g] += 1
            j = following[j]
    return found


def _covered(n: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    edges = np.zeros(n + 1, dtype=np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, ends, -1)
    return np.cumsum(edges)[:n] > 0


def _runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of true values."""
    steps = np.diff(np.concatenate([[0], flags.astype(np.int8), [0]]))
    return np.flatnonzero(steps == 1), np.flatnonzero(steps == -1)


def _result(text: bytes, gone: np.ndarray) -> tuple[int, int, str, bytes]:
    kept = np.frombuffer(text, dtype=np.uint8)[~gone].tobytes()
    return int(gone.sum()), len(_runs(gone)[0]), hashlib.sha256(kept).hexdigest(), kept


def _phrases(text: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray]:
    """Cut ``text`` into phrases; return the cuts, and for each byte the first cut that it sees.

    A cut follows every byte pair that ``CUTS`` names and, after ``longest`` bytes
    without one, every byte.  A byte sees the first such pair from itself on.  So
    equal strings see their cuts at equal places, whatever stands before them.
    """
    n = len(text)
    place = np.arange(n + 1)
    pair = np.zeros(n + 1, dtype=bool)
    pair[2:] = CUTS[text[:-1], text[1:]]
    far = place - np.maximum.accumulate(np.where(pair, place, 0)) >= longest
    pairs = np.append(np.flatnonzero(pair), 2 * n + 2)
    seen = np.minimum(pairs[np.searchsorted(pairs, place + 2)], place + longest + 1)
    return np.flatnonzero(pair | far | (place == n)), np.minimum(seen, n)


def repeated(texts: list[np.ndarray], starts: list[np.ndarray], width: int) -> np.ndarray:
    """Number the strings of ``width`` bytes at ``starts``: equal ones alike.

    The bytes that these strings cover are cut into phrases, numbered in the order of
    their bytes, and these numbers go into one suffix array.  Strings sorted by their
    bytes before the first phrase, then by the place of the suffix there, have equal ones
    as neighbours, so each is compared with the one before it and no other.
    """
    phrases: dict[bytes, int] = {}
    symbols, heads, nexts, size = [], [], [], 0
    for text, at in zip(texts, starts):
        lows, highs = _runs(_covered(len(text), at, at + width))
        for low, high in zip(lows.tolist(), highs.tolist()):
            part = text[low:high]
            inside = at[(at >= low) & (at < high)] - low
            cuts, seen = _phrases(part, width // 4)
            content, edges = part.tobytes(), cuts.tolist()
            symbols += [phrases.setdefault(content[i:j], len(phrases)) for i, j in zip(edges, edges[1:])]
            symbols.append(-1)
            first = seen[inside]
            heads.append(between(BYTE_VALUES[part], inside, first))
            nexts.append(np.searchsorted(cuts, first) + size)
            size += len(cuts)
    if not symbols:
        return np.zeros(0, dtype=np.int64)
    ranks = np.empty(len(phrases) + 1, dtype=np.int64)
    ranks[[phrases[p] for p in sorted(phrases)]] = np.arange(len(phrases)) + 2
    ranks[-1] = 1
    place = np.empty(size + 1, dtype=np.int64)
    place[suffix_array(np.append(ranks[symbols], 0))] = np.arange(size + 1)
    order = np.lexsort((place[np.concatenate(nexts)], np.concatenate(heads)))
    offsets = np.cumsum([0, *map(len, texts)])
    at = np.concatenate([found + offset for found, offset in zip(starts, offsets)])[order]
    strings = np.lib.stride_tricks.sliding_window_view(np.concatenate(texts), width)
    new = np.ones(len(order), dtype=bool)
    for i in range(1, len(order), COMPARED):
        some = strings[at[i - 1 : i + COMPARED]]
        new[i : i + COMPARED] = (some[1:] != some[:-1]).any(axis=1)
    groups = np.empty(len(order), dtype=np.int64)
    groups[order] = np.cumsum(new) - 1
    return groups


def without_repeated_strings(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = WIDTH) -> DataFrame:
    """Remove every byte in a string of ``width`` bytes that starts anywhere else too.

    All copies go, the first as well; overlapping ones count, and strings are judged
    on the input.  Returns ``id_col, n_bytes, n_removed, n_spans`` (removed runs),
    ``kept_sha256`` and ``kept``, the remaining bytes.  A null text is empty; every
    row is a document of its own, whatever its id.

    Similar texts are dealt to one shard.  There a suffix array covers the strings
    around marked runs that recur.  Strings whose run also occurs in other shards
    are compared across these by two hashes, one row per shard and string.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col).cast("binary"), F.lit(b"")).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    rows = dealt(rows.withColumn("row", F.monotonically_increasing_id()), SHARD_BYTES)

    def marked(text: np.ndarray) -> np.ndarray:
        hashes = rolling(BYTE_VALUES[text], RUN)
        return hashes[marks(hashes, SPAN)]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [marked(np.frombuffer(t.as_py(), dtype=np.uint8)).view(np.int64) for t in batch.column(0)]
            yield pa.RecordBatch.from_arrays([batch.column(1), pa.array(found, pa.list_(pa.int64()))], ["shard", "runs"])

    by_shard = rows.select("text", "shard").mapInArrow(read, "shard int, runs array<bigint>").select(
        "shard", F.explode("runs").alias("run")
    ).groupBy("run", "shard").count()
    everywhere = Window.partitionBy("run")
    recurring = by_shard.withColumns({
        "n": F.sum("count").over(everywhere), "elsewhere": F.count("*").over(everywhere) > 1
    }).filter("n > 1").select("shard", "run", "elsewhere")

    def searched(table: pa.Table, known: pa.Table) -> pa.Table:
        contents = table["text"].to_pylist()
        copies: dict[bytes, int] = {}
        for text in contents:
            copies[text] = copies.get(text, 0) + 1
        runs = dict(zip(known["run"].to_numpy().view(np.uint64).tolist(), known["elsewhere"].to_pylist()))
        distinct = {text: i for i, text in enumerate(copies)}
        texts = [np.frombuffer(t, dtype=np.uint8) for t in distinct]
        starts, far, keys = [], [], [np.zeros((0, 2), np.uint64)]
        for text in texts:
            low = lowest(rolling(BYTE_VALUES[text], RUN), SPAN)
            new = np.flatnonzero(np.concatenate([[True], low[1:] != low[:-1]])[: len(low)])
            state = np.array([runs.get(h, -1) for h in low[new].tolist()], dtype=np.int64)
            state = lowest(np.repeat(state, np.diff(np.append(new, len(low)))), width - RUN - SPAN + 2)
            starts.append(np.flatnonzero(state >= 0))
            far.append(state[starts[-1]] == 1)
            if len(starts[-1]):
                keys.append(np.stack([rolling(BYTE_VALUES[text], width, b)[starts[-1]] for b in (FIRST, SECOND)], axis=1))
        keys = np.concatenate(keys)
        groups = repeated(texts, starts, width)
        again = np.bincount(groups, minlength=1)[groups] > 1
        first = np.zeros(len(groups), dtype=bool)
        first[np.unique(groups, return_index=True)[1]] = True
        done, lo = [], 0
        for text, content, at, elsewhere in zip(texts, distinct, starts, far):
            here = slice(lo, lo := lo + len(at))
            sure = at[again[here]] if copies[content] == 1 else np.arange(max(0, len(text) - width + 1))
            gone = _covered(len(text), sure, sure + width)
            asks = first[here] & elsewhere
            waits = bool(asks.any()) and not gone.all()
            done.append((
                len(text), *_result(content, gone)[:3], None if waits else _result(content, gone)[3], content if waits else None,
                *_runs(gone), *keys[here][asks].T.copy().view(np.int64), at[asks],
            ))
        # Copies of a text are wholly gone or too short; one speaks for all.
        seen: set[int] = set()
        out = []
        for row, text in zip(table["row"].to_pylist(), contents):
            values = done[distinct[text]]
            out.append((row, *(values if distinct[text] not in seen else (*values[:-3], *[np.zeros(0, np.int64)] * 3))))
            seen.add(distinct[text])
        kinds = [table.schema.field("id").type, *[pa.int64()] * 4, pa.string(), pa.binary(), pa.binary(), *[pa.list_(pa.int64())] * 5]
        names = ["id", "row", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept", "text", "low", "high", "a", "b", "start"]
        return pa.Table.from_arrays([table["id"], *(pa.array(c, k) for c, k in zip(zip(*out), kinds[1:]))], names)

    result = f"id {kind}, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string, kept binary"
    lists = ", ".join(f"{n} array<bigint>" for n in ("low", "high", "a", "b", "start"))
    found = staged(rows.groupBy("shard").cogroup(recurring.groupBy("shard")).applyInArrow(
        searched, result.replace(",", ", row bigint,", 1) + f", text binary, {lists}"
    ), "strings", compression="zstd")
    strings = found.select("row", F.inline(F.arrays_zip("a", "b", "start")))
    others = strings.withColumn("n", F.count("*").over(Window.partitionBy("a", "b"))).filter("n > 1")
    others = others.groupBy("row").agg(F.collect_list("start").alias("others"))

    def removed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = []
            for text, low, high, other in zip(*(c.to_pylist() for c in batch.columns[2:])):
                more = np.array(other or [], dtype=np.int64)
                lows, highs = (np.array(x, dtype=np.int64) for x in (low, high))
                done.append(_result(text, _covered(len(text), np.concatenate([lows, more]), np.concatenate([highs, more + width]))))
            columns = [pa.array([d[i] for d in done], k) for i, k in enumerate((pa.int64(), pa.int64(), pa.string(), pa.binary()))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], *columns], ["id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])

    waiting = found.filter("text is not null").join(others, "row", "left")
    changed = waiting.select("id", "n_bytes", "text", "low", "high", "others").mapInArrow(removed, result)
    return found.filter("text is null").select(*changed.columns).unionByName(changed).withColumnRenamed("id", id_col)
