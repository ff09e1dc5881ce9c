"""Repair the structure of conversations with the cheapest edits.

A sound conversation may open with one system message, then user and assistant take
turns, and an assistant has the last word.  Messages must not be blank or repeated,
and should end like a sentence.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from regstar.llm.positions import numbered
from regstar.llm.staging import staged

SPACES = " \t\n\x0b\x0c\r"
STOPS = (".", "!", "?")
# What a conversation has come to: nothing yet, a system, user or assistant message.
EMPTY, SYSTEM, USER, ASSISTANT = range(4)
STEPS = {(EMPTY, "s"): SYSTEM, (EMPTY, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
SOUND_ENDS = (EMPTY, ASSISTANT)
NEIGHBOURS = ("su", "ua", "au")
# Costs of edits, and of a message that stays although it breaks off.
DELETE, INSERT, REROLE, TRUNCATED = 4, 3, 3, 3
# Letters of edits: D deletes, I and J insert a user or an assistant message, K keeps,
# R and S make a message a user's or an assistant's.  Their order is that of D, I, K, R.
EDITS = {"u": ("I", "R"), "a": ("J", "S")}
ROLE_OF = {"I": "user", "R": "user", "J": "assistant", "S": "assistant"}
# Messages searched at once, and stretches joined at once.
STRETCH = 64
JOINED = 32

Ways = dict[tuple[int, int], tuple[int, str]]
WAYS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("cost", pa.int64()), ("letters", pa.string())]))


def _moves(rows: str, i: int, state: int) -> Iterator[tuple[str, int, int, int]]:
    """Edits at message ``i`` in the order of their letters: letter, cost, next message and state."""
    due = "a" if state == USER else "u"
    insert, rerole = EDITS[due]
    role, fault = rows[2 * i : 2 * i + 2] or (" ", "d")
    if 2 * i < len(rows):
        yield "D", DELETE, i + 1, state
    yield insert, INSERT, i, STEPS[state, due]
    if fault != "d":
        extra = TRUNCATED if fault == "t" else 0
        if (state, role) in STEPS:
            yield "K", extra, i + 1, STEPS[state, role]
        yield rerole, REROLE + extra, i + 1, STEPS[state, due]


def _least(role: str, fault: str) -> int:
    """What a message costs in any state, at least."""
    if fault == "d":
        return DELETE
    return min(DELETE, (TRUNCATED if fault == "t" else 0) + (0 if role in "sua" else REROLE))


def cheapest(rows: str, start: int, end: int) -> tuple[int, str] | None:
    """The cheapest edits that lead from state ``start`` to ``end``, first by letters among equals.

    ``rows`` has two letters a message: ``s``, ``u``, ``a`` or ``x`` for its role, then
    ``d`` if it must go, ``t`` if it breaks off, else ``-``.

    Iterative-deepening A*: a depth-first search in the order of letters, under a
    bound that rises to the least cost not yet ruled out.  ``known`` keeps what a
    failed state needs at least, so it is only entered again with more to spend.
    """
    n = len(rows) // 2
    pairs = [rows[2 * i : 2 * i + 2] for i in range(n)]
    if end == EMPTY and start != EMPTY or end == SYSTEM and start != SYSTEM and (start != EMPTY or not {"s-", "st"} & set(pairs)):
        return None
    need = [0] * (n + 1)
    for i in reversed(range(n)):
        need[i] = need[i + 1] + _least(*pairs[i])
    known: dict[tuple[int, int], int] = {}

    def search(i: int, state: int, budget: int) -> str | None:
        if known.get((i, state), need[i]) > budget:
            return None
        if i == n and state == end:
            return ""
        least = 1 << 60
        for letter, cost, at, then in _moves(rows, i, state):
            if (found := search(at, then, budget - cost)) is not None:
                return letter + found
            least = min(least, cost + known.get((at, then), need[at]))
        known[i, state] = max(least, known.get((i, state), 0))
        return None

    bound = need[0]
    while (found := search(0, start, bound)) is None:
        bound = max(bound + 1, known.get((0, start), 0))
    return bound, found


@lru_cache(maxsize=10_000)
def _all_ways(rows: str) -> Ways:
    """The cheapest edits of a stretch for every state before and after it."""
    found = {(start, end): cheapest(rows, start, end) for start in range(4) for end in range(4)}
    return {states: way for states, way in found.items() if way}


def _then(first: Ways, second: Ways) -> Ways:
    """The cheapest edits of two stretches in a row."""
    found: Ways = {}
    for (start, between), (cost, letters) in first.items():
        for end in range(4):
            if way := second.get((between, end)):
                joined = (cost + way[0], letters + way[1])
                found[start, end] = min(joined, found.get((start, end), joined))
    return found


def _illegal(roles: str) -> int:
    return sum(roles[i : i + 2] not in NEIGHBOURS for i in range(len(roles) - 1))


def in_order(messages: DataFrame, conv_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    """Messages with their ``position`` over all conversations; a stored table.

    Messages are taken by turn, null first, and by role and text within one.  Null
    roles and texts count as one space; messages of no conversation are left out.
    Returns ``position, conv, turn, role, text``.
    """
    rows = messages.filter(F.col(conv_col).isNotNull()).select(
        F.col(conv_col).alias("conv"), F.col(turn_col).alias("turn"),
        *(F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(name) for c, name in ((role_col, "role"), (text_col, "text"))),
    )
    return numbered(rows, "conv", F.asc_nulls_first("turn"), "role", "text", job="messages")


def faults(messages: DataFrame) -> DataFrame:
    """Each message's first fault: ``position, conv, turn, role, fault``; a stored table.

    A message is ``blank``, a ``duplicate`` of an earlier one with its role and text, or
    ``truncated`` if it doesn't end in a full stop, question or exclamation mark.
    ``messages`` is what :func:`in_order` returns.
    """
    said = F.sha2(F.concat(F.octet_length("role"), F.lit(":"), "role", "text"), 256)
    # Messages are told apart by position, so one that recurs very often is no hot key.
    firsts = messages.groupBy("conv", said.alias("said")).agg(F.min("position").alias("position")).select("position", F.lit(True).alias("new"))
    ending = F.btrim("text", F.lit(SPACES))
    kind = F.when(ending == "", "blank").when(~F.right(ending, F.lit(1)).isin(*STOPS), "truncated")
    found = messages.select("position", "conv", "turn", "role", kind.alias("kind")).join(firsts, "position", "left")
    again = (F.col("new").isNull()) & ~F.col("kind").eqNullSafe("blank")
    return staged(found.select("position", "conv", "turn", "role", F.when(again, "duplicate").otherwise(F.col("kind")).alias("fault")), "faults")


def _search(parts: DataFrame, known: Callable[[dict], Ways]) -> DataFrame:
    """Join the stretches of each group of ``conv, part``, given in order in the column ``parts``."""
    kind = parts.schema["conv"].dataType.simpleString()

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for stretches in batch.column("parts").to_pylist():
                ways, edges, illegal = None, "", 0
                for stretch in stretches:
                    ways = known(stretch) if ways is None else _then(ways, known(stretch))
                    illegal += stretch["illegal"] + _illegal(edges[-1:] + stretch["edges"][:1])
                    edges = edges[:1] + stretch["edges"][-1:] if edges else stretch["edges"]
                listed = [{"start": s, "end": e, "cost": cost, "letters": letters} for (s, e), (cost, letters) in ways.items()]
                rows.append({"ways": listed, "edges": edges, "illegal": illegal})
            found = pa.Table.from_pylist(rows, pa.schema([("ways", WAYS), ("edges", pa.string()), ("illegal", pa.int64())]))
            columns = [batch.column("conv"), batch.column("part"), *(c.combine_chunks() for c in found.columns)]
            yield pa.RecordBatch.from_arrays(columns, ["conv", "part", *found.column_names])

    schema = f"conv {kind}, part bigint, ways array<struct<start:bigint,end:bigint,cost:bigint,letters:string>>, edges string, illegal bigint"
    return parts.mapInArrow(joined, schema)


def _grouped(parts: DataFrame, columns: Sequence[Column | str]) -> DataFrame:
    return parts.groupBy("conv", F.expr(f"part div {JOINED}").alias("part")).agg(
        F.array_sort(F.collect_list(F.struct(F.col("part").alias("at"), *columns))).alias("parts")
    )


def repairs(found: DataFrame) -> DataFrame:
    """The cheapest edits that make each conversation sound.

    ``found`` is what :func:`faults` returns.  Blank and duplicate messages must go.
    Returns ``conv, first`` (its first position), the number of messages that are
    ``blank``, ``duplicate`` and ``truncated``, of ``illegal`` neighbours and of ``gaps`` in
    the turns, the edits' ``cost`` and their ``letters``.  Of equally cheap edits, the
    first by letters are taken.

    Long conversations are searched in stretches of 64 messages, for every state
    that may come before and after, and stretches are joined level by level.  So no
    search grows with a conversation, and each level is spread over the cluster.
    """
    role = F.left("role", F.lit(1))
    letter = F.when(role.isin("s", "u", "a"), role).otherwise("x")
    mark = F.when(F.col("fault").isin("blank", "duplicate"), "d").when(F.col("fault") == "truncated", "t").otherwise("-")
    codes = F.array_sort(F.collect_list(F.struct("position", letter.alias("role"), mark.alias("mark"))))
    stretches = found.groupBy("conv", F.expr(f"position div {STRETCH}").alias("stretch")).agg(codes.alias("codes")).select(
        "conv", (F.row_number().over(Window.partitionBy("conv").orderBy("stretch")) - 1).cast("bigint").alias("part"),
        F.array_join(F.transform("codes", lambda c: F.concat(c["role"], c["mark"])), "").alias("rows"),
        F.array_join(F.col("codes.role"), "").alias("roles"),
    )
    stretches = staged(stretches, "stretches")
    most = stretches.agg(F.max("part")).first()[0] or 0
    illegal = F.size(F.filter(
        F.transform(F.sequence(F.lit(1), F.length("roles")), lambda i: F.substring("roles", i, F.lit(2))),
        lambda pair: (F.length(pair) == 2) & ~pair.isin(*NEIGHBOURS),
    )).cast("bigint")
    ways = _search(_grouped(stretches, ["rows", F.col("roles").alias("edges"), illegal.alias("illegal")]), lambda s: _all_ways(s["rows"]))
    while most := most // JOINED:
        ways = _search(_grouped(staged(ways, "stretches"), ["ways", "edges", "illegal"]), _listed)
    best = F.array_min(F.transform(
        F.filter("ways", lambda w: (w["start"] == EMPTY) & w["end"].isin(*SOUND_ENDS)), lambda w: F.struct(w["cost"].alias("cost"), w["letters"].alias("letters"))
    ))
    counts = found.groupBy("conv").agg(
        F.min("position").alias("first"), *(F.count_if(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated")),
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps"),
    )
    return staged(ways.select("conv", "illegal", best.alias("best")).join(counts, "conv").select(*counts.columns, "illegal", "best.*"), "repairs")


def _listed(stretch: dict) -> Ways:
    return {(w["start"], w["end"]): (w["cost"], w["letters"]) for w in stretch["ways"]}


def repaired(messages: DataFrame, edits: DataFrame) -> DataFrame:
    """The messages of all conversations after their edits: ``conv, place, role, text``.

    ``messages`` is what :func:`in_order` returns, ``edits`` what :func:`repairs` does.  Inserted messages are empty.  Each conversation stands in one partition, in
    order, and streams through it, so a long one needs no more memory than a short one.
    """
    kind = messages.schema["conv"].dataType.simpleString()
    given = messages.select("conv", "position", "role", "text", F.lit(None).cast("string").alias("letters")).unionByName(
        edits.select("conv", F.col("first").alias("position"), "letters"), allowMissingColumns=True
    )
    order = ["conv", "position", F.asc_nulls_last("letters")]

    def edited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, place, letters, conv_type = None, 0, iter(""), None
        for batch in batches:
            out: list[tuple] = []
            conv_type = batch.schema.field("conv").type

            def inserted(until_message: bool) -> str | None:
                nonlocal place
                for letter in letters:
                    if until_message and letter not in "IJ":
                        return letter
                    out.append((now, place, ROLE_OF[letter], ""))
                    place += 1
                return None

            for conv, role, text, new in zip(*(batch.column(c).to_pylist() for c in ("conv", "role", "text", "letters"))):
                if new is not None:
                    inserted(until_message=False)
                    now, place, letters = conv, 0, iter(new)
                elif (letter := inserted(until_message=True)) != "D":
                    out.append((now, place, ROLE_OF.get(letter, role), text))
                    place += 1
            yield _messages(out, conv_type)
        if conv_type:
            yield _messages([(now, place + i, ROLE_OF[letter], "") for i, letter in enumerate(letters)], conv_type)

    return given.repartition("conv").sortWithinPartitions(*order).mapInArrow(edited, f"conv {kind}, place bigint, role string, text string")


def _messages(rows: list[tuple], conv: pa.DataType) -> pa.RecordBatch:
    kinds = {"conv": conv, "place": pa.int64(), "role": pa.string(), "text": pa.string()}
    columns = zip(*rows) if rows else [[]] * len(kinds)
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds.values())], list(kinds))


def digests(messages: DataFrame) -> DataFrame:
    """The SHA-256 of each conversation's ``role:text`` lines, joined by line feeds.

    ``messages`` is what :func:`repaired` returns.  A digest needs its input in order, so
    a conversation's text passes one task, but is never held there as a whole.
    """
    kind = messages.schema["conv"].dataType.simpleString()

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, total = None, None
        for batch in batches:
            done = []
            for conv, place, role, text in zip(*(c.to_pylist() for c in batch.columns)):
                if place == 0:
                    if total:
                        done.append((now, total.hexdigest()))
                    now, total = conv, hashlib.sha256()
                total.update(f"{'' if place == 0 else chr(10)}{role}:{text}".encode())
            yield _pairs(done, batch.schema.field("conv").type)
        if total:
            yield _pairs([(now, total.hexdigest())], batch.schema.field("conv").type)

    return messages.mapInArrow(hashed, f"conv {kind}, sha256 string")


def _pairs(rows: list[tuple], conv: pa.DataType) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], conv), pa.array([r[1] for r in rows], pa.string())], ["conv", "sha256"])
