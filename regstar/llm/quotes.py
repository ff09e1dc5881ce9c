"""Rebuild conversations from messages that quote what they answer."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import regex
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from regstar.llm.staging import staged

MARKS = regex.compile(r"(?:[ \t]?>)*")
# The line that mail programs put before a quotation.
INTRODUCTION = regex.compile(r"^[^\n>]{0,200}\b(?:wrote|schrieb|écrit|escribió) ?:[ \t]*$", regex.MULTILINE)


def levels(text: str | None) -> list[str]:
    """A message's text by quote level: its own first, then what it quotes, then
    what that quotes.  A line's level is its number of leading ``>`` marks."""
    found: dict[int, list[str]] = {0: []}
    for line in (text or "").split("\n"):
        marks = MARKS.match(line).group()
        depth = marks.count(">")
        found.setdefault(depth, []).append(line[len(marks) :].removeprefix(" ") if depth else line)
    passages = ["\n".join(found.get(i, [])) for i in range(max(found) + 1)]
    return [*(INTRODUCTION.sub("", p).strip() for p in passages[:-1]), passages[-1].strip()]


def _key(*passages: str) -> int | None:
    """A hash of passages without regard to case, line breaks and spacing."""
    plain = [" ".join(p.casefold().split()) for p in passages]
    return xxhash.xxh3_64_intdigest("\n".join(plain)) - (1 << 63) if plain[0] else None


def _latest_before(events: DataFrame) -> DataFrame:
    """For every asking row of ``key, sent, id, level, asks``, the latest earlier
    row with its key that doesn't ask, as ``id, level, parent``.

    Time is cut into even ranges: the last row of each range is carried over to
    the next ones, so a key that very many messages share isn't sorted in one task.
    """
    n = int(events.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bounds = sorted(set(events.agg(F.percentile_approx("sent", [i / n for i in range(1, n)] or [0.5])).first()[0] or []))
    cut = F.size(F.filter(F.array(*map(F.lit, bounds)).cast("array<double>"), lambda b: b <= F.col("sent")))
    events = events.withColumn("range", cut)
    place = F.struct("sent", "id")
    up_to_now = (Window.unboundedPreceding, -1)
    carried = events.filter("not asks").groupBy("key", "range").agg(F.max(place).alias("last"))
    asked = events.filter("asks").select("key", "range").distinct()
    carried = carried.join(asked, ["key", "range"], "full").withColumn(
        "before", F.max("last").over(Window.partitionBy("key").orderBy("range").rowsBetween(*up_to_now))
    ).select("key", "range", "before")
    # A message's own passage comes after its question, so it never answers itself.
    inside = Window.partitionBy("key", "range").orderBy("sent", "id", F.desc("asks")).rowsBetween(*up_to_now)
    near = events.withColumn("near", F.max(F.when(~F.col("asks"), place)).over(inside)).filter("asks")
    return near.join(carried, ["key", "range"], "left").select("id", "level", F.coalesce("near.id", "before.id").alias("parent"))


def first_of(links: DataFrame) -> DataFrame:
    """``id, first``: where the answers that start at each ``id, reply_to`` end.

    Every round doubles the steps that a row looks back, with one join from many
    rows to one each, so it takes as many rounds as the depth has binary digits.
    Rows that have arrived sit the next rounds out.
    """
    now = staged(links.select("id", F.col("reply_to").alias("first"), F.lit(True).alias("moved")), "threads")
    while now.filter("moved").take(1):
        above = now.select(F.col("id").alias("first"), F.col("first").alias("above"))
        ahead = now.filter("moved").join(above, "first", "left").select(
            "id", F.coalesce("above", "first").alias("first"), F.col("above").isNotNull().alias("moved")
        )
        now = staged(now.filter("not moved").unionByName(ahead), "threads")
    return now.select("id", "first")


def conversations(messages: DataFrame, id_col: str = "message_id", text_col: str = "text", sent_col: str = "sent") -> DataFrame:
    """Link messages to those they quote and order them into conversations.

    ``id_col`` holds unique longs and ``sent_col`` numbers that grow with time.
    Returns ``id_col, conversation_id`` (its first message), ``position``
    from 0 (a reply follows what it answers), ``reply_to`` and ``text`` without
    quotations.  Rows without an id or a time are left out.

    A quotation belongs to the latest earlier message with the same text that
    also quotes the same; failing that, to the latest with the same text.  Case
    and white space don't matter.  Where the message answered is empty or
    missing, the reply is linked to the nearest one of its deeper quotations that
    is known.  Messages that quote nothing known start a conversation of their own.
    """
    rows = messages.select(F.col(id_col).cast("long").alias("id"), F.col(sent_col).cast("double").alias("sent"), F.col(text_col).alias("text"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[*levels(t), ""] for t in batch.column(2).to_pylist()]
            asks = [[(i, _key(x[i], x[i + 1]), _key(x[i])) for i in range(1, len(x) - 1) if x[i]] for x in found]
            yield pa.RecordBatch.from_arrays([
                *batch.columns[:2], pa.array([x[0] for x in found], pa.string()), pa.array([_key(x[0], x[1]) for x in found], pa.int64()),
                pa.array([_key(x[0]) for x in found], pa.int64()), pa.array(asks, quoted),
            ], ["id", "sent", "text", "pair", "own", "asks"])

    quoted = pa.list_(pa.struct({"level": pa.int32(), "pair": pa.int64(), "own": pa.int64()}))
    parsed = staged(rows.filter("id is not null and sent is not null").mapInArrow(
        read, "id bigint, sent double, text string, pair bigint, own bigint, asks array<struct<level: int, pair: bigint, own: bigint>>"
    ), "messages")

    def answered(asking: DataFrame) -> DataFrame:
        def latest(key: str) -> DataFrame:
            asks = asking.select(F.col(key).alias("key"), "sent", "id", "level", F.lit(True).alias("asks"))
            holds = parsed.select(F.col(key).alias("key"), "sent", "id", F.lit(0).alias("level"), F.lit(False).alias("asks"))
            return _latest_before(asks.union(holds).filter("key is not null"))

        return latest("pair").withColumnRenamed("parent", "exact").join(latest("own"), ["id", "level"], "full").select(
            "id", "level", F.coalesce("exact", "parent").alias("reply_to")
        ).filter("reply_to is not null")

    asking = parsed.select("id", "sent", F.inline("asks"))
    direct = staged(answered(asking.filter("level = 1")).select("id", "reply_to"), "replies")
    # Only replies whose first quotation leads nowhere are looked up by the deeper ones.
    deeper = answered(asking.filter("level > 1").join(direct, "id", "left_anti"))
    links = staged(direct.union(deeper.groupBy("id").agg(F.min_by("reply_to", "level"))), "all-replies")
    firsts = first_of(links)
    in_order = Window.partitionBy("conversation_id").orderBy("sent", "id")
    return (
        parsed.join(links, "id", "left").join(firsts, "id", "left")
        .withColumn("conversation_id", F.coalesce("first", "id"))
        .withColumn("position", F.row_number().over(in_order) - 1)
        .select(F.col("id").alias(id_col), "conversation_id", "position", "reply_to", "text")
    )
