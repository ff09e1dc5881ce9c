import hashlib
import heapq
import random
import re

import pytest
from pyspark.sql import functions as F

from regstar.llm import dialogue

SPACE = " \t\n\x0b\x0c\r"


def marks(messages):
    """Role letter and fault of each message, judged in plain Python."""
    seen, found = set(), []
    for _, role, text in messages:
        role, text = (" " if v is None else v for v in (role, text))
        fault = "-"
        if not text.strip(SPACE):
            fault = "blank"
        elif (role, text) in seen:
            fault = "duplicate"
        elif text.strip(SPACE)[-1] not in ".!?":
            fault = "truncated"
        seen.add((role, text))
        found.append((role, text, fault))
    return found


def dearest_first(found):
    """The cheapest repair by trying all edits, cheapest total and first letters first."""
    heap = [(0, "", 0, ())]
    done = set()
    while heap:
        cost, letters, i, kept = heapq.heappop(heap)
        roles = "".join(role[:1] for role, _ in kept)
        state = (i, "" if not roles else roles[-1])
        if i == len(found) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, letters, kept
        if state in done or not re.fullmatch("s?(ua)*u?", roles):
            continue
        done.add(state)
        for role in ("user", "assistant"):
            heapq.heappush(heap, (cost + 3, letters + "I", i, (*kept, (role, ""))))
        if i < len(found):
            role, text, fault = found[i]
            heapq.heappush(heap, (cost + 4, letters + "D", i + 1, kept))
            if fault in ("-", "truncated"):
                more = cost + 3 * (fault == "truncated")
                heapq.heappush(heap, (more, letters + "K", i + 1, (*kept, (role, text))))
                for other in ("user", "assistant"):
                    heapq.heappush(heap, (more + 3, letters + "R", i + 1, (*kept, (other, text))))


def conversation(chance, n):
    """A made-up conversation with every kind of fault."""
    roles = ["user", "assistant", "system", "tool", None]
    texts = ["One.", "Two!", "Three", "Four?", " \n", "", None, "Five. \t"]
    return [
        (chance.choice([None, *range(9)]), chance.choices(roles, [8, 8, 2, 1, 1])[0], chance.choice([*texts, f"Say {i}.", f"Say {i}."]))
        for i in range(n)
    ]


def in_order(messages):
    def key(m):
        turn, role, text = m
        return (turn is not None, turn or 0, *((" " if v is None else v) for v in (role, text)))

    return sorted(messages, key=key)


def repair(spark, conversations):
    rows = [(c, *m) for c, messages in conversations.items() for m in messages]
    frame = spark.createDataFrame(rows, "c long, t long, r string, x string").repartition(3)
    messages = dialogue.in_order(frame.withColumn("position", F.lit("other")), "c", "t", "r", "x")
    edits = dialogue.repairs(dialogue.faults(messages))
    repaired = dialogue.repaired(messages, edits)
    texts = {}
    for r in repaired.orderBy("conv", "place").collect():
        texts.setdefault(r.conv, []).append((r.role, r.text))
    return {r.conv: r for r in edits.collect()}, texts, {r.conv: r.sha256 for r in dialogue.digests(repaired).collect()}


def test_repairs_equal_those_found_by_trying_all_edits(spark):
    chance = random.Random(7)
    conversations = {i: in_order(conversation(chance, chance.randint(1, 12))) for i in range(150)}
    edits, texts, digests = repair(spark, conversations)
    for i, messages in conversations.items():
        found = marks(messages)
        cost, letters, kept = dearest_first(found)
        assert (edits[i].cost, edits[i].letters.translate(str.maketrans("JS", "IR"))) == (cost, letters), messages
        assert texts.get(i, []) == list(kept)
        lines = "\n".join(f"{role}:{text}" for role, text in kept)
        assert digests.get(i, hashlib.sha256().hexdigest()) == hashlib.sha256(lines.encode()).hexdigest()
        faults = [fault for _, _, fault in found]
        roles = [role[:1] for role, _, _ in found]
        illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:]))
        turns = {t for t, _, _ in messages if t is not None}
        gaps = max(turns) - min(turns) + 1 - len(turns) if turns else 0
        counted = (edits[i].blank, edits[i].duplicate, edits[i].truncated, edits[i].illegal, edits[i].gaps)
        assert counted == (faults.count("blank"), faults.count("duplicate"), faults.count("truncated"), illegal, gaps)


def test_stretches_join_to_the_repair_of_the_whole(spark, monkeypatch):
    monkeypatch.setattr(dialogue, "STRETCH", 4)
    monkeypatch.setattr(dialogue, "JOINED", 3)
    chance = random.Random(8)
    conversations = {i: in_order(conversation(chance, n)) for i, n in enumerate((3, 40, 90, 5))}
    edits, _, _ = repair(spark, conversations)
    for i, messages in conversations.items():
        cost, letters, _ = dearest_first(marks(messages))
        assert (edits[i].cost, edits[i].letters.translate(str.maketrans("JS", "IR"))) == (cost, letters)


def test_sound_conversations_stay_and_very_long_texts_pass(spark):
    sound = [(0, "system", "Be kind."), (1, "user", "Why?"), (2, "assistant", "word " * 300_000 + "end.")]
    edits, texts, _ = repair(spark, {1: sound})
    assert (edits[1].cost, edits[1].letters, texts[1]) == (0, "KKK", [m[1:] for m in sound])


def test_nothing_gives_nothing(spark):
    assert repair(spark, {}) == ({}, {}, {})


@pytest.mark.parametrize("start,end", [(1, 0), (2, 1), (0, 1)])
def test_states_that_cannot_be_reached(start, end):
    assert dialogue.cheapest("u-a-sd", start, end) is None
