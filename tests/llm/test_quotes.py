"""Conversations from quotations, on a few messages made up for the test."""

from __future__ import annotations

from regstar.llm import quotes


def test_levels():
    text = "Yes.\n\nAm 1. Mai schrieb:\n> Really?\n>  two  spaces\n> > It is\n>> so.\nBye"
    assert quotes.levels(text) == ["Yes.\n\n\nBye", "Really?\n two  spaces", "It is\nso."]
    assert quotes.levels("she wrote:\nhello") == ["she wrote:\nhello"]
    assert quotes.levels(None) == [""] and quotes.levels(">>> deep") == ["", "", "", "deep"]


def test_conversations(spark):
    rows = [
        (10, 1, "Hello"), (11, 2, "Hi!\n\nAnn wrote:\n> Hello"), (12, 3, "How are you?\n> HI!\n>> hello"),
        # Another conversation with the same beginning.
        (20, 4, "hello"), (21, 5, "Hi!\n> hello"), (22, 6, "Fine\n> Hi!\n> > hello"),
        # Two answers to one message, one of them with only part of the history.
        (23, 7, "Good\n> How  are\n> you?"), (24, 8, "Bad\n> How are you?\n>> Hi!"),
        # Quotes of nothing known, of itself, of a later message; nulls and blanks.
        (30, 9, "x\n> unknown"), (31, 10, "same\n> same"), (32, 11, "y\n> later"), (33, 12, "later"),
        (40, 13, None), (41, 14, "z\n> "), (None, 15, "a"), (50, None, "b"),
    ]
    table = spark.createDataFrame([(*r, "x") for r in rows], "message_id long, sent long, text string, id string")
    found = {r.message_id: r for r in quotes.conversations(table).collect()}
    assert {k: r.reply_to for k, r in found.items() if r.reply_to} == {11: 10, 12: 11, 21: 20, 22: 21, 23: 12, 24: 12}
    groups = {k: (r.conversation_id, r.position) for k, r in found.items() if k < 30}
    assert groups == {10: (10, 0), 11: (10, 1), 12: (10, 2), 23: (10, 3), 24: (10, 4), 20: (20, 0), 21: (20, 1), 22: (20, 2)}
    assert found[12].text == "How are you?" and found[40].text == "" and len(found) == 14


def test_answers_to_empty_and_missing_messages(spark):
    rows = [
        (1, 1, "Hello"), (2, 2, None), (3, 3, "Anyone?\n> \n>> Hello"),
        # The two messages between aren't in the table.
        (4, 4, "Yes\n> lost\n>> lost too\n>>> Anyone?\n>>>> \n>>>>> Hello"),
        # Each quotation has its own introduction; the nearest known one counts.
        (5, 5, "Good\nBo wrote:\n> Yes\n> Al wrote:\n>> lost\n>>> Hello"),
    ]
    table = spark.createDataFrame(rows, "message_id long, sent long, text string")
    found = {r.message_id: (r.reply_to, r.conversation_id) for r in quotes.conversations(table).collect()}
    assert found == {1: (None, 1), 2: (None, 2), 3: (1, 1), 4: (3, 1), 5: (4, 1)}


def test_no_messages(spark):
    assert quotes.conversations(spark.createDataFrame([], "message_id long, sent long, text string")).count() == 0
