"""Repairs of made-up conversations against an exhaustive search."""

from __future__ import annotations

import hashlib
import random

from weblake.llm.dialogue import apply_repairs, cheapest_edits, plan_repairs, transcript_digests

SCHEMA = "conv_id long, turn long, role string, text string, audit string"


def search(turns):
    """Cheapest (cost, edits) by trying every edit of every turn."""
    best = {"": (0, "")}

    def after(last, role):
        return {"": "su", "s": "u", "u": "a", "a": "u"}[last].find(role) >= 0

    def insert(found):
        for _ in range(3):
            for last, (cost, edits) in list(found.items()):
                role = "a" if last == "u" else "u"
                found[role] = min(found.get(role, (cost + 3, edits + "I")), (cost + 3, edits + "I"))
        return found

    for code in turns:
        role, fault = "sua?"[code // 4], code % 4
        found = {}
        for last, (cost, edits) in insert(best).items():
            options = [(last, cost + 4, "D")]
            if fault < 2:
                options += [(role, cost + 3 * fault, "K")] if after(last, role) else []
                options += [("a" if last == "u" else "u", cost + 3 + 3 * fault, "R")]
            for new, price, edit in options:
                found[new] = min(found.get(new, (price, edits + edit)), (price, edits + edit))
        best = found
    return min(x for last, x in insert(best).items() if last in ("", "a"))


def test_edits_are_the_cheapest_and_first_in_order():
    pick = random.Random(4)
    for size in (0, 1, 2, 3, 5, 8, 13, 40, 100):
        for _ in range(60):
            turns = bytes(pick.choice([0, 4, 8, 12, 5, 9, 6, 7, 10, 4, 8, 4, 8]) for _ in range(size))
            assert cheapest_edits(turns) == search(turns), list(turns)


def test_a_long_conversation_takes_time_in_proportion():
    turns = bytes([4, 8] * 50_000) + bytes([4])
    assert cheapest_edits(turns) == (3, "K" * 100_001 + "I")


def test_faults_and_repaired_turns(spark):
    # Made-up turns: a gap, a blank, a copy, a turn cut off, odd roles and missing values.
    rows = [
        (1, 0, "user", "Hello.", "x"), (1, 1, "assistant", "Hi!", "x"), (1, 3, "user", " \n", "x"), (1, 4, "user", "And", "x"),
        (2, None, "user", "One.", "x"), (2, 5, "user", "One.", "x"), (2, 6, "tool", "Two.", "x"),
        (3, 0, "user", None, "x"), (None, 0, None, "Lost.", "x"), (None, 0, None, "Lost.", "x"),
    ]
    turns = spark.createDataFrame(rows, SCHEMA).repartition(3)
    plans = plan_repairs(turns)
    found = {x["conv_id"]: tuple(x)[1:] for x in plans.collect()}
    assert found == {
        1: (1, 1, 0, 1, 1, 8, "KKDD"),
        2: (0, 0, 1, 0, 2, 7, "KDR"),
        3: (0, 1, 0, 0, 0, 4, "D"),
        None: (0, 0, 1, 0, 1, 8, "DD"),
    }
    kept = apply_repairs(turns, plans)
    assert sorted(tuple(x)[:5] for x in kept.collect()) == [
        (1, 0, "K", "user", "Hello."), (1, 1, "K", "assistant", "Hi!"), (2, 0, "K", "user", "One."), (2, 1, "R", "assistant", "Two."),
    ]
    digests = {x["conv_id"]: x["sha256"] for x in transcript_digests(kept).collect()}
    assert digests[1] == hashlib.sha256(b"user:Hello.\nassistant:Hi!").hexdigest()
    assert set(digests) == {1, 2}


def test_no_conversations(spark):
    turns = spark.createDataFrame([], SCHEMA)
    plans = plan_repairs(turns)
    assert plans.isEmpty() and transcript_digests(apply_repairs(turns, plans)).isEmpty()
