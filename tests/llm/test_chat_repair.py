"""Conversation repair against a search over all edits in order of cost, on made-up turns."""

from __future__ import annotations

import heapq
import random
import re

from scour.llm.chat_repair import cheapest_edits, edited, faults, repair


def by_uniform_cost(initials, found):
    """Cost and edits by taking the cheapest, then least, unfinished edits first."""
    whole, begun = re.compile(r"(s?(ua)+)?\Z"), re.compile(r"(s?(ua)*u?)?\Z")
    waiting, seen = [(0, "", 0, "")], set()
    while True:
        cost, audit, i, roles = heapq.heappop(waiting)
        if i == len(initials) and whole.match(roles):
            return cost, audit
        if (i, roles[-1:]) in seen:
            continue
        seen.add((i, roles[-1:]))
        ways = [(2, "I", i, "u"), (2, "I", i, "a")]
        if i < len(initials):
            ways.append((3, "D", i + 1, ""))
            if found[i] in (0, 3):
                late = found[i] == 3
                ways += [(2 + late, "R", i + 1, "u"), (2 + late, "R", i + 1, "a")] + ([(late + 0, "K", i + 1, initials[i])] if initials[i] else [])
        for more, letter, j, role in ways:
            if begun.match(roles + role):
                heapq.heappush(waiting, (cost + more, audit + letter, j, roles + role))


def test_edits_are_the_cheapest_and_the_least():
    pick = random.Random(3)
    for _ in range(4000):
        initials = [pick.choice(["u", "u", "a", "a", "s", " ", "t", ""]) for _ in range(pick.randint(0, 9))]
        found = [pick.choice([0, 0, 0, 1, 2, 3]) for _ in initials]
        assert cheapest_edits(initials, found) == by_uniform_cost(initials, found)


def test_a_very_long_conversation_is_repaired():
    initials = ["u" if i % 17 == 3 else "ua"[i % 2] for i in range(30_000) if i % 23]
    cost, audit = cheapest_edits(initials, [0] * len(initials))
    roles = "".join(role[0] for role, _ in edited([({"u": "user", "a": "assistant"}[r], "x") for r in initials], audit))
    assert re.fullmatch("(ua)+", roles) and cost == 2 * audit.count("I") + 2 * audit.count("R") + 3 * audit.count("D")


def test_faults_take_the_first_kind_that_applies():
    turns = [("user", "Hi."), ("user", " \t"), ("user", " \t"), ("user", "Hi."), ("assistant", "Hi."), ("user", "and then"), ("user", "and then"), ("user", "ok! \n"), ("user", " ")]
    assert faults(turns) == [0, 1, 1, 2, 0, 3, 2, 0, 3]


def test_conversations_are_repaired_and_described(spark):
    rows = [(1, 0, "user", "Hi?", 1), (1, 3, "assistant", "Yes.", 1), (1, 3, "assistant", "Yes.", 1),
            (2, None, "assistant", "No.", 1), (2, 5, None, "Odd.", 1), (2, 7, "user", None, 1), (None, 0, "user", "x", 1), (4, 1, "system", "Be", 1), (4, 2, "user", "So?", 1)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, gaps int")
    every = turns.select("conv_id").union(spark.createDataFrame([(3,), (3,)], "conv_id long"))
    got = {r.conv_id: (*r[1:8], [tuple(t) for t in r.repaired]) for r in repair(turns, every).collect()}
    assert got == {
        1: (2, 0, 1, 0, 1, 3, "KKD", [("user", "Hi?"), ("assistant", "Yes.")]),
        2: (1, 1, 0, 0, 2, 7, "RRD", [("user", "No."), ("assistant", "Odd.")]),
        3: (0, 0, 0, 0, 0, 0, "", []),
        4: (0, 0, 0, 1, 0, 3, "KKI", [("system", "Be"), ("user", "So?"), ("assistant", "")]),
    }
    assert repair(turns.limit(0)).count() == 0 and repair(turns).count() == 3
