"""Repair of conversations: find faulty turns, and the cheapest edits that give a legal order of roles.

A legal conversation is empty, or has pairs of a user and an assistant turn, perhaps after
one system turn. The edits of a conversation are found by iterative-deepening A*: a
depth-first search, in the alphabetical order of the edits' letters, under a cost bound
that grows until a path is accepted. That path is the answer: no cheaper one exists, and
none of equal cost comes before it in the alphabet.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DELETE, INSERT, KEEP, REROLE = "DIKR"
COST = {DELETE: 3, INSERT: 2, KEEP: 0, REROLE: 2}
#: Added cost of each turn that stays although its text breaks off.
TRUNCATED_COST = 1

#: States of a legal order, and what may follow: nothing yet, after a system, a user, an assistant turn.
START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = range(4)
FOLLOWS = [{"s": AFTER_SYSTEM, "u": AFTER_USER}, {"u": AFTER_USER}, {"a": AFTER_ASSISTANT}, {"u": AFTER_USER}]
LEGAL_ENDS = (START, AFTER_ASSISTANT)
LEGAL_PAIRS = ("su", "ua", "au")
#: Turns that an edit can make, by their first letter.
MADE = {"u": "user", "a": "assistant"}

#: Kinds of faults, of which a turn has the first that applies.
SOUND, BLANK, DUPLICATE, TRUNCATED = range(4)
TURNS = "array<struct<role:string,text:string>>"
RESULT = f"conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired {TURNS}"


def faults(turns: list[tuple[str, str]]) -> list[int]:
    """The first fault of every turn ``role, text``: no words, an earlier turn repeated, or no sentence end at the end."""
    seen, found = set(), []
    for turn in turns:
        words = turn[1].rstrip(" \t\n\v\f\r")
        found.append(BLANK if not words else DUPLICATE if turn in seen else SOUND if words[-1] in ".!?" else TRUNCATED)
        seen.add(turn)
    return found


def unavoidable_costs(initials: list[str], found: list[int]) -> list[int]:
    """What the turns from each on cost at least.

    Blank and repeated turns are deleted, and a turn that breaks off costs extra. Where two
    of the others may not meet, something has to be edited between them or at either; one
    edit mends at most two such places, and only neighbouring ones.
    """
    costs, following, places = [0], "", 0
    for initial, fault in zip(reversed(initials), reversed(found)):
        cost = costs[-1]
        if fault in (BLANK, DUPLICATE):
            cost += COST[DELETE]
        else:
            legal = initial + following in LEGAL_PAIRS if following else initial == "a"
            places = 0 if legal else places + 1
            cost += (TRUNCATED_COST if fault == TRUNCATED else 0) + (COST[REROLE] if places % 2 else 0)
            following = initial or " "
        costs.append(cost)
    return costs[::-1]


def cheapest_edits(initials: list[str], found: list[int]) -> tuple[int, str]:
    """The least cost and the edits, one letter each, that make the roles ``initials`` legal; ties go to the least in ASCII.

    ``least[i][state]`` is a cost below which no path leads from there to an end. It starts
    with :func:`unavoidable_costs` and rises whenever the search fails there, so later
    rounds do not enter a state again with too little left to spend.
    """
    size = len(initials)
    least = [[cost] * 4 for cost in unavoidable_costs(initials, found)]
    least[size] = [0 if state in LEGAL_ENDS else COST[INSERT] for state in range(4)]

    def steps(i: int, state: int) -> Iterator[tuple[str, int, int, int]]:
        """Edits in the order of their letters: letter, cost, next turn, next state."""
        if i < size:
            yield DELETE, COST[DELETE], i + 1, state
        for role in MADE:
            if role in FOLLOWS[state]:
                yield INSERT, COST[INSERT], i, FOLLOWS[state][role]
        if i < size and found[i] in (SOUND, TRUNCATED):
            more = TRUNCATED_COST if found[i] == TRUNCATED else 0
            if initials[i] in FOLLOWS[state]:
                yield KEEP, COST[KEEP] + more, i + 1, FOLLOWS[state][initials[i]]
            for role in MADE:
                if role in FOLLOWS[state]:
                    yield REROLE, COST[REROLE] + more, i + 1, FOLLOWS[state][role]

    while True:
        bound = least[0][START]
        # Each level of the path: turn, state, what is left to spend, the edits not tried yet, and the cheapest way on seen so far.
        path = [[0, START, bound, steps(0, START), float("inf")]]
        letters: list[str] = []
        while path:
            level = path[-1]
            i, state, left = level[:3]
            if i == size and state in LEGAL_ENDS:
                return bound - left, "".join(letters)
            for letter, cost, j, after in level[3]:
                if cost + least[j][after] <= left:
                    letters.append(letter)
                    path.append([j, after, left - cost, steps(j, after), float("inf")])
                    break
                level[4] = min(level[4], cost + least[j][after])
            else:
                least[i][state] = max(least[i][state], level[4])
                path.pop()
                if path:
                    letters.pop()
                    above = path[-1]
                    above[4] = min(above[4], above[2] - left + least[i][state])


def edited(turns: list[tuple[str, str]], audit: str) -> list[tuple[str, str]]:
    """The turns after edits by their letters. The role of an inserted or changed turn follows from the one before."""
    out, i = [], 0
    for letter in audit:
        role = "assistant" if out and out[-1][0][:1] == "u" else "user"
        if letter == INSERT:
            out.append((role, ""))
            continue
        if letter != DELETE:
            out.append(turns[i] if letter == KEEP else (role, turns[i][1]))
        i += 1
    return out


def _repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kinds = [pa.int64()] * 7 + [pa.string(), pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))]
    names = [c.split()[0] for c in RESULT.split(f" {TURNS}")[0].split(", ")]
    for batch in batches:
        rows = []
        for conv, gaps, listed in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "gaps", "turns"))):
            turns = [(t["role"], t["text"]) for t in listed or []]
            initials, found = [role[:1] for role, _ in turns], faults(turns)
            cost, audit = cheapest_edits(initials, found)
            illegal = sum(a + b not in LEGAL_PAIRS for a, b in zip(initials, initials[1:]))
            rows.append((conv, gaps, *map(found.count, (BLANK, DUPLICATE, TRUNCATED)), illegal, cost, audit,
                         [{"role": role, "text": text} for role, text in edited(turns, audit)]))
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)


def repair(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Faults, edits and repaired turns of every conversation in ``conv_id, turn, role, text``.

    Turns are taken by number, those without one first, then by role and text. ``gaps``
    counts the missing numbers between the first and the last; ``blank``, ``duplicate`` and
    ``truncated`` the turns by their first fault; ``illegal`` the neighbours that may not
    follow each other. ``audit`` has a letter for each edit: D delete, I insert an empty
    turn, K keep, R change the role. Blank and repeated turns are always deleted.

    A null role or text counts as one space. Rows without a ``conv_id`` belong to no
    conversation and are left out. Conversations that ``conversations`` names in ``conv_id``
    but that have no turns get a row of zeros and no edits. Other columns are ignored. A
    conversation is handled by one task, and has to fit a row like any list of turns.
    """
    text = lambda c: F.coalesce(c, F.lit(" ")).alias(c)
    listed = turns.where("conv_id is not null").select("conv_id", F.struct("turn", text("role"), text("text")).alias("t"))
    if conversations is not None:  # a row without a turn for each, so that no join is needed
        listed = listed.union(conversations.where("conv_id is not null").select("conv_id", F.lit(None).cast(listed.schema["t"].dataType)))
    grouped = listed.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("turns"))
    numbers = F.array_distinct(F.filter("turns.turn", lambda n: n.isNotNull()))
    gaps = F.coalesce(F.array_max(numbers) - F.array_min(numbers) + 1 - F.size(numbers), F.lit(0)).cast("long")
    return grouped.select("conv_id", gaps.alias("gaps"), "turns").mapInArrow(_repaired, RESULT)
