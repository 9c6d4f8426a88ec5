"""Repairs conversations whose turns are missing, empty, repeated, cut off or given the wrong role.

A sound conversation is an optional system turn and then user and assistant in alternation,
ending with the assistant.  The cheapest edits that make one are found by iterative-deepening
A*: a depth-first search tries the edits in the order of their letters, under a bound on the cost
that grows by one until a path fits.  Places from which a search has failed are remembered with
what was left to spend, and not searched again with less.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\v\f\r"
BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"
#: Cost of every edit, in the order in which they are tried; a truncated turn that stays adds one.
DELETE, INSERT, KEEP, REROLE = "DIKR"
COSTS = {DELETE: 3, INSERT: 2, KEEP: 0, REROLE: 2}

#: What the turns so far end with, and what follows on the initial of the next turn's role.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
SOUND_ENDS = (START, ASSISTANT)

COUNTS = ("gaps", BLANK, DUPLICATE, TRUNCATED, "illegal", "cost")


def faults(turns: Sequence[tuple[str, str]]) -> list[str | None]:
    """The first fault of every (role, text): no text, same as an earlier turn, or no end of a sentence."""
    seen: set[tuple[str, str]] = set()
    found: list[str | None] = []
    for turn in turns:
        text = turn[1].rstrip(WHITE_SPACE)
        found.append(BLANK if not text else DUPLICATE if turn in seen else None if text[-1] in ".!?" else TRUNCATED)
        seen.add(turn)
    return found


def estimates(initials: Sequence[str], found: Sequence[str | None]) -> list[tuple[int, int, int, int]]:
    """For every place and state, what the turns from there on cost at least.

    That is the exact cost of a simpler task, in which they may end with either role.
    """
    start = user = assistant = 0  # user: the next turn must be the user's
    costs = [(start, user, assistant, user)]
    for initial, fault in zip(reversed(initials), reversed(found)):
        if fault in (BLANK, DUPLICATE):
            start, user, assistant = (COSTS[DELETE] + x for x in (start, user, assistant))
        else:
            stays = int(fault == TRUNCATED)
            as_user = stays + assistant + (0 if initial == "u" else COSTS[REROLE])
            as_assistant = stays + user + (0 if initial == "a" else COSTS[REROLE])
            as_system = stays + user if initial == "s" else as_user
            user, assistant = min(as_user, COSTS[DELETE] + user), min(as_assistant, COSTS[DELETE] + assistant)
            user, assistant = min(user, COSTS[INSERT] + assistant), min(assistant, COSTS[INSERT] + user)
            start = min(user, as_system, COSTS[DELETE] + start)
        costs.append((start, user, assistant, user))
    return costs[::-1]


def cheapest_edits(initials: Sequence[str], found: Sequence[str | None]) -> tuple[int, str]:
    """Cost and letters of the cheapest edits, among equally cheap ones the first in ASCII order.

    ``initials`` has the first letter of every turn's role, ``found`` its fault.
    """
    least, end = estimates(initials, found), len(initials)

    def edits(at: int, state: int) -> Iterator[tuple[str, int, int, int]]:
        given = NEXT[state, "a" if state == USER else "u"]
        if at < end:
            yield DELETE, COSTS[DELETE], at + 1, state
        yield INSERT, COSTS[INSERT], at, given
        if at < end and found[at] not in (BLANK, DUPLICATE):
            stays = int(found[at] == TRUNCATED)
            if (state, initials[at]) in NEXT:
                yield KEEP, COSTS[KEEP] + stays, at + 1, NEXT[state, initials[at]]
            yield REROLE, COSTS[REROLE] + stays, at + 1, given

    failed: dict[tuple[int, int], int] = {}

    def search(bound: int) -> str | None:
        places, choices, path = [(0, START, bound)], [edits(0, START)], []
        while places:
            at, state, left = places[-1]
            if at == end and state in SOUND_ENDS:
                return "".join(path)
            for letter, cost, to, then in choices[-1]:
                rest = left - cost
                if rest >= least[to][then] and rest > failed.get((to, then), -1):
                    places.append((to, then, rest))
                    choices.append(edits(to, then))
                    path.append(letter)
                    break
            else:
                failed[at, state] = left
                places.pop()
                choices.pop()
                if path:
                    path.pop()
        return None

    bound = least[0][START]
    while (path := search(bound)) is None:
        bound += 1
    return bound, path


def edited(turns: Sequence[tuple[str, str]], letters: str) -> list[tuple[str, str]]:
    """(role, text) of all turns after the edits."""
    rest, state, out = iter(turns), START, []
    for letter in letters:
        role, text = ("", "") if letter == INSERT else next(rest)
        if letter == DELETE:
            continue
        if letter != KEEP:
            role = "assistant" if state == USER else "user"
        state = NEXT[state, role[0]]
        out.append((role, text))
    return out


def repaired(numbers: Sequence[int | None], turns: Sequence[tuple[str, str]]) -> tuple[dict[str, int], str, list[tuple[str, str]]]:
    """Counts of what is wrong with a conversation, the letters of its edits, and its turns after them."""
    found, initials = faults(turns), [role[:1] for role, _ in turns]
    known = {n for n in numbers if n is not None}
    cost, letters = cheapest_edits(initials, found)
    counts = {kind: found.count(kind) for kind in (BLANK, DUPLICATE, TRUNCATED)}
    counts["gaps"] = max(known) - min(known) + 1 - len(known) if known else 0
    counts["illegal"] = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    return counts | {"cost": cost}, letters, edited(turns, letters)


def repair(turns: DataFrame) -> DataFrame:
    """One row for each conversation of ``turns`` (conv_id, turn, role, text).

    Returns conv_id, ``gaps`` (numbers missing between the first and last turn), the number of
    turns whose first fault is ``blank``, ``duplicate`` or ``truncated``, ``illegal`` (neighbours
    whose roles may not follow each other), the ``cost`` and ``audit`` of the edits, a letter each
    (Delete, Insert, Keep, Rerole), and the ``repaired`` turns.

    Turns go by number, null first, those of one number by role and text.  Null role and text count as one
    space.  Other columns are ignored; an empty table gives no rows.  One task reads a conversation
    from beginning to end and holds no other meanwhile.
    """
    filled = [F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")]
    rows = turns.select("conv_id", F.col("turn").cast("long"), *filled).repartition("conv_id")
    in_order = rows.sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "role", "text")
    kind = turns.schema["conv_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, numbers, said = None, [], []
        for batch in batches:
            done = []
            for conversation, number, role, text in zip(*(c.to_pylist() for c in batch.columns)):
                if said and conversation != now:
                    done.append((now, *repaired(numbers, said)))
                    numbers, said = [], []
                now = conversation
                numbers.append(number)
                said.append((role, text))
            yield table(done, batch.schema.field(0).type)
        if said:
            yield table([(now, *repaired(numbers, said))], batch.schema.field(0).type)

    def table(done: list[tuple], id_type: pa.DataType) -> pa.RecordBatch:
        columns = {"conv_id": pa.array([x[0] for x in done], id_type)}
        columns |= {name: pa.array([x[1][name] for x in done], pa.int64()) for name in COUNTS}
        columns["audit"] = pa.array([x[2] for x in done], pa.string())
        turn = pa.struct([("role", pa.string()), ("text", pa.string())])
        columns["repaired"] = pa.array([[{"role": role, "text": text} for role, text in x[3]] for x in done], pa.list_(turn))
        return pa.RecordBatch.from_pydict(columns)

    counts = ", ".join(f"{name} long" for name in COUNTS)
    return in_order.mapInArrow(run, f"conv_id {kind}, {counts}, audit string, repaired array<struct<role: string, text: string>>")
