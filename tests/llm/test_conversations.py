"""Repair of conversations against exhaustive search.  All turns here are made up for the test."""

import heapq
import random
import re

from tailpipe.llm import conversations
from tailpipe.llm.conversations import BLANK, DUPLICATE, TRUNCATED

SOUND = re.compile(r"(s?(ua)+)?$")
SOUND_SO_FAR = re.compile(r"(s?(ua)*u?)?$")


def exhaustive(initials, faults):
    """Cheapest edits and the first in ASCII order of equally cheap ones, over all ways to edit."""
    ways, seen = [(0, "", 0, "")], set()
    while ways:
        cost, letters, at, out = heapq.heappop(ways)
        if at == len(initials) and SOUND.match(out):
            return cost, letters
        if (at, out[-1:], len(out) > 0) in seen:
            continue
        seen.add((at, out[-1:], len(out) > 0))
        more = [(cost + 2, letters + "I", at, out + x) for x in "ua"]
        if at < len(initials):
            more.append((cost + 3, letters + "D", at + 1, out))
            if faults[at] not in (BLANK, DUPLICATE):
                stays = cost + (faults[at] == TRUNCATED)
                more.append((stays, letters + "K", at + 1, out + (initials[at] or "?")))
                more += [(stays + 2, letters + "R", at + 1, out + x) for x in "ua"]
        for way in more:
            if SOUND_SO_FAR.match(way[3]):
                heapq.heappush(ways, way)


def test_edits_are_the_cheapest():
    rng = random.Random(3)
    for _ in range(4000):
        n = rng.randrange(9)
        initials = [rng.choice(["s", "u", "a", "u", "a", "t", ""]) for _ in range(n)]
        faults = [rng.choice([None, None, None, BLANK, DUPLICATE, TRUNCATED]) for _ in range(n)]
        assert conversations.cheapest_edits(initials, faults) == exhaustive(initials, faults), (initials, faults)


def test_long_conversation():
    turns = [("user", "a"), ("assistant", "b"), ("user", "c")] * 10_000
    cost, letters = conversations.cheapest_edits([role[0] for role, _ in turns], [None] * 30_000)
    assert cost == 2 * 10_000 and letters.count("I") == 10_000
    assert SOUND.match("".join(role[0] for role, _ in conversations.edited(turns, letters)))


def test_repair(spark):
    rows = [
        (1, 0, "system", "Be kind.", 1), (1, 1, "user", "Hello?", 1), (1, 2, "assistant", "Hello.", 1),
        (2, 0, "user", "Where?", 1), (2, 3, "user", "There", 1), (2, 4, "assistant", " \t", 1),
        (3, None, None, None, None), (3, 5, "user", "One.", 1), (3, 5, "user", "One.", 1), (3, 7, "assistant", "Two!", 1),
        (None, 1, "assistant", "Lost.", 1),
    ]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, cost int").repartition(4)
    found = {r.conv_id: r for r in conversations.repair(turns).collect()}
    sound = found[1]
    assert (sound.gaps, sound.illegal, sound.cost, sound.audit) == (0, 0, 0, "KKK")
    assert [tuple(t) for t in sound.repaired] == [r[2:4] for r in rows[:3]]
    # the second user turn is cut off and becomes the answer; the empty one goes
    assert (found[2].gaps, found[2].blank, found[2].truncated, found[2].illegal, found[2].cost, found[2].audit) == (2, 1, 1, 1, 6, "KRD")
    assert [tuple(t) for t in found[2].repaired] == [("user", "Where?"), ("assistant", "There")]
    assert (found[3].gaps, found[3].blank, found[3].duplicate, found[3].audit) == (1, 1, 1, "DKDK")
    assert (found[None].cost, found[None].audit) == (2, "IK")
    assert conversations.repair(turns.limit(0)).count() == 0
