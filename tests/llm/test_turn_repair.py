"""Turn repair against a search through all edits.  All turns are made up for the tests."""

import random
from heapq import heappop, heappush
from itertools import product

from hostlens.llm.turn_repair import NEXT, cheapest_edits, conversation_hashes, repair_conversations

SCHEMA = "conv_id long, turn int, role string, text string"


def searched(turns):
    """The cheapest edits, found by trying all in order of cost and audit."""
    heap, seen = [(0, "", 0, "")], set()
    while True:
        cost, audit, i, last = heappop(heap)
        if i == len(turns) and last in ("", "a"):
            return cost, audit
        if (i, last) in seen:
            continue
        seen.add((i, last))
        if i < len(turns):
            heappush(heap, (cost + 2, audit + "D", i + 1, last))
        for role in NEXT[last]:
            if role != "s":
                heappush(heap, (cost + 5, audit + "I", i, role))
            if i < len(turns) and turns[i] != "-":
                stays = cost + 5 * turns[i].isupper()
                if turns[i].lower() == role:
                    heappush(heap, (stays, audit + "K", i + 1, role))
                elif role != "s":
                    heappush(heap, (stays + 1, audit + "R", i + 1, role))


def test_all_short_conversations():
    for n in range(4):
        for turns in product("suaxSUAX-", repeat=n):
            assert cheapest_edits("".join(turns)) == searched("".join(turns)), turns


def test_long_conversations():
    some = random.Random(5)
    for n in [*range(4, 80), 400]:
        for letters in ("suauauaxUA-", "-", "UA", "s"):
            turns = "".join(some.choice(letters) for _ in range(n))
            assert cheapest_edits(turns) == searched(turns), turns


def test_repaired_turns(spark):
    talks = {
        1: [(0, "system", "Be kind."), (1, "user", "Hi."), (2, "assistant", "Hello!")],
        2: [(0, "user", "Hi."), (0, "user", "Hi."), (3, "user", " \t"), (4, "assistant", "cut o"), (5, "assistant", "Yes?\n")],
        3: [(None, None, None), (None, "", "")],
        4: [(1, "assistant", "One."), (2, "user", "Two.")],
        5: [(k, "user" if k % 2 == 0 else "assistant", f"Number {k}." + "x y. " * 9000 * (k == 7)) for k in range(100)],
    }
    rows = [(i, *turn) for i, turns in talks.items() for turn in turns] + [(None, 1, "user", "Lost.")]
    random.Random(1).shuffle(rows)
    audits, turns = repair_conversations(spark.createDataFrame(rows, SCHEMA))
    got = {r.conv_id: tuple(r)[1:] for r in audits.collect()}
    assert got == {
        1: (0, 0, 0, 0, 0, 0, "KKK"),
        2: (2, 1, 1, 1, 3, 6, "KDDDK"),
        3: (0, 2, 0, 0, 1, 4, "DD"),
        4: (0, 0, 0, 0, 0, 2, "RR"),
        5: (0, 0, 0, 0, 0, 0, "K" * 100),
    }
    kept = {i: [] for i in talks}
    for r in turns.orderBy("conv_id", "turn").collect():
        assert r.turn == len(kept[r.conv_id])
        kept[r.conv_id].append((r.role, r.text))
    assert kept[2] == [("user", "Hi."), ("assistant", "Yes?\n")] and kept[3] == [] and kept[4] == [("user", "One."), ("assistant", "Two.")]
    assert kept[1] == [t[1:] for t in talks[1]] and kept[5] == [t[1:] for t in talks[5]]
    assert {r.conv_id for r in conversation_hashes(turns).collect()} == {1, 2, 4, 5}


def test_empty_table(spark):
    audits, turns = repair_conversations(spark.createDataFrame([], SCHEMA))
    assert audits.collect() == [] and turns.collect() == [] and conversation_hashes(turns).collect() == []
