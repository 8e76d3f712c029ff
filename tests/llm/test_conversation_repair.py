"""Conversation repair against a search over all edits."""

from __future__ import annotations

import heapq
import random
import re

from tabstudy.llm import conversation_repair as cr


def search(initials: str, faults: str) -> tuple[int, str]:
    """Cheapest edits by exhaustive best-first search over (cost, letters), without any alignment."""
    grammar = re.compile("(s?(ua)+)?")
    heap, done = [(0, "", 0, "")], set()
    while heap:
        cost, letters, i, out = heapq.heappop(heap)
        if i == len(initials) and grammar.fullmatch(out):
            return cost, letters
        state = i, out[-1:], len(out) > 0
        if state in done:
            continue
        done.add(state)
        after = {"": "su", "s": "u", "u": "a", "a": "u"}[out[-1:]]
        if i < len(initials):
            heapq.heappush(heap, (cost + 4, letters + "D", i + 1, out))
        for role in after:
            if role != "s":
                heapq.heappush(heap, (cost + 3, letters + "I", i, out + role))
            if i < len(initials) and faults[i] != "x":
                more = 3 * (faults[i] == "t")
                if initials[i] == role:
                    heapq.heappush(heap, (cost + more, letters + "K", i + 1, out + role))
                elif role != "s":
                    heapq.heappush(heap, (cost + more + 3, letters + "R", i + 1, out + role))


def test_equals_exhaustive_search():
    rng = random.Random(8)
    for k in range(6000):
        n = k % 12
        initials, faults = "".join(rng.choices("suuaat ", k=n)), "".join(rng.choices("---tx", k=n))
        assert cr.cheapest_repair(initials, faults) == search(initials, faults), (initials, faults)


def test_long_conversation():
    rng = random.Random(9)
    initials = "".join(c if rng.random() > 0.1 else rng.choice("sua") for c in "s" + "ua" * 150)
    faults = "".join(rng.choices("-tx", (18, 1, 1), k=len(initials)))
    assert cr.cheapest_repair(initials, faults) == search(initials, faults)


def test_faults_and_repaired_turns():
    turns = [("system", "Be kind."), ("user", "Hi!"), ("user", "Hi!"), ("assistant", " \t"), ("tool", "Cut off"), ("user", "Bye. ")]
    blank, duplicate, truncated, illegal, cost, audit, kept = cr.repair(turns)
    assert (blank, duplicate, truncated, illegal) == (1, 1, 1, 3)
    assert (cost, audit) == (15, "KKDDDR")
    assert [t["role"] for t in kept] == ["system", "user", "assistant"]
    assert [t["text"] for t in kept] == ["Be kind.", "Hi!", "Bye. "]


def test_tables_with_odd_rows(spark):
    """Made-up turns: NULLs, equal rows, gaps, other columns of clashing names, conversations without turns."""
    rows = [(1, 0, "user", "A?"), (1, 5, "assistant", "B."), (1, None, "system", "S."), (2, None, None, None), (3, 2, "user", "x" * 500_000 + "."),
            (3, 2, "user", "x" * 500_000 + "."), (None, 1, "user", "Q?")]
    turns = spark.createDataFrame([(*r, 9, "r") for r in rows], "conv_id long, turn long, role string, text string, id long, rows string")
    ids = spark.createDataFrame([(1,), (4,), (4,)], "conv_id long")
    found = {r["conv_id"]: r for r in cr.repair_conversations(turns, ids).collect()}
    assert set(found) == {1, 2, 3, 4, None}
    assert (found[1]["gaps"], found[1]["cost"], found[1]["audit"]) == (4, 0, "KKK")
    assert (found[2]["gaps"], found[2]["blank"], found[2]["audit"], found[2]["repaired"]) == (0, 1, "D", [])
    assert (found[3]["gaps"], found[3]["duplicate"], found[3]["cost"], found[3]["audit"]) == (0, 1, 7, "KDI")
    assert tuple(found[4])[1:] == (0, 0, 0, 0, 0, 0, "", [])
    assert found[None]["audit"] == "KI"
    assert cr.repair_conversations(turns.limit(0)).count() == 0
