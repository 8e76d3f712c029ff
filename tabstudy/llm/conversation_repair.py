"""Repair conversations so that their turns alternate, at the least cost of edits.

A well-formed conversation has role initials (s?(ua)+)?: perhaps a system turn, then pairs
of user and assistant. The turns are aligned with the string of each length by edit distance. The
pairs of a shorter string are the last pairs of a longer one, so all lengths share one table,
of which only the band is filled that a repair within the cost limit can reach.
"""

from __future__ import annotations

import re
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
ROLES = ("user", "assistant")
LEGAL = {"su", "ua", "au"}
NEVER = 1 << 60

_blank = re.compile(r"[^\x20\x09-\x0D]")
_complete = re.compile(r"[.!?][\x20\x09-\x0D]*\Z")

REPAIRED = ("blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
            "repaired array<struct<role: string, text: string>>")


class Alignment:
    """The least costs of turning each row and its successors into the last pairs of the grammar.

    Rows have a role initial and a fault: 'x' must be deleted, 't' is truncated, '-' is none.
    Costs above ``limit`` may be missing.
    """

    def __init__(self, initials: str, faults: str, limit: int) -> None:
        self.initials, self.faults = initials, faults
        slack = limit - DELETE * faults.count("x")
        free, below, under = 0, 0, []  # rows that may stay; the first length and the costs one row on
        self.bands: list[tuple[int, list[int]]] = []
        for i in range(len(initials), -1, -1):
            if i < len(initials):
                free += faults[i] != "x"
            low = max(0, free - slack // DELETE)
            costs: list[int] = []
            for left in range(low, free + slack // INSERT + 1):
                best = 0 if i == len(initials) and not left else NEVER
                if costs:
                    best = min(best, costs[-1] + INSERT)
                if i < len(initials):
                    at = left - below
                    if 0 <= at < len(under):
                        best = min(best, under[at] + DELETE)
                    if 0 < at <= len(under):
                        best = min(best, under[at - 1] + self.change(i, left))
                costs.append(best)
            below, under = low, costs
            self.bands.append((low, costs))
        self.bands.reverse()

    def change(self, i: int, left: int) -> int:
        """The cost of letting row i stand where ``left`` turns are still to come, itself included."""
        if self.faults[i] == "x":
            return NEVER
        return REROLE * (self.initials[i] != "ua"[left % 2]) + TRUNCATED * (self.faults[i] == "t")

    def cost(self, i: int, left: int) -> int:
        """The cost of turning the rows from i on into ``left`` turns."""
        low, costs = self.bands[i]
        return costs[left - low] if 0 <= left - low < len(costs) else NEVER

    def letters(self, i: int, left: int) -> str:
        """The edits behind ``cost``: Delete, Insert, Keep or Rerole, of equal cost the first in ASCII order."""
        found = []
        while i < len(self.initials) or left:
            here = self.cost(i, left)
            if i < len(self.initials) and self.cost(i + 1, left) + DELETE == here:
                found.append("D")
                i += 1
            elif left and self.cost(i, left - 1) + INSERT == here:
                found.append("I")
                left -= 1
            else:
                found.append("K" if self.initials[i] == "ua"[left % 2] else "R")
                i, left = i + 1, left - 1
        return "".join(found)

    def best(self) -> tuple[int, str]:
        """The cheapest edits to a string of any length, with or without a system turn."""
        starts = [(cost, "", 0, self.bands[0][0] + n) for n, cost in enumerate(self.bands[0][1])]
        for i, (initial, fault) in enumerate(zip(self.initials, self.faults)):
            if initial == "s" and fault != "x":
                low, costs = self.bands[i + 1]
                before = DELETE * i + TRUNCATED * (fault == "t")
                starts += [(before + cost, "D" * i + "K", i + 1, low + n) for n, cost in enumerate(costs) if low + n]
        starts = [start for start in starts if start[3] % 2 == 0]
        least = min(start[0] for start in starts)
        return least, min((first + self.letters(i, left) for cost, first, i, left in starts if cost == least), default="")


@lru_cache(maxsize=50_000)
def cheapest_repair(initials: str, faults: str) -> tuple[int, str]:
    """(cost, letters) of the cheapest edits to any well-formed conversation."""
    limit = DELETE * faults.count("x") + 8
    while True:
        starts = Alignment(initials, faults, limit)
        cost, letters = starts.best()
        if cost <= limit:
            return cost, letters
        limit = min(2 * limit, cost)


def repair(turns: list[tuple[str, str]]) -> tuple:
    """The fields of ``REPAIRED`` for a conversation's (role, text) in order."""
    seen, faults = set(), []
    for turn in turns:
        fault = "b" if not _blank.search(turn[1]) else "d" if turn in seen else "-" if _complete.search(turn[1]) else "t"
        seen.add(turn)
        faults.append(fault)
    initials = "".join(role[:1] or " " for role, _ in turns)
    cost, audit = cheapest_repair(initials, "".join("x" if f in "bd" else f for f in faults))
    rows, left, kept = iter(turns), len(audit) - audit.count("D"), []
    for letter in audit:
        role, text = next(rows) if letter != "I" else ("", "")
        if letter != "D":
            kept.append({"role": role if letter == "K" else ROLES[left % 2], "text": text})
            left -= 1
    illegal = sum(a + b not in LEGAL for a, b in zip(initials, initials[1:]))
    return faults.count("b"), faults.count("d"), faults.count("t"), illegal, cost, audit, kept


def repair_conversations(turns: DataFrame, ids: DataFrame | None = None, id_col: str = "conv_id") -> DataFrame:
    """(id, gaps, blank, duplicate, truncated, illegal, cost, audit, repaired): one row per conversation.

    ``turns`` holds (id, turn, role, text); other columns are ignored. Rows are ordered by
    turn, NULL first, then role and text; a NULL role or text counts as one blank. ``gaps``
    are missing turn numbers. A turn's first fault counts: blank, duplicate (role and text
    came before) or truncated (no end mark); ``illegal`` counts neighbours whose roles can't
    follow each other. ``audit`` lists the cheapest edits, ``repaired`` the turns they
    give. Conversations of ``ids`` without turns have zeros and nothing else. One task
    repairs a conversation, and its texts have to fit into that task's memory.
    """
    blank = F.lit(" ")
    turn = F.struct("turn", F.coalesce("role", blank).alias("role"), F.coalesce("text", blank).alias("text"))
    rows = turns.select(F.col(id_col).alias("id"), "turn", turn.alias("row"))
    if ids is not None:
        rows = rows.unionByName(ids.select(F.col(id_col).alias("id")).distinct(), allowMissingColumns=True)
    found = rows.groupBy("id").agg(F.sort_array(F.collect_list("row")).alias("rows"))
    numbers = F.array_distinct(F.array_compact("rows.turn"))
    gaps = F.array_max(numbers) - F.array_min(numbers) + 1 - F.size(numbers)
    found = found.withColumn("gaps", F.coalesce(gaps, F.lit(0)).cast("long"))

    @F.pandas_udf(REPAIRED)
    def repaired(roles: pd.Series, texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([repair(list(zip(r, t))) for r, t in zip(roles, texts)], columns=[c.split()[0] for c in REPAIRED.split(", ")[:7]])

    return found.withColumn("r", repaired("rows.role", "rows.text")).select(F.col("id").alias(id_col), "gaps", "r.*")
