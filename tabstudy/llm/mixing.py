"""Mixing sources to target weights by filling word budgets exactly.

A source's budget buys whole copies of all its documents first. For the rest, documents are
counted by exact length; every length gives its share, and a bounded knapsack over the
remaining counts closes the gap to the last words. Which documents of a length are taken
is decided by a seeded hash.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabstudy.llm.ranks import non_null_key, ranked, unit_hash
from tabstudy.storage import checkpointed

# The gap that the knapsack closes is at most about this many words.
KNAPSACK_WORDS = 1 << 16


def word_count(text: str) -> Column:
    """Runs of characters other than ASCII white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def share_budget(sizes: dict[str, int], weights: dict[str, float], budget: float, most: float) -> dict[str, float]:
    """Split a budget over sources by weight; none gets more than ``most`` times its size.

    What a full source can't take is shared again by weight among the others.
    """
    targets, open_ = {}, set(sizes)
    while open_:
        total = sum(weights[s] for s in open_)
        left = budget - sum(targets.values())
        full = {s for s in open_ if left * weights[s] / total > most * sizes[s]}
        for s in full or open_:
            targets[s] = float(most * sizes[s]) if full else left * weights[s] / total
        open_ -= full or open_
    return targets


def fill_budget(lengths: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """How many documents of each length to take so that their words add up to ``budget``,
    or to as near below it as the knapsack finds."""
    words = int(lengths @ counts)
    if words <= budget:
        return counts.copy()
    take = np.array([int(n) * budget // words for n in counts], np.int64)
    gap = budget - int(take @ lengths)
    order = np.argsort(-lengths, kind="stable")
    for i in order:
        more = min(int(counts[i] - take[i]), max(0, gap - KNAPSACK_WORDS) // max(1, int(lengths[i])))
        take[i] += more
        gap -= more * int(lengths[i])
    if gap > 2 * KNAPSACK_WORDS:  # every spare document is longer than half the gap: one fits at most
        fits = [i for i in order if take[i] < counts[i] and 0 < lengths[i] <= gap]
        if fits:
            take[fits[0]] += 1
        return take
    # reached[s]: the bundle that first reached s words; an earlier one reached the rest.
    bundles: list[tuple[int, int]] = []
    reached = np.full(gap + 1, -1, np.int64)
    reached[0] = len(lengths) * 64
    for i in order:
        spare, bundle = int(counts[i] - take[i]), 1
        while spare > 0 and 0 < lengths[i] * min(bundle, spare) <= gap and reached[gap] < 0:
            size = min(bundle, spare)
            step = int(lengths[i]) * size
            new = np.nonzero((reached[:-step] >= 0) & (reached[step:] < 0))[0] + step
            reached[new] = len(bundles)
            bundles.append((int(i), size))
            spare, bundle = spare - size, bundle * 2
    at = int(np.nonzero(reached >= 0)[0][-1])
    while at > 0:
        i, size = bundles[reached[at]]
        take[i] += size
        at -= int(lengths[i]) * size
    return take


def mix_sources(docs: DataFrame, pattern: tuple[float, ...], scale: float, most: int, size: str, source: str = "source",
                key: str = "doc_id", seed: int = 0, prefix: str = "") -> DataFrame:
    """Add source_size, target and ``times``: how often the mix takes each document.

    Their names begin with ``prefix``; a column of ``docs`` with such a name is replaced.

    ``size`` is a column of non-negative whole numbers. The sources, by code point with NULL
    last, weigh ``pattern`` over and over and share ``scale`` times all words; a source is
    taken ``most`` times at most (see ``share_budget``), and so is each document. One row a
    source reaches Spark's driver. A source's length counts are filled by one task; there
    are as many as it has different lengths. Documents of size 0 are taken as often as
    their source is taken whole. The same rows and seed give the same mix.
    """
    sized = docs.withColumns({"__source": non_null_key(source), "__hash": unit_hash(seed, key)})
    lengths = checkpointed(sized.groupBy("__source", size).agg(F.count(F.lit(1)).alias("n")))
    rows = lengths.groupBy("__source").agg(F.sum(F.col(size) * F.col("n")).alias("words")).collect()
    names = sorted((r["__source"] for r in rows), key=lambda s: (s == "", s))
    sizes = {r["__source"]: r["words"] for r in rows}
    weights = {s: pattern[i % len(pattern)] for i, s in enumerate(names)}
    targets = share_budget(sizes, weights, scale * sum(sizes.values()), most)
    whole = {s: min(most, math.floor(t / sizes[s])) if sizes[s] else 0 for s, t in targets.items()}

    def planned(group: pd.DataFrame) -> pd.DataFrame:
        name = group["__source"].iloc[0]
        group = group.sort_values(size)
        left = 0 if whole[name] == most else round(targets[name] - whole[name] * sizes[name])
        take = fill_budget(group[size].to_numpy(np.int64), group["n"].to_numpy(np.int64), left)
        return group.assign(__source_size=sizes[name], __target=targets[name], __whole=whole[name],
                            __take=take if left else 0).drop(columns="n")

    plan = lengths.groupBy("__source").applyInPandas(
        planned, f"__source string, `{size}` long, __source_size long, __target double, __whole int, __take long")
    placed = ranked(sized, ["__source", size], "__hash", [key], "__rank", "__of", per_group=checkpointed(plan))
    return placed.withColumns({
        f"{prefix}source_size": F.col("__source_size"), f"{prefix}target": F.col("__target"),
        f"{prefix}times": F.col("__whole") + (F.col("__rank") < F.col("__take")).cast("int"),
    }).select(*dict.fromkeys([*docs.columns, *(prefix + c for c in ("source_size", "target", "times"))]))
