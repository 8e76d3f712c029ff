"""Calibrated probabilities: isotonic regression of labels on scores, per group."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabstudy.storage import checkpointed


def pool(rows: np.ndarray, positives: np.ndarray) -> np.ndarray:
    """The block of each entry once neighbours whose shares of positives fall are pooled."""
    sizes: list[int] = []
    sums: list[tuple[int, int]] = []
    for n, p in zip(rows.tolist(), positives.tolist()):
        size = 1
        while sums and sums[-1][1] * n >= p * sums[-1][0]:  # shares compared as whole numbers
            before = sums.pop()
            n, p, size = n + before[0], p + before[1], size + sizes.pop()
        sums.append((n, p))
        sizes.append(size)
    return np.repeat(np.arange(len(sizes)), sizes)


def isotonic(scored: DataFrame, score: str, label: str, by: list[str]) -> DataFrame:
    """(by..., score, n, calibrated): the rising function of the score that is nearest to the labels.

    Rows with another label than 0 and 1 or without a score take no part. Rows are counted
    per score; stretches of neighbouring scores are pooled where they lie, and only the
    blocks left of a group, far fewer than its scores, meet in one task.
    """
    valid = F.col(label).isin(0, 1) & F.col(score).isNotNull() & ~F.isnan(score)
    counts = scored.where(valid).groupBy(*by, F.col(score).alias("s")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col(label) == 1).alias("pos"))
    schema = counts.schema.add("part", "long").add("block", "long")

    def stretches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part, first = TaskContext.get().partitionId(), count()
        for batch in batches:
            for _, stretch in batch.groupby(by, dropna=False, sort=False):
                number = next(first) << 32
                yield stretch.assign(part=part, block=number + pool(stretch["n"].to_numpy(), stretch["pos"].to_numpy()))

    in_order = counts.repartitionByRange(*by, "s").sortWithinPartitions(*by, "s")
    pooled = checkpointed(in_order.mapInPandas(stretches, schema))
    blocks = pooled.groupBy(*by, "part", "block").agg(F.min("s").alias("s"), F.sum("n").alias("n"), F.sum("pos").alias("pos"))

    def levels(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("s")
        whole = group.groupby(pool(group["n"].to_numpy(), group["pos"].to_numpy()))
        return group[["part", "block"]].assign(calibrated=whole["pos"].transform("sum") / whole["n"].transform("sum"))

    found = blocks.groupBy(*by).applyInPandas(levels, "part long, block long, calibrated double")
    return pooled.join(found, ["part", "block"]).select(*by, F.col("s").alias(score), "n", "calibrated")
