"""Compare each day's values with all earlier days, from stored summaries of what arrived.

A micro-batch adds one summary per day it holds rows of: the number of values and their
quantiles. Summaries of a day are merged by weight, so rows that come late count on their
day, and no earlier row is read again.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabstudy.streaming.sinks import committed_rows, run_until_caught_up, write_batch

# Steps of a summary: shares are known to a quarter of a percent.
STEPS = 400
DAY_MICROS = 86_400_000_000


def summarise_days(stream: DataFrame, columns: list[str], time_col: str, summaries_dir: str, checkpoint_dir: str) -> None:
    """Append (day, feature, n, points) for each UTC day and column of every micro-batch."""
    def run(batch: DataFrame, batch_id: int) -> None:
        day = F.floor(F.unix_micros(time_col) / DAY_MICROS).cast("int")
        shares = [i / STEPS for i in range(STEPS + 1)]
        found = batch.groupBy(day.alias("day")).agg(*[F.struct(
            F.lit(c).alias("feature"), F.count(c).alias("n"), F.percentile_approx(F.col(c).cast("double"), shares, 10_000).alias("points")).alias(c)
            for c in columns])
        write_batch(found.select("day", F.explode(F.array(*columns)).alias("s")).select("day", "s.*"), batch_id, summaries_dir)

    run_until_caught_up(stream, checkpoint_dir, run, "append")


def day_shifts(summaries: pd.DataFrame) -> pd.DataFrame:
    """(day, feature, n, median, shift) of one feature from its summaries.

    ``shift`` is the largest gap between the day's share of values up to a number and the
    same share among all earlier days.
    """
    held = summaries[summaries["n"] > 0]
    grid = np.unique(np.concatenate([*held["points"], []]))
    days, rows = np.sort(summaries["day"].unique()), []
    below, before = np.zeros(len(grid)), 0  # earlier values up to each number, and in all
    for day in days:
        own = held[held["day"] == day]
        n = int(own["n"].sum())
        counts = sum((n_ * np.searchsorted(p, grid, "right") / len(p) for n_, p in zip(own["n"], own["points"])), np.zeros(len(grid)))
        median = float(grid[np.argmax(counts >= n / 2)]) if n else None
        rows.append((day, summaries["feature"].iloc[0], n, median, float(np.abs(counts / n - below / before).max()) if n and before else None))
        below, before = below + counts, before + n
    return pd.DataFrame(rows, columns=["day", "feature", "n", "median", "shift"])


def drift_by_day(spark: SparkSession, summaries_dir: str) -> DataFrame:
    """Every day's shift per feature. One task handles a feature's summaries, a few kilobytes a day."""
    found = committed_rows(spark, summaries_dir).groupBy("feature").applyInPandas(
        day_shifts, "day int, feature string, n long, median double, shift double")
    return found.withColumn("day", F.date_from_unix_date("day"))
