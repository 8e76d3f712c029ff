"""Seeded hashes and exact ranks that spread a large group over many tasks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Slices per group: a group holding a third of 10^10 rows still ranks about 10^6 rows a task.
SLICES = 4096


def unit_hash(seed: int, *cols: str) -> Column:
    """A repeatable hash of the columns as a double in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *cols), 11).cast("double") * F.lit(2.0**-53)


def non_null_key(col: str) -> Column:
    """The column as text that is never NULL: NULL becomes '', any value v becomes '=v'."""
    return F.coalesce(F.concat(F.lit("="), F.col(col).cast("string")), F.lit(""))


def ranked(df: DataFrame, groups: list[str], position: str, order: list[str], rank: str, total: str,
           per_group: DataFrame | None = None) -> DataFrame:
    """Add each row's 0-based rank within its group and the group's row count.

    Rows are ordered by ``position`` (a double in [0, 1), evenly spread), then ``order``.
    ``groups`` are never NULL; with no groups the whole frame is one. Positions are cut into
    slices, each slice is ranked by one task, and the rows before a slice come from a table
    of slice counts, so no task sees a whole group. ``per_group`` holds further columns of
    each group; they join the slice counts and arrive with them, not through a join on a hot key.
    """
    sliced = df.withColumn("__slice", F.floor(F.col(position) * SLICES).cast("int"))
    whole = Window.partitionBy(*groups) if groups else Window.partitionBy(F.lit(0))
    counts = sliced.groupBy(*groups, "__slice").agg(F.count(F.lit(1)).alias("__n"))
    counts = counts.select(
        *groups, "__slice",
        (F.sum("__n").over(whole.orderBy("__slice")) - F.col("__n")).alias("__before"),
        F.sum("__n").over(whole).alias(total),
    )
    if per_group is not None:
        counts = counts.join(per_group, groups, "left")
    within = Window.partitionBy(*groups, "__slice").orderBy(position, *order)
    return (
        sliced.withColumn("__row", F.row_number().over(within) - 1)
        .join(counts, [*groups, "__slice"])
        .withColumn(rank, F.col("__before") + F.col("__row"))
        .drop("__slice", "__row", "__before")
    )
