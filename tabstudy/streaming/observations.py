"""Keep the first of equal-keyed rows as they arrive, however late a copy comes.

The rows kept so far are the state: they lie in a growing table, and a micro-batch compares
its keys only with the days that it holds rows of itself. So nothing expires, memory does not grow
with the stream, and a batch costs as much as its own days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabstudy.streaming.sinks import BATCH_COLUMN, committed_rows, run_until_caught_up, write_batch

DAY = "__day"
HOUR_MICROS = 3_600_000_000


def utc_hour(col: str) -> Column:
    """The start of the full UTC hour, in any session time zone."""
    return F.timestamp_micros(F.floor(F.unix_micros(col) / HOUR_MICROS) * HOUR_MICROS)


def keep_first(stream: DataFrame, keys: list[str], time_col: str, rows_dir: str, checkpoint_dir: str) -> None:
    """Append the rows whose keys are new to the table at ``rows_dir``.

    ``time_col`` is one of the keys. Rows are sorted by its day, so that a later batch skips
    other days by their statistics. NULL keys equal each other.
    """
    def run(batch: DataFrame, batch_id: int) -> None:
        day = F.floor(F.unix_micros(time_col) / (24 * HOUR_MICROS))
        rows = batch.dropDuplicates(keys).withColumn(DAY, F.coalesce(day, F.lit(-1))).persist()
        try:
            fresh = rows
            if batch_id:
                days = [r[DAY] for r in rows.select(DAY).distinct().collect()]
                held = committed_rows(batch.sparkSession, rows_dir)
                held = held.where((F.col(BATCH_COLUMN) < batch_id) & F.col(DAY).isin(days)).select(*[F.col(k).alias(f"__{k}") for k in keys])
                same = [F.col(k).eqNullSafe(F.col(f"__{k}")) for k in keys]
                fresh = rows.join(held, same, "left_anti")
            write_batch(fresh.sortWithinPartitions(DAY), batch_id, rows_dir)
        finally:
            rows.unpersist()

    run_until_caught_up(stream, checkpoint_dir, run, "append")


def first_rows(spark: SparkSession, rows_dir: str) -> DataFrame:
    """The rows kept so far."""
    return committed_rows(spark, rows_dir).drop(BATCH_COLUMN, DAY)
