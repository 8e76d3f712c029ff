"""Clean arriving crawl rows with statistics of the rows seen so far.

Each micro-batch adds its own sums and counts to the running totals of the previous batch
(kept as a one-row table per batch id), derives the fills from the new totals and cleans
its rows with them. Totals and rows of batch ``b`` are committed under ``batch_id=b`` and
read only by later batches, so replaying a batch after a failure reproduces it exactly.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabstudy.operators.cleaning import CleaningFills, CleaningSpec, apply_cleaning, recode
from tabstudy.streaming.sinks import BATCH_COLUMN, batch_rows, committed_rows, run_until_caught_up, write_batch


def _batch_totals(recoded: DataFrame, spec: CleaningSpec) -> DataFrame:
    aggs = []
    for c in spec.integers:
        aggs += [F.sum(F.col(c).cast("long")).alias(f"sum_{c}"), F.count(F.col(c)).alias(f"cnt_{c}")]
    for c in spec.binary_columns:
        aggs += [F.count_if(F.col(c) == 1).alias(f"ones_{c}"), F.count_if(F.col(c) == 0).alias(f"zeros_{c}")]
    return recoded.agg(*aggs)


def _previous_totals(spark: SparkSession, stats_dir: str, batch_id: int) -> dict:
    """Totals up to the micro-batch before this one; none before the first."""
    return batch_rows(spark, stats_dir, batch_id - 1).first().asDict() if batch_id else {}


def _fills(totals: dict, spec: CleaningSpec) -> CleaningFills:
    means = {}
    for c in spec.integers:
        n = totals[f"cnt_{c}"]
        means[c] = int(totals[f"sum_{c}"] / n) if n else None
    modes = {}
    for c in spec.binary_columns:
        ones, zeros = totals[f"ones_{c}"], totals[f"zeros_{c}"]
        modes[c] = None if ones == 0 and zeros == 0 else (1 if ones > zeros else 0)
    return CleaningFills(means, modes)


def running_cleaner(spec: CleaningSpec, rows_dir: str, stats_dir: str) -> Callable[[DataFrame, int], None]:
    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        recoded = recode(batch, spec).persist()
        now = _batch_totals(recoded, spec).first().asDict()
        before = _previous_totals(spark, stats_dir, batch_id)
        totals = {k: (v or 0) + (before.get(k) or 0) for k, v in now.items()}
        fills = _fills(totals, spec)
        write_batch(apply_cleaning(recoded, fills), batch_id, rows_dir)
        write_batch(spark.createDataFrame([totals]), batch_id, stats_dir)
        recoded.unpersist()
    return run


def clean_stream(stream: DataFrame, spec: CleaningSpec, rows_dir: str, stats_dir: str, checkpoint_dir: str) -> None:
    run_until_caught_up(stream, checkpoint_dir, running_cleaner(spec, rows_dir, stats_dir), "append")


def cleaned_rows(spark: SparkSession, rows_dir: str) -> DataFrame:
    return committed_rows(spark, rows_dir).drop(BATCH_COLUMN)
