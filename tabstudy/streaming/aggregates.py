"""Running aggregates over arriving rows: NULL counts, value counts, missing share,
confusion counts and RMSE. The final result after the last row equals the batch job's,
whatever the arrival order or micro-batch boundaries, because each is a sum of counts.

They are all-time totals per key, not time windows, so no watermark is set: a row that
arrives days late still counts, and the state holds one row per key (a clan type, a run
and setting, or a single total), which does not grow with the rows. Every micro-batch
writes that small state whole, so a reader needs the newest one only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabstudy.functions.rounding import percent_one_decimal
from tabstudy.operators.profiling import stack_columns
from tabstudy.streaming.sinks import newest_state, run_until_caught_up, versioned_writer


def _run(agg: DataFrame, sink_dir: str, checkpoint_dir: str) -> None:
    run_until_caught_up(agg, checkpoint_dir, versioned_writer(sink_dir), "complete")


def null_counts(stream: DataFrame, sink_dir: str, checkpoint_dir: str) -> None:
    """Keep NULL counts of every column current (one state row)."""
    agg = stream.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in stream.columns])
    _run(agg, sink_dir, checkpoint_dir)


def null_counts_result(spark: SparkSession, sink_dir: str) -> DataFrame:
    wide = newest_state(spark, sink_dir)
    out = stack_columns(wide, wide.columns, "BIGINT", "name", "nulls")
    return out.where(F.col("nulls") > 0)


def value_counts(stream: DataFrame, col: str, sink_dir: str, checkpoint_dir: str) -> None:
    """Keep the row count of each value of ``col`` current (NULL is a group)."""
    agg = stream.groupBy(F.col(col).alias("value")).agg(F.count(F.lit(1)).alias("n"))
    _run(agg, sink_dir, checkpoint_dir)


def value_counts_result(spark: SparkSession, sink_dir: str) -> DataFrame:
    return newest_state(spark, sink_dir).orderBy(F.desc("n"), F.asc_nulls_first("value"))


def missing_share(stream: DataFrame, col: str, sink_dir: str, checkpoint_dir: str) -> None:
    """Keep the row count and the count of present ``col`` values current."""
    agg = stream.agg(F.count(F.lit(1)).alias("rows"), F.count(F.col(col)).alias("present"))
    _run(agg, sink_dir, checkpoint_dir)


def missing_share_result(spark: SparkSession, sink_dir: str) -> DataFrame:
    t = newest_state(spark, sink_dir)
    missing = (F.col("rows") - F.col("present"))
    return t.select(
        F.explode(F.array(
            F.struct(F.lit("missing").alias("status"), missing.alias("n"), percent_one_decimal(missing, F.col("rows")).alias("pct")),
            F.struct(F.lit("present").alias("status"), F.col("present").alias("n"),
                     percent_one_decimal(F.col("present"), F.col("rows")).alias("pct")),
        )).alias("s")
    ).select("s.status", F.col("s.n").cast("bigint").alias("n"), "s.pct")


def confusion_counts(stream: DataFrame, by: list[str], sink_dir: str, checkpoint_dir: str,
                     label: str = "label", prediction: str = "prediction") -> None:
    """Keep TN, FP, FN, TP (class 1 positive) of each group current."""
    def cell(lab, pred):
        return F.count_if((F.col(label) == lab) & (F.col(prediction) == pred)).cast("bigint")
    agg = stream.groupBy(*by).agg(cell(0.0, 0.0).alias("tn"), cell(0.0, 1.0).alias("fp"),
                                  cell(1.0, 0.0).alias("fn"), cell(1.0, 1.0).alias("tp"))
    _run(agg, sink_dir, checkpoint_dir)


def confusion_counts_result(spark: SparkSession, sink_dir: str) -> DataFrame:
    return newest_state(spark, sink_dir)


def squared_error(stream: DataFrame, by: list[str], sink_dir: str, checkpoint_dir: str,
                  label: str = "actual", prediction: str = "prediction") -> None:
    """Keep the sum of squared errors and the row count of each group current."""
    err = F.col(label).cast("double") - F.col(prediction).cast("double")
    agg = stream.groupBy(*by).agg(F.sum(err * err).alias("sse"), F.count(F.lit(1)).alias("rows"))
    _run(agg, sink_dir, checkpoint_dir)


def rmse_result(spark: SparkSession, sink_dir: str, by: list[str]) -> DataFrame:
    t = newest_state(spark, sink_dir)
    return t.select(*by, F.sqrt(F.col("sse") / F.col("rows")).alias("rmse"))
