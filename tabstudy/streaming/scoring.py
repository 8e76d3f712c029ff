"""Score arriving rows with cleaning fills and a linear model fitted beforehand."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabstudy.operators import models
from tabstudy.operators.cleaning import CleaningFills, CleaningSpec, apply_cleaning, recode


def score_stream(stream: DataFrame, spec: CleaningSpec, fills: CleaningFills,
                 terms: list[tuple[str, float]], keep: list[str], target: str) -> DataFrame:
    """Each arriving row cleaned with the fixed fills and scored; a stateless projection."""
    cleaned = apply_cleaning(recode(stream, spec), fills)
    return cleaned.select(*keep, target, models.linear_prediction(terms).alias("prediction"))


def run_scoring(scored: DataFrame, sink_dir: str, checkpoint_dir: str) -> None:
    """Append scored rows to a Parquet table; the file sink's log makes each batch land once."""
    query = (scored.writeStream.format("parquet").outputMode("append")
             .option("checkpointLocation", checkpoint_dir).option("path", sink_dir)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def scored_rows(spark: SparkSession, sink_dir: str) -> DataFrame:
    """The committed scored rows (read through the sink's log, so partial files are ignored)."""
    return spark.read.parquet(sink_dir)
