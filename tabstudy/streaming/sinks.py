"""Exactly-once sinks for streaming aggregates and row streams, written without deletes."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tabstudy.storage import commit_marker, new_version_id

BATCH_COLUMN = "batch_id"


ATTEMPT_COLUMN = "attempt"


def write_batch(batch: DataFrame, batch_id: int, sink_dir: str) -> None:
    """Write one micro-batch attempt to ``<sink>/batch_id=<id>/attempt=<new id>``, then commit it.

    A micro-batch replayed after a failure writes a second attempt beside the first;
    readers take one committed attempt per batch (``committed_rows``), so nothing is
    overwritten or removed and no row is counted twice.
    """
    attempt = "a" + new_version_id()
    batch.write.mode("errorifexists").parquet(f"{sink_dir}/{BATCH_COLUMN}={batch_id}/{ATTEMPT_COLUMN}={attempt}")
    commit_marker(batch.sparkSession, f"{sink_dir}/_commits/{batch_id}-{attempt}",
                  batch_id=batch_id, attempt=attempt)


def committed_rows(spark: SparkSession, sink_dir: str) -> DataFrame:
    """Rows of one committed attempt per micro-batch, with their ``batch_id``.

    The choice table has one row per micro-batch, a size bounded by the stream's batch
    count, and is broadcast.
    """
    commits = spark.read.parquet(f"{sink_dir}/_commits/*")
    chosen = commits.groupBy(F.col("batch_id").cast("bigint").alias(BATCH_COLUMN)).agg(
        F.min(ATTEMPT_COLUMN).alias(ATTEMPT_COLUMN)
    )
    rows = spark.read.parquet(sink_dir).withColumn(BATCH_COLUMN, F.col(BATCH_COLUMN).cast("bigint"))
    return rows.join(F.broadcast(chosen), [BATCH_COLUMN, ATTEMPT_COLUMN]).drop(ATTEMPT_COLUMN)


def versioned_writer(sink_dir: str) -> Callable[[DataFrame, int], None]:
    def run(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, batch_id, sink_dir)
    return run


def run_until_caught_up(stream: DataFrame, checkpoint_dir: str, writer: Callable[[DataFrame, int], None],
                        output_mode: str = "update", every: str | None = None) -> StreamingQuery:
    """Process everything available now, in as many micro-batches as the source allows, then stop.

    With ``every`` (for example ``'1 minute'``) the query keeps running on that interval
    and is returned without waiting. Restarting with the same checkpoint resumes after the
    last committed micro-batch.
    """
    writer_stream = (stream.writeStream.outputMode(output_mode).foreachBatch(writer)
                     .option("checkpointLocation", checkpoint_dir))
    if every is not None:
        return writer_stream.trigger(processingTime=every).start()
    query = writer_stream.trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def batch_rows(spark: SparkSession, sink_dir: str, batch_id: int) -> DataFrame:
    """The rows of one micro-batch, from its first committed attempt."""
    attempt = spark.read.parquet(f"{sink_dir}/_commits/{batch_id}-*").agg(F.min(ATTEMPT_COLUMN)).first()[0]
    return spark.read.parquet(f"{sink_dir}/{BATCH_COLUMN}={batch_id}/{ATTEMPT_COLUMN}={attempt}")


def newest_state(spark: SparkSession, sink_dir: str) -> DataFrame:
    """The aggregate as the newest committed micro-batch left it; older batches are not read."""
    newest = spark.read.parquet(f"{sink_dir}/_commits/*").agg(F.max(F.col(BATCH_COLUMN).cast("bigint"))).first()[0]
    return batch_rows(spark, sink_dir, newest)


def table_stream(spark: SparkSession, landing_dir: str, schema, files_per_trigger: int = 1) -> DataFrame:
    """Parquet files landing in a folder, read as a stream, a few files per micro-batch."""
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger)
            .parquet(landing_dir))
