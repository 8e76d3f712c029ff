"""Ingest CSV export files as they land in a folder.

Files are read with the ``binaryFile`` source, one row per new file; the checkpoint
records which files were taken, so each file is processed once across restarts. Inside a
micro-batch each file is split into numbered lines and goes through the same record
assembly and parsing as the batch reader; column types are fixed up front. Accepted rows
and quarantined short records are committed under the micro-batch's id, and readers take
one committed attempt per batch, so a replayed batch is counted once.

Landing layout: one folder per export file, named ``file_name=<url-encoded name>`` (the
layout Spark's partitioned writer produces); the folder gives the record's file name.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabstudy.sources import csv_lines
from tabstudy.streaming.sinks import BATCH_COLUMN, committed_rows, run_until_caught_up, write_batch

FILE_SCHEMA = "path string, modificationTime timestamp, length long, content binary, file_name string"


def export_file_stream(spark: SparkSession, landing_dir: str, files_per_trigger: int = 1000,
                       glob: str = "*") -> DataFrame:
    """New files under ``landing_dir``, each taken once.

    A micro-batch takes every file that has landed by then, up to ``files_per_trigger``: its fixed
    cost is many times that of reading one file, and its files are read in parallel.
    """
    return (spark.readStream.format("binaryFile").schema(FILE_SCHEMA)
            .option("maxFilesPerTrigger", files_per_trigger).option("pathGlobFilter", glob)
            .load(landing_dir))


def file_lines(files: DataFrame) -> DataFrame:
    """(file_name, line_no, line) of each file's text; a final newline adds no line."""
    text = F.decode(F.col("content"), "UTF-8")
    text = F.regexp_replace(text, "\n$", "")
    return files.select("file_name", F.posexplode(F.split(text, "\n")).alias("pos", "line")).select(
        "file_name", (F.col("pos") + 1).cast("bigint").alias("line_no"), "line"
    )


def ingest_writer(types: dict[str, str], accepted_dir: str, quarantine_dir: str) -> Callable[[DataFrame, int], None]:
    def run(batch: DataFrame, batch_id: int) -> None:
        records = csv_lines.assemble_records(file_lines(batch)).persist()
        rows, _ = csv_lines.parse_export(records, keep=["file_name", "line_no"])
        rows = rows.persist()
        accepted = csv_lines.apply_types(rows.where(~F.col("is_short")), types, keep=["file_name"])
        short = rows.where(F.col("is_short")).select("file_name", "line_no", F.col("text").alias("record"))
        write_batch(accepted, batch_id, accepted_dir)
        write_batch(short, batch_id, quarantine_dir)
        rows.unpersist()
        records.unpersist()
    return run


def ingest_stream(stream: DataFrame, types: dict[str, str], accepted_dir: str, quarantine_dir: str,
                  checkpoint_dir: str) -> None:
    run_until_caught_up(stream, checkpoint_dir, ingest_writer(types, accepted_dir, quarantine_dir), "append")


def ingested(spark: SparkSession, out_dir: str) -> DataFrame:
    return committed_rows(spark, out_dir).drop(BATCH_COLUMN)
