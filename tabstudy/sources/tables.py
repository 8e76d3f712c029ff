"""Read a named table from a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """``<folder>/<name>.parquet`` as a DataFrame; filters and projections push into the scan."""
    return spark.read.parquet(table_path(folder, name))


def table_files(spark: SparkSession, path: str) -> DataFrame:
    """(path, length, modified): a table's files, from their listing alone."""
    files = spark.read.format("binaryFile").load(path)
    return files.select("path", "length", F.unix_micros("modificationTime").alias("modified"))
