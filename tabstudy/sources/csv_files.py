"""CSV files on storage.

``read_csv`` is Spark's reader with the options an export with free text needs passed
through (``multiLine``, ``escape``, an explicit schema). ``export_lines`` turns export files
into the (file, line number, text) table that ``csv_lines`` assembles into records in
parallel, so files and line tables go through one parser. Large files are split over tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabstudy.operators.encoding import rank_within


def read_csv(spark: SparkSession, path: str, header: bool = True, infer: bool = True,
             multi_line: bool = False, escape: str | None = None, schema=None) -> DataFrame:
    """Spark's CSV reader. ``multiLine`` keeps quoted line breaks but makes each file one
    unsplittable task, so it is off unless asked for; ``escape='"'`` reads doubled quotes."""
    reader = spark.read.option("header", header).option("multiLine", multi_line)
    if escape is not None:
        reader = reader.option("escape", escape)
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", infer)
    return reader.csv(path)


def export_lines(spark: SparkSession, path: str, glob: str = "*.csv", recursive: bool = True) -> DataFrame:
    """(file_name, line_no, line) of every matching file under ``path``.

    ``file_name`` is the file's path relative to ``path``. Line breaks are '\\n'; a '\\r'
    before one stays on its line, as in the line tables the record assembler reads.
    """
    lines = spark.read.text(path, lineSep="\n", pathGlobFilter=glob, recursiveFileLookup=recursive)
    rel = F.regexp_replace(
        F.url_decode(F.regexp_replace("_metadata.file_path", r"\+", "%2B")),
        r"^.*?" + _escape_regex(path.rstrip("/").split(":", 1)[-1].lstrip("/")) + "/", "")
    placed = lines.select(
        rel.alias("file_name"), F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("at"), F.col("value").alias("line"))
    return rank_within(placed, "file_name", [F.col("split"), F.col("at")], out="pos").select(
        "file_name", (F.col("pos") + 1).cast("bigint").alias("line_no"), "line")


def _escape_regex(text: str) -> str:
    return "".join("\\" + ch if ch in r".^$*+?()[]{}|\\" else ch for ch in text)
