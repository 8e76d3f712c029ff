"""Jobs over the raw CSV export of clans, held as a table of physical lines."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabstudy.operators import profiling
from tabstudy.sources import csv_lines
from tabstudy.sources.tables import read_table
from tabstudy.storage import checkpointed, job_folder, read_latest, write_version

log = logging.getLogger(__name__)
EXPORT = "clan_export_lines"


def export_records(spark: SparkSession, folder: str) -> DataFrame:
    return csv_lines.assemble_records(read_table(spark, folder, EXPORT))


def scan_export(spark: SparkSession, folder: str):
    """(typed rows with is_short, names, types) of every export record."""
    records = export_records(spark, folder)
    rows, names = csv_lines.parse_export(records, keep=["file_name", "line_no"])
    rows = checkpointed(rows)
    types = csv_lines.infer_types(rows, names)
    return rows, names, types


def export_csv_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Every export record (short ones with NULL trailing fields), typed by inference."""
    rows, names, types = scan_export(spark, folder)
    return csv_lines.apply_types(rows, types)


def export_schema_report(spark: SparkSession, folder: str) -> DataFrame:
    """(position, name, type, nullable) of the inferred export schema."""
    rows, names, types = scan_export(spark, folder)
    report = [(i, n, types[n], True) for i, n in enumerate(names)]
    return spark.createDataFrame(report, "position int, name string, type string, nullable boolean")


def export_location_missing_report(spark: SparkSession, folder: str) -> DataFrame:
    """Missing and present clan_location among all export records, with percentages."""
    rows, _ = csv_lines.parse_export(export_records(spark, folder))
    return profiling.missing_share(rows, "clan_location")


def export_ingest(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Typed clan table of the export's complete records; short records quarantined.

    Accepted rows go to the table ``<out>/accepted`` and short ones (file, first line,
    raw text) to ``<out>/quarantine``, each as a new committed version; readers take the
    newest, so a rerun after a stop leaves exactly one current copy of each record.
    """
    out_dir = out_dir or job_folder(spark, "export_ingest", folder)
    rows, names, types = scan_export(spark, folder)
    accepted = csv_lines.apply_types(rows.where(~F.col("is_short")), types, keep=["file_name"])
    quarantine = rows.where(F.col("is_short")).select("file_name", "line_no", F.col("text").alias("record"))
    write_version(accepted, f"{out_dir}/accepted")
    write_version(quarantine, f"{out_dir}/quarantine")
    q = read_latest(spark, f"{out_dir}/quarantine").count()
    log.info("export ingest: %d short records quarantined under %s/quarantine", q, out_dir)
    return read_latest(spark, f"{out_dir}/accepted")


def export_line_mode_scan(spark: SparkSession, folder: str) -> DataFrame:
    """The export read as a plain CSV reader reads it with default options: every physical
    line is a record (quoted line breaks split records), backslash escapes, then inference.

    It shows why the export needs quote-aware record assembly: continuation lines become
    misaligned rows and push clean numeric columns to string.
    """
    lines = read_table(spark, folder, EXPORT)
    records = lines.select("file_name", "line_no", F.regexp_replace("line", "\r$", "").alias("text"))
    records = records.where(F.col("text") != "")
    rows, names = csv_lines.parse_export(records, options={"mode": "PERMISSIVE",
                                                           "columnNameOfCorruptRecord": csv_lines.CORRUPT})
    types = csv_lines.infer_types(rows, names)
    return csv_lines.apply_types(rows, types)
