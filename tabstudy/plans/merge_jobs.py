"""Merging CSV exports into the crawled clan table: one current row per clan."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabstudy.plans.clan import snapshots
from tabstudy.plans.export_jobs import export_records
from tabstudy.sources.csv_lines import parse_export
from tabstudy.storage import checkpointed, job_folder, read_latest, write_version

log = logging.getLogger(__name__)
KEY = "clan_tag"
WHOLE_NUMBER = r"\A-?[0-9]+\z"
DECIMAL_NUMBER = r"\A-?[0-9]+(\.[0-9]+)?\z"


def field_value(field: Column, kind: T.DataType) -> Column:
    """An export field in a column's type: text verbatim, an empty field NULL, and NULL for
    anything that is not a plain number or is too large in a number column."""
    if isinstance(kind, T.StringType):
        return F.when(field != "", field)
    number = field.try_cast(kind)
    if isinstance(kind, (T.FloatType, T.DoubleType)):
        return F.when(field.rlike(DECIMAL_NUMBER) & (F.abs(number) < float("inf")), number)
    return F.when(field.rlike(WHOLE_NUMBER), number)


def latest_rows(rows: DataFrame, key: str, order: list[str], columns: list[str]) -> DataFrame:
    """(key, row): each key's last row by ``order``, as a struct of ``columns``.

    A grouped maximum combines before the shuffle, so a key with very many rows is no burden.
    Rows of equal order are decided by their values.
    """
    last = rows.groupBy(key).agg(F.max(F.struct(*order, *columns)).alias("last"))
    return last.select(key, F.struct(*[F.col("last")[c].alias(c) for c in columns]).alias("row"))


def merge_rows(current: DataFrame, newer: DataFrame, key: str) -> DataFrame:
    """Both tables hold (key, row) with each key once; a newer row replaces the current one as a whole."""
    merged = current.withColumnRenamed("row", "old").join(newer.withColumnRenamed("row", "new"), key, "full")
    return merged.select(key, F.coalesce("new", "old").alias("row")).select(key, "row.*")


def merged_clan_table(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """The clan table after an export was merged into the crawl: one row per clan, for later studies.

    A clan's row is its latest crawl observation, unless the export has the clan: then it is
    the export's last record of it, missing values included. ``source`` tells which. The
    table goes to ``<out>/clans``; short records and those without a tag go to
    ``<out>/quarantine``. Each run commits a whole new version, so a rerun changes nothing.
    """
    out_dir = out_dir or job_folder(spark, "merged_clan_table", folder)
    crawl = snapshots(spark, folder)
    fields = [f for f in crawl.schema.fields if f.name not in (KEY, "scraped_at")]
    columns = [f.name for f in fields] + ["source"]

    parsed, names = parse_export(export_records(spark, folder), keep=["file_name", "line_no"])
    parsed = checkpointed(parsed)
    tag = F.col(KEY) if KEY in names else F.lit(None).cast("string")
    accepted = ~F.col("is_short") & tag.isNotNull() & (tag != "")
    reason = F.when(F.col("is_short"), "short").otherwise("no clan_tag")
    write_version(parsed.where(~F.coalesce(accepted, F.lit(False))).select(
        "file_name", "line_no", F.col("text").alias("record"), reason.alias("reason")), f"{out_dir}/quarantine")
    records = parsed.where(accepted).select(
        "file_name", "line_no", tag.alias(KEY),
        *[(field_value(F.col(f.name), f.dataType) if f.name in names else F.lit(None).cast(f.dataType)).alias(f.name)
          for f in fields],
        F.lit("export").alias("source"))

    merged = merge_rows(latest_rows(crawl.withColumn("source", F.lit("crawl")), KEY, ["scraped_at"], columns),
                        latest_rows(records, KEY, ["file_name", "line_no"], columns), KEY)
    write_version(merged, f"{out_dir}/clans")
    log.info("merged clan table stored under %s/clans", out_dir)
    return read_latest(spark, f"{out_dir}/clans")
