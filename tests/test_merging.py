"""Exports merged into the crawled clan table, and the study on the stored encoded table."""

from __future__ import annotations

import csv
import io

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tabstudy.plans import merge_jobs
from tabstudy.plans.clan import snapshots
from tabstudy.storage import job_folder, new_version_id, read_latest


def write_tables(spark, like: str, folder: str, clans: list[dict], files: dict[str, str]) -> None:
    """Small invented clan and export tables with the columns of the ones in ``like``."""
    schema = snapshots(spark, like).schema
    day = F.to_timestamp("scraped_at")
    text = T.StructType([T.StructField(f.name, T.StringType() if f.name == "scraped_at" else f.dataType) for f in schema])
    rows = [tuple(clan.get(f.name) for f in schema) for clan in clans]
    spark.createDataFrame(rows, text).withColumn("scraped_at", day).write.parquet(f"{folder}/clan_snapshots.parquet")
    lines = [(name, i + 1, line) for name, body in files.items() for i, line in enumerate(body.split("\n"))]
    spark.createDataFrame(lines, "file_name string, line_no long, line string").write.parquet(
        f"{folder}/clan_export_lines.parquet")


def export(names: list[str], *records: dict | str) -> str:
    out = io.StringIO()
    writer = csv.writer(out, lineterminator="\n")
    writer.writerow(names)
    for record in records:
        if isinstance(record, str):
            out.write(record + "\n")
        else:
            writer.writerow([record.get(n, "") for n in names])
    return out.getvalue().rstrip("\n")


def test_the_last_record_of_a_clan_replaces_its_row(spark, tiny_dir, tmp_path):
    names = [c for c in snapshots(spark, tiny_dir).columns if c != "scraped_at"]
    clans = [
        {"clan_tag": "#A", "clan_name": "old", "clan_level": 1, "scraped_at": "2024-01-01 00:00:00"},
        {"clan_tag": "#A", "clan_name": "new", "clan_level": 2, "scraped_at": "2024-01-02 00:00:00"},
        {"clan_tag": "#A", "clan_name": "new", "clan_level": 2, "scraped_at": "2024-01-02 00:00:00"},
        {"clan_tag": "#B", "clan_name": "crawled", "clan_level": 7, "scraped_at": "2024-01-01 00:00:00"},
    ]
    files = {
        "a.csv": export(names, {"clan_tag": "#B", "clan_name": "earlier file"}, {"clan_tag": "", "clan_name": "no tag"}),
        "b.csv": export(
            names, {"clan_tag": "#B", "clan_name": "earlier line", "clan_level": 3},
            {"clan_tag": "#B", "clan_name": "two\nlines, quoted", "isFamilyFriendly": "TRUE", "war_wins": "007",
             "clan_points": "-12", "clan_versus_points": "1.0", "clan_capital_points": "9" * 30,
             "mean_member_level": "12.5", "mean_member_trophies": "1e3"},
            {"clan_tag": "#b", "clan_name": " kept ", "num_members": " 5", "war_ties": "+5"}, "#S,short"),
    }
    write_tables(spark, tiny_dir, str(tmp_path), clans, files)
    out = f"{job_folder(spark, 'merge-test', str(tmp_path))}/{new_version_id()}"
    rows = merge_jobs.merged_clan_table(spark, str(tmp_path), out).collect()
    by = {r.clan_tag: r for r in rows}
    assert len(rows) == 3 and set(by) == {"#A", "#B", "#b"}
    assert (by["#A"].clan_name, by["#A"].clan_level, by["#A"].source) == ("new", 2, "crawl")
    b = by["#B"]
    assert (b.clan_name, b.source, b.clan_level) == ("two\nlines, quoted", "export", None)
    assert (b.isFamilyFriendly, b.war_wins, b.clan_points, b.mean_member_level) == ("TRUE", "007", -12, 12.5)
    assert (b.clan_versus_points, b.clan_capital_points, b.mean_member_trophies) == (None, None, None)
    assert (by["#b"].clan_name, by["#b"].num_members, by["#b"].war_ties) == (" kept ", None, None)
    aside = {(r.file_name, r.line_no, r.reason) for r in read_latest(spark, f"{out}/quarantine").collect()}
    assert aside == {("a.csv", 3, "no clan_tag"), ("b.csv", 6, "short")}
    again = merge_jobs.merged_clan_table(spark, str(tmp_path), out).collect()
    assert sorted(map(repr, again)) == sorted(map(repr, rows))


def test_merging_the_same_rows_again_changes_nothing(spark):
    shape = "key string, row struct<v: int, w: string>"
    current = spark.createDataFrame([("a", (1, "x")), ("b", (2, "y"))], shape)
    newer = spark.createDataFrame([("b", (None, None)), ("c", (3, None))], shape)
    once = merge_jobs.merge_rows(current, newer, "key")
    assert {tuple(r) for r in once.collect()} == {("a", 1, "x"), ("b", None, None), ("c", 3, None)}
    twice = merge_jobs.merge_rows(once.select("key", F.struct("v", "w").alias("row")), newer, "key")
    assert {tuple(r) for r in twice.collect()} == {tuple(r) for r in once.collect()}
