"""Jobs that keep results current while rows arrive in the folder's tables.

Each call takes the table's files that it has not seen yet and returns the result over all
rows so far. Progress is kept per table, so a call after a stop goes on where the last one
was, and a call with nothing new only reads the result.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabstudy.operators import models
from tabstudy.operators.cleaning import apply_cleaning, cast_integers
from tabstudy.plans.clan import CLAN_SPEC, INTEGER_COLUMNS, KEYS, REGRESSOR_FEATURES, SNAPSHOTS, TARGET, cleaned_with_fills
from tabstudy.sources.tables import read_table, table_files, table_path
from tabstudy.storage import has_version, job_folder, new_version_id, read_latest, write_version
from tabstudy.streaming import aggregates, cleaning, drift, observations, scoring
from tabstudy.streaming.sinks import table_stream

# Files per micro-batch: bounds the rows that a restart repeats.
FILES_PER_BATCH = 1000
RUN_AND_SETTING = ["run_id", "setting_id"]


def catch_up(spark: SparkSession, folder: str, table: str, job: str, run: Callable[[DataFrame, str], None],
             files_per_batch: int = FILES_PER_BATCH) -> str:
    """Stream a table's files through ``run(stream, base)``; returns ``base``, the job's own folder.

    New files continue there. Only if a file that was there before has changed or vanished does
    the job start afresh, in another folder.
    """
    path = table_path(folder, table)
    base = progress_folder(spark, job, path)
    # as a pattern, the path may name a single file as well as a folder of files
    watched = table_path(folder, f"{{{table}}}")
    run(table_stream(spark, watched, read_table(spark, folder, table).schema, files_per_batch), base)
    return base


def progress_folder(spark: SparkSession, job: str, path: str) -> str:
    """The job's folder for the table at ``path``, as long as the table only gained files."""
    root = job_folder(spark, f"streaming_{job}", path)
    files = table_files(spark, path)
    started = new_version_id()
    if has_version(spark, f"{root}/files"):
        known = read_latest(spark, f"{root}/files")
        if known.join(files, ["path", "length", "modified"], "left_anti").isEmpty():
            started = known.first()["started"]
            if files.count() == known.count():
                return f"{root}/{started}"
    write_version(files.withColumn("started", F.lit(started)), f"{root}/files")
    return f"{root}/{started}"


def streaming_null_counts(spark: SparkSession, folder: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Missing values per column of the crawl table, columns without any left out."""
    base = catch_up(spark, folder, SNAPSHOTS, "null_counts",
                    lambda s, b: aggregates.null_counts(s, f"{b}/sink", f"{b}/checkpoint"), files_per_batch)
    return aggregates.null_counts_result(spark, f"{base}/sink")


def streaming_type_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per raw clan type, most frequent first."""
    base = catch_up(spark, folder, SNAPSHOTS, "type_counts",
                    lambda s, b: aggregates.value_counts(s, "clan_type", f"{b}/sink", f"{b}/checkpoint"))
    return aggregates.value_counts_result(spark, f"{base}/sink")


def streaming_missing_share(spark: SparkSession, folder: str) -> DataFrame:
    """Missing and present clan locations, with percentages."""
    base = catch_up(spark, folder, SNAPSHOTS, "missing_share",
                    lambda s, b: aggregates.missing_share(s, "clan_location", f"{b}/sink", f"{b}/checkpoint"))
    return aggregates.missing_share_result(spark, f"{base}/sink")


def streaming_confusion_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Confusion counts of scored clan types per run and model setting."""
    base = catch_up(spark, folder, "type_predictions", "confusion_counts",
                    lambda s, b: aggregates.confusion_counts(s, RUN_AND_SETTING, f"{b}/sink", f"{b}/checkpoint"))
    return aggregates.confusion_counts_result(spark, f"{base}/sink")


def streaming_rmse(spark: SparkSession, folder: str) -> DataFrame:
    """Root mean squared error of scored trophies per run and model setting."""
    base = catch_up(spark, folder, "trophy_predictions", "rmse",
                    lambda s, b: aggregates.squared_error(s, RUN_AND_SETTING, f"{b}/sink", f"{b}/checkpoint"))
    return aggregates.rmse_result(spark, f"{base}/sink", RUN_AND_SETTING)


def streaming_batch_score(spark: SparkSession, folder: str) -> DataFrame:
    """Arriving crawl rows scored with a trophy model fitted beforehand on the whole table."""
    recoded, fills = cleaned_with_fills(spark, folder)
    model = models.fit(models.LEAST_SQUARES, apply_cleaning(recoded, fills), REGRESSOR_FEATURES, TARGET)
    terms = models.linear_terms(model, REGRESSOR_FEATURES)

    def run(stream: DataFrame, base: str) -> None:
        scored = scoring.score_stream(stream, CLAN_SPEC, fills, terms, list(KEYS), TARGET)
        scoring.run_scoring(scored, f"{base}/sink", f"{base}/checkpoint")

    return scoring.scored_rows(spark, f"{catch_up(spark, folder, SNAPSHOTS, 'batch_score', run)}/sink")


def streaming_clean_table(spark: SparkSession, folder: str) -> DataFrame:
    """Arriving crawl rows cleaned with the statistics of all rows seen so far."""
    base = catch_up(spark, folder, SNAPSHOTS, "clean_table",
                    lambda s, b: cleaning.clean_stream(s, CLAN_SPEC, f"{b}/rows", f"{b}/stats", f"{b}/checkpoint"))
    return cleaning.cleaned_rows(spark, f"{base}/rows")


def streaming_first_observations(spark: SparkSession, folder: str) -> DataFrame:
    """Every observation of a clan once, however often and late it was delivered."""
    columns = read_table(spark, folder, SNAPSHOTS).columns
    base = catch_up(spark, folder, SNAPSHOTS, "first_observations",
                    lambda s, b: observations.keep_first(s, list(KEYS), "scraped_at", f"{b}/rows", f"{b}/checkpoint"))
    return observations.first_rows(spark, f"{base}/rows").select(*columns)


FIRST_OBSERVATIONS_SQL = "SELECT DISTINCT ON (clan_tag, scraped_at) * FROM clan_snapshots"


def streaming_clans_per_hour(spark: SparkSession, folder: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Clans seen in each hour of the crawl, and how many of them were seen for the first time.

    The stream keeps each clan's hours once, a table much smaller than the crawl. A late row
    may add an hour to a clan that is earlier than all others; the counts follow from the
    table, so hours reported before are corrected.
    """
    def run(stream: DataFrame, base: str) -> None:
        hours = stream.select("clan_tag", observations.utc_hour("scraped_at").alias("hour"))
        observations.keep_first(hours, ["clan_tag", "hour"], "hour", f"{base}/hours", f"{base}/checkpoint")

    hours = observations.first_rows(spark, f"{catch_up(spark, folder, SNAPSHOTS, 'clans_per_hour', run, files_per_batch)}/hours")
    first = hours.groupBy("clan_tag").agg(F.min("hour").alias("hour")).groupBy("hour").agg(F.count(F.lit(1)).alias("new_clans"))
    return hours.groupBy("hour").agg(F.count(F.lit(1)).alias("clans")).join(first, "hour", "left").select(
        "hour", "clans", F.coalesce("new_clans", F.lit(0)).alias("new_clans"))


CLANS_PER_HOUR_SQL = """WITH hours AS (SELECT DISTINCT clan_tag, date_trunc('hour', scraped_at) AS hour FROM clan_snapshots),
first AS (SELECT clan_tag, min(hour) AS hour FROM hours GROUP BY clan_tag)
SELECT hour, count(*) AS clans, count(first.clan_tag) AS new_clans FROM hours LEFT JOIN first USING (clan_tag, hour) GROUP BY hour"""


def feature_drift_by_day(spark: SparkSession, folder: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """How far each crawl day's statistics lie from those of all earlier days; new files are summarised once."""
    columns = list(INTEGER_COLUMNS)
    base = catch_up(spark, folder, SNAPSHOTS, "feature_drift", lambda s, b: drift.summarise_days(
        cast_integers(s, columns), columns, "scraped_at", f"{b}/summaries", f"{b}/checkpoint"), files_per_batch)
    return drift.drift_by_day(spark, f"{base}/summaries")
