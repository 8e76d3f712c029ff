"""Profiling and cleaning jobs over the clan crawl table."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabstudy.operators import cleaning, profiling
from tabstudy.plans.clan import (
    CLAN_SPEC, DATA_COLUMNS, DROPPED, FLAG, INTEGER_COLUMNS, KEYS, LABEL, TARGET, cleaned, complete_cleaned, snapshots,
)
from tabstudy.plans.sql import CAST_INTEGERS_SELECT, CLEANED_CTE, RECODED_CTE

log = logging.getLogger(__name__)

_INTS = ", ".join(INTEGER_COLUMNS)


def clan_row_count(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of the crawl table, repeats and re-observations included."""
    return profiling.row_count(snapshots(spark, folder))


ROW_COUNT_SQL = "SELECT count(*) AS n FROM clan_snapshots"


def clan_binarize_flag(spark: SparkSession, folder: str) -> DataFrame:
    """isFamilyFriendly as 1 for exactly 'True', 0 for other text, NULL kept."""
    df = snapshots(spark, folder).select(*KEYS, FLAG)
    return cleaning.binarize_flag(df, FLAG, "True").select("clan_tag", "scraped_at", FLAG)


BINARIZE_FLAG_SQL = ("SELECT clan_tag, scraped_at, CAST(isFamilyFriendly = 'True' AS INTEGER) AS isFamilyFriendly "
                     "FROM clan_snapshots")


def clan_binarize_category(spark: SparkSession, folder: str) -> DataFrame:
    """clan_type one-versus-rest: exactly 'open' is 1, any other text 0, NULL kept."""
    df = snapshots(spark, folder).select(*KEYS, LABEL)
    return cleaning.binarize_category(df, LABEL, "open").select("clan_tag", "scraped_at", LABEL)


BINARIZE_CATEGORY_SQL = ("SELECT clan_tag, scraped_at, CAST(clan_type = 'open' AS INTEGER) AS clan_type "
                         "FROM clan_snapshots")


def clan_drop_columns(spark: SparkSession, folder: str) -> DataFrame:
    """The crawl table without the study's identity, free-text and category columns."""
    return cleaning.drop_columns(snapshots(spark, folder), list(DROPPED))


DROP_COLUMNS_SQL = "SELECT * EXCLUDE (" + ", ".join(DROPPED) + ") FROM clan_snapshots"


def clan_cast_integers(spark: SparkSession, folder: str) -> DataFrame:
    """The seventeen numeric columns as guarded 32-bit integers, with the row keys."""
    df = snapshots(spark, folder).select(*KEYS, *INTEGER_COLUMNS)
    return cleaning.cast_integers(df, list(INTEGER_COLUMNS))


CAST_INTEGERS_SQL = f"SELECT clan_tag, scraped_at, {CAST_INTEGERS_SELECT} FROM clan_snapshots"


def _cast(spark, folder):
    return clan_cast_integers(spark, folder)


def clan_impute_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Cast integers with NULLs filled by the truncated column mean over all rows."""
    return cleaning.impute_mean(_cast(spark, folder), list(INTEGER_COLUMNS))


IMPUTE_MEAN_SQL = f"""WITH {RECODED_CTE},
m AS (SELECT {", ".join(f"CAST(trunc(avg({c})) AS INTEGER) AS m_{c}" for c in INTEGER_COLUMNS)} FROM recoded)
SELECT clan_tag, scraped_at, {", ".join(f"coalesce({c}, m_{c}) AS {c}" for c in INTEGER_COLUMNS)}
FROM recoded CROSS JOIN m"""


def _flags(spark, folder) -> DataFrame:
    df = snapshots(spark, folder).select(*KEYS, FLAG, LABEL)
    df = cleaning.binarize_flag(df, FLAG, "True")
    return cleaning.binarize_category(df, LABEL, "open").select("clan_tag", "scraped_at", FLAG, LABEL)


def clan_impute_mode(spark: SparkSession, folder: str) -> DataFrame:
    """The two binarized flags with NULLs filled by their most frequent value."""
    return cleaning.impute_mode(_flags(spark, folder), [FLAG, LABEL])


IMPUTE_MODE_SQL = f"""WITH {CLEANED_CTE}
SELECT clan_tag, scraped_at, isFamilyFriendly, clan_type FROM cleaned"""


def clan_column_mode(spark: SparkSession, folder: str) -> DataFrame:
    """Most frequent value of each binarized flag (NULL never wins, ties to the smaller)."""
    return profiling.column_modes(_flags(spark, folder), [FLAG, LABEL]).select(
        "name", F.col("mode").cast("int").alias("mode")
    )


COLUMN_MODE_SQL = f"""WITH {RECODED_CTE},
s AS (SELECT count(*) FILTER (WHERE clan_type = 1) AS ones_t, count(*) FILTER (WHERE clan_type = 0) AS zeros_t,
  count(*) FILTER (WHERE isFamilyFriendly = 1) AS ones_f, count(*) FILTER (WHERE isFamilyFriendly = 0) AS zeros_f
  FROM recoded)
SELECT 'isFamilyFriendly' AS name, CASE WHEN ones_f > zeros_f THEN 1 WHEN zeros_f > 0 THEN 0 END AS mode FROM s
UNION ALL
SELECT 'clan_type', CASE WHEN ones_t > zeros_t THEN 1 WHEN zeros_t > 0 THEN 0 END FROM s"""


def clan_clean_table(spark: SparkSession, folder: str) -> DataFrame:
    """Binarize, drop, cast, then impute means and modes fitted on the whole table.

    Reports each column that still has NULLs (only possible for an all-NULL column).
    """
    out = cleaned(spark, folder)
    for name, n in cleaning.null_audit(out).items():
        log.info("column %s still has %d NULLs after cleaning", name, n)
    return out


CLEAN_TABLE_SQL = f"WITH {CLEANED_CTE} SELECT * FROM cleaned"


def clan_filter_null_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Crawl rows without a location (the filter pushes into the Parquet scan)."""
    return cleaning.filter_null_rows(snapshots(spark, folder), "clan_location")


FILTER_NULL_ROWS_SQL = "SELECT * FROM clan_snapshots WHERE clan_location IS NULL"


def clan_drop_null_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Crawl rows with a value (not NULL, not NaN) in every column."""
    return cleaning.drop_null_rows(snapshots(spark, folder))


DROP_NULL_ROWS_COLUMNS = (
    "clan_tag", "clan_name", "clan_type", "clan_description", "clan_location", "isFamilyFriendly",
    "clan_badge_url", "clan_level", "clan_points", "clan_builder_base_points", "clan_versus_points",
    "clan_capital_points", "capital_league", "required_trophies", "war_frequency", "war_win_streak",
    "war_wins", "war_ties", "war_losses", "clan_war_league", "num_members",
    "required_builder_base_trophies", "required_versus_trophies", "required_townhall_level",
    "clan_capital_hall_level", "mean_member_level", "mean_member_trophies", "scraped_at",
)

DROP_NULL_ROWS_SQL = (
    "SELECT * FROM clan_snapshots WHERE "
    + " AND ".join(f"{c} IS NOT NULL" for c in DROP_NULL_ROWS_COLUMNS)
    + " AND NOT isnan(mean_member_level) AND NOT isnan(mean_member_trophies)"
)


def clan_null_counts(spark: SparkSession, folder: str) -> DataFrame:
    """NULLs per raw column, listing only columns that have some."""
    return profiling.null_counts(snapshots(spark, folder))


NULL_COUNTS_SQL = ("SELECT name, nulls FROM (UNPIVOT (SELECT "
                   + ", ".join(f"count(*) FILTER (WHERE {c} IS NULL) AS {c}" for c in DROP_NULL_ROWS_COLUMNS)
                   + " FROM clan_snapshots) ON COLUMNS(*) INTO NAME name VALUE nulls) WHERE nulls > 0")


def clan_value_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Frequency of each raw clan_type text, NULL as a group, most frequent first."""
    return profiling.value_counts(snapshots(spark, folder), LABEL)


VALUE_COUNTS_SQL = ("SELECT clan_type AS value, count(*) AS n FROM clan_snapshots GROUP BY clan_type "
                    "ORDER BY n DESC, value ASC NULLS FIRST")


def clan_missing_share(spark: SparkSession, folder: str) -> DataFrame:
    """Missing and present clan_location counts with one-decimal percentages."""
    return profiling.missing_share(snapshots(spark, folder), "clan_location")


def missing_share_sql(table: str, col: str) -> str:
    return f"""WITH t AS (SELECT count(*) AS rows, count({col}) AS present FROM {table})
SELECT 'missing' AS status, rows - present AS n, floor((2000 * (rows - present) + rows) / (2 * rows)) / 10.0 AS pct FROM t
UNION ALL
SELECT 'present', present, floor((2000 * present + rows) / (2 * rows)) / 10.0 FROM t"""


MISSING_SHARE_SQL = missing_share_sql("clan_snapshots", "clan_location")


def clan_column_means(spark: SparkSession, folder: str) -> DataFrame:
    """Mean of each cast integer column over its non-NULL values."""
    return profiling.column_means(_cast(spark, folder), list(INTEGER_COLUMNS))


COLUMN_MEANS_SQL = f"""WITH {RECODED_CTE}
SELECT name, mean FROM (UNPIVOT (SELECT {", ".join(f"avg({c})::DOUBLE AS {c}" for c in INTEGER_COLUMNS)} FROM recoded)
ON COLUMNS(*) INTO NAME name VALUE mean)"""


def _distinct_sql(source_cte: str, table: str, cols) -> str:
    parts = " UNION ALL ".join(
        f"SELECT '{c}' AS name, CAST(count(DISTINCT {c}) + max(CASE WHEN {c} IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_distinct FROM {table}"
        for c in cols
    )
    return f"WITH {source_cte} {parts}"


def clan_distinct_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Exact distinct values of each cast integer column, NULL counted as a value."""
    return profiling.distinct_counts(_cast(spark, folder), list(INTEGER_COLUMNS))


DISTINCT_COUNTS_SQL = _distinct_sql(RECODED_CTE, "recoded", INTEGER_COLUMNS)


def clan_approx_distinct_counts(spark: SparkSession, folder: str) -> DataFrame:
    """HyperLogLog estimate of each cast integer column's distinct values, NULL counted."""
    return profiling.approx_distinct_counts(_cast(spark, folder), list(INTEGER_COLUMNS))


def clan_high_cardinality_columns(spark: SparkSession, folder: str, threshold: int = 10000) -> DataFrame:
    """Cleaned data columns with more than ``threshold`` distinct values (hashed, not indexed)."""
    return profiling.high_cardinality_columns(complete_cleaned(spark, folder), DATA_COLUMNS, threshold)


HIGH_CARDINALITY_COLUMNS_SQL = (
    f"WITH {CLEANED_CTE}, complete AS (SELECT * FROM cleaned WHERE "
    + " AND ".join(f"{c} IS NOT NULL" for c in DATA_COLUMNS)
    + ") SELECT * FROM (" + " UNION ALL ".join(
        f"SELECT '{c}' AS name, CAST(count(DISTINCT {c}) AS BIGINT) AS n_distinct FROM complete" for c in DATA_COLUMNS
    ) + ") WHERE n_distinct > 10000"
)


def clan_approx_high_cardinality_columns(spark: SparkSession, folder: str, threshold: int = 10000) -> DataFrame:
    """As high_cardinality_columns, routed by HyperLogLog estimates (one pass, fixed memory)."""
    return profiling.high_cardinality_columns(
        complete_cleaned(spark, folder), DATA_COLUMNS, threshold, approximate=True
    )


def clan_group_means(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, mean trophies and mean level per cleaned clan type, over all cleaned rows."""
    return profiling.group_means(cleaned(spark, folder), LABEL, ["mean_member_trophies", "mean_member_level"])


GROUP_MEANS_SQL = f"""WITH {CLEANED_CTE}
SELECT clan_type, count(*) AS n, avg(mean_member_trophies) AS avg_mean_member_trophies,
avg(mean_member_level) AS avg_mean_member_level FROM cleaned GROUP BY clan_type"""


def clan_preview_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The first ten crawl rows by clan_tag, then scraped_at."""
    return profiling.preview_rows(snapshots(spark, folder), 10, ["clan_tag", "scraped_at"])


PREVIEW_ROWS_SQL = "SELECT * FROM clan_snapshots ORDER BY clan_tag, scraped_at LIMIT 10"


def clan_cleaned_table(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Clean, audit remaining NULLs, drop incomplete rows and store the result as Parquet.

    The table is written as a new committed version under the shared checkpoint folder
    (or ``out_dir``) and read back, so later jobs start from the stored table instead of
    re-running the cleaning, and a rerun adds a version rather than a second copy.
    """
    from tabstudy.plans.clan import CLAN_SPEC, cleaned_with_fills
    from tabstudy.storage import job_folder, read_latest, write_version

    recoded, fills = cleaned_with_fills(spark, folder)
    table = cleaning.apply_cleaning(recoded, fills)
    for name, n in cleaning.null_audit(table).items():
        log.info("column %s still has %d NULLs after cleaning", name, n)
    out_dir = out_dir or job_folder(spark, "cleaned_clan_table", folder)
    write_version(cleaning.drop_incomplete(table, CLAN_SPEC, fills), out_dir)
    return read_latest(spark, out_dir)


CLEANED_CLAN_TABLE_SQL = (f"WITH {CLEANED_CTE} SELECT * FROM cleaned WHERE "
                          + " AND ".join(f"{c} IS NOT NULL" for c in ["clan_tag", "scraped_at"] + DATA_COLUMNS))


def clan_latest_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """One row per clan: its latest crawl observation, with exact repeats collapsed.

    The crawl re-observes clans and repeats rows; a study of clans rather than of crawl
    rows wants each clan once. The newest row per tag is a grouped maximum of
    (scraped_at, row), which combines map-side, so a clan seen very often costs no more
    than any other and no clan's history is gathered in one place.
    """
    df = snapshots(spark, folder)
    rest = [c for c in df.columns if c not in ("clan_tag", "scraped_at")]
    latest = df.groupBy("clan_tag").agg(F.max(F.struct("scraped_at", *rest)).alias("r"))
    return latest.select("clan_tag", "r.scraped_at", *[F.col(f"r.{c}") for c in rest]).select(*df.columns)


LATEST_SNAPSHOT_SQL = ("SELECT * FROM clan_snapshots "
                       "QUALIFY row_number() OVER (PARTITION BY clan_tag ORDER BY scraped_at DESC) = 1")


def clan_snapshot_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Per clan: its rows, the exact repeats among them, and its later observations."""
    seen = snapshots(spark, folder).groupBy("clan_tag", "scraped_at").agg(F.count(F.lit(1)).alias("n"))
    return seen.groupBy("clan_tag").agg(
        F.sum("n").alias("n_rows"), F.sum(F.col("n") - 1).alias("n_repeats"),
        (F.count(F.lit(1)) - 1).alias("n_reobservations"))


SNAPSHOT_REPEATS_SQL = (
    "SELECT clan_tag, count(*) AS n_rows, count(*) - count(DISTINCT scraped_at) AS n_repeats, "
    "count(DISTINCT scraped_at) - 1 AS n_reobservations FROM clan_snapshots GROUP BY clan_tag")


def clan_type_share_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each raw clan type among a crawl day's rows, to spot drift of the label."""
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.unix_micros("scraped_at") / 86_400_000_000).cast("int"))
    counts = snapshots(spark, folder).groupBy(day.alias("day"), "clan_type").agg(F.count(F.lit(1)).alias("n"))
    return counts.withColumn("share", F.col("n") / F.sum("n").over(Window.partitionBy("day")))  # a few types a day


TYPE_SHARE_BY_DAY_SQL = (
    "SELECT day, clan_type, n, n / sum(n) OVER (PARTITION BY day) AS share FROM ("
    "SELECT CAST(scraped_at AS DATE) AS day, clan_type, count(*) AS n FROM clan_snapshots GROUP BY ALL)")


def trophy_bands(clans: DataFrame, bands: int = 4) -> DataFrame:
    """(mean_member_trophies, band): 1 for the values of the weakest clans, ``bands`` for the strongest.

    Bands follow from how many clans have fewer trophies, read off one row per trophy value.
    """
    values = clans.groupBy(TARGET).agg(F.count(F.lit(1)).alias("n"))
    whole = Window.partitionBy(F.lit(0))  # as many rows as there are whole trophy values
    lower = F.sum("n").over(whole.orderBy(TARGET)) - F.col("n")
    return values.select(TARGET, (1 + F.floor(bands * lower / F.sum("n").over(whole))).cast("int").alias("band"))


def clan_high_performer_traits(spark: SparkSession, folder: str, bands: int = 4) -> DataFrame:
    """What sets strong clans apart: each trait's mean in bands of mean member trophies.

    Every clan counts once, with its latest observation; ``gap`` tells how many overall
    standard deviations a band's mean lies from the overall mean.
    """
    latest = clan_latest_snapshot(spark, folder)
    clans = cleaning.recode(latest, CLAN_SPEC).where(F.col(TARGET).isNotNull())
    banded = trophy_bands(clans, bands)
    traits = [c for c in DATA_COLUMNS if c != TARGET]
    long = clans.join(banded, TARGET).select("band", F.explode(F.array(*[
        F.struct(F.lit(c).alias("trait"), F.col(c).cast("double").alias("value")) for c in traits])).alias("t")).select("band", "t.*")
    parts = long.groupBy("trait", "band").agg(F.count("value").alias("clans"), F.avg("value").alias("mean"))
    overall = long.groupBy("trait").agg(
        F.avg("value").alias("all_mean"), F.when(F.min("value") < F.max("value"), F.stddev_samp("value")).alias("spread"))
    return parts.join(overall, "trait").select(
        "band", "trait", "clans", "mean", ((F.col("mean") - F.col("all_mean")) / F.col("spread")).alias("gap"))


HIGH_PERFORMER_TRAITS_SQL = f"""WITH {RECODED_CTE.replace("FROM clan_snapshots", f"FROM ({LATEST_SNAPSHOT_SQL})")},
known AS (SELECT * FROM recoded WHERE {TARGET} IS NOT NULL),
banded AS (SELECT *, CAST(1 + floor(4 * (rank() OVER (ORDER BY {TARGET}) - 1) / count(*) OVER ()) AS INTEGER) AS band FROM known),
long AS ({" UNION ALL ".join(f"SELECT band, '{c}' AS trait, CAST({c} AS DOUBLE) AS value FROM banded" for c in DATA_COLUMNS if c != TARGET)}),
overall AS (SELECT trait, avg(value) AS m, CASE WHEN min(value) < max(value) THEN stddev_samp(value) END AS s FROM long GROUP BY trait)
SELECT band, trait, count(value) AS clans, avg(value) AS mean, (avg(value) - any_value(m)) / any_value(s) AS gap
FROM long JOIN overall USING (trait) GROUP BY band, trait"""
