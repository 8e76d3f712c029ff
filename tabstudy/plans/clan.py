"""Column roles of the clan crawl table and the shared first steps of the clan jobs."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tabstudy.operators.cleaning import (
    CleaningSpec, apply_cleaning, clean_table, drop_incomplete, fit_cleaning, recode,
)
from tabstudy.sources.tables import read_table

SNAPSHOTS = "clan_snapshots"
KEYS = ("clan_tag", "scraped_at")
LABEL = "clan_type"
FLAG = "isFamilyFriendly"
MEASURES = ("mean_member_level", "mean_member_trophies")
TARGET = "mean_member_trophies"

# Identity, free-text and category columns that the study does not model (clan_tag, the
# eighth, stays as the row key).
DROPPED = ("clan_name", "clan_description", "clan_badge_url", "war_frequency",
           "clan_war_league", "capital_league", "clan_location")

# The seventeen numeric columns cast to 32-bit integers, in output order.
INTEGER_COLUMNS = (
    "clan_level", "clan_points", "clan_builder_base_points", "clan_versus_points",
    "clan_capital_points", "required_trophies", "war_win_streak", "war_wins", "war_ties",
    "war_losses", "num_members", "required_builder_base_trophies", "required_versus_trophies",
    "required_townhall_level", "clan_capital_hall_level", "mean_member_level",
    "mean_member_trophies",
)

CLAN_SPEC = CleaningSpec(
    keys=KEYS,
    drop=DROPPED,
    flags={FLAG: "True"},
    categories={LABEL: "open"},
    integers=INTEGER_COLUMNS,
)

# A CSV export has the same columns without the crawl time.
EXPORT_SPEC = replace(CLAN_SPEC, keys=("clan_tag",))

# Cleaned columns that are data (not row keys).
DATA_COLUMNS = [c for c in CLAN_SPEC.output_columns if c not in KEYS]
# The classifier's sixteen features: every data column except the label and the measures.
CLASSIFIER_FEATURES = [c for c in DATA_COLUMNS if c != LABEL and c not in MEASURES]
# The regressor's seventeen: the classifier's plus the clan type.
REGRESSOR_FEATURES = CLASSIFIER_FEATURES + [LABEL]
# Index candidates of the slot probe: data columns other than the measures, label first.
INDEXED_COLUMNS = [c for c in DATA_COLUMNS if c not in MEASURES]


def snapshots(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, SNAPSHOTS)


def cleaned(spark: SparkSession, folder: str) -> DataFrame:
    """clean_table over the whole snapshot table (fills fitted on all rows)."""
    return clean_table(snapshots(spark, folder), CLAN_SPEC)


def cleaned_with_fills(spark: SparkSession, folder: str):
    raw = snapshots(spark, folder)
    recoded = recode(raw, CLAN_SPEC)
    fills = fit_cleaning(recoded, CLAN_SPEC)
    return recoded, fills


def complete_cleaned(spark: SparkSession, folder: str) -> DataFrame:
    """clean_table with any row that still holds a NULL dropped (normally none is)."""
    recoded, fills = cleaned_with_fills(spark, folder)
    return drop_incomplete(apply_cleaning(recoded, fills), CLAN_SPEC, fills)
