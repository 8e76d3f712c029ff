"""Splitting and feature-engineering jobs over the cleaned clan table."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabstudy.operators import cleaning, encoding, profiling, scaling, splitting
from tabstudy.plans.clan import (
    CLAN_SPEC, CLASSIFIER_FEATURES, FLAG, INDEXED_COLUMNS, INTEGER_COLUMNS, KEYS, LABEL, MEASURES,
    cleaned, complete_cleaned, snapshots,
)
from tabstudy.plans.sql import CLEANED_CTE, RECODED_CTE, key_hash_sql
from tabstudy.storage import job_folder, read_latest, write_version

log = logging.getLogger(__name__)
SEED = 202310
INDEX_DEMO_COLUMNS = ["clan_level", "required_townhall_level", "clan_capital_hall_level"]
HASHED_DEMO_COLUMNS = ["clan_points", "clan_capital_points"]
CARDINALITY_THRESHOLD = 10000
PROBE_SLOT = 31
SCALED_PROBE_SLOT = 14


def clan_train_test_split(spark: SparkSession, folder: str) -> DataFrame:
    """Side of each cleaned row: every row of a clan on one side, 80/20 by a seeded tag hash."""
    df = snapshots(spark, folder).select(*KEYS)  # cleaning keeps every row
    return splitting.assign_split(df, "clan_tag", SEED, 0.8)


TRAIN_TEST_SPLIT_SQL = (
    f"SELECT clan_tag, scraped_at, CASE WHEN {key_hash_sql('202310:')} % 10000 < 8000 "
    "THEN 'train' ELSE 'test' END AS split FROM clan_snapshots"
)


def clan_kfold_assign(spark: SparkSession, folder: str) -> DataFrame:
    """Fold 0-4 of each cleaned row, by a tag hash salted apart from the split's."""
    df = snapshots(spark, folder).select(*KEYS)
    return splitting.kfold_assign(df, "clan_tag", 5, SEED)


KFOLD_ASSIGN_SQL = (
    f"SELECT clan_tag, scraped_at, CAST({key_hash_sql('fold:202310:')} % 5 AS INTEGER) AS fold FROM clan_snapshots"
)


def _cast_index_input(spark, folder) -> DataFrame:
    df = snapshots(spark, folder).select(*KEYS, *INDEX_DEMO_COLUMNS)
    return cleaning.cast_integers(df, INDEX_DEMO_COLUMNS)


def _index(spark, folder, invalid: str) -> DataFrame:
    df = _cast_index_input(spark, folder)
    vocab = encoding.fit_vocabulary(df, INDEX_DEMO_COLUMNS)
    out = encoding.apply_vocabulary(df, vocab, INDEX_DEMO_COLUMNS, invalid=invalid)
    return out.select(*KEYS, *[f"{c}_index" for c in INDEX_DEMO_COLUMNS])


def clan_index_skip(spark: SparkSession, folder: str) -> DataFrame:
    """Frequency-ranked indices of three low-cardinality columns; rows with a NULL dropped."""
    return _index(spark, folder, "skip")


def clan_index_keep(spark: SparkSession, folder: str) -> DataFrame:
    """As index_skip, but a NULL gets the extra index equal to the vocabulary size."""
    return _index(spark, folder, "keep")


def clan_index_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """The fitted vocabularies: (column, value as text, idx, n)."""
    return encoding.fit_vocabulary(_cast_index_input(spark, folder), INDEX_DEMO_COLUMNS)


def _vocab_sql() -> str:
    parts = " UNION ALL ".join(
        f"SELECT '{c}' AS \"column\", CAST({c} AS VARCHAR) AS value, count(*) AS n FROM recoded "
        f"WHERE {c} IS NOT NULL GROUP BY {c}" for c in INDEX_DEMO_COLUMNS
    )
    return f"""WITH {RECODED_CTE}, counts AS ({parts}),
vocab AS (SELECT "column", value, CAST(row_number() OVER (PARTITION BY "column" ORDER BY n DESC, value ASC) - 1 AS INTEGER) AS idx, n FROM counts)"""


INDEX_VOCABULARY_SQL = _vocab_sql() + ' SELECT "column", value, idx, n FROM vocab'


def _index_sql(invalid: str) -> str:
    joins, cols, where = [], [], []
    for i, c in enumerate(INDEX_DEMO_COLUMNS):
        joins.append(f"LEFT JOIN (SELECT value AS v{i}, idx AS i{i} FROM vocab WHERE \"column\" = '{c}') j{i} "
                     f"ON CAST(r.{c} AS VARCHAR) = j{i}.v{i}")
        if invalid == "keep":
            cols.append(f"CAST(coalesce(i{i}, (SELECT count(*) FROM vocab WHERE \"column\" = '{c}')) AS DOUBLE) AS {c}_index")
        else:
            cols.append(f"CAST(i{i} AS DOUBLE) AS {c}_index")
            where.append(f"i{i} IS NOT NULL")
    sql = _vocab_sql() + f" SELECT r.clan_tag, r.scraped_at, {', '.join(cols)} FROM recoded r " + " ".join(joins)
    return sql + (" WHERE " + " AND ".join(where) if where else "")


INDEX_SKIP_SQL = _index_sql("skip")
INDEX_KEEP_SQL = _index_sql("keep")


def clan_hash_features(spark: SparkSession, folder: str) -> DataFrame:
    """Non-zero entries of the 1,024-slot hashed vector of two high-cardinality columns."""
    df = cleaned(spark, folder)
    return encoding.hashed_entries(df, HASHED_DEMO_COLUMNS, 1024, keep=list(KEYS))


HASH_FEATURES_SQL = f"""WITH {CLEANED_CTE}
SELECT clan_tag, scraped_at, 1001 AS slot, CAST(clan_points AS DOUBLE) AS value FROM cleaned WHERE clan_points <> 0
UNION ALL
SELECT clan_tag, scraped_at, 454, CAST(clan_capital_points AS DOUBLE) FROM cleaned WHERE clan_capital_points <> 0"""


def clan_encode_by_cardinality(spark: SparkSession, folder: str) -> DataFrame:
    """Route of each classifier feature: 'hash' above 10,000 distinct values, else 'index'."""
    counts = profiling.distinct_counts(complete_cleaned(spark, folder), CLASSIFIER_FEATURES)
    route = F.when(F.col("n_distinct") > CARDINALITY_THRESHOLD, F.lit("hash")).otherwise(F.lit("index"))
    return counts.select("name", route.alias("route"), "n_distinct")


ENCODE_BY_CARDINALITY_SQL = (
    f"WITH {CLEANED_CTE} SELECT name, CASE WHEN n_distinct > 10000 THEN 'hash' ELSE 'index' END AS route, n_distinct FROM ("
    + " UNION ALL ".join(
        f"SELECT '{c}' AS name, CAST(count(DISTINCT {c}) + max(CASE WHEN {c} IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_distinct FROM cleaned"
        for c in CLASSIFIER_FEATURES
    ) + ")"
)


def clan_encoded_table(spark: SparkSession, folder: str, threshold: int = CARDINALITY_THRESHOLD,
                       out_dir: str | None = None) -> DataFrame:
    """The complete cleaned table with its features encoded for modelling: narrow ones as
    frequency indices, those over ``threshold`` distinct values in one hashed vector.

    The clan type and the two measures stay as they are. The table and the route of each
    feature are stored under ``out_dir``, so later splits and fits start from them.
    """
    out_dir = out_dir or job_folder(spark, "encoded_clan_table", folder)
    table = complete_cleaned(spark, folder)
    counts = profiling.distinct_counts(table, CLASSIFIER_FEATURES)
    write_version(counts.withColumn("hashed", F.col("n_distinct") > threshold), f"{out_dir}/routes")
    wide = [r["name"] for r in read_latest(spark, f"{out_dir}/routes").where("hashed").collect()]
    log.info("features over %d distinct values: %s", threshold, wide)
    encoded = encoding.encode_features(table, CLASSIFIER_FEATURES, wide, [*KEYS, LABEL, *MEASURES])
    write_version(encoded, f"{out_dir}/rows")
    return read_latest(spark, f"{out_dir}/rows")


# Where Spark's feature hashing puts each classifier feature among 1,024 slots.
FEATURE_SLOTS = {
    "isFamilyFriendly": 950,
    "clan_level": 803,
    "clan_points": 1001,
    "clan_builder_base_points": 268,
    "clan_versus_points": 142,
    "clan_capital_points": 454,
    "required_trophies": 227,
    "war_win_streak": 810,
    "war_wins": 851,
    "war_ties": 263,
    "war_losses": 374,
    "num_members": 334,
    "required_builder_base_trophies": 137,
    "required_versus_trophies": 107,
    "required_townhall_level": 942,
    "clan_capital_hall_level": 439,
}


def _encoded_table_sql() -> str:
    counts = " UNION ALL ".join(
        f"SELECT '{c}' AS name, CAST({c} AS VARCHAR) AS value, count(*) AS n FROM complete GROUP BY {c}"
        for c in CLASSIFIER_FEATURES)
    joins = " ".join(f"JOIN vocab v{i} ON v{i}.name = '{c}' AND v{i}.value = CAST(r.{c} AS VARCHAR)"
                     for i, c in enumerate(CLASSIFIER_FEATURES))
    indices = ", ".join(f"CASE WHEN v{i}.size <= 10000 THEN v{i}.idx END" for i in range(len(CLASSIFIER_FEATURES)))
    entries = ", ".join(
        f"{{'slot': {FEATURE_SLOTS[c]}, 'value': CASE WHEN v{CLASSIFIER_FEATURES.index(c)}.size > 10000 "
        f"THEN CAST(r.{c} AS DOUBLE) ELSE 0 END}}" for c in sorted(FEATURE_SLOTS, key=FEATURE_SLOTS.get))
    present = " AND ".join(f"{c} IS NOT NULL" for c in [*KEYS, LABEL, *CLASSIFIER_FEATURES, *MEASURES])
    return f"""WITH {CLEANED_CTE}, complete AS (SELECT * FROM cleaned WHERE {present}), counts AS ({counts}),
vocab AS (SELECT name, value, CAST(row_number() OVER (PARTITION BY name ORDER BY n DESC, value) - 1 AS DOUBLE) AS idx,
  count(*) OVER (PARTITION BY name) AS size FROM counts),
encoded AS (SELECT r.clan_tag, r.scraped_at, r.clan_type, r.mean_member_level, r.mean_member_trophies,
  [{indices}] AS indices, list_filter([{entries}], lambda e: e.value <> 0) AS entries FROM complete r {joins})
SELECT * EXCLUDE (entries), list_transform(entries, lambda e: e.slot) AS hashed_slots,
  list_transform(entries, lambda e: e.value) AS hashed_values FROM encoded"""


ENCODED_TABLE_SQL = _encoded_table_sql()


def clan_select_features(spark: SparkSession, folder: str) -> DataFrame:
    """The classifier's feature columns, in cleaned-table order: not the label or what
    derives from it, not the two measures, not the row keys."""
    columns = cleaning.recode(snapshots(spark, folder), CLAN_SPEC).columns
    exclude = encoding.derived_from(columns, LABEL) + list(MEASURES) + list(KEYS)
    names = encoding.select_features(columns, exclude)
    return spark.createDataFrame(list(enumerate(names)), "position int, feature string")


SELECT_FEATURES_SQL = " UNION ALL ".join(
    f"SELECT {i} AS position, '{c}' AS feature" for i, c in enumerate(CLASSIFIER_FEATURES)
)


def clan_assemble_features(spark: SparkSession, folder: str) -> DataFrame:
    """The sixteen classifier features of each row as one array, without imputation;
    rows missing any feature are skipped."""
    raw = snapshots(spark, folder).select(*KEYS, FLAG, *INTEGER_COLUMNS)
    df = cleaning.cast_integers(cleaning.binarize_flag(raw, FLAG, "True"), list(INTEGER_COLUMNS))
    return encoding.assemble_features(df, CLASSIFIER_FEATURES, keep=list(KEYS))


ASSEMBLE_FEATURES_SQL = (
    f"WITH {RECODED_CTE} SELECT clan_tag, scraped_at, ["
    + ", ".join(f"CAST({c} AS DOUBLE)" for c in CLASSIFIER_FEATURES)
    + "] AS features FROM recoded WHERE "
    + " AND ".join(f"{c} IS NOT NULL" for c in CLASSIFIER_FEATURES)
)


def clan_slot_cardinality(spark: SparkSession, folder: str) -> DataFrame:
    """Exact distinct values in each slot of the assembled feature array."""
    return encoding.slot_cardinality(clan_assemble_features(spark, folder), "features", CLASSIFIER_FEATURES)


SLOT_CARDINALITY_SQL = (
    f"WITH {RECODED_CTE}, a AS (SELECT * FROM recoded WHERE "
    + " AND ".join(f"{c} IS NOT NULL" for c in CLASSIFIER_FEATURES) + ") "
    + " UNION ALL ".join(
        f"SELECT {i} AS slot, '{c}' AS name, CAST(count(DISTINCT {c}) AS BIGINT) AS n_distinct FROM a"
        for i, c in enumerate(CLASSIFIER_FEATURES)
    )
)


def clan_standard_scale(spark: SparkSession, folder: str) -> DataFrame:
    """The sixteen features standardised with the table's mean and sample deviation."""
    return scaling.standard_scale(cleaned(spark, folder), CLASSIFIER_FEATURES, keep=list(KEYS))


def _scale_stats_sql() -> str:
    stats = ", ".join(f"avg({c}) AS m{i}, stddev_samp({c}) AS s{i}" for i, c in enumerate(CLASSIFIER_FEATURES))
    return f"WITH {CLEANED_CTE}, st AS (SELECT {stats} FROM cleaned)"


def _scaled_sql(i: int, c: str) -> str:
    return f"CASE WHEN s{i} IS NULL OR s{i} = 0 THEN 0.0 ELSE ({c} - m{i}) / s{i} END"


STANDARD_SCALE_SQL = (
    _scale_stats_sql() + " SELECT clan_tag, scraped_at, ["
    + ", ".join(_scaled_sql(i, c) for i, c in enumerate(CLASSIFIER_FEATURES))
    + "] AS scaled FROM cleaned CROSS JOIN st"
)


def clan_scaler_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Mean and sample deviation of each classifier feature, as standard_scale fits them."""
    return scaling.scaler_statistics(cleaned(spark, folder), CLASSIFIER_FEATURES)


SCALER_STATISTICS_SQL = _scale_stats_sql() + " " + " UNION ALL ".join(
    f"SELECT {i} AS position, '{c}' AS feature, m{i} AS mean, s{i} AS std FROM st"
    for i, c in enumerate(CLASSIFIER_FEATURES)
)


def clan_vector_slot(spark: SparkSession, folder: str) -> DataFrame:
    """Slot 14 (required_townhall_level) of the standardised features, truncated to int."""
    scaled = clan_standard_scale(spark, folder)
    return scaled.select(*KEYS, encoding.slot_value("scaled", SCALED_PROBE_SLOT).alias("slot_value"))


VECTOR_SLOT_SQL = (
    _scale_stats_sql() + " SELECT clan_tag, scraped_at, CAST(trunc("
    + _scaled_sql(SCALED_PROBE_SLOT, CLASSIFIER_FEATURES[SCALED_PROBE_SLOT])
    + ") AS INTEGER) AS slot_value FROM cleaned CROSS JOIN st"
)


def clan_feature_slot_probe(spark: SparkSession, folder: str) -> DataFrame:
    """The debugging job: index every non-measure column of the complete cleaned table
    (missing values kept), assemble features then indices (33 slots) and count the
    distinct values of slot 31, truncated to integers.

    A column too wide for tree bins shows up as a slot with many distinct values.
    """
    df = complete_cleaned(spark, folder)
    vocab = encoding.fit_vocabulary(df, INDEXED_COLUMNS)
    indexed = encoding.apply_vocabulary(df, vocab, INDEXED_COLUMNS, invalid="keep")
    slots = CLASSIFIER_FEATURES + [f"{c}_index" for c in INDEXED_COLUMNS]
    vec = encoding.assemble_features(indexed, slots, keep=[], name="features")
    probe = vec.select(encoding.slot_value("features", PROBE_SLOT).alias("v"))
    return probe.agg(F.count_distinct("v").alias("n_distinct")).select(
        F.lit(PROBE_SLOT).cast("int").alias("slot"), F.lit(slots[PROBE_SLOT]).alias("feature"),
        F.col("n_distinct").cast("bigint"),
    )


FEATURE_SLOT_PROBE_SQL = (
    f"WITH {CLEANED_CTE} SELECT 31 AS slot, 'required_townhall_level_index' AS feature, "
    "CAST(count(DISTINCT required_townhall_level) AS BIGINT) AS n_distinct FROM cleaned"
)
