"""Model jobs: hold-out classifiers, full-table linear models, and cross-validated search.

Classifiers predict the binarized clan type from the sixteen classifier features (never
the label or the two measures); regressors predict mean member trophies from those plus
the clan type. Fits see training rows only where a split applies.
"""

from __future__ import annotations

import logging
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabstudy.operators import models, splitting, tuning
from tabstudy.operators.boosting import boosted_probabilities
from tabstudy.operators.models import ModelSetting
from tabstudy.plans.clan import (
    CLAN_SPEC, CLASSIFIER_FEATURES, KEYS, LABEL, REGRESSOR_FEATURES, TARGET, cleaned, cleaned_with_fills, snapshots,
)
from tabstudy.operators.cleaning import apply_cleaning, clean_table
from tabstudy.sources.tables import read_table

log = logging.getLogger(__name__)
SEED = 202310


def split_cleaned(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """clean_table, then the keyed 80/20 split by clan tag."""
    return splitting.train_test_split(cleaned(spark, folder), "clan_tag", SEED, 0.8)


def _classify(spark, folder, setting: ModelSetting) -> DataFrame:
    train, test = split_cleaned(spark, folder)
    model = models.fit(setting, train, CLASSIFIER_FEATURES, LABEL)
    return models.score_classifier(model, test, list(KEYS), LABEL)


def clan_logistic_regression(spark: SparkSession, folder: str) -> DataFrame:
    """Unpenalised logistic classifier (20 iterations) scored on the test rows."""
    return _classify(spark, folder, models.LOGISTIC)


def clan_logistic_regression_l2(spark: SparkSession, folder: str) -> DataFrame:
    """Ridge-penalised (0.1) logistic classifier (10 iterations) scored on the test rows."""
    return _classify(spark, folder, models.LOGISTIC_L2)


def clan_random_forest(spark: SparkSession, folder: str) -> DataFrame:
    """Seeded forest of 100 trees of depth 10 (up to 10,000 bins) scored on the test rows."""
    return _classify(spark, folder, models.FOREST)


def clan_random_forest_large(spark: SparkSession, folder: str) -> DataFrame:
    """The larger forest: 150 trees, otherwise as random_forest."""
    return _classify(spark, folder, models.FOREST_LARGE)


def clan_type_feature_importance(spark: SparkSession, folder: str) -> DataFrame:
    """Which features tell open clans from others: each one's importance in the 100-tree forest."""
    train, _ = split_cleaned(spark, folder)
    model = models.fit(models.FOREST, train, CLASSIFIER_FEATURES, LABEL)
    return spark.createDataFrame(models.feature_importances(model, CLASSIFIER_FEATURES),
                                 "position int, feature string, importance double")


def _linear_terms(spark, folder, setting: ModelSetting) -> list[tuple[str, float]]:
    model = models.fit(setting, cleaned(spark, folder), REGRESSOR_FEATURES, TARGET)
    return models.linear_terms(model, REGRESSOR_FEATURES)


def _terms_frame(spark, terms) -> DataFrame:
    return spark.createDataFrame(terms, "term string, coefficient double")


def clan_linear_regression(spark: SparkSession, folder: str) -> DataFrame:
    """Least-squares coefficients of trophies on seventeen features, over all cleaned rows.

    With up to 4,096 features MLlib solves the normal equations from one distributed pass.
    """
    return _terms_frame(spark, _linear_terms(spark, folder, models.LEAST_SQUARES))


def clan_elastic_net_regression(spark: SparkSession, folder: str) -> DataFrame:
    """Elastic-net coefficients (penalty 0.1, L1 share 0.2, 10 iterations), original units."""
    return _terms_frame(spark, _linear_terms(spark, folder, models.ELASTIC_NET))


def clan_batch_score(spark: SparkSession, folder: str) -> DataFrame:
    """Every cleaned row scored with the least-squares model, as one projection."""
    recoded, fills = cleaned_with_fills(spark, folder)
    table = apply_cleaning(recoded, fills)
    model = models.fit(models.LEAST_SQUARES, table, REGRESSOR_FEATURES, TARGET)
    terms = models.linear_terms(model, REGRESSOR_FEATURES)
    return table.select(*KEYS, TARGET, models.linear_prediction(terms).alias("prediction"))


def grid_settings(spark: SparkSession, folder: str, model: str) -> list[ModelSetting]:
    """Rows of the settings table for one grid, in setting_id order (a small fixed table)."""
    rows = read_table(spark, folder, "model_settings").where(F.col("model") == model).orderBy("setting_id").collect()
    return [ModelSetting.from_row(r) for r in rows]


def clan_grid_search(spark: SparkSession, folder: str) -> DataFrame:
    """Mean five-fold RMSE of each linear grid setting over all cleaned rows; best marked."""
    df = splitting.kfold_assign(cleaned(spark, folder), "clan_tag", 5, SEED)
    settings = grid_settings(spark, folder, "cv_linear")
    result = tuning.grid_search(df, settings, REGRESSOR_FEATURES, TARGET, "fold", 5)
    rows = [(sid, score, sid == result.chosen_setting_id) for sid, score in result.scores]
    return spark.createDataFrame(rows, "setting_id bigint, mean_rmse double, is_best boolean")


def _cv(spark, folder, grid: str, features: list[str], label: str) -> DataFrame:
    train, test = split_cleaned(spark, folder)
    train = splitting.kfold_assign(train, "clan_tag", 5, SEED)
    settings = grid_settings(spark, folder, grid)
    result = tuning.grid_search(train, settings, features, label, "fold", 5)
    if settings[0].family == "linear":
        scored = models.score_regressor(result.model, test, list(KEYS), label)
    else:
        scored = models.score_classifier(result.model, test, list(KEYS), label)
    return scored.withColumn("chosen_setting_id", F.lit(result.chosen_setting_id).cast("bigint"))


def clan_cv_logistic_regression(spark: SparkSession, folder: str) -> DataFrame:
    """Elastic-net logistic grid on unscaled features, chosen by mean fold weighted F1."""
    return _cv(spark, folder, "cv_logistic", CLASSIFIER_FEATURES, LABEL)


def clan_cv_random_forest(spark: SparkSession, folder: str) -> DataFrame:
    """Forest grid on standardised features, chosen by mean fold weighted F1."""
    return _cv(spark, folder, "cv_forest", CLASSIFIER_FEATURES, LABEL)


def clan_cv_linear_regression(spark: SparkSession, folder: str) -> DataFrame:
    """Elastic-net regression grid on standardised features, chosen by mean fold RMSE."""
    return _cv(spark, folder, "cv_linear", REGRESSOR_FEATURES, TARGET)


TYPES = ["open", "inviteOnly", "closed"]


def boosted_type_prediction(spark: SparkSession, folder: str) -> DataFrame:
    """Which of the three types each test clan has, from boosted trees fitted to the training clans."""
    known = F.when(F.col(LABEL).isin(TYPES), F.col(LABEL))
    spec = replace(CLAN_SPEC, keys=(*KEYS, "label"))
    rows = clean_table(snapshots(spark, folder).withColumn("label", known), spec)
    train, test = splitting.train_test_split(rows, "clan_tag", SEED, 0.8)
    scored = boosted_probabilities(train, test, CLASSIFIER_FEATURES, "label", TYPES)
    best = F.greatest("p_0", "p_1", "p_2")
    prediction = F.when(F.col("p_0") == best, TYPES[0]).when(F.col("p_1") == best, TYPES[1]).otherwise(TYPES[2])
    return scored.select(*KEYS, "label", prediction.alias("prediction"), F.col("p_0").alias("probability_open"),
                         F.col("p_1").alias("probability_invite_only"), F.col("p_2").alias("probability_closed"))
