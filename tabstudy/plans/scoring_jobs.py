"""Learn clan types from the crawl table, keep the model, and score later CSV exports with it."""

from __future__ import annotations

from dataclasses import replace

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabstudy.operators import models
from tabstudy.operators.cleaning import apply_cleaning, fill_nulls, recode
from tabstudy.plans.clan import CLAN_SPEC, CLASSIFIER_FEATURES, LABEL, cleaned_with_fills
from tabstudy.plans.export_jobs import export_ingest
from tabstudy.storage import job_folder, new_version_id


def store_type_model(spark: SparkSession, folder: str, model_dir: str) -> None:
    """Fit the plain logistic classifier on every cleaned crawl row; store it with the
    cleaning fills of its features."""
    recoded, fills = cleaned_with_fills(spark, folder)
    model = models.fit(models.LOGISTIC, apply_cleaning(recoded, fills), CLASSIFIER_FEATURES, LABEL)
    model.write().save(f"{model_dir}/model")
    known = [(c, fills.as_dict()[c]) for c in CLASSIFIER_FEATURES]
    spark.createDataFrame(known, "feature string, fill int").coalesce(1).write.parquet(f"{model_dir}/fills")


def score_types(spark: SparkSession, records: DataFrame, model_dir: str) -> DataFrame:
    """(file_name, clan_tag, known_type, prediction, probability_open) of export records.

    Missing and malformed features take the stored fills, so a record's score depends on
    its own features only. ``known_type`` is NULL where the record has no clan type.
    """
    fills = {r["feature"]: r["fill"] for r in spark.read.parquet(f"{model_dir}/fills").collect()}
    keys = ("file_name", "clan_tag")
    rows = fill_nulls(recode(records, replace(CLAN_SPEC, keys=keys)), fills).withColumn("known_type", F.col(LABEL))
    return models.score_classifier(PipelineModel.load(f"{model_dir}/model"), rows, [*keys, "known_type"], LABEL).drop("label")


def export_type_scoring(spark: SparkSession, folder: str) -> DataFrame:
    """Learn from the folder's crawl table, then predict the type of every clan in its export."""
    model_dir = f"{job_folder(spark, 'type_model', folder)}/{new_version_id()}"
    store_type_model(spark, folder, model_dir)
    return score_types(spark, export_ingest(spark, folder), model_dir)
