"""The encoded table, forest importances, and the jobs that start from a CSV export."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from tabstudy.operators import models
from tabstudy.plans import feature_jobs, scoring_jobs
from tabstudy.plans.export_jobs import export_ingest
from tabstudy.storage import job_folder, new_version_id


def test_low_threshold_routes_wide_columns_to_the_hashed_vector(spark, small_dir):
    out = feature_jobs.clan_encoded_table(spark, small_dir, threshold=500)
    first = out.first()
    assert None in first.indices and any(v is not None for v in first.indices)
    points = feature_jobs.CLASSIFIER_FEATURES.index("clan_points")
    assert out.where(F.get("indices", points).isNotNull()).count() == 0


def test_importance_is_zero_for_constants_and_sums_to_one(spark):
    df = spark.range(400).select(
        (F.col("id") % 2).cast("int").alias("label"), (F.col("id") % 2 * 3 + F.col("id") % 3).cast("int").alias("telling"),
        F.lit(7).alias("constant"), (F.col("id") % 5).cast("int").alias("noise"))
    setting = models.ModelSetting(0, "forest", "forest", num_trees=5, max_depth=3, max_bins=32)
    found = models.feature_importances(models.fit(setting, df, ["telling", "constant", "noise"], "label"),
                                       ["telling", "constant", "noise"])
    by = {name: v for _, name, v in found}
    assert by["constant"] == 0.0 and by["telling"] > by["noise"] and sum(by.values()) == pytest.approx(1)
    flat = models.fit(setting, df.withColumn("label", F.lit(1)), ["telling", "constant"], "label")
    assert [v for _, _, v in models.feature_importances(flat, ["telling", "constant"])] == [0.0, 0.0]


def test_export_types_scored_by_a_stored_model(spark, small_dir):
    records = export_ingest(spark, small_dir).persist()
    scored = scoring_jobs.export_type_scoring(spark, small_dir).persist()
    assert scored.count() == records.count()
    assert scored.where((F.col("prediction") == 1.0) != (F.col("probability_open") > 0.5)).count() == 0
    kinds = {(r.clan_type == "open" if r.clan_type is not None else None): r["count"] for r in
             records.select(F.when(F.col("clan_type").isNotNull(), F.when(F.col("clan_type") == "open", "open").otherwise("other"))
                            .alias("clan_type")).groupBy("clan_type").count().collect()}
    known = {(bool(r.known_type) if r.known_type is not None else None): r["count"]
             for r in scored.groupBy("known_type").count().collect()}
    assert known == kinds


def test_a_score_ignores_type_and_other_records(spark, small_dir):
    model_dir = f"{job_folder(spark, 'type-model-test', small_dir)}/{new_version_id()}"
    scoring_jobs.store_type_model(spark, small_dir, model_dir)
    records = export_ingest(spark, small_dir)
    tag = records.where("clan_tag IS NOT NULL").agg(F.min("clan_tag")).first()[0]
    every = scoring_jobs.score_types(spark, records, model_dir).where(F.col("clan_tag") == tag)
    alone = scoring_jobs.score_types(
        spark, records.where(F.col("clan_tag") == tag).withColumn("clan_type", F.lit("closed")), model_dir)
    assert ([r.probability_open for r in every.orderBy("probability_open").collect()]
            == [r.probability_open for r in alone.orderBy("probability_open").collect()])
