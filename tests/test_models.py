"""Model jobs: laws that hold whatever the data, and closed forms where they exist."""

from __future__ import annotations

import re
from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import functions as F

from tabstudy.operators import models, splitting
from tabstudy.plans import model_jobs
from tabstudy.plans.clan import CLASSIFIER_FEATURES, LABEL, REGRESSOR_FEATURES, TARGET, cleaned


def _majority_share(scored):
    n = scored.count()
    ones = scored.where("label = 1.0").count()
    return max(ones, n - ones) / n


def test_label_never_a_feature():
    assert LABEL not in CLASSIFIER_FEATURES
    assert not any(c.startswith(LABEL) for c in CLASSIFIER_FEATURES)
    assert "mean_member_level" not in REGRESSOR_FEATURES and TARGET not in REGRESSOR_FEATURES


def test_fit_ignores_test_rows(spark, small_dir):
    train, test = model_jobs.split_cleaned(spark, small_dir)
    m1 = models.fit(models.LOGISTIC, train, CLASSIFIER_FEATURES, LABEL)
    changed = train.unionByName(test.withColumn(LABEL, 1 - F.col(LABEL)).withColumn("clan_level", F.lit(999)))
    again, held = splitting.train_test_split(changed, "clan_tag", model_jobs.SEED, 0.8)
    assert held.where("clan_level <> 999").count() == 0 and held.count() == test.count()
    m2 = models.fit(models.LOGISTIC, again, CLASSIFIER_FEATURES, LABEL)
    assert np.allclose(m1.stages[-1].coefficients.toArray(), m2.stages[-1].coefficients.toArray())


def test_least_squares_matches_numpy(spark, small_dir):
    terms = dict((r.term, r.coefficient) for r in model_jobs.clan_linear_regression(spark, small_dir).collect())
    pdf = cleaned(spark, small_dir).select(*REGRESSOR_FEATURES, TARGET).toPandas()
    x = np.column_stack([np.ones(len(pdf))] + [pdf[c].to_numpy(float) for c in REGRESSOR_FEATURES])
    beta, *_ = np.linalg.lstsq(x, pdf[TARGET].to_numpy(float), rcond=None)
    got = np.array([terms["intercept"]] + [terms[c] for c in REGRESSOR_FEATURES])
    assert np.allclose(got, beta, rtol=1e-5, atol=1e-6)


def test_elastic_net_laws(spark, small_dir):
    ls = dict((r.term, r.coefficient) for r in model_jobs.clan_linear_regression(spark, small_dir).collect())
    en = dict((r.term, r.coefficient) for r in model_jobs.clan_elastic_net_regression(spark, small_dir).collect())
    pdf = cleaned(spark, small_dir).select(*REGRESSOR_FEATURES, TARGET).toPandas()
    y = pdf[TARGET].to_numpy(float)

    def mse(t):
        pred = t["intercept"] + sum(t[c] * pdf[c].to_numpy(float) for c in REGRESSOR_FEATURES)
        return float(np.mean((y - pred) ** 2))

    assert mse(ls) <= mse(en) + 1e-6 <= float(np.var(y)) + 1e-6
    sd = {c: pdf[c].std() for c in REGRESSOR_FEATURES}
    assert sum(abs(en[c]) * sd[c] for c in REGRESSOR_FEATURES) <= sum(abs(ls[c]) * sd[c] for c in REGRESSOR_FEATURES) + 1e-6


def test_batch_score_residuals_sum_to_zero(spark, small_dir):
    scored = model_jobs.clan_batch_score(spark, small_dir)
    r = scored.agg(F.sum(F.col(TARGET) - F.col("prediction")).alias("s"), F.count(F.lit(1)).alias("n")).first()
    assert abs(r.s / r.n) < 1e-6
    assert r.n == cleaned(spark, small_dir).count()


def test_grid_search_picks_the_lowest_rmse(spark, small_dir):
    rows = model_jobs.clan_grid_search(spark, small_dir).collect()
    best = [r for r in rows if r.is_best]
    assert len(best) == 1
    assert best[0].mean_rmse == min(r.mean_rmse for r in rows)
    assert best[0].setting_id == min(r.setting_id for r in rows if r.mean_rmse == best[0].mean_rmse)


def test_cv_logistic_reports_one_choice(spark, tiny_dir):
    scored = model_jobs.clan_cv_logistic_regression(spark, tiny_dir)
    assert scored.select("chosen_setting_id").distinct().count() == 1
    assert scored.where((F.col("prediction") == 1.0) != (F.col("probability_open") > 0.5)).count() == 0


def test_fit_keeps_the_callers_cache(spark, tiny_dir):
    from pyspark import StorageLevel

    train, _ = model_jobs.split_cleaned(spark, tiny_dir)
    cached = train.persist(StorageLevel.MEMORY_AND_DISK)
    models.fit(models.LOGISTIC_L2, cached, CLASSIFIER_FEATURES, LABEL)
    assert cached.storageLevel != StorageLevel.NONE
    cached.unpersist()
    fresh, _ = model_jobs.split_cleaned(spark, tiny_dir)
    models.fit(models.LOGISTIC_L2, fresh, CLASSIFIER_FEATURES, LABEL)
    assert fresh.storageLevel == StorageLevel.NONE


def test_forest_does_not_depend_on_the_layout_of_its_rows(spark, tiny_dir):
    small = models.ModelSetting(0, "forest", "forest", num_trees=5, max_depth=4, max_bins=64)
    train, test = model_jobs.split_cleaned(spark, tiny_dir)
    keep = ["clan_tag", "scraped_at"]
    first, second = (
        models.score_classifier(models.fit(small, rows, CLASSIFIER_FEATURES, LABEL), test, keep, LABEL)
        for rows in (train, train.repartition(7, "clan_level")))
    assert first.exceptAll(second).count() == 0
    assert 0 < models.forest_rows(train, CLASSIFIER_FEATURES, most=100).count() < 150


def test_a_forest_uses_all_rows_and_splits_large_nodes_alike(spark):
    """Nodes split from summed counts and nodes grown in one task give one and the same forest."""
    from tabstudy.operators.forest import ForestClassifier

    rows = spark.range(4000).select(
        F.xxhash64("id").alias("draw"), F.expr("CAST(id % 7 < 3 OR id % 1900 < 500 AS INT)").alias("label"),
        array_to_vector(F.array(*[F.expr(e).cast("double") for e in ("id % 7", "id % 1900", "id % 11", "hash(id)")])).alias("x"))
    forests = [ForestClassifier("label", "x", 6, 5, 500, 1, node_rows=n).fit(rows.repartition(parts)) for n, parts in ((300, 3), (10**6, 5))]
    found = [m.transform(rows).select("draw", F.get(vector_to_array("probability"), 1).alias("p")) for m in forests]
    assert found[0].exceptAll(found[1]).count() == 0
    assert np.allclose(*[m.featureImportances.toArray() for m in forests])
    assert 0.9 * 6 * 4000 < sum(t.zeros[0] + t.ones[0] for t in forests[1].trees) < 1.1 * 6 * 4000
    assert forests[1].transform(rows).where("prediction = label").count() > 3800


def test_few_rows_are_not_dealt_out_tree_by_tree(spark, monkeypatch):
    """Rows that fit one task go to each task once; a forest takes them as vectors or as arrays."""
    from tabstudy.operators import forest

    rows = spark.range(3000).select(F.xxhash64("id").alias("draw"), (F.col("id") % 5 < 2).cast("int").alias("label"),
                                    F.array(*[F.expr(e).cast("double") for e in ("id % 5", "id % 700", "hash(id)")]).alias("x"))
    dealt = forest.ForestClassifier("label", "x", 7, 4, 300, 1, node_rows=2999).fit(rows)
    monkeypatch.setattr(forest, "dealt_rows", None)
    whole = [forest.ForestClassifier("label", "x", 7, 4, 300, 1).fit(r) for r in (rows, rows.withColumn("x", array_to_vector("x")))]
    found = [m.transform(rows).select("draw", F.get(vector_to_array("probability"), 1).alias("p")) for m in (dealt, *whole)]
    assert found[0].exceptAll(found[1]).count() == found[1].exceptAll(found[2]).count() == 0


def test_millions_of_rows_are_not_dealt_out_tree_by_tree(spark, monkeypatch):
    from tabstudy.operators import forest

    monkeypatch.setattr(forest, "dealt_rows", None)
    n = 2_100_000
    rows = spark.range(n).select(F.xxhash64("id").alias("draw"), (F.col("id") % 5 < 2).cast("int").alias("label"),
                                 F.array(*[F.expr(e).cast("double") for e in ("id % 5", "id % 70")]).alias("x"))
    model = forest.ForestClassifier("label", "x", 2, 2, 100, 1).fit(rows)
    assert all(0.99 * n < tree.zeros[0] + tree.ones[0] < 1.01 * n for tree in model.trees)
    assert model.transform(rows.limit(1000)).where("prediction = label").count() == 1000


def test_large_nodes_are_counted_alike_in_parts(monkeypatch):
    """Whatever the parts, each split of a large node gets one array of counts from a task."""
    from tabstudy.operators import forest

    draw = forest.mixed(np.arange(1000, dtype=np.uint64))
    held = np.stack([draw % np.uint64(300), draw % np.uint64(7)]).astype(np.uint16), (draw & np.uint64(1)).astype(np.uint8), draw
    monkeypatch.setattr(forest, "held_blocks", lambda *_: [held])
    found = []
    for part in (64, 1000):
        monkeypatch.setattr(forest, "CACHED_ROWS", part)
        count = forest.node_counts([forest.Tree()], forest.root_paths(1, 1), {(0, 0): [0, 1]}, [np.arange(299), np.arange(6)], True)
        found.append([batch.to_pylist() for batch in count(iter(()))])
    assert found[0] == found[1] and len(found[0]) == 2


def test_cleaning_stays_short_enough_to_be_compiled(spark, tiny_dir, capsys):
    """The JVM interprets a method of 8,000 bytes or more, which makes every pass many times slower."""
    train, _ = model_jobs.split_cleaned(spark, tiny_dir)
    train.explain("codegen")
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) < 7000


def test_thresholds_are_the_same_however_many_values_there_are(spark, monkeypatch):
    """Few values are ranked in one place, in few jobs; many are ranked by Spark."""
    from tabstudy.operators import forest

    rows = spark.range(5000).select(F.array(F.pmod(F.xxhash64("id"), F.lit(900)) / 7.0, F.col("id") % 30 * 1.0).alias("x"))
    spark.sparkContext.setJobGroup("thresholds", "few values")
    n, few = forest.candidate_thresholds(rows, 100)
    jobs = len(spark.sparkContext.statusTracker().getJobIdsForGroup("thresholds"))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    monkeypatch.setattr(forest, "HELD_VALUES", 10)
    again, many = forest.candidate_thresholds(rows, 100)
    assert n == again == 5000 and [len(t) for t in few] == [99, 29]
    assert all(np.array_equal(a, b) for a, b in zip(few, many))
    assert jobs <= 5


def test_nodes_split_from_counts_and_from_sorted_rows_give_one_tree(monkeypatch):
    from tabstudy.operators import forest

    draw = forest.mixed(np.arange(6000, dtype=np.uint64))
    bins = np.stack([(draw >> np.uint64(8 * i)) % np.uint64(size) for i, size in enumerate((700, 40, 3, 2, 300))]).astype(np.uint16)
    held = ((bins[0] > 350) ^ (bins[1] > 25)).astype(np.uint8) << 4 | 1 + (draw % np.uint64(3)).astype(np.uint8)

    def nodes(tree, node=0):
        own = tuple(int(getattr(tree, name)[node]) for name in ("feature", "bin", "zeros", "ones"))
        return own if own[0] < 0 else (own, nodes(tree, tree.left[node]), nodes(tree, tree.left[node] + 1))

    found = []
    for most in (0, 800, 10**6):
        monkeypatch.setattr(forest, "LEVEL_ROWS", most)
        found.append(nodes(forest.grow(bins, held, np.uint64(5), 7, 3)))
    assert found[0] == found[1] == found[2] and len(found[0]) == 3
