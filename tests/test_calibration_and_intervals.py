"""Isotonic regression against a plain computation; intervals against theory and full resampling."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from tabstudy.operators import intervals
from tabstudy.operators.calibration import isotonic
from tabstudy.plans import evaluation_jobs as ev


def plain_isotonic(scores, labels):
    """The minimax formula: the largest over lower ends of the smallest over upper ends of mean labels."""
    values = np.unique(scores)
    sums = np.array([[(labels[scores == v]).sum(), (scores == v).sum()] for v in values], float).cumsum(axis=0)
    sums = np.vstack([[0, 0], sums])
    return {v: max(min((sums[j] - sums[i])[0] / (sums[j] - sums[i])[1] for j in range(k + 1, len(sums))) for i in range(k + 1))
            for k, v in enumerate(values)}


def test_isotonic_equals_the_minimax_formula(spark):
    rng = np.random.default_rng(1)
    rows, wanted = [], {}
    for group, n in ((1, 120), (2, 60), (None, 30), (4, 1)):
        scores = rng.integers(0, 40, n) / 40
        labels = (rng.random(n) < scores**2).astype(float)
        wanted |= {(group, v): share for v, share in plain_isotonic(scores, labels).items()}
        rows += [(group, float(s), float(y)) for s, y in zip(scores, labels)]
    rows += [(1, None, 1.0), (1, float("nan"), 1.0), (1, 0.5, 2.0), (5, None, 0.0)]
    table = spark.createDataFrame(rows, "g int, p double, label double")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")  # many short stretches
    try:
        found = {(r["g"], r["p"]): r["calibrated"] for r in isotonic(table, "p", "label", ["g"]).collect()}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert found.keys() == wanted.keys()
    assert all(abs(found[k] - wanted[k]) < 1e-12 for k in wanted)


def test_calibrated_probabilities_obey_their_laws(spark, small_dir):
    out = ev.type_calibrated_probabilities(spark, small_dir).toPandas().sort_values(["run_id", "setting_id", "probability_open"])
    scored = spark.read.parquet(f"{small_dir}/type_predictions.parquet").where("probability_open is not null").toPandas()
    merged = scored.merge(out, on=["run_id", "setting_id", "probability_open"])
    assert len(merged) == len(scored) == out["n"].sum()
    for _, group in merged.groupby(["run_id", "setting_id"]):
        assert abs(group["calibrated"].sum() - group["label"].sum()) < 1e-6
        assert ((group["calibrated"] - group["label"]) ** 2).sum() <= ((group["probability_open"] - group["label"]) ** 2).sum() + 1e-9
    assert all((g["calibrated"].diff().dropna() >= 0).all() for _, g in out.groupby(["run_id", "setting_id"]))


def test_intervals_match_resampling_of_clans(spark):
    """Made-up rows of 3,000 entities with one to three rows each, right or wrong together."""
    rng = np.random.default_rng(2)
    rows = [(1, f"c{i}", float(rng.random() < 0.4), ok, e) for i in range(3000) for ok, e in [(rng.random() < 0.8, rng.normal())]
            for _ in range(rng.integers(1, 4))]
    rows = [(g, c, y, y if ok else 1 - y, e) for g, c, y, ok, e in rows]
    table = spark.createDataFrame(rows, "g int, c string, label double, prediction double, e double")
    types = intervals.classification_intervals(table, ["g"], "c")
    errors = intervals.regression_intervals(table.withColumn("zero", F.lit(0.0)), ["g"], "c", "e", "zero")
    found = {r["metric"]: r for r in types.union(errors).collect()}
    again = {r["metric"]: r for r in intervals.classification_intervals(table.repartition(5), ["g"], "c").collect()}
    assert again["f1"] == found["f1"] and again["accuracy"] == found["accuracy"]
    sums = {}
    for _, c, y, p, e in rows:
        sums.setdefault(c, np.zeros(6))[:] += [y == p == 0, y < p, y > p, y == p == 1, e * e, 1]
    sums = np.array(list(sums.values()))
    drawn = rng.multinomial(3000, np.full(3000, 1 / 3000), 4000) @ sums
    for metric, values in (intervals.classification_metrics(drawn[:, :4]) | intervals.regression_metrics(drawn[:, 4:])).items():
        low, high = np.quantile(values, [0.025, 0.975])
        row = found[metric]
        assert abs(row["low"] - low) < 0.1 * (high - low) and abs(row["high"] - high) < 0.1 * (high - low)
        assert row["low"] < row["value"] < row["high"]


def test_interval_values_are_the_plain_metrics(spark, small_dir):
    found = {(r["run_id"], r["setting_id"], r["metric"]): r for r in ev.metric_confidence_intervals(spark, small_dir).collect()}
    plain = [(r["run_id"], r["setting_id"], r["metric"], r["value"]) for r in ev.scored_model_comparison(spark, small_dir).collect()
             if r["metric"] in ("accuracy", "f1", "rmse")]
    assert len(plain) == len(found)
    assert all(abs(found[k]["value"] - v) < 1e-9 and found[k]["low"] <= found[k]["high"] for *k, v in plain for k in [tuple(k)])
