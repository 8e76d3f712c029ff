"""Drift by day against exact shares, and laws of boosted type predictions."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from tabstudy.operators.boosting import boosted_probabilities
from tabstudy.operators.cleaning import cast_integers
from tabstudy.plans import model_jobs, streaming_jobs
from tabstudy.plans.clan import INTEGER_COLUMNS


def test_drift_is_within_its_error(spark, small_dir, tmp_path):
    """The crawl arrives in two files that share days; a third call has nothing to read."""
    df = spark.read.parquet(f"{small_dir}/clan_snapshots.parquet")
    df.repartition(2).write.parquet(f"{tmp_path}/clan_snapshots.parquet")
    streaming_jobs.feature_drift_by_day(spark, str(tmp_path), files_per_batch=1)
    found = streaming_jobs.feature_drift_by_day(spark, str(tmp_path), files_per_batch=1).toPandas()
    rows = cast_integers(df, list(INTEGER_COLUMNS)).withColumn("day", F.to_date("scraped_at")).toPandas()
    assert len(found) == rows["day"].nunique() * len(INTEGER_COLUMNS)
    for r in found.itertuples():
        values, earlier = rows[r.feature][rows["day"] == r.day].dropna(), np.sort(rows[r.feature][rows["day"] < r.day].dropna())
        assert r.n == len(values)
        assert (values <= r.median).mean() >= 0.49 and (values >= r.median).mean() >= 0.49
        if len(earlier):
            grid = np.unique(np.concatenate([values, earlier]))
            exact = np.abs(np.searchsorted(np.sort(values), grid, "right") / len(values) - np.searchsorted(earlier, grid, "right") / len(earlier)).max()
            assert abs(r.shift - exact) <= 0.02
        else:
            assert np.isnan(r.shift)


def test_boosted_types_obey_their_laws(spark, small_dir):
    scored = model_jobs.boosted_type_prediction(spark, small_dir).toPandas()
    _, test = model_jobs.split_cleaned(spark, small_dir)
    assert len(scored) == test.count()
    shares = scored[["probability_open", "probability_invite_only", "probability_closed"]].to_numpy()
    assert np.allclose(shares.sum(axis=1), 1) and shares.min() >= 0
    assert (np.array(model_jobs.TYPES)[shares.argmax(axis=1)] == scored["prediction"]).all()
    known = scored[scored["label"].notna()]
    assert (known["prediction"] == known["label"]).mean() >= known["label"].value_counts(normalize=True).max()


def test_boosting_with_one_class_or_none(spark):
    rows = spark.createDataFrame([(1.0, "a"), (2.0, "a"), (3.0, None)], "x double, y string")
    assert [tuple(r)[2:] for r in boosted_probabilities(rows, rows, ["x"], "y", ["a", "b"]).collect()] == [(1.0, 0.0)] * 3
    assert [tuple(r)[2:] for r in boosted_probabilities(rows.limit(0), rows, ["x"], "y", ["a", "b"]).collect()] == [(0.5, 0.5)] * 3
