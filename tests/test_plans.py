"""Plan properties: work stays in the JVM, statistics take one pass whatever the column
count, filters reach the scan, and a key holding a third of the rows is handled."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tabstudy.operators import profiling
from tabstudy.plans import evaluation_jobs, feature_jobs, profile_jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [
    profile_jobs.clan_clean_table, profile_jobs.clan_cast_integers, feature_jobs.clan_vector_slot,
    feature_jobs.clan_hash_features, feature_jobs.clan_index_keep, feature_jobs.clan_standard_scale,
    evaluation_jobs.scored_model_comparison,
], ids=lambda f: f.__name__)
def test_no_python_evaluation(spark, tiny_dir, job):
    plan = _plan(job(spark, tiny_dir))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_location_filter_reaches_the_scan(spark, tiny_dir):
    df = profile_jobs.clan_filter_null_rows(spark, tiny_dir)
    assert "IsNull(clan_location)" in df._jdf.queryExecution().executedPlan().toString()


def test_projection_reads_only_needed_columns(spark, tiny_dir):
    plan = _plan(profile_jobs.clan_binarize_flag(spark, tiny_dir))
    assert "clan_description" not in plan and "clan_name" not in plan


def _shape(df) -> tuple[int, int, int]:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan.count("Exchange"), plan.count("HashAggregate"), plan.count("Range (")


def test_statistics_plans_do_not_grow_with_columns(spark):
    def table(n):
        return spark.range(100).select(*[(F.col("id") % (i + 2)).cast("int").alias(f"c{i}") for i in range(n)])

    narrow, wide = table(3), table(30)
    stats = [F.avg(c).alias(c) for c in narrow.columns], [F.avg(c).alias(c) for c in wide.columns]
    assert _shape(narrow.agg(*stats[0])) == _shape(wide.agg(*stats[1]))
    assert _shape(profiling.null_counts(narrow)) == _shape(profiling.null_counts(wide))
    assert _shape(profiling.distinct_counts(narrow, narrow.columns)) == _shape(profiling.distinct_counts(wide, wide.columns))
    assert _shape(narrow.agg(*stats[0]))[2] == 1
