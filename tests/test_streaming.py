"""Streaming jobs: after all rows arrive, the result equals the batch result, also when
the stream is stopped and restarted between arrivals."""

from __future__ import annotations

import uuid

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tabstudy.operators import cleaning, profiling
from tabstudy.plans import model_jobs, streaming_jobs
from tabstudy.plans.clan import CLAN_SPEC
from tabstudy.streaming import aggregates, ingest, sinks
from tabstudy.streaming import cleaning as stream_cleaning
from tabstudy.streaming.sinks import table_stream
from tests.conftest import assert_same_as_sql


def _landing(spark, df, waves=2):
    base = f"{spark.conf.get('spark.checkpoint.dir')}/stream-test/{uuid.uuid4().hex}"
    parts = df.withColumn("w", (F.rand(7) * waves).cast("int"))
    return base, [parts.where(F.col("w") == i).drop("w") for i in range(waves)]


def test_null_counts_survive_restart(spark, small_dir):
    df = spark.read.parquet(f"{small_dir}/clan_snapshots.parquet")
    base, waves = _landing(spark, df)
    for w in waves:
        w.repartition(3).write.mode("append").parquet(f"{base}/landing")
        stream = table_stream(spark, f"{base}/landing", df.schema, files_per_trigger=2)
        aggregates.null_counts(stream, f"{base}/sink", f"{base}/ckpt")
    got = {r.name: r.nulls for r in aggregates.null_counts_result(spark, f"{base}/sink").collect()}
    want = {r.name: r.nulls for r in profiling.null_counts(df).collect()}
    assert got == want


def test_value_counts_and_missing_share(spark, odd_dir):
    df = spark.read.parquet(f"{odd_dir}/clan_snapshots.parquet")
    base, waves = _landing(spark, df, 3)
    for w in waves:
        w.write.mode("append").parquet(f"{base}/landing")
        stream = table_stream(spark, f"{base}/landing", df.schema, files_per_trigger=1)
        aggregates.value_counts(stream, "clan_type", f"{base}/vc", f"{base}/vc-ckpt")
        stream = table_stream(spark, f"{base}/landing", df.schema, files_per_trigger=1)
        aggregates.missing_share(stream, "clan_location", f"{base}/ms", f"{base}/ms-ckpt")
    got = {r.value: r.n for r in aggregates.value_counts_result(spark, f"{base}/vc").collect()}
    want = {r.value: r.n for r in profiling.value_counts(df, "clan_type").collect()}
    assert got == want
    got = sorted(tuple(r) for r in aggregates.missing_share_result(spark, f"{base}/ms").collect())
    want = sorted(tuple(r) for r in profiling.missing_share(df, "clan_location").collect())
    assert got == want


def test_running_clean_keeps_every_row(spark, small_dir):
    df = spark.read.parquet(f"{small_dir}/clan_snapshots.parquet")
    base, waves = _landing(spark, df)
    for w in waves:
        w.write.mode("append").parquet(f"{base}/landing")
        stream = table_stream(spark, f"{base}/landing", df.schema, files_per_trigger=1)
        stream_cleaning.clean_stream(stream, CLAN_SPEC, f"{base}/rows", f"{base}/stats", f"{base}/ckpt")
    rows = stream_cleaning.cleaned_rows(spark, f"{base}/rows")
    assert rows.count() == df.count()
    assert cleaning.null_audit(rows) == {}


def test_versions_never_mix_and_uncommitted_writes_are_ignored(spark):
    from tabstudy.storage import read_latest, write_version

    base = f"{spark.conf.get('spark.checkpoint.dir')}/version-test/{uuid.uuid4().hex}"
    write_version(spark.range(3), base)
    write_version(spark.range(5), base)
    # a write that stopped before its commit marker, as after a crash
    spark.range(100).write.parquet(f"{base}/version=99999999999999999999zzzzzzzz")
    assert read_latest(spark, base).count() == 5


def test_a_killed_run_resumes_and_replaced_files_start_afresh(spark, small_dir, monkeypatch):
    df = spark.read.parquet(f"{small_dir}/clan_snapshots.parquet")
    folder = f"{spark.conf.get('spark.checkpoint.dir')}/stream-test/{uuid.uuid4().hex}"
    df.repartition(4).write.parquet(f"{folder}/clan_snapshots.parquet")
    commit, seen = sinks.commit_marker, []

    def dies_in_the_third_batch(spark, marker_dir, **fields):
        seen.append(fields["batch_id"])
        if len(seen) == 3:
            raise RuntimeError("stopped")
        commit(spark, marker_dir, **fields)

    monkeypatch.setattr(sinks, "commit_marker", dies_in_the_third_batch)
    with pytest.raises(StreamingQueryException):
        streaming_jobs.streaming_null_counts(spark, folder, files_per_batch=1)
    got = {r.name: r.nulls for r in streaming_jobs.streaming_null_counts(spark, folder, files_per_batch=1).collect()}
    assert seen == [0, 1, 2, 2, 3]
    assert got == {r.name: r.nulls for r in profiling.null_counts(df).collect()}
    streaming_jobs.streaming_null_counts(spark, folder, files_per_batch=1)
    assert len(seen) == 5  # nothing new, nothing counted again
    df.write.mode("append").parquet(f"{folder}/clan_snapshots.parquet")
    twice = {r.name: r.nulls for r in streaming_jobs.streaming_null_counts(spark, folder).collect()}
    assert twice == {name: 2 * n for name, n in got.items()}


def test_streamed_scores_equal_batch_scores(spark, small_dir):
    streamed = streaming_jobs.streaming_batch_score(spark, small_dir)
    batch = model_jobs.clan_batch_score(spark, small_dir).select(streamed.columns)
    rounded = [F.round(c, 6).alias(c) if c == "prediction" else F.col(c) for c in streamed.columns]
    assert streamed.count() == batch.count()
    assert streamed.select(rounded).exceptAll(batch.select(rounded)).count() == 0


def test_new_files_continue_and_changed_files_start_afresh(spark, small_dir, tmp_path):
    """One more file makes one more micro-batch; repeats delivered again add nothing."""
    df = spark.read.parquet(f"{small_dir}/clan_snapshots.parquet")
    parts = df.withColumn("w", (F.rand(7) * 4).cast("int")).persist()
    folder = str(tmp_path)

    def land(rows):
        rows.drop("w").coalesce(1).write.mode("append").parquet(f"{folder}/clan_snapshots.parquet")

    for w in range(3):
        land(parts.where(F.col("w") == w))
    streaming_jobs.streaming_clans_per_hour(spark, folder, files_per_batch=1)
    path = f"{folder}/clan_snapshots.parquet"
    before = streaming_jobs.progress_folder(spark, "clans_per_hour", path)
    assert spark.read.parquet(f"{before}/hours/_commits/*").count() == 3
    land(parts.where(F.col("w") == 3))
    land(parts.where(F.col("w") == 0))
    hours = streaming_jobs.streaming_clans_per_hour(spark, folder, files_per_batch=1)
    assert streaming_jobs.progress_folder(spark, "clans_per_hour", path) == before
    assert spark.read.parquet(f"{before}/hours/_commits/*").count() == 5
    assert_same_as_sql(hours, small_dir, streaming_jobs.CLANS_PER_HOUR_SQL)
    parts.where(F.col("w") == 1).drop("w").write.mode("overwrite").parquet(path)
    assert streaming_jobs.progress_folder(spark, "clans_per_hour", path) != before


def test_observations_are_kept_once(spark, small_dir, tmp_path):
    df = spark.read.parquet(f"{small_dir}/clan_snapshots.parquet")
    for _ in range(2):  # the whole table is delivered twice, in two calls
        df.repartition(2).write.mode("append").parquet(f"{tmp_path}/clan_snapshots.parquet")
        assert_same_as_sql(streaming_jobs.streaming_first_observations(spark, str(tmp_path)), small_dir, streaming_jobs.FIRST_OBSERVATIONS_SQL)


def test_export_files_that_landed_together_share_a_micro_batch(spark):
    """The number of micro-batches follows the arrivals, not the files; each file keeps its own header."""
    base = f"{spark.conf.get('spark.checkpoint.dir', None) or spark.sparkContext.getCheckpointDir()}/stream-test/{uuid.uuid4().hex}"
    texts = {f"f{i}.csv": ["a,b", f"{i},x", "9"] if i % 2 else ["b,a", f"x,{i}"] for i in range(6)}  # made up for the test
    for wave in (range(4), range(4, 6)):
        lines = [(f"f{i}.csv", n, line) for i in wave for n, line in enumerate(texts[f"f{i}.csv"])]
        (spark.createDataFrame(lines, "file_name string, n int, line string").repartition("file_name")
         .sortWithinPartitions("file_name", "n").drop("n").write.mode("append").partitionBy("file_name").text(f"{base}/landing"))
        ingest.ingest_stream(ingest.export_file_stream(spark, f"{base}/landing", glob="*.txt"), {"a": "int", "b": "string"},
                             f"{base}/accepted", f"{base}/quarantine", f"{base}/checkpoint")
    assert spark.read.parquet(f"{base}/accepted/_commits/*").count() == 2
    assert sorted(map(tuple, ingest.ingested(spark, f"{base}/accepted").collect())) == [(f"f{i}.csv", i, "x") for i in range(6)]
    short = ingest.ingested(spark, f"{base}/quarantine").collect()
    assert sorted((r.file_name, r.line_no, r.record) for r in short) == [(f"f{i}.csv", 3, "9") for i in (1, 3, 5)]
