"""Shards that all carry the corpus's mixture of sources."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabstudy.llm.ranks import non_null_key, ranked, unit_hash
from tabstudy.storage import checkpointed


def interleaved_shards(rows: DataFrame, shards: int, source: str, key: str, seed: int = 0) -> DataFrame:
    """Add ``shard`` (0 to shards-1) and ``slot`` (0, 1, ... within the shard) to each row,
    in place of columns with these names.

    Rows are shuffled by a seeded hash of ``key`` and ranked within their source. A row's
    rank as a fraction of its source's rows orders the whole corpus, so every stretch of
    that order holds the sources in proportion, and the order is cut into shards whose row
    counts differ by one at most. The same rows and seed give the same shards.

    NULL is a source of its own; rows with equal or NULL keys are ordered by their other
    columns, and equal rows are interchangeable. With fewer rows than shards some shards
    stay empty. Pass the key, the source and what you need beside them: rows move three
    times, so join wide columns afterwards.
    """
    columns = [c for c in rows.columns if c not in ("shard", "slot")]
    held = checkpointed(rows.select(
        *columns, non_null_key(source).alias("__source"), unit_hash(seed, key).alias("__shuffled")))
    ties = [key, *(c for c in columns if c != key)]
    within = checkpointed(ranked(held, ["__source"], "__shuffled", ties, "__rank", "__of"))
    spread = within.withColumn("__fraction", (F.col("__rank") + 0.5) / F.col("__of"))
    placed = ranked(spread, [], "__fraction", ["__source", "__shuffled", *ties], "__at", "__all")
    return placed.withColumn("shard", F.expr(f"int(__at * {shards} div __all)")).withColumn(
        "slot", F.expr(f"__at - (shard * __all + {shards - 1}) div {shards}")).select(*columns, "shard", "slot")
