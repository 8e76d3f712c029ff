"""From raw documents to token files: the stages a training corpus passes, in order.

Each stage takes all documents the stage before it kept and is written as Parquet before
the next one reads it, so a stopped run loses one stage at most and no plan spans two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabstudy.llm import jobs
from tabstudy.sources.tables import read_table
from tabstudy.storage import new_version_id, shared_root

STAGES = [
    ("toxicity", jobs.without_toxic),
    ("near_duplicates", jobs.without_near_duplicates),
    ("decontamination", jobs.without_benchmark_passages),
    ("mixing", jobs.mixed),
    ("tokens", jobs.tokenized),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; returns the last stage's table."""
    folder = f"{shared_root(spark)}/tabstudy/pipeline/{new_version_id()}"
    docs = read_table(spark, sf_dir, "documents")
    for number, (name, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.mode("errorifexists").parquet(f"{folder}/{number}_{name}")
        docs = spark.read.parquet(f"{folder}/{number}_{name}")
    return docs
