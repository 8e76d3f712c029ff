"""Where jobs keep the tables and streaming progress they write.

Jobs write under the shared folder named by ``spark.checkpoint.dir``, or else the one given to
``setCheckpointDir``. It is read from the session and never set here: on a cluster it must be storage that every executor reaches.
"""

from __future__ import annotations

import hashlib
import time
import uuid

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def shared_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, without a trailing slash."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder that all executors share"
        )
    return root.rstrip("/")


def job_folder(spark: SparkSession, job: str, *inputs: str) -> str:
    """A stable folder for one job over given inputs.

    The same job over the same inputs always gets the same folder, so a rerun after a
    stop adds a new version of its own output (see ``write_version``) or resumes its
    stream, instead of adding a second copy.
    """
    digest = hashlib.sha1("\x1f".join(inputs).encode("utf-8")).hexdigest()[:16]
    return f"{shared_root(spark)}/tabstudy/{job}/{digest}"


def new_version_id() -> str:
    """Time-ordered, unique id: sorting ids as text sorts them by creation time."""
    return f"{time.time_ns():020d}{uuid.uuid4().hex[:8]}"


def commit_marker(spark: SparkSession, marker_dir: str, **fields) -> None:
    """A one-row Parquet file recording that a write completed; written after the data."""
    row = {k: str(v) for k, v in fields.items()}
    schema = ", ".join(f"{k} string" for k in row)
    spark.createDataFrame([tuple(row.values())], schema).coalesce(1).write.mode("errorifexists").parquet(marker_dir)


def write_version(df: DataFrame, table_dir: str) -> str:
    """Write ``df`` as a new version of a table and commit it; nothing is replaced.

    A rerun after a stop writes another complete version; readers take the newest
    committed one, so the table never holds two copies of a row and no earlier file is
    removed. A version whose commit marker is missing was interrupted and is never read.
    """
    version = new_version_id()
    df.write.mode("errorifexists").parquet(f"{table_dir}/version={version}")
    commit_marker(df.sparkSession, f"{table_dir}/_committed/{version}", version=version)
    return version


def read_latest(spark: SparkSession, table_dir: str) -> DataFrame:
    """The newest committed version of a table written with ``write_version``."""
    versions = spark.read.parquet(f"{table_dir}/_committed/*").agg(F.max("version").alias("v")).first()
    if versions is None or versions["v"] is None:
        raise FileNotFoundError(f"no committed version under {table_dir}")
    return spark.read.parquet(f"{table_dir}/version={versions['v']}")


def has_version(spark: SparkSession, table_dir: str) -> bool:
    """Whether a version of the table was ever committed."""
    try:
        spark.read.parquet(f"{table_dir}/_committed/*")
    except AnalysisException as missing:
        if "PATH_NOT_FOUND" not in str(missing):
            raise
        return False
    return True


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder, with its lineage cut.

    Unlike a long-lived cache it holds no executor memory once written, and a lost
    executor costs a re-read of the files instead of a re-run of the plan. The rows are
    cached only while the checkpoint is written, so the plan runs once.
    """
    spark = df.sparkSession
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_root(spark))
    held = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return held.checkpoint(eager=True)
    finally:
        held.unpersist()
