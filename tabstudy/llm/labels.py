"""Bounded, repeatable samples of labelled documents to fit a classifier on."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabstudy.llm.ranks import unit_hash


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, per_class: int, seed: int = 7,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(text, label 0/1, weight): about ``per_class`` labelled documents of each class.

    Rows are chosen by a hash of the id, so reruns agree. ``weight`` is how many labelled
    rows a sampled one stands for. The chosen labels are few, so they are broadcast and the
    texts are filtered where they lie. NULL ids and labels other than 0 and 1 are ignored.
    """
    known = labels.where(F.col(id_col).isNotNull() & F.col(label).isin(0, 1)).select(
        F.col(id_col).alias("__id"), F.col(label).cast("int").alias("label"))
    counts = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    share = {y: min(1.0, per_class / n) for y, n in counts.items()}
    kept = F.when(F.col("label") == 1, F.lit(share.get(1, 0.0))).otherwise(F.lit(share.get(0, 0.0)))
    chosen = known.where(unit_hash(seed, "__id") < kept).withColumn("weight", F.try_divide(F.lit(1.0), kept))
    texts = docs.select(F.col(id_col).alias("__doc"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return texts.join(F.broadcast(chosen), F.col("__doc") == F.col("__id")).select("text", "label", "weight")


def fit_logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray, prior: np.ndarray,
                 penalty: float = 1.0, steps: int = 50) -> np.ndarray:
    """Logistic coefficients, the constant last, drawn towards ``prior`` by a ridge penalty."""
    x = np.column_stack([x, np.ones(len(x))])
    beta = prior.astype(float).copy()
    weight = weight / max(weight.mean(), 1e-12) if len(weight) else weight
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        slope = x.T @ (weight * (y - p)) - penalty * (beta - prior)
        curve = (x * (weight * p * (1 - p))[:, None]).T @ x + penalty * np.eye(x.shape[1])
        step = np.clip(np.linalg.solve(curve, slope), -2, 2)
        beta += step
        if np.abs(step).max() < 1e-6:
            break
    return beta
