"""Boosted trees for a label of several classes: one boosted model per class against the rest."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabstudy.operators.models import forest_rows

SEED = 202310
TREES, DEPTH, STEP = 10, 4, 0.3


def boosted_probabilities(train: DataFrame, rows: DataFrame, features: list[str], label: str, classes: list[str]) -> DataFrame:
    """Add ``p_<n>``, the probability of each of the ``classes`` in their order, to ``rows``.

    Each tree is fitted to what those before it leave unexplained. Training rows with another
    label are ignored; a class without training rows has probability 0, and with a single
    class (or none) nothing is fitted. Probabilities are scaled to sum to 1. ``rows`` must not
    have columns named rawPrediction or probability.
    """
    known = forest_rows(train.where(F.col(label).isin(classes)).select(*features, label), [*features, label])
    vectors = VectorAssembler(inputCols=features, outputCol="__x", handleInvalid="keep")
    data = vectors.transform(known).select("__x", label).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        found = {r[label] for r in data.select(label).distinct().collect()}
        out = vectors.transform(rows)
        for n, name in enumerate(classes):
            if len(found) < 2 or name not in found:
                out = out.withColumn(f"__{n}", F.lit(1.0 if name in found or not found else 0.0))
                continue
            boosted = GBTClassifier(labelCol="__y", featuresCol="__x", predictionCol="__guess",
                                    maxIter=TREES, maxDepth=DEPTH, stepSize=STEP, seed=SEED)
            model = boosted.fit(data.withColumn("__y", (F.col(label) == name).cast("double")))
            out = model.transform(out).withColumn(f"__{n}", F.get(vector_to_array("probability"), 1)).drop(
                "__guess", "rawPrediction", "probability")
    finally:
        data.unpersist()
    total = sum(F.col(f"__{n}") for n in range(len(classes)))
    return out.select(*rows.columns, *[(F.col(f"__{n}") / total).alias(f"p_{n}") for n in range(len(classes))])
