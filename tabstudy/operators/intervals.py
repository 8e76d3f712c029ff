"""Confidence intervals of metrics, by resampling the entities that the scored rows belong to."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Entities are dealt to this many buckets per group, and buckets are resampled. A bound is
# then off by about a hundredth of the interval, however many entities a group has.
BUCKETS = 4096
RESAMPLES = 2000
CELLS = ["tn", "fp", "fn", "tp"]

Metrics = Callable[[np.ndarray], dict[str, np.ndarray]]


def classification_metrics(sums: np.ndarray) -> dict[str, np.ndarray]:
    """Accuracy and support-weighted F1 from columns of tn, fp, fn and tp."""
    tn, fp, fn, tp = sums.T.astype(float)
    rows = np.maximum(tn + fp + fn + tp, 1)
    f1 = [np.divide(2 * hit * support, hit + hit + miss, out=np.zeros(len(sums)), where=hit > 0)
          for hit, miss, support in ((tn, fp + fn, tn + fp), (tp, fp + fn, tp + fn))]
    return {"accuracy": (tn + tp) / rows, "f1": (f1[0] + f1[1]) / rows}


def regression_metrics(sums: np.ndarray) -> dict[str, np.ndarray]:
    """RMSE from columns of squared errors and row counts."""
    return {"rmse": np.sqrt(sums[:, 0] / np.maximum(sums[:, 1], 1))}


def _intervals(scored: DataFrame, sums: list, metrics: Metrics, by: list[str], entity: str, share: float, seed: int) -> DataFrame:
    bucket = F.pmod(F.xxhash64(entity), F.lit(BUCKETS)).alias("bucket")
    dealt = scored.groupBy(*by, bucket).agg(*sums)
    names = [c for c in dealt.columns if c not in by and c != "bucket"]

    def resampled(group: pd.DataFrame) -> pd.DataFrame:
        values = group.sort_values("bucket")[names].to_numpy(float)
        rng, drawn = np.random.default_rng(seed), []
        for _ in range(0, RESAMPLES, 100):
            drawn.append(rng.multinomial(len(values), np.full(len(values), 1 / len(values)), 100) @ values)
        whole, parts = metrics(values.sum(axis=0, keepdims=True)), metrics(np.concatenate(drawn))
        tails = [(1 - share) / 2, (1 + share) / 2]
        # rounded, since sums of fractions depend on their order in the last places
        rows = [(*group[by].iloc[0], name, whole[name][0], *np.quantile(parts[name], tails).round(9)) for name in whole]
        return pd.DataFrame(rows, columns=[*by, "metric", "value", "low", "high"])

    keys = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in dealt.schema if f.name in by)
    return dealt.groupBy(*by).applyInPandas(resampled, f"{keys}, metric string, value double, low double, high double")


def classification_intervals(scored: DataFrame, by: list[str], entity: str, label: str = "label", prediction: str = "prediction",
                             share: float = 0.95, seed: int = 202310) -> DataFrame:
    """(by..., metric, value, low, high) for accuracy and weighted F1 of 0/1 labels.

    A resample draws entities with replacement, each with all its rows, so rows of one
    entity don't pass for independent evidence. Bounds depend on the rows only.
    """
    cells = [F.count_if((F.col(label) == y) & (F.col(prediction) == p)).alias(c) for c, (y, p) in zip(CELLS, ((0, 0), (0, 1), (1, 0), (1, 1)))]
    return _intervals(scored, cells, classification_metrics, by, entity, share, seed)


def regression_intervals(scored: DataFrame, by: list[str], entity: str, label: str = "label", prediction: str = "prediction",
                         share: float = 0.95, seed: int = 202310) -> DataFrame:
    """As ``classification_intervals``, for the root mean squared error."""
    error = F.col(label) - F.col(prediction)
    return _intervals(scored, [F.sum(error * error).alias("squares"), F.count(F.lit(1)).alias("rows")],
                      regression_metrics, by, entity, share, seed)
