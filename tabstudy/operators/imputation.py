"""Fill columns that are missing together, by regressions that take turns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabstudy.operators import models


def chained_fills(known: DataFrame, targets: list[str], features: list[str], rounds: int = 2) -> list[tuple[str, list[tuple[str, float]]]]:
    """Least-squares terms to fill ``targets`` with, in the order in which they apply.

    The first pass sees the features only; later ones also the other targets, filled so
    far. Each fit is one pass over the rows whose target is known. A target without a
    known value gets no terms and is no feature.
    """
    counts = known.agg(*[F.count(t).alias(t) for t in targets]).first()
    targets = [t for t in targets if counts[t]]
    steps: list[tuple[str, list[tuple[str, float]]]] = []
    for number in range(rounds if len(targets) > 1 else 1):
        filled = apply_fills(known, steps)
        for t in targets:
            others = [f"__{o}" for o in targets if o != t] if number else []
            terms = models.linear_terms(models.fit(models.LEAST_SQUARES, filled.where(F.col(t).isNotNull()), [*features, *others], t), [*features, *others])
            steps.append((t, terms))
    return steps


def apply_fills(rows: DataFrame, steps: list[tuple[str, list[tuple[str, float]]]]) -> DataFrame:
    """Add ``__<target>`` for each step's target: its known value, else the estimate, a whole number from 0."""
    for target, terms in steps:
        estimate = F.greatest(F.round(models.linear_prediction(terms)), F.lit(0.0)).cast("int")
        rows = rows.withColumn(f"__{target}", F.coalesce(F.col(target), estimate))
    return rows
