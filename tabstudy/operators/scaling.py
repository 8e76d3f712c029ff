"""Standardisation with the training mean and sample deviation.

The statistics of all features come from one aggregate pass; two numbers per feature go
back into the plan as literals, so scaling is a projection with no join.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ScalerStats:
    features: list[str]
    means: list[float | None]
    stds: list[float | None]

    def to_rows(self) -> list[tuple]:
        return [(i, f, m, s) for i, (f, m, s) in enumerate(zip(self.features, self.means, self.stds))]


def fit_scaler(df: DataFrame, features: list[str]) -> ScalerStats:
    """Mean and sample standard deviation (divisor n - 1) of each feature, in one pass."""
    aggs = []
    for c in features:
        aggs.append(F.avg(F.col(c).cast("double")).alias(f"m_{c}"))
        aggs.append(F.stddev_samp(F.col(c).cast("double")).alias(f"s_{c}"))
    row = df.agg(*aggs).first()
    return ScalerStats(features, [row[f"m_{c}"] for c in features], [row[f"s_{c}"] for c in features])


def scaled_value(c: str, mean: float | None, std: float | None, with_mean: bool = True,
                 with_std: bool = True) -> Column:
    """(x - mean) / std; 0 when the deviation is 0 or undefined (one row).

    ``with_mean=False`` skips centring and ``with_std=False`` skips the division.
    """
    x = F.col(c).cast("double")
    if with_mean:
        if mean is None:
            return F.lit(None).cast("double")
        x = x - F.lit(mean)
    if not with_std:
        return x
    if std is None or std == 0.0:
        return F.when(x.isNotNull(), F.lit(0.0))
    return x / F.lit(std)


def scaled_array(stats: ScalerStats, name: str = "scaled", with_mean: bool = True, with_std: bool = True) -> Column:
    return F.array(*[scaled_value(c, m, s, with_mean, with_std)
                     for c, m, s in zip(stats.features, stats.means, stats.stds)]).alias(name)


def standard_scale(df: DataFrame, features: list[str], keep: list[str], name: str = "scaled",
                   stats: ScalerStats | None = None, with_mean: bool = True, with_std: bool = True) -> DataFrame:
    """(keep..., scaled array) with statistics fitted on ``df`` unless given."""
    stats = stats or fit_scaler(df, features)
    return df.select(*keep, scaled_array(stats, name, with_mean, with_std))


def scaler_statistics(df: DataFrame, features: list[str]) -> DataFrame:
    stats = fit_scaler(df, features)
    return df.sparkSession.createDataFrame(
        stats.to_rows(), "position int, feature string, mean double, std double"
    )
