"""Model fitting and scoring with Spark MLlib.

Each model is an assemble -> (optional scale) -> estimator pipeline. Iterative learners
make one distributed pass per iteration, so the training rows are persisted for the fit
and released afterwards. Scored rows come back as plain columns (label, prediction,
probability of class 1), never as vectors.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel, Transformer
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, StandardScalerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabstudy.operators.forest import ForestClassifier

FOREST_SEED = 202310
DRAW_COLUMN = "__draw"
# Boosted trees and clusters are fitted to about this many rows at most, chosen by a hash of the row.
# Their cost then stops growing with the table; scoring always covers every row.
FOREST_ROWS = 1_000_000
# Partitions of those rows: each sends a histogram per tree node, and bagging goes by partition.
FOREST_PARTITIONS = 16


@dataclass(frozen=True)
class ModelSetting:
    """One model configuration, as a row of a settings table."""

    setting_id: int
    model: str
    family: str
    max_iter: int | None = None
    reg_param: float | None = None
    l1_ratio: float | None = None
    num_trees: int | None = None
    max_depth: int | None = None
    max_bins: int | None = None
    scaled: bool = False
    folds: int | None = None

    @classmethod
    def from_row(cls, row) -> "ModelSetting":
        d = row.asDict()
        return cls(**{k: d.get(k) for k in cls.__dataclass_fields__ if k in d})


# The study's hand-set presets, as (max_iter, reg, l1) or (trees, depth, bins).
LOGISTIC = ModelSetting(0, "logistic", "logistic", max_iter=20, reg_param=0.0, l1_ratio=0.0)
LOGISTIC_L2 = ModelSetting(0, "logistic_l2", "logistic", max_iter=10, reg_param=0.1, l1_ratio=0.0)
FOREST = ModelSetting(0, "forest", "forest", num_trees=100, max_depth=10, max_bins=10000)
FOREST_LARGE = ModelSetting(0, "forest_large", "forest", num_trees=150, max_depth=10, max_bins=10000)
LEAST_SQUARES = ModelSetting(0, "least_squares", "linear", max_iter=20, reg_param=0.0, l1_ratio=0.0)
ELASTIC_NET = ModelSetting(0, "elastic_net", "linear", max_iter=10, reg_param=0.1, l1_ratio=0.2)


class FeatureArray(Transformer):
    """Adds the array ``features``, standardised if a scaler is given; rows that miss a feature are left out.

    A forest takes it instead of a vector, as built-in expressions make it many times faster.
    """

    def __init__(self, names: list[str], scaler: StandardScalerModel | None = None):
        super().__init__()
        self.names = names
        self.means = scaler.mean.toArray().tolist() if scaler else [0.0] * len(names)
        self.scales = [1 / s if s else 0.0 for s in scaler.std.toArray().tolist()] if scaler else [1.0] * len(names)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        values = [(F.col(c).cast("double") - m) * s for c, m, s in zip(self.names, self.means, self.scales)]
        return dataset.na.drop(subset=self.names).withColumn("features", F.array(*values))


def estimator_for(setting: ModelSetting, label: str, features_col: str = "features"):
    if setting.family == "logistic":
        return LogisticRegression(
            labelCol=label, featuresCol=features_col, maxIter=int(setting.max_iter or 100),
            regParam=float(setting.reg_param or 0.0), elasticNetParam=float(setting.l1_ratio or 0.0),
            family="binomial",
        )
    if setting.family == "forest":
        return ForestClassifier(
            label, features_col, trees=int(setting.num_trees or 20), depth=int(setting.max_depth or 5),
            max_bins=int(setting.max_bins or 32), seed=FOREST_SEED, draw_col=DRAW_COLUMN,
        )
    if setting.family == "linear":
        return LinearRegression(
            labelCol=label, featuresCol=features_col, maxIter=int(setting.max_iter or 100),
            regParam=float(setting.reg_param or 0.0), elasticNetParam=float(setting.l1_ratio or 0.0),
        )
    raise ValueError(f"unknown model family {setting.family!r}")


def build_pipeline(setting: ModelSetting, features: list[str], label: str) -> Pipeline:
    """Assemble the feature columns, standardise them if the setting says so, then fit."""
    stages, col = vector_stages(setting, features)
    return Pipeline(stages=[*stages, estimator_for(setting, label, col)])


def vector_stages(setting: ModelSetting, features: list[str]) -> tuple[list, str]:
    """The stages before the estimator, and the column that they end in."""
    assembler = VectorAssembler(inputCols=features, outputCol="features", handleInvalid="skip")
    if not setting.scaled:
        return [assembler], "features"
    scaler = StandardScaler(inputCol="features", outputCol="scaled_features", withMean=True, withStd=True)
    return [assembler, scaler], "scaled_features"


def fit_forest(setting: ModelSetting, rows: DataFrame, features: list[str], label: str) -> PipelineModel:
    scaler = Pipeline(stages=vector_stages(setting, features)[0]).fit(rows).stages[-1] if setting.scaled else None
    values = FeatureArray(features, scaler)
    return PipelineModel([values, estimator_for(setting, label).fit(values.transform(rows))])


def fit(setting: ModelSetting, train: DataFrame, features: list[str], label: str,
        cache: bool = True) -> PipelineModel:
    """Fit on persisted training rows.

    Rows the caller already cached stay cached; otherwise they are cached for the fit and
    released once the model exists. With ``cache=False`` nothing is cached here: for rows
    that are a filter of a cached table, such as the folds of a search.
    """
    owned = cache and train.storageLevel == StorageLevel.NONE
    data = train.persist(StorageLevel.MEMORY_AND_DISK) if owned else train
    # A forest draws rows by a hash of all their columns.
    rows = data.withColumn(DRAW_COLUMN, F.xxhash64(*data.columns)) if setting.family == "forest" else data
    try:
        if setting.family == "forest":
            return fit_forest(setting, rows, features, label)
        return build_pipeline(setting, features, label).fit(rows)
    finally:
        if owned:
            data.unpersist()


def forest_rows(train: DataFrame, cols: list[str], most: int = FOREST_ROWS) -> DataFrame:
    """The rows that boosted trees or clusters are fitted to, dealt and ordered by their values.

    MLlib draws rows by partition and position, so without this a model would depend on how
    the table happens to be stored.
    """
    keys = [c for c in train.columns if c not in cols]
    share = min(1.0, most / max(1, train.count()))
    kept = train if share == 1.0 else train.where(F.pmod(F.xxhash64(*keys, *cols), F.lit(1_000_000)) < share * 1_000_000)
    return kept.repartition(FOREST_PARTITIONS, *keys, *cols).sortWithinPartitions(*keys, *cols)


def score_classifier(model: PipelineModel, rows: DataFrame, keep: list[str], label: str) -> DataFrame:
    """(keep..., label, prediction, probability_open); prediction is 1.0 exactly when p > 0.5."""
    out = model.transform(rows)
    p = F.get(vector_to_array(F.col("probability")), 1)
    return out.select(
        *keep,
        F.col(label).cast("double").alias("label"),
        F.when(p > 0.5, F.lit(1.0)).otherwise(F.lit(0.0)).alias("prediction"),
        p.alias("probability_open"),
    )


def score_regressor(model: PipelineModel, rows: DataFrame, keep: list[str], label: str) -> DataFrame:
    out = model.transform(rows)
    return out.select(*keep, F.col(label).cast("double").alias("label"), F.col("prediction"))


def feature_importances(model: PipelineModel, features: list[str]) -> list[tuple[int, str, float]]:
    """(position, feature, importance) of a fitted forest: each tree's impurity drops weighted by
    rows, as shares of the tree, averaged over the trees. All are 0 if no tree splits."""
    shares = model.stages[-1].featureImportances.toArray()
    return [(i, f, float(v)) for i, (f, v) in enumerate(zip(features, shares))]


def linear_terms(model: PipelineModel, features: list[str]) -> list[tuple[str, float]]:
    """('intercept', b0) then (feature, coefficient) in original units of the assembled input."""
    lin = model.stages[-1]
    coefs = list(lin.coefficients.toArray())
    intercept = float(lin.intercept)
    if len(model.stages) > 2:  # a scaler stage: map back to original units
        scaler = model.stages[1]
        means = scaler.mean.toArray()
        stds = scaler.std.toArray()
        orig = [c / s if s else 0.0 for c, s in zip(coefs, stds)]
        intercept -= sum(o * m for o, m in zip(orig, means))
        coefs = orig
    return [("intercept", intercept)] + [(f, float(c)) for f, c in zip(features, coefs)]


def linear_prediction(terms: list[tuple[str, float]]):
    """intercept + sum(coefficient * value) as a built-in expression (no vector, no UDF)."""
    intercept = dict(terms)["intercept"]
    expr = F.lit(intercept)
    for name, coef in terms:
        if name != "intercept":
            expr = expr + F.lit(coef) * F.col(name).cast("double")
    return expr
