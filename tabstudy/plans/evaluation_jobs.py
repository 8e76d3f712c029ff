"""Evaluation jobs over scored hold-out rows, per run and model setting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabstudy.operators import intervals, metrics
from tabstudy.operators.calibration import isotonic
from tabstudy.sources.tables import read_table
from tabstudy.storage import job_folder, read_latest, write_version

GROUP = ["run_id", "setting_id"]


def _types(spark, folder) -> DataFrame:
    return read_table(spark, folder, "type_predictions")


def _trophies(spark, folder) -> DataFrame:
    return read_table(spark, folder, "trophy_predictions")


def type_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Share of scored clan-type rows predicted correctly, per run and setting."""
    return metrics.accuracy(_types(spark, folder), by=GROUP)


ACCURACY_SQL = ("SELECT run_id, setting_id, count(*) FILTER (WHERE prediction = label) / count(*) AS accuracy "
                "FROM type_predictions GROUP BY run_id, setting_id")


def type_weighted_f1(spark: SparkSession, folder: str) -> DataFrame:
    """Support-weighted F1 per run and setting."""
    return metrics.weighted_f1(_types(spark, folder), by=GROUP)


_CLASS_STATS = """WITH cm AS (SELECT run_id, setting_id, label, prediction, count(*) AS n FROM type_predictions GROUP BY ALL),
s AS (SELECT run_id, setting_id, label AS c, sum(n) AS s, sum(n) FILTER (WHERE label = prediction) AS t FROM cm GROUP BY ALL),
p AS (SELECT run_id, setting_id, prediction AS c, sum(n) AS p FROM cm GROUP BY ALL),
j AS (SELECT s.*, coalesce(p.p, 0) AS p FROM s LEFT JOIN p USING (run_id, setting_id, c))"""

WEIGHTED_F1_SQL = _CLASS_STATS + """
SELECT run_id, setting_id, sum(CASE WHEN t > 0 THEN 2.0 * t * s / (s + p) ELSE 0 END) / sum(s) AS f1 FROM j GROUP BY ALL"""


def type_weighted_recall(spark: SparkSession, folder: str) -> DataFrame:
    """Support-weighted recall per run and setting (equal to the accuracy)."""
    return metrics.weighted_recall(_types(spark, folder), by=GROUP)


WEIGHTED_RECALL_SQL = _CLASS_STATS + """
SELECT run_id, setting_id, sum(coalesce(t, 0)) / sum(s) AS weighted_recall FROM j GROUP BY ALL"""


def type_confusion_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Row count per occurring (label, prediction) pair, per run and setting."""
    return metrics.confusion_matrix(_types(spark, folder), by=GROUP)


CONFUSION_MATRIX_SQL = ("SELECT run_id, setting_id, label, prediction, count(*) AS n FROM type_predictions "
                        "GROUP BY run_id, setting_id, label, prediction")


def type_confusion_counts(spark: SparkSession, folder: str) -> DataFrame:
    """TN, FP, FN, TP with class 1 positive, per run and setting; absent cells are 0."""
    return metrics.confusion_counts(_types(spark, folder), by=GROUP)


CONFUSION_COUNTS_SQL = """SELECT run_id, setting_id,
count(*) FILTER (WHERE label = 0 AND prediction = 0) AS tn, count(*) FILTER (WHERE label = 0 AND prediction = 1) AS fp,
count(*) FILTER (WHERE label = 1 AND prediction = 0) AS fn, count(*) FILTER (WHERE label = 1 AND prediction = 1) AS tp
FROM type_predictions GROUP BY run_id, setting_id"""


def trophy_rmse(spark: SparkSession, folder: str) -> DataFrame:
    """Root mean squared error of scored trophy rows, per run and setting."""
    return metrics.rmse(_trophies(spark, folder), label="actual", by=GROUP)


RMSE_SQL = ("SELECT run_id, setting_id, sqrt(avg((actual - prediction) * (actual - prediction))) AS rmse "
            "FROM trophy_predictions GROUP BY run_id, setting_id")


def scored_model_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Every metric of every scored run and setting in one long table, with the model name.

    Classification metrics come from one confusion aggregate, RMSE from one aggregate; the
    settings table joins last, onto a few rows per run and setting.
    """
    cls = metrics.classification_report(_types(spark, folder), by=GROUP)
    reg = metrics.regression_report(_trophies(spark, folder), label="actual", by=GROUP)
    settings = read_table(spark, folder, "model_settings").select("setting_id", "model")
    return cls.unionByName(reg).join(settings, "setting_id", "left").select(
        "run_id", "setting_id", "model", "metric", "value"
    )


MODEL_COMPARISON_SQL = _CLASS_STATS + """,
rates AS (SELECT run_id, setting_id, sum(coalesce(t, 0)) / sum(s) AS accuracy,
  sum(CASE WHEN t > 0 THEN 2.0 * t * s / (s + p) ELSE 0 END) / sum(s) AS f1 FROM j GROUP BY ALL),
cc AS (SELECT run_id, setting_id,
  count(*) FILTER (WHERE label = 0 AND prediction = 0) AS tn, count(*) FILTER (WHERE label = 0 AND prediction = 1) AS fp,
  count(*) FILTER (WHERE label = 1 AND prediction = 0) AS fn, count(*) FILTER (WHERE label = 1 AND prediction = 1) AS tp
  FROM type_predictions GROUP BY ALL),
longm AS (
  SELECT run_id, setting_id, 'accuracy' AS metric, accuracy AS value FROM rates
  UNION ALL SELECT run_id, setting_id, 'f1', f1 FROM rates
  UNION ALL SELECT run_id, setting_id, 'weighted_recall', accuracy FROM rates
  UNION ALL SELECT run_id, setting_id, 'tn', tn FROM cc
  UNION ALL SELECT run_id, setting_id, 'fp', fp FROM cc
  UNION ALL SELECT run_id, setting_id, 'fn', fn FROM cc
  UNION ALL SELECT run_id, setting_id, 'tp', tp FROM cc
  UNION ALL SELECT run_id, setting_id, 'rmse', sqrt(avg((actual - prediction) * (actual - prediction))) FROM trophy_predictions GROUP BY ALL)
SELECT l.run_id, l.setting_id, m.model, l.metric, CAST(l.value AS DOUBLE) AS value
FROM longm l LEFT JOIN model_settings m USING (setting_id)"""


def type_area_under_roc(spark: SparkSession, folder: str) -> DataFrame:
    """Area under the ROC curve per run and setting: how well the probabilities rank, at any cut-off."""
    return metrics.area_under_roc(_types(spark, folder), "probability_open", by=GROUP)


AREA_UNDER_ROC_SQL = """WITH known AS (SELECT run_id, setting_id, label, probability_open AS p FROM type_predictions
  WHERE label IN (0, 1) AND probability_open IS NOT NULL AND NOT isnan(probability_open)),
ranked AS (SELECT *, rank() OVER w + (count(*) OVER (PARTITION BY run_id, setting_id, p) - 1) / 2.0 AS r
  FROM known WINDOW w AS (PARTITION BY run_id, setting_id ORDER BY p)),
sums AS (SELECT run_id, setting_id, sum(r) FILTER (WHERE label = 1) AS r, count(*) FILTER (WHERE label = 1) AS pos,
  count(*) FILTER (WHERE label = 0) AS neg FROM ranked GROUP BY ALL)
SELECT g.run_id, g.setting_id, CASE WHEN pos > 0 AND neg > 0 THEN (r - pos * (pos + 1) / 2.0) / (CAST(pos AS DOUBLE) * neg) END AS auc
FROM (SELECT DISTINCT run_id, setting_id FROM type_predictions) g LEFT JOIN sums s
ON g.run_id = s.run_id AND g.setting_id = s.setting_id"""


def type_calibrated_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """The share of open clans that each score of a model stands for, stored to calibrate later scores."""
    table = job_folder(spark, "calibrated_type_probabilities", folder)
    write_version(isotonic(_types(spark, folder), "probability_open", "label", GROUP), table)
    return read_latest(spark, table)


def metric_confidence_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """A 95% interval around each model's accuracy, weighted F1 and RMSE, by resampling clans."""
    types = intervals.classification_intervals(_types(spark, folder), GROUP, "clan_tag")
    return types.union(intervals.regression_intervals(_trophies(spark, folder), GROUP, "clan_tag", label="actual"))
