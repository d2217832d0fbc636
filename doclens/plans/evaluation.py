"""Queries over stored prediction sets and raw one-vs-rest margins."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from doclens.operators import evaluation as EV
from doclens.plans.tables import read_table


def _sets(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "prediction_sets")


def collect_model_predictions(spark: SparkSession, base_dir: str) -> DataFrame:
    """model_order, model, doc_id, label, prediction of every set, in set order."""
    return EV.add_model_order(_sets(spark, base_dir)).select(
        "model_order", "model", "doc_id", "label", "prediction")


COLLECT_MODEL_PREDICTIONS_SQL = """
SELECT (dense_rank() OVER (ORDER BY set_no) - 1)::INT AS model_order, model, doc_id, label, prediction
FROM prediction_sets"""


def confusion_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """set_no, class, tp, fp, fn, precision, recall, f1, fpr per set and class."""
    return EV.confusion(_sets(spark, base_dir)).select(
        "set_no", "class", "tp", "fp", "fn", "precision", "recall", "f1", "fpr")


SQL_CONFUSION = """
s AS (SELECT set_no, label, prediction FROM prediction_sets),
n AS (SELECT set_no, count(*) AS n FROM s GROUP BY 1),
cls AS (SELECT DISTINCT set_no, label AS class FROM s UNION SELECT DISTINCT set_no, prediction FROM s),
c AS (SELECT cls.set_no, cls.class,
             count(*) FILTER (WHERE s.label = cls.class AND s.prediction = cls.class) AS tp,
             count(*) FILTER (WHERE s.prediction = cls.class AND s.label <> cls.class) AS fp,
             count(*) FILTER (WHERE s.label = cls.class AND s.prediction <> cls.class) AS fn
      FROM cls JOIN s USING (set_no) GROUP BY ALL),
m AS (SELECT set_no, class, tp, fp, fn, n,
             CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0 END AS precision,
             CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0 END AS recall,
             CASE WHEN n - tp - fn > 0 THEN fp / (n - tp - fn) ELSE 0 END AS fpr
      FROM c JOIN n USING (set_no)),
cm AS (SELECT *, CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0 END AS f1
       FROM m)
"""

CONFUSION_MATRIX_SQL = f"""WITH {SQL_CONFUSION}
SELECT set_no, class, tp::BIGINT AS tp, fp::BIGINT AS fp, fn::BIGINT AS fn, precision::DOUBLE AS precision,
       recall::DOUBLE AS recall, f1::DOUBLE AS f1, fpr::DOUBLE AS fpr FROM cm"""


def metrics_by_set(sets: DataFrame, digits: int | None = 3) -> DataFrame:
    names = sets.select("set_no", "model").distinct()
    return EV.metrics(sets, digits=digits).join(F.broadcast(names), "set_no").select(
        "set_no", "model", "accuracy", "weighted_fpr", "weighted_f1", "weighted_precision",
        "weighted_recall", "weighted_tpr")


def metrics_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per set: accuracy and weighted fpr, f1, precision, recall, tpr to 3 decimals."""
    return metrics_by_set(_sets(spark, base_dir))


_R3 = "floor(({x}) * 1000 + 0.5) / 1000"
METRICS_TABLE_SQL = f"""WITH {SQL_CONFUSION},
w AS (SELECT set_no, sum(tp) / any_value(n) AS acc,
             sum((tp + fn) / n * fpr) AS wfpr, sum((tp + fn) / n * f1) AS wf1,
             sum((tp + fn) / n * precision) AS wp, sum((tp + fn) / n * recall) AS wr FROM cm GROUP BY set_no)
SELECT set_no, (SELECT any_value(model) FROM prediction_sets p WHERE p.set_no = w.set_no) AS model,
       {_R3.format(x='acc')} AS accuracy, {_R3.format(x='wfpr')} AS weighted_fpr,
       {_R3.format(x='wf1')} AS weighted_f1, {_R3.format(x='wp')} AS weighted_precision,
       {_R3.format(x='wr')} AS weighted_recall, {_R3.format(x='wr')} AS weighted_tpr FROM w"""


def roc_from_predictions(spark: SparkSession, base_dir: str) -> DataFrame:
    """set_no, class, point, fpr, tpr of the binarized hard predictions."""
    return EV.hard_roc(_sets(spark, base_dir))


ROC_FROM_PREDICTIONS_SQL = f"""WITH {SQL_CONFUSION},
k AS (SELECT set_no, class, tp, fp, tp + fn AS pos, n - tp - fn AS neg, n FROM cm WHERE tp + fn > 0),
pts AS (
  SELECT set_no, class, 0 AS o, 0.0 AS fpr, 0.0 AS tpr FROM k
  UNION ALL SELECT set_no, class, 1, CASE WHEN neg > 0 THEN fp / neg ELSE 0 END, tp / pos FROM k WHERE tp + fp > 0
  UNION ALL SELECT set_no, class, 2, CASE WHEN neg > 0 THEN 1.0 ELSE 0 END, 1.0 FROM k WHERE n - tp - fp > 0
  UNION ALL SELECT set_no, class, 3, 1.0, 1.0 FROM k)
SELECT set_no, class, (row_number() OVER (PARTITION BY set_no, class ORDER BY o) - 1)::INT AS point,
       fpr::DOUBLE AS fpr, tpr::DOUBLE AS tpr FROM pts"""


def rmse(spark: SparkSession, base_dir: str) -> DataFrame:
    """set_no, model, rmse between predicted and true class index."""
    sets = _sets(spark, base_dir)
    err = F.pow(F.col("prediction") - F.col("label"), 2)
    return sets.groupBy("set_no").agg(F.first("model").alias("model"), F.sqrt(F.avg(err)).alias("rmse"))


RMSE_SQL = """SELECT set_no, any_value(model) AS model,
  sqrt(avg((prediction - label) * (prediction - label))) AS rmse FROM prediction_sets GROUP BY set_no"""


def score_curves(spark: SparkSession, base_dir: str) -> DataFrame:
    return EV.score_roc(EV.margin_scores(read_table(spark, base_dir, "svm_scores")), ["model", "class"])


def roc_from_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """model, class, point, fpr, tpr from the raw one-vs-rest margins."""
    return score_curves(spark, base_dir)


SQL_SCORE_CURVES = """
r AS (SELECT model, label, unnest(margins) AS score, unnest(range(len(margins)))::INT AS class FROM svm_scores),
c AS (SELECT model, class, score, count(*) FILTER (WHERE label = class) AS p,
             count(*) FILTER (WHERE label <> class) AS q FROM r GROUP BY ALL),
cur AS (SELECT model, class, row_number() OVER w AS point, sum(p) OVER w AS tp, sum(q) OVER w AS fp,
               sum(p) OVER g AS pp, sum(q) OVER g AS nn, count(*) OVER g AS k FROM c
        WINDOW w AS (PARTITION BY model, class ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
               g AS (PARTITION BY model, class)),
curves AS (
  SELECT model, class, point::INT AS point, (CASE WHEN nn > 0 THEN fp / nn ELSE 0 END)::DOUBLE AS fpr,
         (CASE WHEN pp > 0 THEN tp / pp ELSE 0 END)::DOUBLE AS tpr FROM cur
  UNION ALL SELECT DISTINCT model, class, 0, 0.0, 0.0 FROM cur
  UNION ALL SELECT DISTINCT model, class, (k + 1)::INT, 1.0, 1.0 FROM cur)
"""

ROC_FROM_SCORES_SQL = f"WITH {SQL_SCORE_CURVES} SELECT * FROM curves"


def roc_auc_per_class(spark: SparkSession, base_dir: str) -> DataFrame:
    """model, class, auc, positives of each per-class margin curve."""
    svm = read_table(spark, base_dir, "svm_scores")
    scores = EV.margin_scores(svm)
    areas = EV.auc(EV.score_roc(scores, ["model", "class"]), ["model", "class"])
    positives = scores.groupBy("model", "class").agg(F.sum(F.col("positive").cast("long")).alias("positives"))
    return positives.join(areas, ["model", "class"], "left").select(
        "model", "class", F.coalesce("auc", F.lit(0.0)).alias("auc"), "positives")


ROC_AUC_PER_CLASS_SQL = f"""WITH {SQL_SCORE_CURVES},
seg AS (SELECT model, class, (lead(fpr) OVER w - fpr) * (tpr + lead(tpr) OVER w) / 2 AS a FROM curves
        WINDOW w AS (PARTITION BY model, class ORDER BY point)),
pos AS (SELECT model, class, count(*) FILTER (WHERE label = class)::BIGINT AS positives FROM r GROUP BY ALL)
SELECT model, class, coalesce((SELECT sum(a) FROM seg WHERE seg.model = pos.model AND seg.class = pos.class), 0.0) AS auc,
       positives FROM pos"""


def roc_json(spark: SparkSession, base_dir: str) -> DataFrame:
    """model, json: each model's per-class curves named by section."""
    names = read_table(spark, base_dir, "section_codes")
    return EV.curves_json(score_curves(spark, base_dir), names, "model")


def evaluate_sets(sets: DataFrame, names: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The metrics table and the nested ROC JSON of hard predictions per set."""
    curves = EV.hard_roc(sets).withColumn("class", F.col("class").cast("int"))
    return metrics_by_set(sets), EV.curves_json(curves, names, "set_no")


def evaluate_prediction_sets(spark: SparkSession, base_dir: str) -> DataFrame:
    """The metrics table of every stored prediction set, in insertion order."""
    metrics, _ = evaluate_sets(_sets(spark, base_dir), read_table(spark, base_dir, "section_codes"))
    return metrics.orderBy("set_no")


EVALUATE_PREDICTION_SETS_SQL = METRICS_TABLE_SQL
