"""Evaluation jobs on the modelling table with a fixed arithmetic risk score.

The stand-in score, (900 - credit_score) / 600 on 300-850 and 0.5 otherwise,
makes the metric jobs independent of any fitted model, so their results are
exact and can be restated in SQL (``*_SQL`` constants, DuckDB dialect).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators import metrics
from riskloom.plans.split_jobs import MODEL_DATASET_SQL, model_dataset
from riskloom.schemas import FLAG, LABEL


def scored_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    ds = model_dataset(spark, data_dir)
    return ds.select(FLAG, LABEL, metrics.stand_in_score().alias("score"))


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.roc_auc(scored_dataset(spark, data_dir))


def average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.average_precision(scored_dataset(spark, data_dir))


def recall_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.recall_curve(scored_dataset(spark, data_dir))


def evaluate_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.evaluate_scores(scored_dataset(spark, data_dir))


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.approx_roc_auc(scored_dataset(spark, data_dir))


# ---------------------------------------------------------------- reference SQL

_GROUPS_SQL = f"""
WITH s AS (SELECT flag, "default" AS y,
                  CASE WHEN credit_score BETWEEN 300 AND 850 THEN (900.0 - credit_score) / 600.0 ELSE 0.5 END AS score
           FROM ({MODEL_DATASET_SQL}) d),
g AS (SELECT flag, score, sum(y) AS pos, sum(1 - y) AS neg FROM s GROUP BY flag, score),
c AS (SELECT *, sum(pos) OVER (PARTITION BY flag ORDER BY score DESC) AS tp,
                sum(neg) OVER (PARTITION BY flag ORDER BY score DESC) AS fp,
                sum(pos) OVER (PARTITION BY flag) AS p, sum(neg) OVER (PARTITION BY flag) AS n FROM g)
"""

ROC_AUC_SQL = _GROUPS_SQL + """
SELECT flag, max(p)::BIGINT AS positives, max(n)::BIGINT AS negatives,
       CASE WHEN max(p) > 0 AND max(n) > 0 THEN sum(neg * (tp - pos / 2.0)) / (max(p)::DOUBLE * max(n)) END AS auc
FROM c GROUP BY flag
"""

AVERAGE_PRECISION_SQL = _GROUPS_SQL + """
SELECT flag, CASE WHEN max(p) > 0 THEN sum(pos / p::DOUBLE * tp / (tp + fp)) END AS average_precision
FROM c GROUP BY flag
"""

RECALL_CURVE_SQL = _GROUPS_SQL + """
SELECT flag, score::DOUBLE AS threshold, tp / p::DOUBLE AS recall, tp / (tp + fp)::DOUBLE AS precision
FROM c WHERE p > 0
UNION ALL
SELECT DISTINCT flag, NULL::DOUBLE AS threshold, 0.0 AS recall, 1.0 AS precision FROM c WHERE p > 0
"""

EVALUATE_SCORES_SQL = _GROUPS_SQL + """
SELECT flag, sum(pos + neg)::BIGINT AS rows,
       CASE WHEN max(p) > 0 AND max(n) > 0 THEN sum(neg * (tp - pos / 2.0)) / (max(p)::DOUBLE * max(n)) END AS auc,
       CASE WHEN max(p) > 0 THEN sum(pos / p::DOUBLE * tp / (tp + fp)) END AS average_precision,
       (CASE WHEN max(p) > 0 THEN count(*) + 1 ELSE 0 END)::BIGINT AS curve_points
FROM c GROUP BY flag
"""
