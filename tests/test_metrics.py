"""Ranking metrics: reference SQL, hand-computed values and Spark's own evaluator."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from riskloom.operators import metrics
from riskloom.plans import metric_jobs as J
from tests.oracle import assert_matches

CASES = [
    ("roc_auc", J.ROC_AUC_SQL),
    ("average_precision", J.AVERAGE_PRECISION_SQL),
    ("recall_curve", J.RECALL_CURVE_SQL),
    ("evaluate_scores", J.EVALUATE_SCORES_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_jobs_match_sql(spark, mid_dir, name, sql):
    assert_matches(getattr(J, name)(spark, mid_dir), mid_dir, sql)


def _f6(spark):
    rows = [(0.9, 1), (0.8, 0), (0.8, 1), (0.4, 1), (0.3, 0), (0.1, 0)]
    return spark.createDataFrame([("train", s, y) for s, y in rows], "flag string, score double, default int")


def test_hand_computed_metrics(spark):
    df = _f6(spark)
    auc = metrics.roc_auc(df).first()
    assert auc["auc"] == pytest.approx(0.833333, abs=1e-6)
    assert metrics.average_precision(df).first()["average_precision"] == pytest.approx(0.805556, abs=1e-6)
    curve = {r["threshold"]: r["recall"] for r in metrics.recall_curve(df).collect()}
    assert curve[0.9] == pytest.approx(1 / 3) and curve[0.8] == pytest.approx(2 / 3) and curve[None] == 0.0


def test_auc_equals_spark_evaluator_without_bins(spark, mid_dir):
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    scored = J.scored_dataset(spark, mid_dir).filter("flag = 'train'")
    ours = metrics.roc_auc(scored).first()["auc"]
    ev = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label", numBins=0)
    theirs = ev.evaluate(scored.select("score", F.col("default").cast("double").alias("label")))
    assert ours == pytest.approx(theirs, abs=1e-9)


def test_approx_auc_within_bound(spark, mid_dir):
    exact = {r["flag"]: r["auc"] for r in J.roc_auc(spark, mid_dir).collect()}
    approx = J.approx_roc_auc(spark, mid_dir).collect()
    assert approx
    for r in approx:
        assert abs(r["auc"] - exact[r["flag"]]) <= 0.002


def test_single_class_split_has_null_auc(spark):
    df = spark.createDataFrame([("val", 0.3, 0), ("val", 0.2, 0)], "flag string, score double, default int")
    assert metrics.roc_auc(df).first()["auc"] is None
    assert metrics.average_precision(df).first()["average_precision"] is None
    assert metrics.evaluate_scores(df).first()["curve_points"] == 0


def test_auc_of_packed_scores(spark):
    # Made-up scores of three series: many ties, a class that is absent, and tasks that see parts of a series.
    rng = np.random.default_rng(5)
    score = {0: rng.integers(0, 9, 600) / 8, 1: rng.random(600), 2: rng.random(600)}
    label = {0: rng.integers(0, 2, 600), 1: (rng.random(600) < 0.1).astype(int), 2: np.ones(600, int)}
    rows = [(s, float(x), int(y)) for s in score for x, y in zip(score[s], label[s])]
    want = {r["series"]: r["auc"] for r in metrics.roc_auc(spark.createDataFrame(rows, "series int, score double, default int"), group="series").collect()}
    assert want[2] is None
    for bounds in ((), (0.25, 0.5, 0.99)):
        parts = [metrics.pack_scores(s, score[s][i::3], label[s][i::3], bounds) for s in score for i in range(3)]
        assert all(len(part) <= 2 * (len(bounds) + 1) for part in parts)
        got = metrics.packed_auc(spark.createDataFrame(pd.concat(parts), metrics.PACKED_SCORES))
        assert got[2] is None and [got[0], got[1]] == pytest.approx([want[0], want[1]], abs=1e-12)
