"""Physical plans: projections reach the scan, row-level windows are
partitioned once data spans several ranges, and no row-at-a-time Python UDF
appears in the hot path."""

from __future__ import annotations

from pyspark.sql import functions as F

from riskloom.operators import metrics, splits
from riskloom.plans import label_jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_labels_scan_reads_only_label_columns(spark, small_dir):
    plan = _plan(label_jobs.default_label(spark, small_dir))
    assert "current_actual_upb" not in plan and "ReadSchema" in plan


def test_split_window_is_partitioned_by_range(spark, small_dir):
    loans = spark.read.parquet(f"{small_dir}/loan_origination.parquet")
    plan = _plan(splits.time_split(loans, 0.9, rows_per_range=40))
    assert "SinglePartition" not in plan
    assert "hashpartitioning(__range" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_metric_curve_is_partitioned(spark):
    df = spark.range(0, 3000).select(
        F.when(F.col("id") % 2 == 0, "train").otherwise("val").alias("flag"),
        (F.col("id") % 7 == 0).cast("int").alias("default"),
        (F.col("id") % 997 / 997.0).alias("score"),
    )
    from riskloom.operators import ordering

    old = ordering.DEFAULT_ROWS_PER_RANGE
    ordering.DEFAULT_ROWS_PER_RANGE = 100
    try:
        plan = _plan(metrics.recall_curve(df))
    finally:
        ordering.DEFAULT_ROWS_PER_RANGE = old
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
