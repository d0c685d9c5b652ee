"""Splits and the modelling table: reference SQL, properties, hand-computed cases."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from riskloom.operators import splits
from riskloom.operators.ordering import number_rows, running_sums
from riskloom.plans import split_jobs as J
from tests.oracle import assert_matches

CASES = [
    ("recent_holdout", J.RECENT_HOLDOUT_SQL),
    ("time_split", J.TIME_SPLIT_SQL),
    ("time_split_three_way", J.TIME_SPLIT_THREE_WAY_SQL),
    ("aged_window_split", J.AGED_WINDOW_SPLIT_SQL),
    ("build_model_dataset", J.BUILD_MODEL_DATASET_SQL),
    ("split_sizes", J.SPLIT_SIZES_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_jobs_match_sql(spark, small_dir, name, sql):
    assert_matches(getattr(J, name)(spark, small_dir), small_dir, sql)


def _loans(spark, n, month=201501):
    return spark.createDataFrame(
        [(f"K{i:02d}", month) for i in range(1, n + 1)], "loan_sequence_number string, first_payment_date int"
    )


def test_hand_computed_splits(spark):
    flags = {r[0]: r[2] for r in splits.time_split(_loans(spark, 10), 0.9).collect()}
    assert [flags[f"K{i:02d}"] for i in range(1, 11)] == ["train"] * 9 + ["val"]
    three = {r[0]: r[2] for r in splits.time_split_three_way(_loans(spark, 10)).collect()}
    assert [three[f"K{i:02d}"] for i in range(1, 11)] == ["train"] * 8 + ["test", "val"]


def test_row_numbers_exact_with_many_ranges(spark):
    df = spark.range(0, 5000).select(
        (F.col("id") % 7).cast("int").alias("first_payment_date"),
        F.format_string("L%05d", "id").alias("loan_sequence_number"),
    )
    got = number_rows(df, [("first_payment_date", True), ("loan_sequence_number", True)], "rn", rows_per_range=300)
    rows = sorted(got.collect(), key=lambda r: (r[0], r[1]))
    assert [r["rn"] for r in rows] == list(range(1, 5001))


def test_grouped_running_sums_descending(spark):
    df = spark.createDataFrame(
        [("a", 0.9, 1), ("a", 0.5, 2), ("a", 0.1, 3), ("b", 0.7, 5), ("b", 0.2, 1)],
        "g string, s double, v int",
    )
    out = {(r["g"], r["s"]): r["c"] for r in running_sums(df, [("g", True), ("s", False)], {"c": F.col("v")}, ["g"], rows_per_range=2).collect()}
    assert out == {("a", 0.9): 1, ("a", 0.5): 3, ("a", 0.1): 6, ("b", 0.7): 5, ("b", 0.2): 6}


def test_random_split_sizes_and_partition_independence(spark):
    df = _loans(spark, 37)
    a = splits.random_split(df, 0.8, seed=7)
    assert a.filter("flag = 'test'").count() == math.ceil(0.2 * 37)
    b = splits.random_split(df.repartition(5, F.rand(1)), 0.8, seed=7)
    assert sorted(a.collect()) == sorted(b.collect())


def test_model_dataset_splits_disjoint_and_complete(spark, small_dir):
    ds = J.model_dataset(spark, small_dir)
    assert ds.count() == ds.select("loan_sequence_number").distinct().count()
    assert set(r[0] for r in ds.select("flag").distinct().collect()) <= {"train", "val", "test"}
