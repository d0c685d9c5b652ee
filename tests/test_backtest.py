"""The year-by-year test of the model: what it may know, and its sizes."""

from __future__ import annotations

from pyspark.sql import functions as F

from riskloom.operators.labels import label_loans, labels_known_by
from riskloom.sources.tables import label_inputs


def test_labels_known_by_a_year_ignore_later_rows(spark, small_dir):
    perf = label_inputs(spark, small_dir)
    got = labels_known_by(perf, [2016, 2020, 10_000]).cache()
    for year in (2016, 2020, 10_000):
        known = got.filter(F.col("known_by") == year).drop("known_by")
        expected = label_loans(perf.filter(F.col("monthly_reporting_period") < year * 100 + 1))
        assert known.exceptAll(expected).count() == 0 and expected.exceptAll(known).count() == 0
