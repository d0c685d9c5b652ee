"""Portfolio reports on hand-computed cases (made-up loans)."""

from __future__ import annotations

from riskloom.plans import delivery_jobs, reports
from riskloom.sources.tables import performance, performance_lines

PANEL = (
    "loan_sequence_number string, monthly_reporting_period int, current_loan_delinquency_status string, "
    "zero_balance_code int, loan_age int, actual_loss double, zero_balance_removal_upb double"
)


def test_restated_months_compare_as_numbers(spark):
    rows = [("a", 202001, "0", None, 1, None, None), ("a", 202002, "2", None, 2, None, None), ("a", 202002, "10", None, 2, None, None)]
    got = [tuple(r) for r in reports.delinquency_roll_rates(spark.createDataFrame(rows, PANEL)).collect()]
    assert got == [("current", "90+", 1, 1.0)]


def test_a_status_too_long_for_a_number_is_very_late(spark):
    rows = [("a", 202001, "0", None, 1, None, None), ("a", 202002, "123456789012", None, 2, None, None)]
    got = [tuple(r) for r in reports.delinquency_roll_rates(spark.createDataFrame(rows, PANEL)).collect()]
    assert got == [("current", "90+", 1, 1.0)]


def test_vintage_curve_has_every_age(spark):
    rows = [("a", 202001, "9", None, 1, None, None), ("b", 202004, "0", None, 3, None, None)]
    loans = spark.createDataFrame([("a", 201912), ("b", 201901)], "loan_sequence_number string, first_payment_date int")
    curve = reports.vintage_default_curves(loans, spark.createDataFrame(rows, PANEL)).orderBy("loan_age").collect()
    assert [(r["loan_age"], r["new_defaults"], r["cumulative_default_rate"]) for r in curve] == [(0, 0, 0.0), (1, 1, 0.5), (2, 0, 0.5), (3, 0, 0.5)]


def test_restated_loss_keeps_the_larger_and_skips_nan(spark):
    rows = [("a", 202001, "RA", 9, 9, loss, 100.0) for loss in (-10.0, -40.0, float("nan"))]
    loans = spark.createDataFrame([("a", "NY")], "loan_sequence_number string, property_state string")
    got = reports.loss_severity_by_state(loans, spark.createDataFrame(rows, PANEL)).collect()
    assert [tuple(r) for r in got] == [("NY", 1, 40.0, 100.0, 0.4)]


def test_a_repeated_delivery_is_quarantined_once(spark, small_dir, tmp_path):
    root = str(tmp_path / "table")
    sizes = []
    for _ in range(2):
        delivery_jobs.ingest_performance(spark, root, performance(spark, small_dir), performance_lines(spark, small_dir))
        sizes.append(spark.read.parquet(f"{root}/_quarantine").count())
    assert sizes[0] == sizes[1] > 0


def test_a_delivery_job_applies_each_file_once(spark, small_dir):
    first, again = (delivery_jobs.ingest_performance_delivery(spark, small_dir).inputFiles() for _ in range(2))
    assert sorted(first) == sorted(again)
