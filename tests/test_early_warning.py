"""Early warnings and expected losses: what they may know, and sums over made-up loans."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from riskloom.operators import early_warning as E
from riskloom.plans import history_jobs
from riskloom.sources.tables import performance
from tests.oracle import duck


def test_scored_loans_and_outcomes(spark, mid_dir):
    got = history_jobs.early_warning_scores(spark, mid_dir).cache()
    event = "(current_loan_delinquency_status IS NULL OR current_loan_delinquency_status NOT IN ('XX','0','1','2','R','   ') OR coalesce(zero_balance_code IN (3,6,9), false))"
    _, expected = duck(mid_dir, f"""
        WITH t AS (SELECT max(monthly_reporting_period) AS latest FROM loan_performance),
        p AS (SELECT *, {event} AS event FROM loan_performance SEMI JOIN loan_origination USING (loan_sequence_number)),
        s AS (SELECT as_of, loan_sequence_number FROM p, (SELECT latest AS as_of FROM t UNION ALL SELECT latest - 100 FROM t)
              WHERE monthly_reporting_period = as_of GROUP BY ALL HAVING NOT bool_or(event OR zero_balance_code IS NOT NULL))
        SELECT as_of, loan_sequence_number, CASE WHEN as_of < latest THEN (SELECT count(*) FROM p
            WHERE p.loan_sequence_number = s.loan_sequence_number AND event AND monthly_reporting_period > as_of)::bool::int END
        FROM s, t""")
    assert {tuple(r)[:3] for r in got.collect()} == set(expected)
    assert got.filter("score is null or score < 0 or score > 1").count() == 0
    late = F.trim("current_loan_delinquency_status").isin("1", "2").alias("late")
    status = performance(spark, mid_dir).select("loan_sequence_number", F.col("monthly_reporting_period").alias("as_of_month"), late)
    by_status = got.join(status, ["as_of_month", "loan_sequence_number"]).groupBy("late").agg(F.avg("score").alias("score"))
    mean = {r["late"]: r["score"] for r in by_status.collect()}
    assert mean[True] > 5 * mean[False]  # most loans that are late default soon


def loan(key):
    return (key, 202001, 3.5, 360, *[1] * 7)


@pytest.fixture(scope="module")
def made_up(spark):
    """Loans in which one default cost 40 of 200, and one more default closed without amounts."""
    nan = float("nan")
    perf = [
        ("a", 202401, "0", None, 100.0, None, None), ("a", 202401, "0", None, nan, None, None),
        ("b", 202401, "5", None, 50.0, None, None),
        ("c", 202301, "4", None, 200.0, None, None), ("c", 202302, "0", 1, 0.0, -40.0, 200.0),
        ("d", 202302, "0", 9, 0.0, None, nan),
        ("e", 202401, "0", 1, 0.0, -9.0, 9.0),  # closed without a default
        ("x", 202301, "4", 3, 0.0, -7.0, 7.0), ("x", 202401, "0", None, 7.0, None, None),  # no origination row
    ]
    columns = "loan_sequence_number string, monthly_reporting_period int, current_loan_delinquency_status string, zero_balance_code int, current_actual_upb double, actual_loss double, zero_balance_removal_upb double"
    terms = ", ".join(f"{c} long" for c in E.NUMERIC_FEATURES)
    loans = spark.createDataFrame([loan(k) for k in "abcde"], f"loan_sequence_number string, first_payment_date int, original_interest_rate double, original_loan_term int, {terms}")
    return loans, spark.createDataFrame(perf, columns)


def test_expected_loss_by_hand(made_up):
    loans, perf = made_up
    scores = {tuple(r)[1:] for r in E.early_warning_scores(loans, perf).filter("as_of_month = 202401").collect()}
    assert scores == {("a", None, None)}  # past outcomes are of one kind only
    expected = {("a", 100.0, None, 0.2, None), ("b", 50.0, 1.0, 0.2, 10.0)}
    assert {tuple(r) for r in E.expected_credit_loss(loans, perf).collect()} == expected
    assert {tuple(r) for r in E.expected_credit_loss(loans.union(loans), perf.union(perf)).collect()} == expected


def test_empty_tables(made_up):
    loans, perf = made_up
    assert E.early_warning_scores(loans, perf.limit(0)).count() == 0
    assert E.expected_credit_loss(loans, perf.limit(0)).count() == 0
