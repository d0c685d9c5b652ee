"""Loan history reports against reference SQL and histories worked out by hand."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from riskloom.operators import histories as H
from riskloom.plans import history_jobs
from tests.oracle import assert_matches

JOBS = ["forecast_delinquency", "cure_rate_by_vintage", "prepayment_speed_by_vintage", "audit_loan_history", "early_payment_default"]


@pytest.mark.parametrize("name", JOBS)
def test_job_matches_reference_sql(spark, small_dir, name):
    assert_matches(getattr(history_jobs, name)(spark, small_dir), small_dir, getattr(history_jobs, f"{name.upper()}_SQL"))


def panel(spark, rows):
    """Monthly rows of made-up loans: key, month, status, closing code, balance."""
    columns = "loan_sequence_number string, monthly_reporting_period int, current_loan_delinquency_status string, zero_balance_code int, current_actual_upb double"
    return spark.createDataFrame([(*r, *[None] * (5 - len(r))) for r in rows], columns)


def loans(spark, rows):
    return spark.createDataFrame(rows, "loan_sequence_number string, first_payment_date int, maturity_date int, channel string, seller_name string")


def values(df):
    return {tuple(r) for r in df.collect()}


def test_forecast_keeps_the_number_of_loans(spark):
    perf = panel(spark, [
        ("a", 202311, "0"), ("a", 202312, "1"), ("a", 202401, " 0"), ("b", 202312, "0"), ("b", 202401, "0"), ("b", 202401, "ra"),
        ("c", 202401, "0", 1), ("d", 202310, "0"), ("d", 202401, "5"), ("e", 202401, "XX"),  # d's gap is no move, e has no state
    ])
    got = {(r["months_ahead"], r["state"]): r["expected_loans"] for r in H.forecast_delinquency(perf, 2).collect()}
    assert got[0, "current"] == 1 and got[0, "90+"] == 2 and got[0, "paid off"] == 1
    assert (got[1, "current"], got[1, "30"], got[1, "90+"]) == (0, 0.5, 2.5)  # current went to 30 once and to 90+ once
    assert (got[2, "current"], got[2, "30"]) == (0.5, 0)
    assert all(abs(sum(n for (m, _), n in got.items() if m == month) - 4) < 1e-9 for month in range(3))


def test_cures_count_for_twelve_calendar_months(spark):
    perf = panel(spark, [
        ("a", 202201, "3"), ("a", 202301, "0"),  # cured in the twelfth month
        ("b", 202201, "3"), ("b", 202302, "0"),  # too late
        ("c", 202206, "3"), ("c", 202207, "0"),  # not observed for twelve months
        ("d", 202201, "3"), ("d", 202202, "0", 1), ("d", 202201, "3"),  # paid off
    ])
    data = loans(spark, [(k, 202001, 205001, "R", None) for k in "abcd"])
    assert list(map(tuple, H.cure_rate_by_vintage(data, perf).collect())) == [(2020, 3, 1, pytest.approx(1 / 3))]


def test_prepayments_need_a_balance_in_the_month_before(spark):
    perf = panel(spark, [
        ("a", 202312, "0", None, 100.0), ("a", 202312, "0", None, float("nan")), ("a", 202401, "0", 1, 0.0),
        ("b", 202311, "0", None, 100.0), ("b", 202401, "0", 1, 0.0),  # a month is missing
        ("c", 202312, "0", None, 300.0), ("c", 202401, "0", 1, 0.0),  # paid off at maturity
    ])
    data = loans(spark, [("a", 202001, 205001, "R", ""), ("b", 202001, 205001, "R", ""), ("c", 202001, 202401, "R", "")])
    assert list(map(tuple, H.prepayment_speed_by_vintage(data, perf).collect())) == [(202401, 2020, 2, 1, 400.0, 100.0, 0.25, pytest.approx(1 - 0.75**12))]


def test_audit_finds_each_issue_and_ignores_repeats(spark):
    nan = float("nan")
    perf = panel(spark, [
        ("a", 202312, "0", None, nan), ("a", 202312, "0", None, nan), ("a", 202403, None, 1, 5.0), ("a", 202404, "0", None, None),
        ("b", 202401, None, 1, None), ("b", 202401, "1", None, None),
    ])
    data = loans(spark, [("a", 202001, 205001, "R", ""), ("c", 202001, 205001, "R", ""), ("c", 202001, 205001, "R", "")])
    expected = {("a", "missing month", 2), ("a", "reported after closing", 1), ("b", "no origination", 1), ("b", "conflicting month", 1), ("c", "no history", 0)}
    assert values(H.audit_loan_history(data, perf)) == expected
    assert values(H.audit_loan_history(data, perf.unionByName(perf))) == expected


def test_early_defaults_count_months_not_rows(spark):
    first_year = [("a", 202300 + m, "0") for m in range(1, 12)] * 3
    perf = panel(spark, [*first_year, ("a", 202312, " 2 "), ("b", 202201, "0"), *[("b", 202300 + m, "0") for m in range(1, 12)], ("b", 202312, "2"), ("c", 202301, "RA")])
    data = loans(spark, [("a", 0, 0, "9", " Café "), ("b", 0, 0, "9", "CAFÉ"), ("c", 0, 0, None, " ")])
    assert values(H.early_payment_default(data, perf)) == {("9", "café", 2, 1, 0.5), (None, None, 1, 0, 0.0)}
