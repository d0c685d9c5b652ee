"""Labels and portfolio reports against reference SQL and hand-computed cases."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from riskloom.operators.labels import label_loans
from riskloom.plans import label_jobs as J
from tests.oracle import assert_matches

CASES = [
    ("default_event_flag", J.DEFAULT_EVENT_FLAG_SQL),
    ("loan_progress", J.LOAN_PROGRESS_SQL),
    ("observation_window", J.OBSERVATION_WINDOW_SQL),
    ("default_label", J.DEFAULT_LABEL_SQL),
    ("undefaulted_progress", J.UNDEFAULTED_PROGRESS_SQL),
    ("build_default_labels", J.BUILD_DEFAULT_LABELS_SQL),
    ("attach_labels", J.ATTACH_LABELS_SQL),
    ("default_rate_by_channel", J.DEFAULT_RATE_BY_CHANNEL_SQL),
    ("default_rate_by_vintage", J.DEFAULT_RATE_BY_VINTAGE_SQL),
    ("default_rate_by_credit_band", J.DEFAULT_RATE_BY_CREDIT_BAND_SQL),
    ("delinquency_by_reporting_year", J.DELINQUENCY_BY_REPORTING_YEAR_SQL),
    ("delinquency_roll_rates", J.DELINQUENCY_ROLL_RATES_SQL),
    ("vintage_default_curves", J.VINTAGE_DEFAULT_CURVES_SQL),
    ("loss_severity_by_state", J.LOSS_SEVERITY_BY_STATE_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_jobs_match_sql(spark, small_dir, name, sql):
    assert_matches(getattr(J, name)(spark, small_dir), small_dir, sql)


def test_hand_computed_labels(spark):
    # Made-up monthly histories: ages 1..4, remaining = 10 - age, window of 3 rows.
    rows = []

    def add(loan, statuses, codes=None):
        for i, s in enumerate(statuses):
            code = (codes or {}).get(i)
            rows.append((loan, 201501 + i, i + 1, 9 - i, s, code))

    add("A", ["0", "1", "2"])
    add("B", ["0", "3", "0"])
    add("C", ["0", "0", "0", "3"])
    add("D", ["0", "0"], {1: 3})
    add("E", ["3"])
    add("F", ["XX", "R", None])
    add("G", ["0", "0"], {1: 1})
    df = spark.createDataFrame(
        rows,
        "loan_sequence_number string, monthly_reporting_period int, loan_age int, "
        "remaining_months_to_maturity int, current_loan_delinquency_status string, zero_balance_code int",
    )
    got = {r[0]: (r[1], r[2], r[3]) for r in label_loans(df, horizon=3).collect()}
    assert got["A"] == (0, pytest.approx(0.3), 3)
    assert got["B"][:2] == (1, pytest.approx(0.3))
    assert got["C"][:2] == (0, pytest.approx(0.3))
    assert got["D"][:2] == (1, pytest.approx(0.1))
    assert got["E"] == (1, None, 0)
    assert got["F"][:2] == (1, pytest.approx(0.2))
    assert got["G"][:2] == (0, pytest.approx(0.2))


def test_window_is_group_limited_before_shuffle(spark, small_dir):
    from riskloom.sources.tables import label_inputs

    plan = label_loans(label_inputs(spark, small_dir))._jdf.queryExecution().executedPlan().toString()
    assert "Partial" in plan and "WindowGroupLimit" in plan


def test_labels_survive_repartition(spark, small_dir):
    from riskloom.sources.tables import label_inputs

    perf = label_inputs(spark, small_dir)
    a = label_loans(perf).orderBy("loan_sequence_number").collect()
    b = label_loans(perf.repartition(13, F.rand(3))).orderBy("loan_sequence_number").collect()
    assert a == b
