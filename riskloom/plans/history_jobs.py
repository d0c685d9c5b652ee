"""Reports over loan histories as jobs over a folder of tables, with reference SQL (DuckDB dialect)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators import early_warning, histories
from riskloom.schemas import LOAN_KEY, PERIOD, STATUS, ZB_CODE
from riskloom.sources.tables import origination, performance

_STATE_INPUTS = [LOAN_KEY, PERIOD, STATUS, ZB_CODE]


def forecast_delinquency(spark: SparkSession, data_dir: str) -> DataFrame:
    return histories.forecast_delinquency(performance(spark, data_dir, _STATE_INPUTS))


def cure_rate_by_vintage(spark: SparkSession, data_dir: str) -> DataFrame:
    return histories.cure_rate_by_vintage(origination(spark, data_dir), performance(spark, data_dir, _STATE_INPUTS))


def prepayment_speed_by_vintage(spark: SparkSession, data_dir: str) -> DataFrame:
    perf = performance(spark, data_dir, [LOAN_KEY, PERIOD, "current_actual_upb", ZB_CODE])
    return histories.prepayment_speed_by_vintage(origination(spark, data_dir), perf)


def audit_loan_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return histories.audit_loan_history(origination(spark, data_dir), performance(spark, data_dir))


def early_payment_default(spark: SparkSession, data_dir: str) -> DataFrame:
    return histories.early_payment_default(origination(spark, data_dir), performance(spark, data_dir, [LOAN_KEY, PERIOD, STATUS]))


def early_warning_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    perf = performance(spark, data_dir, [*_STATE_INPUTS, "current_actual_upb"])
    return early_warning.early_warning_scores(origination(spark, data_dir), perf)


def expected_credit_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    perf = performance(spark, data_dir, [*_STATE_INPUTS, "current_actual_upb", "actual_loss", "zero_balance_removal_upb"])
    return early_warning.expected_credit_loss(origination(spark, data_dir), perf)


# ---------------------------------------------------------------- reference SQL

MONTHLY_STATES_SQL = """
SELECT loan_sequence_number, monthly_reporting_period // 100 * 12 + monthly_reporting_period % 100 AS month, max(state) AS state
FROM (SELECT *, CASE WHEN zero_balance_code = 1 THEN 4 WHEN zero_balance_code IS NOT NULL THEN 5
        WHEN regexp_full_match(trim(current_loan_delinquency_status), '[0-9]+')
          THEN least(trim(current_loan_delinquency_status)::HUGEINT, 3)
        WHEN upper(trim(current_loan_delinquency_status)) = 'RA' THEN 3 END AS state FROM loan_performance)
WHERE state IS NOT NULL GROUP BY ALL
"""

FORECAST_DELINQUENCY_SQL = f"""
WITH RECURSIVE names AS (SELECT * FROM (VALUES (0, 'current'), (1, '30'), (2, '60'), (3, '90+'), (4, 'paid off'), (5, 'removed')) t(state, name)),
states AS ({MONTHLY_STATES_SQL}),
moves AS (SELECT a.state AS from_state, b.state AS to_state, count(*) AS n FROM states a
  JOIN states b ON a.loan_sequence_number = b.loan_sequence_number AND b.month = a.month + 1 WHERE a.state < 4 GROUP BY ALL),
shares AS (SELECT from_state, to_state, n::DOUBLE / sum(n) OVER (PARTITION BY from_state) AS share FROM moves
  UNION ALL SELECT state, state, 1.0 FROM names WHERE state NOT IN (SELECT from_state FROM moves)),
forecast AS (
  SELECT 0 AS months_ahead, names.state, count(s.state)::DOUBLE AS expected_loans FROM names LEFT JOIN states s ON s.state = names.state
    AND s.month = (SELECT max(monthly_reporting_period // 100 * 12 + monthly_reporting_period % 100) FROM loan_performance) GROUP BY ALL
  UNION ALL
  SELECT f.months_ahead + 1, to_state, sum(expected_loans * share) FROM forecast f JOIN shares ON from_state = f.state
  WHERE f.months_ahead < 12 GROUP BY f.months_ahead, to_state)
SELECT m.months_ahead::INTEGER AS months_ahead, name AS state, coalesce(expected_loans, 0) AS expected_loans
FROM (SELECT range AS months_ahead FROM range(13)) m CROSS JOIN names LEFT JOIN forecast f ON f.months_ahead = m.months_ahead AND f.state = names.state
"""

CURE_RATE_BY_VINTAGE_SQL = f"""
WITH states AS ({MONTHLY_STATES_SQL}),
late AS (SELECT loan_sequence_number, min(month) AS late FROM states WHERE state = 3 GROUP BY ALL),
cured AS (SELECT l.loan_sequence_number, late, coalesce(bool_or(s.month IS NOT NULL), false)::INTEGER AS cured FROM late l
  LEFT JOIN states s ON s.loan_sequence_number = l.loan_sequence_number AND s.state = 0 AND s.month BETWEEN late + 1 AND late + 12 GROUP BY ALL)
SELECT (first_payment_date // 100)::INTEGER AS first_payment_year, count(*) AS late_loans, sum(cured)::BIGINT AS cured_loans,
  sum(cured)::DOUBLE / count(*) AS cure_rate
FROM (SELECT DISTINCT loan_sequence_number, first_payment_date FROM loan_origination) JOIN cured USING (loan_sequence_number)
WHERE late + 12 <= (SELECT max(monthly_reporting_period // 100 * 12 + monthly_reporting_period % 100) FROM loan_performance) GROUP BY ALL
"""

PREPAYMENT_SPEED_BY_VINTAGE_SQL = """
WITH monthly AS (
  SELECT loan_sequence_number, monthly_reporting_period, monthly_reporting_period // 100 * 12 + monthly_reporting_period % 100 AS month,
    max(current_actual_upb) FILTER (isfinite(current_actual_upb)) AS balance, coalesce(bool_or(zero_balance_code = 1), false) AS paid
  FROM loan_performance GROUP BY ALL),
exposed AS (
  SELECT m.monthly_reporting_period, (first_payment_date // 100)::INTEGER AS first_payment_year, b.balance AS opening,
    m.paid AND m.monthly_reporting_period < maturity_date AS prepaid
  FROM monthly m JOIN monthly b ON b.loan_sequence_number = m.loan_sequence_number AND b.month = m.month - 1 AND b.balance > 0
  JOIN (SELECT DISTINCT loan_sequence_number, first_payment_date, maturity_date FROM loan_origination) o
    ON o.loan_sequence_number = m.loan_sequence_number)
SELECT *, prepaid_balance / opening_balance AS smm, 1 - (1 - prepaid_balance / opening_balance) ** 12 AS cpr FROM (
  SELECT monthly_reporting_period, first_payment_year, count(*) AS loans, count(*) FILTER (prepaid) AS prepaid_loans,
    sum(opening) AS opening_balance, coalesce(sum(opening) FILTER (prepaid), 0) AS prepaid_balance FROM exposed GROUP BY ALL)
"""

AUDIT_LOAN_HISTORY_SQL = """
WITH different AS (SELECT DISTINCT * FROM loan_performance),
monthly AS (SELECT loan_sequence_number, monthly_reporting_period AS period, count(*) > 1 AS conflict,
  bool_or(zero_balance_code IS NOT NULL) AS closed FROM different GROUP BY ALL),
closing AS (SELECT loan_sequence_number, min(period) AS closing FROM monthly WHERE closed GROUP BY ALL),
issues AS (
  SELECT DISTINCT loan_sequence_number, 'no history' AS issue, 0 AS months FROM loan_origination
  WHERE loan_sequence_number NOT IN (SELECT loan_sequence_number FROM loan_performance)
  UNION ALL SELECT loan_sequence_number, 'no origination', count(*) FROM monthly
  WHERE loan_sequence_number NOT IN (SELECT loan_sequence_number FROM loan_origination) GROUP BY ALL
  UNION ALL SELECT loan_sequence_number, 'missing month', max(period // 100 * 12 + period % 100) - min(period // 100 * 12 + period % 100) + 1 - count(*)
  FROM monthly GROUP BY ALL
  UNION ALL SELECT loan_sequence_number, 'conflicting month', count(*) FILTER (conflict) FROM monthly GROUP BY ALL
  UNION ALL SELECT loan_sequence_number, 'reported after closing', count(*) FILTER (period > closing) FROM monthly
  JOIN closing USING (loan_sequence_number) GROUP BY ALL)
SELECT loan_sequence_number, issue, months::BIGINT AS months FROM issues WHERE months > 0 OR issue = 'no history'
"""

EARLY_PAYMENT_DEFAULT_SQL = """
WITH monthly AS (
  SELECT loan_sequence_number, monthly_reporting_period,
    coalesce(bool_or(regexp_full_match(trim(current_loan_delinquency_status), '0*([2-9]|[1-9][0-9]+)')), false)::INTEGER AS late
  FROM loan_performance GROUP BY ALL),
numbered AS (SELECT *, row_number() OVER (PARTITION BY loan_sequence_number ORDER BY monthly_reporting_period) AS number FROM monthly),
loans AS (SELECT loan_sequence_number, max(late) AS late FROM numbered WHERE number <= 12 GROUP BY ALL)
SELECT channel, nullif(trim(lower(nfc_normalize(seller_name))), '') AS seller, count(*) AS loans, sum(late)::BIGINT AS early_defaults,
  sum(late)::DOUBLE / count(*) AS early_default_share
FROM (SELECT DISTINCT loan_sequence_number, channel, seller_name FROM loan_origination) JOIN loans USING (loan_sequence_number) GROUP BY ALL
"""
