"""Jobs over the monthly panel and labelled loans.

Each job takes a Spark session and the folder holding the loan tables and
returns a DataFrame.  The ``*_SQL`` constants state the same results in plain
SQL (DuckDB dialect, tables as views under their names) and serve as test
oracles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators.labels import (
    DEFAULT_HORIZON,
    add_progress,
    default_labels,
    flag_default_events,
    label_loans,
    observation_window as window_rows,
    public_labels,
    undefaulted_progress as progress_labels,
)
from riskloom.plans.dataset import attach_labels as join_labels
from riskloom.plans.dataset import build_labels
from riskloom.plans.reports import (
    delinquency_roll_rates as roll_rates,
    loss_severity_by_state as state_severity,
    vintage_default_curves as vintage_curves,
    default_rate_by_channel as channel_rates,
    default_rate_by_credit_band as band_rates,
    default_rate_by_vintage as vintage_rates,
    delinquency_by_reporting_year as yearly_panel,
)
from riskloom.schemas import LOAN_KEY, PERIOD, STATUS, ZB_CODE
from riskloom.sources.tables import label_inputs, origination, performance


def labelled_loans(spark: SparkSession, data_dir: str, horizon: int = DEFAULT_HORIZON) -> DataFrame:
    """Origination rows joined to labels, loans without a healthy window row removed."""
    labels = build_labels(label_inputs(spark, data_dir), horizon)
    return join_labels(origination(spark, data_dir), labels)


def default_event_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    perf = performance(spark, data_dir, [LOAN_KEY, PERIOD, STATUS, ZB_CODE])
    return flag_default_events(perf)


def loan_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    perf = performance(spark, data_dir, [LOAN_KEY, PERIOD, "loan_age", "remaining_months_to_maturity"])
    return add_progress(perf)


def observation_window(spark: SparkSession, data_dir: str) -> DataFrame:
    return window_rows(label_inputs(spark, data_dir), DEFAULT_HORIZON)


def default_label(spark: SparkSession, data_dir: str) -> DataFrame:
    return default_labels(label_loans(label_inputs(spark, data_dir)))


def undefaulted_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    return progress_labels(label_loans(label_inputs(spark, data_dir)))


def build_default_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label every loan and write the labels table; returns the stored labels."""
    return public_labels(build_labels(label_inputs(spark, data_dir)))


def attach_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return labelled_loans(spark, data_dir)


def default_rate_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    return channel_rates(labelled_loans(spark, data_dir))


def default_rate_by_vintage(spark: SparkSession, data_dir: str) -> DataFrame:
    return vintage_rates(labelled_loans(spark, data_dir))


def default_rate_by_credit_band(spark: SparkSession, data_dir: str) -> DataFrame:
    return band_rates(labelled_loans(spark, data_dir))


def delinquency_by_reporting_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return yearly_panel(performance(spark, data_dir, [LOAN_KEY, PERIOD, STATUS, ZB_CODE]))


def vintage_default_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    perf = performance(spark, data_dir, [LOAN_KEY, "loan_age", STATUS, ZB_CODE])
    return vintage_curves(origination(spark, data_dir), perf)


def loss_severity_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    perf = performance(spark, data_dir, [LOAN_KEY, PERIOD, "actual_loss", "zero_balance_removal_upb"])
    return state_severity(origination(spark, data_dir), perf)


def delinquency_roll_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return roll_rates(performance(spark, data_dir, [LOAN_KEY, PERIOD, STATUS]))


# ---------------------------------------------------------------- reference SQL

DEFAULT_EVENT_EXPR_SQL = """CASE WHEN current_loan_delinquency_status IS NULL
  OR current_loan_delinquency_status NOT IN ('XX', '0', '1', '2', 'R', '   ')
  OR coalesce(zero_balance_code IN (3, 6, 9), false) THEN 1 ELSE 0 END"""

DEFAULT_EVENT_FLAG_SQL = f"""
SELECT loan_sequence_number, monthly_reporting_period, current_loan_delinquency_status,
       zero_balance_code, ({DEFAULT_EVENT_EXPR_SQL})::INTEGER AS default_event
FROM loan_performance
"""

LOAN_PROGRESS_SQL = """
SELECT loan_sequence_number, monthly_reporting_period, loan_age, remaining_months_to_maturity,
       CASE WHEN loan_age + remaining_months_to_maturity = 0 THEN NULL
            ELSE loan_age::DOUBLE / (loan_age + remaining_months_to_maturity) END AS progress
FROM loan_performance
"""

OBSERVATION_WINDOW_SQL = """
SELECT * FROM (
  SELECT loan_sequence_number, monthly_reporting_period, loan_age, remaining_months_to_maturity,
         current_loan_delinquency_status, zero_balance_code,
         row_number() OVER (PARTITION BY loan_sequence_number ORDER BY
           monthly_reporting_period ASC NULLS FIRST, loan_age ASC NULLS FIRST,
           remaining_months_to_maturity ASC NULLS FIRST,
           current_loan_delinquency_status ASC NULLS FIRST, zero_balance_code ASC NULLS FIRST)::INTEGER AS row_in_loan
  FROM loan_performance) w
WHERE row_in_loan <= 60
"""

WINDOW_LABELS_SQL = f"""
SELECT loan_sequence_number,
       max(ev)::INTEGER AS "default",
       max(CASE WHEN ev = 0 THEN pr END) AS undefaulted_progress,
       sum(1 - ev)::BIGINT AS healthy_rows
FROM (
  SELECT loan_sequence_number,
         {DEFAULT_EVENT_EXPR_SQL} AS ev,
         CASE WHEN loan_age + remaining_months_to_maturity = 0 THEN NULL
              ELSE loan_age::DOUBLE / (loan_age + remaining_months_to_maturity) END AS pr
  FROM ({OBSERVATION_WINDOW_SQL}) w) e
GROUP BY loan_sequence_number
"""

BUILD_DEFAULT_LABELS_SQL = f"""
SELECT loan_sequence_number, "default", undefaulted_progress FROM ({WINDOW_LABELS_SQL}) l
"""

DEFAULT_LABEL_SQL = f"""
SELECT loan_sequence_number, "default" FROM ({WINDOW_LABELS_SQL}) l
"""

UNDEFAULTED_PROGRESS_SQL = f"""
SELECT loan_sequence_number, undefaulted_progress FROM ({WINDOW_LABELS_SQL}) l WHERE healthy_rows > 0
"""

ATTACH_LABELS_SQL = f"""
SELECT o.credit_score, o.first_payment_date, o.first_time_homebuyer, o.number_of_units, o.occupancy_status,
       o.orig_combined_loan_to_value, o.dti_ratio, o.original_unpaid_principal_balance, o.original_ltv,
       o.channel, o.prepayment_penalty_mortgage, o.product_type, o.property_type, o.loan_sequence_number,
       o.loan_purpose, o.number_of_borrowers, o.seller_name, o.servicer_name, o.super_conforming_flag,
       l."default", l.undefaulted_progress
FROM loan_origination o JOIN ({WINDOW_LABELS_SQL}) l USING (loan_sequence_number)
WHERE l.healthy_rows > 0
"""

DEFAULT_RATE_BY_CHANNEL_SQL = f"""
SELECT channel, count(*) AS loans, sum("default")::BIGINT AS defaults,
       sum("default")::DOUBLE / count(*) AS default_rate, avg(undefaulted_progress) AS mean_progress
FROM ({ATTACH_LABELS_SQL}) a GROUP BY channel
"""

DEFAULT_RATE_BY_VINTAGE_SQL = f"""
SELECT (first_payment_date // 100)::INTEGER AS first_payment_year, count(*) AS loans,
       sum("default")::BIGINT AS defaults, sum("default")::DOUBLE / count(*) AS default_rate,
       avg(undefaulted_progress) AS mean_progress
FROM ({ATTACH_LABELS_SQL}) a GROUP BY 1
"""

DEFAULT_RATE_BY_CREDIT_BAND_SQL = f"""
SELECT CASE WHEN credit_score BETWEEN 300 AND 850 THEN (20 * floor(credit_score / 20))::INTEGER END AS credit_band,
       count(*) AS loans, sum("default")::BIGINT AS defaults, sum("default")::DOUBLE / count(*) AS default_rate
FROM ({ATTACH_LABELS_SQL}) a GROUP BY 1
"""

DELINQUENCY_BY_REPORTING_YEAR_SQL = f"""
SELECT (monthly_reporting_period // 100)::INTEGER AS year, count(*) AS rows,
       count(DISTINCT loan_sequence_number) AS loans,
       sum({DEFAULT_EVENT_EXPR_SQL})::BIGINT AS default_rows,
       sum({DEFAULT_EVENT_EXPR_SQL})::DOUBLE / count(*) AS default_share
FROM loan_performance GROUP BY 1
"""

_BUCKET_SQL = """CASE WHEN regexp_full_match(status, '[0-9]+') THEN
  CASE WHEN status::INTEGER = 0 THEN 'current' WHEN status::INTEGER = 1 THEN '30'
       WHEN status::INTEGER = 2 THEN '60' ELSE '90+' END ELSE 'other' END"""

DELINQUENCY_ROLL_RATES_SQL = f"""
WITH r AS (SELECT loan_sequence_number, monthly_reporting_period, current_loan_delinquency_status AS status,
                  row_number() OVER (PARTITION BY loan_sequence_number, monthly_reporting_period ORDER BY
                    CASE WHEN current_loan_delinquency_status IS NULL THEN 3
                         WHEN regexp_matches(current_loan_delinquency_status, '[A-Za-z]') THEN 0
                         WHEN regexp_full_match(current_loan_delinquency_status, '[0-9]+') THEN 1 ELSE 2 END,
                    coalesce(TRY_CAST(current_loan_delinquency_status AS INTEGER), -1) DESC,
                    current_loan_delinquency_status DESC) AS n
           FROM loan_performance),
m AS (SELECT loan_sequence_number, monthly_reporting_period, status FROM r WHERE n = 1),
b AS (SELECT loan_sequence_number, monthly_reporting_period, coalesce({_BUCKET_SQL}, 'other') AS bucket FROM m),
t AS (SELECT lag(bucket) OVER (PARTITION BY loan_sequence_number ORDER BY monthly_reporting_period) AS from_bucket,
             bucket AS to_bucket FROM b),
c AS (SELECT from_bucket, to_bucket, count(*) AS moves FROM t WHERE from_bucket IS NOT NULL GROUP BY 1, 2)
SELECT from_bucket, to_bucket, moves, moves / sum(moves) OVER (PARTITION BY from_bucket)::DOUBLE AS share FROM c
"""

VINTAGE_DEFAULT_CURVES_SQL = f"""
WITH f AS (SELECT loan_sequence_number, min(CASE WHEN ({DEFAULT_EVENT_EXPR_SQL}) = 1 THEN loan_age END) AS default_age,
                  max(loan_age) AS age
           FROM loan_performance GROUP BY 1),
j AS (SELECT (o.first_payment_date // 100)::INTEGER AS first_payment_year, greatest(f.default_age, 0) AS default_age, f.default_age AS raw_age, f.age
      FROM loan_origination o LEFT JOIN f USING (loan_sequence_number)),
s AS (SELECT first_payment_year, count(*) AS loans, max(age) AS oldest FROM j GROUP BY 1),
g AS (SELECT first_payment_year, loans, unnest(range(0, oldest + 1))::INTEGER AS loan_age FROM s WHERE oldest >= 0),
a AS (SELECT first_payment_year, default_age, count(*) AS new_defaults FROM j WHERE raw_age IS NOT NULL GROUP BY 1, 2),
c AS (SELECT g.first_payment_year, g.loan_age, g.loans, coalesce(a.new_defaults, 0) AS new_defaults
      FROM g LEFT JOIN a ON a.first_payment_year = g.first_payment_year AND a.default_age = g.loan_age)
SELECT first_payment_year, loan_age, loans, new_defaults, sum(new_defaults) OVER w AS defaulted,
       (sum(new_defaults) OVER w)::DOUBLE / loans AS cumulative_default_rate
FROM c WINDOW w AS (PARTITION BY first_payment_year ORDER BY loan_age ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

LOSS_SEVERITY_BY_STATE_SQL = """
WITH r AS (SELECT loan_sequence_number, actual_loss, zero_balance_removal_upb AS removed_upb,
                  row_number() OVER (PARTITION BY loan_sequence_number ORDER BY monthly_reporting_period DESC,
                                     actual_loss, zero_balance_removal_upb DESC) AS rn
           FROM loan_performance WHERE actual_loss IS NOT NULL AND zero_balance_removal_upb IS NOT NULL
             AND NOT isnan(actual_loss) AND NOT isnan(zero_balance_removal_upb)),
l AS (SELECT * FROM r WHERE rn = 1)
SELECT o.property_state, count(*) AS loans_with_loss, sum(-l.actual_loss) AS total_loss,
       sum(l.removed_upb) AS removed_upb,
       CASE WHEN sum(l.removed_upb) = 0 THEN NULL ELSE sum(-l.actual_loss) / sum(l.removed_upb) END AS severity
FROM loan_origination o JOIN l USING (loan_sequence_number) GROUP BY 1
"""
