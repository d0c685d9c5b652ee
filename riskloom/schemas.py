"""Table layouts and the column roles of the mortgage preset.

The delivered loan files are headerless, vertical-bar separated text with 32
fields per line.  Names and positions below are the published single-family
loan-level layout; the types are the ones the Parquet tables use.
"""

from __future__ import annotations

from pyspark.sql import types as T

LOAN_KEY = "loan_sequence_number"
PERIOD = "monthly_reporting_period"
TIME_KEY = "first_payment_date"
STATUS = "current_loan_delinquency_status"
ZB_CODE = "zero_balance_code"
LABEL = "default"
PROGRESS_LABEL = "undefaulted_progress"
FLAG = "flag"

_L, _I, _D, _S = T.LongType(), T.IntegerType(), T.DoubleType(), T.StringType()

# Origination file: the 26 named fields in file order, then 6 trailing fields we discard.
ORIGINATION_FIELDS: list[tuple[str, T.DataType]] = [
    ("credit_score", _L),
    ("first_payment_date", _I),
    ("first_time_homebuyer", _S),
    ("maturity_date", _I),
    ("metropolitan_division", _S),
    ("mortgage_insurance_percent", _I),
    ("number_of_units", _L),
    ("occupancy_status", _S),
    ("orig_combined_loan_to_value", _L),
    ("dti_ratio", _L),
    ("original_unpaid_principal_balance", _L),
    ("original_ltv", _L),
    ("original_interest_rate", _D),
    ("channel", _S),
    ("prepayment_penalty_mortgage", _S),
    ("product_type", _S),
    ("property_state", _S),
    ("property_type", _S),
    ("postal_code", _S),
    ("loan_sequence_number", _S),
    ("loan_purpose", _S),
    ("original_loan_term", _I),
    ("number_of_borrowers", _L),
    ("seller_name", _S),
    ("servicer_name", _S),
    ("super_conforming_flag", _S),
]
ORIGINATION_FILE_WIDTH = 32

# Monthly performance file: all 32 fields in file order.
PERFORMANCE_FIELDS: list[tuple[str, T.DataType]] = [
    ("loan_sequence_number", _S),
    ("monthly_reporting_period", _I),
    ("current_actual_upb", _D),
    ("current_loan_delinquency_status", _S),
    ("loan_age", _I),
    ("remaining_months_to_maturity", _I),
    ("repurchase_flag", _S),
    ("modification_flag", _S),
    ("zero_balance_code", _I),
    ("zero_balance_effective_date", _I),
    ("current_interest_rate", _D),
    ("current_deferred_upb", _D),
    ("due_date_last_installment", _I),
    ("insurance_recoveries", _D),
    ("net_sales_proceeds", _D),
    ("non_insurance_recoveries", _D),
    ("expenses", _D),
    ("legal_costs", _D),
    ("maintenance_costs", _D),
    ("taxes_and_insurance", _D),
    ("misc_expenses", _D),
    ("actual_loss", _D),
    ("modification_cost", _D),
    ("step_modification_flag", _S),
    ("deferred_payment_modification", _S),
    ("loan_to_value", _D),
    ("zero_balance_removal_upb", _D),
    ("delinquent_accrued_interest", _D),
    ("del_disaster", _S),
    ("borrower_assistance", _S),
    ("month_mod_cost", _D),
    ("interest_bearing", _D),
]
PERFORMANCE_FILE_WIDTH = 32


def struct_of(fields: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


ORIGINATION_SCHEMA = struct_of(ORIGINATION_FIELDS)
PERFORMANCE_SCHEMA = struct_of(PERFORMANCE_FIELDS)

# Monthly columns the labels need.
LABEL_INPUT_COLUMNS = [
    LOAN_KEY,
    PERIOD,
    "loan_age",
    "remaining_months_to_maturity",
    STATUS,
    ZB_CODE,
]

# Column roles of the modelling table.
NUMERIC_FEATURES = [
    "credit_score",
    "number_of_units",
    "orig_combined_loan_to_value",
    "dti_ratio",
    "original_unpaid_principal_balance",
    "original_ltv",
    "number_of_borrowers",
]
CATEGORICAL_FEATURES = [
    "first_time_homebuyer",
    "occupancy_status",
    "channel",
    "prepayment_penalty_mortgage",
    "product_type",
    "property_type",
    "loan_purpose",
    "seller_name",
    "servicer_name",
    "super_conforming_flag",
]
# Origination columns that never enter the modelling table.
UNUSED_ORIGINATION_COLUMNS = [
    "maturity_date",
    "metropolitan_division",
    "original_interest_rate",
    "property_state",
    "postal_code",
    "mortgage_insurance_percent",
    "original_loan_term",
]
MODEL_COLUMNS = [n for n, _ in ORIGINATION_FIELDS if n not in UNUSED_ORIGINATION_COLUMNS]

# Not-available codes of the origination layout.
NUMERIC_SENTINELS = {
    "credit_score": 9999,
    "number_of_units": 99,
    "orig_combined_loan_to_value": 999,
    "dti_ratio": 999,
    "original_ltv": 999,
    "number_of_borrowers": 99,
}
CATEGORICAL_SENTINELS = {
    "first_time_homebuyer": "9",
    "occupancy_status": "9",
    "channel": "9",
    "property_type": "99",
    "loan_purpose": "9",
}

# Delinquency statuses that are not a default event: current, 30, 60 days late,
# unknown, REO-acquired marker and a blank of three spaces.  Everything else is.
HEALTHY_STATUSES = ["XX", "0", "1", "2", "R", "   "]
# Zero-balance codes that end a loan in a credit event: short sale, repurchase, disposition.
DEFAULT_ZERO_BALANCE_CODES = [3, 6, 9]

# Low-cardinality categoricals that one-hot encoding expands.
ONE_HOT_FEATURES = [
    "first_time_homebuyer",
    "occupancy_status",
    "channel",
    "property_type",
    "loan_purpose",
]
