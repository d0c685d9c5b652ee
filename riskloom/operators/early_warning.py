"""Which open loans will default within a year, and what that will cost.

A loan's payment history up to a month is summed up in a few numbers.  What
followed in past years teaches a model, which scores the loans that perform
today.  A model for a month is fitted only on outcomes that were known by then.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions import default_event, finite_or_null
from riskloom.operators.cleaning import numeric_sentinels
from riskloom.operators.histories import month_number, months_late
from riskloom.operators.training import TreeParams, fit_and_score_groups
from riskloom.schemas import LOAN_KEY, NUMERIC_FEATURES, PERIOD, STATUS, TIME_KEY, ZB_CODE
from riskloom.session import materialize

#: A loan gives a row for each of its months, so a leaf needs many rows to hold more than a few loans.
PARAMS = TreeParams(eta=0.1, rounds=40, max_depth=3, min_child_weight=200)
_TERMS = ["original_interest_rate", "original_loan_term"]


def payment_histories(loans: DataFrame, perf: DataFrame, ahead: int = 12) -> DataFrame:
    """One row per loan and reported month: what was known by then, and what followed.

    ``x`` holds the features, NaN where unknown; ``performing`` tells that the
    month has neither a default event nor a closing code, and ``defaults``
    whether an event follows within ``ahead`` calendar months.  Loans without
    an origination row are left out.
    """
    late = F.when(months_late() == "", "0").otherwise(months_late()).cast("double")
    monthly = perf.groupBy(LOAN_KEY, month_number(PERIOD).alias("month")).agg(
        F.max(late).alias("late"),
        F.max(default_event(STATUS, ZB_CODE)).alias("event"),
        F.max(F.col(ZB_CODE).isNotNull()).alias("closed"),
        F.max(finite_or_null("current_actual_upb")).alias("balance"),
    )
    known = numeric_sentinels(loans.select(LOAN_KEY, TIME_KEY, *_TERMS, *NUMERIC_FEATURES)).dropDuplicates([LOAN_KEY])
    by_month = Window.partitionBy(LOAN_KEY).orderBy("month")
    so_far, year, quarter = (by_month.rangeBetween(first, 0) for first in (Window.unboundedPreceding, -11, -2))
    was_late = (F.col("late") > 0).cast("int")
    features = [
        F.col("late"),
        F.max("late").over(quarter),
        F.max("late").over(year),
        F.max("late").over(so_far),
        F.sum(was_late).over(year),
        F.sum(was_late).over(so_far),
        F.sum("event").over(so_far),
        F.count("month").over(year),
        F.col("month") - month_number(TIME_KEY),
        F.try_divide("balance", F.col("original_unpaid_principal_balance").cast("double")),
        *map(F.col, _TERMS + NUMERIC_FEATURES),
    ]
    return monthly.join(known, LOAN_KEY).select(
        LOAN_KEY,
        "month",
        (~F.col("closed") & (F.col("event") == 0)).alias("performing"),
        F.coalesce(F.max("event").over(by_month.rangeBetween(1, ahead)), F.lit(0)).alias("defaults"),
        F.array(*[F.coalesce(f.cast("double"), F.lit(float("nan"))) for f in features]).alias("x"),
    )


def early_warning_scores(
    loans: DataFrame, perf: DataFrame, months_back: Sequence[int] = (0, 12), ahead: int = 12, params: TreeParams = PARAMS
) -> DataFrame:
    """Chance that each performing loan defaults within ``ahead`` months, as of the latest month and earlier ones.

    ``months_back`` counts from the table's latest month.  ``defaulted`` tells
    what happened, null where it is not known yet.  A month's model is fitted on
    every loan-month whose next ``ahead`` months had been reported by then, so
    later rows do not change its scores; they are null while those loan-months
    hold only one kind of outcome.
    """
    latest = perf.agg(F.max(month_number(PERIOD))).first()[0] or 0
    months = F.array(*[F.lit(latest - back) for back in months_back])
    cases = materialize(payment_histories(loans, perf, ahead).filter("performing"), "payment_histories")
    used = F.filter(months, lambda as_of: (F.col("month") == as_of) | (F.col("month") <= as_of - ahead))
    rows = cases.select(
        F.explode(used).alias("as_of"), LOAN_KEY, F.concat_ws(":", LOAN_KEY, "month").alias("case"), "month", "defaults", "x"
    ).withColumn("train", F.col("month") < F.col("as_of"))
    scored = fit_and_score_groups(rows, params, "as_of", "defaults", "case", [LOAN_KEY])
    year = F.floor((F.col("as_of") - 1) / 12)
    return scored.select(
        (year * 100 + F.col("as_of") - year * 12).cast("int").alias("as_of_month"),
        LOAN_KEY,
        F.when(F.col("as_of") + ahead <= latest, F.col("defaults")).alias("defaulted"),
        "score",
    )


def expected_credit_loss(loans: DataFrame, perf: DataFrame, ahead: int = 12) -> DataFrame:
    """Balance, chance of default, share lost in a default, and their product for each loan open in the latest month.

    The share lost is that of all closed loans with a default event: their
    losses over the balances removed.  Each amount of a loan is its largest
    finite one, so repeated rows change nothing.
    """
    latest = perf.agg(F.max(PERIOD)).first()[0]
    now, event = F.col(PERIOD) == latest, default_event(STATUS, ZB_CODE)
    by_loan = perf.groupBy(LOAN_KEY).agg(
        F.max(F.when(now, finite_or_null("current_actual_upb"))).alias("balance"),
        F.max(F.when(now, event)).alias("event_now"),
        F.max(F.when(now, F.col(ZB_CODE).isNotNull())).alias("closed_now"),
        (F.max(event) == 1).alias("event"),
        F.max(F.col(ZB_CODE).isNotNull()).alias("closed"),
        F.max(finite_or_null(-F.col("actual_loss"))).alias("loss"),
        F.max(finite_or_null("zero_balance_removal_upb")).alias("removed"),
    )
    by_loan = materialize(by_loan.join(loans.select(LOAN_KEY), LOAN_KEY, "left_semi"), "loan_balances")
    lost, removed = by_loan.filter("event and closed").agg(F.sum("loss"), F.sum("removed")).first()
    share = (lost or 0.0) / removed if removed else None
    scores = early_warning_scores(loans, perf, [0], ahead).select(LOAN_KEY, "score")
    return by_loan.filter("not closed_now").join(scores, LOAN_KEY, "left").select(
        LOAN_KEY,
        "balance",
        F.when(F.col("event_now") == 1, 1.0).otherwise(F.col("score")).alias("default_probability"),
        F.lit(share).cast("double").alias("loss_share"),
    ).withColumn("expected_loss", F.col("balance") * F.col("default_probability") * F.col("loss_share"))
