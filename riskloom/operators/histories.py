"""Reports over whole loan histories: what happened to a loan month by month.

Repeated and restated rows of a loan-month are reduced to one first.  That is a
partial aggregate, so a history that is re-sent many times shrinks before it is
shuffled, and every window after it holds at most a loan's own months.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskloom.functions import finite_or_null
from riskloom.schemas import LOAN_KEY, PERIOD, STATUS, TIME_KEY, ZB_CODE

#: States of a loan in a month; of several rows the last state in this order counts.
STATES = ["current", "30", "60", "90+", "paid off", "removed"]
_LATE, _CLOSED = STATES.index("90+"), ("paid off", "removed")


def month_number(yyyymm: str | Column) -> Column:
    """Months since year 0, so that neighbouring months differ by one."""
    m = F.col(yyyymm) if isinstance(yyyymm, str) else yyyymm
    return (F.floor(m / 100) * 12 + m % 100).cast("int")


def months_late(status: str = STATUS) -> Column:
    """Whole months past due as text without leading zeros ('' for none), null for any other status."""
    s = F.trim(F.col(status))
    return F.when(s.rlike("^[0-9]+$"), F.ltrim(s, F.lit("0")))


def _state(status: str = STATUS, code: str = ZB_CODE) -> Column:
    """Position in :data:`STATES`, null for a status that tells nothing."""
    late = months_late(status)
    by_status = F.when(late == "", 0).when(late == "1", 1).when(late == "2", 2).when(late.isNotNull() | (F.upper(F.trim(F.col(status))) == "RA"), _LATE)
    return F.when(F.col(code) == 1, 4).when(F.col(code).isNotNull(), 5).otherwise(by_status)


def monthly_states(perf: DataFrame) -> DataFrame:
    """One row per loan and month with a known state: the key, ``month`` and ``state``, numbers both."""
    rows = perf.select(LOAN_KEY, month_number(PERIOD).alias("month"), _state().alias("state"))
    return rows.filter("state is not null").groupBy(LOAN_KEY, "month").agg(F.max("state").alias("state"))


def forecast_delinquency(perf: DataFrame, months: int = 12) -> DataFrame:
    """Expected loans in each state, now and in each of the next ``months``.

    A Markov chain: the share of loans that moved from one state to another
    within a calendar month is applied to the month before.  Closed loans stay
    closed, and states that no loan was seen leaving keep their loans.
    """
    states = monthly_states(perf)
    w = Window.partitionBy(LOAN_KEY).orderBy("month")
    steps = states.select("month", F.col("state"), F.lead("month").over(w).alias("next_month"), F.lead("state").over(w).alias("next"))
    moves = steps.filter("next_month = month + 1").groupBy("state", "next").count().collect()
    latest = perf.agg(F.max(month_number(PERIOD))).first()[0]
    loans = [0.0] * len(STATES)
    for r in states.filter(F.col("month") == latest).groupBy("state").count().collect():
        loans[r["state"]] = float(r["count"])

    leaving = [{r["next"]: r["count"] for r in moves if r["state"] == s and STATES[s] not in _CLOSED} or {s: 1} for s in range(len(STATES))]
    rows = [(0, s, n) for s, n in zip(STATES, loans)]
    for ahead in range(1, months + 1):
        moved = [0.0] * len(STATES)
        for number, after in zip(loans, leaving):
            for state, count in after.items():
                moved[state] += number * count / sum(after.values())
        loans = moved
        rows += [(ahead, s, n) for s, n in zip(STATES, loans)]
    return perf.sparkSession.createDataFrame(rows, "months_ahead int, state string, expected_loans double")


def cure_rate_by_vintage(loans: DataFrame, perf: DataFrame, months: int = 12) -> DataFrame:
    """Share of loans 90 or more days late that are current again within ``months``, by first-payment year.

    A loan counts once, from its first such month, and only if that many
    calendar months after it have been reported for the table as a whole.
    """
    latest = perf.agg(F.max(month_number(PERIOD)).alias("latest"))
    first_late = F.min(F.when(F.col("state") == _LATE, F.col("month"))).over(Window.partitionBy(LOAN_KEY))
    after = monthly_states(perf).withColumn("late", first_late).filter("late is not null")
    cured = (F.col("state") == 0) & (F.col("month") > F.col("late")) & (F.col("month") <= F.col("late") + months)
    late = after.groupBy(LOAN_KEY).agg(F.first("late").alias("late"), F.max(cured.cast("int")).alias("cured"))
    counted = late.join(F.broadcast(latest), F.col("late") + months <= F.col("latest"))  # one row
    return _one_row_each(loans, TIME_KEY).join(counted, LOAN_KEY).groupBy(_year().alias("first_payment_year")).agg(
        F.count(F.lit(1)).alias("late_loans"), F.sum("cured").alias("cured_loans")
    ).withColumn("cure_rate", F.col("cured_loans") / F.col("late_loans"))


def prepayment_speed_by_vintage(loans: DataFrame, perf: DataFrame) -> DataFrame:
    """Share of the balance that borrowers pay off early each month, by first-payment year.

    A loan is exposed in a month it has a row in, if it had a balance in the
    calendar month before; across a gap it is not.  A payoff in or after the
    month of maturity is no prepayment.  ``smm`` is the monthly rate, ``cpr``
    the same over a year.
    """
    monthly = perf.groupBy(LOAN_KEY, PERIOD).agg(
        F.max(finite_or_null("current_actual_upb")).alias("balance"), F.max((F.col(ZB_CODE) == 1).cast("int")).alias("paid")
    ).withColumn("month", month_number(PERIOD))
    w = Window.partitionBy(LOAN_KEY).orderBy("month")
    before = F.when(F.lag("month").over(w) == F.col("month") - 1, F.lag("balance").over(w))
    exposed = monthly.withColumn("opening", before).filter("opening > 0").join(_one_row_each(loans, TIME_KEY, "maturity_date"), LOAN_KEY)
    prepaid = (F.col("paid") == 1) & (F.col(PERIOD) < F.col("maturity_date"))
    return exposed.groupBy(PERIOD, _year().alias("first_payment_year")).agg(
        F.count(F.lit(1)).alias("loans"),
        F.count_if(prepaid).alias("prepaid_loans"),
        F.sum("opening").alias("opening_balance"),
        F.sum(F.when(prepaid, F.col("opening")).otherwise(0.0)).alias("prepaid_balance"),
    ).withColumn("smm", F.col("prepaid_balance") / F.col("opening_balance")).withColumn("cpr", 1 - F.pow(1 - F.col("smm"), 12))


def audit_loan_history(loans: DataFrame, perf: DataFrame) -> DataFrame:
    """Loans with incomplete or contradictory records: one row per loan and issue, with the months concerned.

    Rows of a month conflict if they differ in any column; nulls are equal to
    each other, and so are NaNs.  Rows are compared by a 64-bit hash of their
    values and of which are null, so that whole rows are not shuffled.
    """
    nulls = F.concat(*[F.col(c).isNull().cast("int").cast("string") for c in perf.columns])
    hashed = perf.select(LOAN_KEY, PERIOD, ZB_CODE, F.xxhash64(*perf.columns, nulls).alias("hash"))
    monthly = hashed.groupBy(LOAN_KEY, PERIOD).agg(
        (F.min("hash") != F.max("hash")).alias("conflict"), F.max(F.col(ZB_CODE).isNotNull()).alias("closed")
    ).withColumn("closing", F.min(F.when(F.col("closed"), F.col(PERIOD))).over(Window.partitionBy(LOAN_KEY)))
    span = F.max(month_number(PERIOD)) - F.min(month_number(PERIOD)) + 1
    histories = monthly.groupBy(LOAN_KEY).agg(
        F.count(F.lit(1)).alias("months"),
        (span - F.count(F.lit(1))).alias("missing"),
        F.count_if("conflict").alias("conflicting"),
        F.count_if(F.col(PERIOD) > F.col("closing")).alias("late"),
    )
    both = histories.join(_one_row_each(loans).withColumn("originated", F.lit(True)), LOAN_KEY, "full")
    issues = {
        "no history": F.when(F.col("months").isNull(), 0),
        "no origination": F.when(F.col("originated").isNull(), F.col("months")),
        "missing month": F.when(F.col("missing") > 0, F.col("missing")),
        "conflicting month": F.when(F.col("conflicting") > 0, F.col("conflicting")),
        "reported after closing": F.when(F.col("late") > 0, F.col("late")),
    }
    listed = F.array(*[F.struct(F.lit(name).alias("issue"), months.cast("long").alias("months")) for name, months in issues.items()])
    return both.select(LOAN_KEY, F.inline(listed)).filter("months is not null")


def early_payment_default(loans: DataFrame, perf: DataFrame, months: int = 12) -> DataFrame:
    """Share of loans 60 or more days late within their first ``months`` reported, by channel and seller.

    Sellers are compared in composed Unicode form, lower case and without outer
    spaces; an empty name is null.  Loans are counted by the name as stored
    first, so the names are put into that form once each, not once a loan.
    """
    late = F.coalesce(~months_late().isin("", "1"), F.lit(False))
    monthly = perf.groupBy(LOAN_KEY, PERIOD).agg(F.max(late).alias("late"))
    first = monthly.withColumn("number", F.row_number().over(Window.partitionBy(LOAN_KEY).orderBy(PERIOD))).filter(F.col("number") <= months)
    by_loan = first.groupBy(LOAN_KEY).agg(F.max("late").cast("int").alias("late"))
    stored = _one_row_each(loans, "channel", "seller_name").join(by_loan, LOAN_KEY).groupBy("channel", "seller_name").agg(
        F.count(F.lit(1)).alias("loans"), F.sum("late").alias("late")
    )
    return stored.groupBy("channel", _plain_name("seller_name").alias("seller")).agg(
        F.sum("loans").alias("loans"), F.sum("late").alias("early_defaults")
    ).withColumn("early_default_share", F.col("early_defaults") / F.col("loans"))


@F.pandas_udf(T.StringType())
def _plain_name(names: pd.Series) -> pd.Series:
    return names.map(lambda name: unicodedata.normalize("NFC", name).lower().strip(" ") or None, na_action="ignore")


def _one_row_each(loans: DataFrame, *columns: str) -> DataFrame:
    """The key and some columns of each loan, repeated rows removed."""
    return loans.select(LOAN_KEY, *columns).dropDuplicates([LOAN_KEY])


def _year() -> Column:
    return F.floor(F.col(TIME_KEY) / 100).cast("int")
