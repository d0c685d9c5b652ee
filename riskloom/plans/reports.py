"""Portfolio reports over labelled loans and the monthly panel."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions import default_event
from riskloom.schemas import LABEL, LOAN_KEY, PERIOD, PROGRESS_LABEL, STATUS, ZB_CODE


def _rates(labelled: DataFrame, by: Column, name: str, with_progress: bool = True) -> DataFrame:
    aggs = [
        F.count(F.lit(1)).alias("loans"),
        F.sum(LABEL).cast("long").alias("defaults"),
    ]
    if with_progress:
        aggs.append(F.avg(PROGRESS_LABEL).alias("mean_progress"))
    out = labelled.groupBy(by.alias(name)).agg(*aggs)
    cols = [name, "loans", "defaults", F.try_divide(F.col("defaults").cast("double"), F.col("loans")).alias("default_rate")]
    if with_progress:
        cols.append("mean_progress")
    return out.select(*cols)


def default_rate_by_channel(labelled: DataFrame) -> DataFrame:
    """Loans, defaults, default rate and mean undefaulted progress per channel code."""
    return _rates(labelled, F.col("channel"), "channel")


def default_rate_by_vintage(labelled: DataFrame) -> DataFrame:
    """The same per first-payment year."""
    year = F.floor(F.col("first_payment_date") / 100).cast("int")
    return _rates(labelled, year, "first_payment_year")


def credit_band(score: str = "credit_score") -> Column:
    """20-point band of a 300-850 score; null for the 9999 code and anything else."""
    s = F.col(score)
    return F.when(s.between(300, 850), (F.floor(s / 20) * 20).cast("int"))


def default_rate_by_credit_band(labelled: DataFrame) -> DataFrame:
    return _rates(labelled, credit_band(), "credit_band", with_progress=False)


def delinquency_by_reporting_year(perf: DataFrame) -> DataFrame:
    """Rows, distinct loans and default-event rows per reporting year.

    The distinct count is exact; Spark plans it as an aggregate on
    (year, loan) first, which map-side combines repeated rows of a hot loan.
    """
    year = F.floor(F.col(PERIOD) / 100).cast("int").alias("year")
    ev = default_event(STATUS, ZB_CODE)
    per_loan = perf.groupBy(year, F.col(LOAN_KEY)).agg(
        F.count(F.lit(1)).alias("r"), F.sum(ev).alias("d")
    )
    return per_loan.groupBy("year").agg(
        F.sum("r").cast("long").alias("rows"),
        F.count(F.lit(1)).alias("loans"),
        F.sum("d").cast("long").alias("default_rows"),
    ).select(
        "year", "rows", "loans", "default_rows",
        F.try_divide(F.col("default_rows").cast("double"), F.col("rows")).alias("default_share"),
    )


def _months_late(status: Column) -> Column:
    """Months past due of an all-digit status; one too long for a number counts as very late."""
    return F.when(status.rlike("^[0-9]+$"), F.coalesce(status.try_cast("int"), F.lit(2**31 - 1)))


def delinquency_bucket(status: str = STATUS) -> Column:
    """'current', '30', '60', '90+' from months delinquent; 'other' for non-numeric codes and null."""
    months = _months_late(F.col(status))
    return (
        F.when(months == 0, "current").when(months == 1, "30").when(months == 2, "60")
        .when(months >= 3, "90+").otherwise("other")
    )


def delinquency_roll_rates(perf: DataFrame) -> DataFrame:
    """Transitions between delinquency buckets from one reported month of a loan to its next.

    Repeated and restated rows of a loan-month are first reduced to one status
    (a lettered code over a number of months, more months over fewer), which also combines a
    hot loan's re-sent history on the map side before the per-loan window.
    One row per (from_bucket, to_bucket): loans moving, and their share of
    all moves out of from_bucket.
    """
    status = F.col(STATUS)
    months = F.coalesce(_months_late(status), F.lit(-1))
    worst = F.max_by(status, F.when(status.isNotNull(), F.struct(status.rlike("[A-Za-z]"), months, status)))
    monthly = perf.groupBy(LOAN_KEY, PERIOD).agg(worst.alias("status"))
    w = Window.partitionBy(LOAN_KEY).orderBy(PERIOD)
    moves = monthly.select(
        delinquency_bucket("status").alias("to_bucket"),
        F.lag(delinquency_bucket("status")).over(w).alias("from_bucket"),
    ).filter(F.col("from_bucket").isNotNull())
    counts = moves.groupBy("from_bucket", "to_bucket").agg(F.count(F.lit(1)).alias("moves"))
    total = Window.partitionBy("from_bucket")
    return counts.select(
        "from_bucket", "to_bucket", "moves",
        (F.col("moves") / F.sum("moves").over(total).cast("double")).alias("share"),
    )


def vintage_default_curves(loans: DataFrame, perf: DataFrame) -> DataFrame:
    """Cumulative share of each first-payment year's loans that have had a
    default event by each loan age.

    The panel is first reduced to one row per loan (the youngest age with a
    default event, a partial aggregate that combines re-sent rows on the map
    side), then joined to the one-row-per-loan origination table, so the join
    has no hot key.  The curve walks the small (year, age) table, which has a
    row for every age from 0 to the oldest reported of the year's loans.
    """
    ev = default_event(STATUS, ZB_CODE)
    first = perf.groupBy(LOAN_KEY).agg(F.min(F.when(ev == 1, F.col("loan_age"))).alias("default_age"), F.max("loan_age").alias("age"))
    vint = loans.select(LOAN_KEY, F.floor(F.col("first_payment_date") / 100).cast("int").alias("first_payment_year"))
    joined = vint.join(first, LOAN_KEY, "left")
    sizes = joined.groupBy("first_payment_year").agg(F.count(F.lit(1)).alias("loans"), F.max("age").alias("oldest"))
    ages = sizes.filter(F.col("oldest") >= 0).select(
        "first_payment_year", "loans", F.explode(F.sequence(F.lit(0), "oldest")).alias("loan_age")
    )
    at_age = joined.filter(F.col("default_age").isNotNull()).groupBy(
        "first_payment_year", F.greatest("default_age", F.lit(0)).alias("loan_age")
    ).agg(
        F.count(F.lit(1)).alias("new_defaults")
    )
    w = Window.partitionBy("first_payment_year").orderBy("loan_age").rowsBetween(Window.unboundedPreceding, 0)
    curve = ages.join(at_age, ["first_payment_year", "loan_age"], "left").withColumn(
        "new_defaults", F.coalesce("new_defaults", F.lit(0).cast("long"))
    )
    return curve.withColumn("defaulted", F.sum("new_defaults").over(w)).select(
        "first_payment_year", "loan_age", "loans", "new_defaults", "defaulted",
        (F.col("defaulted") / F.col("loans").cast("double")).alias("cumulative_default_rate"),
    )


def loss_severity_by_state(loans: DataFrame, perf: DataFrame) -> DataFrame:
    """Realised loss over the balance removed at termination, by property state.

    Losses are recorded as negative amounts on termination rows.  Each loan
    contributes its latest row with a recorded loss (a restated month is
    resolved by the larger loss; re-sent copies collapse in a partial
    aggregate); the per-loan table then joins the one-row-per-loan
    origination table.  severity = total loss / total removed balance.
    """
    amounts = [F.col("actual_loss"), F.col("zero_balance_removal_upb")]
    with_loss = perf.filter(amounts[0].isNotNull() & amounts[1].isNotNull() & ~F.isnan(amounts[0]) & ~F.isnan(amounts[1]))
    last = with_loss.groupBy(LOAN_KEY).agg(
        F.max(F.struct(F.col(PERIOD), (-F.col("actual_loss")).alias("loss"), F.col("zero_balance_removal_upb"))).alias("t")
    ).select(LOAN_KEY, F.col("t.loss"), F.col("t.zero_balance_removal_upb").alias("removed_upb"))
    joined = loans.select(LOAN_KEY, "property_state").join(last, LOAN_KEY)
    return joined.groupBy("property_state").agg(
        F.count(F.lit(1)).alias("loans_with_loss"),
        F.sum("loss").alias("total_loss"),
        F.sum("removed_upb").alias("removed_upb"),
    ).select(
        "property_state", "loans_with_loss", "total_loss", "removed_upb",
        F.try_divide(F.col("total_loss"), F.col("removed_upb")).alias("severity"),
    )
