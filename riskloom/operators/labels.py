"""Per-loan default labels from the monthly performance panel.

A loan's observation window is its first ``horizon`` monthly *rows* (not
months) in reporting order; repeated and restated rows count as rows.  Within
the window a loan defaults if any row is a default event, and its undefaulted
progress is the furthest share of the term reached on a healthy row.

Plan shape: one window partitioned by loan with ``row_number() <= horizon``.
Spark turns that filter into a ``WindowGroupLimit`` that also runs *before*
the shuffle, so every map task ships at most ``horizon`` rows per loan.  A hot
loan whose history is re-sent millions of times therefore reaches its reducer
as at most ``horizon x map tasks`` rows instead of all of its rows.  The label
aggregate reuses the window's partitioning and adds no exchange.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions import default_event, progress
from riskloom.schemas import LABEL, LOAN_KEY, PERIOD, PROGRESS_LABEL, STATUS, ZB_CODE

DEFAULT_HORIZON = 60

# Reporting order within a loan; the trailing columns make ties interchangeable rows.
WINDOW_ORDER = [PERIOD, "loan_age", "remaining_months_to_maturity", STATUS, ZB_CODE]


def flag_default_events(perf: DataFrame) -> DataFrame:
    """Add ``default_event`` (1/0) to every monthly row."""
    return perf.withColumn("default_event", default_event(STATUS, ZB_CODE))


def add_progress(perf: DataFrame) -> DataFrame:
    """Add ``progress`` = loan_age / (loan_age + remaining_months_to_maturity)."""
    return perf.withColumn("progress", progress("loan_age", "remaining_months_to_maturity"))


def observation_window(perf: DataFrame, horizon: int = DEFAULT_HORIZON) -> DataFrame:
    """First ``horizon`` rows of each loan with their position ``row_in_loan``."""
    w = Window.partitionBy(LOAN_KEY).orderBy(*[F.col(c).asc_nulls_first() for c in WINDOW_ORDER])
    return (
        perf.select(LOAN_KEY, *WINDOW_ORDER)
        .withColumn("row_in_loan", F.row_number().over(w))
        .filter(F.col("row_in_loan") <= horizon)
    )


def label_loans(perf: DataFrame, horizon: int = DEFAULT_HORIZON) -> DataFrame:
    """One row per loan: ``default``, ``undefaulted_progress`` and ``healthy_rows``.

    ``healthy_rows`` counts non-default rows in the window; a loan with none
    has no progress label and is dropped when labels are attached.
    """
    window = observation_window(perf, horizon)
    event = default_event(STATUS, ZB_CODE)
    prog = progress("loan_age", "remaining_months_to_maturity")
    return window.groupBy(LOAN_KEY).agg(
        F.max(event).cast("int").alias(LABEL),
        F.max(F.when(event == 0, prog)).alias(PROGRESS_LABEL),
        F.sum(1 - event).cast("long").alias("healthy_rows"),
    )


def labels_known_by(perf: DataFrame, years: Sequence[int], horizon: int = DEFAULT_HORIZON) -> DataFrame:
    """The labels of :func:`label_loans` as they were known before January of each of ``years``.

    The window follows reporting order, so its rows before a cut-off are the
    window of the rows reported by then.  The panel is read once for all years:
    rows are summed up by loan and reporting year, and each year's sums count
    for the cut-offs after it.
    """
    event = default_event(STATUS, ZB_CODE)
    prog = progress("loan_age", "remaining_months_to_maturity")
    yearly = observation_window(perf, horizon).groupBy(LOAN_KEY, F.floor(F.col(PERIOD) / 100).alias("__year")).agg(
        F.max(event).alias("event"), F.max(F.when(event == 0, prog)).alias("progress"), F.sum(1 - event).alias("healthy")
    )
    later = F.filter(F.array(*map(F.lit, years)).cast("array<int>"), lambda known_by: known_by > F.col("__year"))
    return yearly.withColumn("known_by", F.explode(later)).groupBy(LOAN_KEY, "known_by").agg(
        F.max("event").cast("int").alias(LABEL), F.max("progress").alias(PROGRESS_LABEL), F.sum("healthy").cast("long").alias("healthy_rows")
    )


def default_labels(labels: DataFrame) -> DataFrame:
    return labels.select(LOAN_KEY, LABEL)


def undefaulted_progress(labels: DataFrame) -> DataFrame:
    """Progress labels of loans with at least one healthy window row."""
    return labels.filter(F.col("healthy_rows") > 0).select(LOAN_KEY, PROGRESS_LABEL)


def public_labels(labels: DataFrame) -> DataFrame:
    return labels.select(LOAN_KEY, LABEL, PROGRESS_LABEL)
