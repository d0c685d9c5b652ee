"""Labels of several data sets of monthly history, kept in one store.

A data set is a quarter of origination, named by characters 2 to 5 of the loan
key ('13Q2').  The store holds two tables with one partition for each data set:
``default_labels`` and ``progress_labels``.  A run replaces the partitions of
the data sets it labels and leaves all others as they are.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators.labels import DEFAULT_HORIZON, label_loans
from riskloom.schemas import LABEL, LOAN_KEY, PROGRESS_LABEL
from riskloom.session import materialize, path_exists, scratch_path
from riskloom.sources.tables import label_inputs

DATA_SET = "data_set"
# Column types are stated, since a data set's name may look like a number.
_DEFAULTS = f"{LOAN_KEY} string, `{LABEL}` int, healthy_rows long, {DATA_SET} string"
_PROGRESS = f"{LOAN_KEY} string, {PROGRESS_LABEL} double, {DATA_SET} string"


def data_set_of(key: str = LOAN_KEY):
    return F.substring(key, 2, 4)


def label_data_sets(
    perf: DataFrame, store: str, data_sets: Sequence[str] | None = None, horizon: int = DEFAULT_HORIZON
) -> DataFrame:
    """Label the loans of ``data_sets`` (by default all) and store the labels.

    Loans without a healthy row in their window have a default label only.
    Returns the labels of these data sets, read back from the store.
    """
    if data_sets is not None:
        perf = perf.filter(data_set_of().isin(*data_sets))
    labels = materialize(label_loans(perf, horizon).withColumn(DATA_SET, data_set_of()), "data_set_labels")
    found = labels.groupBy(DATA_SET).agg(F.max("healthy_rows").alias("healthy")).collect()
    wanted = sorted({r[DATA_SET] for r in found} | set(data_sets or ()))
    with_progress = {r[DATA_SET] for r in found if r["healthy"]}
    _replace(labels.select(LOAN_KEY, LABEL, "healthy_rows", DATA_SET), _tables(store)[0], wanted, {r[DATA_SET] for r in found})
    healthy = labels.filter("healthy_rows > 0").select(LOAN_KEY, PROGRESS_LABEL, DATA_SET)
    _replace(healthy, _tables(store)[1], wanted, with_progress)
    return stored_labels(perf.sparkSession, store, wanted)


def stored_labels(spark: SparkSession, store: str, data_sets: Sequence[str] | None = None) -> DataFrame:
    """Stored labels with their data set, for all or some data sets; only their partitions are read."""
    defaults, progress = (spark.read.schema(s).parquet(p) for s, p in zip((_DEFAULTS, _PROGRESS), _tables(store)))
    if data_sets is not None:
        defaults, progress = (t.filter(F.col(DATA_SET).isin(*data_sets)) for t in (defaults, progress))
    return defaults.join(progress.drop(DATA_SET), LOAN_KEY, "left").select(DATA_SET, LOAN_KEY, LABEL, PROGRESS_LABEL, "healthy_rows")


def _tables(store: str) -> tuple[str, str]:
    return os.path.join(store, "default_labels"), os.path.join(store, "progress_labels")


def _replace(rows: DataFrame, path: str, data_sets: Sequence[str], filled: set[str]) -> None:
    """Write the partitions of ``data_sets``; rows of one data set share files, a large one is split."""
    by_data_set = rows.hint("rebalance", DATA_SET).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    by_data_set.partitionBy(DATA_SET).parquet(path)
    for name in data_sets:
        partition = os.path.join(path, f"{DATA_SET}={name}")
        if name not in filled and path_exists(rows.sparkSession, partition):
            rows.drop(DATA_SET).limit(0).write.mode("overwrite").parquet(partition)


def label_vintage_data_sets(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Label every data set of the monthly table."""
    return label_data_sets(label_inputs(spark, data_dir), store or scratch_path(spark, "label_store"))


# ---------------------------------------------------------------- reference SQL

LABEL_VINTAGE_DATA_SETS_SQL = """
WITH numbered AS (
  SELECT *, row_number() OVER (PARTITION BY loan_sequence_number ORDER BY monthly_reporting_period NULLS FIRST,
    loan_age NULLS FIRST, remaining_months_to_maturity NULLS FIRST, current_loan_delinquency_status NULLS FIRST,
    zero_balance_code NULLS FIRST) AS row_in_loan
  FROM loan_performance),
flagged AS (
  SELECT loan_sequence_number, loan_age, remaining_months_to_maturity AS remaining,
    current_loan_delinquency_status IS NULL OR current_loan_delinquency_status NOT IN ('XX', '0', '1', '2', 'R', '   ')
      OR coalesce(zero_balance_code IN (3, 6, 9), false) AS event
  FROM numbered WHERE row_in_loan <= 60)
SELECT substr(loan_sequence_number, 2, 4) AS data_set, loan_sequence_number, max(event::INTEGER) AS "default",
  max(loan_age::DOUBLE / nullif(loan_age + remaining, 0)) FILTER (NOT event) AS undefaulted_progress,
  count(*) FILTER (NOT event) AS healthy_rows
FROM flagged GROUP BY loan_sequence_number
"""
