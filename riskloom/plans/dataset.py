"""Labels and the modelling table.

``build_labels`` runs the window over the monthly panel once and writes the
result, so every later step (joins, counts, samples for range cuts, encoder
fits) reads a small per-loan table instead of recomputing the panel window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.operators.labels import DEFAULT_HORIZON, label_loans, public_labels
from riskloom.operators.ordering import DEFAULT_ROWS_PER_RANGE
from riskloom.operators.splits import recent_holdout, time_split
from riskloom.schemas import FLAG, LABEL, LOAN_KEY, MODEL_COLUMNS, PROGRESS_LABEL
from riskloom.session import materialize


def build_labels(perf: DataFrame, horizon: int = DEFAULT_HORIZON, path: str | None = None) -> DataFrame:
    """Label every loan of the panel and write the table as Parquet.

    The stored table also keeps ``healthy_rows`` (non-default window rows),
    which decides whether a loan can be labelled for modelling.
    """
    return materialize(label_loans(perf, horizon), "labels", path)


def attach_labels(loans: DataFrame, labels: DataFrame) -> DataFrame:
    """Inner join of loans to labels, keeping loans with a healthy window row.

    Both sides hold one row per loan, so the sort-merge join on the key has
    no hot keys; the seven origination columns the model never uses are not
    carried through it.
    """
    kept = labels.filter(F.col("healthy_rows") > 0).select(LOAN_KEY, LABEL, PROGRESS_LABEL)
    return loans.select(*MODEL_COLUMNS).join(kept, on=LOAN_KEY, how="inner").select(
        *MODEL_COLUMNS, LABEL, PROGRESS_LABEL
    )


def build_model_dataset(
    loans: DataFrame,
    labels: DataFrame,
    test_size: int = 1000,
    train_ratio: float = 0.9,
    path: str | None = None,
    rows_per_range: int = DEFAULT_ROWS_PER_RANGE,
) -> DataFrame:
    """Hold out the latest loans as 'test', label, then split the rest in time order.

    The holdout is taken from all origination rows before labels are
    attached, so it can end up with fewer than ``test_size`` labelled loans.
    The holdout is at most ``test_size`` keys, so it is broadcast.
    """
    holdout = F.broadcast(recent_holdout(loans, test_size).select(LOAN_KEY))
    labelled = materialize(attach_labels(loans, labels), "labelled")
    test = labelled.join(holdout, on=LOAN_KEY, how="left_semi").withColumn(FLAG, F.lit("test"))
    rest = labelled.join(holdout, on=LOAN_KEY, how="left_anti")
    split = time_split(rest, train_ratio, rows_per_range=rows_per_range)
    columns = [*MODEL_COLUMNS, LABEL, PROGRESS_LABEL, FLAG]
    return materialize(split.select(*columns).unionByName(test.select(*columns)), "model_dataset", path)
