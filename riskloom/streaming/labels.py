"""Default labels maintained while monthly rows stream in.

A loan's label depends only on its first ``horizon`` rows in reporting order,
and a row that is not among the first of its own batch can never be among the
first of all rows.  Each batch therefore stores at most ``horizon`` rows per
loan, and the labels of the loans it touches are computed from the stored rows
by the same operator as in batch jobs, whatever the arrival order.  Rows and
labels are written under the batch id, so a replayed batch replaces its own.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators.labels import DEFAULT_HORIZON, label_loans, observation_window
from riskloom.schemas import LABEL_INPUT_COLUMNS, LOAN_KEY
from riskloom.streaming.sinks import batch_path, latest_per_key, read_log, write_batch


def start_label_stream(
    spark: SparkSession,
    source: DataFrame,
    root: str,
    checkpoint: str,
    horizon: int = DEFAULT_HORIZON,
    trigger: dict | None = None,
):
    """Start the query; ``source`` is a streaming DataFrame with the label input columns."""
    windows, labels = os.path.join(root, "windows"), os.path.join(root, "labels")

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(observation_window(batch, horizon).drop("row_in_loan"), windows, batch_id)
        touched = spark.read.parquet(batch_path(windows, batch_id)).select(LOAN_KEY).distinct()
        stored = read_log(spark, windows).filter(F.col("batch_id") <= batch_id)
        write_batch(label_loans(stored.join(touched, LOAN_KEY, "left_semi"), horizon), labels, batch_id)

    writer = source.select(*LABEL_INPUT_COLUMNS).writeStream.option("checkpointLocation", checkpoint).foreachBatch(sink)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def current_labels(spark: SparkSession, root: str) -> DataFrame | None:
    """Latest labels per loan; None before the first batch."""
    log = read_log(spark, os.path.join(root, "labels"))
    return None if log is None else latest_per_key(log, [LOAN_KEY], ["batch_id"])
