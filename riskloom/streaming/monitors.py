"""Running counts and latest status per loan over a stream of monthly rows.

All three are streaming aggregations with partial (map-side) aggregation
before the state store, so a loan re-sent many times is combined within each
task before it reaches its state partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions import default_event, month_start
from riskloom.schemas import LOAN_KEY, PERIOD, STATUS, ZB_CODE
from riskloom.streaming.sinks import latest_per_key, latest_snapshot, read_log, write_batch

#: Values of a reporting month (year and month, as 201407) that share a row of bits: half a hundred hold a year.
_MONTHS = 50


def _start(frame: DataFrame, mode: str, root: str, checkpoint: str, trigger: dict | None):
    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.withColumn("batch_id", F.lit(batch_id)), root, batch_id)

    w = frame.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(sink)
    return w.trigger(**(trigger or {"availableNow": True})).start()


def start_monthly_counts(source: DataFrame, root: str, checkpoint: str, trigger: dict | None = None):
    """Rows and default-event rows per reporting month (complete snapshots per batch)."""
    counts = source.groupBy(PERIOD).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(default_event(STATUS, ZB_CODE)).cast("long").alias("default_rows"),
    )
    return _start(counts, "complete", root, checkpoint, trigger)


def start_monthly_loans(source: DataFrame, root: str, checkpoint: str, trigger: dict | None = None):
    """Months reported by each loan, one bit a month, so that the state grows by a row per loan and year."""
    months = source.groupBy(LOAN_KEY, F.floor(F.col(PERIOD) / _MONTHS).alias("span")).agg(
        F.bit_or(F.expr(f"shiftleft(1L, int(pmod({PERIOD}, {_MONTHS})))")).alias("months")
    )
    return _start(months, "update", root, checkpoint, trigger)


def monthly_default_counts(spark: SparkSession, counts_root: str, loans_root: str) -> DataFrame:
    """Rows, default-event rows and distinct loans per month, as of the last batch."""
    # A later batch repeats a loan's earlier months.
    months = read_log(spark, loans_root).groupBy(LOAN_KEY, "span").agg(F.bit_or("months").alias("months"))
    reported = F.filter(F.sequence(F.lit(0), F.lit(_MONTHS - 1)), lambda i: F.getbit("months", i) == 1)
    loans = months.select("span", F.explode(reported).alias("month")).groupBy(
        (F.col("span") * _MONTHS + F.col("month")).cast("int").alias(PERIOD)
    ).agg(F.count(F.lit(1)).alias("loans"))
    return latest_snapshot(spark, counts_root).join(loans, PERIOD, "left").select(PERIOD, "rows", "default_rows", "loans")


def start_latest_status(source: DataFrame, root: str, checkpoint: str, trigger: dict | None = None):
    """Per loan: latest month, largest status and balance within it, rows seen.

    ``max(struct(month, x))`` picks the largest x among rows of the latest
    month; a null status sorts first, so a non-null one wins when present.
    """
    latest = source.groupBy(LOAN_KEY).agg(
        F.max(PERIOD).alias("latest_period"),
        F.max(F.struct(F.col(PERIOD), F.col(STATUS))).alias("__s"),
        F.max(F.struct(F.col(PERIOD), F.col("current_actual_upb"))).alias("__u"),
        F.count(F.lit(1)).alias("rows_seen"),
    ).select(
        LOAN_KEY,
        "latest_period",
        F.col(f"__s.{STATUS}").alias("latest_status"),
        F.col("__u.current_actual_upb").alias("latest_upb"),
        "rows_seen",
    )
    return _start(latest, "update", root, checkpoint, trigger)


def start_watermarked_delinquency(
    source: DataFrame, root: str, checkpoint: str, delay: str = "62 days", trigger: dict | None = None
):
    """Monthly delinquency counts in event time with a watermark.

    A row's event time is the first day of its reporting month.  Each batch
    writes the new counts of the months it touched, so the latest months can
    be read at any time; rows arriving more than ``delay`` behind the latest
    month seen are dropped, and the state of such months is released.
    """
    ev = source.select(
        F.to_timestamp(month_start(PERIOD)).alias("event_time"),
        STATUS,
        ZB_CODE,
    ).withWatermark("event_time", delay)
    counts = ev.groupBy("event_time").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum((F.col(STATUS).isNotNull() & ~F.col(STATUS).isin("0", "XX", "   ")).cast("int")).cast("long").alias("delinquent_rows"),
        F.sum(default_event(STATUS, ZB_CODE)).cast("long").alias("default_rows"),
    ).select(
        (F.year("event_time") * 100 + F.month("event_time")).cast("int").alias(PERIOD),
        "rows",
        "delinquent_rows",
        "default_rows",
    )
    return _start(counts, "update", root, checkpoint, trigger)


def delinquency_by_month(spark: SparkSession, root: str) -> DataFrame | None:
    """Latest counts of every month seen; None before the first batch."""
    log = read_log(spark, root)
    if log is None:
        return None
    return latest_per_key(log, [PERIOD], ["batch_id"]).select(PERIOD, "rows", "delinquent_rows", "default_rows")
