"""Streaming jobs against the batch operators, over files that land in several batches."""

from __future__ import annotations

from pyspark.sql import functions as F

from riskloom.operators.labels import label_loans
from riskloom.streaming import labels, monitors


def _land(spark, frame, path, files):
    """Write the rows as ``files`` files by a hash, and read them as a stream of one file a batch."""
    for i in range(files):
        part = frame.filter(F.pmod(F.xxhash64(*frame.columns), F.lit(files)) == i)
        part.coalesce(1).write.mode("append").parquet(path)
    return spark.readStream.schema(frame.schema).option("maxFilesPerTrigger", 1).parquet(path)


def test_streamed_labels_equal_batch_labels_with_a_hot_loan(spark, small_dir, tmp_path):
    perf = spark.read.parquet(f"{small_dir}/loan_performance.parquet")
    hot = perf.withColumn("loan_sequence_number", F.lit("HOT"))
    rows = perf.unionByName(hot)
    root = str(tmp_path / "labels")
    source = _land(spark, rows, str(tmp_path / "landing"), 3)
    for _ in range(2):  # the restart finds nothing new
        labels.start_label_stream(spark, source, root, str(tmp_path / "ckpt")).awaitTermination()
    got, want = labels.current_labels(spark, root), label_loans(rows)
    got = got.select(*want.columns)
    assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()


def test_watermarked_counts_hold_the_last_month_in_any_time_zone(spark, tmp_path):
    rows = [("202401", "0", None), ("202401", "1", None), ("202402", "3", None), ("202403", "0", "03")]
    frame = spark.createDataFrame(rows, "m string, current_loan_delinquency_status string, zero_balance_code string")
    frame = frame.select(F.col("m").cast("int").alias("monthly_reporting_period"), *frame.columns[1:])
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        source = _land(spark, frame, str(tmp_path / "landing"), 2)
        monitors.start_watermarked_delinquency(source, str(tmp_path / "out"), str(tmp_path / "ckpt")).awaitTermination()
        got = {r[0]: r[1:3] for r in monitors.delinquency_by_month(spark, str(tmp_path / "out")).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert got == {202401: (2, 1), 202402: (1, 1), 202403: (1, 0)}


def test_months_of_a_loan_share_state(spark, tmp_path):
    rows = [(loan, year * 100 + month, "3" if loan == "A" else "0", None) for loan in ("A", "B", None) for year in (2023, 2024) for month in range(1, 13)]
    rows += [("A", 202301, "0", None), ("C", 202412, "0", None), ("C", -7, "0", None)]
    frame = spark.createDataFrame(rows, "loan_sequence_number string, monthly_reporting_period int, current_loan_delinquency_status string, zero_balance_code string")
    source, counts, loans = _land(spark, frame, str(tmp_path / "landing"), 3), str(tmp_path / "counts"), str(tmp_path / "loans")
    monitors.start_monthly_counts(source, counts, str(tmp_path / "ckpt1")).awaitTermination()
    query = monitors.start_monthly_loans(source, loans, str(tmp_path / "ckpt2"))
    query.awaitTermination()
    got = {r[0]: (r["rows"], r["loans"]) for r in monitors.monthly_default_counts(spark, counts, loans).collect()}
    want = {year * 100 + month: (3, 3) for year in (2023, 2024) for month in range(1, 13)}
    assert got == want | {202301: (4, 3), 202412: (4, 4), -7: (1, 1)}
    assert query.lastProgress["stateOperators"][0]["numRowsTotal"] == 8  # a loan and year each, not a loan and month
