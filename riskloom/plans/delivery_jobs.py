"""Jobs over delivered origination and monthly files.

Parsing validates every line and keeps rejected lines in a quarantine table;
ingestion merges valid lines into the loan tables exactly once per file;
label refresh recomputes labels only for loans a delivery touched.
"""

from __future__ import annotations

import math
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators.ingest import DeliveryLedger, loan_ledger, monthly_ledger
from riskloom.operators.labels import label_loans
from riskloom.plans.dataset import build_labels
from riskloom.schemas import LABEL, LABEL_INPUT_COLUMNS, LOAN_KEY, PROGRESS_LABEL
from pyspark.sql.types import StructType

from riskloom.session import artifact_dir, materialize, read_if_written, scratch_path
from riskloom.sources.delivery import (
    ORIGINATION_LAYOUT,
    PERFORMANCE_LAYOUT,
    Layout,
    annotate,
    rejected_lines,
    valid_rows,
)
from riskloom.sources.tables import origination, origination_lines, performance, performance_lines

HASH_BUCKETS = 50
ROWS_PER_FILE = 2_000_000


def parse_lines(lines: DataFrame, layout: Layout, quarantine_path: str | None = None) -> DataFrame:
    """Typed rows of the valid lines; the others are written to their own table with file, line and reason."""
    annotated = annotate(lines, layout)
    materialize(rejected_lines(annotated, layout, f"{layout.name}_lines"), "quarantine", quarantine_path)
    return valid_rows(annotated, layout)


def parse_origination_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_lines(origination_lines(spark, data_dir), ORIGINATION_LAYOUT)


def parse_performance_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_lines(performance_lines(spark, data_dir), PERFORMANCE_LAYOUT)


def quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    orig = rejected_lines(annotate(origination_lines(spark, data_dir), ORIGINATION_LAYOUT), ORIGINATION_LAYOUT, "origination_lines")
    perf = rejected_lines(annotate(performance_lines(spark, data_dir), PERFORMANCE_LAYOUT), PERFORMANCE_LAYOUT, "performance_lines")
    return orig.unionByName(perf)


def quarantine_bad_lines(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Rejected lines of both deliveries, written to their own table."""
    return materialize(quarantine(spark, data_dir), "quarantine", path)


def write_bucketed(rows: DataFrame, path: str, buckets: int = HASH_BUCKETS, rows_per_file: int = ROWS_PER_FILE) -> None:
    """Write rows partitioned by ``row_hash`` = pmod(xxhash64(loan key), buckets).

    Rows are shuffled on (row_hash, salt) so each bucket is written by
    several tasks of bounded size instead of one task per bucket.
    """
    n = rows.count()
    salts = max(1, math.ceil(n / (buckets * rows_per_file)))
    tagged = rows.withColumn("row_hash", F.pmod(F.xxhash64(F.col(LOAN_KEY)), F.lit(buckets)).cast("int"))
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in rows.columns]), F.lit(salts))
    tagged.repartition(buckets * salts, "row_hash", salt).write.mode("overwrite").partitionBy("row_hash").parquet(path)


def convert_lines_to_parquet(
    spark: SparkSession, orig_lines: DataFrame, perf_lines: DataFrame, out_dir: str, buckets: int = HASH_BUCKETS
) -> DataFrame:
    """Parse both deliveries, write valid rows as bucketed Parquet data sets and
    rejected lines to a quarantine table; report what was written."""
    report = []
    rejected = []
    for name, lines, layout in (("origination", orig_lines, ORIGINATION_LAYOUT), ("performance", perf_lines, PERFORMANCE_LAYOUT)):
        ann = materialize(annotate(lines, layout), f"annotated_{name}")
        path = os.path.join(out_dir, name)
        write_bucketed(valid_rows(ann, layout), path, buckets)
        back = spark.read.parquet(path)
        stats = back.agg(
            F.count(F.lit(1)).alias("rows_written"),
            F.count_distinct(LOAN_KEY).alias("loans"),
            F.count_distinct("row_hash").cast("int").alias("buckets"),
        ).first()
        report.append((name, stats["rows_written"], stats["loans"], stats["buckets"]))
        rejected.append(rejected_lines(ann, layout, f"{name}_lines"))
    rejected[0].unionByName(rejected[1]).write.mode("overwrite").parquet(os.path.join(out_dir, "quarantine"))
    return spark.createDataFrame(report, "dataset string, rows_written bigint, loans bigint, buckets int")


def convert_to_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    out = scratch_path(spark, "converted")
    return convert_lines_to_parquet(spark, origination_lines(spark, data_dir), performance_lines(spark, data_dir), out)


def _ingest(ledger: DeliveryLedger, lines: DataFrame, layout: Layout) -> DataFrame:
    ann = materialize(annotate(lines, layout), f"annotated_{layout.name}")
    quarantined = os.path.join(ledger.root, "_quarantine")
    rejected = rejected_lines(ann, layout, f"{layout.name}_lines")
    before = read_if_written(ledger.spark, quarantined)
    if before is not None:
        rejected = rejected.join(before.select("file_name", "line_number"), ["file_name", "line_number"], "left_anti").select(before.columns)
    rejected.write.mode("append").parquet(quarantined)
    delivered = valid_rows(ann, layout, keep_delivery=True)
    return ledger.apply(delivered)


def ingest_origination(spark: SparkSession, root: str, base: DataFrame, lines: DataFrame) -> DataFrame:
    """Apply pending origination files under ``root``: new loans inserted, re-delivered loans replaced."""
    return _ingest(loan_ledger(spark, root, base), lines, ORIGINATION_LAYOUT)


def ingest_performance(spark: SparkSession, root: str, base: DataFrame, lines: DataFrame) -> DataFrame:
    """Apply pending monthly files under ``root``: restated (loan, month) pairs replaced."""
    return _ingest(monthly_ledger(spark, root, base), lines, PERFORMANCE_LAYOUT)


def ingest_origination_delivery(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Apply the delivered origination files; those that an earlier call applied are not applied again."""
    root = root or artifact_dir(spark, data_dir, "loan_table")
    return ingest_origination(spark, root, origination(spark, data_dir), origination_lines(spark, data_dir))


def ingest_performance_delivery(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Apply the delivered monthly files; those that an earlier call applied are not applied again."""
    root = root or artifact_dir(spark, data_dir, "monthly_table")
    return ingest_performance(spark, root, performance(spark, data_dir), performance_lines(spark, data_dir))


def refresh_labels(
    stored_labels: DataFrame, merged_perf: DataFrame, touched_keys: DataFrame, path: str | None = None
) -> DataFrame:
    """Recompute labels of touched loans over the merged panel and upsert them.

    Only the touched loans' monthly rows go through the window; untouched
    loans keep their stored labels.
    """
    touched = touched_keys.select(LOAN_KEY).distinct()
    touched = materialize(touched, "touched_loans")
    fresh = label_loans(merged_perf.select(*LABEL_INPUT_COLUMNS).join(touched, LOAN_KEY, "left_semi"))
    kept = stored_labels.join(touched, LOAN_KEY, "left_anti")
    cols = [LOAN_KEY, LABEL, PROGRESS_LABEL, "healthy_rows"]
    return materialize(kept.select(*cols).unionByName(fresh.select(*cols)), "labels_refreshed", path)


def refresh_labels_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    perf = performance(spark, data_dir)
    stored = build_labels(perf.select(*LABEL_INPUT_COLUMNS))
    root = scratch_path(spark, "monthly_table")
    lines = performance_lines(spark, data_dir)
    merged = ingest_performance(spark, root, perf, lines)
    delivered = valid_rows(annotate(lines, PERFORMANCE_LAYOUT), PERFORMANCE_LAYOUT)
    return refresh_labels(stored, merged, delivered).select(LOAN_KEY, LABEL, PROGRESS_LABEL)


def summary_etl(spark: SparkSession, csv_path: str, out_path: str, schema: StructType | None = None) -> DataFrame:
    """Read a headered CSV, summarise its numeric columns, write the summary as Parquet.

    Without a ``schema`` types are inferred, and codes written in digits count as numbers.
    """
    from riskloom.operators.profiling import describe, numeric_columns

    table = spark.read.csv(csv_path, schema=schema, header=True, inferSchema=schema is None)
    cols = numeric_columns(table)
    desc = describe(table, cols).collect()
    stats = [("count", "count"), ("mean", "mean"), ("std", "std"), ("min", "min"),
             ("25%", "p25"), ("50%", "p50"), ("75%", "p75"), ("max", "max")]
    by_col = {r["column_name"]: r for r in desc}
    rows = []
    for label, key in stats:
        vals = []
        for c in cols:
            v = by_col[c][key]
            if key != "count" and by_col[c]["count"] == 0:
                v = None
            vals.append(None if v is None else float(v))
        rows.append((label, *vals))
    schema = "statistic string, " + ", ".join(f"`{c}` double" for c in cols)
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(out_path)
    return spark.read.parquet(out_path)
