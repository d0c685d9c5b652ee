"""Jobs that build the modelling table and its splits.

``*_SQL`` constants restate the results in plain SQL (DuckDB dialect) and are
used as test oracles.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators import splits
from riskloom.plans.dataset import build_labels
from riskloom.plans.dataset import build_model_dataset as assemble
from riskloom.plans.label_jobs import ATTACH_LABELS_SQL, labelled_loans
from riskloom.schemas import FLAG, LABEL, LOAN_KEY, TIME_KEY
from riskloom.sources.tables import label_inputs, origination

AS_OF = dt.date(2023, 1, 1)


def model_dataset(spark: SparkSession, data_dir: str, test_size: int = 1000, train_ratio: float = 0.9) -> DataFrame:
    """The written modelling table: labelled loans flagged 'train', 'val' or 'test'."""
    labels = build_labels(label_inputs(spark, data_dir))
    return assemble(origination(spark, data_dir), labels, test_size, train_ratio)


def build_model_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    return model_dataset(spark, data_dir)


def recent_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    return splits.recent_holdout(origination(spark, data_dir), 1000)


def time_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return splits.time_split(labelled_loans(spark, data_dir), 0.9).select(LOAN_KEY, TIME_KEY, FLAG)


def time_split_three_way(spark: SparkSession, data_dir: str) -> DataFrame:
    return splits.time_split_three_way(labelled_loans(spark, data_dir), (0.8, 0.1, 0.1)).select(LOAN_KEY, TIME_KEY, FLAG)


def random_split(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    return splits.random_split(labelled_loans(spark, data_dir), 0.8, seed).select(LOAN_KEY, FLAG)


def aged_window_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return splits.aged_window_split(labelled_loans(spark, data_dir), AS_OF).select(LOAN_KEY, TIME_KEY, FLAG)


def split_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    ds = model_dataset(spark, data_dir)
    return ds.groupBy(FLAG).agg(
        F.count(F.lit(1)).alias("loans"), F.sum(LABEL).cast("long").alias("defaults")
    ).select(FLAG, "loans", "defaults", (F.col("defaults") / F.col("loans").cast("double")).alias("default_rate"))


# ---------------------------------------------------------------- reference SQL

RECENT_HOLDOUT_SQL = """
SELECT loan_sequence_number, first_payment_date FROM loan_origination
ORDER BY first_payment_date DESC, loan_sequence_number DESC LIMIT 1000
"""

TIME_SPLIT_SQL = f"""
SELECT loan_sequence_number, first_payment_date,
       CASE WHEN rn::DOUBLE / n <= 0.9 THEN 'train' ELSE 'val' END AS flag
FROM (SELECT *, row_number() OVER (ORDER BY first_payment_date, loan_sequence_number) AS rn,
             count(*) OVER () AS n FROM ({ATTACH_LABELS_SQL}) a) t
"""

TIME_SPLIT_THREE_WAY_SQL = f"""
SELECT loan_sequence_number, first_payment_date,
       CASE WHEN rn::DOUBLE / n <= 0.8 THEN 'train' WHEN rn::DOUBLE / n <= 0.8 + 0.1 THEN 'test' ELSE 'val' END AS flag
FROM (SELECT *, row_number() OVER (ORDER BY first_payment_date, loan_sequence_number) AS rn,
             count(*) OVER () AS n FROM ({ATTACH_LABELS_SQL}) a) t
"""

AGED_WINDOW_SPLIT_SQL = f"""
WITH a AS (SELECT *, make_date((first_payment_date // 100)::INTEGER, (first_payment_date % 100)::INTEGER, 1) AS ts
           FROM ({ATTACH_LABELS_SQL}) x),
b AS (SELECT min(ts) AS lo FROM a),
dev AS (SELECT a.* FROM a, b WHERE ts >= b.lo + INTERVAL 180 DAY AND ts < DATE '2023-01-01' - INTERVAL 260 DAY),
num AS (SELECT *, row_number() OVER (ORDER BY ts, loan_sequence_number) AS rn, count(*) OVER () AS n FROM dev)
SELECT loan_sequence_number, first_payment_date,
       CASE WHEN rn::DOUBLE / n <= 0.8 THEN 'train' ELSE 'test' END AS flag FROM num
UNION ALL
SELECT loan_sequence_number, first_payment_date, 'val' AS flag FROM a
WHERE ts >= DATE '2023-01-01' - INTERVAL 190 DAY AND ts < DATE '2023-01-01' - INTERVAL 70 DAY
"""

MODEL_DATASET_SQL = f"""
WITH lab AS ({ATTACH_LABELS_SQL}),
hold AS ({RECENT_HOLDOUT_SQL}),
rest AS (SELECT * FROM lab WHERE loan_sequence_number NOT IN (SELECT loan_sequence_number FROM hold)),
num AS (SELECT *, row_number() OVER (ORDER BY first_payment_date, loan_sequence_number) AS rn,
               count(*) OVER () AS n FROM rest)
SELECT * EXCLUDE (rn, n), CASE WHEN rn::DOUBLE / n <= 0.9 THEN 'train' ELSE 'val' END AS flag FROM num
UNION ALL
SELECT *, 'test' AS flag FROM lab WHERE loan_sequence_number IN (SELECT loan_sequence_number FROM hold)
"""

BUILD_MODEL_DATASET_SQL = MODEL_DATASET_SQL

SPLIT_SIZES_SQL = f"""
SELECT flag, count(*) AS loans, sum("default")::BIGINT AS defaults,
       sum("default")::DOUBLE / count(*) AS default_rate
FROM ({MODEL_DATASET_SQL}) d GROUP BY flag
"""
