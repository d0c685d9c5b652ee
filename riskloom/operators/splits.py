"""Out-of-time, random and calendar splits of labelled loans.

Every split numbers rows with :mod:`riskloom.operators.ordering`, so no split
funnels the table through one task, and every order ends in the loan key so
results do not depend on partitioning.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions import month_start
from riskloom.operators.ordering import DEFAULT_ROWS_PER_RANGE, number_rows
from riskloom.schemas import FLAG, LOAN_KEY, TIME_KEY


def recent_holdout(loans: DataFrame, test_size: int = 1000) -> DataFrame:
    """The ``test_size`` latest loans by first payment month, ties by higher key.

    A bounded top-k: Spark plans it as ``TakeOrderedAndProject``, keeping at
    most ``test_size`` rows per task.
    """
    return (
        loans.select(LOAN_KEY, TIME_KEY)
        .orderBy(F.col(TIME_KEY).desc(), F.col(LOAN_KEY).desc())
        .limit(test_size)
    )


def _ratio(rn: str, n: int):
    return F.col(rn).cast("double") / F.lit(float(n))


def time_split(
    labelled: DataFrame,
    train_ratio: float = 0.9,
    time_col: str = TIME_KEY,
    rows_per_range: int = DEFAULT_ROWS_PER_RANGE,
) -> DataFrame:
    """Earliest ``train_ratio`` share of rows by (time, key) is 'train', the rest 'val'."""
    numbered = number_rows(labelled, [(time_col, True), (LOAN_KEY, True)], "__rn", rows_per_range)
    n = labelled.count()
    flag = F.when(_ratio("__rn", n) <= train_ratio, "train").otherwise("val")
    return numbered.withColumn(FLAG, flag).drop("__rn")


def time_split_three_way(
    labelled: DataFrame,
    ratios: tuple[float, float, float] = (0.8, 0.1, 0.1),
    time_col: str = TIME_KEY,
    rows_per_range: int = DEFAULT_ROWS_PER_RANGE,
) -> DataFrame:
    """'train', then 'test', then 'val' in time order; a row on the second cut is 'test'."""
    numbered = number_rows(labelled, [(time_col, True), (LOAN_KEY, True)], "__rn", rows_per_range)
    n = labelled.count()
    r = _ratio("__rn", n)
    cut1, cut2 = ratios[0], ratios[0] + ratios[1]
    flag = F.when(r <= cut1, "train").when(r <= cut2, "test").otherwise("val")
    return numbered.withColumn(FLAG, flag).drop("__rn")


def random_split(
    labelled: DataFrame,
    train_ratio: float = 0.8,
    seed: int = 42,
    rows_per_range: int = DEFAULT_ROWS_PER_RANGE,
) -> DataFrame:
    """Seeded split with exactly ceil((1 - ratio) * N) 'test' rows.

    Rows are ordered by a seeded hash of the key (key as tie-break), so the
    result depends only on the seed and the keys.
    """
    hashed = labelled.withColumn("__h", F.xxhash64(F.lit(seed), F.col(LOAN_KEY)))
    numbered = number_rows(hashed, [("__h", True), (LOAN_KEY, True)], "__rn", rows_per_range)
    n = labelled.count()
    n_test = math.ceil(round((1.0 - train_ratio) * n, 9))
    flag = F.when(F.col("__rn") <= n_test, "test").otherwise("train")
    return numbered.withColumn(FLAG, flag).drop("__rn", "__h")


def aged_window_split(
    labelled: DataFrame,
    as_of: dt.date,
    aged_interval_days: int = 70,
    oot_requirement_days: int = 120,
    max_lookback_days: int = 180,
    dev_train_ratio: float = 0.8,
    time_col: str = TIME_KEY,
    rows_per_range: int = DEFAULT_ROWS_PER_RANGE,
) -> DataFrame:
    """Calendar split around ``as_of``.

    Development rows, ts in [min(ts) + lookback, as_of - 2A - O), are cut
    ``dev_train_ratio`` into 'train'/'test' in time order; validation rows,
    ts in [as_of - A - O, as_of - A), are 'val'; everything else is dropped.
    ts is the first day of the ``time_col`` month.
    """
    a, o = aged_interval_days, oot_requirement_days
    ts = month_start(time_col)
    with_ts = labelled.withColumn("__ts", ts)
    min_ts = with_ts.agg(F.min("__ts")).first()[0]
    if min_ts is None:
        return labelled.withColumn(FLAG, F.lit(None).cast("string")).limit(0)
    dev_lo = min_ts + dt.timedelta(days=max_lookback_days)
    dev_hi = as_of - dt.timedelta(days=2 * a + o)
    val_lo = as_of - dt.timedelta(days=a + o)
    val_hi = as_of - dt.timedelta(days=a)
    dev = with_ts.filter((F.col("__ts") >= F.lit(dev_lo)) & (F.col("__ts") < F.lit(dev_hi)))
    val = with_ts.filter((F.col("__ts") >= F.lit(val_lo)) & (F.col("__ts") < F.lit(val_hi)))
    n = dev.count()
    numbered = number_rows(dev, [("__ts", True), (LOAN_KEY, True)], "__rn", rows_per_range)
    dev_flagged = numbered.withColumn(
        FLAG, F.when(_ratio("__rn", max(n, 1)) <= dev_train_ratio, "train").otherwise("test")
    ).drop("__rn")
    return dev_flagged.unionByName(val.withColumn(FLAG, F.lit("val"))).drop("__ts")
