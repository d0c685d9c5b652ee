"""Feature selection and min-max scaling, fitted on train rows.

Both fits are single aggregates whose results (a few numbers per column) are
the only data that reaches the driver.
"""

from __future__ import annotations

import json
import os
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskloom.functions import finite_or_null, long_form
from riskloom.operators.statistics import finite_view, pairwise_pearson

REPORT_SCHEMA = T.StructType(
    [
        T.StructField("column_name", T.StringType()),
        T.StructField("position", T.IntegerType()),
        T.StructField("null_ratio", T.DoubleType()),
        T.StructField("std", T.DoubleType()),
        T.StructField("dropped", T.BooleanType()),
        T.StructField("reason", T.StringType()),
    ]
)


@dataclass
class FeatureFilter:
    """Result of a feature-filter fit: per-candidate report and survivors."""

    report: list[tuple]
    kept: list[str]
    dropped: list[str]

    def report_frame(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(self.report, REPORT_SCHEMA)

    def transform(self, df: DataFrame) -> DataFrame:
        return df.drop(*self.dropped)


def fit_feature_filter(
    train: DataFrame,
    candidates: Sequence[str],
    max_null_ratio: float = 0.7,
    zero_var_threshold: float = 1e-13,
    corr_threshold: float = 0.70,
    run_correlations: bool = True,
) -> FeatureFilter:
    """Drop a candidate for nulls (ratio >= max), variance (std < threshold) or
    correlation (|r| > threshold with any earlier candidate, dropped or not).

    Correlations are Pearson over pairwise-complete rows; an undefined
    correlation drops nothing.
    """
    cols = list(candidates)
    view = finite_view(train, cols)
    row = view.agg(
        F.count(F.lit(1)).alias("__n"),
        *[F.count(c).alias(f"c{i}") for i, c in enumerate(cols)],
        *[F.stddev_samp(c).alias(f"s{i}") for i, c in enumerate(cols)],
    ).first()
    n = row["__n"]
    corr_hit: set[str] = set()
    if run_correlations:
        for c1, c2, _pairs, r in pairwise_pearson(train, cols):
            if r is not None and abs(r) > corr_threshold:
                corr_hit.add(c2)
    report, kept, dropped = [], [], []
    for i, c in enumerate(cols):
        null_ratio = (n - row[f"c{i}"]) / n if n else None
        std = row[f"s{i}"]
        std = None if std is None or (isinstance(std, float) and std != std) else float(std)
        reason = None
        if null_ratio is not None and null_ratio >= max_null_ratio:
            reason = "nulls"
        elif std is not None and std < zero_var_threshold:
            reason = "variance"
        elif c in corr_hit:
            reason = "correlation"
        report.append((c, i + 1, null_ratio, std, reason is not None, reason))
        (dropped if reason else kept).append(c)
    return FeatureFilter(report, kept, dropped)


@dataclass
class MinMaxScaling:
    """Train minima and maxima of kept features; constant features are dropped."""

    bounds: dict[str, tuple[float, float]]
    dropped: list[str]

    @property
    def features(self) -> list[str]:
        return list(self.bounds)

    def expressions(self):
        for c, (lo, hi) in self.bounds.items():
            yield c, (F.col(c).cast("double") - F.lit(lo)) / F.lit(hi - lo)

    def transform(self, df: DataFrame) -> DataFrame:
        """Wide form: scaled features replace the originals; constant ones are dropped."""
        scaled = dict(self.expressions())
        return df.select(
            *[scaled[c].alias(c) if c in scaled else F.col(c) for c in df.columns if c not in self.dropped]
        )

    def transform_long(self, df: DataFrame, keep: Sequence[str]) -> DataFrame:
        """Long form: (keep..., feature, value), one row per input row and kept feature."""
        return long_form(df, keep, list(self.expressions()))

    def save(self, spark: SparkSession, path: str) -> None:
        meta = {"bounds": self.bounds, "dropped": self.dropped}
        spark.createDataFrame([(json.dumps(meta),)], "meta string").coalesce(1).write.mode("overwrite").text(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "MinMaxScaling":
        meta = json.loads(spark.read.text(path).first()[0])
        return cls({k: tuple(v) for k, v in meta["bounds"].items()}, meta["dropped"])


def fit_minmax(train: DataFrame, features: Sequence[str]) -> MinMaxScaling:
    """Min and max over finite train values; a feature with max = min (or no values) is dropped."""
    cols = list(features)
    row = train.agg(
        *[F.min(finite_or_null(F.col(c).cast("double"))).alias(f"lo{i}") for i, c in enumerate(cols)],
        *[F.max(finite_or_null(F.col(c).cast("double"))).alias(f"hi{i}") for i, c in enumerate(cols)],
    ).first()
    bounds, dropped = {}, []
    for i, c in enumerate(cols):
        lo, hi = row[f"lo{i}"], row[f"hi{i}"]
        if lo is None or hi is None or hi == lo:
            dropped.append(c)
        else:
            bounds[c] = (float(lo), float(hi))
    return MinMaxScaling(bounds, dropped)
