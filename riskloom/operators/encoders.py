"""Category encoders fitted on train rows and applied to all rows.

All fits work on a long (column, level) view built with ``unpivot``, so ten
columns cost one scan and one aggregate.  Aggregates are partial (map-side),
so a level holding most of the rows is combined before the shuffle.  Fitted
state is a small level table plus scalars; it is saved as Parquet + JSON.
"""

from __future__ import annotations

import json
import os
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.operators.lookup import lookup_codes
from riskloom.schemas import CATEGORICAL_FEATURES, FLAG, LABEL, LOAN_KEY, TIME_KEY
from riskloom.session import materialize


def _long_levels(df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """(column, level, *keep) rows, one per input row and column."""
    return df.select(
        *keep,
        F.inline(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("level")) for c in columns])),
    )


def train_rows(df: DataFrame, flag_col: str = FLAG) -> DataFrame:
    return df.filter(F.col(flag_col) == "train") if flag_col in df.columns else df


# ---------------------------------------------------------------- ordinal


@dataclass
class OrdinalEncoding:
    """Fitted ordinal codes: ``levels`` has (column, level, code); ``sizes`` maps column -> K."""

    columns: list[str]
    levels: DataFrame
    sizes: dict[str, int]
    suffix: str = "_ord_enc"

    def transform(self, df: DataFrame) -> DataFrame:
        return encode(df, [self])

    def defaults(self) -> dict[str, Column]:
        return {c: F.lit(self.sizes.get(c, 0)).cast("int") for c in self.columns}

    def save(self, path: str) -> None:
        self.levels.write.mode("overwrite").parquet(os.path.join(path, "levels"))
        _write_json(self.levels.sparkSession, path, {"columns": self.columns, "sizes": self.sizes, "suffix": self.suffix})

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "OrdinalEncoding":
        meta = _read_json(spark, path)
        return cls(meta["columns"], spark.read.parquet(os.path.join(path, "levels")), meta["sizes"], meta["suffix"])


def fit_ordinal(train: DataFrame, columns: Sequence[str] = CATEGORICAL_FEATURES, rare_high: bool = True) -> OrdinalEncoding:
    """Rank train levels by row count (descending when ``rare_high``), ties by level text.

    The most frequent level gets 0; unseen and null levels get K, the
    column's level count.
    """
    counts = _long_levels(train, columns).filter(F.col("level").isNotNull()).groupBy("column", "level").count()
    order = F.col("count").desc() if rare_high else F.col("count").asc()
    w = Window.partitionBy("column").orderBy(order, F.col("level").asc())
    levels = counts.withColumn("code", (F.row_number().over(w) - 1).cast("int")).select("column", "level", "code")
    levels = materialize(levels, "ordinal_levels")
    sizes = {r["column"]: int(r["k"]) for r in levels.groupBy("column").agg(F.count(F.lit(1)).alias("k")).collect()}
    return OrdinalEncoding(list(columns), levels, {c: sizes.get(c, 0) for c in columns})


# ---------------------------------------------------------------- target


@dataclass
class TargetEncoding:
    """Fitted smoothed label means: ``levels`` has (column, level, code); unseen -> prior."""

    columns: list[str]
    levels: DataFrame
    prior: float
    suffix: str = "_enc"

    def transform(self, df: DataFrame) -> DataFrame:
        return encode(df, [self])

    def defaults(self) -> dict[str, Column]:
        return {c: F.lit(self.prior).cast("double") for c in self.columns}

    def save(self, path: str) -> None:
        self.levels.write.mode("overwrite").parquet(os.path.join(path, "levels"))
        _write_json(self.levels.sparkSession, path, {"columns": self.columns, "prior": self.prior, "suffix": self.suffix})

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "TargetEncoding":
        meta = _read_json(spark, path)
        return cls(meta["columns"], spark.read.parquet(os.path.join(path, "levels")), meta["prior"], meta["suffix"])


def fit_target(
    train: DataFrame,
    columns: Sequence[str] = CATEGORICAL_FEATURES,
    label: str = LABEL,
    order_by: Sequence[str] = (TIME_KEY, LOAN_KEY),
    a: float = 1.0,
    prior: float | None = None,
    drop_last: bool = True,
    early_stop: int | None = None,
) -> TargetEncoding:
    """Smoothed train label mean per level: (S + a * prior) / (m + a).

    With n train rows of a level in ``order_by`` order:

    * ``drop_last`` (default): m = n - 1 and S sums the first m rows, so the
      level's last row is left out and a one-row level gets the prior;
    * ``drop_last=False``: m = n and S sums every row;
    * ``early_stop=e``: m = min(n, e) - 1 over the earliest rows only.

    The last row is found with ``max_by`` inside the partial aggregate; the
    capped form keeps the earliest e rows per level with a group-limited
    window, which Spark also applies before the shuffle.
    """
    if prior is None:
        prior = train.agg(F.avg(F.col(label).cast("double"))).first()[0]
        prior = float(prior) if prior is not None else None
    order = F.struct(*[F.col(c) for c in order_by])
    long = _long_levels(train, columns, keep=[F.col(label).cast("double").alias("__y"), order.alias("__o")])
    long = long.filter(F.col("level").isNotNull())
    if early_stop is None:
        stats = long.groupBy("column", "level").agg(
            F.count(F.lit(1)).alias("n"),
            F.sum("__y").alias("s"),
            F.max_by("__y", "__o").alias("last"),
        )
        if drop_last:
            m = F.col("n") - 1
            s = F.col("s") - F.col("last")
        else:
            m, s = F.col("n"), F.col("s")
    else:
        counts = long.groupBy("column", "level").agg(F.count(F.lit(1)).alias("n"))
        w = Window.partitionBy("column", "level").orderBy("__o")
        first = long.withColumn("__rn", F.row_number().over(w)).filter(F.col("__rn") <= early_stop)
        stats = first.join(counts, ["column", "level"]).groupBy("column", "level").agg(
            F.first("n").alias("n"),
            F.sum(F.when(F.col("__rn") <= F.least(F.col("n"), F.lit(early_stop)) - 1, F.col("__y")).otherwise(0.0)).alias("s"),
        )
        m = F.least(F.col("n"), F.lit(early_stop)) - 1
        s = F.col("s")
    prior_term = F.lit(None).cast("double") if prior is None else F.lit(a * prior)
    code = (s + prior_term) / (m.cast("double") + F.lit(a))
    levels = materialize(stats.select("column", "level", code.alias("code")), "target_levels")
    return TargetEncoding(list(columns), levels, prior)


def encode(df: DataFrame, encodings: Sequence[OrdinalEncoding | TargetEncoding]) -> DataFrame:
    """Add the codes of several encodings of the same columns, with one join for each column."""
    first, *more = [e.levels.withColumnRenamed("code", e.suffix) for e in encodings]
    for levels in more:
        first = first.join(levels, ["column", "level"], "full")
    levels = materialize(first, "levels") if more else first
    return lookup_codes(df, levels, encodings[0].columns, {e.suffix: e.defaults() for e in encodings})


# ---------------------------------------------------------------- one-hot


@dataclass
class OneHotEncoding:
    """Indicator features fixed at fit time: '<column><sep><level>' plus '<column><sep>nan'.

    ``levels`` has (column, level), with a null level for the missing indicator.
    """

    columns: list[str]
    levels: DataFrame
    sep: str = "__"

    def _features(self) -> dict[str, tuple[str, str | None]]:
        found = sorted(
            ((r["column"], r["level"]) for r in self.levels.collect()),
            key=lambda f: (f[1] is None, self.columns.index(f[0]), f[1] or ""),
        )
        return {f"{c}{self.sep}{'nan' if level is None else level}": (c, level) for c, level in found}

    def names(self) -> list[str]:
        """Feature names: by column, then by level, with the missing indicators last."""
        return list(self._features())

    def transform(self, df: DataFrame) -> DataFrame:
        """Wide form: one int column per feature, for columns of few levels."""
        return df.select("*", *[
            F.col(c).eqNullSafe(F.lit(level)).cast("int").alias(name) for name, (c, level) in self._features().items()
        ])

    def transform_long(self, df: DataFrame, keep: Sequence[str] = (LOAN_KEY,)) -> DataFrame:
        """Long form: (keep..., feature, value), one row per input row and feature, for any number of levels."""
        values = _long_levels(df, self.columns, keep).withColumnRenamed("level", "__value")
        return values.join(self.levels, "column").select(
            *keep,
            F.concat("column", F.lit(self.sep), F.coalesce("level", F.lit("nan"))).alias("feature"),
            F.col("__value").eqNullSafe(F.col("level")).cast("int").alias("value"),
        )


def fit_one_hot(train: DataFrame, columns: Sequence[str], sep: str = "__") -> OneHotEncoding:
    """Distinct non-null train levels per column, and a missing indicator for each column."""
    missing = train.sparkSession.createDataFrame([(c, None) for c in columns], "column string, level string")
    found = _long_levels(train, columns).filter(F.col("level").isNotNull()).distinct()
    return OneHotEncoding(list(columns), materialize(found.unionByName(missing), "one_hot_levels"), sep)


# ---------------------------------------------------------------- persistence


def _write_json(spark: SparkSession, path: str, meta: dict) -> None:
    spark.createDataFrame([(json.dumps(meta),)], "meta string").coalesce(1).write.mode("overwrite").text(
        os.path.join(path, "meta")
    )


def _read_json(spark: SparkSession, path: str) -> dict:
    return json.loads(spark.read.text(os.path.join(path, "meta")).first()[0])
