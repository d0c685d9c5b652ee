"""Cleaning: types, not-available codes, infinities, imputation, null columns.

Each function is a single projection (one ``select``), so a chain of them
collapses into one whole-stage-codegen span over the scan.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskloom.functions import finite_or_null
from riskloom.schemas import (
    CATEGORICAL_FEATURES,
    CATEGORICAL_SENTINELS,
    NUMERIC_FEATURES,
    NUMERIC_SENTINELS,
)

MISSING_LEVEL = "missing"


def _replace(df: DataFrame, exprs: Mapping[str, object]) -> DataFrame:
    return df.select(*[exprs[c].alias(c) if c in exprs else F.col(c) for c in df.columns])


def cast_types(
    df: DataFrame,
    numeric: Sequence[str] = NUMERIC_FEATURES,
    categorical: Sequence[str] = CATEGORICAL_FEATURES,
) -> DataFrame:
    """Numeric roles to bigint, categorical roles to string; nulls stay null."""
    exprs = {c: F.col(c).cast("bigint") for c in numeric if c in df.columns}
    exprs.update({c: F.col(c).cast("string") for c in categorical if c in df.columns})
    return _replace(df, exprs)


def numeric_sentinels(df: DataFrame, codes: Mapping[str, int] = NUMERIC_SENTINELS) -> DataFrame:
    """Turn each numeric column's not-available code into null."""
    return _replace(df, {c: F.nullif(F.col(c), F.lit(v)) for c, v in codes.items() if c in df.columns})


def categorical_sentinels(df: DataFrame, codes: Mapping[str, str] = CATEGORICAL_SENTINELS) -> DataFrame:
    """Turn values exactly equal to a categorical not-available code into null."""
    return _replace(df, {c: F.nullif(F.col(c), F.lit(v)) for c, v in codes.items() if c in df.columns})


def infinity_to_null(df: DataFrame) -> DataFrame:
    """+Infinity, -Infinity and NaN to null in every float/double column."""
    floating = (T.DoubleType, T.FloatType)
    return _replace(
        df, {f.name: finite_or_null(f.name) for f in df.schema.fields if isinstance(f.dataType, floating)}
    )


def seller_servicer_match(df: DataFrame, seller: str = "seller_name", servicer: str = "servicer_name") -> DataFrame:
    """1 when the two names are the same exact text or both null, else 0."""
    return df.withColumn("seller_servicer_match", F.col(seller).eqNullSafe(F.col(servicer)).cast("int"))


def impute_categorical(df: DataFrame, columns: Sequence[str] = CATEGORICAL_FEATURES) -> DataFrame:
    """Add ``was_missing_<c>`` and fill nulls with the level 'missing'."""
    cols = [c for c in columns if c in df.columns]
    return df.select(
        *[F.coalesce(F.col(c), F.lit(MISSING_LEVEL)).alias(c) if c in cols else F.col(c) for c in df.columns],
        *[F.col(c).isNull().cast("int").alias(f"was_missing_{c}") for c in cols],
    )


def impute_numeric(df: DataFrame, columns: Sequence[str] = NUMERIC_FEATURES) -> DataFrame:
    """Add ``was_missing_<c>`` and fill nulls with 0."""
    cols = [c for c in columns if c in df.columns]
    return df.select(
        *[F.coalesce(F.col(c), F.lit(0)).alias(c) if c in cols else F.col(c) for c in df.columns],
        *[F.col(c).isNull().cast("int").alias(f"was_missing_{c}") for c in cols],
    )


def null_column_report(df: DataFrame) -> DataFrame:
    """Per column: null count, row count, and whether it would be dropped.

    One aggregate over the table; NaN is a value, not null.
    """
    aggs = [F.count(F.lit(1)).alias("__rows")] + [
        F.count_if(F.col(f"`{c}`").isNull()).alias(f"n{i}") for i, c in enumerate(df.columns)
    ]
    row = df.agg(*aggs)
    stacked = row.select(
        F.col("__rows").alias("rows"),
        F.inline(
            F.array(
                *[F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").alias("nulls")) for i, c in enumerate(df.columns)]
            )
        ),
    )
    return stacked.select(
        "column_name",
        "nulls",
        "rows",
        (F.col("nulls") == F.col("rows")).alias("drop_if_all"),
        (F.col("nulls") > 0).alias("drop_if_any"),
    )


def drop_null_columns(df: DataFrame, how: str = "all") -> DataFrame:
    """Drop columns that are entirely null (``how='all'``) or hold any null (``'any'``)."""
    flag = "drop_if_all" if how == "all" else "drop_if_any"
    dropped = [r["column_name"] for r in null_column_report(df).filter(F.col(flag)).collect()]
    return df.drop(*dropped)
