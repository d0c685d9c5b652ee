"""Derived calendar features and merging feature sets by key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskloom.functions import month_start
from riskloom.schemas import FLAG, LABEL, LOAN_KEY, PROGRESS_LABEL, TIME_KEY

# Columns that must never feed a derived feature.
NEVER_DERIVE = (LABEL, PROGRESS_LABEL, FLAG)


def derive_calendar_features(loans: DataFrame, month_col: str = TIME_KEY, key: str = LOAN_KEY) -> DataFrame:
    """Year, month, day and weekday (Monday = 0) of the first day of a YYYYMM month."""
    if month_col in NEVER_DERIVE:
        raise ValueError(f"{month_col} may not feed derived features")
    d = month_start(month_col)
    prefix = month_col.replace("_date", "")
    return loans.select(
        key,
        F.year(d).alias(f"{prefix}_year"),
        F.month(d).alias(f"{prefix}_month"),
        F.dayofmonth(d).alias(f"{prefix}_day"),
        F.weekday(d).alias(f"{prefix}_weekday"),
    )


def derive_features_by_type(df: DataFrame, key: str, labels: Sequence[str] = ()) -> DataFrame:
    """Features of every date and text column of a table, whatever the columns are called.

    A date or timestamp column ``c`` gives ``c_year``, ``c_month``, ``c_day``
    and ``c_weekday`` (Monday = 0); a timestamp counts by its stored value, not
    by the session's time zone.  A text column gives ``c_length`` in characters
    and ``c_words``, the runs between spaces, tabs and line ends.  The key and
    ``labels`` feed no feature; nulls give nulls.  One row per input row.
    """
    features = []
    for field in df.schema:
        c = F.col(f"`{field.name}`")
        if field.name in (key, *labels, *NEVER_DERIVE):
            continue
        if isinstance(field.dataType, (T.DateType, T.TimestampType, T.TimestampNTZType)):
            if isinstance(field.dataType, T.TimestampType):
                day = F.date_from_unix_date(F.floor(F.unix_micros(c) / F.lit(86_400_000_000)).cast("int"))
            else:
                day = c.cast("date")
            parts = {"year": F.year(day), "month": F.month(day), "day": F.dayofmonth(day), "weekday": F.weekday(day)}
        elif isinstance(field.dataType, T.StringType):
            parts = {"length": F.length(c), "words": F.regexp_count(c, F.lit("[^ \\t\\n\\r]+"))}
        else:
            continue
        features += [value.alias(f"{field.name}_{part}") for part, value in parts.items()]
    return df.select(key, *features)


def merge_feature_sets(base: DataFrame, extra: DataFrame, key: str = LOAN_KEY, how: str = "inner") -> DataFrame:
    """Join ``extra`` onto ``base`` by key, adding only columns ``base`` lacks.

    Label and split columns of ``extra`` are never carried over, so no copy of
    a label can become a feature.  Both sides hold one row per key, so the
    join has no hot keys.
    """
    new_cols = [c for c in extra.columns if c != key and c not in base.columns and c not in NEVER_DERIVE]
    return base.join(extra.select(key, *new_cols), on=key, how=how)


def select_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.select(*columns)
