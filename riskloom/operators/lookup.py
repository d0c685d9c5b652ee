"""Lookups of fitted per-level values.

A level table has one row per category level.  It is small next to the data,
but nothing bounds it except the data, so each lookup is a plain join: Spark
broadcasts the table when its size in bytes allows, and otherwise shuffles
both sides and splits the partitions of hot levels.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def lookup_columns(df: DataFrame, levels: DataFrame, columns: list[str], suffix: str, defaults: dict[str, Column]) -> DataFrame:
    """Add ``<c><suffix>`` for each column from a (column, level, code) table; ``defaults`` as in :func:`lookup_codes`."""
    return lookup_codes(df, levels.withColumnRenamed("code", suffix), columns, {suffix: defaults})


def lookup_codes(df: DataFrame, levels: DataFrame, columns: list[str], defaults: dict[str, dict[str, Column]]) -> DataFrame:
    """Add ``<c><suffix>`` for each column and suffix from a (column, level, <suffix>...) table.

    ``defaults`` gives, for each suffix, the columns' codes for values that are
    null or not in the table.  All codes of a column come from one join.
    """
    out = df
    for i, c in enumerate(columns):
        codes = [F.col(f"`{suffix}`").alias(f"__code{i}{suffix}") for suffix in defaults]
        side = levels.filter(F.col("column") == c).select(F.col("level").alias(f"__level{i}"), *codes)
        out = out.join(side, F.col(c) == F.col(f"__level{i}"), "left")
    found = [
        F.coalesce(F.col(f"`__code{i}{suffix}`"), default[c]).alias(c + suffix)
        for suffix, default in defaults.items()
        for i, c in enumerate(columns)
    ]
    return out.select(*df.columns, *found)
