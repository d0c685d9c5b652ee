"""Exact global row numbers and running sums without a one-task window.

An unpartitioned window moves every row into one task.  Instead, rows are
range-partitioned along the order and written with the number of their range.
The totals of the earlier ranges (one small row per range and group) are then
joined to a window that runs within each range.  The result is exact however
uneven the ranges are.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskloom.session import materialize

OrderSpec = Sequence[tuple[str, bool]]  # (column name, ascending)

DEFAULT_ROWS_PER_RANGE = 1_000_000


def range_tag(keys: list[Column], bounds: list[tuple], types: list[T.DataType]) -> Column:
    """Balanced tree of struct comparisons: number of bounds <= key."""
    key = F.struct(*[k.alias(f"k{i}") for i, k in enumerate(keys)])

    def lit_struct(values: tuple) -> Column:
        return F.struct(*[F.lit(v).cast(t).alias(f"k{i}") for i, (v, t) in enumerate(zip(values, types))])

    def build(lo: int, hi: int) -> Column:
        # bounds[lo:hi] undecided; rows reaching here have tag >= lo.
        if lo >= hi:
            return F.lit(lo)
        mid = (lo + hi) // 2
        return F.when(key >= lit_struct(bounds[mid]), build(mid + 1, hi)).otherwise(build(lo, mid))

    return build(0, len(bounds))


def running_sums(
    df: DataFrame,
    order: OrderSpec,
    sums: dict[str, Column],
    group_cols: Sequence[str] = (),
    rows_per_range: int = DEFAULT_ROWS_PER_RANGE,
) -> DataFrame:
    """Add inclusive running sums of ``sums`` within ``group_cols`` along ``order``.

    ``order`` should identify rows uniquely within a group; otherwise tied
    rows are summed in an arbitrary order.  Nulls come first.
    """
    keys = [F.col(c).asc_nulls_first() if ascending else F.col(c).desc_nulls_first() for c, ascending in order]
    ranges = max(1, math.ceil(df.count() / rows_per_range))
    ranged = materialize(
        df.select("*", *[v.alias(f"__v_{name}") for name, v in sums.items()])
        .repartitionByRange(ranges, *keys)
        .withColumn("__range", F.spark_partition_id()),
        "key_ranges",
    )
    groups = [f"__g{i}" for i in range(len(group_cols))]
    totals = ranged.groupBy(F.col("__range").alias("__r"), *[F.col(c).alias(g) for c, g in zip(group_cols, groups)]).agg(
        *[F.sum(f"__v_{name}").alias(f"__total_{name}") for name in sums]
    )
    earlier = Window.partitionBy(*groups).orderBy("__r").rowsBetween(Window.unboundedPreceding, -1)
    offsets = materialize(
        totals.select("__r", *groups, *[F.sum(f"__total_{name}").over(earlier).alias(f"__off_{name}") for name in sums]),
        "range_offsets",
    )
    same_group = [F.col(c).eqNullSafe(F.col(g)) for c, g in zip(group_cols, groups)]
    joined = ranged.join(offsets, reduce(lambda a, b: a & b, same_group, F.col("__range") == F.col("__r")), "left")
    within = (
        Window.partitionBy("__range", *group_cols).orderBy(*keys).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return joined.select(
        *df.columns,
        *[(F.sum(f"__v_{name}").over(within) + F.coalesce(f"__off_{name}", F.lit(0))).alias(name) for name in sums],
    )


def number_rows(
    df: DataFrame,
    order: OrderSpec,
    name: str = "row_number",
    rows_per_range: int = DEFAULT_ROWS_PER_RANGE,
) -> DataFrame:
    """Add a 1-based global ``name`` along ``order`` (which must be unique)."""
    return running_sums(df, order, {name: F.lit(1).cast("long")}, rows_per_range=rows_per_range)
