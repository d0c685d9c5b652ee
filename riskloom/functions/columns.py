"""Column expressions used across operators.

Everything here is a built-in expression, so it stays inside whole-stage
codegen.  Spark runs in ANSI mode, where ``x / 0`` raises; ratios therefore go
through ``try_divide``.  NaN is not null in Spark, so floating columns are
normalised with :func:`finite_or_null` before any statistic.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskloom.schemas import DEFAULT_ZERO_BALANCE_CODES, HEALTHY_STATUSES


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def default_event(status: str | Column, zero_balance_code: str | Column) -> Column:
    """1 when a monthly row is a default event, else 0.

    A row defaults when its delinquency status is null or not exactly one of
    the healthy statuses (case-sensitive, not trimmed), or when its
    zero-balance code marks a credit event.
    """
    s, z = _col(status), _col(zero_balance_code)
    healthy = s.isin(*HEALTHY_STATUSES)
    credit_event = z.isin(*DEFAULT_ZERO_BALANCE_CODES)
    is_default = s.isNull() | ~healthy | F.coalesce(credit_event, F.lit(False))
    return F.when(is_default, 1).otherwise(0).cast("int")


def try_ratio(num: str | Column, den: str | Column) -> Column:
    """num / den as a double, null when den is 0 or either side is null."""
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double"))


def progress(loan_age: str | Column, remaining: str | Column) -> Column:
    """Share of the term elapsed: age / (age + remaining); null on a zero sum."""
    a, r = _col(loan_age), _col(remaining)
    return try_ratio(a, a + r)


def nan_to_null(c: str | Column) -> Column:
    x = _col(c)
    return F.when(~F.isnan(x), x)


def finite_or_null(c: str | Column) -> Column:
    """The value when finite; null for NaN, +Infinity and -Infinity."""
    x = _col(c)
    return F.when(~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))), x)


def month_start(yyyymm: str | Column) -> Column:
    """First day of the month of an integer YYYYMM as a date."""
    m = _col(yyyymm)
    return F.make_date(F.floor(m / 100).cast("int"), (m % 100).cast("int"), F.lit(1))


def long_form(df, keep, pairs, value_type: str = "double"):
    """Unpivot ``pairs`` of (feature name, value column) into (keep..., feature, value) rows."""
    if not pairs:
        return df.select(
            *keep, F.lit(None).cast("string").alias("feature"), F.lit(None).cast(value_type).alias("value")
        ).limit(0)
    structs = [F.struct(F.lit(n).alias("feature"), v.cast(value_type).alias("value")) for n, v in pairs]
    return df.select(*keep, F.inline(F.array(*structs)))
