"""Array expressions that Spark's functions lack."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_BLOCK = 128


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row and hand it to ``use``."""
    return F.element_at(F.transform(F.array(value), use), 1)


def total(numbers: Column) -> Column:
    """Sum of an array of integers."""
    return F.aggregate(numbers, F.lit(0), lambda a, b: a + b)


def sums_before(numbers: Column) -> Column:
    """For each element, the sum of those before it; block sums keep long arrays fast."""

    def sums(blocks: Column) -> Column:
        return F.transform(
            numbers,
            lambda _, i: F.get(blocks, F.floor(i / _BLOCK).cast("int"))
            + total(F.slice(numbers, i - i % _BLOCK + 1, i % _BLOCK)),
        )

    blocks = F.transform(
        F.sequence(F.lit(0), F.floor(F.size(numbers) / _BLOCK).cast("int")),
        lambda b: total(F.slice(numbers, b * _BLOCK + 1, _BLOCK)),
    )
    return let(blocks, lambda t: let(F.transform(t, lambda _, i: total(F.slice(t, F.lit(1), i))), sums))
