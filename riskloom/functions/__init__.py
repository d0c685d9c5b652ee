"""Column expressions shared by operators; all are built-in Spark functions."""

from riskloom.functions.columns import (
    default_event,
    finite_or_null,
    long_form,
    month_start,
    nan_to_null,
    progress,
    try_ratio,
)

__all__ = [
    "default_event",
    "finite_or_null",
    "long_form",
    "month_start",
    "nan_to_null",
    "progress",
    "try_ratio",
]
