"""Column helpers for filters, aggregations and check statuses."""

from __future__ import annotations

import operator
from collections.abc import Collection
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

PASS = "PASS"
FAIL = "FAIL"


def all_not_null(*columns: str) -> Column:
    """Return whether all columns are non-null. Unlike ``dropna``, this is pushed down to the Parquet scan."""
    return reduce(operator.and_, (F.col(name).isNotNull() for name in columns))


def null_safe_isin(value: Column | str, choices: Collection) -> Column:
    """Test membership like ``isin``, but never return null. A null value matches if ``choices`` contains None."""
    value = F.col(value) if isinstance(value, str) else value
    is_match = value.isin([choice for choice in choices if choice is not None])
    return (
        value.isNull() | is_match if None in choices else value.isNotNull() & is_match
    )


def zero_if_null(column: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(column, F.lit(0))


def total(column: Column | str) -> Column:
    """Sum a column, returning 0 for empty or all-null input."""
    return zero_if_null(F.sum(column))


def check_status(condition: Column) -> Column:
    """Return PASS if the condition is true, and FAIL if it is false or null."""
    return F.when(condition, PASS).otherwise(FAIL)
