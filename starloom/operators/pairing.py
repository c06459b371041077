"""Pair the open and close events of an entity, such as a pull request or an order, without a join."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.conditions import all_not_null
from starloom.functions.times import hours_between


def first_open_and_close(
    df: DataFrame, keys: Sequence[str], time: str, opens: Column, closes: Column
) -> DataFrame:
    """Return the earliest ``opened_at`` and ``closed_at`` per non-null key; either may be null. Supports streaming."""
    return (
        df.filter(all_not_null(*keys, time) & (opens | closes))
        .groupBy(*keys)
        .agg(
            F.min(F.when(opens, F.col(time))).alias("opened_at"),
            F.min(F.when(closes, F.col(time))).alias("closed_at"),
        )
    )


def latency_hours() -> Column:
    """Count hour boundaries from ``opened_at`` to ``closed_at``; null if either is null or they are out of order."""
    return F.when(
        F.col("opened_at") <= F.col("closed_at"),
        hours_between("opened_at", "closed_at"),
    )


def compute_latencies(
    df: DataFrame, keys: Sequence[str], time: str, opens: Column, closes: Column
) -> DataFrame:
    """Compute ``latency_hours`` for each key whose first close event is at or after its first open event."""
    paired_df = first_open_and_close(df, keys, time, opens, closes)
    return paired_df.filter(F.col("opened_at") <= F.col("closed_at")).withColumn(
        "latency_hours", latency_hours()
    )
