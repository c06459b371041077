"""Sessionization of each key's rows by inactivity gap.

Regular keys are sorted and aggregated in a single shuffle. For hot keys, only the time buckets are sorted.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.conditions import all_not_null
from starloom.functions.times import epoch_minutes
from starloom.operators.duplicates import find_duplicate_keys
from starloom.operators.joins import lookup_join
from starloom.operators.ordered import MAX_UNSPLIT_ROWS


def find_sessions(
    df: DataFrame, key: str, time: str, max_gap_minutes: int, **distinct_cols: str
) -> DataFrame:
    """Return one row per key and session, with ``session_start``, ``session_end`` and distinct counts.

    ``distinct_cols`` maps each output column name to the column whose distinct values are counted.
    A gap longer than ``max_gap_minutes`` starts a new session. Rows with a null key or timestamp are ignored.
    """
    df = df.filter(all_not_null(key, time))
    hot_keys, _ = find_duplicate_keys(df, key, more_than=MAX_UNSPLIT_ROWS)
    regular_df, hot_df = (
        lookup_join(df, hot_keys, key, how) for how in ("left_anti", "left_semi")
    )
    regular_df = _sessionize_ordered(regular_df, key, time, time, max_gap_minutes)
    hot_df = _sessionize_by_time_bucket(hot_df, key, time, max_gap_minutes)
    return _aggregate_sessions(regular_df, key, time, distinct_cols).union(
        _aggregate_sessions(hot_df, key, time, distinct_cols)
    )


def _sessionize_ordered(
    intervals: DataFrame, key: str, first: str, last: str, max_gap_minutes: int
) -> DataFrame:
    """Add ``session_start`` to rows that each represent the time interval from ``first`` to ``last``."""
    window = Window.partitionBy(key).orderBy(first)
    is_same_session = F.col(first) - F.lag(last).over(window) <= F.make_dt_interval(
        mins=F.lit(max_gap_minutes)
    )
    boundaries_df = intervals.withColumn(
        "session_start", F.when(is_same_session, None).otherwise(F.col(first))
    )
    return boundaries_df.withColumn(
        "session_start", F.max("session_start").over(window)
    )


def _sessionize_by_time_bucket(
    df: DataFrame, key: str, time: str, max_gap_minutes: int
) -> DataFrame:
    """Assign sessions using only the minimum and maximum timestamp of each time bucket.

    Buckets are ``max_gap_minutes`` wide, so all of a key's rows in one bucket belong to the same session.
    """
    bucketed_df = df.withColumn("_slot", F.floor(epoch_minutes(time) / max_gap_minutes))
    bucket_bounds = bucketed_df.groupBy(key, "_slot").agg(
        F.min(time).alias("_first"), F.max(time).alias("_last")
    )
    return lookup_join(
        bucketed_df,
        _sessionize_ordered(bucket_bounds, key, "_first", "_last", max_gap_minutes),
        [key, "_slot"],
    )


def _aggregate_sessions(
    sessionized_df: DataFrame, key: str, time: str, distinct_cols: Mapping[str, str]
) -> DataFrame:
    """Compute the end time and distinct counts of each session.

    Exploding the values preserves partitioning by key; multiple ``count_distinct`` calls would add two shuffles.
    """
    values = F.posexplode(
        F.array(*(F.col(column).cast("string") for column in distinct_cols.values()))
    )
    values_df = sessionized_df.select(
        key, "session_start", time, values.alias("position", "value")
    )
    values_df = values_df.groupBy(key, "session_start", "position", "value").agg(
        F.max(time).alias(time)
    )
    return values_df.groupBy(key, "session_start").agg(
        F.max(time).alias("session_end"),
        *(
            F.count_if(all_not_null("value") & (F.col("position") == i)).alias(name)
            for i, name in enumerate(distinct_cols)
        ),
    )
