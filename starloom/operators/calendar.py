"""Distinct dates in a DataFrame, and date and hour spines for reports that must include periods with no activity."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.times import to_date, add_hours


def distinct_dates(df: DataFrame, date_col: Column | str) -> list[date | None]:
    """Return sorted distinct dates, None last, for selecting partitions. Low cardinality makes them safe to collect."""
    return sorted(
        (day for (day,) in df.select(date_col).distinct().collect()),
        key=lambda day: day or date.max,
    )


def days_between(
    spark: SparkSession, start: date, end: date, output_col: str
) -> DataFrame:
    """Return one row per date from ``start`` to ``end``, inclusive."""
    offsets = spark.range((end - start).days + 1, numPartitions=1)
    return offsets.select(
        F.date_add(F.lit(start), F.col("id").cast("int")).alias(output_col)
    )


def hours_of_dates(
    spark: SparkSession, start: date, end: date, output_col: str
) -> DataFrame:
    """Return one row per hour of each date from ``start`` to ``end``, inclusive."""
    return _with_hours(days_between(spark, start, end, "day"), output_col).select(
        output_col
    )


def days_spanned(df: DataFrame, time_col: str, output_col: str) -> DataFrame:
    """Return one row per date from the earliest to the latest ``time_col``; empty if there are no timestamps."""
    return _days_with_bounds(df, time_col).select(F.col("day").alias(output_col))


def hours_spanned(df: DataFrame, hour_col: str) -> DataFrame:
    """Return one row per hour from the earliest to the latest ``hour_col``."""
    hours = _with_hours(_days_with_bounds(df, hour_col), hour_col)
    return hours.filter(F.col(hour_col).between(F.col("first"), F.col("last"))).select(
        hour_col
    )


def _days_with_bounds(df: DataFrame, time_col: str) -> DataFrame:
    bounds = df.agg(F.min(time_col).alias("first"), F.max(time_col).alias("last"))
    return bounds.withColumn(
        "day", F.explode(F.sequence(to_date("first"), to_date("last")))
    )


def _with_hours(days: DataFrame, output_col: str) -> DataFrame:
    hours = days.withColumn("clock_hour", F.explode(F.sequence(F.lit(0), F.lit(23))))
    return hours.withColumn(output_col, add_hours("day", F.col("clock_hour")))
