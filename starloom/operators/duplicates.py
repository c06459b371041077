"""Duplicate key detection and deduplication."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.conditions import zero_if_null, total
from starloom.operators.joins import lookup_join, materialize_key_set_with_metric


def count_per_key(df: DataFrame, *keys: str | Column) -> DataFrame:
    """Return the row count of each key, including null, as ``copies``."""
    return df.groupBy(*keys).agg(F.count("*").alias("copies"))


def find_duplicate_keys(
    df: DataFrame, key: str, more_than: int = 1
) -> tuple[DataFrame, int]:
    """Return the materialized keys whose ``copies`` exceeds ``more_than``, and their maximum count (0 if none)."""
    return materialize_key_set_with_metric(
        count_per_key(df, key).filter(F.col("copies") > more_than),
        zero_if_null(F.max("copies")),
    )


def uniqueness_stats(df: DataFrame, *keys: str) -> DataFrame:
    """Return a one-row summary: ``row_count``, ``duplicate_keys`` and ``extra_rows`` (beyond the first per key)."""
    return count_per_key(df, *keys).agg(
        total("copies").alias("row_count"),
        F.count_if(F.col("copies") > 1).alias("duplicate_keys"),
        total(F.col("copies") - 1).alias("extra_rows"),
    )


def top_per_key(
    df: DataFrame, keys: Sequence, order_by: Sequence[Column], limit: int, rank_col: str
) -> DataFrame:
    """Return the first ``limit`` rows per key, with their row number in ``rank_col``.

    Spark applies the limit in each task before the shuffle, so only a hot key's top rows per task are shuffled.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= limit)


def first_per_key(
    df: DataFrame, keys: Sequence, order_by: Sequence[Column]
) -> DataFrame:
    """Return the first row per key according to ``order_by``, with all its columns."""
    return top_per_key(df, keys, order_by, 1, "_rank").drop("_rank")


def latest_value_per_key(
    df: DataFrame, key: str, time_col: str, value_col: str
) -> DataFrame:
    """Return each key's latest timestamp and its value. Null timestamps are oldest; ties go to the greatest value.

    Pre-aggregating by key and value keeps the large step a hash aggregate, which avoids a sort.
    """
    last_seen = df.groupBy(key, value_col).agg(F.max(time_col).alias(time_col))
    return (
        last_seen.groupBy(key)
        .agg(F.max(F.struct(time_col, value_col)).alias("latest"))
        .select(key, "latest.*")
    )


def split_duplicates(df: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows with unique keys and rows with duplicate keys. Null keys count as unique.

    Duplicates are detected from the key column alone. If there are few, the wide rows are filtered without a shuffle.
    The second DataFrame has an extra ``copies`` column.
    """
    duplicate_keys, _ = find_duplicate_keys(df, key)
    return (
        lookup_join(df, duplicate_keys, key, "left_anti").select(df.columns),
        lookup_join(df, duplicate_keys, key, "inner").select(*df.columns, "copies"),
    )


def deduplicate(
    df: DataFrame, key: str, order_by: Sequence[Column], within: Sequence[Column] = ()
) -> DataFrame:
    """Deduplicate like :func:`first_per_key`, but sort only the duplicates. Suits wide rows with mostly unique keys.

    If ``within`` is given, rows are duplicates only if they also match on those expressions.
    """
    unique_df, duplicates_df = split_duplicates(df, key)
    return unique_df.unionByName(
        first_per_key(duplicates_df.drop("copies"), [key, *within], order_by)
    )
