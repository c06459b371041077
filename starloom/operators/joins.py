"""Joins from a large, skewed table to a table with few rows per key."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from starloom.functions.conditions import all_not_null, zero_if_null, total
from starloom.sources.scratch import materialize, materialize_with_metrics

# A key set is broadcast only if its measured size does not exceed this threshold.
MAX_BROADCAST_BYTES = 64 << 20

# A block groups keys that differ only in this many trailing digits. Keys at or above the length cap share one range.
_BLOCK_DIGITS = 3
_BYTES_PER_BLOCK = 24
_LONGEST_RANGED_KEY = 32

# An Observation cannot group, so each range adds per-row overhead. Key lengths equal modulo this value share a range.
_OBSERVED_RANGES = 16

# Pad the approximate block count by five standard errors before checking it against the broadcast threshold.
_ESTIMATE_MARGIN = 1.25


def hide_partitioning(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Hide the partitioning on ``keys`` from the optimizer without changing any values.

    AQE splits a skewed join key across tasks only if no other operator relies on the join's two shuffles. It silently
    skips the optimization when an aggregate or window on the same key, before or after the join, shares one.
    """
    return df.withColumns({key: F.greatest(key, key) for key in keys})


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join to a lookup table without concentrating a skewed key of ``df``, including null, in one task.

    Spark broadcasts ``lookup_df`` if it is small enough. Otherwise the hot key's rows are split across tasks
    and the matching lookup rows are replicated to each.
    """
    keys = [on] if isinstance(on, str) else list(on)
    return hide_partitioning(
        df.join(hide_partitioning(lookup_df, keys), keys, how), keys
    )


def prune_by_key_range(
    df: DataFrame, other_df: DataFrame, key: str, observation: Observation | None = None
) -> DataFrame:
    """Filter ``df``, without a shuffle, to rows whose string ``key`` could match ``other_df``. No match is dropped.

    Keys are compared within each length to mimic numeric order, and each length's range is pushed down to the Parquet
    scan. One outlier can make a range cover everything, so a row must also match a key on all but its last digits.

    If ``other_df`` was written through :func:`observe_key_ranges`, pass its ``observation`` to avoid extra scans.
    """
    length, block = _length_and_block(key)
    blocks = other_df.filter(all_not_null(key)).groupBy(
        length.alias("length"), block.alias("key_block")
    )
    blocks = blocks.agg(F.min(key).alias("least"), F.max(key).alias("greatest"))
    if observation is None:
        blocks = materialize(blocks)
        ranges = (
            blocks.groupBy("length")
            .agg(F.min("least"), F.max("greatest"), F.count("*").alias("blocks"))
            .collect()
        )
        block_count = sum(row.blocks for row in ranges)
    else:
        metrics, length = observation.get, length % _OBSERVED_RANGES
        bounds = enumerate(zip(metrics["least"], metrics["greatest"]))
        ranges = [
            (range_id, min_key, max_key)
            for range_id, (min_key, max_key) in bounds
            if min_key is not None
        ]
        block_count = metrics["blocks"] * _ESTIMATE_MARGIN
    predicates = (
        F.col(key).between(min_key, max_key) & (length == range_id)
        for range_id, min_key, max_key, *_ in ranges
    )
    pruned_df = df.filter(reduce(operator.or_, predicates, F.lit(False)))
    if _BYTES_PER_BLOCK * block_count > MAX_BROADCAST_BYTES:
        return pruned_df
    return pruned_df.join(
        F.broadcast(blocks.select("key_block")),
        block == F.col("key_block"),
        "left_semi",
    )


def observe_key_ranges(df: DataFrame, key: str) -> tuple[DataFrame, Observation]:
    """Return the same rows and an Observation that collects key statistics for :func:`prune_by_key_range` on write."""
    length, block = _length_and_block(key)
    keyed_df = df.withColumns({"_range": length % _OBSERVED_RANGES, "_block": block})
    observation = Observation()
    keys_by_range = [
        F.when(F.col("_range") == range_id, F.col(key))
        for range_id in range(_OBSERVED_RANGES)
    ]
    observed_df = keyed_df.observe(
        observation,
        F.array(*map(F.min, keys_by_range)).alias("least"),
        F.array(*map(F.max, keys_by_range)).alias("greatest"),
        F.approx_count_distinct("_block").alias("blocks"),
    )
    return observed_df.select(df.columns), observation


def _length_and_block(key: str) -> tuple[Column, Column]:
    length = F.least(F.length(key), F.lit(_LONGEST_RANGED_KEY))
    return length, F.xxhash64(length, F.left(key, F.length(key) - _BLOCK_DIGITS))


def row_bytes(df: DataFrame) -> Column:
    """Estimate each row's size in a hash table, in bytes. Assumes a flat schema."""
    byte_lengths = (
        zero_if_null(F.octet_length(name))
        for name, dtype in df.dtypes
        if dtype in ("string", "binary")
    )
    return sum(byte_lengths, F.lit(16 + 8 * len(df.columns)).cast("long"))


def broadcast_if_small(df: DataFrame, size_bytes: int) -> DataFrame:
    """Add a broadcast hint if the measured size is within the threshold. Larger DataFrames use a shuffle join."""
    return F.broadcast(df) if size_bytes <= MAX_BROADCAST_BYTES else df


def materialize_key_set(keys: DataFrame) -> DataFrame:
    """Materialize a narrow key set and, if small, mark it for broadcast to filter wide tables without a shuffle."""
    materialized, _ = materialize_key_set_with_metric(keys, F.count("*"))
    return materialized


def materialize_key_set_with_metric(
    keys: DataFrame, metric: Column
) -> tuple[DataFrame, Any]:
    """Like :func:`materialize_key_set`, but also return the aggregate ``metric``, computed in the same pass."""
    materialized, metrics = materialize_with_metrics(
        keys, size=total(row_bytes(keys)), asked=metric
    )
    return broadcast_if_small(materialized, metrics["size"]), metrics["asked"]
