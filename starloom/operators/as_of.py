"""As-of (point-in-time) join: match each row to the version of its key that was valid at the row's timestamp.

An equi-join with a range condition compares a row with every version of its key. That is the cheapest plan
for nearly all keys, but quadratic for a hot key whose value changes often. Keys are therefore split by
version count, and long timelines are merged with their rows in time order instead.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.conditions import all_not_null
from starloom.operators.duplicates import find_duplicate_keys
from starloom.operators.joins import hide_partitioning, lookup_join
from starloom.operators.ordered import SplitWindow, number_rows
from starloom.sources.scratch import materialize

# Maximum versions per key for the range join, which compares each row with every version.
MAX_SCANNED_VERSIONS = 64


@dataclass(frozen=True)
class Timelines:
    """Versions prepared for :func:`as_of_join`. ``long`` and ``long_keys`` are None if all timelines are short."""

    key: str
    short: DataFrame
    long: DataFrame | None = None
    long_keys: DataFrame | None = None

    @property
    def values(self) -> list[str]:
        """The names of the value columns that a join adds."""
        return [
            name
            for name in self.short.columns
            if name not in (self.key, "valid_from", "valid_to")
        ]


def build_timelines(versions: DataFrame, key: str) -> Timelines:
    """Split materialized versions into short and long timelines for reuse across joins.

    A version is valid over ``[valid_from, valid_to)``. A null start matches nothing; a null end is open-ended.
    Versions of the same key must not overlap: see :func:`resolve_overlaps`.
    """
    valid_versions = versions.filter(
        all_not_null(key, "valid_from")
        & _before_end(F.col("valid_from"), F.col("valid_to"))
    )
    long_keys, max_versions = find_duplicate_keys(
        valid_versions, key, more_than=MAX_SCANNED_VERSIONS
    )
    if not max_versions:
        return Timelines(key, valid_versions)
    short_df, long_df = (
        lookup_join(valid_versions, long_keys, key, how)
        for how in ("left_anti", "left_semi")
    )
    return Timelines(key, short_df, long_df, long_keys)


def as_of_join(df: DataFrame, timelines: Timelines, time: str) -> DataFrame:
    """Add the values of the version valid at ``time``, or nulls if there is none. No row is dropped or duplicated."""
    if timelines.long is None:
        return _join_by_range(df, timelines, time)
    short_df, long_df = (
        lookup_join(df, timelines.long_keys, timelines.key, how)
        for how in ("left_anti", "left_semi")
    )
    joined = _join_by_range(short_df, timelines, time).unionByName(
        _join_by_merge(long_df, timelines, time)
    )
    return joined.select(*df.columns, *timelines.values)


def resolve_overlaps(
    timelines: Timelines, agg_func: Callable[[str], Column]
) -> Timelines:
    """Split overlapping versions into disjoint segments, aggregating the values of the versions covering each.

    ``agg_func`` must be safe to reapply to partial results, like ``F.max`` or ``F.sum``. Every version needs a
    non-null ``valid_to``. The segments are materialized so that repeated joins do not recompute them.
    """
    agg_exprs = [agg_func(name).alias(name) for name in timelines.values]
    short_df = materialize(
        _split_by_range_join(timelines.short, timelines.key, agg_exprs)
    )
    long_df = (
        None
        if timelines.long is None
        else materialize(
            _split_by_segment_tree(timelines.long, timelines.key, agg_exprs)
        )
    )
    return replace(timelines, short=short_df, long=long_df)


def _before_end(timestamp: Column, end: Column) -> Column:
    return end.isNull() | (timestamp < end)


def _join_by_range(df: DataFrame, timelines: Timelines, time: str) -> DataFrame:
    key, timestamp = timelines.key, F.col(time)
    versions = hide_partitioning(timelines.short, [key])
    versions = versions.withColumnsRenamed(
        {key: "_key", "valid_from": "_from", "valid_to": "_to"}
    )
    condition = (
        (F.col(key) == F.col("_key"))
        & (F.col("_from") <= timestamp)
        & _before_end(timestamp, F.col("_to"))
    )
    return hide_partitioning(
        df.join(versions, condition, "left").drop("_key", "_from", "_to"), [key]
    )


def _join_by_merge(df: DataFrame, timelines: Timelines, time: str) -> DataFrame:
    """Sort version starts together with the distinct row timestamps, then forward-fill the latest version."""
    key = timelines.key
    version = F.struct("valid_from", "valid_to", *timelines.values).alias("_version")
    starts = timelines.long.select(
        key, F.col("valid_from").alias(time), F.lit(False).alias("_asks"), version
    )
    probes = (
        df.filter(all_not_null(time))
        .select(key, time)
        .distinct()
        .withColumn("_asks", F.lit(True))
    )
    merged = starts.unionByName(probes, allowMissingColumns=True)
    merged = SplitWindow.by_time(key, time, "_asks").preceding(
        merged, _found=("max", F.col("_version"))
    )
    matches = merged.filter(
        F.col("_asks") & _before_end(F.col(time), F.col("_found.valid_to"))
    )
    return lookup_join(
        df,
        matches.select(key, time, *(f"_found.{name}" for name in timelines.values)),
        [key, time],
    )


def _boundaries(versions: DataFrame, key: str) -> DataFrame:
    return versions.select(
        key, F.explode(F.array("valid_from", "valid_to")).alias("start")
    )


def _split_by_range_join(
    versions: DataFrame, key: str, agg_exprs: list[Column]
) -> DataFrame:
    """Split short timelines at version boundaries and aggregate the versions covering each segment."""
    next_boundary = F.lead("start").over(Window.partitionBy(key).orderBy("start"))
    segments = (
        _boundaries(versions, key)
        .withColumn("end", next_boundary)
        .filter(F.col("start") < F.col("end"))
    )
    is_covered = (F.col("valid_from") <= F.col("start")) & (
        F.col("start") < F.col("valid_to")
    )
    resolved = (
        segments.join(versions, key)
        .filter(is_covered)
        .groupBy(key, "start", "end")
        .agg(*agg_exprs)
    )
    return resolved.withColumnsRenamed({"start": "valid_from", "end": "valid_to"})


def _split_by_segment_tree(
    versions: DataFrame, key: str, agg_exprs: list[Column]
) -> DataFrame:
    """Split long timelines into aggregated segments in O(n log n), however many versions overlap.

    Segments are numbered and grouped into aligned spans of size 1, 2, 4, ... (a segment tree). A version decomposes
    into at most two spans per level and a segment lies in exactly one, so they can be matched with an equi-join.
    """
    boundaries = number_rows(
        _boundaries(versions, key).distinct(), [key, "start"], "piece"
    )
    for time_col, index_col in (("valid_from", "_first"), ("valid_to", "_stop")):
        versions = lookup_join(
            versions,
            boundaries.withColumnsRenamed({"start": time_col, "piece": index_col}),
            [key, time_col],
        )
    levels = F.explode(F.sequence(F.lit(0), F.lit(boundaries.count().bit_length())))

    def get_span_index(segment_index: Column) -> Column:
        return F.call_function("shiftright", segment_index, F.col("_level"))

    first = get_span_index(F.col("_first") - 1) + 1
    stop = get_span_index(F.col("_stop"))
    unpaired_spans = F.array_compact(
        F.array(F.when(first % 2 == 1, first), F.when(stop % 2 == 1, stop - 1))
    )
    spans = (
        versions.withColumn("_level", levels)
        .filter(first < stop)
        .withColumn("_span", F.explode(unpaired_spans))
    )
    spans = spans.groupBy("_level", "_span").agg(*agg_exprs)

    ancestors = boundaries.withColumn("_level", levels).withColumn(
        "_span", get_span_index(F.col("piece"))
    )
    segments = (
        lookup_join(ancestors, spans, ["_level", "_span"], "inner")
        .groupBy(key, "piece", "start")
        .agg(*agg_exprs)
    )
    ends = boundaries.select(
        (F.col("piece") - 1).alias("piece"), F.col("start").alias("valid_to")
    )
    return (
        segments.join(ends, "piece")
        .drop("piece")
        .withColumnRenamed("start", "valid_from")
    )
