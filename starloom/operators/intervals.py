"""Detect overlaps and gaps among a key's versions with a sweep-line algorithm instead of a self-join.

Two versions overlap if each starts strictly before the other ends. Adjacent versions therefore do not overlap, but a
zero-length version strictly inside another does. A version with a null start overlaps nothing. Rows that are equal in
every column are duplicates of one version: they can overlap other versions, but never each other.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.conditions import all_not_null, zero_if_null, total
from starloom.operators.duplicates import count_per_key, find_duplicate_keys
from starloom.operators.joins import lookup_join
from starloom.operators.ordered import SplitWindow
from starloom.sources.scratch import materialize

# Boundary kinds, in tie-breaking order for equal timestamps.
_END, _POINT, _START = range(3)

# Number of consecutive versions per page in the binned range join.
_PAGE_SIZE = 32


def count_overlaps_and_gaps(versions: DataFrame, key: str) -> DataFrame:
    """Count overlapping row pairs (``overlap_pairs``) and coverage ``gaps`` per key. Omitted keys have neither."""
    distinct_versions, window = _prepare_version_sweep(versions, key)
    is_reversed = F.col("valid_from") > F.col("valid_to")
    kind, copies = F.col("kind"), F.col("copies")
    # Aggregate boundaries that share a timestamp, so that the many open-ended versions do not skew one task.
    pairs_within = F.shiftright(
        F.sum(copies) * F.sum(copies) - F.sum(copies * copies), 1
    )
    boundary_groups = (
        distinct_versions.filter(~is_reversed)
        .select(key, copies, _boundaries())
        .groupBy(key, "at", kind)
    )
    sweep_state = window.preceding(
        boundary_groups.agg(
            F.sum(copies).alias("copies"),
            F.when(kind == _START, pairs_within).alias("starting_together"),
        ),
        open_rows=("sum", F.when(kind == _START, copies).when(kind == _END, -copies)),
        last_end=("max", F.when(kind == _END, F.col("at"))),
    )
    counts = sweep_state.filter(kind != _END).select(
        key,
        (copies * F.col("open_rows") + zero_if_null("starting_together")).alias(
            "pairs"
        ),
        (
            (kind == _START)
            & (F.col("open_rows") == 0)
            & (F.col("last_end") < F.col("at"))
        ).alias("after_gap"),
    )
    # A reversed version overlaps only versions that enclose it, which a single running count cannot detect.
    if not versions.filter(is_reversed).isEmpty():
        reversed_counts = _pairs(distinct_versions, window, is_reversed).selectExpr(
            key, "one_copies * other_copies AS pairs"
        )
        counts = counts.unionByName(reversed_counts, allowMissingColumns=True)
    return counts.groupBy(key).agg(
        total("pairs").alias("overlap_pairs"), F.count_if("after_gap").alias("gaps")
    )


def find_overlapping_pairs(versions: DataFrame, key: str) -> DataFrame:
    """Return one row per overlapping pair of rows, as the structs ``one`` and ``other``.

    The cost scales with the number of versions and output pairs, not quadratically with the versions per key.
    """
    pairs = _pairs(*_prepare_version_sweep(versions, key), F.lit(True))
    for count_col in ("one_copies", "other_copies"):
        pairs = pairs.withColumn(
            count_col, F.explode(F.sequence(F.lit(1), count_col))
        ).drop(count_col)
    return pairs


def _prepare_version_sweep(
    versions: DataFrame, key: str
) -> tuple[DataFrame, SplitWindow]:
    """Return the distinct bounded versions of multi-version keys, with their ``copies``, and the sweep window."""
    bounded_versions = versions.filter(all_not_null("valid_from", "valid_to"))
    multi_version_keys, max_versions = find_duplicate_keys(bounded_versions, key)
    distinct_versions = count_per_key(
        lookup_join(bounded_versions, multi_version_keys, key, "left_semi"),
        *versions.columns,
    )
    return distinct_versions, SplitWindow.by_time(key, "at", "kind").sized_for(
        2 * max_versions
    )


def _boundaries() -> Column:
    """Explode a version into start and end rows (``at``, ``kind``), or one point at its end if empty or reversed."""

    def make_boundary(time_col: str, kind: int) -> Column:
        return F.struct(F.col(time_col).alias("at"), F.lit(kind).alias("kind"))

    endpoints = F.array(
        make_boundary("valid_from", _START), make_boundary("valid_to", _END)
    )
    point = F.array(make_boundary("valid_to", _POINT))
    return F.inline(
        F.when(F.col("valid_from") < F.col("valid_to"), endpoints).otherwise(point)
    )


def _pairs(
    distinct_versions: DataFrame, window: SplitWindow, is_candidate: Column
) -> DataFrame:
    """Pair each version with the candidate versions that start within its interval.

    Candidates are numbered in time order, so each version's candidates form a contiguous index range.
    """
    key = window.keys[0]
    kind = F.col("kind")
    position = F.col("place")
    boundaries = distinct_versions.select(
        key,
        F.struct(*distinct_versions.columns).alias("one"),
        is_candidate.alias("eligible"),
        _boundaries(),
    )
    is_candidate_start = F.col("eligible") & (kind != _END)
    tiebreak_window = replace(window, order=[*window.order, "one"])
    boundaries = materialize(
        tiebreak_window.preceding(
            boundaries, place=("sum", is_candidate_start.cast("long"))
        )
    )

    candidates = boundaries.filter(is_candidate_start).select(
        key,
        F.col("one").alias("other"),
        position,
        F.floor(position / _PAGE_SIZE).alias("page"),
    )
    ranges = boundaries.groupBy(key, "one").agg(
        F.max(F.when(kind == _START, position + is_candidate_start.cast("long"))).alias(
            "first"
        ),
        F.max(F.when(kind == _END, position - 1)).alias("last"),
    )
    first, last = F.col("first"), F.col("last")
    pages = F.explode(
        F.sequence(F.floor(first / _PAGE_SIZE), F.floor(last / _PAGE_SIZE))
    )
    # A few versions can span a very large number of pages, so rebalance after the explode.
    version_pages = (
        ranges.filter(first <= last).withColumn("page", pages).hint("rebalance")
    )
    candidate_pairs = lookup_join(version_pages, candidates, [key, "page"], "inner")
    overlaps = (F.col("one.valid_from") < F.col("other.valid_to")) & (
        F.col("other.valid_from") < F.col("one.valid_to")
    )
    return candidate_pairs.filter(position.between(first, last) & overlaps).select(
        key,
        F.col("one").dropFields("copies").alias("one"),
        F.col("other").dropFields("copies").alias("other"),
        F.col("one.copies").alias("one_copies"),
        F.col("other.copies").alias("other_copies"),
    )
