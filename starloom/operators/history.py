"""Build SCD Type 2 history from timestamped observations of each key's value.

Observations are ordered by time, then value, with nulls last. Validity intervals are half-open and may be empty, and
the last version's ``valid_to`` is null. Most keys only ever have one value. These are handled by an aggregation, so
only the observations of changing keys are shuffled and sorted.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.conditions import all_not_null, zero_if_null, total
from starloom.functions.times import END_OF_TIME, instant
from starloom.operators.joins import broadcast_if_small, lookup_join, row_bytes
from starloom.operators.ordered import SplitWindow
from starloom.sources.scratch import materialize_with_metrics


class _ChangePoints(NamedTuple):
    """One version per unchanged key (``steady``), the change ``points`` of all other keys, and their ``window``."""

    steady: DataFrame
    points: DataFrame
    window: SplitWindow


def build_versions(
    observations: DataFrame, key: str, time_col: str, value_col: str
) -> DataFrame:
    """Build one version per run of consecutive equal values, so A, B, A gives three. Null counts as a value.

    Each version has ``valid_from``, ``valid_to``, ``previous_value`` and a zero-based ``version_number``.
    Column pruning skips computing any of these that the caller does not select.
    """
    unchanged, changes, window = _find_changes(observations, key, time_col, value_col)
    starts = changes.withColumn("previous_value", F.col("before")[value_col]).drop(
        "before"
    )
    numbered = window.preceding(starts, version_number=("sum", F.lit(1)))
    return _close_versions(numbered, window).unionByName(
        unchanged.withColumn("version_number", F.lit(0)), allowMissingColumns=True
    )


def build_versions_across_nulls(
    observations: DataFrame, key: str, time_col: str, value_col: str
) -> DataFrame:
    """Build versions with ``valid_from`` and ``valid_to``, without treating a null value as a change.

    A run ends only between adjacent values that are both non-null and differ. Each distinct value in a run, including
    null, is one version starting at its first observation. So A, null, A gives two versions, with the null one last.
    """
    unchanged, changes, window = _find_changes(observations, key, time_col, value_col)
    is_run_start = F.when(F.col("before")[value_col] != F.col(value_col), 1).otherwise(
        0
    )
    changes = changes.withColumn("opens_run", is_run_start).drop("before")
    with_run_counts = window.preceding(
        changes, earlier_runs=("sum", F.col("opens_run"))
    )
    run_id = (F.col("earlier_runs") + F.col("opens_run")).alias("run")
    starts = (
        with_run_counts.groupBy(key, run_id, value_col)
        .agg(F.min("valid_from").alias("valid_from"))
        .drop("run")
    )
    return _close_versions(starts, window).unionByName(
        unchanged, allowMissingColumns=True
    )


def mark_current(history: DataFrame) -> DataFrame:
    """Flag open-ended versions with ``is_current`` and set their ``valid_to`` to the ``END_OF_TIME`` sentinel."""
    valid_to = F.col("valid_to")
    return history.withColumns(
        {
            "is_current": valid_to.isNull(),
            "valid_to": F.coalesce(valid_to, instant(END_OF_TIME)),
        }
    )


def _find_changes(
    observations: DataFrame, key: str, time_col: str, value_col: str
) -> _ChangePoints:
    """Find each key's first observation and any whose value differs from the previous one (the ``before`` struct)."""
    observations = observations.filter(all_not_null(key)).select(
        key, value_col, F.col(time_col).alias("valid_from")
    )
    first_seen = F.min("valid_from").alias("valid_from")
    value_stats = observations.groupBy(key, value_col).agg(
        first_seen, F.count("*").alias("sightings")
    )
    rows_to_sort = F.when(F.count("*") > 1, F.sum("sightings")).alias("to_sort")
    has_changes = all_not_null("to_sort")
    key_stats, metrics = materialize_with_metrics(
        value_stats.groupBy(key).agg(
            F.min(value_col).alias(value_col), first_seen, rows_to_sort
        ),
        size=total(F.when(has_changes, row_bytes(observations.select(key)))),
        largest=zero_if_null(F.max("to_sort")),
    )

    changed_keys = broadcast_if_small(
        key_stats.filter(has_changes).select(key), metrics["size"]
    )
    window = SplitWindow.by_time(key, "valid_from", value_col).sized_for(
        metrics["largest"]
    )
    is_change = F.col("before").isNull() | ~F.col("before")[value_col].eqNullSafe(
        F.col(value_col)
    )
    deduplicated = lookup_join(observations, changed_keys, key, "left_semi").distinct()
    changes = window.previous(
        deduplicated, F.struct(value_col), "before", keep=is_change
    )
    return _ChangePoints(
        key_stats.filter(~has_changes).drop("to_sort"), changes, window
    )


def _close_versions(starts: DataFrame, window: SplitWindow) -> DataFrame:
    return window.reversed().previous(starts, F.col("valid_from"), "valid_to")
