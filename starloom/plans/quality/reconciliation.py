"""Detect join fan-out caused by invalid dimensions, by counting matches instead of running the full join."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.conditions import all_not_null, check_status
from starloom.operators.as_of import (
    Timelines,
    as_of_join,
    resolve_overlaps,
    build_timelines,
)
from starloom.operators.duplicates import find_duplicate_keys
from starloom.operators.joins import lookup_join
from starloom.plans.quality.quarantine import event_hour
from starloom.session import run_in_parallel


def count_joined_rows_per_hour(
    staged: DataFrame, dim_actor: DataFrame, dim_repo: DataFrame
) -> DataFrame:
    """Count each hour's ``staged_rows`` and the ``joined_rows`` that left joins to both dimensions would produce.

    Only ids with multiple dimension rows can cause fan-out, so only those are looked up.
    """

    def build_version_count_timelines() -> Timelines:
        multi_version_repos, _ = find_duplicate_keys(dim_repo, "repo_id")
        versions = lookup_join(dim_repo, multi_version_repos, "repo_id", "left_semi")
        versions = versions.select(
            "repo_id", "valid_from", "valid_to", F.lit(1).alias("versions")
        )
        return resolve_overlaps(build_timelines(versions, "repo_id"), F.sum)

    (duplicate_actors, _), repo_timelines = run_in_parallel(
        staged.sparkSession,
        [
            lambda: find_duplicate_keys(dim_actor, "actor_id"),
            build_version_count_timelines,
        ],
    )
    match_counts = lookup_join(
        as_of_join(staged, repo_timelines, "created_at"), duplicate_actors, "actor_id"
    )
    joined_rows = F.coalesce("copies", F.lit(1)) * F.coalesce("versions", F.lit(1))
    return match_counts.groupBy(event_hour()).agg(
        F.count("*").alias("staged_rows"), F.sum(joined_rows).alias("joined_rows")
    )


def mark_quarantined(hours: DataFrame, quarantine_log: DataFrame) -> DataFrame:
    """Add a ``quarantined`` flag to an hourly DataFrame. The flag is always false for the null hour."""
    quarantined_hours = (
        quarantine_log.filter(all_not_null("partition_hour"))
        .select("partition_hour", F.lit(True).alias("quarantined"))
        .distinct()
    )
    return hours.join(quarantined_hours, "partition_hour", "left").fillna(
        {"quarantined": False}
    )


def reconcile_hours(
    staged: DataFrame,
    quarantine_log: DataFrame,
    dim_actor: DataFrame,
    dim_repo: DataFrame,
) -> DataFrame:
    """Compare each hour's expected fact row count with the count that joining these dimensions would produce."""
    hourly_counts = mark_quarantined(
        count_joined_rows_per_hour(staged, dim_actor, dim_repo), quarantine_log
    )
    source_count, target_count = (
        F.when(F.col("quarantined"), 0).otherwise(F.col(name))
        for name in ("staged_rows", "joined_rows")
    )
    return hourly_counts.select(
        "partition_hour",
        "quarantined",
        "staged_rows",
        source_count.alias("source_count"),
        target_count.alias("target_count"),
        (source_count - target_count).alias("row_diff"),
        check_status(source_count == target_count).alias("status"),
    )
