"""Aggregations that derive the four serving tables from the fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.conditions import all_not_null, total
from starloom.functions.events import CLOSED, OPENED, STAR, is_action, is_type
from starloom.functions.times import to_date, truncate_to_week
from starloom.operators.pairing import compute_latencies


def weekly_active_repos(facts: DataFrame) -> DataFrame:
    """Count distinct ``repo_key`` values per week. A repository renamed mid-week counts once per name."""
    by_week = facts.filter(all_not_null("repo_key")).groupBy(
        truncate_to_week("event_timestamp").alias("week_start")
    )
    return by_week.agg(F.count_distinct("repo_key").alias("active_repo_count"))


def pr_merge_latency(facts: DataFrame) -> DataFrame:
    """Compute the hours between each pull request's first open and first close events, merged or not.

    Both events must have the same ``repo_key``, so pull requests that span a repository rename are excluded. See
    :func:`starloom.plans.analytics.pull_requests.outcomes` for pairing by repository ID.
    """
    return compute_latencies(
        facts,
        ["repo_key", "pr_number"],
        "event_timestamp",
        is_action(OPENED),
        is_action(CLOSED),
    )


def top_event_types(facts: DataFrame) -> DataFrame:
    """Count fact rows per event type and rank the types by descending count."""
    return rank_event_types(facts.withColumn("event_count", F.lit(1)))


def rank_event_types(partial_counts: DataFrame) -> DataFrame:
    """Sum ``event_count`` per type and rank the types. The unpartitioned window processes only one row per type."""
    counts = partial_counts.groupBy("event_type").agg(
        total("event_count").alias("event_count")
    )
    rank_window = Window.orderBy(F.desc("event_count"), F.asc_nulls_last("event_type"))
    return counts.withColumn("type_rank", F.row_number().over(rank_window))


def stars_per_day(facts: DataFrame) -> DataFrame:
    """Count stars per event date, including dates outside the date dimension."""
    by_date = facts.filter(is_type(STAR)).groupBy(
        to_date("event_timestamp").alias("event_date")
    )
    return by_date.agg(F.count("*").alias("star_count"))
