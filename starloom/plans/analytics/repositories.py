"""Activity metrics by repository and owner, tracked across repository renames."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.conditions import all_not_null, zero_if_null, total
from starloom.functions.events import (
    PUSH,
    STAR,
    is_type,
    extract_repo_owner,
    parse_payload,
)
from starloom.functions.times import to_date, truncate_to_week
from starloom.operators.calendar import days_spanned
from starloom.operators.duplicates import top_per_key
from starloom.plans.model.keys import with_repo
from starloom.sources.scratch import materialize


def rolling_active(
    facts: DataFrame, dim_repo: DataFrame, lookback_days: Sequence[int] = (1, 7, 28)
) -> DataFrame:
    """Compute exact daily counts of repositories active in each trailing N-day window, as ``active_<N>d``.

    Each active day starts an interval that ends before the repository's next one. The intervals never overlap, so
    distinct counts reduce to sums. Intervals are aggregated across repositories before being exploded into days.
    """
    days = (
        facts.filter(all_not_null("event_timestamp"))
        .select("repo_key", to_date("event_timestamp").alias("day"))
        .distinct()
    )
    days = with_repo(days, dim_repo).select("repo_id", "day").distinct()
    next_active_day = F.lead("day").over(Window.partitionBy("repo_id").orderBy("day"))
    intervals = days.select(
        "day",
        F.least(F.datediff(next_active_day, "day"), F.lit(max(lookback_days))).alias(
            "length"
        ),
    )
    intervals = materialize(intervals.groupBy("day", "length").count())

    interval_days = intervals.withColumn(
        "age", F.explode(F.sequence(F.lit(0), F.col("length") - 1))
    )
    active_counts = interval_days.groupBy(
        F.date_add("day", "age").alias("event_date")
    ).agg(
        *(
            total(F.when(F.col("age") < lookback, F.col("count"))).alias(
                f"active_{lookback}d"
            )
            for lookback in lookback_days
        )
    )
    return (
        days_spanned(intervals, "day", "event_date")
        .join(active_counts, "event_date", "left")
        .fillna(0)
    )


def top_starred(facts: DataFrame, dim_repo: DataFrame, limit: int = 10) -> DataFrame:
    """Return each week's most starred repositories with their latest name and previous week's star count."""
    stars = with_repo(
        facts.filter(is_type(STAR) & all_not_null("event_timestamp")), dim_repo
    )
    weekly_stars = stars.groupBy(
        truncate_to_week("event_timestamp").alias("week_start"), "repo_id"
    )
    weekly_stars = weekly_stars.agg(F.count_distinct("event_id").alias("star_count"))
    prev_week_window = (
        Window.partitionBy("repo_id")
        .orderBy(F.unix_date(to_date("week_start")))
        .rangeBetween(-7, -7)
    )
    weekly_stars = weekly_stars.withColumn(
        "previous_week_stars", zero_if_null(F.sum("star_count").over(prev_week_window))
    )
    top_repos = materialize(
        top_per_key(
            weekly_stars,
            ["week_start"],
            [F.desc("star_count"), F.asc("repo_id")],
            limit,
            "star_rank",
        )
    )

    # The ranking has at most ``limit`` rows per calendar week, so it is small enough to broadcast.
    repo_versions = dim_repo.join(F.broadcast(top_repos), "repo_id", "left_semi")
    latest_name = F.max_by("repo_name", F.struct("valid_from", "repo_key")).alias(
        "repo_name"
    )
    enriched_df = top_repos.join(
        repo_versions.groupBy("repo_id").agg(latest_name), "repo_id"
    )
    return enriched_df.select(
        "week_start",
        "star_rank",
        "repo_id",
        "repo_name",
        "star_count",
        "previous_week_stars",
    )


def owner_pushes(facts: DataFrame, dim_repo: DataFrame) -> DataFrame:
    """Count monthly pushes and commits, attributed to the repository owner at the time of the push."""
    pushes = facts.filter(is_type(PUSH) & all_not_null("event_timestamp"))
    version_totals = pushes.groupBy(
        F.trunc(to_date("event_timestamp"), "month").alias("month_start"), "repo_key"
    ).agg(
        F.count("*").alias("pushes"),
        total("push_commit_count").alias("commits"),
        F.count_if(F.isnull("push_commit_count")).alias("pushes_without_count"),
    )
    enriched_df = with_repo(version_totals, dim_repo, "repo_name", how="left")
    return enriched_df.groupBy(
        "month_start", extract_repo_owner("repo_name").alias("owner_name")
    ).agg(
        *(
            F.sum(name).alias(name)
            for name in ("pushes", "commits", "pushes_without_count")
        ),
        F.count_distinct("repo_id").alias("repos"),
    )


def commits(staged_events: DataFrame) -> DataFrame:
    """Return one row per repository and pushed commit, with its first push time and distinct push event count."""
    # Parse entries individually so that one malformed entry does not null out the entire array.
    raw_commits = staged_events.filter(is_type(PUSH) & all_not_null("repo_id")).select(
        "repo_id",
        "event_id",
        "created_at",
        F.explode(parse_payload("commits array<string>")["commits"]).alias("entry"),
    )
    commit = F.from_json(
        "entry", "sha string, author struct<name: string>, message string"
    )
    parsed_commits = raw_commits.select("*", F.inline_outer(F.array(commit))).filter(
        all_not_null("sha")
    )
    return parsed_commits.groupBy("repo_id", "sha").agg(
        F.min("created_at").alias("first_pushed_at"),
        F.count_distinct("event_id").alias("pushes"),
        F.min("author.name").alias("author_name"),
        F.min("message").alias("message"),
    )
