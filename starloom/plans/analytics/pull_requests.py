"""Pull request reports, keyed by repository ID so that pull requests are tracked across repository renames."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from starloom.functions.conditions import all_not_null, zero_if_null
from starloom.functions.events import CLOSED, OPENED, REOPENED, is_action, is_merged
from starloom.functions.times import to_date, hours_between
from starloom.operators.joins import lookup_join
from starloom.plans.model.keys import with_repo

PULL_REQUEST_KEY = ["repo_id", "pr_number"]


def outcomes(staged_events: DataFrame) -> DataFrame:
    """Classify each opened pull request as merged, closed or open, ignoring close events before it was first opened."""
    pr_events = staged_events.filter(
        all_not_null(*PULL_REQUEST_KEY, "created_at")
        & F.col("pr_action").isin(OPENED, CLOSED)
    )
    first_opens = (
        pr_events.filter(is_action(OPENED))
        .groupBy(PULL_REQUEST_KEY)
        .agg(F.min("created_at").alias("opened_at"))
    )
    pr_history = pr_events.select(
        *PULL_REQUEST_KEY,
        "created_at",
        F.when(is_action(CLOSED), is_merged()).alias("merges"),
    )
    pr_history = lookup_join(pr_history, first_opens, PULL_REQUEST_KEY, "inner").filter(
        F.col("created_at") >= F.col("opened_at")
    )
    pr_timestamps = pr_history.groupBy(*PULL_REQUEST_KEY, "opened_at").agg(
        F.min(F.when(all_not_null("merges"), F.col("created_at"))).alias("closed_at"),
        F.min(F.when(F.col("merges"), F.col("created_at"))).alias("merged_at"),
    )
    outcome = (
        F.when(all_not_null("merged_at"), "merged")
        .when(all_not_null("closed_at"), "closed")
        .otherwise("open")
    )
    return pr_timestamps.withColumns(
        {
            "outcome": outcome,
            "merge_latency_hours": hours_between("opened_at", "merged_at"),
        }
    )


def open_backlog(facts: DataFrame, dim_repo: DataFrame) -> DataFrame:
    """Count open pull requests, and repositories with at least one, at the end of each day.

    Counts are running sums of state changes, so a long-lived pull request needs one row rather than one for
    every day it stays open. Each window partition contains at most one row per day.
    """
    event_time = F.col("event_timestamp")
    pr_events = facts.filter(
        all_not_null("event_timestamp", "pr_number")
        & F.col("pr_action").isin(OPENED, REOPENED, CLOSED)
    )
    last_closed_at = F.max(F.when(is_action(CLOSED), event_time))
    pr_states = with_repo(pr_events, dim_repo).groupBy(
        *PULL_REQUEST_KEY, to_date(event_time).alias("event_date")
    )
    pr_states = pr_states.agg(
        (~last_closed_at.eqNullSafe(F.max(event_time))).alias("is_open")
    )

    pr_window = Window.partitionBy(PULL_REQUEST_KEY).orderBy("event_date")
    pr_deltas = pr_states.withColumn(
        "change", _state_delta(F.col("is_open"), pr_window)
    )
    repo_deltas = pr_deltas.groupBy("repo_id", "event_date").agg(
        F.sum("change").alias("prs")
    )
    repo_window = Window.partitionBy("repo_id").orderBy("event_date")
    repo_deltas = repo_deltas.withColumn("has_open", F.sum("prs").over(repo_window) > 0)
    repo_deltas = repo_deltas.withColumn(
        "repos", _state_delta(F.col("has_open"), repo_window)
    )

    daily_deltas = repo_deltas.groupBy("event_date").agg(
        F.sum("prs").alias("prs"), F.sum("repos").alias("repos")
    )
    date_window = Window.orderBy("event_date")
    running_totals = daily_deltas.select(
        "event_date",
        F.coalesce(
            F.date_sub(F.lead("event_date").over(date_window), 1), "event_date"
        ).alias("holds_until"),
        F.sum("prs").over(date_window).alias("open_prs"),
        F.sum("repos").over(date_window).alias("repos_with_open_prs"),
    )
    return running_totals.withColumn(
        "event_date", F.explode(F.sequence("event_date", "holds_until"))
    ).drop("holds_until")


def _state_delta(state: Column, window: WindowSpec) -> Column:
    """Return +1 when ``state`` becomes true, -1 when it becomes false and 0 when it is unchanged."""
    return state.cast("int") - zero_if_null(F.lag(state.cast("int")).over(window))
